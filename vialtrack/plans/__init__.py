"""End-to-end jobs and the named queries built from the operators.

Every public function here taking ``(spark, source)`` reads the inventory
snapshot at ``source`` (a folder of ``<table>.parquet`` datasets) and returns
a DataFrame.  Jobs that write (table refresh, delete snapshots, reports,
streams) write below the session's ``spark.checkpoint.dir`` unless given an
explicit location.
"""
