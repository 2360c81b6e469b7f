"""Spark jobs over a laboratory specimen inventory.

The library reads a snapshot of normalised inventory tables (specimens, their
lineage roots, patient visits, storage containers and shipments) and runs the
inventory's batch jobs as DataFrame plans:

* ``plans.export`` flattens active specimens into an export table;
* ``plans.request_pull`` matches patient-and-date requests to stored
  specimens within a day tolerance (serum and plasma pulls);
* ``plans.cohort_pull`` picks one specimen per visit for cohorts of patients;
* ``plans.cascade_delete`` deletes specimens and the shipments and visits this
  leaves empty, writing a new snapshot.

Every function takes and returns DataFrames; I/O sits in ``sources`` and
``sinks``.
"""

__version__ = "0.1.0"
