"""The serum pull run continuously as request files arrive.

Request lines are read as a file stream; the inventory is a fixed snapshot.
The specimens a serum request may match are resolved once and written to
the shared folder, so each micro-batch joins its few new requests against a
plain table instead of re-running the inventory joins.

Every micro-batch writes its pick list, type counts and misses into folders
named after the batch id, replacing any earlier attempt of the same batch.
With the stream's checkpoint this gives exactly-once output: after a stop,
the stream resumes at the first uncommitted batch, and a batch that is
replayed overwrites its own folders instead of adding rows.  A line's rows
never change once its batch is committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack import schemas
from vialtrack.operators import matching
from vialtrack.operators.filters import DEFAULT_STUDY, SERUM_TYPES
from vialtrack.plans.request_pull import pull
from vialtrack.session import new_run_id, work_path
from vialtrack.sinks import append_log
from vialtrack.sources.requests import parse_requests
from vialtrack.sources.tables import load_inventory

OUTPUTS = ("picks", "type_counts", "unmatched")

# The eligible table is partitioned by a hash bucket of the patient number.
# A micro-batch joins on the bucket too, so dynamic partition pruning reads
# only the buckets of the batch's patients instead of the whole table.
PATIENT_BUCKETS = 64
BUCKET = "patient_bucket"


def patient_bucket(pnumber):
    return F.pmod(F.xxhash64(pnumber), F.lit(PATIENT_BUCKETS)).cast("int")


def write_eligible(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Write the serum-eligible detail rows of a snapshot once; read them back."""
    eligible = matching.eligible_details(load_inventory(spark, source), SERUM_TYPES, DEFAULT_STUDY)
    rows = eligible.select(
        "specimen_id", "inventory_id", "specimen_type", "date_drawn", "pnumber", "visit_number",
        "centre", "container_id", "container_label", "position_string", "top_container_type",
        patient_bucket(F.col("pnumber")).alias(BUCKET),
    )
    # A bucket with a much-sampled patient is split over several tasks and files.
    rows.hint("rebalance", BUCKET).sortWithinPartitions("pnumber", "date_drawn").write.mode(
        "errorifexists"
    ).partitionBy(BUCKET).parquet(path)
    return spark.read.parquet(path)


ELIGIBLE_LOG_SCHEMA = "path string, source string, committed_at timestamp"


def _committed_eligible(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """The eligible table of this output folder, written once.

    The table is written to a fresh folder and then recorded in a small log;
    a restart reuses the logged table, and a write that stopped half-way
    (never logged) is ignored and done again in a new folder.  The table
    belongs to one inventory snapshot: a new snapshot needs a new output
    folder.
    """
    log = f"{out_dir}/_eligible_log"
    try:
        rows = (
            spark.read.schema(ELIGIBLE_LOG_SCHEMA).parquet(log)
            .orderBy(F.col("committed_at").desc()).select("path").limit(1).collect()
        )
    except AnalysisException:
        rows = []
    if rows:
        return spark.read.parquet(rows[0]["path"])
    path = f"{out_dir}/_eligible/{new_run_id()}"
    eligible = write_eligible(spark, source, path)
    append_log(spark, log, {"path": path, "source": source, "committed_at": dt.datetime.now()},
               ELIGIBLE_LOG_SCHEMA)
    return eligible


def _batch_writer(eligible: DataFrame, out_dir: str):
    def write_batch(lines: DataFrame, batch_id: int) -> None:
        requests = parse_requests(lines, ("serum",)).withColumn(BUCKET, patient_bucket(F.col("pnumber")))
        requests = requests.persist()
        candidates = matching.match_requests(requests, eligible, bucket=BUCKET).persist()
        results = {
            "picks": matching.pick_list(candidates),
            "type_counts": matching.type_counts(candidates),
            "unmatched": matching.unmatched(requests.drop(BUCKET), candidates),
        }
        for name, frame in results.items():
            frame.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        candidates.unpersist()
        requests.unpersist()

    return write_batch


def start(
    spark: SparkSession,
    source: str,
    lines_path: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over request-line Parquet files in folder
    ``lines_path``, or those that match it as a pattern.

    ``available_now`` processes what has arrived and stops; otherwise the
    stream keeps polling for new files.  Returns the ``StreamingQuery``.
    """
    eligible = _committed_eligible(spark, source, out_dir.rstrip("/"))
    reader = spark.readStream.schema(schemas.REQUEST_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(lines_path).where(F.col("kind") == "serum")
    writer = lines.writeStream.foreachBatch(_batch_writer(eligible, out_dir.rstrip("/"))).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Committed rows of one output, without the batch column; needs a batch to have run."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").drop("batch_id")


def serum_pick_list_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream the snapshot's request lines through the serum pull until all
    have arrived; return the accumulated pick list."""
    run = work_path(spark, "streams", "serum", new_run_id())
    # Written as a pattern, since a stream takes a plain path for a folder and the table may be a single file.
    start(spark, source, f"{source}/request_line.parque[t]", f"{run}/out", f"{run}/checkpoint").awaitTermination()
    try:
        return read_output(spark, f"{run}/out", "picks").select(*matching.PICK_COLUMNS)
    except AnalysisException:  # no line has arrived, so no batch has run
        return pull(load_inventory(spark, source), "serum").picks.limit(0)
