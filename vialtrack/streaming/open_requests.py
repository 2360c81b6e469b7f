"""Specimen requests that stay open while the inventory changes.

Request lines and later changes of specimens and positions are read as streams
over a fixed snapshot.  A request that finds nothing gets a specimen as soon as
one is entered, and a pick that a change makes invalid is withdrawn and replaced.
However the streams are cut into batches, the picks end as those of the batch
pulls on the changed tables: per id the change with the highest ``change_id``
counts, whenever it arrives.

What a pull may match is worked out once for the snapshot.  A batch works it out
again for the specimens that its changes can reach, and serves again only the
requests that these may concern.

Each batch writes folders of its own, and a log names the finished ones.  A batch
that stopped half-way is never seen, and one that is replayed after it was logged
does nothing, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vialtrack import schemas
from vialtrack.operators import matching
from vialtrack.operators.changes import affected_specimens, changed_inventory
from vialtrack.operators.filters import DEFAULT_STUDY, PLASMA_TYPES, SERUM_TYPES
from vialtrack.session import new_run_id, work_path
from vialtrack.sinks import append_log, refuse_input_overlap
from vialtrack.sources.requests import parse_requests
from vialtrack.sources.tables import Inventory, load_inventory

CHANGES = ("specimen_change", "specimen_position_change")
STREAMS = ("request_line", *CHANGES)
KINDS = ("serum", "plasma")
PICKS = ("request_id", "kind", *matching.PICK_COLUMNS[1:])

#: Batch number of the snapshot's own rows.
SNAPSHOT = -1
_LOG = "batch long, step string, committed_at timestamp"
_STORED = {
    "requests": "request_id long, batch_id long, kind string, pnumber string, date_text string, request_date date, quota int, key_text string",
    "affected": "affected_id long, batch long",
    "details": "specimen_id long, inventory_id string, specimen_type string, date_drawn timestamp_ntz, pnumber string, visit_number int, "
    "centre string, container_id long, container_label string, position_string string, top_container_type string, batch long, served string",
    "asked": "asked_id long",
    "candidates": "request_id long, specimen_id long, day_offset int, pnumber string, visit_number int, date_drawn timestamp_ntz, inventory_id string, "
    "specimen_type string, centre string, container_id long, label string, top_container_type string, position_string string, quota int",
    "reports": "request_id long, kind string, specimen_id long, pnumber string, visit_number int, date_drawn string, inventory_id string, "
    "specimen_type string, centre string, label string, top_container_type string, copies long, batch long",
    **{table: schemas.TABLES[table] for table in CHANGES},
}


def _served(kind: Column) -> Column:
    """The kind of request and a hash bucket of the patient: what a batch has to read of the details."""
    return F.concat_ws("-", kind, F.pmod(F.xxhash64("pnumber"), F.lit(64)))


def _kind() -> Column:
    return F.when(F.col("specimen_type").isin(*PLASMA_TYPES), "plasma").otherwise("serum")


class OpenRequests:
    """Requests and their picks, stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> list:
        """Finished batches in order, the snapshot first."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/log").orderBy("batch").collect()
        except AnalysisException:
            return []

    def _steps(self) -> list[str]:
        return [r["step"] for r in self._log()]

    def _read(self, name: str, steps: list[str]) -> DataFrame:
        reader = self.spark.read.schema(_STORED[name]).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*(f"{self.root}/{name}/step={step}" for step in steps)).drop("step")

    def _write(self, name: str, step: str, rows: DataFrame | None = None) -> DataFrame:
        """Write one batch's rows of a table, none by default, and read them back."""
        rows = self.spark.createDataFrame([], _STORED[name]) if rows is None else rows
        if name == "details":
            # A bucket with a much-sampled patient is split over several tasks and files.
            writer = rows.hint("rebalance", "served").write.partitionBy("served")
        else:
            writer = rows.write
        writer.mode("errorifexists").parquet(f"{self.root}/{name}/step={step}")
        return self._read(name, [step])

    def _commit(self, batch: int, step: str) -> None:
        append_log(self.spark, f"{self.root}/log", {"batch": batch, "step": step, "committed_at": dt.datetime.now()}, _LOG)

    def _matchable(self, inv: Inventory, batch: int) -> DataFrame:
        rows = matching.eligible_details(inv, SERUM_TYPES + PLASMA_TYPES, DEFAULT_STUDY).where("pnumber is not null")
        rows = rows.withColumns({"batch": F.lit(batch).cast("long"), "served": _served(_kind())})
        return rows.select(*self.spark.createDataFrame([], _STORED["details"]).columns)

    def build(self, inv: Inventory) -> None:
        """Work out what requests may match in the snapshot; does nothing where that is done."""
        if self._log():
            return
        refuse_input_overlap(self.root, inv.input_paths())
        step = new_run_id()
        for name in _STORED:
            self._write(name, step, self._matchable(inv, SNAPSHOT) if name == "details" else None)
        self._commit(SNAPSHOT, step)

    def _details(self, steps: list[str]) -> DataFrame:
        """What requests may match now: of each specimen the rows of the last batch that could reach it."""
        last = self._read("affected", steps).groupBy("affected_id").agg(F.max("batch").alias("last"))
        rows = self._read("details", steps).join(last, F.col("specimen_id") == F.col("affected_id"), "left")
        return rows.where(F.col("batch") == F.coalesce("last", F.lit(SNAPSHOT))).drop("affected_id", "last", "batch")

    def _picks(self, steps: list[str]) -> DataFrame:
        """Picks that stand, with their number of ``copies``."""
        return self._read("reports", steps).groupBy(*PICKS).agg(F.sum("copies").alias("copies")).where("copies > 0")

    def apply(self, inv: Inventory, arrived: DataFrame, batch: int) -> None:
        """Take in one batch: a column for each of ``STREAMS`` with the row that arrived, the others null."""
        log = self._log()
        if log[-1]["batch"] >= batch:
            return
        earlier, step = [r["step"] for r in log], new_run_id()
        steps = [*earlier, step]

        def rows_of(table: str) -> DataFrame:
            return arrived.where(F.col(table).isNotNull()).select(f"{table}.*")

        new = self._write("requests", step, parse_requests(rows_of("request_line"), KINDS))
        changes = {table: self._write(table, step, rows_of(table)) for table in CHANGES}
        if all(rows.isEmpty() for rows in changes.values()):
            affected, revised = self._write("affected", step), self._write("details", step)
        else:
            before = changed_inventory(inv.replace(**{t: self._read(t, earlier) for t in CHANGES}))
            reached = affected_specimens(before.replace(**changes)).withColumn("batch", F.lit(batch).cast("long"))
            affected = self._write("affected", step, reached)
            after = changed_inventory(inv.replace(**{t: self._read(t, steps) for t in CHANGES}))
            rows = self._matchable(after, batch).join(affected.select("affected_id"), F.col("specimen_id") == F.col("affected_id"), "left_semi")
            revised = self._write("details", step, rows)

        requests = self._read("requests", steps).withColumn("served", _served(F.col("kind")))
        held = self._picks(earlier)
        patients = revised.select(F.col("served").alias("_served"), F.col("pnumber").alias("_pnumber"))
        concerned = requests.join(patients, (F.col("served") == F.col("_served")) & (F.col("pnumber") == F.col("_pnumber")), "left_semi")
        shaken = held.join(affected, F.col("specimen_id") == F.col("affected_id"), "left_semi")
        asked = self._write("asked", step, new.select(F.col("request_id").alias("asked_id")).union(
            concerned.select("request_id")).union(shaken.select("request_id")).distinct())

        again = F.col("request_id") == F.col("asked_id")
        found = matching.match_requests(requests.join(asked, again, "left_semi"), self._details(steps), bucket="served")
        picks = matching.quota_picks(self._write("candidates", step, found)).withColumn("kind", _kind())
        now = picks.select(*PICKS, F.lit(1).cast("long").alias("copies"))
        was = held.join(asked, again, "left_semi").select(*PICKS, (-F.col("copies")).alias("copies"))
        differing = now.union(was).groupBy(*PICKS).agg(F.sum("copies").alias("copies")).where("copies <> 0")
        self._write("reports", step, differing.withColumn("batch", F.lit(batch).cast("long")))
        self._commit(batch, step)

    def reports(self) -> DataFrame:
        """What each ``batch`` altered: new picks with positive ``copies``, withdrawn ones with negative."""
        return self._read("reports", self._steps())

    def picks(self) -> DataFrame:
        """The picks that stand, a row for each copy."""
        return self._picks(self._steps()).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*PICKS)

    def waiting(self) -> DataFrame:
        """Requests that still have no specimen.

        Those without a readable date can never match, and those for none ask for nothing; neither waits.
        """
        steps = self._steps()
        served = self._picks(steps).select(F.col("request_id").alias("served_id"))
        wanted = self._read("requests", steps).where("request_date is not null and coalesce(quota, 1) > 0")
        return wanted.join(served, F.col("request_id") == F.col("served_id"), "left_anti")


def start(
    inv: Inventory,
    arrivals: Mapping[str, str],
    root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the requests below ``root`` up to date with the Parquet files that arrive.

    ``arrivals`` has a folder, or a pattern of files, for each of ``STREAMS``;
    ``inv`` gives the other tables as they were before.  ``available_now``
    processes what has arrived and stops; otherwise the stream polls for files.
    """
    store = OpenRequests(inv.spark, root)
    store.build(inv)

    def stream(table: str) -> DataFrame:
        reader = inv.spark.readStream.schema(schemas.TABLES[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        row = F.struct(*schemas.TABLES[table].names)
        return reader.parquet(arrivals[table]).select(
            *((row if t == table else F.lit(None).cast(schemas.TABLES[t])).alias(t) for t in STREAMS)
        )

    arrived = reduce(DataFrame.union, map(stream, STREAMS))
    writer = arrived.writeStream.foreachBatch(lambda rows, batch: store.apply(inv, rows, batch)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def waiting_requests_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream all request lines and later changes of the snapshot; return the picks that stand at the end."""
    root = work_path(spark, "streams", "open", new_run_id())
    # Written as patterns, since a stream takes a plain path for a folder and the tables may be single files.
    arrivals = {table: f"{source}/{table}.parque[t]" for table in STREAMS}
    start(load_inventory(spark, source), arrivals, f"{root}/requests", f"{root}/checkpoint").awaitTermination()
    return OpenRequests(spark, f"{root}/requests").picks()
