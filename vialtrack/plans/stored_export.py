"""An export that is kept up to date instead of being rebuilt.

The export rows are stored by range of specimen ids.  A refresh exports only the
specimens that later changes can reach, and rewrites only the ranges they are in,
into folders of its own.  A log names the finished refreshes; a range belongs to
the last one that wrote it.  Files of other ranges stay as they are, and a refresh
that fails is never seen.

The source tables stay unchanged too: the store keeps the changes it has applied,
and the next batch starts from the tables with those.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vialtrack import schemas
from vialtrack.operators.changes import affected_specimens, changed_inventory
from vialtrack.operators.details import export_rows
from vialtrack.session import new_run_id, work_path
from vialtrack.sinks import append_log, conform_to, refuse_input_overlap
from vialtrack.sources.tables import Inventory, load_inventory

#: Specimen ids in one range; some tens of MB of export rows, which one task writes.
WIDTH = 1 << 18
CHANGES = ("specimen_change", "specimen_position_change")
#: The export's columns but for its row number.
COLUMNS = StructType([f for f in schemas.EXPORT.fields if f.name != "id"])
_STORED = StructType([StructField("_specimen_id", LongType()), *COLUMNS.fields, StructField("refresh", StringType()), StructField("id_range", LongType())])
_WRITTEN = StructType([f for f in _STORED.fields if f.name != "refresh"])
_LOG = "refresh string, width long, committed_at timestamp"


class StoredExport:
    """The export stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _refreshes(self) -> list:
        """Finished refreshes, oldest first."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
        except AnalysisException:
            return []
        return log.orderBy("committed_at").collect()

    def _write(self, rows: DataFrame, ranges: DataFrame, width: int, changes: dict[str, DataFrame]) -> None:
        """Write ``rows``, whose ``id_range`` are together already."""
        name = new_run_id()
        for table, batch in changes.items():
            batch.write.mode("errorifexists").parquet(f"{self.root}/{table}/refresh={name}")
        ranges.write.mode("errorifexists").parquet(f"{self.root}/ranges/refresh={name}")
        rows.write.mode("errorifexists").option("compression", "zstd").partitionBy("id_range").parquet(f"{self.root}/rows/refresh={name}")
        append_log(self.spark, f"{self.root}/log", {"refresh": name, "width": width, "committed_at": dt.datetime.now()}, _LOG)

    def _stored(self, refreshes: list) -> DataFrame:
        """The stored rows, from the files that are still current."""
        order = F.create_map(*(F.lit(x) for i, r in enumerate(refreshes) for x in (r["refresh"], i)))
        written = self.spark.read.schema("id_range long, refresh string").option("basePath", f"{self.root}/ranges").parquet(
            *(f"{self.root}/ranges/refresh={r['refresh']}" for r in refreshes)
        )
        # One row per range, as many as there are folders to list.
        latest = written.groupBy("id_range").agg(F.max_by("refresh", order[F.col("refresh")]).alias("refresh"))
        current = [(r["refresh"], r["ranges"]) for r in latest.groupBy("refresh").agg(F.collect_list("id_range").alias("ranges")).collect()]
        live = reduce(
            lambda a, b: a | b, ((F.col("refresh") == name) & F.col("id_range").isin(ranges) for name, ranges in current), F.lit(False)
        )
        folders = [f"{self.root}/rows/refresh={name}" for name, _ in current]
        if not folders:
            return self.spark.createDataFrame([], _STORED)
        return self.spark.read.schema(_STORED).option("basePath", f"{self.root}/rows").parquet(*folders).where(live)

    def rows(self) -> DataFrame:
        """The export as of the last finished refresh, without row numbers."""
        return self._stored(self._refreshes()).select(*COLUMNS.names)

    def build(self, inv: Inventory, width: int = WIDTH) -> None:
        """Store the export of ``inv``; earlier contents are no longer current."""
        refuse_input_overlap(self.root, inv.input_paths())
        if self._refreshes():
            raise ValueError(f"{self.root} holds an export already")
        ranges = inv.specimen.select(F.floor(F.col("id") / width).alias("id_range")).distinct()
        rows = export_rows(inv, width=width)
        self._write(conform_to(rows.withColumnRenamed("_range", "id_range"), _WRITTEN), ranges, width, {})

    def refresh(self, inv: Inventory) -> None:
        """Apply the changes of specimens and positions in ``inv`` to the stored export.

        The other tables of ``inv`` are those that ``build`` was given.  Batches
        have to come in order; applying the last one again alters nothing.
        """
        refreshes = self._refreshes()
        if not refreshes:
            raise ValueError(f"{self.root} holds no export yet")
        width = refreshes[0]["width"]
        batch = {table: inv.table(table) for table in CHANGES}
        before = inv
        if refreshes[1:]:
            earlier = {
                table: self.spark.read.schema(schemas.TABLES[table]).parquet(*(f"{self.root}/{table}/refresh={r['refresh']}" for r in refreshes[1:]))
                for table in CHANGES
            }
            before = changed_inventory(inv.replace(**earlier)).replace(**batch)
        path = f"{self.root}/affected/{new_run_id()}"
        affected_specimens(before).write.mode("errorifexists").parquet(path)
        affected = self.spark.read.schema("affected_id long").parquet(path)
        after = changed_inventory(before)
        some = after.specimen.join(affected, F.col("id") == F.col("affected_id"), "left_semi")
        ranges = affected.where("affected_id is not null").select(F.floor(F.col("affected_id") / width).alias("id_range")).distinct()
        stored = self._stored(refreshes)
        touched = ranges.withColumnRenamed("id_range", "touched")
        kept = stored.join(touched, F.col("id_range") == F.col("touched"), "left_semi")
        kept = kept.join(affected, F.col("_specimen_id") == F.col("affected_id"), "left_anti").drop("refresh", "id_range")
        rows = kept.unionByName(_with_id(export_rows(after, specimens=some)))
        rows = rows.withColumn("id_range", F.floor(F.col("_specimen_id") / width))
        self._write(rows.repartition("id_range"), ranges, width, batch)


def _with_id(rows: DataFrame) -> DataFrame:
    return conform_to(rows, StructType([StructField("_specimen_id", LongType()), *COLUMNS.fields]))


def export_partial_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Store the export, apply the later changes to the parts they touch, and return all of it."""
    inv = load_inventory(spark, source)
    store = StoredExport(spark, work_path(spark, "stored_exports", new_run_id()))
    store.build(inv)
    store.refresh(inv)
    return store.rows()
