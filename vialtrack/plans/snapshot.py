"""Source snapshot: read every table with its declared schema, write an
unchanged copy, and report row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack import schemas
from vialtrack.operators.history import history
from vialtrack.operators.root_repair import repaired, wrong_roots
from vialtrack.session import new_run_id, work_path
from vialtrack.sinks import checked_name, refuse_input_overlap, staged
from vialtrack.sources.tables import Inventory, conform, load_inventory


def write_snapshot(inv: Inventory, target: str) -> dict[str, str]:
    """Write every source table, schema-checked and with all its columns, to ``target/<table>.parquet``.

    ``load_inventory`` reads the result by its folder.  Given an inventory
    after deletes, this writes the tables as they stand, so that readers no
    longer apply those deletes.
    """
    refuse_input_overlap(target, inv.input_paths())
    written = {}
    for name in (*schemas.SOURCE_TABLES, "dispatch"):
        path = f"{target.rstrip('/')}/{name}.parquet"
        inv.whole_table(name).write.mode("errorifexists").parquet(path)
        written[name] = path
    return written


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per table with its number of rows, computed in one job."""
    inv = load_inventory(spark, paths)
    out = None
    for name in schemas.SOURCE_TABLES:
        row = inv.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def source_snapshot_scan(spark: SparkSession, source: str) -> DataFrame:
    """Snapshot the source tables and report the snapshot's row counts."""
    written = write_snapshot(load_inventory(spark, source), work_path(spark, "source_snapshots", new_run_id()))
    return row_counts(spark, written)


def root_pointer_repair(spark: SparkSession, source: str) -> DataFrame:
    """Write the specimen table with its root pointers repaired; return the wrong pointers found."""
    inv = load_inventory(spark, source)
    wrong = staged(wrong_roots(inv.specimen), "wrong-roots")
    target = work_path(spark, "root_repairs", new_run_id(), "specimen.parquet")
    repaired(inv.specimen, wrong).write.mode("errorifexists").parquet(target)
    return wrong


# Tables written bucketed by the key most joins use, so joins on that key
# find one side already partitioned and sorted.
BUCKET_KEYS = {"specimen": "id", "specimen_position": "specimen_id", "dispatch_specimen": "specimen_id"}


def write_bucketed_snapshot(
    spark: SparkSession, source, target: str, database: str, buckets: int
) -> dict[str, str]:
    """Copy every source table into catalog tables of ``database`` stored
    under ``target``; the large tables are bucketed and sorted by specimen
    id (``BUCKET_KEYS``).  Returns table name → catalog name."""
    inv = load_inventory(spark, source)
    refuse_input_overlap(target, inv.input_paths())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {checked_name(database)}")
    written = {}
    for name in schemas.SOURCE_TABLES:
        writer = inv.table(name).write.mode("errorifexists").option("path", f"{target.rstrip('/')}/{name}")
        if name in BUCKET_KEYS:
            writer = writer.bucketBy(buckets, BUCKET_KEYS[name]).sortBy(BUCKET_KEYS[name])
        writer.format("parquet").saveAsTable(f"{database}.{name}")
        written[name] = f"{database}.{name}"
    return written


def load_catalog_inventory(spark: SparkSession, database: str) -> Inventory:
    """An inventory over the catalog tables of ``database``, schema-checked."""
    frames = {
        name: conform(spark.table(f"{checked_name(database)}.{name}"), schema, name)
        for name, schema in schemas.SOURCE_TABLES.items()
    }
    return Inventory(spark, frames=frames)


def specimen_as_of_change(spark: SparkSession, source: str) -> DataFrame:
    """Every state of each specimen, with the changes between which it held."""
    inv = load_inventory(spark, source)
    return history(inv.specimen, inv.specimen_change)
