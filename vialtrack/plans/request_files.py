"""Named queries over uploaded request files and key lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.operators.cohort import cohort_keys, cohort_specimens as _cohort_specimens
from vialtrack.operators.request_keys import key_suggestions, receipts
from vialtrack.session import new_run_id, work_path
from vialtrack.sources.requests import key_lists, parse_requests, validate_requests
from vialtrack.sources.tables import Inventory, load_inventory
from vialtrack.sources.uploads import read_uploads


def request_file_parse(spark: SparkSession, source: str) -> DataFrame:
    """Serum and plasma lines as typed requests (fails on a malformed count)."""
    return parse_requests(load_inventory(spark, source).request_line).drop("key_text")


def quarantine_requests(inv: Inventory, path: str) -> DataFrame:
    """Write rejected request lines to a quarantine dataset and return it."""
    validate_requests(inv.request_line).write.mode("errorifexists").parquet(path)
    return inv.spark.read.parquet(path)


def request_file_validation(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine the request lines that no job can use; return them."""
    return quarantine_requests(load_inventory(spark, source), work_path(spark, "quarantine", new_run_id()))


def key_list_load(spark: SparkSession, source: str) -> DataFrame:
    return key_lists(load_inventory(spark, source).request_line)


def specimens_by_inventory_ids(spark: SparkSession, source: str) -> DataFrame:
    """Specimens for each uploaded list of inventory ids, per batch."""
    inv = load_inventory(spark, source)
    keys = key_lists(inv.request_line, ("delete",))
    spec = inv.specimen.select(F.col("id").alias("specimen_id"), "inventory_id", "activity_status_id")
    return keys.join(spec, F.col("key") == F.col("inventory_id")).select(
        "batch_id", "inventory_id", "specimen_id", "activity_status_id"
    )


def cohort_specimens(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return _cohort_specimens(inv, cohort_keys(inv.request_line))


def upload_receipts(inv: Inventory, path: str) -> DataFrame:
    """One row for each file uploaded below ``path``: its lines, blank ones, distinct keys and unknown ones."""
    uploads = read_uploads(inv.spark, path)
    return receipts(uploads.files, uploads.lines, inv.patient, inv.specimen)


def unknown_key_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """The known patient numbers and inventory ids that mistyped request keys most likely mean."""
    inv = load_inventory(spark, source)
    return key_suggestions(inv.request_line, inv.patient, inv.specimen)
