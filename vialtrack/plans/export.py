"""The flat export table of active specimens.

One row per active specimen with an existing root, type and centre, and each
of its positions (one row when unplaced).  Patient, visit and study come from
the root's visit.  Specimens in SS containers are left out.  ``id`` numbers
the rows 1..n in specimen id order, afresh on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialtrack import schemas
from vialtrack.operators import changes, stock
from vialtrack.operators.details import export_rows
from vialtrack.operators.numbering import number_by_id
from vialtrack.session import new_run_id, work_path
from vialtrack.sinks import conform_to, refresh_table, refuse_input_overlap
from vialtrack.sources.tables import Inventory, load_inventory

EXPORT_TABLE = "specimen_export"
#: Specimen ids that are numbered together.
WIDTH = 25_000


def build_export(inv: Inventory) -> DataFrame:
    """Export rows, numbered, with the declared export schema.

    The joined rows are written once to the shared work folder, so that
    numbering does not repeat the joins.
    """
    staging = work_path(inv.spark, "numbering", new_run_id())
    numbered = number_by_id(
        export_rows(inv, width=WIDTH), "_specimen_id", ties=("_container_id", "_position"), name="id", staging=staging
    )
    return conform_to(numbered, schemas.EXPORT)


def refresh_export(
    inv: Inventory,
    table: str = EXPORT_TABLE,
    root: str | None = None,
    recreate: bool = False,
) -> dict:
    """Rebuild the export table; returns its location and elapsed seconds.

    ``recreate`` drops the table definition first (for a changed schema);
    either way the old rows stay until the new ones are written.
    """
    spark = inv.spark
    root = root or work_path(spark, "tables", table)
    refuse_input_overlap(root, inv.input_paths())
    return refresh_table(
        spark, build_export(inv), table, schemas.EXPORT, root, inputs=inv.input_paths(), recreate=recreate
    )


def specimen_export(spark: SparkSession, source: str) -> DataFrame:
    """Refresh the export table from the snapshot at ``source``; return it."""
    info = refresh_export(load_inventory(spark, source))
    return spark.table(info["table"])


def export_changes(spark: SparkSession, source: str) -> DataFrame:
    """Export rows that the snapshot's later changes add, remove or alter."""
    return changes.export_changes(load_inventory(spark, source))


def specimen_export_recreate(spark: SparkSession, source: str) -> DataFrame:
    """Drop and recreate the export table, then load it; return it."""
    info = refresh_export(load_inventory(spark, source), recreate=True)
    return spark.table(info["table"])


def stock_report(spark: SparkSession, source: str) -> DataFrame:
    """Specimens, patients and volume in the export by study, type and centre, with subtotals."""
    return stock.stock_report(load_inventory(spark, source))


def export_omissions(spark: SparkSession, source: str) -> DataFrame:
    """Why specimens are missing from the export."""
    return stock.export_omissions(load_inventory(spark, source))
