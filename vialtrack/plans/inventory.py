"""Named read-only queries over one inventory snapshot.

Each function takes ``(spark, source)`` where ``source`` is a snapshot folder
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.operators import details, filters, lineage, storage
from vialtrack.operators.cohort import first_specimen_per_visit as _first_per_visit
from vialtrack.operators.cascade import visit_sizes as _visit_sizes
from vialtrack.operators.numbering import dense_row_numbers as _dense_row_numbers
from vialtrack.sources.tables import load_inventory


def _subjects(inv):
    return lineage.subjects(inv.collection_event, inv.patient, inv.study)


def specimen_details(spark: SparkSession, source: str) -> DataFrame:
    """Detail rows per specimen and position, subject from its own visit."""
    return details.specimen_details(load_inventory(spark, source))


def specimen_root_link(spark: SparkSession, source: str) -> DataFrame:
    return lineage.root_link(load_inventory(spark, source).specimen)


def specimen_lookups(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return lineage.specimen_lookups(inv.specimen, inv.specimen_type, inv.center)


def specimen_subject_via_root(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return lineage.subject_via_root(inv.specimen, _subjects(inv))


def specimen_subject_via_own_visit(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return lineage.subject_via_own_visit(inv.specimen, _subjects(inv))


def specimen_positions(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return storage.positions(inv.specimen_position, inv.container, inv.container_type).select(
        "position_id", "specimen_id", "container_id", "container_label", "position_string",
        "export_label", "report_label",
    )


def specimen_top_container(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return storage.top_containers(inv.container, inv.container_type).select(
        F.col("container_id"), "label", "top_container_id", "top_label", "top_container_type"
    )


def active_specimens(spark: SparkSession, source: str) -> DataFrame:
    return filters.active(load_inventory(spark, source).specimen)


def rootless_specimens(spark: SparkSession, source: str) -> DataFrame:
    return lineage.rootless(load_inventory(spark, source).specimen)


def unplaced_specimens(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return storage.unplaced(inv.specimen, inv.specimen_position, inv.container)


def study_specimens(spark: SparkSession, source: str, study: str = filters.DEFAULT_STUDY) -> DataFrame:
    inv = load_inventory(spark, source)
    own = lineage.subject_via_own_visit(inv.specimen, _subjects(inv))
    return filters.of_study(own, study).select("specimen_id", "pnumber", "visit_number")


def specimens_of_types(spark: SparkSession, source: str, types=filters.SERUM_TYPES) -> DataFrame:
    inv = load_inventory(spark, source)
    return filters.of_types(inv.specimen, inv.specimen_type, types)


def export_storage_filter(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return storage.export_storage_filter(inv.specimen, inv.specimen_position, inv.container)


def allow_listed_storage_specimens(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return storage.allow_listed_storage_filter(inv.specimen, inv.specimen_position, inv.container)


def strict_storage_specimens(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return storage.strict_storage_filter(inv.specimen, inv.specimen_position, inv.container)


def dense_row_numbers(spark: SparkSession, source: str) -> DataFrame:
    return _dense_row_numbers(load_inventory(spark, source).specimen)


def visit_sizes(spark: SparkSession, source: str) -> DataFrame:
    inv = load_inventory(spark, source)
    return _visit_sizes(inv.specimen, inv.collection_event)


def first_specimen_per_visit(spark: SparkSession, source: str) -> DataFrame:
    return _first_per_visit(load_inventory(spark, source))
