"""Specimen lineage, lookups and the patient a specimen belongs to.

A source tube (the lineage root) stores its own id in ``top_specimen_id`` and
its aliquots point at it, so one self-join finds every specimen's root.  The
root's ``created_at`` is the date the sample was drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roots(specimen: DataFrame) -> DataFrame:
    """Root-side columns of the specimen self-join, renamed to avoid clashes."""
    return specimen.select(
        F.col("id").alias("root_id"),
        F.col("inventory_id").alias("root_inventory_id"),
        F.col("created_at").alias("date_drawn"),
        F.col("collection_event_id").alias("root_collection_event_id"),
    )


def with_root(specimen_rows: DataFrame, specimen: DataFrame, how: str = "left") -> DataFrame:
    """Attach root columns through ``top_specimen_id``.

    ``how="left"`` keeps specimens whose root is NULL or missing (root
    columns NULL); ``"inner"`` drops them.
    """
    return specimen_rows.join(
        roots(specimen), F.col("top_specimen_id") == F.col("root_id"), how
    )


def root_link(specimen: DataFrame) -> DataFrame:
    """Every specimen with its root id, root inventory id and draw date."""
    return with_root(specimen.select("id", "top_specimen_id"), specimen).select(
        F.col("id").alias("specimen_id"),
        "top_specimen_id",
        "root_id",
        "root_inventory_id",
        "date_drawn",
    )


def rootless(specimen: DataFrame) -> DataFrame:
    """Specimens whose root is NULL (``null_root``) or names no row
    (``missing_root``)."""
    linked = with_root(specimen.select("id", "top_specimen_id"), specimen)
    return linked.where(F.col("root_id").isNull()).select(
        F.col("id").alias("specimen_id"),
        "top_specimen_id",
        F.when(F.col("top_specimen_id").isNull(), F.lit("null_root"))
        .otherwise(F.lit("missing_root"))
        .alias("reason"),
    )


def type_lookup(specimen_type: DataFrame) -> DataFrame:
    return specimen_type.select(
        F.col("id").alias("type_id"),
        F.col("name").alias("type_name"),
        F.col("name_short").alias("type_name_short"),
    )


def centre_lookup(center: DataFrame) -> DataFrame:
    return center.select(F.col("id").alias("centre_id"), F.col("name_short").alias("centre"))


def with_lookups(specimen_rows: DataFrame, specimen_type: DataFrame, center: DataFrame) -> DataFrame:
    """Inner lookups of type and current centre.

    Both lookups are small, fixed-size tables; Spark's size check turns these
    into broadcast joins, so the specimen side is not shuffled.
    """
    return specimen_rows.join(
        type_lookup(specimen_type), F.col("specimen_type_id") == F.col("type_id")
    ).join(centre_lookup(center), F.col("current_center_id") == F.col("centre_id"))


def specimen_lookups(specimen: DataFrame, specimen_type: DataFrame, center: DataFrame) -> DataFrame:
    rows = specimen.select("id", "specimen_type_id", "current_center_id")
    return with_lookups(rows, specimen_type, center).select(
        F.col("id").alias("specimen_id"), "type_name", "type_name_short", "centre"
    )


def subjects(collection_event: DataFrame, patient: DataFrame, study: DataFrame) -> DataFrame:
    """Visit → patient → study, resolved once per visit.

    Joining the visit-level tables first keeps the specimen table to a single
    join for all three.
    """
    return (
        collection_event.select(
            F.col("id").alias("visit_id"), F.col("patient_id").alias("visit_patient_id"), "visit_number"
        )
        .join(
            patient.select(
                F.col("id").alias("patient_id"), "pnumber", F.col("study_id").alias("patient_study_id")
            ),
            F.col("visit_patient_id") == F.col("patient_id"),
        )
        .join(
            study.select(F.col("id").alias("study_id"), F.col("name_short").alias("study")),
            F.col("patient_study_id") == F.col("study_id"),
        )
        .select("visit_id", "patient_id", "pnumber", "visit_number", "study")
    )


def hashed(subject: DataFrame) -> DataFrame:
    """``subject`` for a join with specimens, which then pass by a table of visits.

    A sort would hold all specimens of a visit in one task, and a pool visit
    has a large share of them.
    """
    return subject.hint("shuffle_hash")


def with_root_and_subject(specimen_rows: DataFrame, specimen: DataFrame, subject: DataFrame) -> DataFrame:
    """Attach the root's columns and the patient, visit and study of the root; both must exist.

    The roots look for their visits before the specimens join them.  Specimens
    share roots, so fewer and narrower rows are shuffled by visit.
    """
    named = specimen_rows.select(F.col("top_specimen_id").alias("named_id")).distinct()
    named_roots = roots(specimen).join(named, F.col("root_id") == F.col("named_id"), "left_semi")
    found = named_roots.join(hashed(subject), F.col("root_collection_event_id") == F.col("visit_id"))
    return specimen_rows.join(found, F.col("top_specimen_id") == F.col("root_id"))


def subject_via_own_visit(specimen: DataFrame, subject: DataFrame) -> DataFrame:
    """Patient, visit and study through the specimen's own visit."""
    return (
        specimen.select("id", "collection_event_id")
        .join(subject, F.col("collection_event_id") == F.col("visit_id"))
        .select(
            F.col("id").alias("specimen_id"), "collection_event_id", "pnumber", "visit_number", "study"
        )
    )


def subject_via_root(specimen: DataFrame, subject: DataFrame) -> DataFrame:
    """Patient, visit and study through the root's visit; the specimen's own
    visit is ignored."""
    linked = with_root(specimen.select("id", "top_specimen_id"), specimen, "inner")
    return linked.join(subject, F.col("root_collection_event_id") == F.col("visit_id")).select(
        F.col("id").alias("specimen_id"),
        "root_id",
        F.col("root_collection_event_id").alias("collection_event_id"),
        "pnumber",
        "visit_number",
        "study",
    )
