"""Cohorts: restricting specimens to listed patients and one pick per visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrack.functions import day_text, report_label, strict_storage
from vialtrack.operators.details import specimen_details
from vialtrack.operators.filters import ACTIVE, COHORT_TYPES
from vialtrack.operators.lineage import subject_via_own_visit, subjects
from vialtrack.sources.requests import key_lists
from vialtrack.sources.tables import Inventory


def _pick(field: str):
    return F.col(f"_pick.{field}")


def cohort_keys(request_line: DataFrame) -> DataFrame:
    """(batch_id, cohort_pnumber): each cohort file's distinct patient numbers."""
    return key_lists(request_line, ("cohort",)).select(
        "batch_id", F.col("key").alias("cohort_pnumber")
    )


def cohort_specimens(inv: Inventory, cohorts: DataFrame) -> DataFrame:
    """Specimens of each cohort's patients, through the specimen's own visit.

    ``cohorts`` holds distinct keys per batch, so a repeated key adds no row.
    """
    subject = subjects(inv.collection_event, inv.patient, inv.study)
    own = subject_via_own_visit(inv.specimen, subject)
    return own.join(cohorts, F.col("pnumber") == F.col("cohort_pnumber")).select(
        "batch_id", "specimen_id", "pnumber"
    )


def first_specimen_per_visit(inv: Inventory) -> DataFrame:
    """Lowest specimen id per (patient number, visit number), any status.

    Two visits of a patient sharing a visit number form one group.  The
    aggregation is combined map-side, so a very large visit costs no more
    than a small one after the first stage.
    """
    subject = subjects(inv.collection_event, inv.patient, inv.study)
    own = subject_via_own_visit(inv.specimen, subject)
    return own.groupBy("pnumber", "visit_number").agg(
        F.min("specimen_id").alias("specimen_id"), F.count(F.lit(1)).alias("specimens")
    )


def cohort_visits(inv: Inventory, cohorts: DataFrame) -> DataFrame:
    """Visits (with patient and study) of the patients of any cohort."""
    wanted = cohorts.select(F.col("cohort_pnumber").alias("wanted")).distinct()
    return subjects(inv.collection_event, inv.patient, inv.study).join(
        wanted, F.col("pnumber") == F.col("wanted"), "left_semi"
    )


def cohort_pick_list(
    inv: Inventory,
    cohorts: DataFrame,
    types=COHORT_TYPES,
    status: int = ACTIVE,
    subject: DataFrame | None = None,
) -> DataFrame:
    """One stored specimen per cohort, patient and visit number, in any study.

    Candidates are active, rooted, of the given types and stored outside
    every SS container.  The pick is the lowest specimen id, then container
    id, then position (NULL first), taken with a ``min`` over a struct so the
    choice is a partial aggregate rather than a window over the whole visit.
    ``subject`` may be a precomputed (for example written) ``cohort_visits``.
    """
    if subject is None:
        subject = cohort_visits(inv, cohorts)
    spec = inv.specimen.where(F.col("activity_status_id") == status)
    details = specimen_details(
        inv, specimens=spec, subject=subject, root_how="inner", storage_how="inner",
    )
    details = details.where(
        F.col("specimen_type").isin(list(types)) & strict_storage(F.col("container_label"))
    )
    joined = details.join(cohorts, F.col("pnumber") == F.col("cohort_pnumber"))
    best = F.min(
        F.struct(
            "specimen_id",
            "container_id",
            "position_string",
            "inventory_id",
            "specimen_type",
            "centre",
            "date_drawn",
            "container_label",
            "top_container_type",
        )
    ).alias("_pick")
    picked = joined.groupBy("batch_id", "pnumber", "visit_number").agg(best)
    return picked.select(
        "batch_id",
        "pnumber",
        "visit_number",
        day_text(_pick("date_drawn")).alias("date_drawn"),
        _pick("specimen_id").alias("specimen_id"),
        _pick("inventory_id").alias("inventory_id"),
        _pick("specimen_type").alias("specimen_type"),
        _pick("centre").alias("centre"),
        report_label(_pick("container_label"), _pick("position_string")).alias("label"),
        _pick("top_container_type").alias("top_container_type"),
    )


def cohort_misses(inv: Inventory, cohorts: DataFrame, picks: DataFrame) -> DataFrame:
    """Cohort keys that got no pick, with the reason.

    ``unknown_patient`` when no patient has that number, otherwise
    ``no_stored_specimen`` (the patient has no specimen the pull may use).
    """
    known = inv.patient.select(F.col("pnumber").alias("known_pnumber")).distinct()
    picked = picks.select(F.col("batch_id").alias("picked_batch"), F.col("pnumber").alias("picked_pnumber")).distinct()
    missed = cohorts.join(
        picked,
        (F.col("batch_id") == F.col("picked_batch")) & (F.col("cohort_pnumber") == F.col("picked_pnumber")),
        "left_anti",
    )
    return missed.join(known, F.col("cohort_pnumber") == F.col("known_pnumber"), "left").select(
        "batch_id",
        F.col("cohort_pnumber").alias("pnumber"),
        F.when(F.col("known_pnumber").isNull(), F.lit("unknown_patient"))
        .otherwise(F.lit("no_stored_specimen"))
        .alias("reason"),
    )
