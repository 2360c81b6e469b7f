"""Flat specimen rows: the pull details and the export rows.

Both read the same ten tables but differ on purpose:

==================  =====================  =========================
                    export                 pull details
==================  =====================  =========================
visit taken from    the root               the specimen itself
type column         ``name``               ``name_short``
unplaced specimens  kept                   kept here, dropped by the
                                           pulls' storage rule
==================  =====================  =========================

Joins run against the largest table once per key: lookups are broadcast,
visits are pre-joined with patients and studies, positions with containers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrack.functions import export_label, export_storage
from vialtrack.operators.lineage import hashed, subjects, with_lookups, with_root, with_root_and_subject
from vialtrack.operators.storage import positions, with_positions, with_positions_by_range, with_positions_of_few
from vialtrack.sources.tables import Inventory


def specimen_details(
    inv: Inventory,
    specimens: DataFrame | None = None,
    subject: DataFrame | None = None,
    root_how: str = "left",
    storage_how: str = "left",
) -> DataFrame:
    """Detail rows per specimen and position, subject from the specimen's own
    visit.

    ``specimens`` and ``subject`` may be narrowed by the caller (for example
    to requested patients) so that filters apply before the large joins;
    ``root_how``/``storage_how`` = ``"inner"`` drop rootless or unplaced rows
    early when the caller would drop them anyway.
    """
    spec = specimens if specimens is not None else inv.specimen
    base = spec.select(
        "id",
        "inventory_id",
        "activity_status_id",
        "top_specimen_id",
        "collection_event_id",
        "specimen_type_id",
        "current_center_id",
        "quantity",
    )
    rows = with_lookups(base, inv.specimen_type, inv.center)
    subject = subject if subject is not None else subjects(inv.collection_event, inv.patient, inv.study)
    rows = rows.join(hashed(subject), F.col("collection_event_id") == F.col("visit_id"))
    rows = with_root(rows, inv.specimen, root_how)
    storage = positions(inv.specimen_position, inv.container, inv.container_type).select(
        "specimen_id", "container_id", "container_label", "position_string", "top_container_type"
    )
    if storage_how == "inner":
        # The specimens that may be picked are fewer than the positions, which pass by them unsorted.
        rows = rows.hint("shuffle_hash").join(
            storage.withColumnRenamed("specimen_id", "position_specimen_id"),
            F.col("id") == F.col("position_specimen_id"),
        ).drop("position_specimen_id")
    else:
        rows = with_positions(rows, storage)
    return rows.select(
        F.col("id").alias("specimen_id"),
        "inventory_id",
        "activity_status_id",
        F.col("type_name_short").alias("specimen_type"),
        "root_inventory_id",
        "date_drawn",
        "pnumber",
        "visit_number",
        "study",
        "quantity",
        "centre",
        "container_id",
        "container_label",
        "position_string",
        "top_container_type",
    )


def export_rows(
    inv: Inventory, active_status: int = 1, specimens: DataFrame | None = None, width: int | None = None
) -> DataFrame:
    """Export rows without their row number.

    Active specimens with an existing root, type and centre, subject taken
    from the root's visit, SS storage dropped and unplaced specimens kept.
    Includes ``_container_id`` and ``_position`` for a stable row order.
    ``specimens`` may be some of the specimen rows; roots are always found.
    With ``width`` all specimens' rows come by ``_range`` of so many ids.
    """
    spec = inv.specimen
    base = (specimens if specimens is not None else spec).where(F.col("activity_status_id") == active_status).select(
        "id",
        "inventory_id",
        "top_specimen_id",
        "specimen_type_id",
        "current_center_id",
        "created_at",
        "quantity",
    )
    rows = base
    subject = subjects(inv.collection_event, inv.patient, inv.study)
    if width is None:
        rows = with_root(rows, spec, "inner").join(hashed(subject), F.col("root_collection_event_id") == F.col("visit_id"))
    else:
        rows = with_root_and_subject(rows, spec, subject)
    rows = rows.drop("visit_id", "visit_patient_id", "patient_id", "root_id", "root_collection_event_id", "top_specimen_id")
    if specimens is not None:
        rows = with_positions_of_few(rows, inv.specimen_position, inv.container, inv.container_type)
    else:
        storage = positions(inv.specimen_position, inv.container, inv.container_type).select(
            "specimen_id", "container_id", "container_label", "position_string", "top_container_type"
        )
        rows = with_positions(rows, storage) if width is None else with_positions_by_range(rows, storage, width)
    rows = with_lookups(rows.where(export_storage(F.col("container_label"))), inv.specimen_type, inv.center)
    return rows.select(
        *(["_range"] if "_range" in rows.columns else []),
        F.col("id").alias("_specimen_id"),
        F.col("container_id").alias("_container_id"),
        F.col("position_string").alias("_position"),
        F.col("inventory_id").alias("INVENTORY_ID"),
        F.col("type_name").alias("SPECIMEN_TYPE"),
        F.col("root_inventory_id").alias("SINVENTORY_ID"),
        F.col("study").alias("STUDY"),
        F.col("pnumber").alias("PNUMBER"),
        F.col("visit_number").alias("VNUMBER"),
        F.col("date_drawn").alias("DATE_DRAWN"),
        F.col("created_at").alias("CREATED_AT"),
        F.col("centre").alias("CENTER"),
        export_label(F.col("container_label"), F.col("position_string")).alias("POS_LABEL"),
        F.col("quantity").alias("QUANTITY"),
        F.col("top_container_type").alias("TOP_CONTAINER"),
        F.lit(None).cast("string").alias("COMMENT"),
    )
