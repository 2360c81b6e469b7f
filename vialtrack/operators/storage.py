"""Where specimens are stored: positions, containers and storage rules.

Containers form a two-level tree: boxes point to their freezer through
``top_container_id`` and a freezer points to itself.  The storage side is
resolved once per position (position → container → top container → type)
before it meets the specimen table, so the large table joins it only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vialtrack.functions import (
    allow_listed_storage,
    export_label,
    export_storage,
    report_label,
    strict_storage,
)
from vialtrack.operators.numbering import id_range


def top_containers(container: DataFrame, container_type: DataFrame) -> DataFrame:
    """Every container with its top container's label and type name."""
    tops = container.select(
        F.col("id").alias("top_id"),
        F.col("label").alias("top_label"),
        F.col("container_type_id").alias("top_type_id"),
    )
    types = container_type.select(
        F.col("id").alias("type_id"), F.col("name_short").alias("top_container_type")
    )
    return (
        container.select(F.col("id").alias("container_id"), "label", "top_container_id")
        .join(tops, F.col("top_container_id") == F.col("top_id"), "left")
        .join(types, F.col("top_type_id") == F.col("type_id"), "left")
        .select("container_id", "label", "top_container_id", "top_label", "top_container_type")
    )


def positions(specimen_position: DataFrame, container: DataFrame, container_type: DataFrame) -> DataFrame:
    """Each stored position with its container label, top container type and
    both printed labels.  A missing container leaves its columns NULL."""
    boxes = top_containers(container, container_type).select(
        F.col("container_id").alias("box_id"),
        F.col("label").alias("container_label"),
        "top_container_type",
    )
    return (
        specimen_position.select(
            F.col("id").alias("position_id"), "specimen_id", "container_id", "position_string"
        )
        .join(boxes, F.col("container_id") == F.col("box_id"), "left")
        .select(
            "position_id",
            "specimen_id",
            "container_id",
            "container_label",
            "position_string",
            "top_container_type",
            export_label(F.col("container_label"), F.col("position_string")).alias("export_label"),
            report_label(F.col("container_label"), F.col("position_string")).alias("report_label"),
        )
    )


def with_positions(specimen_rows: DataFrame, placed: DataFrame, key: str = "id") -> DataFrame:
    """One row per specimen and position, or one row with NULL storage columns
    for a specimen that has none."""
    storage = placed.withColumnRenamed("specimen_id", "position_specimen_id")
    return specimen_rows.join(storage, F.col(key) == F.col("position_specimen_id"), "left").drop(
        "position_specimen_id"
    )


def with_positions_by_range(specimen_rows: DataFrame, placed: DataFrame, width: int) -> DataFrame:
    """As :func:`with_positions`, with ``_range`` of ``width`` specimen ids and the rows of a range together.

    Specimens and positions are shuffled once by range and meet there, so that
    work on whole ranges, such as numbering, needs no other shuffle.
    """
    columns = [c for c in placed.columns if c != "specimen_id"]
    places = placed.where("specimen_id is not null").select(F.col("specimen_id").alias("id"), F.struct(*columns).alias("_place"))
    both = specimen_rows.withColumn("_place", F.lit(None).cast(places.schema["_place"].dataType)).unionByName(places, allowMissingColumns=True)
    both = both.withColumn("_range", id_range(F.col("id"), width)).repartition("_range")
    own = F.collect_list("_place").over(Window.partitionBy("_range", "id"))
    rows = both.withColumn("_places", own).where("_place is null")
    rows = rows.select(*specimen_rows.columns, "_range", F.explode_outer("_places").alias("_place"))
    return rows.select(*specimen_rows.columns, "_range", *(F.col(f"_place.{c}").alias(c) for c in columns))


def with_positions_of_few(specimen_rows: DataFrame, specimen_position: DataFrame, container: DataFrame, container_type: DataFrame) -> DataFrame:
    """As :func:`with_positions`, for some of the specimens: only their own positions meet the containers."""
    places = specimen_position.select(F.col("specimen_id").alias("position_specimen_id"), "container_id", "position_string")
    boxes = top_containers(container, container_type).select(
        F.col("container_id").alias("box_id"), F.col("label").alias("container_label"), "top_container_type"
    )
    rows = specimen_rows.join(places, F.col("id") == F.col("position_specimen_id"), "left")
    rows = rows.join(boxes, F.col("container_id") == F.col("box_id"), "left").drop("position_specimen_id", "box_id")
    return rows.withColumn("export_label", export_label(F.col("container_label"), F.col("position_string")))


def _storage_rows(specimen_position: DataFrame, container: DataFrame) -> DataFrame:
    labels = container.select(F.col("id").alias("box_id"), F.col("label").alias("container_label"))
    return specimen_position.select("specimen_id", "container_id").join(
        labels, F.col("container_id") == F.col("box_id"), "left"
    ).drop("box_id")


def export_storage_filter(specimen: DataFrame, specimen_position: DataFrame, container: DataFrame) -> DataFrame:
    """Specimen rows kept by the export's rule (unplaced kept, SS dropped)."""
    rows = specimen.select(F.col("id").alias("sid")).join(
        _storage_rows(specimen_position, container),
        F.col("sid") == F.col("specimen_id"),
        "left",
    )
    return rows.where(export_storage(F.col("container_label"))).select(
        F.col("sid").alias("specimen_id"), "container_id", "container_label"
    )


def _placed_rows(specimen: DataFrame, specimen_position: DataFrame, container: DataFrame, rule) -> DataFrame:
    placed = _storage_rows(specimen_position, container).where(rule(F.col("container_label")))
    return placed.join(
        specimen.select(F.col("id").alias("sid")), F.col("specimen_id") == F.col("sid"), "left_semi"
    ).select("specimen_id", "container_id", "container_label")


def allow_listed_storage_filter(specimen, specimen_position, container) -> DataFrame:
    """Positions kept by the request pull's rule (SS dropped except listed
    boxes; unplaced and missing containers dropped)."""
    return _placed_rows(specimen, specimen_position, container, allow_listed_storage)


def strict_storage_filter(specimen, specimen_position, container) -> DataFrame:
    """Positions kept by the cohort pull's rule (every SS container dropped)."""
    return _placed_rows(specimen, specimen_position, container, strict_storage)


def unplaced(specimen: DataFrame, specimen_position: DataFrame, container: DataFrame) -> DataFrame:
    """Specimens with no position in an existing container, with their
    number of position rows."""
    per_specimen = (
        _storage_rows(specimen_position, container)
        .groupBy("specimen_id")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count("container_label").alias("placed"),
        )
    )
    return (
        specimen.select(F.col("id").alias("sid"))
        .join(per_specimen, F.col("sid") == F.col("specimen_id"), "left")
        .where(F.coalesce(F.col("placed"), F.lit(0)) == 0)
        .select(F.col("sid").alias("specimen_id"), F.coalesce(F.col("positions"), F.lit(0)).alias("positions"))
    )
