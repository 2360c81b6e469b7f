"""What the export holds, in numbers, and what it leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vialtrack.functions import export_storage
from vialtrack.operators.details import export_rows
from vialtrack.operators.lineage import centre_lookup, type_lookup, with_root
from vialtrack.sources.tables import Inventory


def stock_report(inv: Inventory) -> DataFrame:
    """Specimens, patients and volume by study, type and centre, with all subtotals.

    A column is null where a row totals over it.  Specimens are first summed up
    for each patient, type and centre.  A patient's few sums are then expanded
    into the subtotals together, where each subtotal counts the patient once, so
    that no task holds the patients of a subtotal.
    """
    single = export_rows(inv).groupBy("_specimen_id").agg(
        *(F.first(c).alias(c) for c in ("STUDY", "SPECIMEN_TYPE", "CENTER", "PNUMBER", "QUANTITY"))
    )
    quantity = F.col("QUANTITY").cast("decimal(30,10)")
    parts = single.groupBy("STUDY", "SPECIMEN_TYPE", "CENTER", "PNUMBER").agg(
        F.count(F.lit(1)).alias("n"), F.sum(quantity).alias("volume"), F.count_if(F.col("QUANTITY").isNull()).alias("open")
    )
    of_patient = parts.groupBy("PNUMBER").agg(
        F.collect_list(F.struct("STUDY", "SPECIMEN_TYPE", "CENTER", "n", "volume", "open")).alias("parts")
    )
    columns = {"study": "STUDY", "specimen_type": "SPECIMEN_TYPE", "centre": "CENTER"}

    def group(part: Column, level: int) -> Column:
        """What of ``part`` a row of this level shows; each of its bits is a column."""
        shown = (F.when(F.lit(bool(level >> k & 1)), part[source]).alias(c) for k, (c, source) in enumerate(columns.items()))
        return F.struct(F.lit(level).alias("level"), *shown)

    def amounts(of: Column, n: Column, volume: Column, unmeasured: Column, patients: int) -> Column:
        return F.struct(of.alias("of"), n.alias("n"), volume.alias("volume"), unmeasured.alias("open"), F.lit(patients).alias("patients"))

    def of_level(level: int) -> tuple[Column, Column]:
        """The sums of a patient's parts, and the subtotals in which the patient counts."""
        zero, none = F.lit(0).cast("long"), F.lit(None).cast("decimal(38,10)")
        groups = F.array_distinct(F.transform("parts", lambda part: group(part, level)))
        return (
            F.transform("parts", lambda part: amounts(group(part, level), part["n"], part["volume"], part["open"], 0)),
            F.transform(groups, lambda of: amounts(of, zero, none, zero, 1)),
        )

    summed, counted = zip(*map(of_level, range(2 ** len(columns))))
    counted = F.when(F.col("PNUMBER").isNotNull(), F.concat(*counted)).otherwise(F.array())
    rows = of_patient.select(F.inline(F.concat(*summed, counted)))
    return rows.groupBy("of").agg(
        F.sum("n").alias("specimens"), F.sum("patients").alias("patients"),
        F.sum("volume").cast("decimal(30,10)").alias("quantity"), F.sum("open").alias("unmeasured"),
    ).select(*(F.col(f"of.{c}").alias(c) for c in columns), "specimens", "patients", "quantity", "unmeasured")


def export_omissions(inv: Inventory) -> DataFrame:
    """Each reason why a specimen is not in the export: ``specimen_id``, ``inventory_id``, ``reason``.

    Where the way from a specimen over its root to visit, patient and study
    breaks, only the first missing link is named.
    """
    specimen = inv.specimen.select("id", "inventory_id", "top_specimen_id", "specimen_type_id", "current_center_id", "activity_status_id")
    rows = with_root(specimen, inv.specimen.withColumn("created_at", F.lit(None)))
    visits = (
        inv.collection_event.select(F.col("id").alias("visit_id"), "patient_id")
        .join(inv.patient.select(F.col("id").alias("known_patient"), "study_id"), F.col("patient_id") == F.col("known_patient"), "left")
        .join(inv.study.select(F.col("id").alias("known_study")), F.col("study_id") == F.col("known_study"), "left")
    )
    rows = rows.join(visits, F.col("root_collection_event_id") == F.col("visit_id"), "left")
    rows = rows.join(type_lookup(inv.specimen_type), F.col("specimen_type_id") == F.col("type_id"), "left")
    rows = rows.join(centre_lookup(inv.center), F.col("current_center_id") == F.col("centre_id"), "left")
    labels = inv.container.select(F.col("id").alias("box"), "label")
    placed = inv.specimen_position.select("specimen_id", "container_id").join(labels, F.col("container_id") == F.col("box"), "left")
    away = placed.groupBy(F.col("specimen_id").alias("away_id")).agg(F.bool_or(export_storage(F.col("label"))).alias("shown")).where("not shown")
    rows = rows.join(away, F.col("id") == F.col("away_id"), "left")
    reasons = F.array(
        F.when(~F.col("activity_status_id").eqNullSafe(1), "inactive"),
        F.when(F.col("type_id").isNull(), "unknown_type"),
        F.when(F.col("centre_id").isNull(), "unknown_centre"),
        F.when(F.col("away_id").isNotNull(), "ss_storage"),
        F.when(F.col("root_id").isNull(), "no_root").when(F.col("visit_id").isNull(), "no_visit")
        .when(F.col("known_patient").isNull(), "unknown_patient").when(F.col("known_study").isNull(), "unknown_study"),
    )
    return rows.select(F.col("id").alias("specimen_id"), "inventory_id", F.explode(F.array_compact(reasons)).alias("reason"))
