"""Later changes of a table, and what they alter in rows derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vialtrack.operators.details import export_rows
from vialtrack.sinks import staged
from vialtrack.sources.tables import Inventory


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` after the last change of each id: ``delete`` removes the row, anything else saves it."""
    values = [c for c in table.columns if c != "id"]
    last = changes.groupBy("id").agg(F.max_by(F.struct("op", *values), "change_id").alias("last"))
    saved = last.where(F.col("last.op") != "delete").select(
        *(F.col("id") if c == "id" else F.col(f"last.{c}").alias(c) for c in table.columns)
    )
    changed = changes.select(F.col("id").alias("changed_id"))
    return table.join(changed, F.col("id") == F.col("changed_id"), "left_anti").unionByName(saved)


def changed_inventory(inv: Inventory) -> Inventory:
    """The inventory with the later changes of specimens and positions applied."""
    return inv.replace(
        specimen=apply_changes(inv.specimen, inv.specimen_change),
        specimen_position=apply_changes(inv.specimen_position, inv.specimen_position_change),
    )


def affected_inventory_ids(before: Inventory, after: Inventory) -> DataFrame:
    """Inventory ids whose export rows may differ: the specimen, its root or one of its positions has a change."""
    specimens = before.specimen_change.select(F.col("id").alias("touched"))
    moved = before.specimen_position_change.select(F.col("id").alias("moved"))
    places = before.specimen_position.join(moved, F.col("id") == F.col("moved"), "left_semi").select("specimen_id")
    places = places.union(before.specimen_position_change.select("specimen_id"))
    own = specimens.union(places).distinct()
    found = [
        side.specimen.join(ids, F.col(column) == F.col("touched"), "left_semi").select("inventory_id")
        for side in (before, after)
        for column, ids in (("id", own), ("top_specimen_id", specimens))
    ]
    return found[0].union(found[1]).union(found[2]).union(found[3]).distinct()


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of every ``key`` whose rows differ, with ``change``: added, removed or changed.

    Repeated rows count and nulls are equal.  Rows are those of ``after``, or
    of ``before`` where the key is gone.  One shuffle by ``key`` serves both
    the comparison of rows and that of keys.
    """
    sides = before.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(
        after.withColumns({"_old": F.lit(0), "_new": F.lit(1)})
    )
    rows = sides.repartition(key).groupBy(*before.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    of_key = Window.partitionBy(key)
    rows = rows.select(
        "*",
        F.max(F.col("_old") != F.col("_new")).over(of_key).alias("_differs"),
        (F.sum("_old").over(of_key) > 0).alias("_was"),
        (F.sum("_new").over(of_key) > 0).alias("_is"),
    ).where("_differs")
    change = F.when(~F.col("_was"), "added").when(~F.col("_is"), "removed").otherwise("changed")
    copies = F.when(F.col("_is"), F.col("_new")).otherwise(F.col("_old")).cast("int")
    return rows.select(change.alias("change"), *before.columns, F.explode(F.array_repeat(F.lit(1), copies)).alias("_copy")).drop("_copy")


def export_changes(inv: Inventory) -> DataFrame:
    """How the export rows differ once the later changes are applied.

    Only specimens that a change can reach are exported again, so the work
    beyond a scan grows with the changes, not with the inventory.
    """
    after = changed_inventory(inv)
    affected = staged(affected_inventory_ids(inv, after).select(F.col("inventory_id").alias("affected")), "affected")
    rows = []
    for side in (inv, after):
        some = side.specimen.join(affected, F.col("inventory_id") == F.col("affected"), "left_semi")
        rows.append(export_rows(side, specimens=some).drop("_specimen_id", "_container_id", "_position"))
    return row_changes(*rows, key="INVENTORY_ID")


def affected_specimens(inv: Inventory) -> DataFrame:
    """``affected_id`` of all specimens whose export rows the changes may alter.

    These are changed specimens, aliquots of changed roots, and specimens whose
    positions changed.  An aliquot given another root is itself changed, so the
    tables as they stood before the changes are enough.
    """
    changed = inv.specimen_change.select(F.col("id").alias("affected_id"))
    moved = inv.specimen_position_change.select(F.col("id").alias("moved"), "specimen_id")
    aliquots = inv.specimen.join(changed, F.col("top_specimen_id") == F.col("affected_id"), "left_semi").select("id")
    left = inv.specimen_position.select("id", F.col("specimen_id").alias("of")).join(moved, F.col("id") == F.col("moved"), "left_semi").select("of")
    return changed.union(aliquots).union(left).union(moved.select("specimen_id")).distinct()
