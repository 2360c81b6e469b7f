"""Every state a table's rows have had, from ordered changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def history(table: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per state of each ``id``, with the changes between which it held.

    ``revision`` 0 is the row in ``table``; every change but ``delete`` makes the
    next one, also where no value differs.  ``valid_from`` is the ``change_id``
    that made the state, null for revision 0, and ``valid_to`` that of the id's
    next change, null if there is none.  Only rows that have changes are
    ordered; the others pass through.
    """
    first = changes.groupBy(F.col("id").alias("_id")).agg(F.min("change_id").alias("valid_to"))
    given = table.join(first, F.col("id") == F.col("_id"), "left").select(
        *table.columns, F.lit(0).alias("revision"), F.lit(None).cast("long").alias("valid_from"), "valid_to"
    )
    in_order = Window.partitionBy("id").orderBy("change_id")
    saved = F.col("op") != "delete"
    made = changes.select(
        *table.columns,
        saved.alias("_saved"),
        F.count_if(saved).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("revision"),
        F.col("change_id").alias("valid_from"),
        F.lead("change_id").over(in_order).alias("valid_to"),
    )
    return given.unionByName(made.where("_saved").drop("_saved"))


def as_of(states: DataFrame, change_id: int) -> DataFrame:
    """The table right after the change ``change_id``, from its ``history``."""
    made = F.col("valid_from").isNull() | (F.col("valid_from") <= change_id)
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > change_id)
    return states.where(made & lasts).drop("revision", "valid_from", "valid_to")


def extended(states: DataFrame, changes: DataFrame) -> DataFrame:
    """``history`` carried on with later changes; their ids follow all earlier ones.

    An id's revisions go on counting, also where it was deleted in between.
    """
    values = [c for c in states.columns if c not in ("revision", "valid_from", "valid_to")]
    later = history(states.select(*values).limit(0), changes)
    first = changes.groupBy(F.col("id").alias("_id")).agg(F.min("change_id").alias("_next"))
    closed = states.join(first, F.col("id") == F.col("_id"), "left").withColumn("valid_to", F.coalesce("valid_to", "_next")).drop("_id", "_next")
    last = states.groupBy(F.col("id").alias("_id")).agg(F.max("revision").alias("_last"))
    later = later.join(last, F.col("id") == F.col("_id"), "left")
    later = later.withColumn("revision", F.col("revision") + F.coalesce("_last", F.lit(0))).drop("_id", "_last")
    return closed.unionByName(later)
