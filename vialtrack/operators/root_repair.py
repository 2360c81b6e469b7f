"""Finding each specimen's root by its parents, and repairing stored root pointers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrack.sinks import staged


def true_roots(specimen: DataFrame) -> DataFrame:
    """``specimen_id``, ``stored_root_id``, ``root_id`` and ``steps_up`` of every specimen.

    Each round doubles how far up a specimen has looked, so a chain of n
    parents takes about log2(n) rounds, and only specimens that have not
    arrived take part.  A path that ends at a missing id has no root.  A round
    in which none arrives leaves only paths that run in circles, which have
    none either.
    """
    parent = F.col("parent_specimen_id")
    links = specimen.select(
        F.col("id").alias("specimen_id"),
        F.col("top_specimen_id").alias("stored_root_id"),
        F.coalesce(parent, "id").alias("root_id"),
        parent.isNotNull().cast("int").alias("steps_up"),
        parent.isNull().alias("arrived"),
    )
    done, climbing = [links.where("arrived")], links.where("not arrived")
    waiting = climbing.count()
    while waiting:
        known = reduce(DataFrame.union, [*done, climbing]).select(
            F.col("specimen_id").alias("at"), F.col("root_id").alias("next"), F.col("steps_up").alias("more"), F.col("arrived").alias("there")
        )
        moved = staged(
            climbing.join(known, F.col("root_id") == F.col("at"), "left").select(
                "specimen_id", "stored_root_id", F.col("next").alias("root_id"), (F.col("steps_up") + F.col("more")).alias("steps_up"),
                F.coalesce("there", F.lit(True)).alias("arrived"),
            ),
            "roots",
        )
        done, climbing = [*done, moved.where("arrived")], moved.where("not arrived")
        before, waiting = waiting, climbing.count()
        if waiting == before:
            break
    circles = climbing.withColumn("root_id", F.lit(None).cast("long"))
    found = reduce(DataFrame.union, [*done, circles])
    return found.withColumn("steps_up", F.when(F.col("root_id").isNotNull(), F.col("steps_up"))).drop("arrived")


def wrong_roots(specimen: DataFrame) -> DataFrame:
    """Specimens whose stored root is null, names no specimen, or is not their true root."""
    found = true_roots(specimen)
    stored, root = F.col("stored_root_id"), F.col("root_id")
    wrong = found.where(root.isNotNull() & ~stored.eqNullSafe(root))
    ids = specimen.select(F.col("id").alias("known_id"))
    lost = found.where(root.isNull()).join(ids, stored == F.col("known_id"), "left_anti")
    return wrong.union(lost)


def repaired(specimen: DataFrame, wrong: DataFrame) -> DataFrame:
    """``specimen`` with every root found by ``wrong_roots`` as its ``top_specimen_id``."""
    fixes = wrong.where("root_id is not null").select(F.col("specimen_id").alias("fixed_id"), "root_id")
    rows = specimen.join(fixes, F.col("id") == F.col("fixed_id"), "left")
    return rows.withColumn("top_specimen_id", F.coalesce("root_id", "top_specimen_id")).select(*specimen.columns)
