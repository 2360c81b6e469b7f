"""Gap-free row numbers over large tables without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task,
and over a skewed group sends the whole group to one task.  Instead:

1. range-partition the rows on (group, order) and sort within partitions, so
   partitions hold contiguous runs of the order and a hot group spans several
   partitions;
2. tag each row with ``monotonically_increasing_id``, whose high bits are the
   partition index and low bits the row's place in the partition;
3. count rows per (partition, group) — at most ``partitions`` × groups-per-
   partition rows — and turn the counts into offsets with a window over that
   small table;
4. number = offset of the row's partition within its group + its place among
   the group's rows in that partition.

The ranked rows are written once to a staging folder before step 3 and both
the counts and the numbered rows read them back, so they agree on one
partitioning: range boundaries are sampled, and a second evaluation of the
input could draw different ones.  The partition of a row is carried in its
``_seq`` value, not in how the staged files are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vialtrack.session import new_run_id, work_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_s_{k}"])
        cond = c if cond is None else cond & c
    return left.join(right, cond)


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    name: str = "row_number",
    partitions: int | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group (or over all rows) in ``order``.

    Ascending, NULLs first.  Ties take consecutive numbers in an unspecified
    order.  The result does not depend on how the input is split.  The
    ranked rows are written to ``staging`` (default: a fresh folder below
    the session's checkpoint folder) when this is called.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging = staging or work_path(spark, "numbering", new_run_id())
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_seq", F.monotonically_increasing_id())
        .write.mode("errorifexists")
        .parquet(staging)
    )
    ranked = (
        spark.read.parquet(staging)
        .withColumn("_part", F.shiftright("_seq", _ROW_BITS))
        .withColumn("_local", F.col("_seq").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    stats = ranked.groupBy("_part", *group).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    window = (Window.partitionBy(*group) if group else Window).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_before", F.coalesce(F.sum("_rows").over(window), F.lit(0)))
    stats = stats.select(
        *[F.col(k).alias(f"_s_{k}") for k in ("_part", *group)], "_first", "_before"
    )
    if not group:
        # One row per partition: the size bound is the partition count.
        stats = F.broadcast(stats)
    numbered = _null_safe_join(ranked, stats, ("_part", *group))
    number = F.col("_before") + F.col("_local") - F.col("_first") + F.lit(1)
    return numbered.withColumn(name, number).drop(
        "_seq", "_part", "_local", "_first", "_before", *[f"_s_{k}" for k in ("_part", *group)]
    )


def id_range(id_column: Column, width: int) -> Column:
    """Which range of ``width`` ids an id is in."""
    return F.floor(id_column / F.lit(width))


def number_by_id(
    df: DataFrame,
    id_column: str,
    ties: Sequence[str] = (),
    group: Sequence[str] = (),
    name: str = "row_number",
    width: int = 100_000,
    staging: str | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group (or over all rows) in order of a whole-number id, then ``ties``.

    Rows are ranked within ranges of ``width`` ids; the rows of a group's lower
    ranges, counted once per range, are added.  A range holds few rows per id,
    so no group comes into one task.  The rows are evaluated twice, for the
    counts with the id and group columns alone; with ``staging`` they are
    written there, ranked, when this is called, and evaluated once; the id and
    the ties have then done their work and are left out.  The counts are
    written too: Spark sees how small they are before it plans their
    join, and does not shuffle the rows again for it.  Rows that have a column
    ``_range`` already keep it.
    """
    keys = [*group, "_range"]
    ranged = df if "_range" in df.columns else df.withColumn("_range", id_range(F.col(id_column), width))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(id_column, *ties))
    ranked = ranged.withColumn("_local", local)
    if staging:
        ranked = ranked.drop(id_column, *ties)
        ranked.write.mode("errorifexists").option("compression", "zstd").parquet(f"{staging}/rows")
        ranged = ranked = df.sparkSession.read.schema(ranked.schema).parquet(f"{staging}/rows")
    before = (Window.partitionBy(*group) if group else Window).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys], F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    if staging:
        counts.write.mode("errorifexists").parquet(f"{staging}/counts")
        counts = df.sparkSession.read.schema(counts.schema).parquet(f"{staging}/counts")
    numbered = _null_safe_join(ranked, counts, keys)
    return numbered.withColumn(name, F.col("_before") + F.col("_local")).drop(
        "_range", "_local", "_before", *[f"_s_{k}" for k in keys]
    )


def dense_row_numbers(specimen: DataFrame) -> DataFrame:
    """Every specimen numbered 1..n in id order."""
    return number_rows(specimen.select(F.col("id").alias("specimen_id")), ["specimen_id"])
