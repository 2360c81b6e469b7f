"""Mixing the sources of a corpus to target weights.

Documents stand in random order within their source.  A running total of their
words, computed over range-sorted partitions, tells where each source's budget
ends.  A budget above the source's size repeats it: whole passes first, then
documents up to the one whose end is nearest to the budget, so no text is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.llm.staging import running_total, staged

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _by_source() -> list[Column]:
    return [F.col("source").isNull(), F.col("source")]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: its ``source_size``, its ``target`` and ``_start``, the words of all sources before it.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null
    last, take the ``weights`` in turn.  The targets add up to the size of the
    whole corpus.  None exceeds ``max_passes`` times its source; what is over
    goes to the other sources by weight, until no target is too high.
    """
    sources = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ranked = running_total(sources.withColumn("_one", F.lit(1)), _by_source(), "_one", "_place")
    ranked = running_total(ranked, _by_source(), "source_size", "_start")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("_weight", weight.cast("double"))
    limit = F.col("source_size") * float(max_passes)

    level, full = 0.0, -1
    while True:
        over = limit <= F.col("_weight") * level
        spent, weight_left, n = ranked.agg(
            F.sum(F.col("source_size") - F.when(over, limit).otherwise(0.0)),
            F.sum(F.when(~over, F.col("_weight"))),
            F.count_if(over),
        ).first()
        if n == full or not weight_left:
            break
        level, full = spent / weight_left, n
    target = F.least(limit, F.col("_weight") * level)
    return ranked.select("source", "source_size", "_start", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents with ``doc_id``, ``source`` and ``size``.

    ``taken`` is how many of a document's words the mix holds, repeats counted,
    and always a multiple of its size.  A source's words miss its target by half
    a document at most.  Every row counts as a document of its own, repeated
    rows too, and those of size 0 or null take nothing.  The same rows and
    ``seed`` always give the same mix.
    """
    targets = source_targets(docs.select("source", "size"), weights, max_passes)
    key = F.xxhash64(F.lit(seed), "doc_id")
    placed = running_total(docs, [*_by_source(), key, F.col("doc_id")], "size", "_at")
    targets = targets.withColumnRenamed("source", "_source")
    placed = placed.join(targets, placed["source"].eqNullSafe(targets["_source"]))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - (F.col("_at") - F.col("_start"))
    # The last pass takes a document if its end is nearer to the budget than its start.
    taken = (passes + (F.col("size") <= 2 * rest).cast("int")) * F.col("size")
    return placed.withColumn("taken", taken.cast("long")).drop("_source", "_start", "_at")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                  seed: int = 1) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    Each stands there, whole, as often as it is taken.  Documents without words,
    null texts too, have no share in a budget and are left out.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "source", "text")]
    rows = docs.select(
        "doc_id", "source", "text", word_count(F.col("text")).alias("size"), F.struct(F.lit(0).alias("_"), *others).alias("others")
    )
    mix = mix_sources(rows, weights, max_passes, seed).where("taken > 0")
    copies = (F.col("taken") / F.col("size")).cast("int")
    mix = mix.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    return mix.select(*(F.col(f"others.`{c}`") if c in others else F.col(c) for c in docs.columns))


def document_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")
