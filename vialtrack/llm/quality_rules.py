"""Text quality rules as one Spark projection.

A table of measures and limits is compiled into plain column expressions, so a
corpus is judged in a single scan without shuffles or user functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for", "on", "a", "was", "by", "this",
    "der", "die", "und", "das", "von", "zu", "den", "mit", "ist", "ein", "des", "sich", "nicht", "für", "dem",
    "le", "la", "les", "et", "de", "des", "un", "une", "du", "que", "pour", "dans", "est", "pas", "au", "sur",
    "el", "los", "las", "y", "en", "una", "con", "por", "se", "del", "para", "es", "no", "su",
)

#: Measure -> lowest and highest value of a text worth keeping; None sets no limit.
LIMITS: Mapping[str, tuple[float | None, float | None]] = {
    "n_words": (50, None),
    "repeat_word_ratio": (None, 0.5),
    "mean_word_length": (2, 15),
    "symbol_ratio": (None, 0.1),
    "stop_word_ratio": (0.02, None),
    "dup_line_ratio": (None, 0.5),
}


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """The runs of anything but ASCII white space, in order."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def words_in_repeats(found: Column) -> Column:
    """How many words stand in three-word windows of which ``found``, the hashes of all in order, has two or more."""

    def covered(keys: Column) -> Column:
        # Once sorted by hash, equal windows are neighbours.
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["hash"] == b["hash"], F.lit(False))

        repeats = F.filter(keys, lambda k, i: same(k, F.get(keys, i - 1)) | same(k, F.get(keys, i + 1)))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
        return F.aggregate(
            F.sort_array(F.transform(repeats, lambda k: k["at"])),
            start,
            lambda s, p: F.struct((s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")),
            lambda s: s["n"],
        )

    placed = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at")))
    return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(bind(F.sort_array(placed), covered))


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more in the text."""

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
        )

    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: bind(windows(hashes), words_in_repeats))


def text_counts(text: Column) -> Column:
    """Counts of one text as a struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(text_words(text), lambda words: bind(lines, lambda kept: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        F.size(kept).cast("long").alias("n_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
    )))


def measures(n: Column) -> dict[str, Column]:
    """What ``LIMITS`` may name, from the ``text_counts`` of a text; ratios of an empty text are 0."""
    words = F.greatest(n["n_words"], F.lit(1))
    return {
        "n_words": n["n_words"],
        "repeat_word_ratio": n["n_repeat_words"] / words,
        "mean_word_length": n["word_chars"] / words,
        "symbol_ratio": n["n_symbols"] / F.greatest(n["word_chars"], F.lit(1)),
        "stop_word_ratio": n["n_stop_words"] / words,
        "dup_line_ratio": n["n_dup_lines"] / F.greatest(n["n_lines"], F.lit(1)),
    }


def within(values: Mapping[str, Column], limits: Mapping[str, tuple[float | None, float | None]]) -> Column:
    """True where every measure lies within its limits, which count as within."""
    verdict = F.lit(True)
    for name, (low, high) in limits.items():
        if low is not None:
            verdict = verdict & (values[name] >= low)
        if high is not None:
            verdict = verdict & (values[name] <= high)
    return verdict


def judge(docs: DataFrame, limits: Mapping[str, tuple[float | None, float | None]] = LIMITS) -> DataFrame:
    """``doc_id``, the counts of each text, and whether it is ``kept``."""
    counted = docs.select("doc_id", text_counts(F.col("text")).alias("n"))
    return counted.select("doc_id", "n.*", within(measures(F.col("n")), limits).alias("kept"))


def document_rules(spark: SparkSession, source: str) -> DataFrame:
    """The counts of every document and whether the quality rules keep it.

    ``base_failed`` marks texts that are too short or mostly repeat themselves.
    """
    judged = judge(spark.read.parquet(f"{source}/documents.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "n_lines", "n_stop_words",
    )
