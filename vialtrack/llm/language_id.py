"""The language of a text, by naive Bayes over hashed character n-grams.

Runs of one to four characters are hashed into a fixed number of buckets.  The
model is a matrix of the log-probability of every bucket in each language; a
text's score for a language is the sum over its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.llm.staging import ship_package
from vialtrack.llm.word_hashes import slices

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3, 4)
UNKNOWN = "und"
#: N-grams scored at once; longer texts are summed up over several steps.
STEP = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Language codes, their log-priors, and log-probabilities (buckets x languages)."""

    languages: tuple[str, ...]
    prior: np.ndarray
    matrix: np.ndarray


def _ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every n-gram of the lower-cased texts, in blocks."""
    column = pc.utf8_lower(pc.fill_null(column, ""))
    sizes = pc.utf8_length(column).to_numpy(zero_copy_only=False)
    points = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(points), STEP):
        window, rows = points[start : start + STEP + max(LENGTHS) - 1], row[start : start + STEP + max(LENGTHS) - 1]
        n = min(STEP, len(points) - start)
        value = np.zeros(n, np.uint64)
        for length in range(1, max(LENGTHS) + 1):
            n = min(n, len(window) - length + 1)
            value = (value[:n] + window[length - 1 : length - 1 + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            if length in LENGTHS:
                whole = rows[:n] == rows[length - 1 : length - 1 + n]
                yield rows[:n][whole], ((value ^ (value >> np.uint64(29)))[whole] >> np.uint64(20)).astype(np.int64) % BUCKETS


def train(docs: DataFrame, sample: int = 2000) -> LanguageModel:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``).

    N-grams are counted in the whole texts of about ``sample`` documents of a
    language, chosen by a hash of their id; how common a language is comes from
    all documents.  Rows with a null text or language do not count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = known.where("text is not null and lang is not null")
    sizes = sorted((r["lang"], r["count"]) for r in known.groupBy("lang").count().collect())
    languages = tuple(lang for lang, _ in sizes)
    place = {lang: k for k, lang in enumerate(languages)}
    # A threshold on the hash takes about the wanted number without sorting a language's documents.
    share = F.create_map(*(F.lit(x) for lang, n in sizes for x in (lang, min(1.0, sample / n)))) if sizes else F.lit(None)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000) if sizes else known

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for rows in slices(batch):
                lang = np.array([place[x] for x in rows.column("lang").to_pylist()])
                for row, bucket in _ngrams(rows.column("text")):
                    totals += np.bincount(lang[row] * BUCKETS + bucket, minlength=totals.size).reshape(totals.shape)
        lang, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(totals[lang, bucket])], names=["lang", "bucket", "n"])

    counts = chosen.select("text", "lang").mapInArrow(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.full((BUCKETS, len(languages)), 0.5)
    np.add.at(totals, (counts.column("bucket").to_numpy(), counts.column("lang").to_numpy()), counts.column("n").to_numpy())
    seen = np.array([n for _, n in sizes], float)
    return LanguageModel(languages, np.log(seen / seen.sum()), np.log(totals / totals.sum(0)).astype(np.float32))


def _posteriors(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Place of each text's likeliest language, and its probability."""
    totals = np.tile(model.prior, (len(column), 1))
    for row, bucket in _ngrams(column):
        if len(row):
            first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            totals[row[first]] += np.add.reduceat(model.matrix[bucket], first, dtype=np.float64)
    best = totals.argmax(1)
    return best, 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)


def with_language(docs: DataFrame, model: LanguageModel, text: Column) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability from 0 to 1.

    A text that is null or holds no letter gets ``und`` and 0, and so do all
    texts if the model knows no language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        for column in columns:
            best, score = np.full(len(column), len(model.languages)), np.zeros(len(column))
            letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            at = np.flatnonzero(letters)
            if len(at) and model.languages:
                done = 0
                for rows in slices(pa.RecordBatch.from_arrays([column.take(pa.array(at))], names=["text"])):
                    part = at[done : done + rows.num_rows]
                    best[part], score[part] = _posteriors(model, rows.column("text"))
                    done += rows.num_rows
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], names=["lang_pred", "score"])

    return docs.withColumn("_language", predict(text.cast("string"))).select(*docs.columns, "_language.*")


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose languages are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, with a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return with_language(rows, model, F.col("text")).drop("text")
