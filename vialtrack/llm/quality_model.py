"""Text quality by compression.

Two zstandard dictionaries are cut from labelled texts, one from good and one
from bad ones.  A text that compresses better with the good one reads like good
text.  A small logistic model, fitted on labelled texts that are in neither
dictionary, turns the normalised difference of the two compressed sizes into a
probability; how well a text compresses at all and its length tell it how much
the difference means.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.llm.staging import ship_package
from vialtrack.llm.word_hashes import utf8

THRESHOLD = 0.3
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the features in ``_features``; without dictionaries all texts score 1."""

    good: bytes = b""
    bad: bytes = b""
    mean: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()


def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)


def _features(column: pa.Array, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    data, offsets = utf8(column)
    raw, cuts = memoryview(data), offsets.tolist()
    sizes = np.array([[len(c.compress(raw[a:b])) for c in (good, bad)] for a, b in zip(cuts, cuts[1:])], float).reshape(-1, 2)
    length = np.diff(offsets) + 1.0
    gain = sizes[:, 1] - sizes[:, 0]
    return np.column_stack([gain / length, gain / sizes.sum(1), sizes.min(1) / length, np.log(length)])


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and scale of the features, and the weights of a ridge logistic regression on them."""
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights = np.zeros(x.shape[1])
    ridge = 0.1 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return mean, scale, weights


def train(docs: DataFrame, labels: DataFrame, sample: int = 2000, dictionary_size: int = 1 << 19) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    At most ``sample`` labelled documents of each class are used, those with
    the lowest hash of their id: two thirds give excerpts to the dictionaries
    of ``dictionary_size`` bytes at most, the rest calibrate the score.  Labels
    and texts that are null do not count.  With either class missing the model
    scores every text 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_quality"))
    known = known.where("_id is not null and _quality in (0, 1)").dropDuplicates(["_id"])
    known = known.withColumn("_hash", F.xxhash64("_id"))
    # 2 * sample ids at most, so they reach every task without moving texts.
    chosen = [known.where(F.col("_quality") == q).orderBy("_hash", "_id").limit(sample) for q in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")).where("_text is not null")
    rows = texts.join(chosen, "_id").withColumn("_part", F.pmod("_hash", F.lit(3)))

    # An excerpt per document, from a place that depends on its id.
    length = max(300, dictionary_size // max(1, sample))
    room = F.greatest(F.lit(1), F.length("_text") - length + 1)
    excerpt = F.substring("_text", (F.pmod(F.shiftright("_hash", 8), room) + 1).cast("int"), F.lit(length))
    found = rows.where("_part > 0").select("_quality", excerpt, "_hash").collect()
    bad, good = ("\n".join(x for _, _, x in sorted((h, q, t) for q, t, h in found if q == k)).encode()[:dictionary_size] for k in (0, 1))
    if not good or not bad:
        return QualityModel()

    shared = spark.sparkContext.broadcast((good, bad))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = [_compressor(x) for x in shared.value]
        for batch in batches:
            features = _features(batch.column("_text"), *pair)
            yield pa.RecordBatch.from_arrays([batch.column("_quality"), *map(pa.array, features.T)], names=["q", "a", "b", "c", "d"])

    measured = rows.where("_part = 0").select("_text", "_quality").mapInArrow(measure, "q int, a double, b double, c double, d double")
    table = np.array(sorted(measured.collect()), float).reshape(-1, 5)
    if len(set(table[:, 0])) < 2:
        return QualityModel()
    mean, scale, weights = _logistic(table[:, 1:], table[:, 0])
    return QualityModel(good, bad, tuple(mean), tuple(scale), tuple(weights))


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The model's probability, 0 to 1, that a text is good; null counts as empty."""
    if not model.good:
        return F.lit(1.0)
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        pair = _compressor(m.good), _compressor(m.bad)
        for column in columns:
            x = (_features(column, *pair) - m.mean) / m.scale
            yield pa.array(1 / (1 + np.exp(-np.clip(m.weights[0] + x @ np.array(m.weights[1:]), -30, 30))))

    return score(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more."""
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality_score(docs.sparkSession, model, F.col("text")) >= threshold)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document, with a model that never saw the labels of the held-out fifth."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
