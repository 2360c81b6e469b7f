"""Finding passages that several documents share.

Texts are cut where a rolling hash of the last bytes says so, not at fixed
places, so an insertion moves the cuts next to it only and a shared passage is
cut the same way wherever it stands.  Chunks with equal digests are equal; runs
of such chunks make up the shared passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialtrack.llm.staging import ship_package, staged
from vialtrack.llm.word_hashes import distinct, slices, utf8

#: The rolling hash proposes a cut every 24 bytes on average; one within 12 bytes of another proposal is dropped.
RATE, LEAST = 24, 12
#: Longer chunks are cut at this many bytes.
MOST = 1024
#: Words that a run of shared chunks must have.  The ends of a passage lie in chunks with other text, so a run
#: is up to some thirty words shorter than its passage.
WORDS = 16

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts end, in bytes; the end of a text always ends one.

    Whether there is a cut depends on the bytes just before it alone, so equal
    passages are cut alike from their first bytes on.
    """
    h = _GEAR[data]
    for step in (1, 2, 4, 8):
        # Each round doubles how many bytes the shifted sums reach back, up to 16.
        h[step:] += h[:-step] << np.uint32(step)
    # Bit 15 and those below depend on no more than these 16 bytes.
    proposed = np.flatnonzero((h & np.uint32(0xFFFF)) < 65536 // RATE) + 1
    # Within its first 16 bytes a text's hash still holds bytes of the text before.
    proposed = proposed[proposed - offsets[np.searchsorted(offsets, proposed, side="left") - 1] >= 16]
    ends = distinct(proposed[np.diff(proposed, prepend=-LEAST) >= LEAST], offsets[1:][np.diff(offsets) > 0])
    long = np.flatnonzero(np.diff(ends, prepend=0) > MOST)
    if len(long):
        begins = np.concatenate([[0], ends])[long]
        ends = distinct(ends, *(np.arange(a + MOST, b, MOST) for a, b in zip(begins, ends[long])))
    return ends


def chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``number`` in its text, ``digest`` and ``words`` (spaces in it) of every chunk, in bytes ``start`` to ``end``."""
    ship_package(docs.sparkSession)

    def cut(batches):
        for batch in batches:
            for rows in slices(batch):
                data, offsets = utf8(rows.column("text"))
                ends = chunk_ends(data, offsets)
                begins = np.concatenate([[0], ends])[:-1].astype(np.int64)
                row = np.searchsorted(offsets, begins, side="right") - 1
                first = np.searchsorted(begins, offsets[:-1])
                spaces = np.concatenate([[0], np.cumsum(data <= 32)])
                raw = memoryview(data)
                digests = np.fromiter(
                    (xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())), np.uint64, len(ends)
                )
                numbers = (np.arange(len(ends)) - first[row], begins - offsets[row], ends - offsets[row], spaces[ends] - spaces[begins])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), *(pa.array(x.astype(np.int32)) for x in numbers), pa.array(digests.view(np.int64))],
                    names=["doc_id", "number", "start", "end", "words", "digest"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, number int, start int, end int, words int, digest long")


def shared_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One row for each passage that a document shares with others.

    ``doc_id``, bytes ``start`` to ``end`` of the UTF-8 text, about how many
    ``words`` they have, and ``first_doc``, the lowest id among the documents
    that hold a chunk of it; there the passage may stay.  A digest of 64 bits
    names a chunk: a chance match of single chunks cannot make up a run.
    Passages repeated in one document only, and null or empty texts, have no row.
    """
    cut = staged(chunks(docs), "chunks")
    shared = cut.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("_last"))
    # Written first: Spark splits the chunks of a very common line among tasks only if no side is aggregated in the join's own stage.
    shared = staged(shared.where("first_doc < _last").drop("_last"), "shared-chunks")
    in_text = Window.partitionBy("doc_id").orderBy("number")
    found = cut.join(shared, "digest").withColumn("_run", F.col("number") - F.dense_rank().over(in_text))
    passages = found.groupBy("doc_id", "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min("first_doc").alias("first_doc")
    )
    return passages.where(F.col("words") >= words).drop("_run")


def document_passages(spark: SparkSession, source: str) -> DataFrame:
    """Every passage that a document shares with others."""
    return shared_passages(spark.read.parquet(f"{source}/documents.parquet"))
