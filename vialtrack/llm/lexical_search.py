"""Ranking a whole corpus for many short texts at once.

The search runs in reverse: an index of the items' terms goes to every task, and
the term counts of each document stream through it.  Documents are never indexed.
Every task keeps the best documents of each item; these are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.llm.staging import ship_package, staged
from vialtrack.llm.top_rows import TopRows, best_of_tasks
from vialtrack.llm.word_hashes import SIGNS, distinct, hash_words, slices, utf8, word_spans

BEST = 10
#: How much a document's length counts against it, in percent.
LENGTH_SHARE = 75
#: Bytes of item text that tasks hold at once; more items take more passes over the corpus.
BLOCK_BYTES = 8 << 20
#: Scores computed at once.
CELLS = 1 << 21


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms, A-Z as a-z, and the index of each row's first one."""
    data, offsets = utf8(column)
    first, end, bounds = word_spans(data, offsets, SIGNS)
    return hash_words(data, first, end), bounds


class ItemIndex:
    """For every term of the items, the items that hold it and how often."""

    def __init__(self, texts: list[str]):
        terms, bounds = _terms(pa.array(texts, pa.large_string()))
        self.items = len(texts)
        self.terms = distinct(terms)
        item = np.repeat(np.arange(len(texts)), np.diff(bounds))
        pairs, self.times = np.unique(np.searchsorted(self.terms, terms) * max(1, self.items) + item, return_counts=True)
        term, self.item = np.divmod(pairs, max(1, self.items))
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.mask = np.uint64(2 ** max(16, math.ceil(math.log2(len(self.terms) + 1)) + 4) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.terms & self.mask] = True

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms per text; then text, term and count for every term of the items that a text holds."""
        terms, bounds = _terms(column)
        at = np.flatnonzero(self.maybe[terms & self.mask])
        place = np.searchsorted(self.terms, terms[at])
        known = np.zeros(len(at), bool)
        inside = place < len(self.terms)
        known[inside] = self.terms[place[inside]] == terms[at][inside]
        text = np.searchsorted(bounds, at[known], side="right") - 1
        pairs, times = np.unique(text * max(1, len(self.terms)) + place[known], return_counts=True)
        return np.diff(bounds), *np.divmod(pairs, max(1, len(self.terms))), times

    def scores(self, text: np.ndarray, term: np.ndarray, worth: np.ndarray, texts: int) -> np.ndarray:
        """Sum over common terms, ``texts`` x items, of ``worth`` times the term's count in the item."""
        held = self.start[term + 1] - self.start[term]
        entry = np.repeat(np.arange(len(term)), held)
        posting = np.arange(len(entry)) + np.repeat(self.start[term] - (np.cumsum(held) - held), held)
        out = np.zeros(texts * self.items, np.int64)
        np.add.at(out, text[entry] * self.items + self.item[posting], worth[entry] * self.times[posting])
        return out.reshape(texts, self.items)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents for every item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of any other than ASCII
    characters; A-Z count as a-z.  Scores are BM25 in whole numbers: rare terms
    count more, repeated ones less each time, and long documents need more of
    them.  Only scores above 0 are returned, ties by lower ``doc_id``.  All
    documents with a term count in the statistics.

    Texts that are null or without terms match nothing.  A document without an
    id counts in the statistics but is not ranked.  Repeated documents rank each;
    every row of ``items`` is an item of its own, also where ids repeat.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = None
    for part in range(blocks):
        block = [tuple(r) for r in wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == part).collect()]
        found = _ranked(spark, texts, [i for i, _ in block], ItemIndex([t for _, t in block]), best)
        result = found if result is None else result.union(found)
    return result


def _ranked(spark: SparkSession, texts: DataFrame, item_ids: list[int | None], index: ItemIndex, best: int) -> DataFrame:
    shared = spark.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for rows in slices(batch):
                length, text, term, times = index.counts(rows.column("text"))
                offsets = pa.array(np.searchsorted(text, np.arange(len(length) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, times)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(length), *lists], names=["doc_id", "length", "terms", "times"])

    counted = texts.mapInArrow(count, "doc_id long, length long, terms array<int>, times array<int>")
    counted = staged(counted.where("length > 0"), "term-counts")
    documents, length = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
    if not documents:
        length = 1
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    weights = np.zeros(len(index.terms), np.int64)
    weights[holding.column("term").to_numpy()] = [
        math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.column("n").to_pylist()
    ]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        top = TopRows(index.items, best)
        step = max(1, CELLS // max(1, index.items))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step)
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                terms, times = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                text = np.repeat(np.arange(len(ids)), np.diff(rows.column("terms").offsets.to_numpy()))
                size = 100 - LENGTH_SHARE + LENGTH_SHARE * rows.column("length").to_numpy() * documents // length
                worth = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * size[text]))
                scores = index.scores(text, terms, worth, len(ids)).T
                matter = scores >= np.maximum(top.enough, 1)[:, None]
                for item in np.flatnonzero(matter.any(1)):
                    top.offer(item, scores[item, matter[item]], ids[matter[item]])
        item, score, ids = top.rows()
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score), pa.array(ids)], names=["item", "score", "doc_id"])

    found = counted.where("doc_id is not null").mapInArrow(rank, "item long, score long, doc_id long")
    names = spark.createDataFrame(list(enumerate(item_ids)), "_item long, item_id long")
    ranked = best_of_tasks(found, ["item"], "score", "doc_id", best)
    return ranked.join(F.broadcast(names), F.col("item") == F.col("_item")).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, source: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{source}/benchmark.parquet"))
