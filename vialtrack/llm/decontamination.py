"""Finding benchmark items in a corpus, reordered ones too.

A document is compared with an item where both have the same run of words.
Greedy string tiling then covers the item: the longest run that both share and
that no earlier tile touches becomes the next tile, until none of five words is
left.  The share of the item's words under tiles tells a copy from a chance
phrase, in whatever order its parts stand.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.llm.staging import ship_package
from vialtrack.llm.word_hashes import BLOCK, SIGNS, distinct, hash_words, powers, running_sums, shingles, slices, utf8, word_spans

RUN = 5
COVERAGE = 0.5
#: Bytes of benchmark text that tasks hold at once; a larger benchmark takes more passes over the corpus.
BLOCK_BYTES = 32 << 20


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, without case and signs, and the index of each row's first word."""
    data, offsets = utf8(column)
    first, end, bounds = word_spans(data, offsets, SIGNS)
    return hash_words(data, first, end), bounds


def tile(size: int, text_size: int, matches: np.ndarray, run: int = RUN) -> np.ndarray:
    """Which words of an item greedy string tiling covers with words of a text.

    ``matches`` has a row (first word in the item, first word in the text,
    length) for each of the longest stretches that both share.
    """
    i, j, length = matches[np.lexsort((matches[:, 1], matches[:, 0], -matches[:, 2]))].T
    in_item, in_text = np.zeros(size, bool), np.zeros(text_size, bool)
    rest: list[tuple[int, int, int]] = []
    k = 0
    while k < len(i) or rest:
        if k == len(i) or rest and rest[0] < (-length[k], i[k], j[k]):
            n, a, b = heapq.heappop(rest)
            n = -n
        else:
            n, a, b = int(length[k]), int(i[k]), int(j[k])
            k += 1
        taken = in_item[a : a + n] | in_text[b : b + n]
        if taken.any():
            # What earlier tiles left of the match competes again, at its own length.
            free = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
            for x, y in zip(free[::2].tolist(), free[1::2].tolist()):
                if y - x >= run:
                    heapq.heappush(rest, (x - y, a + x, b + x))
            continue
        in_item[a : a + n] = in_text[b : b + n] = True
        # Matches whose part of the item has no free run left are of no more use; repetitive texts have many.
        marked = np.concatenate([[0], np.cumsum(in_item)])
        free_runs = np.concatenate([[0], np.cumsum(marked[run:] == marked[:-run])])
        i, j, length = i[k:], j[k:], length[k:]
        useful = free_runs[i + length - run + 1] > free_runs[i]
        i, j, length, k = i[useful], j[useful], length[useful], 0
    return in_item


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each range ``low`` to ``high`` and every number in it."""
    counts = high - low
    which = np.repeat(np.arange(len(low)), counts)
    return which, np.arange(len(which)) + (low - np.cumsum(counts) + counts)[which]


class _Index:
    """The word runs of a block of benchmark items.

    They are sorted by run and by the word before it.  Where that word is the same
    in a text, the shared stretch began earlier, so only its beginning is looked
    at: a word repeated a million times costs no more than other texts.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.words, self.bounds = _words(pa.array([t for _, t in items], pa.large_string()))
        runs, starts = shingles(self.words, self.bounds, RUN)
        item = np.repeat(np.arange(len(items)), np.diff(starts))
        whole = np.diff(self.bounds)[item] >= RUN
        at = (np.arange(len(runs)) - starts[item])[whole]
        runs, item = runs[whole], item[whole]
        self.known = distinct(self.words)
        before = np.where(at > 0, np.searchsorted(self.known, self.words[self.bounds[item] + at - 1]) + 1, 0)
        order = np.lexsort((before, runs))
        self.runs, self.item, self.at = runs[order], item[order], at[order]
        self.group = np.cumsum(np.concatenate([[0], self.runs[1:] != self.runs[:-1]])) if len(runs) else runs.astype(np.int64)
        self.keys = self.group * (len(self.known) + 1) + before[order]
        self.mask = np.uint64(2 ** max(16, math.ceil(math.log2(len(runs) + 1)) + 4) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.runs & self.mask] = True
        self.up = powers(max(BLOCK, len(self.words)) + 1)
        self.sums = running_sums(self.words, self.up)

    def _beginnings(self, words: np.ndarray, runs: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, item, and first word in both, of every longest shared stretch."""
        hits = np.flatnonzero(self.maybe[runs & self.mask])
        low, high = (np.searchsorted(self.runs, runs[hits], side=s) for s in ("left", "right"))
        hits, low, high = (x[high > low] for x in (hits, low, high))
        rows = np.searchsorted(starts, hits, side="right") - 1
        at = hits - starts[rows]
        before = words[np.maximum(bounds[rows] + at - 1, 0)]
        place = np.minimum(np.searchsorted(self.known, before), max(len(self.known) - 1, 0))
        same = (at > 0) & (self.known[place] == before) if len(hits) else np.zeros(0, bool)
        keys = self.group[low] * (len(self.known) + 1) + place + 1
        first = np.where(same, np.searchsorted(self.keys, keys, side="left"), high)
        after = np.where(same, np.searchsorted(self.keys, keys, side="right"), high)
        which, k = (np.concatenate(x) for x in zip(_expand(low, first), _expand(after, high)))
        return rows[which], self.item[k], self.at[k], at[which]

    def search(self, column: pa.Array, coverage: float) -> Iterator[tuple[int, int, float]]:
        """Row, item and covered share wherever that share is ``coverage`` or more."""
        words, bounds = _words(column)
        runs, starts = shingles(words, bounds, RUN)
        row, item, i, j = self._beginnings(words, runs, starts, bounds)
        if not len(row):
            return
        if len(words) >= len(self.up):
            self.up = powers(len(words) + 1)
        sums = running_sums(words, self.up)
        a, b = self.bounds[item] + i, bounds[row] + j
        # Karp-Rabin hashes of any stretch come from the running sums, so its end is found by halving.
        length, limit = np.full(len(a), RUN), np.minimum(self.bounds[item + 1] - a, bounds[row + 1] - b)
        while (length < limit).any():
            middle = (length + limit + 1) // 2
            equal = (self.sums[a + middle] - self.sums[a]) * self.up[b] == (sums[b + middle] - sums[b]) * self.up[a]
            length, limit = np.where(equal, middle, length), np.where(equal, limit, middle - 1)
        order = np.lexsort((item, row))
        row, item, matches = row[order], item[order], np.stack([i, j, length], axis=1)[order]
        edges = np.flatnonzero((row[1:] != row[:-1]) | (item[1:] != item[:-1])) + 1
        for x, y in zip([0, *edges], [*edges, len(row)]):
            r, k, shared = row[x], item[x], matches[x:y]
            size = int(self.bounds[k + 1] - self.bounds[k])
            ends = np.bincount(shared[:, 0], minlength=size + 1) - np.bincount(shared[:, 0] + shared[:, 2], minlength=size + 1)
            if np.count_nonzero(np.cumsum(ends)) >= coverage * size:
                share = float(tile(size, int(bounds[r + 1] - bounds[r]), shared).mean())
                if share >= coverage:
                    yield int(r), self.ids[k], share


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``item_id`` and ``coverage`` for every item of which a document holds that share or more.

    Case and signs do not count.  Items of fewer than five words are too short
    to tell from ordinary prose and match nothing; null texts neither.  The
    benchmark goes to the tasks in blocks of about ``block_bytes``, so it may
    be of any size.  Repeated rows give repeated matches.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        shared = spark.sparkContext.broadcast([tuple(r) for r in block.collect()])

        def search(batches, shared=shared):
            index = _Index(shared.value)
            for batch in batches:
                for rows in slices(batch):
                    hits = list(index.search(rows.column("text"), coverage))
                    ids = rows.column("doc_id").take(pa.array([r for r, _, _ in hits], pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([i for _, i, _ in hits], pa.int64()), pa.array([c for _, _, c in hits], pa.float64())],
                        names=["doc_id", "item_id", "coverage"],
                    )

        part = texts.mapInArrow(search, "doc_id long, item_id long, coverage double")
        found = part if found is None else found.union(part)
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    hits = benchmark_matches(docs, benchmark, coverage).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hits, F.col("doc_id") == F.col("_hit"), "left_anti")


def document_benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """Every document that holds most of a benchmark item, with the item."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return benchmark_matches(docs, spark.read.parquet(f"{source}/benchmark.parquet"))
