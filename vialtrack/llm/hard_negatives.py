"""Hard negatives for training text embeddings.

A hard negative of an anchor is a row of another label that scores nearly as high
as a row of the anchor's own label.  Anchors close to one another score alike:
for a row of norm ``|x|`` the scores at two anchors differ by no more than the
distance between them times ``|x|``.  The anchors therefore form a spanning tree
along their shortest distances.  A row's score at a parent bounds its score at
the child, and only rows whose bounds reach into the window that the child still
looks for are scored there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrack.llm.staging import ship_package
from vialtrack.llm.top_rows import TopRows, best_of_tasks

POSITIVES = 5
NEGATIVES = 3
#: Negatives score this share of the positive's score, in percent.
WINDOW = (50, 95)
SCALE = 256
#: Anchors that tasks hold at once; more anchors take more passes over the rows.
BLOCK = 4096
#: Rows compared with all anchors of a block at once.
ROWS = 2048


def _vectors(batch: pa.RecordBatch | pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of whole numbers, of the rows whose components are all finite; short vectors end in zeros."""
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.ones(len(sizes), bool)
    whole[row[~np.isfinite(values)]] = False
    dense = np.zeros((len(sizes), sizes.max(initial=0)))
    dense[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch) else batch.column(c).to_numpy()
                   for c in ("id", "label"))
    return ids[whole], labels[whole], np.floor(scale * dense[whole])


class AnchorTree:
    """A spanning forest over anchors: each one's parent, and its distance to it.

    An anchor as far from its nearest neighbour as from the origin learns
    nothing from it and starts a tree of its own.
    """

    def __init__(self, vectors: np.ndarray):
        n = len(vectors)
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        self.distance = self.norms.copy()
        self.children: list[list[int]] = [[] for _ in range(n)]
        self.roots = []
        parent, left, order = np.full(n, -1), np.ones(n, bool), []
        for _ in range(n):
            node = int(np.argmin(np.where(left, self.distance, np.inf)))
            left[node] = False
            order.append(node)
            (self.roots if parent[node] < 0 else self.children[parent[node]]).append(node)
            squared = self.norms**2 + self.norms[node] ** 2 - 2 * (vectors @ vectors[node])
            # What rounding may have taken off is far below this share of the norms.
            away = np.sqrt(np.maximum(squared, 0)) + 1e-7 * (self.norms + self.norms[node])
            nearer = left & (away < self.distance)
            self.distance[nearer], parent[nearer] = away[nearer], node
        size = np.ones(n, int)
        for node in reversed(order):
            if parent[node] >= 0:
                size[parent[node]] += size[node]
        # The largest branch is pushed first and visited last, so few parents' bounds are held at once.
        for branch in self.children:
            branch.sort(key=lambda c: -size[c])
        self.scored = 0

    def scan(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every anchor the places of all ``rows`` that may score from ``low`` to ``high``, with their scores.

        Both limits are read when the anchor's turn comes, so a caller may
        narrow them meanwhile.
        """
        width = min(rows.shape[1], self.vectors.shape[1])
        rows = rows[:, :width]
        norms = np.linalg.norm(rows, axis=1)
        limit = norms.max(initial=0) * self.norms.max(initial=0)
        # The smallest type that holds every score and partial sum exactly.
        exact = np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else np.int64
        rows, vectors = rows.astype(exact), self.vectors[:, :width].astype(exact)
        for start in range(0, len(self.roots), 256):
            roots = self.roots[start : start + 256]
            for root, scores in zip(roots, vectors[roots] @ rows.T):
                self.scored += len(rows)
                near = np.flatnonzero((scores >= low[root]) & (scores <= high[root]))
                yield root, near, scores[near]
                stack = [(child, scores, scores) for child in self.children[root]]
                while stack:
                    node, least, most = stack.pop()
                    reach = norms * (self.distance[node] * (1 + 1e-6)) + 1
                    least, most = least - reach, most + reach
                    near = np.flatnonzero((most >= low[node]) & (least <= high[node]))
                    scores = rows[near] @ vectors[node]
                    self.scored += len(near)
                    least[near] = most[near] = scores
                    yield node, near, scores
                    stack += [(child, least, most) for child in self.children[node]]


def _search(tree: AnchorTree, anchors: tuple[np.ndarray, np.ndarray], same_label: bool, low: np.ndarray, high: np.ndarray,
            k: int, scale: int, batches: Iterator[pa.RecordBatch]) -> TopRows:
    """The ``k`` best rows in each window ``low`` to ``high`` (anchors x windows) over all ``batches``."""
    anchor_ids, anchor_labels = anchors
    windows = low.shape[1]
    best = TopRows(low.size, k)
    least, most = low.min(1), high.max(1)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            ids, labels, vectors = _vectors(batch.slice(start, ROWS), scale)
            for anchor, near, scores in tree.scan(vectors, least, most):
                if same_label:
                    fits = (labels[near] == anchor_labels[anchor]) & (ids[near] != anchor_ids[anchor])
                else:
                    fits = labels[near] != anchor_labels[anchor]
                near, scores = near[fits], scores[fits]
                if not len(near):
                    continue
                for w in range(windows):
                    search = anchor * windows + w
                    inside = (scores >= max(low[anchor, w], best.scores[search, -1])) & (scores <= high[anchor, w])
                    if inside.any():
                        best.offer(search, scores[inside], ids[near[inside]])
                of_anchor = slice(anchor * windows, (anchor + 1) * windows)
                least[anchor] = np.maximum(low[anchor], best.enough[of_anchor]).min()
    return best


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """The best-scoring ``negatives`` for each of the first ``positives`` of every anchor.

    Both tables have ``vec_id``, ``embedding`` and ``label``.  A component x
    counts as the whole number ``floor(scale * x)``; a score is the inner product
    of two vectors.  An anchor's positives are the rows of its label with other
    ids that score highest; its negatives those of other labels that score
    between the two percentages of ``window`` of the positive's score.  Ties go
    to the lower id.  Columns: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id or label, a null vector, or a component that is null or
    not finite take no part.  Vectors of different lengths are compared over the
    components that both have.  Repeated rows count each; repeated anchors once.
    An anchor without positives, or a positive without negatives, has no row.
    Scores have to fit into 64 bits.

    Anchors reach the tasks in blocks of ``block``, every block against all rows.
    """
    spark = rows.sparkSession
    ship_package(spark)

    def plain(df: DataFrame) -> DataFrame:
        label = F.when(F.col("label").isNotNull(), F.xxhash64("label"))
        vector = F.col("embedding").cast("array<double>")
        return df.select(F.col("vec_id").cast("long").alias("id"), label.alias("label"), vector.alias("vector")).dropna()

    found = plain(rows)
    chosen = plain(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    blocks = max(1, math.ceil(chosen.count() / block))
    schema = "anchor long, slot int, score long, id long"
    result = None
    for part in range(blocks):
        ids, labels, vectors = _vectors(chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == part).orderBy("id").toArrow(), scale)
        shared = spark.sparkContext.broadcast((AnchorTree(vectors), (ids, labels)))

        def search(low, high, k, same_label, shared=shared):
            def run(batches):
                tree, keys = shared.value
                place, scores, row_ids = _search(tree, keys, same_label, low, high, k, scale, batches).rows()
                anchor, slot = np.divmod(place, low.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[0][anchor]), pa.array(slot.astype(np.int32)), pa.array(scores), pa.array(row_ids)],
                    names=["anchor", "slot", "score", "id"],
                )

            return best_of_tasks(found.mapInArrow(run, schema), ["anchor", "slot"], "score", "id", k)

        everything = np.full((len(ids), 1), float("inf"))
        own = search(-everything, everything, positives, True).toArrow()
        at = np.searchsorted(ids, own.column("anchor").to_numpy()), own.column("rank").to_numpy() - 1
        score = own.column("score").to_numpy()
        low, high = (np.full((len(ids), positives), fill) for fill in (float("inf"), -float("inf")))
        # No whole number lies between the percentages of a score below zero.
        low[at], high[at] = -(-window[0] * score // 100), window[1] * score // 100
        pairs = spark.createDataFrame(own.select(["anchor", "rank", "id", "score"]).rename_columns(["_anchor", "_rank", "positive_id", "positive_score"]))
        rivals = search(low, high, negatives, False)
        rivals = rivals.join(F.broadcast(pairs), (F.col("anchor") == F.col("_anchor")) & (F.col("slot") == F.col("_rank") - 1))
        rivals = rivals.select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        )
        result = rivals if result is None else result.union(rivals)
    return result
