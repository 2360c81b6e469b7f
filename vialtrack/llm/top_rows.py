"""The highest-scoring rows of many searches at once, in bounded memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOWEST = np.iinfo(np.int64).min


class TopRows:
    """For each of ``n`` searches the ``k`` best rows seen: highest score first, ties by lowest id."""

    def __init__(self, n: int, k: int):
        self.scores = np.full((n, k), LOWEST)
        self.ids = np.zeros((n, k), np.int64)

    @property
    def enough(self) -> np.ndarray:
        """The score each search's next row must reach to matter."""
        return self.scores[:, -1]

    def offer(self, search: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the rows that belong to the best ones of ``search``."""
        k = self.scores.shape[1]
        if len(scores) > 4 * k:
            # Ties with the k-th best score stay; their ids decide below.
            last = np.partition(scores, len(scores) - k)[len(scores) - k]
            scores, ids = scores[scores >= last], ids[scores >= last]
        scores = np.concatenate([self.scores[search], scores.astype(np.int64)])
        ids = np.concatenate([self.ids[search], ids])
        best = np.lexsort((ids, np.invert(scores)))[:k]
        self.scores[search], self.ids[search] = scores[best], ids[best]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search, score and id of every row kept."""
        search, place = np.nonzero(self.scores > LOWEST)
        return search, self.scores[search, place], self.ids[search, place]


def best_of_tasks(found: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The ``k`` best rows for each value of ``keys``, with their ``rank`` from 1.

    Tasks send ``k`` rows for each search at most, so a group has no more than
    that for every task.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
