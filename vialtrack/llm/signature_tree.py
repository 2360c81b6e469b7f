"""Finding similar sets with a tree of signatures.

A set's signature is a bitmap with one bit for each hashed element.  Nodes of
the tree hold the OR of the signatures below and the range of set sizes.  Two
trees are walked together: a pair of nodes is left out when even the largest
overlap that their signatures allow is too small for any two sets below them,
or when all sets below are already linked with each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Sets in a leaf, whose signatures are compared all at once.
LEAF = 16


@dataclass
class _Node:
    low: int
    high: int
    bits: np.ndarray
    smallest: int
    largest: int
    excess: int  # elements of a set that share a bit with others of it, at most
    parts: tuple["_Node", "_Node"] | None


class SimilarSets:
    """Links sets of which the common part is ``percent`` of all their elements or more.

    ``sets`` are sorted arrays of distinct hashes.  Only the links needed to
    connect what belongs together are made, each checked on the sets themselves.
    """

    def __init__(self, sets: list[np.ndarray], percent: int = 75):
        self.sets, self.percent = sets, percent
        self.group = np.arange(len(sets))
        self.sizes = np.array([len(s) for s in sets])
        width = max(256, min(1 << 16, 1 << int(4 * self.sizes.max()).bit_length()))
        row = np.zeros(width, bool)
        self.bits = np.empty((len(sets), width // 64), np.uint64)
        for i, s in enumerate(sets):
            places = (s & np.uint64(width - 1)).astype(np.int64)
            row[places] = True
            self.bits[i] = np.packbits(row).view(np.uint64)
            row[places] = False
        self.excess = self.sizes - np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        self.links: list[tuple[int, int]] = []

    def _tree(self, order: np.ndarray, low: int, high: int) -> _Node:
        parts = None
        if high - low > LEAF:
            middle = (low + high) // 2
            parts = self._tree(order, low, middle), self._tree(order, middle, high)
            bits = parts[0].bits | parts[1].bits
        else:
            bits = np.bitwise_or.reduce(self.bits[order[low:high]], axis=0)
        sizes = self.sizes[order[low:high]]
        return _Node(low, high, bits, int(sizes.min()), int(sizes.max()), int(self.excess[order[low:high]].max()), parts)

    def _ordered(self, members: np.ndarray) -> np.ndarray:
        """Members with the same lowest element stand together, as similar sets often do."""
        return members[np.lexsort((self.sizes[members], [self.sets[i][0] for i in members]))]

    def join(self, left: np.ndarray, right: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Links between the sets numbered ``left`` and ``right``, or among ``left``."""
        self.left = self._ordered(left)
        first = self._tree(self.left, 0, len(left))
        self.right = self.left if right is None else self._ordered(right)
        if right is None:
            self._within(first)
        else:
            self._between(first, self._tree(self.right, 0, len(right)))
        return self.links

    def _within(self, node: _Node) -> None:
        if node.parts:
            self._within(node.parts[0])
            self._within(node.parts[1])
            self._between(*node.parts)
        else:
            self._leaves(node, node)

    def _between(self, x: _Node, y: _Node) -> None:
        if x.largest * 100 < y.smallest * self.percent or y.largest * 100 < x.smallest * self.percent:
            return
        common = int(np.bitwise_count(x.bits & y.bits).sum(dtype=np.int64)) + min(x.excess, y.excess)
        if common * (100 + self.percent) < self.percent * (x.smallest + y.smallest):
            return
        groups = self.group[self.left[x.low : x.high]]
        if (groups == groups[0]).all() and (self.group[self.right[y.low : y.high]] == groups[0]).all():
            return
        if not x.parts and not y.parts:
            self._leaves(x, y)
        elif x.parts and (not y.parts or x.high - x.low >= y.high - y.low):
            for part in x.parts:
                self._between(part, y)
        else:
            for part in y.parts:
                self._between(x, part)

    def _leaves(self, x: _Node, y: _Node) -> None:
        a, b = self.left[x.low : x.high], self.right[y.low : y.high]
        shared = np.bitwise_count(self.bits[a][:, None] & self.bits[b][None]).sum(2, dtype=np.int64)
        most = shared + np.minimum(self.excess[a][:, None], self.excess[b][None])
        enough = most * (100 + self.percent) >= self.percent * (self.sizes[a][:, None] + self.sizes[b][None])
        for i, j in zip(*np.nonzero(enough)):
            self._link(int(a[i]), int(b[j]))

    def _link(self, i: int, j: int) -> None:
        if self.group[i] == self.group[j]:
            return
        common = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
        if common * (100 + self.percent) >= self.percent * int(self.sizes[i] + self.sizes[j]):
            self.group[self.group == self.group[j]] = self.group[i]
            self.links.append((i, j))
