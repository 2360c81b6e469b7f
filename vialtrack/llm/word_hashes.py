"""Words and word shingles of Arrow text columns as 64-bit hashes, without per-word Python.

Words are runs of anything but ASCII white space.  Their hashes come from
running sums over the UTF-8 bytes, so a batch costs a few passes of numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; longer texts go through in several steps.
BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space, and ASCII signs that are neither letters nor digits.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240607)
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP = _powers(_BASE, BLOCK)
_DOWN = _powers(pow(_BASE, -1, 2**64), BLOCK)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers by which ``running_sums`` weighs words."""
    return _powers(_BASE, n)


def running_sums(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums of all words before each place, weighed by place: differences of them are hashes of stretches."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * weights[: len(words)], out=sums[1:])
    return sums


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(*arrays: np.ndarray) -> np.ndarray:
    """The values of all arrays in ascending order, each once.

    Sorting beats the hash table of ``np.unique`` many times over on such values.
    """
    values = np.sort(np.concatenate(arrays))
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = 2 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row's first byte; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and the index of each row's first word.

    ``between`` marks the bytes that separate words.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = np.diff(offsets) > 0
    edges = offsets[:-1][filled]
    opens[edges] = inside[edges + 1]
    edges = offsets[1:][filled] - 1
    closes[edges] = inside[edges + 1]
    first = np.flatnonzero(opens)
    return first, np.flatnonzero(closes) + 1, np.searchsorted(first, offsets)


def hash_words(data: np.ndarray, first: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of each word's bytes; with ``fold_case``, A-Z count as a-z."""
    table = _FOLDED if fold_case else _EXACT
    out = np.empty(len(first), np.uint64)
    done = 0
    while done < len(first):
        start = first[done]
        upto = max(done + 1, int(np.searchsorted(end, start + BLOCK, side="right")))
        size = int(end[upto - 1] - start)
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[start : start + size]] * up[:size], out=total[1:])
        a, b = first[done:upto] - start, end[done:upto] - start
        out[done:upto] = mix((total[b] - total[a]) * down[a])
        done = upto
    return out


def shingles(words: np.ndarray, bounds: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``length`` words, and the index of each row's first run.

    A row with fewer words has its whole sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], runs)
    last = np.repeat(bounds[1:], runs)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mix(out), starts


def text_shingles(column: pa.Array, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``shingles`` of the lower-cased (A-Z) words of a text column."""
    data, offsets = utf8(column)
    first, end, bounds = word_spans(data, offsets)
    return shingles(hash_words(data, first, end), bounds, length)
