"""Coverage of benchmark items against tiling word by word, and texts of one word repeated."""

import random
import time

import numpy as np
import pyarrow as pa

from vialtrack.llm.decontamination import RUN, _Index


def covered(item, text):
    """Share of ``item`` under tiles: again and again the longest shared stretch that no tile touches."""
    in_item, in_text = [False] * len(item), [False] * len(text)
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and not (in_item[i + n] or in_text[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < RUN:
            return sum(in_item) / len(item)
        in_item[i : i + n] = in_text[j : j + n] = [True] * n


def test_coverage_equals_plain_tiling():
    """Made-up texts of few different words, which share many overlapping stretches."""
    rnd = random.Random(5)
    items = [[rnd.choice("ab" if k % 2 else "abcd") for _ in range(rnd.randint(0, 24))] for k in range(14)]
    texts = [[rnd.choice("ab" if k % 3 else "abcd") for _ in range(rnd.randint(0, 40))] for k in range(24)]
    texts += [items[0][12:] + ["z"] + items[0][:12], ["a"] * 30, items[1], None, []]
    index = _Index([(k, " ".join(item)) for k, item in enumerate(items)])
    column = pa.array([None if t is None else " ".join(t) for t in texts], pa.large_string())
    got = {(r, k): share for r, k, share in index.search(column, 0.3)}
    expected = {(r, k): covered(item, t) for r, t in enumerate(texts) if t for k, item in enumerate(items) if item}
    expected = {pair: share for pair, share in expected.items() if share >= 0.3}
    assert len(expected) > 50 and got.keys() == expected.keys()
    assert np.allclose([got[p] for p in expected], list(expected.values()))


def test_a_word_repeated_a_million_times():
    index = _Index([(k, "word " * (100 + k)) for k in range(3)] + [(9, "word " * 40 + "other " * 60)])
    began = time.monotonic()
    found = {k: share for _, k, share in index.search(pa.array(["word " * 1_000_000], pa.large_string()), 0.3)}
    assert found == {0: 1.0, 1: 1.0, 2: 1.0, 9: 0.4}
    assert time.monotonic() - began < 60


def test_no_items_and_no_texts():
    assert not list(_Index([]).search(pa.array(["some words of a text here"], pa.large_string()), 0.5))
    assert not list(_Index([(1, "too short")]).search(pa.array(["too short", None], pa.large_string()), 0.5))
    assert not list(_Index([(1, "one two three four five")]).search(pa.array([], pa.large_string()), 0.5))
