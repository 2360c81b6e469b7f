import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import FOLD, no_documents, odd_documents, prose
from vialtrack.llm.hard_negatives import AnchorTree, hard_negatives
from vialtrack.llm.lexical_search import rank_documents

VECTORS = "vec_id long, embedding array<float>, label int, anchor int, score int"


def negatives_by_all_pairs(rows, anchors, window=(50, 95)):
    """Every anchor's hard negatives from all its scores; ``rows`` are (id, vector, label)."""
    out = []
    for anchor_id, vector, label in anchors:
        def score(other):
            return sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(vector, other))

        ranked = sorted((-score(v), i, x) for i, v, x in rows)
        for s, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor_id][:5]:
            near = [r for r in ranked if r[2] != label and window[0] * -s <= 100 * -r[0] <= window[1] * -s][:3]
            out += [(anchor_id, positive, k + 1, i, -s, -n) for k, (n, i, _) in enumerate(near)]
    return sorted(out)


def clustered(n, seed):
    """Made-up vectors around a few centres, labels mostly by centre; whole 1/256 parts make ties."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(0, 1, (4, 6))
    centre = rnd.integers(0, 4, n)
    vectors = (np.round(4 * (centres[centre] + rnd.normal(0, 0.2, (n, 6)))) / 4).tolist()
    return [(i, v, int(c if i % 5 else (c + 1) % 4)) for i, (v, c) in enumerate(zip(vectors, centre))]


def test_hard_negatives_equal_those_of_all_pairs(spark):
    rows = clustered(400, 1)
    odd = [(None, [1.0] * 6, 1), (900, None, 1), (901, [1.0] * 6, None), (902, [1.0, float("nan")] * 3, 1), (903, [None] * 6, 1), (904, [float("inf")] * 6, 1)]
    short = [(905, [2.0, 1.0], 0), (906, [], 1), (907, [1.0] * 9, 2)]
    whole = [*rows, rows[3], *short]  # one row repeats
    table = spark.createDataFrame([(*r, 0, 0) for r in [*whole, *odd]], VECTORS)
    anchors = table.where("vec_id % 10 = 0 or vec_id >= 900 or vec_id = 3")
    wanted = negatives_by_all_pairs(whole, [r for r in rows if r[0] % 10 == 0 or r[0] == 3] + short)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    for block in (4096, 15):
        found = hard_negatives(table.repartition(3), anchors, block=block).select(columns)
        assert sorted(map(tuple, found.collect())) == wanted
    assert hard_negatives(table.limit(0), anchors).count() == 0
    assert hard_negatives(table, anchors.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [100, 10**5, 10**8])  # sums in single, double and whole numbers
def test_bounds_leave_out_only_rows_outside_the_window(scale):
    vectors = np.floor(scale * np.array([v for _, v, _ in clustered(600, 2)]))
    tree = AnchorTree(vectors[:100])
    exact = vectors[:100].astype(np.int64) @ vectors.astype(np.int64).T
    low = np.percentile(exact, 97, axis=1)
    high = np.percentile(exact, 99, axis=1)
    visited = set()
    for anchor, near, scores in tree.scan(vectors, low, high):
        visited.add(anchor)
        assert (scores == exact[anchor, near]).all()
        assert set(np.flatnonzero((exact[anchor] >= low[anchor]) & (exact[anchor] <= high[anchor]))) <= set(near)
    assert visited == set(range(100))
    assert tree.scored < 0.6 * exact.size


def ranking_by_all_pairs(docs, items):
    """The ten best documents of each item, from every term count of every document."""
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD)))

    texts = [(i, terms(t)) for i, t in docs if terms(t)]
    n, total = len(texts), sum(sum(t.values()) for _, t in texts)
    holding = Counter(x for _, t in texts for x in t)
    out = []
    for item, text in items:
        scores = []
        for i, t in texts:
            m = 25 + 75 * sum(t.values()) * n // total
            scores.append((-sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[x] + 1))) * (10**9 * t[x] // (1000 * t[x] + 8 * m))
                for x, times in terms(text).items() if x in t
            ), i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:10])]
    return sorted(out)


def test_ranking_equals_that_of_all_pairs(spark):
    docs = [(i, prose(i % 70, 30 + i % 70)) for i in range(100)]  # the last thirty repeat earlier texts
    docs += [(200, None), (201, ""), (202, "?!"), (203, "TA-ri_mo ken É"), (204, prose(5, 20000))]
    items = [(i, prose(i, 25)) for i in range(20)] + [(50, "ta ta ri É"), (51, None), (52, "..."), (53, "unheard0f")]
    table = spark.createDataFrame([(i, t, 1, 1) for i, t in docs], "doc_id long, text string, item_id int, score int").repartition(3)
    wanted = ranking_by_all_pairs(docs, items)
    for size in (1 << 20, 1000):
        found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), block_bytes=size)
        assert sorted(map(tuple, found.collect())) == wanted


def test_ranking_of_odd_tables(spark):
    items = spark.createDataFrame([(1, "one z"), (1, "two"), (None, "one")], "item_id long, text string")
    found = [tuple(r)[:3] for r in rank_documents(odd_documents(spark), items).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 3), (1, 1, 4), (None, 1, 3), (1, 2, 6)], key=str)
    assert rank_documents(no_documents(spark), items).count() == 0
    assert rank_documents(odd_documents(spark), items.limit(0)).count() == 0
    without_id = spark.createDataFrame([(None, "one"), (7, "one")], "doc_id long, text string")
    assert [r["doc_id"] for r in rank_documents(without_id, items.where("item_id is null")).collect()] == [7]
