import random

import pytest

from tests.llm.corpus import components, no_documents, odd_documents, odd_texts, prose
from vialtrack.llm.components import connected_components
from vialtrack.llm.similar_documents import distinct_documents, similar_groups


def edited(text, rnd, n):
    words = text.split()
    for _ in range(n):
        words[rnd.randrange(len(words))] = "changed" + str(rnd.randrange(10**6))
    return " ".join(words)


@pytest.mark.parametrize("block", [2_000_000, 1500])
def test_groups_equal_comparing_all_pairs(spark, block):
    rnd = random.Random(5)
    texts = odd_texts()[:-2]
    for k in range(6):
        base = prose(100 + k, 150)
        # From exact copies to texts on either side of the threshold, and a shared passage in all.
        texts += [base, base.upper(), *(edited(base, rnd, n) for n in (1, 2, 3, 4, 5, 6, 8)), prose(900, 60) + " " + prose(200 + k, 90)]
    rows = list(enumerate(texts))
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), block=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(rows)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(10))
    assert distinct_documents(no_documents(spark)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(7, 7), (3, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 3 for i in range(200, 230)}, 7: 3}


def test_documents_without_an_id_stay(spark):
    texts = [(1, prose(1, 60)), (2, prose(1, 60)), (None, prose(2, 60)), (None, prose(3, 60))]
    rows = distinct_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [texts[0], *texts[2:]]))
