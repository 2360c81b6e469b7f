import random

from pyspark.sql import functions as F

from tests.llm.corpus import no_documents, odd_documents, prose
from vialtrack.llm.decontamination import benchmark_matches, clean_documents
from vialtrack.llm.passage_dedup import shared_passages
from vialtrack.llm.quality_model import good_documents, held_out, quality_score, train


def test_reordered_benchmark_items_are_found(spark):
    items = [(i, prose(500 + i, 40)) for i in range(5)] + [(8, "too short"), (9, None)]
    a, b = items[0][1].split(), items[1][1].split()
    docs = [
        (1, prose(1, 100) + " " + " ".join(a[20:] + a[:20]).upper() + "! " + prose(2, 50)),
        (2, prose(3, 100) + " " + " ".join(b[:12]) + " " + prose(4, 30)),
        (3, ", ".join(b)),
        (4, "too short"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 300):  # all items at once, and in several blocks
        found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in benchmark_matches(docs, benchmark, block_bytes=size).collect()}
        assert found == {(1, 0): 1.0, (3, 1): 1.0}
    assert sorted(r["doc_id"] for r in clean_documents(docs, benchmark).collect()) == [2, 4]
    assert clean_documents(odd_documents(spark), benchmark.limit(0)).count() == 12
    assert clean_documents(no_documents(spark), benchmark).count() == 0


def test_shared_passages_are_found_wherever_they_stand(spark):
    rnd = random.Random(8)
    rows = []
    for k in range(40):
        passage = prose(1000 + k, 55)
        for j in range(2):
            rows.append((2 * k + j, f"{prose(2000 + 2 * k + j, rnd.randint(0, 80))} {passage} {prose(3000 + 2 * k + j, 30)}"))
    rows += [(100 + k, "A short line that many texts have.\n" + prose(4000 + k, 150)) for k in range(40)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert {r["doc_id"] for r in found} == set(range(80))
    for r in found:
        piece = texts[r["doc_id"]].encode()[r["start"] : r["end"]].decode()
        assert piece in texts[r["doc_id"] ^ 1] and r["first_doc"] == r["doc_id"] & ~1
    assert {r["doc_id"] for r in shared_passages(odd_documents(spark)).collect()} == {9, 10}
    assert shared_passages(no_documents(spark)).count() == 0


def test_quality_is_learned(spark):
    rnd = random.Random(3)

    def junk(k):
        return " ".join(w.upper() + "!!" for w in prose(9000 + k, rnd.randint(40, 200)).split())

    rows = [(k, prose(8000 + k, rnd.randint(40, 200)) if k % 3 else junk(k), int(k % 3 > 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train(docs, docs.where(~held_out(F.col("doc_id"))))
    scored = docs.where(held_out(F.col("doc_id"))).withColumn("score", quality_score(spark, model, F.col("text"))).collect()
    assert len(scored) > 80
    assert sum((r["score"] >= 0.3) == bool(r["quality"]) for r in scored) >= 0.97 * len(scored)
    odd = odd_documents(spark)
    scores = odd.select(quality_score(spark, model, F.col("text")).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scores)
    # Without labels nothing is rejected.
    assert good_documents(odd, docs.limit(0)).count() == 12
    assert good_documents(no_documents(spark), docs).count() == 0
