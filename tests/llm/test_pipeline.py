import tempfile

import corpus_pipeline
from tests.llm.corpus import prose


def corpus(spark, docs, items):
    """A folder with the three tables the pipeline reads; no document has a label."""
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(i, text, "aa", "s", len(text or "")) for i, text in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_copies_benchmark_items_and_empty_texts_go(spark):
    item = prose(50, 40)
    docs = [(1, prose(1, 80)), (2, prose(1, 80).upper()), (3, f"{prose(3, 60)} {item} {prose(4, 60)}"), (4, prose(5, 70)), (5, None), (6, "")]
    found = corpus_pipeline.run(spark, corpus(spark, docs, [(1, item)])).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 4]
    assert all(r["n_tokens"] == len(r["tokens"]) > 80 for r in found)


def test_an_empty_corpus_gives_no_tokens(spark):
    assert corpus_pipeline.run(spark, corpus(spark, [], [])).count() == 0
