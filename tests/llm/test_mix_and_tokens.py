import os
import tempfile
from collections import Counter

import pytest

from tests.llm.corpus import no_documents, odd_documents, odd_texts, prose, words
from vialtrack.llm.source_mix import mix_documents, mix_sources
from vialtrack.llm.token_files import read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_each_source_meets_its_target(spark):
    # Sources of very different sizes: the small ones reach three passes, the rest takes what they leave.
    sizes = {"a": 10, "b": 4000, "c": 400, None: 3000, "d": 0}
    rows = [(n, s, total // 20) for s, total in sizes.items() for n in range(20)]
    rows = [(i, s, n) for i, (_, s, n) in enumerate(rows)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    total = sum(n for _, _, n in rows)
    by_source = {s: [r for r in mixed if r["source"] == s] for s in sizes}
    targets = {s: rs[0]["target"] for s, rs in by_source.items()}
    assert sum(targets.values()) == pytest.approx(total)
    assert targets["a"] == 0 and targets["d"] == 0 and targets["c"] == 1200
    assert targets["b"] / targets[None] == pytest.approx(2 / 2)
    for source, rs in by_source.items():
        assert abs(sum(r["taken"] for r in rs) - targets[source]) <= max(r["size"] for r in rs) / 2 + 1
        assert all(0 <= r["taken"] <= 3 * r["size"] and r["taken"] % max(1, r["size"]) == 0 for r in rs)


def test_mixed_documents_are_whole(spark):
    docs = odd_documents(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert rows and all(whole[r["doc_id"]] == r["text"] and words(r["text"]) and r["taken"] == "own" for r in rows)
    assert max(Counter(map(str, rows)).values()) <= 6  # three passes of a row that stands there twice
    assert sorted(map(str, rows)) == sorted(map(str, mix_documents(docs).collect()))
    assert mix_documents(no_documents(spark)).count() == 0


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [*odd_texts(), "x<|endoftext|>y. <|ENDOFTEXT|>", "don't. it's, we'll;'s", "É.a ﬁ…x .́ a.́", "1.2,3 a1.b", prose(3, 400)]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    path = tempfile.mkdtemp(prefix="run-") + "/tokens"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path, TOKENIZER)
    found = read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for (doc_id, text), row in zip(sorted(rows), found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["tokens"]) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_token_metadata_is_read_without_the_ids(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/tokens"
    write_token_files(odd_documents(spark), path, TOKENIZER)
    plan = read_token_files(spark, path).select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan
    write_token_files(no_documents(spark), path + "-none", TOKENIZER)
    assert read_token_files(spark, path + "-none").count() == 0
