import random

from pyspark.sql import functions as F

from tests.llm.corpus import no_documents, odd_documents
from vialtrack.llm.language_id import held_out, train, with_language

#: Made-up languages: each has syllables of its own and some that all share.
SYLLABLES = {"aa": "tion the ing er an", "bb": "sch ung ein er an", "cc": "ção ñe que er an", "dd": "дом на ко er an"}


def text(lang, seed):
    rnd = random.Random(f"{lang}{seed}")
    return " ".join("".join(rnd.choices(SYLLABLES[lang].split(), k=rnd.randint(1, 4))) for _ in range(rnd.randint(5, 60)))


def test_languages_are_learned(spark):
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "no language", None)], "doc_id long, text string, lang string")
    for sample in (2000, 40):
        model = train(docs.where(~held_out(F.col("doc_id"))), sample)
        assert model.languages == ("aa", "bb", "cc", "dd")
        found = with_language(docs.where(held_out(F.col("doc_id")) & (F.col("doc_id") < 900)), model, F.col("text")).collect()
        assert len(found) > 100 and sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)

    letters = {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1, 10: 1}
    odd = with_language(odd_documents(spark), model, F.col("text")).collect()
    assert len(odd) == 12
    for r in odd:
        assert (r["lang_pred"] != "und") == bool(letters[r["doc_id"]]) and 0 <= r["score"] <= 1
    signs = spark.createDataFrame([("123 🙂 !",), ("1 é",)], "text string")
    assert [r["lang_pred"] == "und" for r in with_language(signs, model, F.col("text")).collect()] == [True, False]


def test_long_texts_are_scored_whole(spark):
    model = train(spark.createDataFrame([(1, "aaaa " * 50, "aa"), (2, "bbbb " * 50, "bb")], "doc_id long, text string, lang string"))
    rows = [("aaaa " * 100_000 + "bbbb " * 120_000,), ("aaaa " * 120_000 + "bbbb " * 100_000,)]
    found = with_language(spark.createDataFrame(rows, "text string"), model, F.col("text")).collect()
    assert [r["lang_pred"] for r in found] == ["bb", "aa"]


def test_without_labels_no_language_is_known(spark):
    model = train(odd_documents(spark))
    assert {r["lang_pred"] for r in with_language(odd_documents(spark), model, F.col("text")).collect()} == {"und"}
    assert with_language(no_documents(spark), train(no_documents(spark)), F.col("text")).count() == 0
