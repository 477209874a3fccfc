"""Language models on languages of made-up words, and their counts against a plain count."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from depthbook.llm import language_id

SYLLABLES = {"aa": ["ka", "to", "mi", "re", "no"], "bb": ["sch", "ung", "ei", "der", "ach"], "cc": ["où", "ça", "le", "eau", "qui"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words)) + "."


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    rows = [(i, lang, text(rng, lang, rng.randrange(5, 60))) for i, lang in enumerate(list(SYLLABLES) * 100)]
    odd = [(1000, None, text(rng, "aa", 30)), (1001, "bb", None), (1002, "bb", ""), (1003, None, "12 ... \n 34"),
           (1004, None, "zzyx qwx vvwk " * 9), (1005, None, text(rng, "cc", 400_000)), (1006, "aa", "a")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, lang string, text string").withColumn("identified_by", F.lit(1))
    found = {r.doc_id: r.identified for r in language_id.identified(docs, F.col("doc_id") % 5 != 0).collect()}
    assert len(found) == len(rows + odd)
    assert all(found[i].lang == lang and found[i].known for i, lang, _ in rows if i % 5 == 0)
    assert [found[i].lang for i in (1000, 1001, 1002, 1003, 1005)] == ["aa", "und", "und", "und", "cc"]
    assert found[1003].score == 0 and not found[1004].known and 0 <= found[1004].score <= 1


def test_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "some text"), (2, "aa", None)], "doc_id bigint, lang string, text string")
    assert {r.identified.lang for r in language_id.identified(docs, F.lit(True)).collect()} == {"und"}
    assert language_id.identified(docs.limit(0), F.lit(True)).count() == 0


def test_counts_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(language_id, "HELD", 50)
    texts = ["Ab, ab!", "ab\n\nAB cd", "x"]
    docs = spark.createDataFrame([("aa", t) for t in texts], "lang string, text string")
    code = lambda gram: sum((0 if c == " " else ord(c) - 96) << 6 * (3 - i) for i, c in enumerate(gram))
    padded = [f"   {' '.join(''.join(c if c.isalpha() else ' ' for c in t.lower()).split())} " for t in texts]
    expected = Counter(code(p[i:i + 4]) for p in padded for i in range(len(p) - 3))
    assert {r.gram: r.n for r in language_id.ngram_counts(docs).collect()} == dict(expected)


def test_probabilities_add_up_to_one(spark):
    docs = spark.createDataFrame([("aa", "abra cadabra"), ("bb", "simsalabim")], "lang string, text string")
    models = language_id.fit(language_id.ngram_counts(docs).toPandas())
    for context in ("  a", "bra", "zzz"):
        codes = [0 if c == " " else ord(c) - 96 for c in context]
        start = ((codes[0] << 12) | (codes[1] << 6) | codes[2]) << 6
        chances = np.exp(models.log_probabilities(np.arange(start, start + 64, dtype=np.uint32)).astype(float)).sum(axis=0)
        assert np.allclose(chances, 1, atol=1e-4)
