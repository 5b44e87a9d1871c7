import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickhouse.llm import jobs, language


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    every = jobs.identify_languages(spark, folder)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in every.collect())
    found = every.join(truth, "doc_id").where("held_out")
    row = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.98 and 0 <= row[1] <= row[2] <= 1


def test_texts_without_letters_and_models_without_languages(spark, make_docs, monkeypatch):
    monkeypatch.setattr(language, "PIECE", 1000)
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "12 %", None), (5, "", "fr"), (6, "the the " * 20_000, None), (6, "😀 et le", None)]
    docs = make_docs([(i, t and t.encode("utf-16", "surrogatepass").decode("utf-16"), lang) for i, t, lang in rows]).withColumn("score", F.lit("x"))
    model = language.learn(docs)
    assert model.languages == ["en", "fr"]
    predicted = lambda m: [(r.doc_id, r.p.lang, r.p.score > 0.5) for r in docs.select("doc_id", language.predict(docs, m, F.col("text")).alias("p")).orderBy("doc_id", "text").collect()]
    assert predicted(model) == [(1, "en", True), (2, "fr", True), (3, "und", False), (4, "und", False), (5, "und", False), (6, "en", True), (6, "fr", True)]
    assert {p[1] for p in predicted(language.learn(docs.where("lang is null")))} == {"und"}


def test_buckets_follow_the_ngrams():
    first, second, third = (set(b.tolist()) for b in language.ngram_buckets("Ab"))
    assert len(first) == 3 and len(second) == 3 and len(third) == 2  # the space occurs twice
    assert max(first) < language.BUCKETS <= min(second) and np.array_equal(*(list(language.ngram_buckets(t))[1] for t in ("AB", "ab")))


def test_pieces_and_batches_change_nothing(monkeypatch):
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("abcdé "), n)) for n in (0, 1, 2, 50, 700, 3, 0, 90)]
    table = rng.normal(size=(len(language.NGRAMS) * language.BUCKETS, 3)).astype("float32")
    one_by_one = np.array([sum(table[b].sum(axis=0, dtype="float64") for b in language.ngram_buckets(t)) for t in texts])
    for piece in (7, 100, 1 << 20):
        monkeypatch.setattr(language, "PIECE", piece)
        assert sorted(np.concatenate(list(language.ngram_buckets(texts[4])))) == sorted(np.concatenate([b for _, b in language._hashed(language._spaced(texts[4]))]))
        assert np.allclose(language.log_likelihoods(texts, table), one_by_one)


def test_scoring_many_texts_takes_little_memory():
    table = np.zeros((len(language.NGRAMS) * language.BUCKETS, 5), "float32")
    texts = ["a text of some words " * 100] * 500
    tracemalloc.start()
    try:
        language.log_likelihoods(texts, table)
        assert tracemalloc.get_traced_memory()[1] < 16e6
    finally:
        tracemalloc.stop()


def by_hand(docs, text):
    """The likeliest language and its probability, from n-grams counted as text."""
    buckets = lambda t: np.concatenate(list(language.ngram_buckets(t))).tolist()
    langs, width = sorted({lang for _, _, lang in docs}), language.BUCKETS
    logs = []
    for lang in langs:
        own = Counter(b for _, t, other in docs if other == lang for b in buckets(t))
        size = Counter(b // width for b in own.elements())
        prior = sum(other == lang for _, _, other in docs) / len(docs)
        logs.append(math.log(prior) + sum(math.log((own[b] + 0.5) / (size[b // width] + 0.5 * width)) for b in buckets(text)))
    top = max(logs)
    return langs[logs.index(top)], 1 / sum(math.exp(x - top) for x in logs)


@pytest.mark.parametrize("group", [2, 250])
def test_many_languages_equal_a_model_by_hand(spark, make_docs, monkeypatch, group):
    monkeypatch.setattr(language, "GROUP_LANGUAGES", group)
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("ab ab", "a"), ("ba cc", "b"), ("cc dd", "c"), ("dd ee", "d"), ("ee ab", "e"), ("ab", "a"), ("dd ee", "f")])]
    docs = make_docs(rows)
    model = language.learn(docs)
    assert model.languages == list("abcdef") and len(model.tables) == (3 if group == 2 else 1)
    texts = make_docs([(i, t) for i, t in enumerate(["ab", "cc cc", "dd ee", "zz", "ee ab ab"])])
    found = texts.select("text", language.predict(texts, model, F.col("text")).alias("p")).collect()
    for r in found:
        lang, score = by_hand(rows, r.text)
        assert r.p.lang == lang and abs(r.p.score - score) < 1e-4, r.text
