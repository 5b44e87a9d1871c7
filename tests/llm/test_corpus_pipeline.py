"""The pipeline's stages on small made-up documents and on the whole corpus."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = "the river runs past old stone houses while children play near green fields and tired farmers walk home before winter rain begins again tonight under quiet stars".split()


@pytest.fixture()
def docs(make_docs):
    long = " ".join(WORDS[i * i % len(WORDS)] + str(i % 7) * (i % 3 == 0) for i in range(900))
    return make_docs([(1, long), (2, long), (3, long.replace("river", "stream", 1)), (4, None), (5, "12 34"), (6, " ".join(WORDS)), (7, "")])


def test_each_stage_takes_effect_and_keeps_the_columns(spark, docs):
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 6], [1, 3, 6], [1, 6]]
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()} == {1, 6}


def test_empty_documents_table(spark, make_docs):
    docs = make_docs([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_repeated_rows_and_missing_languages(spark, make_docs):
    text = " ".join(WORDS)
    docs = make_docs([(3, text), (3, text), (3, text), (5, text), (6, "12 34"), (7, text + " again", None)]).withColumn("score", F.lit(1))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(3, "en")] * 3 + [(5, "en"), (7, "en")]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_exact_copies(spark, kept, "").collect()) == [3, 7]


def test_packed_ids_are_the_texts(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for r in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}


def test_run_packs_every_document_that_stays(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.01")
    kept, all_docs = packed.select("doc_id").distinct().count(), spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").count()
    assert 0.6 * all_docs < kept < all_docs
