import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickhouse.llm import piece_matching

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  lead", "a  b\n\n c ", "\x00a\x00", "▁▁a", "日本 語😀", "Государственный", "x" * 30_000, "if (x == null)\n\t\treturn;", "------ ====== ......"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def own_ids(texts):
    return [np.frombuffer(i, "<u4").tolist() for i in piece_matching.piece_encoder(MODEL).encode(texts)]


def test_equals_the_library_on_the_corpus(spark, data_root, library):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    assert own_ids(texts) == library.encode([t or "" for t in texts])


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from("  \n▁abehnorst.-='0é"), st.characters(exclude_categories=["Cs"])), max_size=25))
def test_equals_the_library_on_odd_texts(library, text):
    assert own_ids([text]) == [library.encode(text)]


def test_documents_come_back(make_docs, monkeypatch):
    docs = make_docs([*enumerate(TEXTS), (1, "again")]).withColumns({"id": F.lit(0), "ids": F.lit(0)})
    encoded = piece_matching.encode_documents(docs, MODEL)
    back = sorted((r.doc_id, r.text) for r in piece_matching.decode_documents(encoded, MODEL).collect())
    assert back == sorted([*((i, (t or "").replace("▁", " ")) for i, t in enumerate(TEXTS)), (1, "again")])
    checked = {r.doc_id: r.decoded for r in piece_matching.encode_and_check(docs, MODEL).collect()}
    assert [i for i, same in checked.items() if not same] == [TEXTS.index("▁▁a")]
    assert piece_matching.encode_and_check(make_docs([]), MODEL).count() == 0
