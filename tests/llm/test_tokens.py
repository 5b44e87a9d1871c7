"""Encoding, token counts, packing and token files against direct use of the tokenizers library."""

import functools
import os
import pathlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickhouse.llm import packing, token_counts, token_files, word_encoder

TEXTS = ["a b  c\n\n d", None, "", " ", "x ", "  lead", "it's  <|endoftext|> é é ́x", "\tTab 　 wide\x1c y", "don't,stop. 'S", "日本 語😀 #", "word " * 5000, "x" * 20000]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def plain_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def plain_ids(name, texts):
    return [e.ids for e in plain_tokenizer(name).encode_batch([x or "" for x in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", FILES)
def test_word_encoder_equals_whole_text_encoding(name, spark, data_root, monkeypatch):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    monkeypatch.setattr(word_encoder, "MAX_WORDS", 3000)
    own = word_encoder.WordEncoder(tokenizer_path(name))
    found = [np.frombuffer(t, "<u4").tolist() for i in range(0, len(texts), 50) for t in own.encode(texts[i : i + 50])]
    assert found == plain_ids(name, texts)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(" \n\t　\x1c\x85aB.,'s1é́ß#<|Σσ"), max_size=30))
def test_word_encoder_on_odd_spacing(name, text):
    assert np.frombuffer(word_encoder.encoder(tokenizer_path(name)).encode([text])[0], "<u4").tolist() == plain_ids(name, [text])[0]


def test_context_limits_equal_direct_sums(make_docs, monkeypatch):
    monkeypatch.setattr(token_counts, "LENGTHS_PER_GROUP", 7)
    texts = TEXTS + ["one two", "two one"]
    lengths = [len(x) for x in plain_ids(FILES[0], texts)]
    docs = make_docs(list(enumerate(texts))).withColumn("n_tokens", F.lit("clash"))
    table = token_counts.context_limits(token_counts.length_histogram(docs, tokenizer_path(FILES[0]))).collect()
    assert sorted(r.n_tokens for r in table) == sorted(set(lengths))
    for r in table:
        limit = r.n_tokens
        assert r.documents == lengths.count(limit) and r.documents_within == sum(n <= limit for n in lengths)
        assert r.tokens_kept == sum(min(n, limit) for n in lengths) and r.tokens_cut == sum(max(0, n - limit) for n in lengths)
        assert r.share_within == r.documents_within / len(lengths) and r.documents_cut == len(lengths) - r.documents_within
    assert token_counts.context_limits(token_counts.length_histogram(make_docs([]), tokenizer_path(FILES[0]))).count() == 0


def sequences_of(rows):
    found = {}
    for r in rows:
        found.setdefault(r.sequence_id, []).append((r.offset, r.length))
    return found


def test_packed_pieces_fill_sequences_without_gaps(spark, make_docs, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 20)
    rng = random.Random(5)
    texts = [" ".join(["a"] * rng.randint(0, 70)) for _ in range(600)] + TEXTS
    docs = make_docs([*enumerate(texts), (0, texts[0])]).withColumns({"piece": F.lit("x"), "group": F.lit(1), "length": F.lit(None)})
    rows = packing.pack_documents(docs, tokenizer_path(FILES[0]), capacity=64, end_id=0).collect()
    ids = [x + [0] for x in plain_ids(FILES[0], texts)]
    assert sum(r.length for r in rows) == sum(map(len, ids)) + len(ids[0])
    for r in rows:
        whole = ids[r.doc_id]
        assert r.ids_crc32 == crc(whole[r.start : r.start + r.length]) and r.length <= 64
        assert r.length == 64 or r.piece == 0
        assert len(whole) > 64 or (r.start, r.length) == (0, len(whole))
    filled = sequences_of(rows)
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(places[-1]) <= 64
    assert len(filled) <= 1.03 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_documents(make_docs([]), tokenizer_path(FILES[0])).count() == 0


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), max_size=12))
def test_large_pieces_pair_as_often_as_possible(counts):
    large = {n: c for n, c in counts.items() if n > 10}
    pairs = pieces_behind_others(packing.plan_runs(large, 30), large)
    left, best = sorted(n for n, c in large.items() for _ in range(c)), 0
    while left:  # the largest piece with the largest one that fits
        top = left.pop()
        fits = [i for i, n in enumerate(left) if n + top <= 30]
        if fits:
            left.pop(fits[-1])
            best += 1
    assert pairs == best


def pieces_behind_others(runs, counts):
    found, ends = 0, dict(counts)
    for length, number, _, offset in sorted(runs, reverse=True):
        found += (ends[length] - number) * (offset > 0)
        ends[length] = number
    return found


def test_token_files_round_trip(spark, make_docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_SEQUENCES", 3)
    rows = [(i * 7 % 101, TEXTS[i % len(TEXTS)]) for i in range(101)]
    docs = make_docs(rows).withColumns({"id": F.lit("x"), "message": F.lit(0)})
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_path(FILES[1]), end_id=2, length=64)
    at, expected = 0, []
    for (doc, _), ids in sorted(zip(rows, plain_ids(FILES[1], [t for _, t in rows])), key=lambda x: x[0][0]):
        expected.append((doc, at, len(ids) + 1, crc([*ids, 2])))
        at += len(ids) + 1
    assert [tuple(r) for r in token_files.read_documents(spark, f"{scratch}/ids").orderBy("doc_id").collect()] == expected

    file = max(pathlib.Path(scratch, "ids").glob("part-*"), key=lambda f: f.stat().st_size)
    with pa.memory_map(str(file)) as mapped:
        before = pa.total_allocated_bytes()
        table = token_files.open_sequences(mapped)
        assert len(table["ids"][5]) == len(table["mask"][5]) == 64
        assert pa.total_allocated_bytes() - before < 20_000 < file.stat().st_size


def test_token_files_of_an_empty_table(spark, make_docs, scratch):
    token_files.write_token_files(make_docs([]), f"{scratch}/none", tokenizer_path(FILES[1]), end_id=2)
    assert token_files.read_documents(spark, f"{scratch}/none").count() == 0
