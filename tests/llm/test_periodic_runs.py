import hashlib
import random

import numpy as np
import pytest

from tickhouse.llm import periodic_runs
from tickhouse.llm.periodic_runs import find_runs, summarize


def every_distance(words, shortest=12):
    """All runs by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(shortest, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("block_words", [2, 16])
def test_equals_comparing_every_distance(monkeypatch, block_words):
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", block_words)
    rng = random.Random(block_words)
    for _ in range(150):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.choice([0, 1, 11, 12, 13, 40, 90, 300]))]
        for _ in range(rng.randrange(4) if len(words) > 20 else 0):
            start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 2)
            for i in range(start + period, min(len(words), start + rng.randrange(1, 6) * period)):
                words[i] = words[i - period]
        assert find_runs(np.array(words, "int64")) == every_distance(words)


def test_long_periods_and_long_texts():
    rng = np.random.default_rng(1)
    words = np.concatenate([rng.integers(0, 10**6, 5000), np.tile(rng.integers(0, 10**6, 3000), 3), [-1], np.zeros(200_000, "int64")])
    assert find_runs(words) == [(5000, 9000, 3000), (14001, 200_000, 1)]


def test_rows_of_any_kind(spark, make_docs, rows_of):
    song = "la la la la la la la la la la la la"
    docs = make_docs([(1, f"we sing {song} and\tstop"), (2, None), (3, " \n "), (4, "a b c"), (5, song), (5, song), (6, "x")]).withColumnRenamed("lang", "runs")
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(2, 12, 1)] and found[1].collapsed == "we sing la and stop"
    assert found[5].collapsed == "la" and found[2].collapsed == found[3].collapsed == "" and found[4].collapsed == "a b c"
    rows = rows_of(summarize(periodic_runs.periodic_runs(docs)))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[0] == (1, 1, 2, 12, 1, 12000, sha("2,12,1\n"), sha("we sing la and stop"))
    assert rows[1] == (2, 0, None, None, None, None, sha(""), sha("")) and len(rows) == 7 and rows[4] == rows[5]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
