import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tickhouse.llm import simhash
from tickhouse.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    values = np.array([p for _, p in prints], "uint64")
    links = [(i, prints[j][0]) for n, (i, p) in enumerate(prints) for j in np.flatnonzero(np.bitwise_count(values[n + 1 :] ^ np.uint64(p)) <= 4) + n + 1]
    roots = plain_components([i for i, _ in rows], links)
    return sorted((i, f"{p:016x}", roots[i]) for i, p in prints)


def test_equals_brute_force_on_the_corpus(spark, data_root, rows_of):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = sorted(rows_of(simhash.near_duplicates(docs)))
    assert found == expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert len({r[2] for r in found}) < len({r[1] for r in found})


def test_odd_rows(make_docs, rows_of):
    rows = [(5, None), (4, ""), (9, " \n"), (3, "One"), (8, "one"), (7, "É a\x0bb c d"), (6, "w " * 100_000), (2, "a b c d e"), (2, "a b c d e"), (1, "a b c")]
    docs = make_docs(rows).withColumns({"fingerprint": F.lit("x"), "node": F.lit(0), "id": F.lit(None)})
    assert sorted(rows_of(simhash.near_duplicates(docs))) == expected(rows)
    assert simhash.near_duplicates(make_docs([])).count() == 0


def test_links_find_every_near_pair_even_in_long_lists(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_PART", 16)
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(5)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centers for _ in range(80)})
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(signed, "node long, fingerprint long"), 4).collect()
    all_pairs = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    nodes = range(len(values))
    assert all((values[a] ^ values[b]).bit_count() < 64 for a, b in links)
    assert plain_components(nodes, links) == plain_components(nodes, all_pairs)


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(200, 260)] + [(7, 8), (8, 9), (9, 7), (3, 3), (-5, 7)]
    rng.shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    wanted = plain_components({n for link in links for n in link}, links)
    assert found == {n: c for n, c in wanted.items() if n != 3}  # a node linked to itself alone has no links
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
