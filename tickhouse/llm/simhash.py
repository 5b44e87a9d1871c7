"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most four bits share at least four of their eight bytes
in place. Documents are therefore looked up by the bytes at each position. One byte alone is a poor
key: 2048 posting lists would each hold a 256th of the corpus. The index intersects them and keeps
one list per value of three positions, for a choice of triples such that any four positions contain
one of them. Within a list, pairs are tallied by shared bytes, those that reach the guaranteed
minimum are verified by bit distance, and only enough links to connect the list are passed on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.components import connected_components
from tickhouse.llm.shared import stored

#: Seed of the shingle hashes.
SEED = 42

#: Most fingerprints compared in one go. Longer posting lists are cut into parts, and each pair of parts is compared.
LIST_PART = 2048

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _covering_triples() -> list[tuple[int, int, int]]:
    """Twenty of the 56 triples of positions, such that any four positions contain one.

    The positions form three circles of classes; a triple lies in one class, or has two members in
    one class and the third in the next.
    """
    kind = [0, 0, 0, 1, 1, 1, 2, 2]
    chosen = []
    for triple in combinations(range(8), 3):
        classes = sorted(kind[i] for i in triple)
        if len(set(classes)) == 1 or len(set(classes)) == 2 and (max(classes, key=classes.count), min(classes, key=classes.count)) in ((0, 1), (1, 2), (2, 0)):
            chosen.append(triple)
    return chosen


TRIPLES = _covering_triples()


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text over word shingles: a bit is set if it is in over half of the shingles' hashes.

    A-Z are lower-cased. Words end at ASCII white space. A text with fewer words than a shingle is one
    shingle; one without words has fingerprint zero.
    """
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], ">u8")
    ones = np.zeros(64, "int64")
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits in a signed number) of every document."""
    def prints(batches):
        for rows in batches:
            found = np.array([fingerprint(t, shingle_words) for t in rows["text"]], "uint64").view("int64")
            yield pd.DataFrame({"id": rows["id"], "fingerprint": found})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(prints, "id long, fingerprint long")


def local_links(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the near-duplicates among the fingerprints of one posting list, at most one per entry."""
    root = np.arange(len(prints))
    wide = prints.view("uint8").reshape(-1, 8)
    for i in range(len(prints) - 1):
        shared = (wide[i + 1 :] == wide[i]).sum(axis=1)
        likely = np.flatnonzero(shared >= 8 - max_bits) + i + 1
        near = likely[np.bitwise_count(prints[likely] ^ prints[i]) <= max_bits]
        for other in np.unique(root[near]):
            if other != root[i]:
                yield int(nodes[root[i]]), int(nodes[other])
                root[root == other] = root[i]


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between ``node``s whose ``fingerprint``s differ in at most ``max_bits`` bits.

    Not every near pair is listed, but the links connect whatever near pairs connect.
    """
    if max_bits > 4:
        raise ValueError("three shared bytes are guaranteed up to a distance of four bits")
    byte = lambda i: F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(0xFF))
    keys = [F.lit(t) * (1 << 24) + byte(a) * (1 << 16) + byte(b) * (1 << 8) + byte(c) for t, (a, b, c) in enumerate(TRIPLES)]
    postings = distinct.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    lengths = stored(postings.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / LIST_PART).alias("parts")), "posting-lists")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    dealt = postings.join(lengths, "key").withColumn("part", part).select(
        "node", "fingerprint", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    )
    cells = dealt.select("node", "fingerprint", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))

    def links(batches):
        held = None
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            cell = rows["cell"].to_numpy()
            bounds = np.flatnonzero(np.diff(cell)) + 1
            upto = bounds[-1] if len(bounds) else 0  # the last list may go on in the next batch
            held = rows.iloc[upto:]
            yield found(rows.iloc[:upto], bounds[:-1])
        if held is not None:
            yield found(held, [])

    def found(rows, bounds):
        prints, nodes = rows["fingerprint"].to_numpy().view("uint64"), rows["node"].to_numpy()
        edges = [0, *bounds, len(rows)]
        pairs = [p for a, b in zip(edges, edges[1:]) for p in local_links(prints[a:b], nodes[a:b], max_bits)]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id that links reach, the document's own included. Null, empty
    and blank texts all have fingerprint zero. Equal fingerprints count as one node however many
    documents share them. Repeated rows come back each; other columns are ignored.
    """
    found = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    components = connected_components(near_links(distinct, max_bits))
    groups = distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(groups, "fingerprint").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
