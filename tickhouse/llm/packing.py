"""Best-fit packing of documents into training sequences.

Documents longer than a sequence are cut; every other one stays whole. How to fill the sequences
depends on lengths alone, so the plan is made for the histogram of lengths: it has at most one entry
per length up to the capacity, however large the corpus is. Pieces above a third of the capacity can
share a sequence only in pairs, and each takes the largest partner that fits; shorter pieces
then go where they leave the smallest gap. A plan entry covers a whole run of equal pieces and
sequences. Pieces find their place by their number among the pieces of the same length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.llm.shared import stored
from tickhouse.llm.word_encoder import ID_BYTES, encoded

#: Pieces numbered together, spread over all lengths.
PIECES_PER_GROUP = 10_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of every encoded document, each with a checksum of its ids, and ``with_ids`` the ids themselves as little-endian 32-bit numbers.

    ``end_id`` follows each document, so null and empty texts have one id. A document over
    ``capacity`` ids is cut so that only its first piece may be shorter.
    """
    def pieces(batches):
        for ids, texts in encoded(tokenizer, batches, "id", "text"):
            rows = []
            for doc, text in zip(ids, texts):
                text += end_id.to_bytes(ID_BYTES, "little")
                n = len(text) // ID_BYTES
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = text[a * ID_BYTES : b * ID_BYTES]
                    rows.append((doc, i, a, b - a, zlib.crc32(own), own)[: len(columns)])
            yield pd.DataFrame(rows, columns=columns)

    schema = PIECE_SCHEMA + ", ids binary" * with_ids
    columns = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(pieces, schema)


def plan_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Pack ``counts`` pieces of each length: runs of (length, number of the first piece, first sequence, offset).

    A run puts consecutive pieces of one length into consecutive sequences at the same offset, up
    to the next run of that length.
    """
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    runs, placed, sequences = [], [0] * (capacity + 1), 0
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: first sequence, how many

    def place(length: int, first: int, n: int, offset: int) -> None:
        runs.append((length, placed[length], first, offset))
        placed[length] += n
        left[length] -= n

    third = capacity // 3
    for large in range(capacity, third, -1):
        while left[large]:
            partner = next((p for p in range(min(large, capacity - large), third, -1) if left[p] > (p == large)), 0)
            n = left[large] // 2 if partner == large else min(left[large], left[partner] if partner else left[large])
            place(large, sequences, n, 0)
            if partner:
                place(partner, sequences, n, large)
            gaps[capacity - large - partner].append((sequences, n))
            sequences += n
    for small in range(third, 0, -1):
        gap = small
        while left[small]:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                gap, n = capacity, -(-left[small] // (capacity // small))
                gaps[gap].append((sequences, n))
                sequences += n
            first, n = gaps[gap].pop()
            used = min(n, left[small])
            if used < n:
                gaps[gap].append((first + used, n - used))
            place(small, first, used, capacity - gap)
            gaps[gap - small].append((first, used))
            gap = max(small, gap - small)
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` ids.

    The pieces of a sequence lie side by side from offset 0. Equal rows each get a place of their
    own. An empty table gives an empty result. ``pieces`` should be stored: it is read three times.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one per length
    runs = np.array(sorted(plan_runs(counts, capacity)), dtype="int64").reshape(-1, 4)
    longest_run = max(counts.values(), default=0) + 1
    starts = runs[:, 0] * longest_run + runs[:, 1]

    groups = -(-sum(counts.values()) // PIECES_PER_GROUP) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("number", F.row_number().over(within) - 1).join(offsets, ["length", "group"])

    @F.pandas_udf("sequence_id long, offset long")
    def position(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy()
        run = runs[np.searchsorted(starts, length.to_numpy() * longest_run + number, side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + number - run[:, 1], "offset": run[:, 3]})

    # Python gets two numbers per piece; token ids and other columns stay with Spark
    placed = position("length", F.col("number") + F.col("before"))
    return numbered.select(*[F.col(f"`{c}`") for c in pieces.columns], F.inline(F.array(placed)))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode, cut and pack all documents; one row per piece, ``with_ids`` with its token ids. Columns besides id and text are ignored."""
    return pack(stored(cut_documents(docs, tokenizer, capacity, end_id, with_ids=with_ids), "pieces"), capacity)
