"""Vector compression: each part of a vector becomes the number of the nearest entry of a small codebook.

Codebooks are learned from all vectors in rounds of assigning parts to entries and averaging. Most parts keep their
entry, and bounds show it without comparing them with every entry: a part remembers the distance to its
second-nearest entry and the round in which it was measured. All past codebooks are at hand, so the
bound shrinks only by how far an entry has come since that round as the crow flies, which is less than
the sum of its steps. Only parts whose own entry is no longer surely the nearest are measured anew.

All arithmetic that decides a result is in whole numbers, so results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickhouse.llm.shared import stored
from tickhouse.llm.vector_search import whole_numbers

#: Share by which distances are widened before bounds are compared, far above the rounding of 64-bit floats.
MARGIN = 1e-12

def _gaps(codebooks: np.ndarray) -> np.ndarray:
    """For each past round, part and entry: how far any other entry has come since, to the latest of ``codebooks``."""
    moved = np.sqrt(((codebooks - codebooks[-1]) ** 2).sum(axis=3, dtype="float64"))
    entries = moved.shape[2]
    others = np.where(np.eye(entries, dtype=bool), 0, moved[:, :, None, :])
    return others.max(axis=3)


def assign(vectors: np.ndarray, codebooks: np.ndarray, code: np.ndarray, measured: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, int]:
    """Move parts to the nearest entry of the latest codebook, ties to the lower one; gives squared distances and the number of parts measured anew.

    ``vectors`` has shape (rows, parts, width) and ``codebooks`` (rounds, parts, entries, width). ``code``, ``measured`` (round)
    and ``bound`` (distance to the second-nearest entry in that round) have one column per part and are changed in place.
    """
    now, last = len(codebooks) - 1, codebooks[-1]
    part = np.arange(vectors.shape[1])
    nearest = ((vectors - last[part, code]) ** 2).sum(axis=2)
    safe = bound * (1 - MARGIN) - _gaps(codebooks)[measured, part, code] * (1 + MARGIN)
    unsure = np.sqrt(nearest) * (1 + MARGIN) >= safe
    for p in part:
        rows = np.flatnonzero(unsure[:, p])
        distances = np.stack([((vectors[rows, p] - entry) ** 2).sum(axis=1) for entry in last[p]], axis=1)
        code[rows, p] = best = distances.argmin(axis=1)
        nearest[rows, p] = distances[np.arange(len(rows)), best]
        if distances.shape[1] > 1:
            distances[np.arange(len(rows)), best] = np.iinfo("int64").max
        bound[rows, p] = np.sqrt(distances.min(axis=1).astype("float64")) if distances.shape[1] > 1 else np.inf
        measured[rows, p] = now
    return nearest, int(unsure.sum())


def _lists(values: np.ndarray) -> pa.ListArray:
    """One list per row of a table of numbers."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _assigned(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """One round over all rows. Every task ends with a row of its own: the sums and counts of the parts at each entry."""
    _, parts, entries, width = codebooks.shape

    def rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, done = np.zeros((parts, entries, width + 1), "int64"), None
        for batch in batches:
            n = len(batch)
            numbers = lambda name: batch[name].flatten().to_numpy(zero_copy_only=False)
            vectors = numbers("vector").reshape(n, parts, width)
            code, measured, bound = (numbers(c).reshape(n, parts).copy() for c in ("code", "measured", "bound"))
            nearest, _ = assign(vectors, codebooks, code, measured, bound)
            for p in range(parts):
                np.add.at(sums[p], code[:, p], np.column_stack([vectors[:, p], np.ones(n, "int64")]))
            columns = [batch["row"], batch["vector"], _lists(code), _lists(measured), _lists(bound), pa.array(nearest.sum(axis=1)), pa.nulls(n, pa.list_(pa.int64()))]
            done = pa.RecordBatch.from_arrays(columns, names=state_columns)
            yield done
        if done is not None:
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, column.type) for column in done.columns[:-1]), _lists(sums.reshape(1, -1))], names=state_columns)

    state_columns = state.columns
    schema = StructType([StructField(f.name, f.dataType) for f in state.schema])  # the last row leaves columns empty
    return stored(state.mapInArrow(rounds, schema), "vector-codes")


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with a ``code`` (one entry number per part) and its ``error`` instead of the vector, and the codebooks.

    Components times ``scale``, rounded down, are cut into equal ``parts``. The codebook of a part starts as that part of the vectors
    with the smallest ids (of equal ids: the smaller vector) and is averaged anew ``rounds`` times, rounded down; an
    entry without parts stays. ``error`` is the sum of squared distances in scaled components, exact below 2**63.

    Rows whose vector is null or has null or non-finite components are left out. Shorter vectors count as ending in zeros, as
    do vectors that don't divide into parts. With fewer vectors than ``entries``, the codebooks have one entry for each;
    an empty table gives none. Repeated rows come back each. Columns named ``code`` or ``error`` are replaced.
    """
    kept = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    usable = vectors.select(F.struct(*kept).alias("row"), whole_numbers(F.col(vector_col), scale).alias("vector")).where("vector is not null")
    width = -(-(usable.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), parts * width)), 1, parts * width) if width else F.col("vector")
    zeros = lambda kind: F.array_repeat(F.lit(0).cast(kind), parts)
    state = usable.select(
        "row", padded.alias("vector"), zeros("int").alias("code"), zeros("int").alias("measured"), zeros("double").alias("bound"),
        F.lit(0).cast("long").alias("error"), F.lit(None).cast("array<long>").alias("sums"),
    )
    first = state.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([r[0] for r in first], "int64").reshape(len(first), parts, width)
    codebooks = start.transpose(1, 0, 2)[None]
    if first:
        for _ in range(rounds):
            state = _assigned(state.where("row is not null"), codebooks)
            totals = state.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
            sums = np.zeros(len(totals), "int64")
            for place, total in totals:
                sums[place] = total
            sums = sums.reshape(parts, len(first), width + 1)
            count = sums[:, :, -1:]
            codebooks = np.concatenate([codebooks, np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks[-1])[None]])
        state = _assigned(state.where("row is not null"), codebooks)
    return state.where("row is not null").select("row.*", "code", "error"), codebooks[-1]


def restore(codes: DataFrame, codebooks: np.ndarray, scale: int = 4096, vector_col: str = "embedding") -> DataFrame:
    """Add the vectors that the codes of :func:`compress` stand for."""
    entries = F.array(*[F.array(*[F.array(*[F.lit((x + 0.5) / scale) for x in entry.tolist()]) for entry in book]) for book in codebooks])
    return codes.withColumn(vector_col, F.flatten(F.zip_with(entries, "code", lambda book, c: F.get(book, c))))


def with_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with an equal ``group``; null is a group too.

    Groups with a thousandth of all rows or more number a thousand at most. Their sums are broadcast, so
    that no task gets a whole one of them; the rest is joined by group.
    """
    totals = stored(rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name), F.count(F.lit(1)).alias("_rows")), "group-totals")
    large = F.col("_rows") * 1000 >= (totals.agg(F.sum("_rows")).first()[0] or 0)
    hot, rest = F.broadcast(totals.where(large).drop("_rows")), totals.where(~large).drop("_rows")
    same = F.col(group).eqNullSafe(F.col("_group"))
    found = rows.join(hot, same).unionByName(rows.join(hot, same, "left_anti").join(rest, same))
    return found.drop("_group")
