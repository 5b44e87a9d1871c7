"""Exact top-k search by inner product, block at a time.

Vectors are stored in blocks of neighbouring ids, each with the least and greatest value of every
component. Summing the greater products of a query with these bounds gives the most any vector of
the block can score. A query takes blocks in the order of that bound and stops when it falls below
its k-th best score so far. Tasks hold some blocks and some queries each; their best rows are ranked
together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.llm.shared import stored

#: Vectors in a block, queries searched together, and blocks that a task holds at once.
BLOCK_ROWS = 512
QUERY_ROWS = 4096
TASK_BLOCKS = 16


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def in_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Cut ``id``, ``vector`` rows into blocks by id: ``block`` number, ``ids``, ``width`` and the ``matrix`` as bytes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), rows):
                part = batch.iloc[i : i + rows]
                width = part["vector"].map(len).max()
                matrix = np.zeros((len(part), width), "int64")  # shorter vectors end in zeros
                for row, vector in zip(matrix, part["vector"]):
                    row[: len(vector)] = vector
                yield pd.DataFrame({"ids": [part["id"].to_numpy("int64").tobytes()], "width": [width], "matrix": [matrix.tobytes()]})

    blocks = vectors.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(cut, "ids binary, width int, matrix binary")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def best_rows(queries: np.ndarray, query_ids: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (query, vector id, score) of each query over ``blocks`` of ids and vectors; ties go to smaller ids."""
    low = np.array([m.min(axis=0) for _, m in blocks])
    high = np.array([m.max(axis=0) for _, m in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    floor = np.full(len(queries), -np.inf)  # the k-th best score so far
    none = np.empty(0, "int64")
    best = none, none, none.astype(queries.dtype)
    for turn in order.T:
        open_ = bounds[np.arange(len(queries)), turn] >= floor
        if not open_.any():
            break
        found = [best]
        for b in np.unique(turn[open_]):
            ids, matrix = blocks[b]
            rows = np.flatnonzero(open_ & (turn == b))
            scores = queries[rows] @ matrix.T
            scores[ids == query_ids[rows, None]] = -np.inf  # a query doesn't find its own id, however often that occurs
            candidate = (scores >= floor[rows, None]) & (scores > -np.inf)
            if len(ids) > k:
                candidate &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
            q, v = np.nonzero(candidate)
            found.append((rows[q], ids[v], scores[q, v]))
        q, v, s = (np.concatenate(x) for x in zip(*found))
        rank = np.lexsort((v, -s, q))
        q, v, s = q[rank], v[rank], s[rank]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        best = tuple(x[place < k] for x in (q, v, s))
        floor[q[place == k - 1]] = s[place == k - 1]
    return best


def search(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` rows scoring highest with each query.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; a row never finds its own id.
    Scores are inner products of components scaled to whole numbers, exact while below 2**53. Ties go
    to the smaller id. Vectors that are null or have null or non-finite components take no part; a
    shorter vector counts as ending in zeros. An id that repeats is searched for once and can be
    found as often as it occurs.
    """
    usable = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"), is_query.alias("asks")).where("vector is not null")
    blocks = stored(in_blocks(usable.select("id", "vector"), BLOCK_ROWS), "vector-blocks")
    asked = stored(in_blocks(usable.where("asks").select("id", "vector").dropDuplicates(["id"]), QUERY_ROWS), "queries")
    groups, chunks = -(-blocks.count() // TASK_BLOCKS) or 1, asked.count() or 1

    dealt = lambda n: F.pmod(F.xxhash64("block"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = blocks.withColumn("group", dealt(groups)).withColumn("chunk", each(chunks))
    asking = asked.withColumn("chunk", dealt(chunks)).withColumn("group", each(groups))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(asking["width"].max(), held["width"].max())

        def unpack(row) -> tuple[np.ndarray, np.ndarray]:
            ids = np.frombuffer(row.ids, "int64")
            matrix = np.zeros((len(ids), width))
            matrix[:, : row.width] = np.frombuffer(row.matrix, "int64").reshape(len(ids), row.width)
            return ids, matrix

        blocks, found = [unpack(r) for r in held.itertuples()], []
        for row in asking.itertuples():
            ids, queries = unpack(row)
            q, v, s = best_rows(queries, ids, blocks, k)
            found.append(pd.DataFrame({"query_id": ids[q], "vec_id": v, "score": s.astype("int64")}))
        return pd.concat(found)

    found = asking.groupBy("chunk", "group").cogroup(held.groupBy("chunk", "group")).applyInPandas(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


#: What :func:`search` returns for the 5 best rows of every fiftieth id.
BEST_ROWS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS e
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.e, v.e)::BIGINT AS score
  FROM v q JOIN v ON q.vec_id <> v.vec_id
  WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
