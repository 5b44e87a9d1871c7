import numpy as np
import pytest
from pyspark.sql import functions as F

from tickhouse.llm import vector_search
from tickhouse.llm.vector_search import BEST_ROWS_SQL, search

SCHEMA = "vec_id long, embedding array<float>"


def test_equals_sql_on_the_corpus(spark, data_root, run_sql, rows_of):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    assert rows_of(search(vectors, F.col("vec_id") % 50 == 0, k=5)) == run_sql(BEST_ROWS_SQL, embeddings=vectors)


@pytest.fixture()
def spread_out(spark):
    """Keep shuffle partitions apart, as they are on large inputs."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_ties_and_unusable_vectors(spark, run_sql, rows_of, monkeypatch, spread_out):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 3)
    monkeypatch.setattr(vector_search, "TASK_BLOCKS", 2)
    rng = np.random.default_rng(3)
    rows = [(int(i) * 5 - 200, rng.choice([-0.5, -0.1, 0.0, 0.3], 3).tolist()) for i in range(150)]
    rows += [(1000, None), (1001, [0.1, None, 0.2]), (1050, [float("nan"), 1.0, 1.0]), (1100, [float("inf"), 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("x"), "id": F.lit(1)})
    assert rows_of(search(vectors, F.col("vec_id") % 50 == 0, k=5)) == run_sql(BEST_ROWS_SQL, embeddings=vectors)


def test_few_rows_short_vectors_and_repeated_ids(spark, rows_of):
    vectors = spark.createDataFrame([(0, [1.0, 1.0]), (0, [1.0, 1.0]), (1, [1.0]), (1, [1.0]), (2, [])], SCHEMA)
    assert rows_of(search(vectors, F.col("vec_id") == 0, k=5, scale=1)) == [(0, 1, 1, 1), (0, 2, 1, 1), (0, 3, 2, 0)]
    often = spark.createDataFrame([(0, [9.0])] * 8 + [(i, [float(i)]) for i in range(1, 6)], SCHEMA)
    assert rows_of(search(often, F.col("vec_id") == 0, k=5, scale=1)) == [(0, 6 - i, i, 9 * i) for i in range(5, 0, -1)]
    assert search(vectors.limit(0), F.lit(True), k=5).count() == 0
    assert search(vectors, F.lit(False), k=5).count() == 0


def test_blocks_below_the_kth_score_are_skipped():
    near, far = (np.arange(3), np.full((3, 2), 10.0)), (np.arange(3, 6), np.full((3, 2), 1.0))

    class Untouched(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            assert ufunc is not np.matmul, "the block was scored"
            return getattr(ufunc, method)(*(np.asarray(x) for x in inputs), **kwargs)

    _, ids, scores = vector_search.best_rows(np.ones((1, 2)), np.array([99]), [(far[0], far[1].view(Untouched)), near], 3)
    assert ids.tolist() == [0, 1, 2] and scores.tolist() == [20, 20, 20]
