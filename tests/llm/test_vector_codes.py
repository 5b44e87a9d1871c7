import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickhouse.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def in_plain_rounds(ids, vectors, parts=8, entries=16, rounds=6, scale=4096):
    """Codes, errors and codebooks from comparing every part with every entry in every round."""
    whole = np.floor(vectors[np.argsort(ids, kind="stable")].astype("float64") * scale).astype("int64").reshape(len(ids), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((whole[:, :, None] - books) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        if turn < rounds:
            for p, e in np.ndindex(*books.shape[:2]):
                if (code[:, p] == e).any():
                    books[p, e] = whole[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return code, distance.min(axis=2).sum(axis=1), books


def test_corpus_equals_plain_rounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    usable = vectors[vectors["embedding"].map(lambda e: e is not None and np.isfinite(np.array(e, "float64")).all())]
    code, error, books = in_plain_rounds(usable["vec_id"].to_numpy(), np.stack(usable["embedding"]))
    usable = usable.sort_values("vec_id").assign(error=error)
    per_label = usable.groupby("label", dropna=False)["error"].transform("sum")
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    expected = [(i, "".join(f"{c:02x}" for c in row), e, total, digest) for i, row, e, total in zip(usable["vec_id"], code, error, per_label)]
    assert [tuple(r) for r in jobs.compress_embeddings(spark, folder).orderBy("vec_id").collect()] == expected


def test_bounds_spare_comparisons_and_change_nothing():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(4000, 2, 4)) * 1000 + rng.integers(0, 9, (4000, 1, 1)) * 5000).astype("int64")
    books = [vectors[:8].transpose(1, 0, 2)]
    code, measured, bound = np.zeros((4000, 2), "int32"), np.zeros((4000, 2), "int32"), np.zeros((4000, 2))
    compared = []
    for _ in range(8):
        nearest, n = vector_codes.assign(vectors, np.array(books), code, measured, bound)
        distance = ((vectors[:, :, None] - books[-1]) ** 2).sum(axis=3)
        assert (code == distance.argmin(axis=2)).all() and (nearest == distance.min(axis=2)).all()
        compared.append(n)
        books.append(np.array([[vectors[code[:, p] == e, p].sum(axis=0) // max(1, (code[:, p] == e).sum()) for e in range(8)] for p in range(2)]))
    assert compared[0] == 8000 and compared[-1] < 4000


def test_rows_of_any_kind(spark):
    rows = [(3, [1.0, 2.0], 1), (1, None, 1), (2, [float("nan"), 1.0], 1), (4, [1.0, None], None), (5, [1.0], None), (6, [], None), (3, [1.0, 2.0], 1), (None, [9.0, 9.0], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({"code": F.lit("x"), "row": F.lit(1), "sums": F.lit(2)})
    codes, books = vector_codes.compress(vectors, parts=2, entries=16, scale=1)
    found = sorted(((r.vec_id or 0, r.code, r.error, r.row, r.sums) for r in codes.collect()))
    assert found == [(0, [4, 4], 0, 1, 2), (3, [0, 0], 0, 1, 2), (3, [0, 0], 0, 1, 2), (5, [0, 2], 0, 1, 2), (6, [3, 2], 0, 1, 2)]
    assert books.shape == (2, 5, 1)
    empty, books = vector_codes.compress(vectors.limit(0))
    assert empty.count() == 0 and books.size == 0


def test_restored_vectors_are_near(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").where("embedding is not null")
    codes, books = vector_codes.compress(vectors)
    both = vector_codes.restore(codes, books, vector_col="restored").join(vectors.select("vec_id", "embedding"), "vec_id").toPandas()
    old, new = np.stack(both["embedding"]), np.stack(both["restored"])
    assert ((old - new) ** 2).sum() < 0.7 * ((old - old.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("rows", [5, 3000])
def test_group_totals_count_null_as_a_group(spark, rows):
    table = spark.range(rows).select("id", F.when(F.col("id") % 3 > 0, F.when(F.col("id") % 3 == 1, 0).otherwise(F.col("id"))).alias("g"), F.lit(2).alias("v"))
    sums = {r.g: r.total for r in vector_codes.with_group_total(table, "g", "v", "total").collect()}
    assert sums[None] == 2 * -(-rows // 3) and sums[0] == 2 * -(-(rows - 1) // 3) and sums[2] == 2
    assert vector_codes.with_group_total(table, "g", "v", "total").count() == rows
