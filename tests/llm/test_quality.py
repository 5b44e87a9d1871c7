import zlib

import numpy as np
from pyspark.sql import functions as F

from tickhouse.llm import jobs, quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.score_quality(spark, folder).toPandas()
    assert (found["held_out"] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in found["doc_id"]]).all()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert found["score"].between(0, 1).all() and ((found["score"] >= 0.3) == found["predicted"]).all()
    judged = found[found["held_out"]].merge(spark.read.parquet(f"{folder}/labels.parquet").toPandas(), on="doc_id")
    right = judged["predicted"] == judged["quality"]
    assert right[judged["quality"] == 1].mean() > 0.99 and right[judged["quality"] == 0].mean() > 0.9


def test_the_share_of_good_texts_is_estimated():
    rng = np.random.default_rng(2)
    for share in (0.2, 0.5, 0.8):
        good, bad = rng.normal(3, 1, 20_000), rng.normal(-3, 1, 10_000)
        mix = np.concatenate([good[: int(10_000 * share)], bad[int(10_000 * share) :]])
        assert abs(quality.estimate_prior(good[10_000:], mix) - share) < 0.03


def test_the_cost_of_bad_texts_stays_above_zero():
    """With few texts and many features, the plain estimate falls far below zero; the model must not follow it."""
    rng = np.random.default_rng(3)
    width = len(quality.features(None))
    good, mix = rng.normal(size=(30, width)), rng.normal(size=(30, width))
    model = quality.fit(good, mix, prior=0.5)
    of_good, of_mix = (x @ model.weights + model.offset for x in (good, mix))
    assert np.logaddexp(0, of_mix).mean() - 0.5 * np.logaddexp(0, of_good).mean() > -0.1


def test_texts_of_any_kind(spark, make_docs):
    # Made up for the test: sentences, and symbols between words.
    clean = [(i, f"The {w} went home, and it was {w} again.") for i, w in enumerate("cat dog man sun sea owl fox hen".split() * 5)]
    docs = make_docs(clean + [(100 + i, "## @@ buy %% $$ " * (i + 1)) for i in range(40)])
    model = quality.learn(docs.where("doc_id < 40"), docs, prior=0.5)
    odd = make_docs([(1, None), (2, ""), (3, "The bee went home."), (4, "%% $$ @@ buy ## "), (5, "The bee went home. " * 50_000), (3, "The bee went home.")]).withColumn("score", F.lit("x"))
    found = {r.doc_id: r.s for r in odd.select("doc_id", quality.score(model, F.col("text")).alias("s")).collect()}
    assert found[1] == found[2] and found[3] > 0.5 > found[4] and found[5] > 0.5 and all(0 <= s <= 1 for s in found.values())
    nothing = quality.learn(docs.limit(0), docs)
    assert {r.s for r in odd.select(quality.score(nothing, F.col("text")).alias("s")).collect()} == {0.5}
    assert odd.limit(0).select(quality.score(model, F.col("text"))).count() == 0
