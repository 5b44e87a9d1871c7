"""Loads and streams that go on, in a later session, when new source files land."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from test_incremental import R1, R2, inputs
from tickhouse.jobs import incremental, streaming
from tickhouse.plans import incremental as inc


def land(src, folder, after, upto):
    """Write what arrived in a span of time as further files of each source table."""
    for name, rows in src.items():
        at = F.col("ingested_at" if name == "stock_history" else "extracted_at")
        part = rows.where((at > F.lit(after).cast("timestamp_ntz")) & (at <= F.lit(upto).cast("timestamp_ntz")))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def rows(df, *without):
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=repr)


@pytest.fixture()
def lasting(spark, scratch):
    spark.conf.set("tickhouse.warehouse.dir", f"{scratch}/state")
    yield scratch
    spark.conf.unset("tickhouse.warehouse.dir")


def test_only_the_new_run_is_made_and_equals_a_full_load(spark, lasting):
    src, start, growing, whole = inputs(spark), dt.datetime(2000, 1, 1), f"{lasting}/growing", f"{lasting}/whole"
    land(src, growing, start, R1)
    wh, runs, _ = incremental.replayed(spark, growing)
    assert runs == [R1]
    first_log = wh.version("fact", inc.run_key(R1))
    staged = rows(streaming.stream_dedupe_bars(spark, growing))

    land(src, growing, R1, R2)
    later = spark.newSession()
    later.conf.set("tickhouse.warehouse.dir", f"{lasting}/state")
    again, runs, _ = incremental.replayed(later, growing)
    assert again.root == wh.root and runs == [R1, R2]
    assert again.version("fact", inc.run_key(R1)) == first_log

    land(src, whole, start, R2)
    assert rows(incremental.load_fact_incremental(later, growing), "fact_id") == rows(incremental.load_fact_incremental(spark, whole), "fact_id")
    streamed = rows(streaming.stream_dedupe_bars(later, growing))
    assert len(streamed) > len(staged) and streamed == rows(streaming.stream_dedupe_bars(spark, whole))

    changes = [tuple(r)[1:] for r in incremental.classify_fact_changes(spark, whole).orderBy("run_ts").collect()]
    fact = incremental.load_fact_incremental(spark, whole)
    assert changes[0][1:] == (0, 0, 0) and sum(c[0] for c in changes) == fact.count()
    assert sum(changes[1][1:]) == changes[0][0]  # every earlier row was updated, unchanged or untouched


def test_a_removed_file_starts_afresh(spark, lasting):
    src, folder = inputs(spark), f"{lasting}/sources"
    land(src, folder, dt.datetime(2000, 1, 1), R1)
    before = incremental.replayed(spark, folder)[0].root
    src["stock_history"].limit(20).write.mode("overwrite").parquet(f"{folder}/stock_history.parquet")
    assert incremental.replayed(spark, folder)[0].root != before


def test_restart_job_can_be_called_twice(spark, lasting):
    folder = f"{lasting}/sources"
    land(inputs(spark), folder, dt.datetime(2000, 1, 1), R2)
    once = rows(incremental.load_fact_restart(spark, folder))
    assert rows(incremental.load_fact_restart(spark, folder)) == once
    restarted = incremental.load_fact_restart(spark, folder)
    assert rows(restarted, "fact_id") == rows(incremental.load_fact_incremental(spark, folder), "fact_id")
