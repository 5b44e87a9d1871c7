"""Joins of the run-by-run loads: no run may send a side of them through the driver, or deal out bars more than once."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from test_incremental import R1, R2, bar, inputs
from test_plans import plan_text
from tickhouse.operators.scd import CHANGE
from tickhouse.operators.staging import bars_by_symbol, dedupe_bars
from tickhouse.plans import incremental as inc
from tickhouse.schemas import DIM_COMPANY, DIM_SYMBOL


def stored(spark, df, folder):
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def test_company_versions_are_merged(spark, scratch):
    profiles = stored(spark, inputs(spark)["profile_extracts"], f"{scratch}/profiles")
    dim = stored(spark, spark.createDataFrame([], DIM_COMPANY).withColumn(CHANGE, F.lit(None).cast("string")), f"{scratch}/dim")
    loaded, rejects = inc.load_dim_company(dim, profiles, R1)
    assert "Broadcast" not in plan_text(loaded) + plan_text(rejects)


def test_symbols_and_fact_slices_are_merged(spark, scratch):
    src = {name: stored(spark, df, f"{scratch}/{name}") for name, df in inc.run_inputs(inputs(spark), R2).items()}
    dim = stored(spark, spark.createDataFrame([("AAA", "A", "X")], DIM_SYMBOL).withColumn(CHANGE, F.lit(None).cast("string")), f"{scratch}/dim")
    assert "Broadcast" not in plan_text(inc.load_dim_symbol(dim, src["symbols"])[0])
    assert "Broadcast" not in plan_text(inc.fact_slice(src["bars_seen"], src["profiles"], 20240601))


def test_bars_are_dealt_out_once_for_windows_and_merge(spark, scratch):
    src = {name: stored(spark, df, f"{scratch}/{name}") for name, df in inc.run_inputs(inputs(spark), R2).items()}
    target = stored(spark, spark.createDataFrame([], inc.FACT_STORED), f"{scratch}/fact")
    plan = plan_text(inc.merge_fact(target, inc.fact_slice(src["bars_seen"], src["profiles"], 20240601), R2, 0))
    shuffles = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert not [line for line in shuffles if "date" in line.split("hashpartitioning(")[1].split(")")[0]]
    assert len(shuffles) == 4  # bars, target, and twice the valuations


def test_symbols_delivered_often_are_reduced_first(spark):
    at = dt.datetime(2024, 6, 1)
    bars = [bar(s, dt.date(2024, 5, 1 + i % 3), Decimal(i), at) for s, n in (("AAA", 9), ("BBB", 2), (None, 7)) for i in range(n)]
    history = spark.createDataFrame(bars, inputs(spark)["stock_history"].schema)
    want = sorted(map(str, dedupe_bars(history).collect()))
    for most in (1, 5, 8, 100):
        assert sorted(map(str, bars_by_symbol(history, most).collect())) == want
    assert "Union" in plan_text(bars_by_symbol(history, 5)) and "Union" not in plan_text(bars_by_symbol(history, 9))


def test_orphans_are_counted_by_key(spark, scratch):
    fact = stored(spark, spark.createDataFrame([("AAA", 1), ("AAA", 2), ("BBB", 2), ("BBB", None), (None, 1)], "symbol string, date_key int"), f"{scratch}/fact")
    symbols = stored(spark, spark.createDataFrame([("AAA",), (None,)], "symbol string"), f"{scratch}/symbols")
    days = stored(spark, spark.createDataFrame([(1,)], "date_key int"), f"{scratch}/days")
    audit = inc.audit_fact_orphans(fact, symbols, days)
    assert [r["count"] for r in audit.collect()] == [3, 3] and "Broadcast" not in plan_text(audit)
