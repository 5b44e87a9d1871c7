"""Correlations in blocks, prices as known, and the log of what past rebuilds changed."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickhouse.jobs.common import sources
from tickhouse.operators.staging import bar_states, dedupe_bars
from tickhouse.plans import rebuild
from tickhouse.schemas import BAR_MEASURES


def test_states_that_hold_are_the_bars_of_that_time(spark, data_root):
    history = sources(spark, os.path.join(data_root, "odd"), "stock_history")["stock_history"]
    states = bar_states(history).cache()
    columns = ["symbol", "date", *BAR_MEASURES]
    arrivals = sorted(r[0] for r in history.select("ingested_at").distinct().collect())
    for t in (arrivals[len(arrivals) // 10], arrivals[len(arrivals) // 2], arrivals[-1]):
        at = F.lit(t)
        held = states.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).select(columns)
        bars = dedupe_bars(history.where(F.col("ingested_at") <= at)).where("symbol is not null and date is not null").select(columns)
        assert bars.count() and held.exceptAll(bars).isEmpty() and bars.exceptAll(held).isEmpty()


def test_change_log_equals_comparing_whole_rebuilds(spark, data_root):
    src = sources(spark, os.path.join(data_root, "odd"), "stock_history", "symbol_extracts", "profile_extracts")
    all_runs = sorted(r[0] for r in src["profile_extracts"].select("extracted_at").distinct().collect())
    runs = all_runs[::10] + all_runs[-1:]
    some = {t: src[t].where(F.col("extracted_at").isin(runs)) for t in ("symbol_extracts", "profile_extracts")}
    log = {r.run_ts: tuple(r)[1:] for r in rebuild.fact_change_log(src["stock_history"], some["symbol_extracts"], some["profile_extracts"]).collect()}
    values, before = [*BAR_MEASURES, "moving_avg_7_days", "moving_avg_30_days", "moving_avg_90_days"], {}
    assert sorted(log) == runs
    for ts in runs:
        upto, now = F.col("extracted_at") <= F.lit(ts), F.col("extracted_at") == F.lit(ts)
        companies = rebuild.build_dim_company(rebuild.snapshot_profiles(some["profile_extracts"].where(upto))[0])
        staged = dedupe_bars(src["stock_history"].where(F.col("ingested_at") <= F.lit(ts)))
        fact = rebuild.build_fact(staged, some["symbol_extracts"].where(now), companies, some["profile_extracts"].where(now))
        bars = {(r.symbol, r.date_key): (r.company_id, [r[c] for c in values]) for r in fact.collect()}
        both = bars.keys() & before.keys()
        rekeyed, restated = (sum(bars[k][i] != before[k][i] for k in both) for i in (0, 1))
        assert log[ts] == (len(bars), len(bars.keys() - before.keys()), len(before.keys() - bars.keys()), rekeyed, restated), ts
        before = bars
    assert sum(x[0] for x in log.values()) and sum(x[4] for x in log.values())
