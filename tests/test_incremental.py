"""Fact merge semantics, restarts and month-partitioned storage."""

import contextlib
import datetime as dt
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickhouse.plans import incremental as inc
from tickhouse.schemas import PROFILE_EXTRACTS, STOCK_HISTORY, SYMBOL_EXTRACTS
from tickhouse.sources.tables import RunInterrupted, Warehouse

D = Decimal
R1, R2 = dt.datetime(2024, 7, 1, 5, 30), dt.datetime(2024, 8, 1, 5, 30)


def bar(symbol, day, close, ingested):
    return (symbol, day, D(1), D(2), D(1), close, D(10), close, ingested)


def inputs(spark):
    days = [dt.date(2024, 5, 1) + dt.timedelta(days=i) for i in range(70)]
    rows = [bar("AAA", d, D(10 + i % 7), dt.datetime(2024, 6, 30)) for i, d in enumerate(days)]
    rows += [bar("BBB", d, D(20), dt.datetime(2024, 6, 30)) for d in days[:40]]
    rows.append(bar("AAA", days[-1], D(99), dt.datetime(2024, 7, 20)))  # a correction after run 1
    rows.append(bar("AAA", dt.date(2024, 7, 25), None, dt.datetime(2024, 7, 26)))  # NULL close
    rows.append(bar(None, dt.date(2024, 7, 25), D(1), dt.datetime(2024, 7, 26)))  # NULL key, never loaded
    history = spark.createDataFrame(rows, STOCK_HISTORY)
    prof = lambda s, ts: (s, "N", "I", "w", "d", "c", "s", None, D(1), None, None, None, "1-2", None, None, None, ts)
    profiles = spark.createDataFrame([prof("AAA", R1), prof("AAA", R2)], PROFILE_EXTRACTS)
    symbols = spark.createDataFrame([("AAA", "A", "X", R1), ("AAA", "A", "X", R2)], SYMBOL_EXTRACTS)
    return {"stock_history": history, "profile_extracts": profiles, "symbol_extracts": symbols}


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_keeps_ids_and_times_of_unchanged_rows(spark, scratch):
    src = inputs(spark)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    inc.replay_runs(wh, src, [R1])
    first = {(r["symbol"], r["date_key"]): r for r in inc.read_fact(wh).collect()}
    inc.replay_runs(wh, src, [R1, R2])
    second = {(r["symbol"], r["date_key"]): r for r in inc.read_fact(wh).collect()}
    assert set(first) <= set(second)
    ids = [r["fact_id"] for r in second.values()]
    assert len(ids) == len(set(ids))
    for k, row in first.items():
        assert second[k]["fact_id"] == row["fact_id"]
    # BBB is not in the second run's slice window: untouched.
    bbb = [k for k in first if k[0] == "BBB"]
    assert all(second[k]["load_time"] == R1 for k in bbb)
    corrected = second[("AAA", 20240709)]
    assert corrected["close"] == D(99) and corrected["load_time"] == R2
    assert second[("AAA", 20240725)]["close"] is None
    assert all(k[0] is not None for k in second)
    new_ids = [r["fact_id"] for k, r in second.items() if k not in first]
    assert min(new_ids) > max(r["fact_id"] for r in first.values())


def test_repeated_run_changes_nothing(spark, scratch):
    src = inputs(spark)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    inc.replay_runs(wh, src, [R1, R2])
    before = snapshot(inc.read_fact(wh))
    inc.replay_runs(wh, src, [R1, R2])
    assert snapshot(inc.read_fact(wh)) == before


def test_stopped_run_restarts_to_same_state(spark, scratch):
    src = inputs(spark)
    straight = Warehouse(spark, os.path.join(scratch, "straight"))
    inc.replay_runs(straight, src, [R1, R2])
    stopped = Warehouse(spark, os.path.join(scratch, "stopped"))
    inc.replay_runs(stopped, src, [R1])
    earlier = snapshot(inc.read_fact(stopped))
    reader = inc.read_fact(stopped)
    run = inc.run_inputs(src, R2)
    try:
        inc.run_incremental(stopped, R2, run["bars_seen"], run["profiles"], run["symbols"], stop_before_switch=True)
        raise AssertionError("expected the run to stop")
    except RunInterrupted:
        pass
    # Stopped before its rows took effect: readers see the earlier state.
    assert snapshot(inc.read_fact(stopped)) == earlier
    inc.replay_runs(stopped, src, [R1, R2])
    assert snapshot(inc.read_fact(stopped)) == snapshot(inc.read_fact(straight)) != earlier
    assert snapshot(reader) == earlier  # a reader that started before the run finishes on what it found


def test_only_touched_months_are_rewritten(spark, scratch):
    src = inputs(spark)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    inc.replay_runs(wh, src, [R1])
    before = wh.version("fact")["folders"]
    files = {name: sorted(os.listdir(folder)) for name, folder in before.items()}
    inc.replay_runs(wh, src, [R1, R2])
    after = wh.version("fact")["folders"]
    assert {m for m in after if after[m] != before.get(m)} == {"202406", "202407"}
    assert {name: sorted(os.listdir(folder)) for name, folder in before.items()} == files
    months = {r["month"] for r in inc.read_fact(wh, with_month=True).select("month").distinct().collect()}
    assert months == {202405, 202406, 202407}


def test_profile_conflict_fails_the_run(spark, scratch):
    src = inputs(spark)
    prof = lambda beta: ("AAA", "N", "I", "w", "d", "c", "s", None, D(beta), None, None, None, "1-2", None, None, None, R1)
    src["profile_extracts"] = spark.createDataFrame([prof(1), prof(2)], PROFILE_EXTRACTS)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    try:
        inc.replay_runs(wh, src, [R1])
        raise AssertionError("expected a conflict")
    except inc.ProfileConflictError:
        pass


def test_sync_adds_missing_columns_without_rewrite(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    stand_in = spark.createDataFrame([(1, "AAA", 20240701, D(1))], "fact_id bigint, symbol string, date_key int, close decimal(18,8)")
    wh.ensure_table("fact", stand_in.schema)
    wh.replace("fact", stand_in, "r0")
    added = inc.sync_fact_columns(wh)
    assert "load_time" in added and "fact_id" not in added
    assert inc.sync_fact_columns(wh) == []
    out = wh.read("fact").select(*inc.FACT_INCREMENTAL.names).first()
    assert out["fact_id"] == 1 and out["beta"] is None and out["load_time"] is None


def test_fact_slice_filters_reach_the_scan(spark, sf001):
    bars = spark.read.parquet(os.path.join(sf001, "stock_history.parquet"))
    profiles = spark.read.parquet(os.path.join(sf001, "profile_extracts.parquet")).where(F.col("extracted_at") == R1)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        inc.fact_slice(bars, profiles, 20250630).explain()
    plan = buf.getvalue()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2025-05-01)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_rows_lookback_writes_full_frames(spark, scratch):
    """With lookback by rows, every written row equals a recomputation over all bars seen."""
    src = inputs(spark)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    inc.replay_runs(wh, src, [R1, R2], lookback="rows")
    seen = src["stock_history"].where(F.col("ingested_at") <= F.lit(R2))
    full = inc.close_metrics(inc.staged_keyed_bars(seen)).select("symbol", "date_key", "moving_avg_30_day", "daily_change")
    fact = inc.read_fact(wh).where(F.col("load_time") == F.lit(R2)).select("symbol", "date_key", "moving_avg_30_day", "daily_change")
    assert fact.count() > 0
    assert fact.exceptAll(full.join(fact.select("symbol", "date_key"), ["symbol", "date_key"])).count() == 0


def test_repeating_a_finished_run_finds_nothing_to_change(spark, scratch):
    src = inputs(spark)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    inc.replay_runs(wh, src, [R1, R2])
    before = snapshot(inc.read_fact(wh))
    run = inc.run_inputs(src, R2)
    with pytest.raises(ValueError, match="not the latest"):
        inc.load_fact(wh, run["bars_seen"], run["profiles"], R1, repeat=True)
    counts = inc.load_fact(wh, run["bars_seen"], run["profiles"], R2, repeat=True)
    assert counts["inserted"] == 0 and counts["updated"] == 0 and counts["unchanged"] > 0
    assert snapshot(inc.read_fact(wh)) == before


def test_failed_runs_are_recorded_and_skipped(spark, scratch):
    src = inputs(spark)
    def prof(beta, ts):
        return ("AAA", "N", "I", "w", "d", "c", "s", None, D(beta), None, None, None, "1-2", None, None, None, ts)

    src["profile_extracts"] = spark.createDataFrame([prof(1, R1), prof(1, R2), prof(2, R2)], PROFILE_EXTRACTS)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    inc.replay_runs(wh, src, [R1, R2], on_conflict="skip")
    failed = inc.failed_runs(wh)
    assert [k for k, _ in failed] == [inc.run_key(R2)] and "AAA" in failed[0][1]
    assert {r["load_time"] for r in inc.read_fact(wh).collect()} == {R1}
