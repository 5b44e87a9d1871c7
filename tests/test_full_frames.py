"""The fact load with full frames: rows written by a run equal a full recomputation over the bars it saw."""

import os

from pyspark.sql import functions as F

from tickhouse.jobs.common import sources
from tickhouse.plans import incremental as inc
from tickhouse.sources.tables import Warehouse

VALUES = ["close", "daily_change", "daily_change_pct", "moving_avg_7_day", "moving_avg_30_day", "moving_avg_90_day"]


def test_written_rows_have_full_frames(spark, data_root, scratch):
    src = sources(spark, os.path.join(data_root, "sf0.001"), "stock_history", "profile_extracts")
    profiles = src["profile_extracts"]
    wh = Warehouse(spark, scratch)
    inc.ensure_targets(wh)
    runs = inc.extract_runs(profiles)
    for ts in (runs[5], runs[12], runs[13], runs[14], runs[22]):
        bars = src["stock_history"].where(F.col("ingested_at") <= F.lit(ts).cast("timestamp_ntz"))
        mark = inc.fact_state(wh)[0]
        inc.run_fact(wh, ts, bars, profiles.where("false"), lookback="rows")
        bound = inc.write_bound_date(mark, 89) if mark else None
        lowest = int(bound.strftime("%Y%m%d")) if bound else 0
        want = inc.close_metrics(inc.staged_keyed_bars(bars)).where(F.col("date_key") >= lowest).select("symbol", "date_key", *VALUES)
        got = inc.read_fact(wh).where(F.col("date_key") >= lowest).select("symbol", "date_key", *VALUES)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty()
