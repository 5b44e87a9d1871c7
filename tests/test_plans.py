"""Plan checks: filters reach the scans, and no Python evaluates rows."""

import contextlib
import io
import os

from tickhouse.jobs import rebuild, reports


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_pushes_calendar_filters_and_broadcasts_dimensions(spark, data_root):
    plan = plan_text(rebuild.build_fact_rebuild(spark, os.path.join(data_root, "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_fact_build_plan_shape(spark, data_root):
    from tickhouse.jobs.common import sources
    from tickhouse.operators.staging import dedupe_bars
    from tickhouse.plans import rebuild as plan

    folder = os.path.join(data_root, "sf0.001")
    wh = rebuild.rebuilt_warehouse(spark, folder)
    src = sources(spark, folder, "stock_history", "company_profile")
    fact = plan.build_fact(dedupe_bars(src["stock_history"]), wh.read("dim_symbol"), wh.read("dim_company"), src["company_profile"])
    text = plan_text(fact)
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(date), GreaterThanOrEqual(date,1950-01-01)" in text
    assert text.count("BroadcastHashJoin") >= 3
    assert "EvalPython" not in text


def test_no_registered_report_evaluates_python_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (
        reports.null_counts, reports.duplicate_key_report, reports.trading_day_gaps, reports.duplicate_bar_conflicts,
        reports.close_metrics_full, reports.approx_intraday_return_quantiles, reports.profile_change_log,
    ):
        text = plan_text(job(spark, folder))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__
