"""Repairs of the stored fact, the log of changes, typed inserts and first loads, on small made-up feeds."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from test_continuation import land, lasting, rows
from test_incremental import R1, R2, bar, inputs
from tickhouse.jobs import incremental, rebuild, streaming
from tickhouse.plans import incremental as inc
from tickhouse.schemas import BAR_MEASURES, COMPANY_PROFILE, SYMBOL_EXTRACTS, SYMBOLS
from tickhouse.sources.tables import Warehouse

START = dt.datetime(2000, 1, 1)


def test_repair_equals_full_recomputation_and_comes_to_rest(spark, scratch):
    src = inputs(spark)
    late = [bar("BBB", dt.date(2024, 5, 4 + i), Decimal(50 + i), dt.datetime(2024, 7, 15)) for i in range(2)] + [bar("CCC", dt.date(2024, 4, 30), Decimal(7), dt.datetime(2024, 7, 15))]
    src["stock_history"] = src["stock_history"].union(spark.createDataFrame(late, src["stock_history"].schema))
    wh = Warehouse(spark, scratch)
    inc.replay_runs(wh, src, [R1, R2])
    before = {(r["symbol"], r["date_key"]): r for r in inc.read_fact(wh).collect()}
    seen = inc.run_inputs(src, R2)
    changes = {(r["symbol"], r["date_key"]): r["_action"] for r in inc.repair_fact(wh, seen["bars_seen"], seen["profiles"], R2).collect()}
    fact = inc.read_fact(wh)
    columns = ["symbol", "date_key", *inc.BAR_FACT_COLUMNS]
    assert rows(fact.select(*columns)) == rows(inc.close_metrics(inc.staged_keyed_bars(seen["bars_seen"])).select(*columns))
    after = {(r["symbol"], r["date_key"]): r for r in fact.collect()}
    assert changes[("CCC", 20240430)] == "insert" and changes[("BBB", 20240504)] == "update"
    assert {k for k in after if after[k] != before.get(k)} == set(changes) and len({r["fact_id"] for r in after.values()}) == len(after)
    assert all(after[k]["fact_id"] == before[k]["fact_id"] and after[k]["range"] == before[k]["range"] for k in before)
    assert {20240430} <= {r["date_key"] for r in wh.read("dim_date").collect()}
    assert inc.repair_fact(wh, seen["bars_seen"], seen["profiles"], R2).count() == 0
    assert {(r["symbol"], r["date_key"]): r for r in inc.read_fact(wh).collect()} == after


def test_log_equals_comparing_targets_row_by_row(spark, lasting):
    src, growing = inputs(spark), f"{lasting}/growing"
    renamed = [("AAA", "A", "X", R1), ("BBB", "B", "X", R1), ("AAA", "A2", "X", R2), ("CCC", None, "X", R2)]
    src["symbol_extracts"] = spark.createDataFrame(renamed, SYMBOL_EXTRACTS)
    land(src, growing, START, R1)
    first = rows(incremental.continue_incremental_warehouse(spark, growing))
    land(src, growing, R1, R2)
    log = incremental.continue_incremental_warehouse(spark, growing)
    found = {(r["run_ts"], r["table_name"]): tuple(r)[2:] for r in log.collect()}
    assert rows(log.where(F.col("run_ts") == F.lit(R1))) == first and len(found) == 8
    assert found[(R2, "DIM_SYMBOL_3")] == (2, 1, 1, 3)

    wh = incremental.replayed(spark, growing)[0]
    keys = {"dim_company": ["symbol", "effective_date"], "dim_symbol": ["symbol"], "dim_date": ["date_key"], "fact": ["symbol", "date_key"]}
    for table, key in keys.items():
        old, new = ({tuple(r[k] for k in key): r for r in wh.read(table, after=inc.run_key(ts)).collect()} for ts in (R1, R2))
        inserted, updated = len(new.keys() - old.keys()), sum(new[k] != old[k] for k in old)
        assert found[(R2, inc.AUDIT_TABLE_NAMES[table])] == (len(old), inserted, updated, len(new)), table
        audited = {r["check_name"]: r["count"] for r in wh.read("audits", inc.run_key(R1).__eq__).collect()}
        assert audited[inc.AUDIT_TABLE_NAMES[table]] == len(old)
    assert rows(wh.read("audits", inc.run_key(R2).__eq__)) == rows(incremental.incremental_warehouse(spark, growing))


def profile(symbol, ceo="c", beta=1, range_="1-2"):
    return (symbol, "N", "I", "w", "d", ceo, "s", None, Decimal(beta), None, None, None, range_, None, None, None)


@pytest.fixture()
def current_sources(spark, lasting):
    """A folder with bars of three symbols, profiles that differ in the CEO or are too long, and a symbol list."""
    folder, day, at = f"{lasting}/current", dt.date(2024, 5, 1), dt.datetime(2024, 6, 1)
    long_symbol = "S" * 17
    bars = [bar(s, day + dt.timedelta(days=i), Decimal(5), at) for s in ("AAA", "BBB", long_symbol) for i in range(3)]
    profiles = [profile("AAA"), profile("AAA", ceo="other"), profile("AAA"), profile("BBB", range_="9" * 65), profile("BBB", beta=2)]
    spark.createDataFrame(bars, inputs(spark)["stock_history"].schema).write.parquet(f"{folder}/stock_history.parquet")
    spark.createDataFrame([tuple(p[:len(COMPANY_PROFILE)]) for p in profiles], COMPANY_PROFILE).write.parquet(f"{folder}/company_profile.parquet")
    spark.createDataFrame([("AAA", "A", "X")], SYMBOLS).write.parquet(f"{folder}/symbols.parquet")
    return folder


def test_first_run_inserts_a_row_per_differing_profile(spark, current_sources):
    counts = {r["check_name"]: r["count"] for r in incremental.incremental_first_run(spark, current_sources).collect()}
    assert counts["FACT_STOCK_HISTORY_3"] == 2 * 3 + 2 * 3 + 3


def test_over_long_rows_are_set_aside(spark, current_sources):
    found = incremental.conform_fact_inserts(spark, current_sources).collect()
    rejected = sorted((r["symbol"][:3], len(r["range"] or ""), tuple(r["rejected_for"])) for r in found if r["rejected_for"])
    assert len(found) == 3 + 6 + 3 and rejected == [("BBB", 65, ("range",))] * 3 + [("SSS", 0, ("symbol",))] * 3
    assert all((r["load_time"] == incremental.FIRST_RUN_TS) == (not r["rejected_for"]) for r in found)
    wh = Warehouse(spark, incremental.warehouse_root(spark, current_sources, "typed-inserts"))
    assert wh.read("fact").count() == 6 and wh.read("fact_rejects").count() == 6 and wh.schema("fact") == inc.FACT_INCREMENTAL


def test_views_show_files_that_land_later(spark, current_sources):
    counted = lambda: {r["view_name"]: r["row_count"] for r in rebuild.stage_sources(spark, current_sources).collect()}
    assert counted() == {"stg_symbols": 1, "stg_company_profile": 5, "stg_stock_history": 9}
    spark.createDataFrame([("NEW", None, None)], SYMBOLS).write.mode("append").parquet(f"{current_sources}/symbols.parquet")
    assert spark.table("stg_symbols").count() == 2
    staged = rebuild.stage_bars_dedupe(spark, current_sources)
    rebuild.stage_sources(spark, current_sources)
    assert rows(spark.table("stg_stock_history").select("symbol", "date", *BAR_MEASURES)) == rows(staged.select("symbol", "date", *BAR_MEASURES))


def test_symbol_dimension_is_a_table_that_gets_replaced(spark, current_sources):
    assert rebuild.build_dim_symbol(spark, current_sources).count() == 1
    spark.createDataFrame([("NEW", None, None), ("NEW", None, None)], SYMBOLS).write.mode("overwrite").parquet(f"{current_sources}/symbols.parquet")
    rebuild.build_dim_symbol(spark, current_sources)
    wh = Warehouse(spark, rebuild.warehouse_root(spark, current_sources, "rebuild"))
    assert rows(wh.read("dim_symbol")) == [("NEW", None, None)] * 2


def test_profile_history_goes_on_when_files_land(spark, lasting):
    src, folder = inputs(spark), f"{lasting}/growing"
    changed = src["profile_extracts"].withColumn("ceo", F.when(F.col("extracted_at") == F.lit(R2), "new").otherwise(F.col("ceo")))
    land({"profile_extracts": changed}, folder, START, R1)  # no other table is needed
    history = rebuild.company_history(spark, folder)
    opened = rows(history.read("snapshot"))
    land({"profile_extracts": changed, "stock_history": src["stock_history"]}, folder, R1, R2)
    again = rebuild.company_history(spark, folder)
    assert again.root == history.root and again.runs_of("snapshot") == ["create", inc.run_key(R1), inc.run_key(R2)]
    versions = rows(rebuild.snapshot_company_profiles(spark, folder))
    assert len(opened) == 1 and [v[-2:] for v in sorted(versions, key=lambda v: v[-2])] == [(R1, R2), (R2, None)]
    assert rebuild.build_dim_company(spark, folder).count() == 2


def test_dimension_queries_read_only_their_tables(spark, lasting):
    src = inputs(spark)
    for name, query, n in (("profile_extracts", incremental.load_dim_company_scd2, 1), ("symbol_extracts", incremental.upsert_dim_symbol, 1)):
        land({name: src[name]}, f"{lasting}/{name}", START, R2)
        assert query(spark, f"{lasting}/{name}").count() == n
    land({k: src[k] for k in ("stock_history", "profile_extracts")}, f"{lasting}/dates", START, R2)
    assert incremental.load_dim_date_observed(spark, f"{lasting}/dates").count() == 71


def test_streams_take_late_rows_into_account(spark, lasting):
    folder, first = f"{lasting}/symbols", [("AAA", "A", "X", R1), ("BBB", "B", "X", R2)]
    spark.createDataFrame(first, SYMBOL_EXTRACTS).coalesce(1).write.parquet(f"{folder}/symbol_extracts.parquet")
    assert streaming.stream_symbol_upsert(spark, folder).count() == 2
    spark.createDataFrame([("CCC", "C", "X", R2), ("AAA", "A9", "X", R2)], SYMBOL_EXTRACTS).coalesce(1).write.mode("append").parquet(f"{folder}/symbol_extracts.parquet")
    assert rows(streaming.stream_symbol_upsert(spark, folder)) == [("AAA", "A9", "X"), ("BBB", "B", "X"), ("CCC", "C", "X")]


def test_rule_counts_follow_the_symbol_list(spark, current_sources):
    failures = lambda: {r["rule"]: r["failures"] for r in streaming.stream_quality_counts(spark, current_sources).collect()}
    assert failures()["symbol_in_symbols"] == 6
    spark.createDataFrame([("BBB", None, None)], SYMBOLS).write.mode("append").parquet(f"{current_sources}/symbols.parquet")
    assert failures()["symbol_in_symbols"] == 3 and len(failures()) == 15
