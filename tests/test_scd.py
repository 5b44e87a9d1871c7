"""Type-2 snapshot, incremental company versions and the type-1 symbol upsert."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickhouse.operators.scd import change_log, upsert_symbols
from tickhouse.plans.incremental import load_dim_company
from tickhouse.plans.rebuild import build_dim_company, snapshot_profiles
from tickhouse.schemas import DIM_COMPANY, DIM_SYMBOL, PROFILE_EXTRACTS, SYMBOL_EXTRACTS

T1, T2, T3 = dt.datetime(2024, 7, 1, 5, 30), dt.datetime(2024, 8, 1, 5, 30), dt.datetime(2024, 9, 2, 5, 30)


def profile(symbol, ts, ceo="X", website="w", beta=None, sector="Tech"):
    beta = None if beta is None else Decimal(beta)
    return (symbol, "Name " + str(symbol), "Ind", website, "desc", ceo, sector, None, beta, None, None, None, None, None, None, None, ts)


def extracts(spark):
    rows = [
        profile("AAA", T1, ceo="X"), profile("AAA", T2, ceo="Y"), profile("AAA", T3, ceo="X"),
        profile("BBB", T1, website=None), profile("BBB", T2, website=None), profile("BBB", T3, website="set"),
        profile("CCC", T1, beta=1), profile("CCC", T2, beta=2), profile("CCC", T3, beta=3),
        profile("DDD", T1),
        profile("EEE", T2), profile("EEE", T3), profile("EEE", T3),
        # A run with two differing rows for one symbol is sat out.
        profile("FFF", T1), profile("FFF", T2, ceo="P"), profile("FFF", T2, ceo="Q"), profile("FFF", T3),
        profile(None, T1),
    ]
    return spark.createDataFrame(rows, PROFILE_EXTRACTS)


def versions(snapshot, symbol):
    return [(r["valid_from"], r["valid_to"]) for r in snapshot.where(F.col("symbol") == symbol).orderBy("valid_from").collect()]


def test_snapshot_three_runs(spark):
    snapshot, conflicts = snapshot_profiles(extracts(spark))
    assert versions(snapshot, "AAA") == [(T1, T2), (T2, T3), (T3, None)]
    assert versions(snapshot, "BBB") == [(T1, T3), (T3, None)]
    assert versions(snapshot, "CCC") == [(T1, None)]
    assert versions(snapshot, "DDD") == [(T1, None)]
    assert versions(snapshot, "EEE") == [(T2, None)]
    assert versions(snapshot, "FFF") == [(T1, None)]
    assert [(r["symbol"], r["extracted_at"]) for r in conflicts.collect()] == [("FFF", T2)]


def test_snapshot_advances_run_by_run_like_all_at_once(spark):
    rows = extracts(spark)
    whole, _ = snapshot_profiles(rows)
    step = None
    for ts in (T1, T2, T3):
        step, _ = snapshot_profiles(rows.where(F.col("extracted_at") == ts), step)
        step = spark.createDataFrame(step.collect(), step.schema)
    assert whole.count() == step.count()
    assert whole.exceptAll(step).count() == 0


def test_dim_company_laws(spark):
    dim = build_dim_company(snapshot_profiles(extracts(spark))[0])
    assert dim.select("company_id").distinct().count() == dim.count()
    assert dim.where("is_current").groupBy("symbol").count().where("count > 1").count() == 0


def test_incremental_company_close_then_open(spark):
    rows = extracts(spark)
    dim = spark.createDataFrame([], DIM_COMPANY)
    for ts in (T1, T2, T3):
        dim, rejects = load_dim_company(dim, rows.where(F.col("extracted_at") == ts), ts)
        dim = spark.createDataFrame(dim.collect(), DIM_COMPANY)
    aaa = dim.where("symbol = 'AAA'").orderBy("effective_date").collect()
    assert [(r["effective_date"], r["end_date"], r["is_current"]) for r in aaa] == [(T1, T2, False), (T2, T3, False), (T3, None, True)]
    assert all(r["company_id"] == "AAA" for r in aaa)
    # Differing rows in one run give several current rows for that run.
    fff_t2 = dim.where("symbol = 'FFF' AND effective_date = timestamp_ntz'2024-08-01 05:30:00'").count()
    assert fff_t2 == 2
    assert dim.where("symbol = 'DDD' AND is_current").count() == 1


def test_incremental_company_rejects_over_long(spark):
    long_name = ("Made-up company " * 40)[:600]
    row = list(profile("LLL", T1))
    row[1] = long_name
    src = spark.createDataFrame([tuple(row)], PROFILE_EXTRACTS)
    dim, rejects = load_dim_company(spark.createDataFrame([], DIM_COMPANY), src, T1)
    assert dim.count() == 0 and rejects.count() == 1


def test_symbol_upsert_rules(spark):
    dim = spark.createDataFrame([("AAA", "A", "NYSE"), ("BBB", "B", "NYSE")], DIM_SYMBOL)
    src = spark.createDataFrame(
        [("AAA", None, "NASDAQ", T1), ("AAA", None, "NASDAQ", T1),
         ("CCC", "C1", "X", T1), ("CCC", "C2", "X", T1),
         ("DDD", "D" * 300, "X", T1), (None, "n", "x", T1)],
        SYMBOL_EXTRACTS,
    )
    out, rejects = upsert_symbols(dim, src)
    got = sorted((r["symbol"], r["name"], r["exchange"]) for r in out.collect())
    assert got == [("AAA", None, "NASDAQ"), ("BBB", "B", "NYSE"), ("CCC", "C1", "X"), ("CCC", "C2", "X")]
    assert rejects.count() == 1


def test_ambiguous_symbol_upsert_changes_nothing(spark):
    dim = spark.createDataFrame([("AAA", "A", "NYSE"), ("BBB", "B", "NYSE")], DIM_SYMBOL)
    src = spark.createDataFrame(
        [("AAA", "A1", "NYSE", T1), ("BBB", "B1", "NYSE", T1), ("BBB", "B2", "NYSE", T1), ("CCC", "C", "X", T1)], SYMBOL_EXTRACTS
    )
    assert sorted(map(tuple, upsert_symbols(dim, src)[0].collect())) == sorted(map(tuple, dim.collect()))


def test_change_log_skips_conflicting_runs(spark):
    src = spark.createDataFrame(
        [("AAA", "A", "NYSE", T1), ("AAA", "A", "NYSE ", T2), ("AAA", "A", "X", T3), ("AAA", "A2", "X", T3)],
        SYMBOL_EXTRACTS,
    )
    out = change_log(src, ["name", "exchange"]).collect()
    assert [(r["run_ts"], r["column_name"], r["old_value"], r["new_value"]) for r in out] == [(T2, "exchange", "NYSE", "NYSE ")]
