"""Hand-worked cases for the calendar, keys and price metrics."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickhouse.functions import dates, metrics
from tickhouse.operators.staging import dedupe_bars
from tickhouse.plans.incremental import close_metrics
from tickhouse.plans.rebuild import build_dim_date
from tickhouse.schemas import STOCK_HISTORY

D = Decimal


def bars(spark, rows):
    full = [
        (s, d, o, o, o, c, D(100), c, dt.datetime(2024, 1, 1)) for s, d, o, c in rows
    ]
    return spark.createDataFrame(full, STOCK_HISTORY)


def test_close_metrics_hand_worked(spark):
    closes = [D(11), D(12), D(0), D(9), D(10)]
    days = [dt.date(2024, 7, 2) + dt.timedelta(days=i) for i in range(5)]
    df = bars(spark, [("AAA", d, D(1), c) for d, c in zip(days, closes)])
    staged = dedupe_bars(df).withColumn("date_key", dates.date_key(F.col("date")))
    out = close_metrics(staged).orderBy("date_key").collect()
    assert [r["daily_change"] for r in out] == [None, D(1), D(-12), D(9), D(1)]
    assert [r["daily_change_pct"] for r in out] == [D(0), D("9.09090909"), D(-100), D(0), D("11.11111111")]
    assert [r["moving_avg_7_day"] for r in out] == [D(11), D("11.5"), D("7.66666667"), D(8), D("8.4")]


def test_intraday_return_zero_and_null_open(spark):
    df = spark.createDataFrame(
        [(D(10), D(11)), (D(0), D(9)), (None, D(3)), (D(2), None)], "open decimal(18,8), close decimal(18,8)"
    )
    out = df.select(
        metrics.intraday_change(F.col("open"), F.col("close")).alias("c"),
        metrics.intraday_return(F.col("open"), F.col("close")).alias("r"),
    ).collect()
    assert [r["c"] for r in out] == [D(1), D(9), None, None]
    assert [r["r"] for r in out] == [0.1, 0.0, 0.0, 0.0]


def test_dedupe_takes_each_maximum_independently(spark):
    df = spark.createDataFrame(
        [("AAA", dt.date(2024, 7, 1), D(10), None, D(9), None, None, None, dt.datetime(2024, 7, 2)),
         ("AAA", dt.date(2024, 7, 1), D(11), None, D(8), None, None, None, dt.datetime(2024, 7, 3)),
         (None, None, D(1), None, None, None, None, None, dt.datetime(2024, 7, 3)),
         (None, None, D(2), None, None, None, None, None, dt.datetime(2024, 7, 3))],
        STOCK_HISTORY,
    )
    out = {(r["symbol"], r["date"]): r for r in dedupe_bars(df).collect()}
    assert out[("AAA", dt.date(2024, 7, 1))]["open"] == D(11)
    assert out[("AAA", dt.date(2024, 7, 1))]["low"] == D(9)
    assert out[(None, None)]["open"] == D(2)
    assert len(out) == 2


def test_calendar_counts_and_iso_week(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 36525
    assert cal.where("is_trading_day").count() == 26060
    per_year = {r["year"]: r["n"] for r in cal.where("is_trading_day").groupBy("year").agg(F.count("*").alias("n")).collect()}
    assert (per_year[2023], per_year[2024], per_year[2025], per_year[2026]) == (260, 252, 251, 251)
    row = cal.where(F.col("date_key") == 20241230).first()
    assert (row["week_of_year"], row["year"], row["day_of_week"], row["day_of_week_name"]) == (1, 2024, 2, "Monday")


def test_observed_date_parts_convention(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 7),), (dt.date(1922, 2, 24),)], "d date")
    out = {r["date_key"]: r for r in df.select(*dates.observed_date_parts(F.col("d"))).collect()}
    assert out[20240707]["day_of_week"] == 0 and out[20240707]["day_of_week_name"] == "Sun"
    assert out[20240707]["month_name"] == "Jul" and out[20240707]["is_trading_day"] is True
    assert out[19220224]["year"] == 1922


def test_lookback_bounds_on_key_arithmetic():
    assert dates.lookback_bound(20250630, 178) == 20250452
    assert dates.lookback_bound(20250630, 89) == 20250541
    assert dates.lookback_bound(0, 178) == 0
    assert dates.first_date_with_key_at_least(20250452) == dt.date(2025, 5, 1)
    assert dates.first_date_with_key_at_least(20259924) == dt.date(2026, 1, 1)
    assert dates.first_date_with_key_at_least(20250013) == dt.date(2025, 1, 1)
    assert dates.first_date_with_key_at_least(20250230) == dt.date(2025, 3, 1)
    assert dates.first_date_with_key_at_least(0) is None


def test_trailing_mean_skips_nulls_but_keeps_their_slot(spark):
    df = spark.createDataFrame([(1, D(4)), (2, None), (3, D(8)), (4, None)], "i int, x decimal(18,8)")
    w = Window.orderBy("i")
    out = [r["m"] for r in df.select(metrics.trailing_mean(F.col("x"), w, 2, 8, "decimal(18,8)").alias("m")).orderBy("i").collect()]
    assert out == [D(4), D(4), D(8), D(8)]


def test_conform_casts_fills_defaults_and_rejects_long_text(spark):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql.types import BooleanType, StringType, StructField, StructType

    from tickhouse.operators.staging import conform

    target = StructType([StructField("symbol", StringType()), StructField("is_current", BooleanType()), StructField("ceo", StringType())])
    ok = conform(spark.createDataFrame([("AAA",)], "symbol string"), target, {"is_current": F.lit(True)}).first()
    assert (ok["symbol"], ok["is_current"], ok["ceo"]) == ("AAA", True, None)
    too_long = spark.createDataFrame([("S" * 17,)], "symbol string")
    with pytest.raises(PySparkException):
        conform(too_long, target).collect()


def test_typed_read_names_missing_and_mistyped_columns(spark, scratch):
    import os

    import pytest

    from tickhouse.sources.readers import SchemaMismatchError, read_typed

    path = os.path.join(scratch, "bars")
    spark.createDataFrame([("AAA", 1.5)], "symbol string, close double").write.parquet(path)
    declared = STOCK_HISTORY
    with pytest.raises(SchemaMismatchError, match="'date' is missing"):
        read_typed(spark, path, declared, "stock_history")
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    with pytest.raises(SchemaMismatchError, match="'close' is stored as double"):
        read_typed(spark, path, StructType([StructField("symbol", StringType()), STOCK_HISTORY["close"]]), "stock_history")
    ok = read_typed(spark, path, StructType([StructField("close", DoubleType())]), "stock_history")
    assert ok.columns == ["close"] and ok.count() == 1


def test_percent_change_is_rounded_once(spark):
    closes = [("100.00000019", "155.26315819"), ("3", "2"), ("0.00000003", "0.00000002"), ("-2", "1"), ("8", "8.00000001"), ("0", "1")]
    rows = [(i, t, Decimal(c)) for i, pair in enumerate(closes) for t, c in enumerate(pair)]
    bars = spark.createDataFrame(rows, "pair int, t int, close decimal(18,8)")
    change = metrics.close_change_pct(F.col("close"), Window.partitionBy("pair").orderBy("t"))
    found = [r.pct for r in bars.select("pair", "t", change.alias("pct")).where("t = 1").orderBy("pair").collect()]
    exact = [(Fraction(b) - Fraction(a)) * 100 / Fraction(a) if Fraction(a) else Fraction(0) for a, b in closes]
    half_up = [Decimal((abs(x) * 10**8 + Fraction(1, 2)).__floor__()).scaleb(-8) * (-1 if x < 0 else 1) for x in exact]
    assert found == half_up and found[0] == Decimal("55.26315789")


def test_means_from_running_totals_equal_framed_means(spark):
    values = [D("0.00000001"), None, D("0.00000002"), D("-0.00000003"), None, None, None, D("83.80865393"), D("-9999999999.99999999"), D("0.005"), D(0)] * 9
    df = spark.createDataFrame(list(enumerate(values)), "i int, x decimal(18,8)")
    w = Window.orderBy("i")
    for n, scale, dtype in ((2, 8, "decimal(18,8)"), (7, 2, "decimal(38,2)"), (90, 8, "decimal(18,8)")):
        both = metrics.with_running_totals(df, "x", w).select(metrics.mean_of_totals(w, n, scale, dtype).alias("a"), metrics.trailing_mean(F.col("x"), w, n, scale, dtype).alias("b"))
        assert all(r["a"] == r["b"] for r in both.collect()), n
