"""Source profiling and cross-checks between the two loads.

Each entry point takes a session and a folder of source tables and returns a
report DataFrame. Per-symbol work is bounded by the calendar (one staged bar
per date), and every aggregation over raw bars is partial on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickhouse.functions import dates, metrics
from tickhouse.jobs import incremental as inc_jobs
from tickhouse.jobs import rebuild as rebuild_jobs
from tickhouse.jobs.common import sources, warehouse_root
from tickhouse.operators.joins import any_changed, orphans
from tickhouse.operators.quality import ROWS_COLUMN, bar_rule_flags, labelled_counts, rule_reasons
from tickhouse.operators.scd import change_log
from tickhouse.operators.staging import dedupe_bars, flag_conflicts
from tickhouse.plans import incremental as inc
from tickhouse.schemas import TEXT_LIMITS, TRACKED_PROFILE_COLUMNS
from tickhouse.sources.tables import Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe_bars(sources(spark, source_dir, "stock_history")["stock_history"])


# ----------------------------------------------------------------- source profiling


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column of every source table: one aggregation (one scan) per table."""
    src = sources(spark, source_dir)
    frames = []
    for table, df in src.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        frames.append(
            agg.selectExpr(f"'{table}' as table_name", "_rows", f"stack({len(cols)}, {stack}) as (column_name, nulls)")
            .select("table_name", "column_name", F.col("_rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint"))
        )
    return _union(frames)


def orphan_bar_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bar symbols missing from the symbol list, with bar counts and date span."""
    src = sources(spark, source_dir, "stock_history", "symbols")
    per_symbol = src["stock_history"].where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    listed = src["symbols"].select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return per_symbol.join(listed, "symbol", "left_anti").select(
        "symbol", F.col("bars").cast("bigint"), "first_date", "last_date"
    )


def symbol_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol seen anywhere: presence in the list and profiles, and bar history extent."""
    src = sources(spark, source_dir, "stock_history", "symbols", "company_profile")
    bars = src["stock_history"].where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("date").alias("bar_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = src["symbols"].where(F.col("symbol").isNotNull()).select("symbol").distinct().withColumn("in_symbols", F.lit(True))
    profiled = src["company_profile"].where(F.col("symbol").isNotNull()).select("symbol").distinct().withColumn("in_profile", F.lit(True))
    return (
        bars.join(listed, "symbol", "full_outer")
        .join(profiled, "symbol", "full_outer")
        .select(
            "symbol",
            F.coalesce("in_symbols", F.lit(False)).alias("in_symbols"),
            F.coalesce("in_profile", F.lit(False)).alias("in_profile"),
            F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
            F.coalesce("bar_dates", F.lit(0)).cast("bigint").alias("bar_dates"),
            "first_date",
            "last_date",
        )
    )


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values stored more than once, with how many distinct full rows share them."""
    src = sources(spark, source_dir, "symbols", "company_profile", "stock_history")

    def dupes(table: str, df: DataFrame, key) -> DataFrame:
        return (
            df.select(key.alias("key_value"), F.struct(*df.columns).alias("_row"))
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("_row").alias("distinct_rows"))
            .where("occurrences > 1")
            .select(F.lit(table).alias("table_name"), "key_value", F.col("occurrences").cast("bigint"), F.col("distinct_rows").cast("bigint"))
        )

    bars = src["stock_history"]
    bar_key = F.when(
        F.col("symbol").isNotNull() & F.col("date").isNotNull(),
        F.concat(F.col("symbol"), F.lit("|"), F.date_format("date", "yyyy-MM-dd")),
    )
    return _union([
        dupes("symbols", src["symbols"], F.col("symbol")),
        dupes("company_profile", src["company_profile"], F.col("symbol")),
        dupes("stock_history", bars, bar_key),
    ])


def validate_string_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored text value longer than its declared limit; one scan per table."""
    src = sources(spark, source_dir)
    frames = []
    for table, df in src.items():
        checked = [c for c in df.columns if c in TEXT_LIMITS]
        if not checked:
            continue
        over = F.filter(
            F.array(*[
                F.when(
                    F.char_length(c) > TEXT_LIMITS[c],
                    F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("length"), F.lit(TEXT_LIMITS[c]).alias("max_length")),
                )
                for c in checked
            ]),
            lambda x: x.isNotNull(),
        )
        extracted = F.col("extracted_at") if "extracted_at" in df.columns else F.lit(None).cast("timestamp_ntz")
        frames.append(
            df.select(F.lit(table).alias("table_name"), "symbol", extracted.alias("extracted_at"), F.explode(over).alias("_o"))
            .select("table_name", "symbol", "extracted_at", "_o.column_name", F.col("_o.length").cast("int").alias("length"), F.col("_o.max_length").cast("int").alias("max_length"))
        )
    return _union(frames)


def quarantine_invalid_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw bars failing any of the 15 bar rules, with reasons; clean and quarantined bars are written."""
    src = sources(spark, source_dir, "stock_history", "symbols")
    flagged = rule_reasons(bar_rule_flags(src["stock_history"], src["symbols"])).withColumn("quarantined", F.size("reasons") > 0)
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "quarantine"))
    if not wh.exists("quarantined_bars"):
        # One write, cut by the flag: each table takes its part.
        folders = wh.write("bars", flagged, by="quarantined")
        for name, part, schema in (("clean_bars", "false", src["stock_history"].schema), ("quarantined_bars", "true", flagged.drop("quarantined").schema)):
            wh.switch(name, {part: folders[part]} if part in folders else {}, "split", schema=schema)
    return wh.read("quarantined_bars")


def profile_run_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symbols with several differing rows within one extract run."""
    src = sources(spark, source_dir, "profile_extracts", "symbol_extracts")
    frames = []
    for table in ("profile_extracts", "symbol_extracts"):
        df = src[table]
        frames.append(
            df.where(F.col("symbol").isNotNull())
            .select("extracted_at", "symbol", F.struct(*df.columns).alias("_row"))
            .groupBy("extracted_at", "symbol")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("distinct_rows"))
            .where("distinct_rows > 1")
            .select(F.lit(table).alias("table_name"), F.col("extracted_at").alias("run_ts"), "symbol", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"))
        )
    return _union(frames)


def duplicate_bar_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each repeated bar key: deliveries, versions, max vs latest close, and whether the max mixes rows.

    Raw rows first fold into distinct versions per key (partial-aggregated, so
    repeated deliveries of a hot key collapse in each task), then versions
    fold into one row per key: one scan and no join. Some delivered version
    equals the per-column maximum exactly when the lexicographically largest
    version does (NULL fields order first), since a version at least as large
    as every other in each column is also the largest in dictionary order.
    """
    bars = sources(spark, source_dir, "stock_history")["stock_history"].where(
        F.col("symbol").isNotNull() & F.col("date").isNotNull()
    )
    measures = ["open", "high", "low", "close", "volume", "adjclose"]
    versions = bars.groupBy("symbol", "date", *measures).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
    )
    groups = versions.groupBy("symbol", "date").agg(
        F.sum("_n").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.max("close").alias("max_close"),
        F.max(F.struct("_last", "close")).alias("_latest"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
        F.max(F.struct(*measures)).alias("_top"),
        *[F.max(c).alias(f"_m_{c}") for c in measures],
    ).where("deliveries > 1")
    top_differs = any_changed([F.col(f"_top.{c}") for c in measures], [F.col(f"_m_{c}") for c in measures])
    return groups.select(
        "symbol", "date",
        F.col("deliveries").cast("bigint"), F.col("versions").cast("bigint"),
        "max_close", F.col("_latest.close").alias("latest_close"),
        "first_ingested_at", "last_ingested_at",
        top_differs.alias("mixed"),
    )


def trading_day_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trading days inside each symbol's bar span with no stored bar.

    The missing days are exactly the trading days strictly between two
    consecutive bar days of a symbol, so each distinct bar day is paired with
    the previous one and only the days between them are expanded: one scan,
    no anti join, and no expansion of whole spans. The window runs over
    distinct bar days, at most one row per calendar day (the calendar has
    100 years), so no symbol's rows grow with the feed's volume.
    """
    bars = sources(spark, source_dir, "stock_history")["stock_history"].where(
        F.col("symbol").isNotNull() & F.col("date").isNotNull() & dates.in_calendar(F.col("date"))
    )
    have = bars.select("symbol", "date").distinct()
    previous = F.lag("date").over(Window.partitionBy("symbol").orderBy("date"))
    between = have.select(
        "symbol", F.date_add(previous, 1).alias("_from"), F.date_sub(F.col("date"), 1).alias("_to")
    ).where(F.col("_from") <= F.col("_to"))
    return between.select("symbol", F.explode(F.sequence("_from", "_to")).alias("date")).where(
        dates.is_trading_day(F.col("date"))
    )


def stage_profiles_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct current profiles, flagged when their symbol has several differing rows."""
    profiles = sources(spark, source_dir, "company_profile")["company_profile"]
    return flag_conflicts(profiles.where(F.col("symbol").isNotNull()), ["symbol"])


def bars_with_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged bar with current profile valuations (NULL when unprofiled)."""
    src = sources(spark, source_dir, "stock_history", "company_profile")
    staged = dedupe_bars(src["stock_history"]).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    profiles = src["company_profile"].where(F.col("symbol").isNotNull()).distinct().select(
        "symbol", F.col("symbol").alias("company_id"), *inc.VALUATION_COLUMNS
    )
    return staged.select("symbol", "date", "close").join(profiles, "symbol", "left").select(
        "symbol", "date", "close", "company_id", *inc.VALUATION_COLUMNS
    )


def close_metrics_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close-to-close metrics over each symbol's whole staged history."""
    staged = inc.staged_keyed_bars(sources(spark, source_dir, "stock_history")["stock_history"])
    return inc.close_metrics(staged).select(
        "symbol", "date_key", "close", "daily_change", "daily_change_pct",
        "moving_avg_7_day", "moving_avg_30_day", "moving_avg_90_day",
    )


def observed_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental calendar columns for every distinct observed bar date."""
    return inc.observed_dates(sources(spark, source_dir, "stock_history")["stock_history"])


def approx_distinct_symbols_per_date(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per date (relative std. error ``rsd``)."""
    bars = sources(spark, source_dir, "stock_history")["stock_history"].where(F.col("date").isNotNull())
    return bars.groupBy("date").agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols"))


def approx_intraday_return_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per date, approximate 5th/50th/95th percentiles of intraday returns across symbols."""
    staged = _staged(spark, source_dir).where(
        F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull() & (F.col("open") > 0)
    )
    values = staged.select("date", metrics.intraday_return(F.col("open"), F.col("close")).alias("r"))
    q = values.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("r", [0.05, 0.5, 0.95], accuracy).alias("_q")
    )
    return q.select("date", F.col("n").cast("bigint"), F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def profile_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol and applied run, the tracked profile columns that changed, old and new values."""
    extracts = sources(spark, source_dir, "profile_extracts")["profile_extracts"]
    return change_log(extracts, TRACKED_PROFILE_COLUMNS)


def symbol_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol and applied run, changes of name or exchange that the symbol dimension overwrites."""
    extracts = sources(spark, source_dir, "symbol_extracts")["symbol_extracts"]
    return change_log(extracts, ["name", "exchange"])


def staging_init_clone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create empty staging copies of three sources (if absent) and describe them."""
    src = sources(spark, source_dir, "stock_history", "company_profile", "symbols")
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "staging"))
    copies = {
        "stg_stock_history_3_new": src["stock_history"],
        "stg_company_profile_3_new": src["company_profile"],
        "stg_symbols_3_new": src["symbols"],
    }
    rows = []
    for name, df in copies.items():
        wh.clone_schema(df, name)
        schema = wh.schema(name)
        count = wh.read(name).count()
        rows += [(name, i + 1, f.name, f.dataType.simpleString(), count) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string, row_count bigint")


# ----------------------------------------------------------------- checks on the loaded targets


def _null_or_repeated(df: DataFrame, col: str) -> DataFrame:
    """Keys that are NULL or shared by several rows, with their row counts in ``ROWS_COLUMN``.

    A grouped count (partial per task before the shuffle) rather than a window
    over the key, so a NULL or hot key never gathers its rows in one task.
    """
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias(ROWS_COLUMN))
        .where(F.col(col).isNull() | (F.col(ROWS_COLUMN) > 1))
    )


def check_target_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental targets' keys, not-null columns and foreign keys, as violation counts."""
    wh = inc_jobs.replayed(spark, source_dir)[0]
    dim_symbol, dim_date, dim_company = wh.read("dim_symbol"), wh.read("dim_date"), wh.read("dim_company")
    fact = inc.read_fact(wh)
    pk = _null_or_repeated
    return labelled_counts(
        [
            ("dim_symbol_pk", pk(dim_symbol, "symbol")),
            ("dim_date_pk", pk(dim_date, "date_key")),
            ("fact_pk", pk(fact, "fact_id")),
            ("dim_date_full_date_not_null", dim_date.where(F.col("full_date").isNull())),
            ("fact_symbol_not_null", fact.where(F.col("symbol").isNull())),
            ("fact_date_key_not_null", fact.where(F.col("date_key").isNull())),
            ("fact_symbol_fk", orphans(fact.select("symbol"), dim_symbol, "symbol")),
            ("fact_date_key_fk", orphans(fact.select("date_key"), dim_date, "date_key")),
            ("fact_company_id_fk", orphans(fact.select("company_id").where(F.col("company_id").isNotNull()), dim_company, "company_id")),
        ],
        "constraint_name",
        "violations",
    )


def interval_problems(dim: DataFrame, name: str) -> DataFrame:
    """Per symbol of a type-2 dimension, the rows that break its rules: several current versions, inverted spans, overlaps and gaps."""
    order = Window.partitionBy("symbol").orderBy(F.col("effective_date"), F.col("end_date").asc_nulls_last())
    prev_end = F.lag("end_date").over(order)
    has_prev = F.row_number().over(order) > 1
    rows = dim.select(
        "symbol", "is_current", "effective_date", "end_date",
        F.when(has_prev, prev_end).alias("_prev_end"), has_prev.alias("_has_prev"),
    )
    flags = rows.select(
        "symbol",
        F.coalesce(F.col("is_current"), F.lit(False)).alias("_cur"),
        F.coalesce(F.col("end_date") < F.col("effective_date"), F.lit(False)).alias("inverted"),
        (F.col("_has_prev") & (F.col("_prev_end").isNull() | (F.col("effective_date") < F.col("_prev_end")))).alias("overlap"),
        (F.col("_has_prev") & F.coalesce(F.col("effective_date") > F.col("_prev_end"), F.lit(False))).alias("gap"),
    )
    per = flags.groupBy("symbol").agg(
        F.count_if("_cur").alias("multiple_current"),
        F.count_if("inverted").alias("inverted"),
        F.count_if("overlap").alias("overlap"),
        F.count_if("gap").alias("gap"),
    )
    stacked = per.selectExpr(
        "symbol",
        "stack(4, 'multiple_current', if(multiple_current > 1, multiple_current, 0), 'inverted', inverted, "
        "'overlap', overlap, 'gap', gap) as (problem, problem_rows)",
    )
    return stacked.where("problem_rows > 0").select(
        F.lit(name).alias("dimension"), "symbol", "problem", F.col("problem_rows").cast("bigint")
    )


def scd2_interval_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 rule breaks in both company dimensions, which are built from the profile extracts alone."""
    rebuilt = rebuild_jobs.build_dim_company(spark, source_dir)
    incremental = inc_jobs.load_dim_company_scd2(spark, source_dir)
    return interval_problems(rebuilt, "rebuild").unionByName(interval_problems(incremental, "incremental"))


def late_bars_missed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged bars seen by the last run that the incremental fact never loaded."""
    wh, runs, src = inc_jobs.replayed(spark, source_dir)
    last = F.lit(runs[-1]).cast("timestamp_ntz")
    seen = src["stock_history"].where((F.col("ingested_at") <= last) & F.col("symbol").isNotNull() & F.col("date").isNotNull())
    firsts = seen.groupBy("symbol", "date").agg(F.min("ingested_at").alias("first_ingested_at")).withColumn(
        "date_key", dates.date_key(F.col("date"))
    )
    fact_keys = inc.read_fact(wh).select("symbol", "date_key")
    missed = firsts.join(fact_keys, ["symbol", "date_key"], "left_anti")
    first_run = F.lit(None).cast("timestamp_ntz")
    for r in reversed(runs):
        first_run = F.when(F.col("first_ingested_at") <= F.lit(r).cast("timestamp_ntz"), F.lit(r).cast("timestamp_ntz")).otherwise(first_run)
    return missed.select("symbol", "date_key", "first_ingested_at", first_run.alias("first_run_seen"))


METRIC_COLUMNS = ["daily_change", "daily_change_pct", "moving_avg_7_day", "moving_avg_30_day", "moving_avg_90_day"]


def incremental_drift_vs_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental fact rows whose metrics differ from a full recomputation."""
    wh, runs, src = inc_jobs.replayed(spark, source_dir)
    seen = src["stock_history"].where(F.col("ingested_at") <= F.lit(runs[-1]).cast("timestamp_ntz"))
    full = inc.close_metrics(inc.staged_keyed_bars(seen)).select(
        "symbol", "date_key", *[F.col(c).alias(f"full_{c}") for c in METRIC_COLUMNS]
    )
    fact = inc.read_fact(wh).select("symbol", "date_key", *[F.col(c).alias(f"inc_{c}") for c in METRIC_COLUMNS])
    joined = fact.join(full, ["symbol", "date_key"])
    drift = any_changed([F.col(f"inc_{c}") for c in METRIC_COLUMNS], [F.col(f"full_{c}") for c in METRIC_COLUMNS])
    return joined.where(drift).select(
        "symbol", "date_key", *[f"inc_{c}" for c in METRIC_COLUMNS], *[f"full_{c}" for c in METRIC_COLUMNS]
    )


def rebuild_vs_incremental_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol, which bar dates each fact holds."""
    rebuilt = rebuild_jobs.build_fact_rebuild(spark, source_dir).select("symbol", "date_key").distinct()
    incremental = inc.read_fact(inc_jobs.replayed(spark, source_dir)[0]).select("symbol", "date_key").distinct()
    both = rebuilt.withColumn("_r", F.lit(1)).join(incremental.withColumn("_i", F.lit(1)), ["symbol", "date_key"], "full_outer")
    per = both.groupBy("symbol").agg(
        F.count("_r").alias("rebuild_dates"),
        F.count("_i").alias("incremental_dates"),
        F.count_if(F.col("_r").isNotNull() & F.col("_i").isNotNull()).alias("both_dates"),
    )
    return per.select(
        "symbol",
        *[F.col(c).cast("bigint") for c in ("rebuild_dates", "incremental_dates", "both_dates")],
        (F.col("rebuild_dates") - F.col("both_dates")).cast("bigint").alias("only_rebuild"),
        (F.col("incremental_dates") - F.col("both_dates")).cast("bigint").alias("only_incremental"),
    )


# ----------------------------------------------------------------- reference SQL (DuckDB), used by the tests

#: Close metrics over whole staged histories, in exact integer units of 1e-8
#: (half away from zero), so no floating-point rounding enters the reference.
CLOSE_METRICS_FULL_SQL = """
WITH staged AS (
    SELECT symbol, date, max(close) AS close FROM stock_history
    WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date
), units AS (
    SELECT symbol, (year(date) * 10000 + month(date) * 100 + day(date))::INTEGER AS date_key, close,
           (close::DECIMAL(38, 8) * 100000000)::HUGEINT AS u
    FROM staged
), framed AS (
    SELECT *,
        lag(u) OVER w AS p,
        sum(u) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
        count(u) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
        sum(u) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
        count(u) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
        sum(u) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s90,
        count(u) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS n90
    FROM units
    WINDOW w AS (PARTITION BY symbol ORDER BY date_key)
)
SELECT symbol, date_key, close::DOUBLE AS close,
    ((u - p)::DOUBLE / 1e8) AS daily_change,
    CASE WHEN p IS NULL OR p = 0 THEN 0.0
         ELSE (sign(u - p) * ((2 * abs(u - p) * 10000000000 + abs(p)) // (2 * abs(p))) * sign(p))::DOUBLE / 1e8 END
        AS daily_change_pct,
    CASE WHEN n7 = 0 THEN NULL ELSE (sign(s7) * ((2 * abs(s7) + n7) // (2 * n7)))::DOUBLE / 1e8 END AS moving_avg_7_day,
    CASE WHEN n30 = 0 THEN NULL ELSE (sign(s30) * ((2 * abs(s30) + n30) // (2 * n30)))::DOUBLE / 1e8 END AS moving_avg_30_day,
    CASE WHEN n90 = 0 THEN NULL ELSE (sign(s90) * ((2 * abs(s90) + n90) // (2 * n90)))::DOUBLE / 1e8 END AS moving_avg_90_day
FROM framed
"""

#: Bar symbols missing from the symbol list.
ORPHAN_BAR_SYMBOLS_SQL = """
SELECT symbol, count(*)::BIGINT AS bars, min(date) AS first_date, max(date) AS last_date
FROM stock_history
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM symbols WHERE symbol IS NOT NULL)
GROUP BY symbol
"""

#: Incremental calendar columns for every distinct observed bar date.
OBSERVED_DATE_PARTS_SQL = """
SELECT (year(date) * 10000 + month(date) * 100 + day(date))::INTEGER AS date_key, date AS full_date,
       dayofweek(date)::INTEGER AS day_of_week, strftime(date, '%a') AS day_of_week_name,
       day(date)::INTEGER AS day_of_month, dayofyear(date)::INTEGER AS day_of_year,
       weekofyear(date)::INTEGER AS week_of_year, month(date)::INTEGER AS month_number,
       strftime(date, '%b') AS month_name, quarter(date)::INTEGER AS quarter, year(date)::INTEGER AS year,
       true AS is_trading_day
FROM (SELECT DISTINCT date FROM stock_history WHERE date IS NOT NULL)
"""

#: Keys stored more than once, with their distinct full rows.
DUPLICATE_KEY_REPORT_SQL = """
SELECT 'symbols' AS table_name, symbol AS key_value, count(*)::BIGINT AS occurrences,
       count(DISTINCT (symbol, name, exchange))::BIGINT AS distinct_rows
FROM symbols WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'company_profile', symbol, count(*)::BIGINT,
       count(DISTINCT (symbol, companyname, industry, website, description, ceo, sector, price, beta,
                       volavg, mktcap, lastdiv, range, changes, dcfdiff, dcf))::BIGINT
FROM company_profile WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'stock_history', symbol || '|' || strftime(date, '%Y-%m-%d'), count(*)::BIGINT,
       count(DISTINCT (symbol, date, open, high, low, close, volume, adjclose, ingested_at))::BIGINT
FROM stock_history WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date HAVING count(*) > 1
"""

#: Per symbol seen anywhere: presence in the list and profiles, bar history extent.
SYMBOL_COVERAGE_REPORT_SQL = """
WITH everyone AS (
    SELECT symbol FROM symbols WHERE symbol IS NOT NULL
    UNION SELECT symbol FROM company_profile WHERE symbol IS NOT NULL
    UNION SELECT symbol FROM stock_history WHERE symbol IS NOT NULL
), bars AS (
    SELECT symbol, count(*) AS bars, count(DISTINCT date) AS bar_dates, min(date) AS first_date, max(date) AS last_date
    FROM stock_history WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT e.symbol,
       e.symbol IN (SELECT symbol FROM symbols WHERE symbol IS NOT NULL) AS in_symbols,
       e.symbol IN (SELECT symbol FROM company_profile WHERE symbol IS NOT NULL) AS in_profile,
       coalesce(b.bars, 0)::BIGINT AS bars, coalesce(b.bar_dates, 0)::BIGINT AS bar_dates, b.first_date, b.last_date
FROM everyone e LEFT JOIN bars b USING (symbol)
"""

#: Symbols with several differing rows within one extract run.
PROFILE_RUN_CONFLICTS_SQL = """
SELECT 'profile_extracts' AS table_name, extracted_at AS run_ts, symbol, count(*)::BIGINT AS rows,
       count(DISTINCT (symbol, companyname, industry, website, description, ceo, sector, price, beta, volavg,
                       mktcap, lastdiv, range, changes, dcfdiff, dcf, extracted_at))::BIGINT AS distinct_rows
FROM profile_extracts WHERE symbol IS NOT NULL GROUP BY extracted_at, symbol
HAVING count(DISTINCT (symbol, companyname, industry, website, description, ceo, sector, price, beta, volavg,
                       mktcap, lastdiv, range, changes, dcfdiff, dcf, extracted_at)) > 1
UNION ALL
SELECT 'symbol_extracts', extracted_at, symbol, count(*)::BIGINT,
       count(DISTINCT (symbol, name, exchange, extracted_at))::BIGINT
FROM symbol_extracts WHERE symbol IS NOT NULL GROUP BY extracted_at, symbol
HAVING count(DISTINCT (symbol, name, exchange, extracted_at)) > 1
"""

#: Distinct current profiles with a conflict flag per symbol.
STAGE_PROFILES_DISTINCT_SQL = """
WITH d AS (SELECT DISTINCT * FROM company_profile WHERE symbol IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY symbol) > 1 AS conflict FROM d
"""

#: Staged bars with current profile valuations, left joined.
BARS_WITH_PROFILE_SQL = """
WITH staged AS (
    SELECT symbol, date, max(close) AS close FROM stock_history
    WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date
), p AS (SELECT DISTINCT * FROM company_profile WHERE symbol IS NOT NULL)
SELECT s.symbol, s.date, s.close, p.symbol AS company_id, p.beta, p.mktcap, p.lastdiv, p.range, p.dcf, p.dcfdiff
FROM staged s LEFT JOIN p ON s.symbol = p.symbol
"""

#: Every stored text value over its declared limit.
VALIDATE_STRING_LIMITS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, symbol, {'extracted_at' if 'extract' in table else 'NULL::TIMESTAMP'} AS extracted_at, "
    f"'{column}' AS column_name, length({column})::INTEGER AS length, {TEXT_LIMITS[column]} AS max_length "
    f"FROM {table} WHERE length({column}) > {TEXT_LIMITS[column]}"
    for table, columns in {
        "stock_history": ["symbol"],
        "symbols": ["symbol", "name", "exchange"],
        "symbol_extracts": ["symbol", "name", "exchange"],
        "company_profile": ["symbol", "companyname", "industry", "website", "description", "ceo", "sector", "range"],
        "profile_extracts": ["symbol", "companyname", "industry", "website", "description", "ceo", "sector", "range"],
    }.items()
    for column in columns
)
