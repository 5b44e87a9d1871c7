"""The rebuild: every mart replaced from the sources on each run.

Sources -> staged bars (max per key) -> type-2 profile snapshot -> symbol,
company and date dimensions -> daily fact with intraday returns and
adjusted-close moving averages -> 39 quality rules.

Plan shape of the fact: the bars are filtered to trading days, dealt out once
by symbol (a hot symbol is reduced to one row per key first) and aggregated by
(symbol, date); the joins to the dimensions and the windows by symbol then
find them in place. A
symbol's staged bars are bounded by the calendar (one per date), not by
how often the vendor re-sends it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickhouse.functions import dates, keys, metrics
from tickhouse.operators.quality import add_up_counts, bar_rule_counts, bar_rule_totals, evaluate_rules, rebuild_rules
from tickhouse.operators.restatements import count_changes
from tickhouse.operators.scd import advance_snapshot, current_rows, empty_like_snapshot
from tickhouse.operators.staging import bar_states, bars_by_symbol
from tickhouse.schemas import STOCK_HISTORY
from tickhouse.sources.readers import read_typed
from tickhouse.sources.tables import WHOLE, Warehouse, run_key


def build_dim_symbol(symbols: DataFrame) -> DataFrame:
    """The symbol list as it is: no filter, no de-duplication, no trimming."""
    return symbols.select("symbol", "name", "exchange")


def snapshot_profiles(profile_extracts: DataFrame, snapshot: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Type-2 history of the six descriptive profile columns over extract runs.

    Exact copies within a run count once; a symbol with differing rows in a run sits it out."""
    if snapshot is None:
        snapshot = empty_like_snapshot(profile_extracts)
    return advance_snapshot(snapshot, profile_extracts)


def build_dim_company(snapshot: DataFrame) -> DataFrame:
    """One row per version with a hashed id and a current flag."""
    return snapshot.select(
        keys.company_version_id(F.col("symbol"), F.col("valid_from")).alias("company_id"),
        "symbol",
        F.col("companyname").alias("company_name"),
        "industry", "website", "description", "ceo", "sector",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("valid_from").alias("effective_date"),
        F.col("valid_to").alias("end_date"),
    )


def current_versions(dim_company: DataFrame) -> DataFrame:
    """The company dimension's open versions: at most one per symbol."""
    return current_rows(dim_company)


def build_dim_date(
    spark: SparkSession,
    start: dt.date = dates.CALENDAR_START,
    end: dt.date = dates.CALENDAR_END,
    holidays: list[str] | None = None,
) -> DataFrame:
    """The full trading calendar, sorted by key."""
    spine = dates.date_spine(spark, start, end)
    return spine.select(*dates.calendar_date_parts(F.col("date_day"), holidays)).orderBy("date_key")


def trading_day_bars(staged: DataFrame, holidays: list[str] | None = None) -> DataFrame:
    """Staged bars with both keys on trading days of the calendar."""
    return staged.where(
        F.col("symbol").isNotNull() & F.col("date").isNotNull() & dates.is_trading_day(F.col("date"), holidays)
    )


def adjclose_moving_averages(bars: DataFrame, sizes=metrics.MOVING_AVERAGE_ROWS, series: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Adds ``moving_avg_N_days``: trailing means of adjclose over N rows of a ``series``, 2 places."""
    by_date = Window.partitionBy(*series).orderBy("date")
    return metrics.with_running_totals(bars, "adjclose", by_date).select(
        *bars.columns,
        *[metrics.mean_of_totals(by_date, n, 2, "decimal(38,2)").alias(f"moving_avg_{n}_days") for n in sizes],
    )


PROFILE_FACT_COLUMNS = {
    "beta": "beta",
    "avg_volume": "volavg",
    "market_cap": "mktcap",
    "lastdiv": "lastdiv",
    "range": "range",
    "price_change": "changes",
    "dcfdiff": "dcfdiff",
    "dcf": "dcf",
}


def build_fact(
    staged: DataFrame,
    dim_symbol: DataFrame,
    dim_company: DataFrame,
    profiles: DataFrame,
    holidays: list[str] | None = None,
) -> DataFrame:
    """The rebuild's daily fact.

    Keeps staged trading-day bars of symbols that are listed, have a current
    company version and a profile. Windows run over the kept bars; each bar
    then appears once per distinct profile valuation of its symbol.
    """
    listed = dim_symbol.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    current = current_versions(dim_company).select("symbol", "company_id")
    valuations = (
        profiles.where(F.col("symbol").isNotNull())
        .select("symbol", *[F.col(src).alias(dst) for dst, src in PROFILE_FACT_COLUMNS.items()])
        .distinct()
    )
    kept = (
        trading_day_bars(staged, holidays)
        .join(listed, "symbol", "left_semi")
        .join(current, "symbol")
        .join(valuations.select("symbol").distinct(), "symbol", "left_semi")
    )
    with_metrics = adjclose_moving_averages(kept).withColumn("date_key", dates.date_key(F.col("date")))
    fact = with_metrics.join(valuations, "symbol")
    return fact.select(
        keys.rebuild_fact_id(F.col("symbol"), F.col("date_key"), F.col("company_id")).alias("fact_id"),
        "symbol", "company_id", "date_key", "date",
        "open", "close", "high", "low", "volume", "adjclose",
        *PROFILE_FACT_COLUMNS.keys(),
        metrics.intraday_change(F.col("open"), F.col("close")).alias("daily_change"),
        metrics.intraday_return(F.col("open"), F.col("close")).alias("daily_change_pct"),
        "moving_avg_7_days", "moving_avg_30_days", "moving_avg_90_days",
    )


def fact_change_log(history: DataFrame, symbol_extracts: DataFrame, profile_extracts: DataFrame, holidays: list[str] | None = None) -> DataFrame:
    """What each run of the rebuild would have changed in the fact, had it run at every profile extract.

    One row per run: the ``bars`` (symbol and date) of its fact, those ``added`` and ``removed`` since the run
    before, those ``rekeyed`` to another company version and those ``restated`` with another price, volume
    or moving average. Nothing is written.

    The runs are compared in one job instead of being replayed: a bar's states are cut to those that some run
    saw and dealt out by symbol. Both the averages of a run and the comparison with the run before work inside a
    symbol, whose bars are brought from run to run in place (:mod:`tickhouse.operators.restatements`).
    """
    runs = [r[0] for r in profile_extracts.select("extracted_at").distinct().where("extracted_at is not null").orderBy("extracted_at").collect()]  # one value per run
    run_list = F.array(*[F.lit(ts).cast("timestamp_ntz") for ts in runs]).cast("array<timestamp_ntz>")
    number = lambda ts: F.array_position(run_list, F.col(ts)).cast("int")

    versions = build_dim_company(snapshot_profiles(profile_extracts)[0]).select("symbol", "company_id", "effective_date", "end_date")
    in_force = (F.col("run_ts") >= F.col("effective_date")) & (F.col("end_date").isNull() | (F.col("run_ts") < F.col("end_date")))
    keys_of = lambda extracts: extracts.select("symbol", F.col("extracted_at").alias("run_ts")).where("symbol is not null").distinct()
    covered = keys_of(profile_extracts).join(keys_of(symbol_extracts), ["symbol", "run_ts"], "left_semi").join(versions, "symbol").where(in_force)

    first_run = F.array_min(F.filter(run_list, lambda ts: ts >= F.col("ingested_at")))
    seen = trading_day_bars(history, holidays).join(keys_of(profile_extracts).select("symbol"), "symbol", "left_semi").withColumn("ingested_at", first_run)
    states = bar_states(seen.where("ingested_at is not null")).select("symbol", F.unix_date("date").alias("day"), F.col("adjclose").alias("value"), number("known_from").alias("starts"))

    changes = (
        states.groupBy("symbol")
        .cogroup(covered.select("symbol", number("run_ts").alias("run"), F.col("company_id").alias("key")).groupBy("symbol"))
        .applyInPandas(lambda bars, held: count_changes(bars, held, metrics.MOVING_AVERAGE_ROWS), "run int, bars long, added long, rekeyed long, restated long")
    )
    counts = changes.groupBy("run").agg(*[F.sum(c).alias(c) for c in ("bars", "added", "rekeyed", "restated")]).withColumn("run_ts", F.element_at(run_list, F.col("run"))).drop("run")
    every_run = profile_extracts.select(F.col("extracted_at").alias("run_ts")).where("run_ts is not null").distinct()
    log = every_run.join(counts, "run_ts", "left").na.fill(0)
    bars_before = F.lag("bars", 1, 0).over(Window.orderBy("run_ts"))  # one row per run
    return log.select("run_ts", "bars", "added", (bars_before + F.col("added") - F.col("bars")).alias("removed"), "rekeyed", "restated")


def quality_report(tables: dict[str, DataFrame], bar_counts: DataFrame | None = None) -> DataFrame:
    """The 39 declared rules over the sources and the marts.

    With ``bar_counts`` (see :func:`count_bars`) the rules on raw bars come from them, and no bar is read.
    """
    totals = {} if bar_counts is None else {"stock_history": bar_rule_totals(bar_counts, tables["symbols"])}
    return evaluate_rules(tables, rebuild_rules(), totals)


def count_bars(warehouse: Warehouse, files: list[str]) -> DataFrame:
    """Rule counts per symbol over all bars in ``files``, of which only those are read that no earlier call has counted.

    The stored counts have one row per symbol, however many files were delivered. Files must not change
    or go away once counted; a load whose files did so needs a new warehouse folder.
    """
    stored = warehouse.version("bar_rule_counts")
    counted = stored["notes"]["files"] if stored else []
    new = sorted(set(files) - set(counted))
    if new:
        counts = bar_rule_counts(read_typed(warehouse.spark, new, STOCK_HISTORY, "stock_history"))
        if stored:
            counts = add_up_counts(warehouse.read("bar_rule_counts").unionByName(counts))
        folder = warehouse.write("bar_rule_counts", counts)[WHOLE]
        notes = {"files": counted + new}
        warehouse.switch("bar_rule_counts", {WHOLE: folder}, f"{len(notes['files'])}-files", notes=notes, schema=counts.schema)
    return warehouse.read("bar_rule_counts")


class QualityGateError(RuntimeError):
    """An ``error`` rule failed after the marts were replaced."""


def load_company_history(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Advance the stored profile snapshot over extract runs it has not applied yet and build the company dimension from it.

    The snapshot notes the last run it has applied. Without later runs, both tables stay as they are.
    """
    stored = warehouse.version("snapshot")
    applied = stored and stored["notes"].get("through")
    new_rows = extracts.where(F.col("extracted_at") > F.lit(dt.datetime.fromisoformat(applied)).cast("timestamp_ntz")) if applied else extracts
    through = new_rows.agg(F.max("extracted_at")).first()[0]
    if through or not stored:
        key = run_key(through) if through else "no-runs"
        next_snapshot, conflicts = snapshot_profiles(new_rows, warehouse.read("snapshot") if stored else None)
        warehouse.append("snapshot_conflicts", conflicts, key)
        warehouse.ensure_table("snapshot", next_snapshot.schema)
        warehouse.switch("snapshot", warehouse.write("snapshot", next_snapshot), key, notes={"through": through and through.isoformat()})
    _replace_once(warehouse, "dim_company", lambda: build_dim_company(warehouse.read("snapshot")), warehouse.runs_of("snapshot")[-1])


def _replace_once(warehouse: Warehouse, name: str, build: Callable[[], DataFrame], key: str) -> None:
    """Make ``build()`` the content of a mart, unless this run has done so already."""
    if warehouse.has_run(name, key):
        return
    df = build()
    warehouse.ensure_table(name, df.schema)
    warehouse.replace(name, df, key)


def replace_symbols(warehouse: Warehouse, symbols: DataFrame, key: str) -> None:
    """Replace the symbol dimension with the current symbol list."""
    _replace_once(warehouse, "dim_symbol", lambda: build_dim_symbol(symbols), key)


def replace_marts(
    spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse, run_ts: dt.datetime, holidays: list[str] | None = None
) -> None:
    """Replace the four marts.

    The profile snapshot is the only state kept between runs; it advances over
    extract runs it has not applied yet, and the company dimension is built
    from it. The symbol and date dimensions are written alongside; the fact
    then reads the dimensions written earlier in the same run.
    """
    key = run_key(run_ts)
    with ThreadPoolExecutor(max_workers=3) as pool:
        loads = [
            pool.submit(load_company_history, warehouse, sources["profile_extracts"]),
            pool.submit(replace_symbols, warehouse, sources["symbols"], key),
            pool.submit(_replace_once, warehouse, "dim_date", lambda: build_dim_date(spark, holidays=holidays), key),
        ]
        for done in loads:
            done.result()
    staged = bars_by_symbol(sources["stock_history"])
    fact = lambda: build_fact(staged, warehouse.read("dim_symbol"), warehouse.read("dim_company"), sources["company_profile"], holidays)
    _replace_once(warehouse, "fact", fact, key)


def run_rebuild(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    warehouse: Warehouse,
    run_ts: dt.datetime,
    holidays: list[str] | None = None,
    fail_on_error: bool = False,
    bar_counts: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Run the whole rebuild into ``warehouse`` and return the quality report.

    The report is written next to the marts; with ``fail_on_error`` a failing
    error rule raises after that. ``bar_counts`` gives stored rule counts of the
    bars, so that the report need not read them all again.
    """
    key = run_key(run_ts)
    replace_marts(spark, sources, warehouse, run_ts, holidays)
    tables = {
        "company_profile": sources["company_profile"],
        "stock_history": sources["stock_history"],
        "symbols": sources["symbols"],
        **{name: warehouse.read(name) for name in ("dim_company", "dim_symbol", "fact")},
    }
    _replace_once(warehouse, "quality_report", lambda: quality_report(tables, bar_counts and bar_counts()), key)
    report = warehouse.read("quality_report")
    failed = report.where(~F.col("passed") & (F.col("severity") == "error")).count()
    warehouse.mark(key, "quality", "failed" if failed else "passed", {"failed_rules": failed})
    if failed and fail_on_error:
        raise QualityGateError(f"{failed} error rules failed")
    return report
