"""Entry points of the rebuild: each takes a session and a folder of source tables.

Jobs that return a mart run the whole rebuild into a working folder below
``spark.checkpoint.dir`` (see ``tickhouse.jobs.common``) and read the mart back,
so every mart is written before anything downstream reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions import dates, keys, metrics
from tickhouse.jobs.common import lasting_root, sources, warehouse_root
from tickhouse.operators.staging import dedupe_bars
from tickhouse.plans import rebuild
from tickhouse.schemas import BAR_MEASURES, COMPANY_PROFILE, SYMBOLS
from tickhouse.sources.readers import source_path, source_view, staging_view
from tickhouse.sources.tables import Warehouse

REBUILD_SOURCES = ("stock_history", "symbols", "company_profile", "profile_extracts")

#: Run time of a rebuild without any profile extract.
NO_RUNS = dt.datetime(1970, 1, 1)


def _marts(spark: SparkSession, source_dir: str) -> tuple[Warehouse, dict[str, DataFrame], dt.datetime]:
    """The working folder of the marts with the lasting profile history in it, their sources, and the run time: the latest extract run."""
    src = sources(spark, source_dir, *REBUILD_SOURCES)
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "rebuild"))
    if not wh.exists("snapshot"):
        wh.adopt("snapshot", company_history(spark, source_dir))
    return wh, src, src["profile_extracts"].agg(F.max("extracted_at")).first()[0] or NO_RUNS


def rebuilt_marts(spark: SparkSession, source_dir: str) -> Warehouse:
    """Replace (or reuse) the four marts of ``source_dir``."""
    wh, src, run_ts = _marts(spark, source_dir)
    rebuild.replace_marts(spark, src, wh, run_ts)
    return wh


def rebuilt_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """Run (or reuse) the whole rebuild for ``source_dir``, quality report included."""
    wh, src, run_ts = _marts(spark, source_dir)
    rebuild.run_rebuild(spark, src, wh, run_ts, bar_counts=lambda: bar_rule_counts(spark, source_dir))
    return wh


def bar_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of the rules on raw bars, per symbol; a call reads only the bar files that landed since the last one."""
    wh = Warehouse(spark, lasting_root(spark, source_dir, "bar-rule-counts", ("stock_history",)))
    return rebuild.count_bars(wh, wh.fs.data_files(source_path(source_dir, "stock_history")))


def company_history(spark: SparkSession, source_dir: str) -> Warehouse:
    """The rebuild's profile snapshot and company dimension; nothing but the profile extracts is read.

    They lie in a folder of their own that goes on when new extract files land.
    """
    extracts = sources(spark, source_dir, "profile_extracts")["profile_extracts"]
    wh = Warehouse(spark, lasting_root(spark, source_dir, "company-history", ("profile_extracts",)))
    rebuild.load_company_history(wh, extracts)
    return wh


def read_stock_history_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw bars with their declared schema, every stored row unchanged."""
    return sources(spark, source_dir, "stock_history")["stock_history"]


def read_profile_extracts_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profile extracts with their declared schema, every stored row unchanged."""
    return sources(spark, source_dir, "profile_extracts")["profile_extracts"]


def stage_bars_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """One bar per (symbol, date), each measure its maximum; exposed as ``stg_stock_history``."""
    return staging_view(dedupe_bars(sources(spark, source_dir, "stock_history")["stock_history"]), "stg_stock_history")


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose the symbol list, the profiles and the staged bars as views by name; one row per view with its size.

    The views read their sources anew each time, files that landed later included.
    """
    sources(spark, source_dir, "symbols", "company_profile", "stock_history")  # a missing or mistyped column fails here
    source_view(spark, source_path(source_dir, "symbols"), "stg_symbols", ", ".join(SYMBOLS.names))
    source_view(spark, source_path(source_dir, "company_profile"), "stg_company_profile", ", ".join(f"`{c}`" for c in COMPANY_PROFILE.names))
    highest = ", ".join(f"max({c}) AS {c}" for c in BAR_MEASURES)
    source_view(spark, source_path(source_dir, "stock_history"), "stg_stock_history", f"symbol, date, {highest}", "GROUP BY symbol, date")
    sizes = [
        spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(view).alias("view_name"), "row_count")
        for view in ("stg_symbols", "stg_company_profile", "stg_stock_history")
    ]
    return sizes[0].union(sizes[1]).union(sizes[2])


def intraday_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged bar's close - open and (close - open) / open, no calendar filter."""
    staged = dedupe_bars(sources(spark, source_dir, "stock_history")["stock_history"])
    return staged.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select(
        "symbol", "date", "open", "close",
        metrics.intraday_change(F.col("open"), F.col("close")).alias("daily_change"),
        metrics.intraday_return(F.col("open"), F.col("close")).alias("daily_change_pct"),
    )


def adjclose_moving_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """7/30/90-row adjusted-close means over each symbol's staged trading-day bars."""
    staged = dedupe_bars(sources(spark, source_dir, "stock_history")["stock_history"])
    bars = rebuild.trading_day_bars(staged).select("symbol", "date", "adjclose")
    return rebuild.adjclose_moving_averages(bars)


def non_trading_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged bars the rebuild drops for falling outside trading days, with the reason."""
    staged = dedupe_bars(sources(spark, source_dir, "stock_history")["stock_history"])
    reason = dates.non_trading_reason(F.col("date"))
    return staged.where(F.col("date").isNotNull()).select("symbol", "date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def company_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hashed company id for every (symbol, extract run) pair."""
    extracts = sources(spark, source_dir, "profile_extracts")["profile_extracts"]
    pairs = extracts.select("symbol", "extracted_at").where(F.col("symbol").isNotNull()).distinct()
    return pairs.select("symbol", "extracted_at", keys.company_version_id(F.col("symbol"), F.col("extracted_at")).alias("company_id"))


def snapshot_company_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The persisted type-2 profile snapshot after every extract run."""
    return company_history(spark, source_dir).read("snapshot")


def build_dim_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rebuild's symbol dimension, replaced with the current symbol list as it is."""
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "rebuild"))
    rebuild.replace_symbols(wh, sources(spark, source_dir, "symbols")["symbols"], "symbols")
    return wh.read("dim_symbol")


def build_dim_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rebuild's company dimension: one row per snapshot version."""
    return company_history(spark, source_dir).read("dim_company")


def current_company_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of each company in the rebuild's company dimension."""
    return rebuild.current_versions(company_history(spark, source_dir).read("dim_company"))


def build_fact_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship: the rebuild's daily fact, as written to the warehouse."""
    return rebuilt_marts(spark, source_dir).read("fact")


def rebuild_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per past extract run, what replacing the fact would have changed for its readers; the stored marts stay as they are."""
    src = sources(spark, source_dir, "stock_history", "symbol_extracts", "profile_extracts")
    return rebuild.fact_change_log(src["stock_history"], src["symbol_extracts"], src["profile_extracts"])


def rebuild_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 39 declared rules over the sources and the marts of the rebuild."""
    return rebuilt_warehouse(spark, source_dir).read("quality_report")


def rebuild_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole rebuild and return its 39-rule report."""
    return rebuilt_warehouse(spark, source_dir).read("quality_report")


# ----------------------------------------------------------------- reference SQL (DuckDB), used by the tests

#: Staged bars: one row per (symbol, date), each measure its maximum.
STAGED_BARS_SQL = """
SELECT symbol, date, max(open) AS open, max(high) AS high, max(low) AS low, max(close) AS close,
       max(adjclose) AS adjclose, max(volume) AS volume
FROM stock_history
GROUP BY symbol, date
"""

#: Intraday change and return of each staged bar with both keys.
INTRADAY_RETURNS_SQL = f"""
WITH staged AS ({STAGED_BARS_SQL})
SELECT symbol, date, open, close, close - open AS daily_change,
       CASE WHEN open IS NULL OR close IS NULL OR open = 0 THEN 0.0
            ELSE (close - open)::DOUBLE / open::DOUBLE END AS daily_change_pct
FROM staged
WHERE symbol IS NOT NULL AND date IS NOT NULL
"""

#: Staged bars outside trading days, with the reason.
NON_TRADING_BARS_SQL = f"""
WITH staged AS ({STAGED_BARS_SQL})
SELECT symbol, date,
       CASE WHEN date < DATE '1950-01-01' OR date > DATE '2049-12-31' THEN 'outside_calendar'
            WHEN dayofweek(date) IN (0, 6) THEN 'weekend'
            ELSE 'holiday' END AS reason
FROM staged
WHERE date IS NOT NULL
  AND (date < DATE '1950-01-01' OR date > DATE '2049-12-31' OR dayofweek(date) IN (0, 6)
       OR date IN ({", ".join(f"DATE '{d}'" for d in dates.HOLIDAYS)}))
"""

#: Hashed company id per (symbol, extract run).
COMPANY_SURROGATE_IDS_SQL = """
SELECT symbol, extracted_at,
       md5(symbol || '-' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%g')) AS company_id
FROM (SELECT DISTINCT symbol, extracted_at FROM profile_extracts WHERE symbol IS NOT NULL)
"""

#: Adjusted-close trailing means over staged trading-day bars, in exact
#: integer units of 1e-8 rounded half away from zero to 2 places.
ADJCLOSE_MOVING_AVERAGES_SQL = f"""
WITH staged AS (
    SELECT symbol, date, max(adjclose) AS adjclose FROM stock_history
    WHERE symbol IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2049-12-31'
      AND dayofweek(date) NOT IN (0, 6)
      AND date NOT IN ({", ".join(f"DATE '{d}'" for d in dates.HOLIDAYS)})
    GROUP BY symbol, date
), framed AS (
    SELECT symbol, date, adjclose,
        sum((adjclose * 100000000)::HUGEINT) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
        count(adjclose) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
        sum((adjclose * 100000000)::HUGEINT) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
        count(adjclose) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
        sum((adjclose * 100000000)::HUGEINT) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s90,
        count(adjclose) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS n90
    FROM staged
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, adjclose,
    CASE WHEN n7 = 0 THEN NULL ELSE (sign(s7) * ((2 * abs(s7) + n7 * 1000000) // (2 * n7 * 1000000)))::DOUBLE / 100 END AS moving_avg_7_days,
    CASE WHEN n30 = 0 THEN NULL ELSE (sign(s30) * ((2 * abs(s30) + n30 * 1000000) // (2 * n30 * 1000000)))::DOUBLE / 100 END AS moving_avg_30_days,
    CASE WHEN n90 = 0 THEN NULL ELSE (sign(s90) * ((2 * abs(s90) + n90 * 1000000) // (2 * n90 * 1000000)))::DOUBLE / 100 END AS moving_avg_90_days
FROM framed
"""

_TRACKED = ["companyname", "industry", "website", "description", "ceo", "sector"]

#: The rebuild's fact end to end: profile snapshot by window functions,
#: current versions, kept trading-day bars, adjusted-close means (exact
#: integer rounding to 2 places) and one row per distinct profile valuation.
BUILD_FACT_REBUILD_SQL = f"""
WITH pe AS (SELECT DISTINCT * FROM profile_extracts WHERE symbol IS NOT NULL),
applied AS (
    SELECT * FROM pe
    WHERE (extracted_at, symbol) IN (SELECT extracted_at, symbol FROM pe GROUP BY extracted_at, symbol HAVING count(*) = 1)
), seq AS (
    SELECT symbol, extracted_at, lag(extracted_at) OVER w AS prev_run,
           {", ".join(f"{c}, lag({c}) OVER w AS prev_{c}" for c in _TRACKED)}
    FROM applied WINDOW w AS (PARTITION BY symbol ORDER BY extracted_at)
), versions AS (
    SELECT symbol, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY symbol ORDER BY extracted_at) AS valid_to
    FROM seq
    WHERE prev_run IS NULL OR {" OR ".join(f"prev_{c} IS DISTINCT FROM {c}" for c in _TRACKED)}
), current_versions AS (
    SELECT symbol, md5(symbol || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) AS company_id
    FROM versions WHERE valid_to IS NULL
), staged AS (
    SELECT symbol, date, max(open) AS open, max(high) AS high, max(low) AS low, max(close) AS close,
           max(adjclose) AS adjclose, max(volume) AS volume
    FROM stock_history GROUP BY symbol, date
), kept AS (
    SELECT s.*, c.company_id FROM staged s JOIN current_versions c USING (symbol)
    WHERE s.date BETWEEN DATE '1950-01-01' AND DATE '2049-12-31' AND dayofweek(s.date) NOT IN (0, 6)
      AND s.date NOT IN ({", ".join(f"DATE '{d}'" for d in dates.HOLIDAYS)})
      AND s.symbol IN (SELECT symbol FROM symbols WHERE symbol IS NOT NULL)
      AND s.symbol IN (SELECT symbol FROM company_profile WHERE symbol IS NOT NULL)
), framed AS (
    SELECT *,
        {", ".join(
            f"sum((adjclose * 100000000)::HUGEINT) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS s{n}, "
            f"count(adjclose) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS n{n}"
            for n in (7, 30, 90)
        )}
    FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY date)
), valuations AS (
    SELECT DISTINCT symbol, beta, volavg, mktcap, lastdiv, range, changes, dcfdiff, dcf
    FROM company_profile WHERE symbol IS NOT NULL
)
SELECT md5(f.symbol || '-' || (year(date) * 10000 + month(date) * 100 + day(date))::VARCHAR || '-' || company_id) AS fact_id,
       f.symbol, company_id, (year(date) * 10000 + month(date) * 100 + day(date))::INTEGER AS date_key, date,
       open, close, high, low, volume, adjclose, beta, volavg AS avg_volume, mktcap AS market_cap, lastdiv, range,
       changes AS price_change, dcfdiff, dcf, close - open AS daily_change,
       CASE WHEN open IS NULL OR close IS NULL OR open = 0 THEN 0.0 ELSE (close - open)::DOUBLE / open::DOUBLE END AS daily_change_pct,
       {", ".join(
           f"CASE WHEN n{n} = 0 THEN NULL ELSE (sign(s{n}) * ((2 * abs(s{n}) + n{n} * 1000000) // (2 * n{n} * 1000000)))::DOUBLE / 100 END AS moving_avg_{n}_days"
           for n in (7, 30, 90)
       )}
FROM framed f JOIN valuations v ON f.symbol = v.symbol
"""

#: The type-2 snapshot: per symbol, applied runs (one distinct row) where a
#: tracked column differs from the previous applied run open a version.
SNAPSHOT_COMPANY_PROFILES_SQL = f"""
WITH pe AS (SELECT DISTINCT * FROM profile_extracts WHERE symbol IS NOT NULL),
applied AS (
    SELECT * FROM pe
    WHERE (extracted_at, symbol) IN (SELECT extracted_at, symbol FROM pe GROUP BY extracted_at, symbol HAVING count(*) = 1)
), seq AS (
    SELECT symbol, extracted_at, lag(extracted_at) OVER w AS prev_run,
           {", ".join(f"{c}, lag({c}) OVER w AS prev_{c}" for c in _TRACKED)}
    FROM applied WINDOW w AS (PARTITION BY symbol ORDER BY extracted_at)
)
SELECT symbol, {", ".join(_TRACKED)}, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY symbol ORDER BY extracted_at) AS valid_to
FROM seq
WHERE prev_run IS NULL OR {" OR ".join(f"prev_{c} IS DISTINCT FROM {c}" for c in _TRACKED)}
"""

#: The company dimension over the snapshot.
BUILD_DIM_COMPANY_SQL = f"""
SELECT md5(symbol || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) AS company_id, symbol,
       companyname AS company_name, industry, website, description, ceo, sector,
       valid_to IS NULL AS is_current, valid_from AS effective_date, valid_to AS end_date
FROM ({SNAPSHOT_COMPANY_PROFILES_SQL})
"""

#: Open versions of the company dimension.
CURRENT_COMPANY_VERSIONS_SQL = f"SELECT * FROM ({BUILD_DIM_COMPANY_SQL}) WHERE is_current"

#: The symbol dimension: the list as it is.
BUILD_DIM_SYMBOL_SQL = "SELECT symbol, name, exchange FROM symbols"


def _rule_sql(index: int, table: str, column: str, rule: str, failing: str) -> str:
    return (
        f"SELECT {index} AS i, '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
        f"'error' AS severity, ({failing})::BIGINT AS failures"
    )


def _quality_sql() -> str:
    rules = []

    def unique(t, c):
        return f"SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"

    def not_null(t, c):
        return f"SELECT count(*) FROM {t} WHERE {c} IS NULL"

    def rng(t, c):
        return f"SELECT count(*) FROM {t} WHERE {c} < 0"

    def rel(t, c, pt, pc):
        return f"SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"

    spec = [
        ("company_profile", "symbol", "unique", unique), ("company_profile", "symbol", "not_null", not_null),
        ("company_profile", "companyname", "not_null", not_null), ("company_profile", "mktcap", "accepted_range", rng),
        ("company_profile", "volavg", "accepted_range", rng), ("company_profile", "price", "accepted_range", rng),
        ("stock_history", "symbol", "not_null", not_null),
        ("stock_history", "symbol", "relationships", lambda t, c: rel(t, c, "symbols", "symbol")),
        ("stock_history", "date", "not_null", not_null),
    ]
    for c in ["open", "high", "low", "close", "volume", "adjclose"]:
        spec += [("stock_history", c, "not_null", not_null), ("stock_history", c, "accepted_range", rng)]
    spec += [
        ("symbols", "symbol", "unique", unique), ("symbols", "symbol", "not_null", not_null),
        ("symbols", "name", "not_null", not_null), ("symbols", "exchange", "not_null", not_null),
        ("dim_company", "company_id", "unique", unique), ("dim_company", "company_id", "not_null", not_null),
        ("dim_company", "symbol", "not_null", not_null),
        ("dim_company", "symbol", "relationships", lambda t, c: rel(t, c, "dim_symbol", "symbol")),
        ("dim_company", "effective_date", "not_null", not_null), ("dim_company", "is_current", "not_null", not_null),
        ("dim_company", "is_current", "accepted_values",
         lambda t, c: f"SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (true, false)"),
        ("dim_symbol", "symbol", "unique", unique), ("dim_symbol", "symbol", "not_null", not_null),
        ("fact", "fact_id", "unique", unique), ("fact", "fact_id", "not_null", not_null),
        ("fact", "company_id", "not_null", not_null),
        ("fact", "company_id", "relationships", lambda t, c: rel(t, c, "dim_company", "company_id")),
        ("fact", "date", "not_null", not_null),
    ]
    for i, (t, c, r, f) in enumerate(spec):
        rules.append(_rule_sql(i, t, c, r, f(t, c)))
    return (
        f"WITH dim_company AS ({BUILD_DIM_COMPANY_SQL}), dim_symbol AS ({BUILD_DIM_SYMBOL_SQL}), fact AS ({BUILD_FACT_REBUILD_SQL}), "
        f"rules AS ({' UNION ALL '.join(rules)}) "
        "SELECT table_name, column_name, rule, severity, failures, failures = 0 AS passed FROM rules"
    )


#: The 39 declared rules over the sources and the rebuilt marts.
REBUILD_QUALITY_REPORT_SQL = _quality_sql()
