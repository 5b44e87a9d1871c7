"""The incremental load: typed targets merged run by run.

Each run at time ``T`` sees the bars ingested by ``T`` and the extract rows of
``T``. Steps, in order: ensure the four targets exist, add missing fact
columns, close and open company versions, upsert symbols, append observed
dates above the calendar's mark, then merge a trailing slice of recomputed
close metrics into the fact.

The fact is cut into months. A run reads only the months at or after its write
bound, writes the merged rows of those months once, and lets the months that hold an
inserted or updated row refer to them; every other month keeps its files.

Restarts: each target records the runs applied to it in the same small file that
makes their rows visible (``tickhouse.sources.tables``). A stopped run started again
with the same run time skips the targets it has changed and finds the others as they were.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.window import Window

from tickhouse.functions import dates, metrics
from tickhouse.operators.quality import ROWS_COLUMN, labelled_counts
from tickhouse.operators.scd import CHANGE, close_changed_versions, open_new_versions, too_long, upsert_symbols
from tickhouse.operators.staging import bars_by_symbol, broken_limits, conform
from tickhouse.schemas import (
    AUDIT_TABLE_NAMES,
    BAR_MEASURES,
    DIM_COMPANY,
    DIM_DATE,
    DIM_SYMBOL,
    FACT_INCREMENTAL,
    FACT_MERGED_COLUMNS,
)
from tickhouse.sources.tables import RunInterrupted, Warehouse, run_key

__all__ = ["RunInterrupted", "run_key"]

#: Rows (really: units of the yyyymmdd key) read before and written after the mark.
READ_LOOKBACK = 178
WRITE_LOOKBACK = 89

#: The stored fact also keeps each row's month and the run that inserted it.
FACT_STORED = StructType(FACT_INCREMENTAL.fields + [StructField("month", IntegerType(), True), StructField("inserted_at", TimestampNTZType(), True)])

COMPANY_TRACKED = {
    "company_name": "companyname",
    "industry": "industry",
    "sector": "sector",
    "ceo": "ceo",
    "website": "website",
    "description": "description",
}
COMPANY_INSERTED = {
    "symbol": "symbol",
    "company_name": "companyname",
    "industry": "industry",
    "website": "website",
    "description": "description",
    "ceo": "ceo",
    "sector": "sector",
}

AUDITS = StructType([StructField("check_name", StringType()), StructField("count", LongType())])

VALUATION_COLUMNS = ["beta", "mktcap", "lastdiv", "range", "dcf", "dcfdiff"]


class ProfileConflictError(RuntimeError):
    """A symbol has differing valuation rows in the run's profiles."""


# ----------------------------------------------------------------- targets


def ensure_targets(warehouse: Warehouse) -> list[str]:
    """Create any missing target with its declared schema; existing ones stay as they are."""
    created = []
    for name, schema in (("dim_company", DIM_COMPANY), ("dim_symbol", DIM_SYMBOL), ("dim_date", DIM_DATE), ("fact", FACT_STORED)):
        if warehouse.ensure_table(name, schema):
            created.append(name)
    return created


def sync_fact_columns(warehouse: Warehouse, table: str = "fact") -> list[str]:
    """Add the declared fact columns the stored fact lacks (schema only, no rewrite)."""
    return warehouse.add_missing_columns(table, FACT_INCREMENTAL)


# ----------------------------------------------------------------- dimensions


def load_dim_company(dim: DataFrame, profiles: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Close changed current versions, then open versions for symbols left without one."""
    src = profiles.where(F.col("symbol").isNotNull())
    ts = F.lit(run_ts).cast("timestamp_ntz")
    closed = close_changed_versions(dim, src, ts, COMPANY_TRACKED)
    return open_new_versions(closed, src, ts, COMPANY_INSERTED)


def load_dim_symbol(dim: DataFrame, symbols: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert of a run's symbol rows into the symbol dimension."""
    return upsert_symbols(dim, symbols)


def observed_dates(bars: DataFrame, above_key: int = 0) -> DataFrame:
    """Calendar rows for distinct non-NULL bar dates whose key is above ``above_key``."""
    d = bars.select("date").where(F.col("date").isNotNull())
    lower = dates.first_date_with_key_at_least(above_key + 1)
    if lower is not None:
        d = d.where(F.col("date") >= F.lit(lower))
    return d.distinct().select(*dates.observed_date_parts(F.col("date")))


def load_dim_date(dim: DataFrame, bars: DataFrame) -> DataFrame:
    """Append observed dates above the dimension's highest key, all as trading days."""
    mark = dim.agg(F.coalesce(F.max("date_key"), F.lit(0))).first()[0]
    return dim.unionByName(observed_dates(bars, mark).withColumn(CHANGE, F.lit("insert")).select(*dim.columns))


# ----------------------------------------------------------------- fact


def close_metrics(staged: DataFrame) -> DataFrame:
    """Close-to-close change, percent change and 7/30/90-row means of close, per symbol by date."""
    by_day = Window.partitionBy("symbol").orderBy("date_key")
    return metrics.with_running_totals(staged, "close", by_day).select(
        *staged.columns,
        metrics.close_change(F.col("close"), by_day).alias("daily_change"),
        metrics.close_change_pct(F.col("close"), by_day).alias("daily_change_pct"),
        *[
            metrics.mean_of_totals(by_day, n, 8, "decimal(18,8)").alias(f"moving_avg_{n}_day")
            for n in metrics.MOVING_AVERAGE_ROWS
        ],
    )


def staged_keyed_bars(bars: DataFrame, read_from: int = 0) -> DataFrame:
    """Staged bars without NULL keys, with ``date_key``, from ``read_from`` on, dealt out by symbol.

    The bound becomes a filter on the stored ``date`` column, which reaches the
    Parquet scan; the key itself is computed and could not be pushed down.
    """
    lower = dates.first_date_with_key_at_least(read_from)
    if lower is not None:
        bars = bars.where(F.col("date") >= F.lit(lower))
    staged = bars_by_symbol(bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()))
    return staged.withColumn("date_key", dates.date_key(F.col("date")))


def write_bound_date(mark: int, days: int) -> dt.date:
    """First date a ``lookback="rows"`` run writes: the mark's date minus ``days``."""
    return dt.date(mark // 10000, mark // 100 % 100, mark % 100) - dt.timedelta(days=days)


def recent_bars(warehouse: Warehouse, bars: DataFrame, run_ts: dt.datetime, write_from: dt.date, rows: int) -> DataFrame:
    """Staged bars from ``write_from`` on, plus each symbol's ``rows`` staged bars before it.

    They are kept as a table that every run carries forward with the bars delivered since, late and corrected ones of any date included: maxima
    of maxima are the maxima of all deliveries, and a bar older than the kept ones of its symbol has no part in the run. So only the
    first call reads all bars.
    """
    key = run_key(run_ts)
    if not warehouse.has_run("recent_bars", key):
        stored = warehouse.version("recent_bars")
        if stored:
            bars = bars.where(F.col("ingested_at") > F.lit(dt.datetime.fromisoformat(stored["notes"]["through"])).cast("timestamp_ntz"))
        delivered = bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select("symbol", "date", *BAR_MEASURES)
        staged = bars_by_symbol(delivered.unionByName(warehouse.read("recent_bars")) if stored else delivered)
        earlier = F.col("date") < F.lit(write_from)
        latest_first = Window.partitionBy("symbol", earlier).orderBy(F.col("date").desc())
        kept = staged.withColumn("_back", F.row_number().over(latest_first)).where(~earlier | (F.col("_back") <= rows)).drop("_back")
        warehouse.switch("recent_bars", warehouse.write("recent_bars", kept), key, notes={"through": run_ts.isoformat()}, schema=kept.schema)
    return warehouse.read("recent_bars").withColumn("date_key", dates.date_key(F.col("date")))


def run_valuations(profiles: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Distinct valuation rows per profiled symbol; ``company_id`` is the profile's symbol.

    With ``whole_rows``, profiles that differ in any column count as different, and each gives a row.
    """
    columns = ["symbol", *VALUATION_COLUMNS]
    listed = profiles.where(F.col("symbol").isNotNull())
    found = listed.distinct().select(*columns) if whole_rows else listed.select(*columns).distinct()
    return found.withColumn("company_id", F.col("symbol"))


def _without_conflicts(profiles: DataFrame, shape: dict | None) -> dict:
    """The profiles' shape, if no symbol has differing valuations; else the run fails."""
    shape = profile_shape(profiles) if shape is None else shape
    if shape["clash"]:
        raise ProfileConflictError("differing profile rows for " + ", ".join(repr(c) for c in shape["clash"]))
    return shape


def fact_slice(
    bars: DataFrame,
    profiles: DataFrame,
    mark: int,
    read_lookback: int = READ_LOOKBACK,
    write_lookback: int = WRITE_LOOKBACK,
    conflicts: str = "fail",
    shape: dict | None = None,
    recent: DataFrame | None = None,
) -> DataFrame:
    """The rows one run recomputes and merges.

    Metrics are computed over bars with ``date_key >= max(mark - read_lookback, 0)``
    and only rows with ``date_key >= max(mark - write_lookback, 0)`` are kept,
    after the windows. Profile valuations join on symbol (NULL when absent).
    ``conflicts="fail"`` raises when a symbol has differing valuations;
    ``"insert_all"`` keeps one row per distinct profile row (for loads into an empty fact).
    ``shape`` is ``profile_shape(profiles)`` when the caller already has it.

    The lookbacks are subtracted from the ``yyyymmdd`` number (so a January
    mark reaches back into the previous year's day 99, and a daily run never
    fills the 90-row frame). With ``recent`` (see :func:`recent_bars`) the slice
    is written from the mark's date minus ``write_lookback`` days instead, and
    every written row has its full frames.
    """
    read_from = dates.lookback_bound(mark, read_lookback)
    write_from = dates.lookback_bound(mark, write_lookback)
    valuations = run_valuations(profiles, whole_rows=conflicts == "insert_all")
    if conflicts == "fail":
        _without_conflicts(profiles, shape)
    if recent is not None:
        staged = close_metrics(recent).where(F.col("date") >= F.lit(write_bound_date(mark, write_lookback)))
    else:
        staged = close_metrics(staged_keyed_bars(bars, read_from)).where(F.col("date_key") >= F.lit(write_from))
    return staged.join(valuations.hint("merge"), "symbol", "left")  # the windows have dealt out the bars by symbol


def assign_ids(rows: DataFrame, start: int) -> DataFrame:
    """Add ``_new_id``: a 64-bit id above ``start``, unique among ``rows``.

    ``monotonically_increasing_id`` is unique across partitions (partition
    index in the upper bits), so no aggregation, global ordering or
    single-task step is needed. Its values depend on the partitioning, which
    is harmless here: a run's merge result is written once and read back, so
    every id is fixed when first stored and never recomputed. Ids are not
    dense; 64 bits leave room for about 10^5 runs of 10^4 partitions each.
    """
    return rows.withColumn("_new_id", (F.lit(start) + F.lit(1) + F.monotonically_increasing_id()).cast("bigint"))


def merge_fact(target: DataFrame, slice_: DataFrame, run_ts: dt.datetime, base_id: int, columns: list[str] = FACT_MERGED_COLUMNS) -> DataFrame:
    """Full outer join of target and slice on (symbol, date_key), with an ``_action`` per row.

    insert: slice row with no target row; it gets an id above ``base_id``
    (see ``assign_ids``), so ids never collide and grow from run to run. update: one of ``columns`` differs (NULL-safely); the
    row takes these from the slice, and the run time, keeping its id. unchanged
    and untouched rows keep everything. ``month`` and the inserting run's time come with each row.
    """
    differs = " OR ".join(f"NOT (s.{c} <=> t.{c})" for c in columns)
    action = f"""CASE WHEN s.symbol IS NULL THEN 'untouched' WHEN t.symbol IS NULL THEN 'insert' WHEN {differs} THEN 'update' ELSE 'unchanged' END"""
    same = F.expr("s.symbol = t.symbol AND s.date_key = t.date_key")
    joined = assign_ids(slice_, base_id).alias("s").join(target.alias("t"), same, "full_outer").withColumn("_action", F.expr(action))
    run_time = f"TIMESTAMP_NTZ '{run_ts}'"
    values = {
        "fact_id": "if(_action = 'insert', s._new_id, t.fact_id)",
        "symbol": "coalesce(s.symbol, t.symbol)",
        "date_key": "coalesce(s.date_key, t.date_key)",
        "load_time": f"if(_action IN ('insert', 'update'), {run_time}, t.load_time)",
        **{c: f"if(_action IN ('insert', 'update'), s.{c}, t.{c})" for c in columns},
    }
    out = [f"CAST({values.get(f.name, f"if(_action = 'insert', s.{f.name}, t.{f.name})")} AS {f.dataType.simpleString()}) AS {f.name}" for f in FACT_INCREMENTAL]
    month = f"CAST({values['date_key']} DIV 100 AS int) AS month"
    return joined.selectExpr(*out, month, f"if(_action = 'insert', {run_time}, t.inserted_at) AS inserted_at", "_action")


#: Text limits of the fact's own columns.
FACT_LIMITS = {"symbol": 16, "company_id": 64, "range": 64}


def insert_conformed(warehouse: Warehouse, bars: DataFrame, profiles: DataFrame, run_ts: dt.datetime) -> None:
    """Store every bar's fact row once per distinct valuation of its symbol: in ``fact`` if it fits the declared columns, else in ``fact_rejects``.

    A row with over-long text is set aside whole, with the names of the columns over their limit. Fitting rows get the run time as load time.
    All rows are written once; each table takes its part.
    """
    rows = close_metrics(staged_keyed_bars(bars)).join(run_valuations(profiles), "symbol", "left").withColumn("rejected_for", broken_limits(FACT_LIMITS))
    fits = F.size("rejected_for") == 0
    rows = rows.withColumns({"fact_id": F.lit(1) + F.monotonically_increasing_id(), "load_time": F.when(fits, F.lit(run_ts).cast("timestamp_ntz"))})
    typed = StructType([*FACT_INCREMENTAL.fields, StructField("rejected_for", ArrayType(StringType()))])
    folders = warehouse.write("fact_rows", conform(rows, typed, limits={}).withColumn("fits", F.size("rejected_for") == 0), by="fits")
    for table, part, schema in (("fact", "true", FACT_INCREMENTAL), ("fact_rejects", "false", typed)):
        warehouse.switch(table, {part: folders[part]} if part in folders else {}, run_key(run_ts), schema=schema)


def fact_state(warehouse: Warehouse) -> tuple[int, int]:
    """(mark, largest fact_id) of the stored fact, as its last run noted them; a fact without notes is scanned once."""
    notes = warehouse.version("fact")["notes"]
    if "mark" in notes:
        return notes["mark"], notes["max_fact_id"]
    row = warehouse.read("fact").agg(F.coalesce(F.max("date_key"), F.lit(0)), F.coalesce(F.max("fact_id"), F.lit(0))).first()
    return row[0], row[1]


def load_fact(
    warehouse: Warehouse,
    bars: DataFrame,
    profiles: DataFrame,
    run_ts: dt.datetime,
    read_lookback: int = READ_LOOKBACK,
    write_lookback: int = WRITE_LOOKBACK,
    conflicts: str = "fail",
    stop_before_switch: bool = False,
    shape: dict | None = None,
    lookback: str = "key",
    repeat: bool = False,
) -> dict:
    """One run's fact merge; returns the run's counts (also kept with the fact).

    ``repeat=True`` executes the latest finished run again, from the mark it started from; with unchanged inputs every
    slice row matches unchanged, so no month is rewritten and no
    ``load_time`` moves.

    ``stop_before_switch`` stops the run after it wrote its rows and before they
    take effect, leaving it to be started again (restart testing).
    """
    key = run_key(run_ts)
    done = warehouse.version("fact", key)
    mark, top = fact_state(warehouse)
    if repeat:
        if done is None:
            raise ValueError(f"run {key} has not finished; restart it instead")
        runs = [r for r in warehouse.runs_of("fact") if r[:1].isdigit()]
        if not runs[-1].startswith(key):
            raise ValueError(f"run {key} is not the latest; repeating it would undo what {runs[-1]} wrote")
        mark, key = done["notes"]["started_from"], f"{key}-repeat{len(runs):03d}"
    elif done is not None:
        return done["notes"]

    lower, recent = dates.first_date_with_key_at_least(dates.lookback_bound(mark, write_lookback)), None
    if lookback == "rows" and mark > 0:
        lower = write_bound_date(mark, write_lookback)
    lowest_month = 0 if lower is None else lower.year * 100 + lower.month
    target = warehouse.read("fact", lambda month: int(month) >= lowest_month)
    if lookback == "rows" and mark > 0:
        shape = _without_conflicts(profiles, shape) if conflicts == "fail" else shape
        recent = recent_bars(warehouse, bars, run_ts, lower, write_lookback)
    slice_ = fact_slice(bars, profiles, mark, read_lookback, write_lookback, conflicts, shape, recent)
    notes = {"started_from": mark, "mark": mark, "max_fact_id": top}
    return merge_months(warehouse, merge_fact(target, slice_, run_ts, top), key, notes, stop_before_switch, gather=lower is None)


def merge_months(warehouse: Warehouse, merged: DataFrame, key: str, notes: dict, stop_before_switch: bool = False, gather: bool = True) -> dict:
    """Write merged rows once and switch the months that hold an inserted or updated one; returns ``notes`` with the run's counts.

    Rows of a few months are written where they are; a long history is gathered by month first (``gather``), or each task would write a file per month.

    The rows are written before anything reads them, so their ids are fixed and the lineage of the run ends here.
    """
    folders = warehouse.write("fact", merged, by="month", gather=gather)
    written = warehouse.read_folders(list(folders.values()), merged.schema)
    # One small aggregate: rows per (action, month) with the largest key and id.
    per = written.groupBy("_action", "month").agg(F.count(F.lit(1)).alias("n"), F.max("date_key").alias("mark"), F.max("fact_id").alias("top")).collect()
    count = {action: sum(r["n"] for r in per if r["_action"] == action) for action in ("insert", "update", "unchanged", "untouched")}
    notes = {
        **notes,
        "inserted": count["insert"],
        "updated": count["update"],
        "unchanged": count["unchanged"],
        "untouched": count["untouched"],
        "mark": max([notes["mark"], *(r["mark"] for r in per)]),
        "max_fact_id": max([notes["max_fact_id"], *(r["top"] for r in per)]),
    }
    if stop_before_switch:
        raise RunInterrupted(f"run {key} stopped before its rows took effect")
    touched = {str(r["month"]) for r in per if r["_action"] in ("insert", "update")}
    warehouse.switch("fact", {month: folders[month] for month in touched}, key, keep_others=True, notes=notes)
    return notes


#: What a bar alone decides in its fact row: measures and close metrics.
BAR_FACT_COLUMNS = [*BAR_MEASURES, "daily_change", "daily_change_pct", *[f"moving_avg_{n}_day" for n in metrics.MOVING_AVERAGE_ROWS]]


def repair_fact(warehouse: Warehouse, bars: DataFrame, profiles: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Give every bar its fact row with full-frame metrics, and every bar date its calendar row; returns the rows that changed.

    Bars that arrived below the write bound of their run are inserted. Rows whose prices were corrected later, or whose averages a
    run computed on a truncated slice, are updated in their measures and metrics only. The merged rows are
    written once, and just the months that have a difference refer to them, so repairing twice changes nothing.
    """
    key = f"{run_key(run_ts)}-repair{len(warehouse.runs_of('fact')):03d}"
    staged = close_metrics(staged_keyed_bars(bars))
    single = run_valuations(profiles).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))).where("_n = 1").drop("_n")
    mark, top = fact_state(warehouse)
    merged = merge_fact(warehouse.read("fact"), staged.join(single.hint("merge"), "symbol", "left"), run_ts, top, BAR_FACT_COLUMNS)
    before = set(warehouse.version("fact")["folders"].values())
    merge_months(warehouse, merged, key, {"mark": mark, "max_fact_id": top})
    rewritten = [folder for folder in warehouse.version("fact")["folders"].values() if folder not in before]
    changes = warehouse.read_folders(rewritten, merged.schema).where(F.col("_action").isin("insert", "update"))
    calendar = warehouse.read("dim_date")
    missing = observed_dates(bars.where(F.col("symbol").isNotNull())).join(calendar, "date_key", "left_anti")
    if not missing.isEmpty():
        warehouse.replace("dim_date", calendar.unionByName(missing), key)
    return changes


def read_fact(warehouse: Warehouse, with_month: bool = False) -> DataFrame:
    """The stored fact; ``month`` only on request."""
    df = warehouse.read("fact").drop("inserted_at")
    return df if with_month else df.drop("month")


# ----------------------------------------------------------------- one run and the replay


def update_company(warehouse: Warehouse, run_ts: dt.datetime, profiles: DataFrame) -> None:
    """A run's load of the company dimension; over-long rows go to ``dim_company_rejects``."""
    key = run_key(run_ts)
    warehouse.ensure_table("dim_company", DIM_COMPANY)
    if warehouse.has_run("dim_company", key):
        return
    dim, rejects = load_dim_company(_unchanged(warehouse.read("dim_company")), profiles, run_ts)
    if _has_over_long(profiles, COMPANY_INSERTED):
        warehouse.append("dim_company_rejects", rejects, key)
    warehouse.replace("dim_company", dim, key)


def update_symbols(warehouse: Warehouse, run_ts: dt.datetime, symbols: DataFrame) -> None:
    """A run's load of the symbol dimension; over-long rows go to ``dim_symbol_rejects``."""
    key = run_key(run_ts)
    warehouse.ensure_table("dim_symbol", DIM_SYMBOL)
    if warehouse.has_run("dim_symbol", key):
        return
    dim, rejects = load_dim_symbol(_unchanged(warehouse.read("dim_symbol")), symbols)
    if _has_over_long(symbols, {"name": "name", "exchange": "exchange"}):
        warehouse.append("dim_symbol_rejects", rejects, key)
    warehouse.replace("dim_symbol", dim, key)


def update_calendar(warehouse: Warehouse, run_ts: dt.datetime, bars_seen: DataFrame) -> None:
    """A run's load of the observed-date calendar."""
    key = run_key(run_ts)
    warehouse.ensure_table("dim_date", DIM_DATE)
    if not warehouse.has_run("dim_date", key):
        warehouse.replace("dim_date", load_dim_date(_unchanged(warehouse.read("dim_date")), bars_seen), key)


def _unchanged(dim: DataFrame) -> DataFrame:
    """A dimension before a run: the loads note in the added column what they do to a row, and it is stored with the row."""
    return dim.withColumn(CHANGE, F.lit(None).cast("string"))


def run_dimensions(
    warehouse: Warehouse, run_ts: dt.datetime, bars_seen: DataFrame, profiles: DataFrame, symbols: DataFrame
) -> dict:
    """A run's first steps: targets, fact columns and the three dimension loads.

    Returns the run's profile shape for the fact step. The three loads are
    independent (small, latency-bound jobs), so they are submitted side by
    side together with the profile check.
    """
    ensure_targets(warehouse)
    sync_fact_columns(warehouse)
    with ThreadPoolExecutor(max_workers=4) as pool:
        shape = pool.submit(profile_shape, profiles)
        loads = [
            pool.submit(update_company, warehouse, run_ts, profiles),
            pool.submit(update_symbols, warehouse, run_ts, symbols),
            pool.submit(update_calendar, warehouse, run_ts, bars_seen),
        ]
        for done in loads:
            done.result()
        return shape.result()


def run_fact(
    warehouse: Warehouse,
    run_ts: dt.datetime,
    bars_seen: DataFrame,
    profiles: DataFrame,
    shape: dict | None = None,
    conflicts: str = "fail",
    stop_before_switch: bool = False,
    lookback: str = "key",
) -> None:
    """A run's last step: the fact merge; then the run is committed."""
    load_fact(
        warehouse, bars_seen, profiles, run_ts, conflicts=conflicts,
        stop_before_switch=stop_before_switch, shape=shape, lookback=lookback,
    )
    warehouse.mark(run_key(run_ts), "run")


def run_incremental(
    warehouse: Warehouse,
    run_ts: dt.datetime,
    bars_seen: DataFrame,
    profiles: DataFrame,
    symbols: DataFrame,
    conflicts: str = "fail",
    stop_before_switch: bool = False,
    lookback: str = "key",
) -> None:
    """One incremental run: targets, columns, three dimensions, then the fact."""
    if warehouse.is_done(run_key(run_ts), "run"):
        return
    shape = run_dimensions(warehouse, run_ts, bars_seen, profiles, symbols)
    run_fact(warehouse, run_ts, bars_seen, profiles, shape, conflicts, stop_before_switch, lookback)


def profile_shape(profiles: DataFrame) -> dict:
    """The symbols whose profiles differ in their valuations within a run, which makes the run fail."""
    per_symbol = run_valuations(profiles).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    return {"clash": [r["symbol"] for r in per_symbol.where("n > 1").orderBy("symbol").collect()]}


def failed_runs(warehouse: Warehouse) -> list[tuple[str, str]]:
    """(run, error) of the runs the log records as failed and not committed since."""
    out = []
    for key in warehouse.runs_logged():
        payload = warehouse.payload(key, "run", "failed")
        if payload is not None and not warehouse.is_done(key, "run"):
            out.append((key, payload.get("error", "")))
    return out


def _has_over_long(source: DataFrame, columns: dict[str, str]) -> bool:
    """Whether any source value exceeds its limit: one scan, no shuffle, before writing rejects."""
    over = too_long({src: dst for dst, src in columns.items()})
    return bool(source.where(F.col("symbol").isNotNull() & over).limit(1).count())


def extract_runs(profile_extracts: DataFrame) -> list[dt.datetime]:
    """Distinct extract run times, ascending (one per monthly extract, a handful of values)."""
    return [r[0] for r in profile_extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()]


def run_inputs(src: dict[str, DataFrame], run_ts: dt.datetime) -> dict[str, DataFrame]:
    """What a run at ``run_ts`` sees: bars ingested by then, and that run's extract rows."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return {
        "bars_seen": src["stock_history"].where(F.col("ingested_at") <= ts),
        "profiles": src["profile_extracts"].where(F.col("extracted_at") == ts),
        "symbols": src["symbol_extracts"].where(F.col("extracted_at") == ts),
    }


def replay_runs(
    warehouse: Warehouse,
    src: dict[str, DataFrame],
    runs: list[dt.datetime] | None = None,
    on_conflict: str = "raise",
    **kwargs,
) -> list[dt.datetime]:
    """Apply the extract runs in order; runs already committed, or recorded as failed, are skipped.

    Each run loads its dimensions before its fact. The next run's dimension
    loads do not depend on this run's fact, so they go ahead while the fact
    merges (the next fact still waits for this one: it starts from its mark).

    A run whose profiles give a symbol differing valuation rows fails at its
    fact step, after its dimension steps (which accept such rows). With
    ``on_conflict="skip"`` the failure is recorded in the run log and the
    next run goes ahead, as the next day's scheduled run would; the fact
    keeps the earlier runs' rows and the next run starts from their mark.
    """
    runs = extract_runs(src["profile_extracts"]) if runs is None else runs

    def finish(pending) -> None:
        ts, future = pending
        try:
            future.result()
        except ProfileConflictError as err:
            if on_conflict != "skip":
                raise
            warehouse.mark(run_key(ts), "run", "failed", {"error": str(err)})

    pending = None
    with ThreadPoolExecutor(max_workers=1) as facts:
        try:
            for ts in runs:
                if warehouse.is_done(run_key(ts), "run") or warehouse.is_done(run_key(ts), "run", "failed"):
                    continue
                inputs = run_inputs(src, ts)
                shape = run_dimensions(warehouse, ts, inputs["bars_seen"], inputs["profiles"], inputs["symbols"])
                if pending is not None:
                    finish(pending)
                    pending = None
                pending = (ts, facts.submit(run_fact, warehouse, ts, inputs["bars_seen"], inputs["profiles"], shape, **kwargs))
            if pending is not None:
                finish(pending)
                pending = None
        finally:
            if pending is not None:
                pending[1].exception()
    return runs


# ----------------------------------------------------------------- log of changes

TARGETS = ("dim_company", "dim_symbol", "dim_date", "fact")


def change_log(warehouse: Warehouse, runs: list[dt.datetime]) -> DataFrame:
    """Per run and target: rows before and after, inserted rows, and earlier rows with a changed value.

    The fact notes its counts. Dimension rows are stored with what their run did to them, so one pass over that column
    counts the changes of all runs. A load that failed left its target as it was.
    """
    counts: dict[tuple[str, str], tuple[int, int]] = {}
    keys = [run_key(ts) for ts in runs]
    passes = []
    for table in TARGETS:
        versions = {key: warehouse.version(table, key) for key in set(keys) & set(warehouse.runs_of(table))}
        if table == "fact":
            counts |= {(table, key): (v["notes"]["inserted"], v["notes"]["updated"]) for key, v in versions.items()}
            continue
        folders = {folder.rsplit("/", 1)[1]: key for key, v in versions.items() for folder in v["folders"].values()}
        if folders:
            rows = warehouse.spark.read.schema(f"{CHANGE} string").parquet(*[f"{warehouse.path(table)}/data/{name}" for name in folders])
            folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
            changes = rows.where(F.col(CHANGE).isNotNull()).groupBy(folder.alias("folder")).agg(F.count_if(F.col(CHANGE) == "insert"), F.count_if(F.col(CHANGE) == "update"))
            passes.append((table, folders, changes))
    for table, folders, changes in passes:
        counts |= {(table, folders[folder]): (inserted, updated) for folder, inserted, updated in changes.collect()}
    log, size = [], dict.fromkeys(TARGETS, 0)
    for ts, key in zip(runs, keys):
        for table in TARGETS:
            inserted, updated = counts.get((table, key), (0, 0))
            log.append((ts, AUDIT_TABLE_NAMES[table], size[table], inserted, updated, size[table] + inserted))
            size[table] += inserted
    return warehouse.spark.createDataFrame(log, "run_ts timestamp_ntz, table_name string, rows_before bigint, inserted bigint, updated bigint, rows_after bigint")


# ----------------------------------------------------------------- audits


def audit_runs(warehouse: Warehouse, runs: list[dt.datetime]) -> DataFrame:
    """The audits of the targets as every fact load left them; runs audited before are not audited again."""
    loaded = warehouse.runs_of("fact")

    def audit(key: str) -> str:
        return warehouse.write("audits", audits(warehouse, key))[""]

    new = [key for key in map(run_key, runs) if key in loaded and not warehouse.has_run("audits", key)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        for key, folder in zip(new, pool.map(audit, new)):
            warehouse.switch("audits", {key: folder}, key, keep_others=True, schema=AUDITS)
    return warehouse.read("audits")


def audit_row_counts(warehouse: Warehouse, after: str | None = None) -> DataFrame:
    """``(table_name, row_count)`` for the four targets, empty ones included."""
    frames = [(AUDIT_TABLE_NAMES[t], warehouse.read(t, after=after)) for t in TARGETS]
    return labelled_counts(frames, "table_name", "row_count")


def audit_fact_nulls(fact: DataFrame) -> DataFrame:
    """Fact rows with a NULL symbol and with a NULL date key, as two labelled counts."""
    return fact.agg(
        F.count_if(F.col("symbol").isNull()).alias("s"), F.count_if(F.col("date_key").isNull()).alias("d")
    ).selectExpr(
        "stack(2, 'FACT with NULL SYMBOL', cast(s as bigint), 'FACT with NULL DATE_KEY', cast(d as bigint)) as (check_name, count)"
    )


def audit_fact_orphans(fact: DataFrame, dim_symbol: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose symbol or date key matches no dimension row (NULL counts as orphan).

    The rows are counted by key first, so that only keys meet the dimensions.
    """
    from tickhouse.operators.joins import orphans

    counted = lambda key: fact.groupBy(key).agg(F.count(F.lit(1)).alias(ROWS_COLUMN)).hint("merge")
    return labelled_counts(
        [
            ("Orphan SYMBOL in FACT", orphans(counted("symbol"), dim_symbol, "symbol")),
            ("Orphan DATE_KEY in FACT", orphans(counted("date_key"), dim_date, "date_key")),
        ]
    )


def audits(warehouse: Warehouse, after: str | None = None) -> DataFrame:
    """The eight post-load audit rows: four row counts, two NULL counts, two orphan counts; now, or as they were ``after`` a run."""
    fact = warehouse.read("fact", after=after)
    counts = audit_row_counts(warehouse, after).select(F.col("table_name").alias("check_name"), F.col("row_count").alias("count"))
    return counts.unionByName(audit_fact_nulls(fact)).unionByName(
        audit_fact_orphans(fact, warehouse.read("dim_symbol", after=after), warehouse.read("dim_date", after=after))
    )
