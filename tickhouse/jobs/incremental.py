"""Entry points of the incremental load: each takes a session and a folder of source tables.

The load replays the monthly extract runs in order into a working folder that outlives the
session. Runs already committed there are skipped: jobs that read the same final targets share one
replay, and when new files land only the new runs are made.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickhouse.functions import dates
from tickhouse.jobs.common import lasting_root, sources, warehouse_root
from tickhouse.plans import incremental as inc
from tickhouse.session import working_folder
from tickhouse.sources.tables import Warehouse

INCREMENTAL_SOURCES = ("stock_history", "profile_extracts", "symbol_extracts")

#: Run time of the initial full load from the current source tables.
FIRST_RUN_TS = dt.datetime(2027, 1, 9)


def _targets(spark: SparkSession, source_dir: str) -> Warehouse:
    """The lasting folder of the four targets."""
    return Warehouse(spark, lasting_root(spark, source_dir, "incremental", INCREMENTAL_SOURCES))


def replayed(spark: SparkSession, source_dir: str) -> tuple[Warehouse, list[dt.datetime], dict[str, DataFrame]]:
    """Replay every extract run into the shared working folder (committed runs are skipped)."""
    src = sources(spark, source_dir, *INCREMENTAL_SOURCES)
    wh = _targets(spark, source_dir)
    runs = inc.replay_runs(wh, src, on_conflict="skip")
    return wh, runs, src


def incremental_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole incremental job per extract run, then return the eight audit rows."""
    wh, _, _ = replayed(spark, source_dir)
    return inc.audits(wh)


def _rows_of_run(rows: DataFrame, ts: dt.datetime) -> DataFrame:
    return rows.where(F.col("extracted_at") == F.lit(ts).cast("timestamp_ntz"))


def load_dim_company_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental company dimension after every extract run (close, then open versions)."""
    profiles = sources(spark, source_dir, "profile_extracts")["profile_extracts"]
    wh = _targets(spark, source_dir)
    inc.ensure_targets(wh)
    for ts in inc.extract_runs(profiles):
        inc.update_company(wh, ts, _rows_of_run(profiles, ts))
    return wh.read("dim_company")


def upsert_dim_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-1 symbol dimension after every extract run."""
    symbols = sources(spark, source_dir, "symbol_extracts")["symbol_extracts"]
    wh = _targets(spark, source_dir)
    inc.ensure_targets(wh)
    for ts in inc.extract_runs(symbols):
        inc.update_symbols(wh, ts, _rows_of_run(symbols, ts))
    return wh.read("dim_symbol")


def load_dim_date_observed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The observed-date calendar after every extract run."""
    src = sources(spark, source_dir, "stock_history", "profile_extracts")
    wh = _targets(spark, source_dir)
    inc.ensure_targets(wh)
    for ts in inc.extract_runs(src["profile_extracts"]):
        inc.update_calendar(wh, ts, src["stock_history"].where(F.col("ingested_at") <= F.lit(ts).cast("timestamp_ntz")))
    return wh.read("dim_date")


def load_fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental fact after every extract run, without the storage month."""
    return inc.read_fact(replayed(spark, source_dir)[0])


def write_fact_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month-partitioned fact folder read back, ``month`` included."""
    return inc.read_fact(replayed(spark, source_dir)[0], with_month=True)


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four incremental targets after the replay."""
    return inc.audit_row_counts(replayed(spark, source_dir)[0])


def audit_fact_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a NULL symbol or date key after the replay."""
    return inc.audit_fact_nulls(inc.read_fact(replayed(spark, source_dir)[0]))


def audit_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose symbol or date key has no dimension row after the replay."""
    wh = replayed(spark, source_dir)[0]
    return inc.audit_fact_orphans(inc.read_fact(wh), wh.read("dim_symbol"), wh.read("dim_date"))


def sync_fact_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the missing declared columns to a stored stand-in fact, in place.

    The stand-in holds one row per staged bar with only id, symbol, key and
    close. Running the sync twice changes nothing.
    """
    staged = inc.staged_keyed_bars(sources(spark, source_dir, "stock_history")["stock_history"])
    stand_in = staged.select(
        F.monotonically_increasing_id().alias("fact_id"), "symbol", "date_key", "close"
    )
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "sync_fact_columns"))
    if not wh.exists("fact"):
        wh.ensure_table("fact", stand_in.schema)
        wh.replace("fact", stand_in, "stand_in")
    inc.sync_fact_columns(wh)
    inc.sync_fact_columns(wh)
    return wh.read("fact").select(*inc.FACT_INCREMENTAL.names)


def incremental_first_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One run over the current tables into empty targets; its eight audit rows."""
    src = sources(spark, source_dir, "stock_history", "symbols", "company_profile")
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "first_run"))
    inc.run_incremental(
        wh, FIRST_RUN_TS, src["stock_history"], src["company_profile"], src["symbols"], conflicts="insert_all"
    )
    return inc.audits(wh)


def load_fact_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay with one run stopped after writing its fact rows and started again,
    and another run repeated after it finished; returns the final fact."""
    src = sources(spark, source_dir, *INCREMENTAL_SOURCES)
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "restart"))
    runs = inc.extract_runs(src["profile_extracts"])
    stop_at = runs[len(runs) // 2] if runs else None
    inc.ensure_targets(wh)
    repeated = any("-repeat" in key for key in wh.runs_of("fact"))
    for ts in runs:
        inputs = inc.run_inputs(src, ts)
        args = (wh, ts, inputs["bars_seen"], inputs["profiles"], inputs["symbols"])
        try:
            if ts == stop_at and not wh.is_done(inc.run_key(ts), "run"):
                try:
                    inc.run_incremental(*args, stop_before_switch=True)
                except inc.RunInterrupted:
                    pass
            if wh.is_done(inc.run_key(ts), "run"):
                continue
            inc.run_incremental(*args)
            if not repeated:
                # Repeat the first run that succeeds, right after it: it must find nothing to change.
                repeated = True
                counts = inc.load_fact(wh, inputs["bars_seen"], inputs["profiles"], ts, repeat=True)
                if counts["inserted"] or counts["updated"]:
                    raise RuntimeError(f"repeating run {ts} changed the fact: {counts}")
        except inc.ProfileConflictError as err:
            wh.mark(inc.run_key(ts), "run", "failed", {"error": str(err)})
    return inc.read_fact(wh)


def load_fact_full_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental fact with averages over full frames: every run warms each symbol up with its earlier bars."""
    tables = ("stock_history", "profile_extracts")
    src = sources(spark, source_dir, *tables)
    wh = Warehouse(spark, lasting_root(spark, source_dir, "full-frames", tables))
    inc.ensure_targets(wh)
    for ts in inc.extract_runs(src["profile_extracts"]):
        if wh.is_done(inc.run_key(ts), "run") or wh.is_done(inc.run_key(ts), "run", "failed"):
            continue
        seen = F.lit(ts).cast("timestamp_ntz")
        bars = src["stock_history"].where(F.col("ingested_at") <= seen)
        try:
            inc.run_fact(wh, ts, bars, src["profile_extracts"].where(F.col("extracted_at") == seen), lookback="rows")
        except inc.ProfileConflictError as err:
            wh.mark(inc.run_key(ts), "run", "failed", {"error": str(err)})
    return inc.read_fact(wh)


def classify_fact_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: slice rows inserted, updated and unchanged, and target rows outside the slice."""
    wh, runs, _ = replayed(spark, source_dir)
    rows, before = [], 0  # target rows before the run; nothing is ever deleted
    for ts in runs:
        version = wh.version("fact", inc.run_key(ts))
        inserted, updated, unchanged = (version["notes"][k] if version else 0 for k in ("inserted", "updated", "unchanged"))  # a failed run merged nothing
        rows.append((ts, inserted, updated, unchanged, before - updated - unchanged))
        before += inserted
    return spark.createDataFrame(rows, "run_ts timestamp_ntz, inserted bigint, updated bigint, unchanged bigint, untouched bigint")


def assign_fact_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every inserted fact row with the run that inserted it and its id."""
    fact = replayed(spark, source_dir)[0].read("fact")
    return fact.select("symbol", "date_key", F.col("inserted_at").alias("run_ts"), "fact_id")


def continue_incremental_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Make the runs not made yet on the stored targets, audit them, and return the log of what every run changed."""
    wh, runs, _ = replayed(spark, source_dir)
    inc.audit_runs(wh, runs)
    return inc.change_log(wh, runs)


def repair_incremental_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair a copy of the incremental fact and of its calendar; returns the inserted and updated rows.

    The copy shares the rows of the months that need no repair with the fact itself.
    """
    loaded, runs, src = replayed(spark, source_dir)
    wh = Warehouse(spark, working_folder(spark, "fact-repair", uuid.uuid4().hex))
    for table in ("fact", "dim_date"):
        wh.adopt(table, loaded)
    last = inc.run_inputs(src, runs[-1] if runs else FIRST_RUN_TS)
    changes = inc.repair_fact(wh, last["bars_seen"] if runs else last["bars_seen"].limit(0), last["profiles"], runs[-1] if runs else FIRST_RUN_TS)
    action = F.when(F.col("_action") == "insert", "inserted").otherwise("updated")
    return changes.select("symbol", "date_key", action.alias("action"), "close", *inc.BAR_FACT_COLUMNS[-5:])


def conform_fact_inserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the fact's first rows to its declared columns: fitting rows are stored in the typed fact, over-long ones among its rejects."""
    src = sources(spark, source_dir, "stock_history", "company_profile")
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "typed-inserts"))
    if not wh.exists("fact_rejects"):
        inc.insert_conformed(wh, src["stock_history"], src["company_profile"], FIRST_RUN_TS)
    columns = ["symbol", "date_key", "company_id", "range", "rejected_for", "load_time"]
    fitting = wh.read("fact").withColumn("rejected_for", F.array().cast("array<string>"))
    return fitting.select(*columns).unionByName(wh.read("fact_rejects").select(*columns))


# ----------------------------------------------------------------- run bookkeeping without a replay


def _run_index(ts_col, runs: list[dt.datetime]):
    """Index of the first run at or after ``ts_col`` (len(runs) when after the last)."""
    idx = F.lit(0)
    for r in runs:
        idx = idx + F.when(ts_col > F.lit(r).cast("timestamp_ntz"), 1).otherwise(0)
    return idx


def _runs_frame(spark: SparkSession, runs: list[dt.datetime]) -> DataFrame:
    return spark.createDataFrame([(i, r) for i, r in enumerate(runs)], "run_idx int, run_ts timestamp_ntz")


def lookback_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: mark, read and write bounds, and how many staged bars each bound admits.

    The mark of run i is the largest key among bars seen by run i-1. A staged
    bar counts for runs from its first sighting up to the last run whose bound
    it still meets; bounds never decrease, so that is one interval per bar,
    turned into counts with +1/-1 events and a running sum over the runs.
    """
    src = sources(spark, source_dir, "stock_history", "profile_extracts")
    runs = inc.extract_runs(src["profile_extracts"])
    n = len(runs)
    bars = src["stock_history"].where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    keyed = bars.select("symbol", "date", _run_index(F.col("ingested_at"), runs).alias("run_idx")).where(F.col("run_idx") < n)
    firsts = keyed.groupBy("symbol", "date").agg(F.min("run_idx").alias("first_idx")).withColumn(
        "date_key", dates.date_key(F.col("date"))
    )
    # One row per bar key, read by the marks and both counts: written once so
    # the raw rows are scanned once.
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "arrivals"))
    firsts = wh.materialize(firsts, "first-sightings")
    per_run_max = firsts.groupBy("first_idx").agg(F.max("date_key").alias("mx"))
    marks = (
        _runs_frame(spark, runs)
        .join(per_run_max, F.col("run_idx") == F.col("first_idx"), "left")
        .withColumn("_seen_max", F.max("mx").over(Window.orderBy("run_idx").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("mark", F.coalesce(F.lag("_seen_max").over(Window.orderBy("run_idx")), F.lit(0)).cast("int"))
        .select("run_idx", "run_ts", "mark")
        .orderBy("run_idx")
        .collect()
    )
    bounds = [(r["run_idx"], r["run_ts"], r["mark"], dates.lookback_bound(r["mark"], inc.READ_LOOKBACK), dates.lookback_bound(r["mark"], inc.WRITE_LOOKBACK)) for r in marks]

    def counts(bound_pos: int, name: str) -> DataFrame:
        last = F.greatest(
            F.lit(-1),
            *[F.when(F.col("date_key") >= F.lit(b[bound_pos]), F.lit(idx)).otherwise(F.lit(-1)) for idx, _, _, *b in bounds],
        )
        spans = firsts.select("first_idx", last.alias("last_idx")).where(F.col("last_idx") >= F.col("first_idx"))
        events = spans.select(F.col("first_idx").alias("run_idx"), F.lit(1).alias("d")).unionByName(
            spans.select((F.col("last_idx") + 1).alias("run_idx"), F.lit(-1).alias("d"))
        ).groupBy("run_idx").agg(F.sum("d").alias("d"))
        return (
            _runs_frame(spark, runs).select("run_idx")
            .join(events, "run_idx", "left")
            .select("run_idx", F.sum(F.coalesce("d", F.lit(0))).over(Window.orderBy("run_idx").rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(name))
        )

    frame = spark.createDataFrame(bounds, "run_idx int, run_ts timestamp_ntz, mark int, read_from int, write_from int")
    return (
        frame.join(counts(0, "read_bars"), "run_idx").join(counts(1, "write_bars"), "run_idx")
        .orderBy("run_idx")
        .select("run_ts", "mark", "read_from", "write_from", "read_bars", "write_bars")
    )


def bars_arrived_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: rows that arrived since the previous run, their NULL keys, late rows and new keys.

    One scan: raw rows are pre-aggregated by (symbol, date, arrival run), a
    table no larger than the keys times the runs that delivered them, and
    written once to the job's working folder; every count reads it from there
    (the counts filter and prune it differently, so Spark could not share one
    shuffle between them and would scan the raw rows once per count).
    """
    src = sources(spark, source_dir, "stock_history", "profile_extracts")
    runs = inc.extract_runs(src["profile_extracts"])
    n = len(runs)
    arrivals = (
        src["stock_history"]
        .select("symbol", "date", _run_index(F.col("ingested_at"), runs).alias("run_idx"))
        .where(F.col("run_idx") < n)
        .groupBy("symbol", "date", "run_idx")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("date_key", dates.date_key(F.col("date")))
    )
    wh = Warehouse(spark, warehouse_root(spark, source_dir, "arrivals"))
    arrivals = wh.materialize(arrivals, "arrivals")
    keyed = F.col("symbol").isNotNull() & F.col("date").isNotNull()
    per_run = arrivals.groupBy("run_idx").agg(
        F.sum("rows").alias("arrived"),
        F.sum(F.when(~keyed, F.col("rows")).otherwise(0)).alias("null_key"),
        F.max(F.when(keyed, F.col("date_key"))).alias("_mx"),
    )
    seen_max = per_run.select(
        "run_idx",
        F.max("_mx").over(Window.orderBy("run_idx").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_max"),
    )
    late = (
        arrivals.where(F.col("date").isNotNull())
        .join(seen_max, "run_idx")
        .groupBy("run_idx")
        .agg(F.sum(F.when(F.col("date_key") <= F.col("_prev_max"), F.col("rows")).otherwise(0)).alias("late"))
    )
    new_keys = (
        arrivals.where(keyed).groupBy("symbol", "date").agg(F.min("run_idx").alias("run_idx"))
        .groupBy("run_idx").agg(F.count(F.lit(1)).alias("new_keys"))
    )
    return (
        _runs_frame(spark, runs)
        .join(per_run, "run_idx", "left")
        .join(late, "run_idx", "left")
        .join(new_keys, "run_idx", "left")
        .orderBy("run_idx")
        .select(
            "run_ts",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("arrived", "null_key", "late", "new_keys")],
        )
    )


def incremental_failed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs whose fact step failed during the replay, with the recorded reason.

    The targets keep the earlier runs' rows for such a run; its dimension
    steps still applied. Empty when every run committed.
    """
    wh, runs, _ = replayed(spark, source_dir)
    by_key = {inc.run_key(ts): ts for ts in runs}
    rows = [(by_key[key], error) for key, error in inc.failed_runs(wh) if key in by_key]
    return spark.createDataFrame(rows, "run_ts timestamp_ntz, error string")
