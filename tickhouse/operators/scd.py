"""Slowly changing dimensions: type-2 versions and type-1 overwrites.

Plain Parquet has no ``UPDATE`` or ``MERGE``, so every operator here takes the
current state and a source and returns the next state; none deletes a row.
All of them partition by symbol, and a symbol's rows are bounded by the number
of runs (or versions), never by the size of the bar feed. The joins of the loads
are merged by symbol: broadcasting a side in every run would send all of them through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickhouse.operators.joins import any_changed
from tickhouse.operators.staging import unambiguous_rows
from tickhouse.schemas import TEXT_LIMITS, TRACKED_PROFILE_COLUMNS

#: Column in which loads note what they did to a row: ``insert``, ``update`` or NULL. Dimensions without it go unnoted.
CHANGE = "_change"

# ----------------------------------------------------------------- helpers


def too_long(columns: Mapping[str, str], limits: Mapping[str, int] = TEXT_LIMITS) -> Column:
    """True when any listed column is longer (in characters) than its limit.

    ``columns`` maps a column of the frame to the limit name it is held to.
    """
    cond = F.lit(False)
    for col, limit_name in columns.items():
        cond = cond | F.coalesce(F.char_length(F.col(col)) > F.lit(limits[limit_name]), F.lit(False))
    return cond


def applied_run_rows(rows: DataFrame, key: str, run_col: str) -> tuple[DataFrame, DataFrame]:
    """Per run and key, the single distinct row; keys with several differing rows are left out.

    Returns ``(applied, conflicts)`` where ``conflicts`` lists (key, run, distinct_rows).
    Rows with a NULL key never apply.
    """
    return unambiguous_rows(rows.where(F.col(key).isNotNull()), [key, run_col])


def current_rows(dim: DataFrame) -> DataFrame:
    """The open versions of a type-2 dimension."""
    return dim.where(F.col("is_current"))


# ----------------------------------------------------------------- type-2 snapshot


def advance_snapshot(
    snapshot: DataFrame,
    run_rows: DataFrame,
    key: str = "symbol",
    run_col: str = "extracted_at",
    tracked: list[str] = TRACKED_PROFILE_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Apply one or many extract runs to a type-2 snapshot in one pass.

    ``snapshot`` has ``key``, the tracked columns, ``valid_from`` and
    ``valid_to`` (NULL while open); ``run_rows`` holds extract rows of runs
    later than any run already applied. Per key, the open version and the
    applied runs are ordered by time; a row whose tracked values differ
    (NULL-safely) from the previous one opens a version, which closes the
    previous version at that same time. Keys absent from a run keep their
    version open; keys with differing rows within a run sit that run out.

    Returns ``(next_snapshot, conflicts)``.
    """
    applied, conflicts = applied_run_rows(run_rows, key, run_col)
    closed = snapshot.where(F.col("valid_to").isNotNull()).select(key, *tracked, "valid_from", "valid_to")
    sequence = snapshot.where(F.col("valid_to").isNull()).select(
        key, *tracked, F.col("valid_from").alias("_at")
    ).unionByName(applied.select(key, *tracked, F.col(run_col).alias("_at")))

    by_time = Window.partitionBy(key).orderBy("_at")
    opens = any_changed([F.lag(c).over(by_time) for c in tracked], [F.col(c) for c in tracked])
    versions = (
        sequence.withColumn("_opens", F.lag("_at").over(by_time).isNull() | opens)
        .where("_opens")
        .select(key, *tracked, F.col("_at").alias("valid_from"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
    )
    return closed.unionByName(versions), conflicts


def empty_like_snapshot(run_rows: DataFrame, key: str = "symbol", tracked: list[str] = TRACKED_PROFILE_COLUMNS):
    """An empty snapshot with the key, tracked columns and validity columns of ``run_rows``."""
    return run_rows.select(
        key, *tracked, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    ).limit(0)


def change_log(
    run_rows: DataFrame, columns: list[str], key: str = "symbol", run_col: str = "extracted_at"
) -> DataFrame:
    """Per key and applied run after its first, one row per column that changed.

    Conflicting runs of a key are skipped; the comparison is with the key's
    previous applied run, exact text with NULL equal only to NULL.
    """
    applied, _ = applied_run_rows(run_rows, key, run_col)
    by_time = Window.partitionBy(key).orderBy(run_col)
    with_prev = applied.select(
        key, run_col, *columns, *[F.lag(c).over(by_time).alias(f"_old_{c}") for c in columns],
        F.lag(run_col).over(by_time).alias("_prev_run"),
    ).where(F.col("_prev_run").isNotNull())
    changes = F.array(
        *[
            F.when(
                ~F.col(f"_old_{c}").eqNullSafe(F.col(c)),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_old_{c}").cast("string").alias("old_value"),
                    F.col(c).cast("string").alias("new_value"),
                ),
            )
            for c in columns
        ]
    )
    return (
        with_prev.select(key, F.col(run_col).alias("run_ts"), F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("_c"))
        .select(key, "run_ts", "_c.column_name", "_c.old_value", "_c.new_value")
    )


# ----------------------------------------------------------------- incremental company dimension


def close_changed_versions(
    dim: DataFrame, source: DataFrame, run_ts: Column, tracked_pairs: Mapping[str, str]
) -> DataFrame:
    """Close current rows when any source row of their symbol differs in a tracked column.

    ``tracked_pairs`` maps dimension columns to source columns. Symbols absent
    from the source stay current. Returns the whole dimension.
    """
    current = dim.where(F.col("is_current"))
    history = dim.where(~F.col("is_current") | F.col("is_current").isNull())
    src = source.select("symbol", *set(tracked_pairs.values())).distinct().hint("merge").alias("s")
    cur = current.alias("d")
    differs = (F.col("d.symbol") == F.col("s.symbol")) & any_changed(
        [F.col(f"d.{d}") for d in tracked_pairs], [F.col(f"s.{s}") for s in tracked_pairs.values()]
    )
    to_close = cur.join(src, differs, "left_semi")
    keep = cur.join(src, differs, "left_anti")
    closed = to_close.withColumns({"is_current": F.lit(False), "end_date": run_ts, CHANGE: F.lit("update")}).select(*dim.columns)
    return history.unionByName(closed).unionByName(keep)


def open_new_versions(
    dim: DataFrame, source: DataFrame, run_ts: Column, columns: Mapping[str, str], limits=TEXT_LIMITS
) -> tuple[DataFrame, DataFrame]:
    """Insert each distinct source tuple whose symbol has no current row.

    ``columns`` maps dimension columns to source columns (symbol included).
    New rows get ``company_id = symbol``, ``is_current`` true, the run time as
    ``effective_date`` and no ``end_date``. Tuples with a value over its text
    limit are returned as rejects instead. Returns ``(dimension, rejects)``.
    """
    tuples = source.select(*[F.col(s).alias(d) for d, s in columns.items()]).distinct()
    has_current = dim.where(F.col("is_current")).select("symbol").distinct()
    candidates = tuples.join(has_current.hint("merge"), "symbol", "left_anti")
    over = too_long({d: d for d in columns if d in limits})
    rejects = candidates.where(over)
    inserts = candidates.where(~over).select(
        F.col("symbol").alias("company_id"),
        *columns.keys(),
        F.lit(True).alias("is_current"),
        run_ts.alias("effective_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit("insert").alias(CHANGE),
    )
    return dim.unionByName(inserts.select(*dim.columns)), rejects


# ----------------------------------------------------------------- type-1 symbol dimension


def upsert_symbols(dim: DataFrame, source: DataFrame, limits=TEXT_LIMITS) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert on symbol: new symbols inserted, known ones overwritten.

    Exact copies count once. Rows with a name or exchange over its limit are
    rejected first. A known symbol has name and exchange overwritten on all of
    its rows (NULLs included); if any known symbol has several differing rows,
    the merge is ambiguous and the whole dimension stays as it is. A new
    symbol's distinct rows are all inserted. Symbols missing from the source
    keep their rows.
    Returns ``(dimension, rejects)``.
    """
    src = source.where(F.col("symbol").isNotNull()).select("symbol", "name", "exchange").distinct()
    over = too_long({"name": "name", "exchange": "exchange"}, limits)
    rejects = src.where(over)
    src = src.where(~over)
    per_symbol = src.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.first("name").alias("_name"), F.first("exchange").alias("_exchange")
    )
    known = dim.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    inserts = src.join(known.hint("merge"), "symbol", "left_anti").withColumn(CHANGE, F.lit("insert")).select(*dim.columns)
    if not per_symbol.where(F.col("_n") > 1).join(known.hint("merge"), "symbol", "left_semi").isEmpty():
        return dim, rejects
    single = per_symbol.where(F.col("_n") == 1).select("symbol", "_name", "_exchange")
    return _overwrite(dim, single).unionByName(inserts), rejects


def _overwrite(dim: DataFrame, single: DataFrame) -> DataFrame:
    matched = single.withColumn("_hit", F.lit(True))
    joined = dim.join(matched.hint("merge"), "symbol", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    differs = any_changed([F.col("name"), F.col("exchange")], [F.col("_name"), F.col("_exchange")])
    return joined.select(
        "symbol",
        F.when(hit, F.col("_name")).otherwise(F.col("name")).alias("name"),
        F.when(hit, F.col("_exchange")).otherwise(F.col("exchange")).alias("exchange"),
        F.when(hit & differs, F.lit("update")).alias(CHANGE),
    ).select(*dim.columns)
