"""Source cleaning before the dimensions and the fact are built."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickhouse.operators.joins import any_changed
from tickhouse.schemas import BAR_MEASURES


def dedupe_bars(history: DataFrame, aggregates: Mapping[str, str] | None = None) -> DataFrame:
    """One row per (symbol, date), each measure the max of its non-NULL values.

    Measures are aggregated independently, so an output row may mix values of
    different deliveries. NULL keys form their own groups. The aggregation is
    partial on the map side, which is what keeps a symbol that is re-sent over
    and over (a third of all rows, say) from landing in one task: each map
    task ships at most one row per key it holds. ``aggregates`` can swap the
    aggregate function of a measure (e.g. ``{"low": "min"}``).
    """
    aggregates = dict(aggregates or {})
    funcs = {"max": F.max, "min": F.min, "first": F.first, "last": F.last}
    return history.groupBy("symbol", "date").agg(
        *[funcs[aggregates.get(c, "max")](c).alias(c) for c in BAR_MEASURES]
    )


#: Rows of one symbol that a task takes as they were delivered, about as many as a shuffle partition holds.
MOST_DELIVERIES = 500_000


def bars_by_symbol(history: DataFrame, most: int = MOST_DELIVERIES) -> DataFrame:
    """:func:`dedupe_bars` with all bars of a symbol in one task, where windows and joins by symbol find them without another shuffle.

    Rows are dealt out as they were delivered, so no task needs memory for the keys of a whole input file. Symbols
    with more than ``most`` rows are the exception: their rows are reduced to one per date first. Their names
    are collected; there can't be more of them than ``most`` goes into the number of rows.
    """
    rows = history.select("symbol", "date", *BAR_MEASURES)
    often = [r[0] for r in rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).collect()]
    if often:
        reduced = F.coalesce(F.col("symbol").isin([s for s in often if s is not None]), F.lit(None in often))
        rows = rows.where(~reduced).unionByName(dedupe_bars(rows.where(reduced)))
    return dedupe_bars(rows.repartition("symbol"))


def bar_states(history: DataFrame, arrived: str = "ingested_at") -> DataFrame:
    """Every state the deduplicated bars went through, with the span ``known_from`` to ``known_to`` in which it held.

    At any time, the states that hold are :func:`dedupe_bars` over the rows that had ``arrived`` by then. The
    first delivery starts a state, later ones only if they change a measure; ``known_to`` is NULL while a state
    holds. Rows that arrive at the same time take effect together. Rows without a symbol or date have no bar.
    One shuffle by symbol and date serves all windows.
    """
    by_time = Window.partitionBy("symbol", "date").orderBy("known_from")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    delivered = history.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select("symbol", "date", *BAR_MEASURES, F.col(arrived).alias("known_from"))
    known = delivered.select("symbol", "date", *[F.max(c).over(so_far).alias(c) for c in BAR_MEASURES], "known_from")
    starts = F.lag("known_from").over(by_time).isNull() | any_changed([F.lag(c).over(by_time) for c in BAR_MEASURES], [F.col(c) for c in BAR_MEASURES])
    return known.withColumn("_starts", starts).where("_starts").drop("_starts").withColumn("known_to", F.lead("known_from").over(by_time))


def flag_conflicts(rows: DataFrame, keys: list[str], flag: str = "conflict") -> DataFrame:
    """Distinct rows, flagged when their key has more than one distinct row.

    Exact copies (NULL-safe, as ``distinct`` compares) collapse first; a key
    with several differing rows gets the flag on each of them.
    """
    distinct = rows.distinct()
    per_key = Window.partitionBy(*keys)
    return distinct.withColumn(flag, F.count(F.lit(1)).over(per_key) > 1)


def unambiguous_rows(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into keys with exactly one row and keys with several.

    Returns ``(single, conflicting)``; ``conflicting`` has one row per key with
    the number of distinct rows.
    """
    flagged = flag_conflicts(rows, keys, "_conflict")
    single = flagged.where(~F.col("_conflict")).drop("_conflict")
    conflicting = (
        flagged.where(F.col("_conflict")).groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return single, conflicting


def broken_limits(limits: Mapping[str, int]) -> Column:
    """Names of the text columns longer than their limit, in the order of ``limits``; NULLs fit."""
    over = [F.when(F.char_length(F.col(c)) > limit, F.lit(c)) for c, limit in limits.items()]
    return F.filter(F.array(*over), lambda name: name.isNotNull())


def conform(
    df: DataFrame,
    schema,
    defaults: Mapping[str, Column] | None = None,
    limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Fit rows to a target schema, in the target's column order.

    Present columns are cast to the declared type (ANSI casts fail on values
    that do not fit); omitted ones take their default expression, else NULL.
    A text value longer than its limit fails the job with the column named,
    as a typed target would reject the insert.
    """
    from tickhouse.schemas import TEXT_LIMITS

    defaults = dict(defaults or {})
    limits = TEXT_LIMITS if limits is None else limits
    out = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = defaults.get(field.name, F.lit(None)).cast(field.dataType)
        if field.name in limits and field.dataType.simpleString() == "string":
            c = F.when(
                F.char_length(c) > F.lit(limits[field.name]),
                F.raise_error(F.lit(f"{field.name} longer than {limits[field.name]} characters")),
            ).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(*out)
