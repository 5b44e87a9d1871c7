"""Calendar functions: date keys, date parts, trading days and lookback bounds."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Exchange holidays the warehouse calendar knows (2024 to 2026); every other
#: weekday from 1950 to 2049 is a trading day.
HOLIDAYS = [
    "2024-01-01", "2024-01-15", "2024-02-19", "2024-03-29", "2024-05-27",
    "2024-06-19", "2024-07-04", "2024-09-02", "2024-11-28", "2024-12-25",
    "2025-01-01", "2025-01-20", "2025-02-17", "2025-04-18", "2025-05-26",
    "2025-06-19", "2025-07-04", "2025-09-01", "2025-11-27", "2025-12-25",
    "2026-01-01", "2026-01-19", "2026-02-16", "2026-04-03", "2026-05-25",
    "2026-06-19", "2026-07-03", "2026-09-07", "2026-11-26", "2026-12-25",
]

#: First day of the generated calendar and the day after its last one.
CALENDAR_START = dt.date(1950, 1, 1)
CALENDAR_END = dt.date(2050, 1, 1)


def _dates(values: list[str] | list[dt.date]) -> list[Column]:
    return [F.lit(dt.date.fromisoformat(v) if isinstance(v, str) else v) for v in values]


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer, computed arithmetically (no string round trip)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def in_calendar(d: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """True for dates the generated calendar covers (1950-01-01 up to 2050-01-01)."""
    return (d >= F.lit(start)) & (d < F.lit(end))


def is_weekend(d: Column) -> Column:
    """True on Saturdays and Sundays."""
    return F.dayofweek(d).isin(1, 7)


def is_holiday(d: Column, holidays: list[str] | None = None) -> Column:
    """True on the listed exchange holidays."""
    return d.isin(*_dates(HOLIDAYS if holidays is None else holidays))


def is_trading_day(d: Column, holidays: list[str] | None = None) -> Column:
    """True on calendar weekdays that are not listed holidays.

    Equivalent to a semi join against the trading days of the generated
    calendar, but evaluated in place, so no calendar table is shuffled or
    broadcast next to the bars.
    """
    return in_calendar(d) & ~is_weekend(d) & ~is_holiday(d, holidays)


def non_trading_reason(d: Column, holidays: list[str] | None = None) -> Column:
    """Why a date is not a trading day, NULL when it is one."""
    return (
        F.when(~in_calendar(d), F.lit("outside_calendar"))
        .when(is_weekend(d), F.lit("weekend"))
        .when(is_holiday(d, holidays), F.lit("holiday"))
    )


def observed_date_parts(d: Column) -> list[Column]:
    """Incremental calendar columns: Sunday is 0, names are three letters."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.lit(True).alias("is_trading_day"),
    ]


def calendar_date_parts(d: Column, holidays: list[str] | None = None) -> list[Column]:
    """Rebuild calendar columns: Sunday is 1, full English names, ISO weeks."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (~is_weekend(d) & ~is_holiday(d, holidays)).alias("is_trading_day"),
    ]


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``.

    ``spark.range`` spreads the days over partitions; no array is built.
    """
    days = (end - start).days
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def lookback_bound(mark: int, rows: int) -> int:
    """``max(mark - rows, 0)`` on the ``yyyymmdd`` integer, as the incremental load defines it."""
    return max(int(mark) - int(rows), 0)


def first_date_with_key_at_least(key: int) -> dt.date | None:
    """The earliest real date whose ``yyyymmdd`` key is >= ``key``.

    Lets a bound on the computed key become a plain filter on the stored
    ``date`` column, which Parquet can use to skip row groups. ``None`` means
    no bound (every date qualifies).
    """
    if key <= 10101:
        return None
    year, month, day = key // 10000, key // 100 % 100, key % 100
    if month == 0:
        return dt.date(year, 1, 1)
    if month > 12:
        return dt.date(year + 1, 1, 1) if year + 1 <= 9999 else dt.date.max
    if day == 0:
        return dt.date(year, month, 1)
    if day > calendar.monthrange(year, month)[1]:
        if month == 12:
            return dt.date(year + 1, 1, 1)
        return dt.date(year, month + 1, 1)
    return dt.date(year, month, day)
