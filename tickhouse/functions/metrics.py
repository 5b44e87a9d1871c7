"""Price metrics: intraday and close-to-close changes, trailing means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Trailing window lengths, in rows, of the moving averages.
MOVING_AVERAGE_ROWS = (7, 30, 90)


def round_to(x: Column, scale: int, dtype: str | None = None) -> Column:
    """Round half away from zero, then optionally cast (Spark's ``round``, not ``bround``)."""
    out = F.round(x, scale)
    return out.cast(dtype) if dtype else out


def intraday_change(open_: Column, close: Column) -> Column:
    """close - open; decimal(18,8) inputs give decimal(19,8)."""
    return close - open_


def intraday_return(open_: Column, close: Column) -> Column:
    """(close - open) / open as a double, 0 when open is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(close - open_, open_).cast("double"), F.lit(0.0))


def close_change(close: Column, window: WindowSpec, scale: int = 8, dtype: str = "decimal(18,8)") -> Column:
    """close - previous close in the window; NULL on the first row."""
    return round_to(close - F.lag(close).over(window), scale, dtype)


def close_change_pct(close: Column, window: WindowSpec, scale: int = 8, dtype: str = "decimal(18,8)") -> Column:
    """100 * (close - previous) / previous.

    0 when the previous close is 0 or NULL (including the first row);
    otherwise NULL when close is NULL. Decimal division would round to 15 places
    first, so the quotient is taken in whole units of the last place: half a unit
    is added and the rest cut off.
    """
    prev = F.lag(close).over(window)
    twice_units = F.abs(close - prev) * F.lit(Decimal(200 * 10**scale)) + F.abs(prev)
    units = F.call_function("div", twice_units, F.nullif(F.abs(prev) * 2, F.lit(0)))
    signed = F.when((close < prev) != (prev < 0), -units).otherwise(units)
    pct = (signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(dtype)
    return F.when(prev.isNull() | (prev == 0), F.lit(0).cast(dtype)).otherwise(pct)


def trailing_mean(x: Column, window: WindowSpec, rows: int, scale: int, dtype: str) -> Column:
    """Mean of non-NULL values over the row and up to ``rows - 1`` earlier rows."""
    return round_to(F.avg(x).over(window.rowsBetween(1 - rows, 0)), scale, dtype)


def with_running_totals(bars: DataFrame, x: str, window: WindowSpec) -> DataFrame:
    """Adds the sum and the number of the non-NULL values of ``x`` up to each row, for :func:`mean_of_totals`."""
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bars.withColumns({"_total": F.coalesce(F.sum(x).over(so_far), F.lit(0)).cast("decimal(36,8)"), "_values": F.count(x).over(so_far)})


def mean_of_totals(window: WindowSpec, rows: int, scale: int, dtype: str) -> Column:
    """:func:`trailing_mean` from running totals: two of them give a mean, however many rows it covers.

    The quotient keeps 11 places. A mean of up to 99 values with 8 places that is no tie lies further from one than that cuts off.
    """
    before = lambda c: F.coalesce(F.lag(c, rows).over(window), F.lit(0))
    total = (F.col("_total") - before("_total").cast("decimal(36,8)")).cast("decimal(35,8)")
    values = (F.col("_values") - before("_values")).cast("decimal(2,0)")
    return round_to(total / F.nullif(values, F.lit(0).cast("decimal(2,0)")), scale, dtype)
