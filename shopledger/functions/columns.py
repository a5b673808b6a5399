"""Column expressions and parameter helpers shared by the jobs.

Everything here stays inside Spark's own expressions so that plans keep whole-
stage code generation; dates derived from parameters are computed once on the
driver and enter plans as literals, which lets Parquet filters push down.
"""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
LINE_SUM = T.DecimalType(31, 2)

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def years_before(as_of: dt.date | str, years: int) -> dt.date:
    """as_of minus whole years, clamped to the month's end (Feb 29 -> Feb 28)."""
    d = as_date(as_of)
    year = d.year - years
    return dt.date(year, d.month, min(d.day, calendar.monthrange(year, d.month)[1]))


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """Half-open [first day, first day of next month) of a calendar month."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def month_from_abbreviation(label: str) -> int:
    """Month number of a three-letter English abbreviation, any case.

    Full month names and other text are refused."""
    wanted = label.strip().lower() if isinstance(label, str) else None
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        if wanted == name.lower():
            return i
    raise ValueError(f"not a three-letter month abbreviation: {label!r}")


def key_text(col: str | Column) -> Column:
    """A key rendered as decimal text (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def scale_money(col: str | Column, factor: float | str | Decimal) -> Column:
    """Money times an exact decimal factor, rounded half up to cents.

    The product is cast back to decimal(10,2); under ANSI mode a value that does
    not fit raises instead of being clipped."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(Decimal(str(factor)))).cast(MONEY)


def line_amount(price: str = "price", quantity: str = "quantity") -> Column:
    """price x quantity (decimal(21,2)); NULL when either side is NULL.

    Summing it gives decimal(31,2), which cannot overflow for any line count."""
    return F.col(price) * F.col(quantity)


def line_sum(expr: Column) -> Column:
    return F.sum(expr).cast(LINE_SUM)


def month_start(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
