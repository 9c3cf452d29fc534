"""Scalar column expressions shared by every table.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never raise under ANSI mode: anything unparseable or
undefined becomes NULL and is counted by a warning rule instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, then a one- or two-digit month and day, nothing else.
_YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """``YYYY-M-D`` text (one or two digit month and day) to a date; else NULL.

    Impossible dates such as 2019-02-30 are NULL too.
    """
    text = _col(c)
    return F.when(text.rlike(_YEAR_MONTH_DAY), F.try_to_date(text, "yyyy-M-d"))


def clock_to_seconds(c: str | Column) -> Column:
    """``M:SS`` text to ``60 * M + SS`` as an int; NULL unless both parts are integers."""
    parts = F.split(_col(c), ":", -1)
    m = F.element_at(parts, 1).try_cast("int")
    s = F.element_at(parts, 2).try_cast("int")
    return F.when(F.size(parts) == 2, F.try_add(F.try_multiply(m, F.lit(60)), s))


def zoned_timestamp(day: str | Column, clock: str | Column, zone: str) -> Column:
    """The instant of a ``yyyy-MM-dd`` day and ``HH:mm`` wall clock in ``zone``.

    Daylight saving is resolved by the zone rules. NULL when either text is
    NULL or does not parse, including a one-digit hour such as ``9:30``.
    """
    text = F.concat_ws(" ", _col(day), _col(clock), F.lit(zone))
    stamp = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm VV"))
    return F.when(_col(day).isNotNull() & _col(clock).isNotNull(), stamp)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL on a zero or NULL denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))
