"""Measures declared as data, and rolling them up a grain.

A measure is additive (a count or a total) or a rate. Rolling up sums the
additive measures and recomputes every rate from the new totals, so a season
rate weights each game by its volume instead of averaging game rates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Derived = dict[str, Callable[[], Column]]


def with_derived(df: DataFrame, derived: Derived) -> DataFrame:
    """Add or replace every derived column in one projection."""
    return df.withColumns({name: build() for name, build in derived.items()})


def rollup_additive(
    df: DataFrame,
    group: list[str],
    additive: list[str],
    extra: list[Column] | None = None,
    distinct_count: tuple[str, str] | None = None,
) -> DataFrame:
    """Sum ``additive`` over ``group``; optionally count distinct ``(column, alias)``.

    Sums are partial-aggregated on the map side, so a hot group (one team
    holding a tenth of all plays, say) costs no more shuffle than any other.
    """
    aggs: list[Column] = []
    if distinct_count:
        column, alias = distinct_count
        aggs.append(F.count_distinct(column).alias(alias))
    aggs.extend(extra or [])
    aggs.extend(F.sum(c).alias(c) for c in additive)
    return df.groupBy(*group).agg(*aggs)


def last_by(value: str, *order: str) -> Column:
    """``value`` from the row with the greatest ``order`` tuple, NULLs lowest.

    A single partial aggregate over a struct: no window, no collect.
    """
    return F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("__v")))["__v"]
