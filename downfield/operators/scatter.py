"""Preparing report points: plottable rows, quadrants, draw order, logos.

Reports are computed per group (a season, or a report and season), so a
history of many seasons is one distributed job rather than a driver loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from downfield.operators.numbering import number_in_order


class NoPointsError(ValueError):
    """A report was asked for and no plottable row was left."""


@dataclass(frozen=True)
class Quadrants:
    """Quadrant labels as drawn: top left, top right, bottom left, bottom right."""

    top_left: str
    top_right: str
    bottom_left: str
    bottom_right: str


def plottable_points(df: DataFrame, x: str, y: str, name: str = "points") -> tuple[DataFrame, Observation]:
    """Rows whose ``x`` and ``y`` are neither NULL nor NaN, as doubles.

    The observation reports ``kept`` and ``skipped`` once the result has been
    computed, without a second pass over the data.
    """
    for c in (x, y):
        if c not in df.columns:
            raise KeyError(f"column {c!r} is missing from the report input")
    bad = F.col(x).isNull() | F.col(y).isNull() | F.isnan(F.col(x)) | F.isnan(F.col(y))
    obs = Observation(name)
    counted = df.withColumn("__bad", bad).observe(
        obs, F.count_if(F.col("__bad")).alias("skipped"), F.count_if(~F.col("__bad")).alias("kept")
    )
    kept = counted.filter(~F.col("__bad")).drop("__bad")
    return kept.withColumns({x: F.col(x).cast("double"), y: F.col(y).cast("double")}), obs


def with_quadrants(
    df: DataFrame,
    x: str,
    y: str,
    labels: Quadrants,
    group: list[str],
    invert_x: bool = False,
    invert_y: bool = False,
    out: str = "quadrant",
) -> DataFrame:
    """Label each row by its side of the unweighted means of ``x`` and ``y``.

    Means are taken within ``group``. A row is right when x >= mean (x <= mean
    when the x axis is flipped) and top when y >= mean (y <= mean if flipped).
    The means table has one row per group and is joined on the group keys.
    """
    means = df.groupBy(*group).agg(F.avg(x).alias("__mx"), F.avg(y).alias("__my"))
    joined = df.join(F.broadcast(means), group, "inner") if group else None
    if joined is None:
        raise ValueError("with_quadrants needs at least one group column")
    right = (F.col(x) <= F.col("__mx")) if invert_x else (F.col(x) >= F.col("__mx"))
    top = (F.col(y) <= F.col("__my")) if invert_y else (F.col(y) >= F.col("__my"))
    return joined.withColumn(out, quadrant_of(right, top, labels)).drop("__mx", "__my")


def quadrant_of(right: Column, top: Column, labels: Quadrants) -> Column:
    """The label of a point's quadrant."""
    return (
        F.when(top & right, F.lit(labels.top_right))
        .when(top, F.lit(labels.top_left))
        .when(right, F.lit(labels.bottom_right))
        .otherwise(F.lit(labels.bottom_left))
    )


def scatter_points(
    df: DataFrame, x: str, y: str, label: str | None = None, on_top: str | None = None,
    flip_x: bool = False, flip_y: bool = False,
    labels: Quadrants = Quadrants("top left", "top right", "bottom left", "bottom right"),
) -> DataFrame:
    """Any table as points: label, x, y, quadrant, draw_order, mean_x, mean_y, skipped.

    Rows whose x or y is NULL or NaN are left out; ``skipped`` counts them, the same on
    every row. Quadrants lie around the unweighted means, with axes flipped on
    request. Points are drawn by ascending ``on_top``, NULLs last, then by label.
    A column that is missing raises KeyError, no point at all :class:`NoPointsError`.
    """
    missing = [c for c in (x, y, label, on_top) if c is not None and c not in df.columns]
    if missing:
        raise KeyError(f"missing from the result: {', '.join(missing)}")

    def optional(name: str | None, alias: str) -> Column:
        return (F.lit(None) if name is None else df[name]).alias(alias)

    points = df.select(
        optional(label, "label").cast("string").alias("label"),
        df[x].cast("double").alias("x"), df[y].cast("double").alias("y"), optional(on_top, "on_top"),
    ).checkpoint(eager=True)
    plotted = F.coalesce(~F.isnan("x") & ~F.isnan("y") & F.col("x").isNotNull() & F.col("y").isNotNull(), F.lit(False))
    kept = points.where(plotted)
    means = kept.agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("kept")).first()
    if not means["kept"]:
        raise NoPointsError("no row has both x and y")
    right = F.col("x") <= means["x"] if flip_x else F.col("x") >= means["x"]
    top = F.col("y") <= means["y"] if flip_y else F.col("y") >= means["y"]
    ordered = number_in_order(kept, [F.asc_nulls_last("on_top"), F.asc_nulls_last("label")], "draw_order")
    return ordered.select(
        "label", "x", "y", quadrant_of(right, top, labels).alias("quadrant"), "draw_order",
        F.lit(means["x"]).alias("mean_x"), F.lit(means["y"]).alias("mean_y"),
        F.lit(points.count() - means["kept"]).cast("bigint").alias("skipped"),
    )


def with_draw_order(df: DataFrame, group: list[str], order: list[str], out: str = "draw_order") -> DataFrame:
    """1..n within ``group`` by ascending ``order``: the largest volume is drawn last."""
    w = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def logo_reference(abbr: str, fallback: str, logo_dir: str | None) -> Column:
    """``<logo_dir>/<abbr>.png`` when a directory is given, else the fallback URL."""
    if logo_dir:
        return F.concat(F.lit(logo_dir.rstrip("/") + "/"), F.col(abbr), F.lit(".png"))
    return F.col(fallback)


def require_points(df: DataFrame, what: str) -> DataFrame:
    """``df`` unchanged; raises :class:`NoPointsError` if it has no row."""
    if df.isEmpty():
        raise NoPointsError(f"{what}: no plottable rows")
    return df
