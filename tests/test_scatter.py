"""Report point preparation: plottable rows, quadrants after axis flips, draw order, logos."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from downfield.operators import scatter
from downfield.operators.numbering import number_in_order
from downfield.operators.scatter import (
    Quadrants, logo_reference, plottable_points, with_draw_order, with_quadrants,
)
from downfield.plans import jobs

LABELS = Quadrants("top-left", "top-right", "bottom-left", "bottom-right")


def test_plottable_points_drop_null_and_nan(spark):
    rows = [("a", 1.0, 2.0), ("b", None, 1.0), ("c", float("nan"), 1.0), ("d", 3.0, None), ("e", 2.0, 4.0)]
    df = spark.createDataFrame(rows, "id string, x double, y double")
    kept, observed = plottable_points(df, "x", "y")
    assert sorted(r.id for r in kept.collect()) == ["a", "e"]
    assert observed.get == {"skipped": 3, "kept": 2}


def test_quadrants_use_unweighted_means_and_flips(spark):
    # x mean 2, y mean 2; the point on both means goes right and top.
    rows = [(1, "p", 1.0, 3.0), (1, "q", 3.0, 1.0), (1, "r", 2.0, 2.0), (2, "s", 5.0, 5.0)]
    df = spark.createDataFrame(rows, "season int, id string, x double, y double")
    plain = {r.id: r.quadrant for r in with_quadrants(df, "x", "y", LABELS, ["season"]).collect()}
    assert plain == {"p": "top-left", "q": "bottom-right", "r": "top-right", "s": "top-right"}
    flipped = with_quadrants(df, "x", "y", LABELS, ["season"], invert_y=True).collect()
    assert {r.id: r.quadrant for r in flipped} == {
        "p": "bottom-left", "q": "top-right", "r": "top-right", "s": "top-right",
    }
    both = with_quadrants(df, "x", "y", LABELS, ["season"], invert_x=True, invert_y=True).collect()
    assert {r.id: r.quadrant for r in both}["p"] == "bottom-right"


def test_draw_order_puts_largest_volume_last(spark):
    rows = [(1, "b", 10), (1, "a", 10), (1, "c", 3), (2, "d", 1)]
    df = spark.createDataFrame(rows, "season int, name string, volume int")
    got = {r.name: r.draw_order for r in with_draw_order(df, ["season"], ["volume", "name"]).collect()}
    assert got == {"c": 1, "a": 2, "b": 3, "d": 1}


def test_logo_reference(spark):
    df = spark.createDataFrame([("KC", "https://x/kc.png")], "abbr string, url string")
    assert df.select(logo_reference("abbr", "url", "/logos/").alias("l")).first().l == "/logos/KC.png"
    assert df.select(logo_reference("abbr", "url", None).alias("l")).first().l == "https://x/kc.png"


def test_points_of_any_table_carry_means_and_skipped_rows(spark):
    nan = float("nan")
    rows = [("a", 1.0, 4.0, 2), ("b", 3.0, 1.0, None), ("c", 2.0, 1.0, 1), ("c", 2.0, 2.0, 1), ("d", nan, 1.0, 0), ("e", 1.0, None, 0)]
    df = spark.createDataFrame(rows, "name string, x double, y double, size int")
    found = scatter.scatter_points(df, "x", "y", "name", "size", flip_y=True).orderBy("draw_order").collect()
    assert [(r.label, r.draw_order) for r in found] == [("c", 1), ("c", 2), ("a", 3), ("b", 4)]
    assert {(r.mean_x, r.mean_y, r.skipped) for r in found} == {(2.0, 2.0, 2)}
    assert {(r.label, r.y): r.quadrant for r in found} == {
        ("a", 4.0): "bottom left", ("b", 1.0): "top right", ("c", 1.0): "top right", ("c", 2.0): "top right"
    }
    with pytest.raises(KeyError):
        scatter.scatter_points(df, "x", "z")
    with pytest.raises(scatter.NoPointsError):
        scatter.scatter_points(df.where("name = 'd'"), "x", "y")


def test_rows_are_numbered_across_tasks(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), F.when(F.col("id") % 5 > 0, F.col("id") % 700).alias("v"), "id")
    found = number_in_order(df.repartition(7), [F.asc_nulls_last("v")], "n", ["g"]).toPandas()
    for _, group in found.groupby("g"):
        ordered = group.sort_values("n")
        assert ordered.n.tolist() == list(range(1, len(group) + 1))
        assert ordered.v.dropna().is_monotonic_increasing and ordered.v.isna().to_numpy()[-300:].all()


def test_a_report_tells_how_many_rows_it_skipped(spark, small):
    found, skipped = jobs.season_report_and_skipped(spark, small, "team_epa")
    assert found.count() > 0 and skipped == 0
