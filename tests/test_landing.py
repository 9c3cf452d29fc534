"""Season and dataset requests, landing idempotence and the landing audit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from downfield.session import run_dir
from downfield.sources.layout import land_pull, scan_landed


def test_landing_twice_writes_once(spark):
    root = run_dir(spark, "landing-test")
    pull = spark.createDataFrame(
        [(2024, "a", 1), (2024, "b", 2), (2025, "c", 3)], "season int, game_id string, goal_to_go int"
    )
    first = land_pull(pull, root, "pbp", "2027-01-06", [2024, 2025])
    again = land_pull(pull, root, "pbp", "2027-01-06", [2024, 2025])
    empty = land_pull(pull.limit(0), root, "pbp", "2027-01-07", [2024, 2025])
    assert sum(p.rows for p in first) == 3
    assert sum(p.rows for p in again) == 0
    assert sum(p.rows for p in empty) == 0
    landed = scan_landed(spark, root, "pbp")
    assert landed.count() == 3
    assert dict(landed.dtypes)["goal_to_go"] == "double"
    assert landed.select(F.countDistinct("ingest_date")).first()[0] == 1
