"""Column profiles and row versions against plain versions on small made-up snapshots."""

from __future__ import annotations

import math
import random
from datetime import date

import duckdb
import pytest

from downfield.plans import jobs
from downfield.plans.profile import profile_columns

LANDED = "season int, k string, v double, ingest_date date"
DAYS = [date(2026, 9, d) for d in (1, 8, 15, 22, 29)]


@pytest.fixture(scope="module")
def snapshots():
    draw = random.Random(2)
    rows = []
    for day in DAYS:
        for season in (2024, 2025, None):
            if season == 2024 and day == DAYS[2]:
                continue  # a season without this snapshot
            for _ in range(12):
                rows.append((season, draw.choice(["a", "A", "a ", None]), draw.choice([None, 1.5]), day))
    return rows + [(2025, "hot", 1.0, DAYS[1])] * 500


def test_written_versions_keep_every_landed_column(spark, small, tmp_path):
    for name in ("pbp", "teams"):
        landed = spark.read.parquet(f"{small}/{name}.parquet")
        folder = f"{tmp_path}/{name}"
        jobs.snapshot_history(spark, small, name, folder)
        per = ["season"] if name == "pbp" else []
        newest = landed.groupBy(*per).agg({"ingest_date": "max"}).withColumnRenamed("max(ingest_date)", "ingest_date")
        current = landed.join(newest, [*per, "ingest_date"]).drop("ingest_date")
        restored = jobs.snapshots_as_of(spark, folder, "2030-01-01")
        assert set(restored.columns) == set(current.columns)
        assert restored.select(current.columns).exceptAll(current).isEmpty()
        assert restored.count() == current.count()


def test_proposed_types_and_exact_counts(spark):
    numbers = {
        "flag": ([0.0, -0.0, 1.0, None], 2, 0.0, 1.0, "tinyint"),
        "whole": ([2.0, 2147483647.0, None, 2.0], 2, 2.0, 2147483647.0, "int"),
        "large": ([1.0, 2147483648.0, 0.0, 1.0], 3, 0.0, 2147483648.0, "bigint"),
        "broken": ([1.0, math.nan, math.nan, None], 2, 1.0, 1.0, "double"),
        "endless": ([math.inf, 1.0, 1.0, 1.0], 2, 1.0, math.inf, "double"),
        "part": ([0.5, 1.0, 1.0, 1.0], 2, 0.5, 1.0, "double"),
        "nothing": ([None] * 4, 0, None, None, "double"),
    }
    rows = list(zip(*[v[0] for v in numbers.values()], ["a", "A", "a ", None], [2**62 + 1, 2**62, 2**62, None], strict=True))
    schema = ", ".join(f"{n} double" for n in numbers) + ", words string, ids bigint"
    table = spark.createDataFrame(rows, schema)
    tables = {"once": table, "twice": table.unionAll(table), "empty": table.limit(0)}
    found = {(r.table_name, r.column_name): r for r in profile_columns(spark, tables).collect()}
    assert len(found) == 3 * len(table.columns)
    for name, (values, *expected) in numbers.items():
        for times, where in ((1, "once"), (2, "twice")):
            r = found[where, name]
            assert (r.rows, r.nulls) == (4 * times, values.count(None) * times)
            assert [r.distinct_values, r.min_value, r.max_value, r.proposed_type] == expected, name
    assert (found["once", "words"].distinct_values, found["once", "words"].proposed_type) == (3, "string")
    assert (found["once", "ids"].distinct_values, found["once", "ids"].proposed_type) == (2, "bigint")
    assert tuple(found["empty", "flag"])[2:] == (0, 0, 0, None, None, "double")


def test_profile_counts_match_sql(spark, small):
    found = {r.column_name: r for r in jobs.profile_columns(spark, small).where("table_name = 'pbp'").collect()}
    con = duckdb.connect()
    for name, r in found.items():
        counts = f'SELECT count(*), count(*) - count("{name}"), count(DISTINCT "{name}") FROM read_parquet(?)'
        assert con.execute(counts, [f"{small}/pbp.parquet"]).fetchone() == (r.rows, r.nulls, r.distinct_values), name
