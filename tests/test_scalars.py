"""Column expressions: date and clock parsing, zoned kickoff instants, safe ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from downfield.functions.scalars import (
    blank_to_null, clock_to_seconds, parse_date, safe_ratio, zoned_timestamp,
)


def test_parse_date_accepts_one_or_two_digit_parts(spark):
    rows = [("2019-9-8",), ("2019-09-08",), ("",), ("08/09/2019",), (None,), ("2019-02-30",), ("2024-9",)]
    got = spark.createDataFrame(rows, "t string").select(parse_date("t").alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2019, 9, 8), dt.date(2019, 9, 8), None, None, None, None, None]


def test_clock_to_seconds(spark):
    rows = [("7:05",), ("12:30",), ("7",), ("x:10",), (":",), (None,), ("0:00",), ("1:2:3",)]
    got = spark.createDataFrame(rows, "t string").select(clock_to_seconds("t").alias("s")).collect()
    assert [r.s for r in got] == [425, 750, None, None, None, None, 0, None]


def test_zoned_timestamp_crosses_daylight_saving(spark):
    rows = [
        ("2024-09-05", "20:20"),  # daylight time: UTC-4
        ("2024-12-01", "13:00"),  # standard time: UTC-5
        ("2024-09-05", "9:30"),   # one-digit hour does not parse
        ("2024-09-05", None),
        ("TBD", "13:00"),
    ]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select(
        F.date_format(zoned_timestamp("d", "t", "America/New_York"), "yyyy-MM-dd HH:mm").alias("utc")
    ).collect()
    assert [r.utc for r in got] == ["2024-09-06 00:20", "2024-12-01 18:00", None, None, None]


def test_safe_ratio_and_blanks(spark):
    df = spark.createDataFrame([(1, 4, ""), (1, 0, " "), (None, 2, None), (3, None, "KC")], "n int, d int, s string")
    got = df.select(safe_ratio("n", "d").alias("r"), blank_to_null("s").alias("s")).collect()
    assert [r.r for r in got] == [0.25, None, None, None]
    assert [r.s for r in got] == [None, " ", None, "KC"]
