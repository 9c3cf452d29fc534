"""Comparing a Spark result with an independently computed pandas frame."""

from __future__ import annotations

import math

import duckdb
import pandas as pd


def duckdb_views(folder: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "item") and not hasattr(value, "isoformat"):
        value = value.item()
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        return round(float(value), 6)
    if hasattr(value, "isoformat"):
        text = str(value)[:19]
        return text[:10] if text.endswith(" 00:00:00") else text
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def as_rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Same columns and the same multiset of rows (floats to 6 places, NaN as NULL)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = as_rows(got, list(got.columns))
    b = as_rows(expected, list(got.columns))
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]


def most_joined_rows(df) -> int:
    """The most rows that any join of ``df``'s executed plan put out."""
    most, waiting = 0, [df._jdf.queryExecution().executedPlan()]
    while waiting:
        node = waiting.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            waiting.append(node.plan())
        rows = node.metrics().get("numOutputRows")
        if "Join" in kind and rows.isDefined():
            most = max(most, rows.get().value())
        children = node.children()
        waiting += [children.apply(i) for i in range(children.size())]
    return most
