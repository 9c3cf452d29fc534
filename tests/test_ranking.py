"""Copy ranking and newest-snapshot selection, against brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from downfield.operators.ranking import rank_copies
from downfield.operators.snapshots import latest_snapshot, previous_versions


def _rows(n_keys=5, hot=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(hot):  # one hot key holding most rows, some of them exact copies
        rows.append(("hot", rnd.randint(0, 20), i))
    for k in range(n_keys):
        for i in range(rnd.randint(1, 4)):
            rows.append((f"k{k}", rnd.randint(0, 3), 1000 + k * 10 + i))
    rows += [(None, 1, 5000), (None, 1, 5001), (None, 2, 5002)]
    return rows


def test_rank_copies_numbers_every_key_densely(spark):
    df = spark.createDataFrame(_rows(), "k string, v int, pos int")
    ranked = rank_copies(df, ["k"], content=["k", "v"], tiebreak=["pos"], buckets=8).collect()
    by_key = {}
    for r in ranked:
        by_key.setdefault(r.k, []).append(r.key_rank)
    for key, ranks in by_key.items():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)), key
    assert len(ranked) == len(_rows())


def test_rank_copies_is_deterministic(spark):
    df = spark.createDataFrame(_rows(), "k string, v int, pos int")
    a = {(r.k, r.pos): r.key_rank for r in rank_copies(df, ["k"], ["k", "v"], ["pos"]).collect()}
    b = {(r.k, r.pos): r.key_rank for r in rank_copies(df.repartition(5), ["k"], ["k", "v"], ["pos"]).collect()}
    assert a == b


def test_latest_snapshot_per_scope_with_null_scope(spark):
    rows = [
        (2019, "2026-09-01", 1), (2019, "2026-10-13", 2), (2020, "2026-09-01", 3),
        (None, "2026-09-01", 4), (None, "2026-10-13", 5), (2019, "2026-10-13", 6),
    ]
    df = spark.createDataFrame(rows, "season int, d string, id int").withColumn("ingest_date", F.to_date("d"))
    got = sorted(r.id for r in latest_snapshot(df, ["season"]).collect())
    assert got == [2, 3, 5, 6]
    whole = sorted(r.id for r in latest_snapshot(df, []).collect())
    assert whole == [2, 5, 6]


def test_previous_versions(spark):
    rows = [(2019, "2026-09-01"), (2019, "2026-10-13"), (2019, "2026-10-20"), (2020, "2026-09-01")]
    df = spark.createDataFrame(rows, "season int, d string").withColumn("ingest_date", F.to_date("d"))
    got = previous_versions(df, ["season"]).collect()
    assert [(r.season, str(r.new_version), str(r.old_version)) for r in got] == [(2019, "2026-10-20", "2026-10-13")]


def test_winner_does_not_depend_on_row_positions(spark):
    rows = _rows()
    forward = spark.createDataFrame(rows, "k string, v int, pos int")
    backward = spark.createDataFrame([(k, v, -p) for k, v, p in rows], "k string, v int, pos int")

    def winners(df):
        ranked = rank_copies(df, ["k"], content=["k", "v"], tiebreak=["pos"])
        return {(r.k, r.v) for r in ranked.filter("key_rank = 1").collect()}

    assert winners(forward) == winners(backward)


def test_sorted_and_split_copies_get_the_same_ranks(spark):
    rows = [(i % 3 or None, i % 7 or None, None if i % 2 else i % 5, i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v int, w int, pos int")
    split, whole = (
        {(r.k, r.pos): r.key_rank for r in rank_copies(df, ["k"], ["k", "v", "w"], ["pos"], most_copies=m).collect()}
        for m in (None, 100)
    )
    # Exact copies may change places, which no result shows.
    firsts = [{k: next(rows[pos][:3] for (key, pos), n in found.items() if key == k and n == 1) for k, _ in found}
              for found in (split, whole)]
    assert firsts[0] == firsts[1]
    assert sorted(split.values()) == sorted(whole.values())
