"""Refreshing after new snapshots, after a stop between load and rebuild, and SQL over the result."""

from __future__ import annotations

from pyspark.sql import functions as F

from downfield.operators.snapshots import latest_snapshot
from downfield.plans import ingest, jobs
from downfield.plans.refresh import REFRESH_DATASETS, full_refresh, refresh_from_landing
from downfield.session import run_dir
from downfield.sources.layout import existing_partitions, land_history
from downfield.sources.store import TableStore


def test_a_stop_before_the_rebuild_leaves_nothing_stale(spark, small):
    raw = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in REFRESH_DATASETS}
    work = run_dir(spark, "restart")
    landing = f"{work}/landing"
    cut = F.col("ingest_date") < "2026-11-15"
    for name, history in raw.items():
        land_history(history.where(cut), landing, name)
    refresh_from_landing(spark, landing, work)
    for name, history in raw.items():
        land_history(history.where(~cut), landing, name)
    # The run stops here: bronze has the new files, the tables don't.
    ingest.ingest(spark, ingest.bronze_tables(landing, work), REFRESH_DATASETS)
    counts = refresh_from_landing(spark, landing, work)

    whole = run_dir(spark, "whole")
    assert sorted(full_refresh(spark, raw, whole).collect()) == sorted(counts.collect())
    for name in ("silver_plays", "agg_team_season", "dim_player"):
        ours, theirs = (TableStore(spark, f"{w}/tables").read(name) for w in (work, whole))
        keys = [F.sum(F.xxhash64(*(c for c in ours.columns)).cast("decimal(38,0)")), F.count("*")]
        if name != "agg_team_season":
            assert ours.agg(*keys).first() == theirs.agg(*keys).first(), name
    query = "SELECT count(*) AS n FROM dim_game WHERE season = :season"
    found = jobs.sql_over_gold(spark, "unused", query, {"season": 2026}, warehouse=whole).first()
    assert found["n"] == TableStore(spark, f"{whole}/tables").read("dim_game").where("season = 2026").count() > 0


def test_landing_again_reports_zero_rows(spark, small):
    target = run_dir(spark, "backfill")
    first = {(r.dataset, r.season): r.rows for r in jobs.backfill_history(spark, small, target=target).collect()}
    again = {(r.dataset, r.season): r.rows for r in jobs.backfill_history(spark, small, target=target).collect()}
    assert again == dict.fromkeys(first, 0) and min(first.values()) > 0
    assert existing_partitions(spark, f"{target}/no-such-folder") == set()


def test_a_new_snapshot_of_one_season_rewrites_only_that_season(spark, small):
    raw = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in REFRESH_DATASETS}
    work = run_dir(spark, "season")
    landing, store = f"{work}/landing", TableStore(spark, f"{work}/tables")
    # The newest pull of 2026 comes later than everything else.
    newest = raw["pbp"].where("season = 2026").agg(F.max("ingest_date")).first()[0]
    late = (F.col("season") == 2026) & (F.col("ingest_date") == F.lit(newest))
    for name in REFRESH_DATASETS:
        land_history(raw[name] if name in ("players", "teams") else raw[name].where(~late), landing, name)
    refresh_from_landing(spark, landing, work)
    before = {(name, e.scope): e.version for name, found in store.published().items() for e in found}
    for name in ("pbp", "schedules"):
        land_history(raw[name].where(late), landing, name)
    counts = refresh_from_landing(spark, landing, work)
    after = {(name, e.scope): e.version for name, found in store.published().items() for e in found}
    changed = {key for key in after if after[key] != before.get(key)}
    assert {scope for _, scope in changed} <= {"2026", "all"}
    assert ("fact_play", "2026") in changed and ("fact_play", "2025") in after
    assert not {name for name, _ in changed} & {"silver_players", "dim_player", "silver_teams"}

    whole = run_dir(spark, "whole")
    assert sorted(full_refresh(spark, raw, whole).collect()) == sorted(counts.collect())
    for name in ("fact_play", "dim_game", "agg_player_season"):
        ours, theirs = (TableStore(spark, f"{w}/tables").read(name) for w in (work, whole))
        exact = [c for c, kind in ours.dtypes if kind != "double"]
        assert ours.select(exact).exceptAll(theirs.select(exact)).isEmpty(), name


def test_new_colours_and_idle_players_leave_player_tables_alone(spark, small):
    raw = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in REFRESH_DATASETS}
    raw = {n: latest_snapshot(rows, []) if n in ("players", "teams") else rows.where("season > 2024") for n, rows in raw.items()}
    work = run_dir(spark, "display")
    landing, store = f"{work}/landing", TableStore(spark, f"{work}/tables")
    for name in REFRESH_DATASETS:
        land_history(raw[name], landing, name)
    refresh_from_landing(spark, landing, work)

    def versions(name):
        return {e.scope: e.version for e in store.published()[name]}

    games = store.read("agg_player_game").where("player_name IS NOT NULL")
    active = games.groupBy("player_id").agg(F.collect_set("season").alias("seasons")).orderBy(F.size("seasons")).first()
    before = {name: versions(name) for name in ("agg_player_game", "agg_player_season", "agg_team_game")}
    # Made up for the test: all teams change colour, and a player without plays joins.
    day = F.lit("2027-02-01").cast("date")
    players = raw["players"].withColumn("ingest_date", day)
    idle = players.where("gsis_id IS NOT NULL").limit(1).withColumn("gsis_id", F.lit("idle"))
    land_history(raw["teams"].withColumns({"team_color": F.lit("#123456"), "ingest_date": day}), landing, "teams")
    land_history(players.unionByName(idle), landing, "players")
    refresh_from_landing(spark, landing, work)
    assert store.read("dim_player").where("player_id = 'idle'").count() == 1
    assert versions("agg_player_game") == before["agg_player_game"]
    assert versions("agg_player_season") == before["agg_player_season"]
    assert not set(versions("agg_team_game").values()) & set(before["agg_team_game"].values())

    # A new name of a player with plays reaches the seasons of those plays, and no others.
    day = F.lit("2027-02-02").cast("date")
    name = F.when(F.col("gsis_id") == active.player_id, F.lit("New Name")).otherwise(F.col("display_name"))
    land_history(players.withColumns({"display_name": name, "ingest_date": day}), landing, "players")
    refresh_from_landing(spark, landing, work)
    for table in ("agg_player_game", "agg_player_season"):
        changed = {scope for scope, version in versions(table).items() if version != before[table][scope]}
        assert changed >= {str(season) for season in active.seasons} and changed < set(before[table])
        names = store.read(table).where(F.col("player_id") == active.player_id).select("player_name").distinct()
        assert [r.player_name for r in names.collect()] == ["New Name"]


def test_a_scope_without_rows_empties_it(spark):
    store = TableStore(spark, f"{run_dir(spark, 'scopes')}/tables")
    rows = spark.createDataFrame([(2024, "a"), (2025, "b"), (None, "c")], "season int, v string")
    store.publish(store.write_scopes("t", rows, "season", {"2024": "1", "2025": "1", "null": "1"}))
    assert sorted(r.v for r in store.read("t").collect()) == ["a", "b", "c"]
    store.publish(store.write_scopes("t", rows.limit(0), "season", {"2024": "2"}))
    assert store.read("t").columns == ["season", "v"]
    assert sorted(r.v for r in store.read("t").collect()) == ["b", "c"]
    store.publish(store.write_scopes("t", rows.limit(0), "season", {"2025": "2", "null": "2"}))
    assert store.read("t").count() == 0


def test_rows_that_lie_together_by_season_are_published_where_they_are(spark):
    store = TableStore(spark, f"{run_dir(spark, 'in_place')}/tables")
    rows = spark.range(0, 400, 1, 4).select("id", (2000 + F.floor(F.col("id") / 200)).cast("int").alias("season"))
    entries = store.write_scopes("plays", rows, "season", {"2000": "a", "2001": "b", "2002": "c"}, in_place=True)
    written = store.open(entries)
    # Each season keeps the two files of its two input partitions: no row was shuffled.
    assert len(written.inputFiles()) == 4
    assert {e[1]: e[5] for e in entries} == {"2000": 200, "2001": 200, "2002": 0}
    assert sorted(written.collect()) == sorted(rows.collect())
