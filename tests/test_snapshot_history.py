"""Tables that look at every snapshot landed: rejected shares and figures as they once stood."""

from __future__ import annotations

from pyspark.sql import functions as F

from downfield.plans import checks, jobs
from downfield.plans.catalog import FootballTables


def test_newest_snapshots_agree_with_the_row_accounting(spark, small):
    alerts = jobs.quarantine_alerts(spark, small).toPandas()
    newest = alerts.sort_values("ingest_date").groupby(["table_name", "season"], dropna=False).tail(1)
    sums = newest.groupby("table_name")[["snapshot_rows", "missing_key", "duplicate_key", "failed_rule"]].sum()
    for row in jobs.row_accounting(spark, small).collect():
        assert sums.loc[row.table_name].tolist() == [row.snapshot_rows, row.missing_key, row.duplicate_key, row.failed_rule]
    jump = alerts.rejected_share - alerts.previous_share > 0.01
    assert (alerts.alert == jump).all()


def test_a_jump_in_rejected_rows_raises_an_alert(spark):
    rows = [("a", "2026-09-01")] * 1 + [("b", "2026-09-01")] + [(None, "2026-10-01"), ("a", "2026-10-01")] + [("a", "2026-11-01")] * 2
    players = spark.createDataFrame(rows, "gsis_id string, ingest_date string")
    games = "game_id string, season int, week int, home_team string, away_team string, ingest_date string"
    empty = {
        "players": players,
        "teams": spark.createDataFrame([("KC", "1", "2026-09-01")], "team_abbr string, team_id string, ingest_date string"),
        "schedules": spark.createDataFrame([], games),
        "pbp": spark.createDataFrame([], f"{games}, play_id double, posteam string, defteam string"),
    }
    found = checks.quarantine_alerts(FootballTables(empty.__getitem__)).where("table_name = 'players'")
    got = [(r.missing_key, r.duplicate_key, r.previous_share, r.alert) for r in found.orderBy("ingest_date").collect()]
    assert got == [(0, 0, 0.0, False), (1, 0, 0.0, True), (0, 1, 0.5, False)]


def test_later_pulls_never_change_earlier_figures(spark, small, tmp_path):
    keys = ["season", "as_of", "season_type", "team_id", "games", "off_plays", "def_plays", "points_for", "wins"]
    found = jobs.team_season_history(spark, small).select(keys).cache()
    day = found.agg(F.max("as_of")).first()[0]
    for name in ("pbp", "schedules", "teams"):
        rows = spark.read.parquet(f"{small}/{name}.parquet").where(F.col("ingest_date") < F.lit(day))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    earlier = jobs.team_season_history(spark, str(tmp_path)).select(keys)
    expected = found.where(F.col("as_of") < F.lit(day))
    assert earlier.exceptAll(expected).isEmpty() and earlier.count() == expected.count()

    newest = found.where(F.col("as_of") == F.lit(day)).drop("as_of")
    seasons = [r.season for r in newest.select("season").distinct().collect()]
    current = jobs.agg_team_season(spark, small).where(F.col("season").isin(seasons)).select(newest.columns)
    assert newest.exceptAll(current).isEmpty() and newest.count() == current.count()
