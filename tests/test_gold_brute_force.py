"""Gold aggregates against a brute-force DuckDB build over the same clean tables.

Which copy of a repeated play wins is open, so the clean tables are taken
from Spark and written out; DuckDB then recomputes the fact flags, team and
player aggregates from them with plain SQL, and the Spark results must match.
"""

from __future__ import annotations

import tempfile

import duckdb
import pytest

from downfield.plans import jobs
from frames import assert_same_rows

SCRIMMAGE = "(play_type IN ('pass', 'run') AND coalesce(two_point_attempt, 0) = 0)"

FACT_FLAGS = f"""
SELECT game_id, play_id,
       CAST(CASE WHEN {SCRIMMAGE} THEN 1 ELSE 0 END AS TINYINT) AS is_scrimmage_play,
       CAST(CASE WHEN ({SCRIMMAGE} OR (play_type IS NULL AND coalesce(two_point_attempt, 0) = 0))
                  AND ((pass = 1 AND yards_gained >= 20) OR (rush = 1 AND yards_gained >= 10))
                 THEN 1 ELSE 0 END AS TINYINT) AS is_explosive
FROM plays
"""

SIDE = """
SELECT season, season_type, week, game_id, {team} AS team_id,
       count(*) AS {p}_plays, sum(epa) AS {p}_epa, sum(success) AS {p}_successes,
       sum(yards_gained) AS {p}_yards,
       sum(coalesce(interception, 0) + coalesce(fumble_lost, 0)) AS {p}_{turn}
FROM plays WHERE {scrimmage}
GROUP BY ALL
"""

TEAM_GAME = f"""
WITH o AS ({SIDE.format(team="posteam_team_id", p="off", turn="turnovers", scrimmage=SCRIMMAGE)}),
d AS ({SIDE.format(team="defteam_team_id", p="def", turn="takeaways", scrimmage=SCRIMMAGE)}),
j AS (
    SELECT coalesce(o.season, d.season) AS season, coalesce(o.season_type, d.season_type) AS season_type,
           coalesce(o.week, d.week) AS week, coalesce(o.game_id, d.game_id) AS game_id,
           coalesce(o.team_id, d.team_id) AS team_id,
           off_plays, off_epa, off_successes, off_yards, off_turnovers,
           def_plays, def_epa, def_successes, def_yards, def_takeaways
    FROM o FULL JOIN d ON o.season = d.season AND o.season_type = d.season_type AND o.week = d.week
     AND o.game_id = d.game_id AND o.team_id = d.team_id
), c AS (
    SELECT j.*, g.gameday, g.is_completed, (j.team_id = g.home_team_id) AS is_home,
           g.home_team_id, g.away_team_id, g.home_score, g.away_score
    FROM j LEFT JOIN games g ON g.game_id = j.game_id
), p AS (
    SELECT *,
           CASE WHEN is_home THEN away_team_id ELSE home_team_id END AS opponent_team_id,
           CASE WHEN is_home THEN home_score ELSE away_score END AS points_for,
           CASE WHEN is_home THEN away_score ELSE home_score END AS points_against
    FROM c
)
SELECT season, season_type, week, game_id, team_id,
       off_plays, off_epa, off_successes, off_yards, off_turnovers,
       def_plays, def_epa, def_successes, def_yards, def_takeaways,
       gameday, is_completed, is_home, opponent_team_id, points_for, points_against,
       CASE WHEN is_completed THEN CAST(points_for > points_against AS INTEGER) END AS wins,
       CASE WHEN is_completed THEN CAST(points_for < points_against AS INTEGER) END AS losses,
       CASE WHEN is_completed THEN CAST(points_for = points_against AS INTEGER) END AS ties,
       off_epa / nullif(off_plays, 0) AS off_epa_per_play,
       off_successes / nullif(off_plays, 0) AS off_success_rate,
       def_epa / nullif(def_plays, 0) AS def_epa_per_play,
       def_successes / nullif(def_plays, 0) AS def_success_rate,
       points_for - points_against AS point_differential,
       def_takeaways - off_turnovers AS turnover_margin
FROM p
"""

TEAM_SEASON = f"""
WITH g AS ({TEAM_GAME}), s AS (
    SELECT season, season_type, team_id, count(DISTINCT game_id) AS games,
           sum(off_plays) AS off_plays, sum(off_epa) AS off_epa, sum(off_successes) AS off_successes,
           sum(off_yards) AS off_yards, sum(off_turnovers) AS off_turnovers,
           sum(def_plays) AS def_plays, sum(def_epa) AS def_epa, sum(def_successes) AS def_successes,
           sum(def_yards) AS def_yards, sum(def_takeaways) AS def_takeaways,
           sum(points_for) AS points_for, sum(points_against) AS points_against,
           sum(wins) AS wins, sum(losses) AS losses, sum(ties) AS ties
    FROM g GROUP BY ALL
)
SELECT *, off_epa / nullif(off_plays, 0) AS off_epa_per_play,
       off_successes / nullif(off_plays, 0) AS off_success_rate,
       def_epa / nullif(def_plays, 0) AS def_epa_per_play,
       def_successes / nullif(def_plays, 0) AS def_success_rate,
       points_for - points_against AS point_differential,
       def_takeaways - off_turnovers AS turnover_margin,
       off_yards / nullif(games, 0) AS off_yards_per_game,
       points_for / nullif(games, 0) AS points_for_per_game,
       def_yards / nullif(games, 0) AS def_yards_per_game,
       points_against / nullif(games, 0) AS points_against_per_game
FROM s
"""

NOT_TWO_POINT = "coalesce(two_point_attempt, 0) = 0"

PLAYER_GAME = f"""
WITH keys AS (
    SELECT season, season_type, week, game_id, posteam_team_id AS team_id,
           defteam_team_id AS opponent_team_id, * FROM plays
), passing AS (
    SELECT season, season_type, week, game_id, passer_player_id AS player_id, team_id, opponent_team_id,
           count(*) AS pass_plays, sum(complete_pass + incomplete_pass + interception) AS attempts,
           sum(complete_pass) AS completions, sum(passing_yards) AS passing_yards,
           sum(pass_touchdown) AS passing_tds, sum(interception) AS interceptions, sum(sack) AS sacks,
           sum(qb_epa) AS passing_epa
    FROM keys WHERE play_type IN ('pass', 'qb_spike') AND {NOT_TWO_POINT} AND passer_player_id IS NOT NULL
    GROUP BY ALL
), rushing AS (
    SELECT season, season_type, week, game_id, rusher_player_id AS player_id, team_id, opponent_team_id,
           count(*) AS carries, sum(rushing_yards) AS rushing_yards, sum(rush_touchdown) AS rushing_tds,
           sum(epa) AS rushing_epa
    FROM keys WHERE play_type IN ('run', 'qb_kneel') AND {NOT_TWO_POINT} AND rusher_player_id IS NOT NULL
    GROUP BY ALL
), receiving AS (
    SELECT season, season_type, week, game_id, receiver_player_id AS player_id, team_id, opponent_team_id,
           count(*) AS targets, sum(complete_pass) AS receptions, sum(receiving_yards) AS receiving_yards,
           sum(pass_touchdown) AS receiving_tds, sum(air_yards) AS receiving_air_yards,
           sum(epa) AS receiving_epa
    FROM keys WHERE play_type = 'pass' AND sack = 0 AND {NOT_TWO_POINT} AND receiver_player_id IS NOT NULL
    GROUP BY ALL
), team_targets AS (
    SELECT game_id, team_id, count(*) AS team_targets, sum(air_yards) AS team_air_yards
    FROM keys WHERE play_type = 'pass' AND sack = 0 AND {NOT_TWO_POINT} AND receiver_player_id IS NOT NULL
      AND team_id IS NOT NULL
    GROUP BY ALL
), stacked AS (
    SELECT * FROM passing UNION ALL BY NAME SELECT * FROM rushing UNION ALL BY NAME SELECT * FROM receiving
), summed AS (
    SELECT season, season_type, week, game_id, player_id, team_id, opponent_team_id,
           coalesce(sum(attempts), 0) AS attempts, coalesce(sum(completions), 0) AS completions,
           coalesce(sum(passing_yards), 0) AS passing_yards, coalesce(sum(passing_tds), 0) AS passing_tds,
           coalesce(sum(interceptions), 0) AS interceptions, coalesce(sum(sacks), 0) AS sacks,
           coalesce(sum(passing_epa), 0) AS passing_epa, coalesce(sum(carries), 0) AS carries,
           coalesce(sum(rushing_yards), 0) AS rushing_yards, coalesce(sum(rushing_tds), 0) AS rushing_tds,
           coalesce(sum(rushing_epa), 0) AS rushing_epa, coalesce(sum(targets), 0) AS targets,
           coalesce(sum(receptions), 0) AS receptions, coalesce(sum(receiving_yards), 0) AS receiving_yards,
           coalesce(sum(receiving_tds), 0) AS receiving_tds,
           coalesce(sum(receiving_air_yards), 0) AS receiving_air_yards,
           coalesce(sum(receiving_epa), 0) AS receiving_epa
    FROM stacked GROUP BY ALL
)
SELECT s.*, t.team_targets, t.team_air_yards,
       completions / nullif(attempts, 0) AS completion_pct,
       rushing_yards / nullif(carries, 0) AS yards_per_carry,
       targets / nullif(t.team_targets, 0) AS target_share,
       receiving_air_yards / nullif(t.team_air_yards, 0) AS air_yards_share
FROM summed s LEFT JOIN team_targets t ON t.game_id = s.game_id AND t.team_id = s.team_id
"""


PLAYER_SEASON = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY season, season_type, player_id
        ORDER BY week DESC NULLS LAST, game_id DESC NULLS LAST, team_id DESC NULLS LAST) AS n
    FROM player_game
), last_team AS (SELECT season, season_type, player_id, team_id FROM ranked WHERE n = 1),
totals AS (
    SELECT season, season_type, player_id, count(DISTINCT game_id) AS games,
           sum(attempts) AS attempts, sum(completions) AS completions,
           sum(rushing_yards) AS rushing_yards, sum(carries) AS carries, sum(targets) AS targets,
           sum(team_targets) AS team_targets, sum(receiving_yards) AS receiving_yards
    FROM player_game GROUP BY ALL
)
SELECT t.season, t.season_type, t.player_id, t.games, l.team_id, t.attempts, t.completions,
       t.carries, t.targets, t.team_targets,
       t.completions / nullif(t.attempts, 0) AS completion_pct,
       t.rushing_yards / nullif(t.carries, 0) AS yards_per_carry,
       t.targets / nullif(t.team_targets, 0) AS target_share,
       t.rushing_yards + t.receiving_yards AS scrimmage_yards
FROM totals t JOIN last_team l
  ON t.season = l.season AND t.season_type = l.season_type AND t.player_id IS NOT DISTINCT FROM l.player_id
"""

TEAM_EPA = """
WITH kept AS (
    SELECT s.team_id, d.team_abbr, d.team_logo_espn AS logo, s.games, s.off_epa_per_play, s.def_epa_per_play
    FROM team_season s LEFT JOIN teams d ON d.team_id = s.team_id
    WHERE s.season = 2026 AND s.season_type = 'REG'
      AND s.off_epa_per_play IS NOT NULL AND NOT isnan(s.off_epa_per_play)
      AND s.def_epa_per_play IS NOT NULL AND NOT isnan(s.def_epa_per_play)
), means AS (SELECT avg(off_epa_per_play) AS mx, avg(def_epa_per_play) AS my FROM kept)
SELECT team_id, team_abbr, logo, games, off_epa_per_play, def_epa_per_play,
       CASE WHEN def_epa_per_play <= my AND off_epa_per_play >= mx THEN 'Efficient on both sides'
            WHEN def_epa_per_play <= my THEN 'Efficient defense only'
            WHEN off_epa_per_play >= mx THEN 'Efficient offense only'
            ELSE 'Inefficient on both sides' END AS quadrant
FROM kept, means
"""


@pytest.fixture(scope="module")
def built(spark, medium):
    tables = jobs.tables(spark, medium)
    folder = tempfile.mkdtemp(prefix="gold-brute-")
    tables["silver_plays"].write.parquet(f"{folder}/plays")
    tables["dim_game"].write.parquet(f"{folder}/games")
    tables["agg_player_game"].write.parquet(f"{folder}/player_game")
    tables["agg_team_season"].write.parquet(f"{folder}/team_season")
    tables["dim_team"].write.parquet(f"{folder}/teams")
    con = duckdb.connect()
    for name in ["player_game", "team_season", "teams"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    con.execute(f"CREATE VIEW plays AS SELECT * FROM read_parquet('{folder}/plays/*.parquet')")
    con.execute(f"CREATE VIEW games AS SELECT * FROM read_parquet('{folder}/games/*.parquet')")
    return tables, con


def test_fact_flags(built):
    tables, con = built
    got = tables["fact_play"].select("game_id", "play_id", "is_scrimmage_play", "is_explosive")
    assert_same_rows(got, con.execute(FACT_FLAGS).df())


def test_agg_team_game(built):
    tables, con = built
    expected = con.execute(TEAM_GAME).df()
    assert_same_rows(tables["agg_team_game"].select(*expected.columns), expected)


def test_agg_team_season(built):
    tables, con = built
    expected = con.execute(TEAM_SEASON).df()
    assert_same_rows(tables["agg_team_season"].select(*expected.columns), expected)


def test_agg_player_game(built):
    tables, con = built
    expected = con.execute(PLAYER_GAME).df()
    assert_same_rows(tables["agg_player_game"].select(*expected.columns), expected)


def test_agg_player_season(built):
    tables, con = built
    expected = con.execute(PLAYER_SEASON).df()
    assert_same_rows(tables["agg_player_season"].select(*expected.columns), expected)


def test_team_epa_report(built, spark, medium):
    _, con = built
    expected = con.execute(TEAM_EPA).df()
    assert_same_rows(jobs.team_epa(spark, medium), expected)
