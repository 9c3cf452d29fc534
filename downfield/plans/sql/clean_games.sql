-- One row per clean game of each season's newest schedule snapshot: parsed date,
-- kickoff instant (US Eastern wall clock to UTC) and franchise ids; other columns as given.
WITH newest AS (
    SELECT season, max(ingest_date) AS ingest_date FROM schedules GROUP BY season
), snapshot AS (
    SELECT s.* FROM schedules s
    JOIN newest n ON s.season IS NOT DISTINCT FROM n.season AND s.ingest_date = n.ingest_date
), clean AS (
    SELECT DISTINCT * FROM snapshot
    WHERE game_id IS NOT NULL
      AND coalesce(season BETWEEN 1999 AND 2100, false)
      AND coalesce(week BETWEEN 1 AND 23, false)
), team_snapshot AS (
    SELECT DISTINCT team_abbr, team_id FROM teams
    WHERE ingest_date = (SELECT max(ingest_date) FROM teams)
)
SELECT g.game_id, g.season, g.game_type, g.week,
       CASE WHEN regexp_full_match(g.gameday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(g.gameday, '%Y-%m-%d')::DATE END AS gameday,
       g.weekday, g.gametime, g.away_team, g.away_score, g.home_team, g.home_score, g.location,
       g.result, g.total, g.overtime, g.div_game, g.roof, g.surface, g.temp, g.wind,
       g.spread_line, g.total_line, g.stadium, g.home_coach, g.away_coach, g.home_qb_name,
       g.away_qb_name, g.referee, g.ingest_date,
       CASE WHEN regexp_full_match(g.gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(g.gametime, '[0-9]{2}:[0-9]{2}')
            THEN timezone('UTC', timezone('America/New_York',
                     try_strptime(g.gameday || ' ' || g.gametime, '%Y-%m-%d %H:%M'))) END AS kickoff_ts,
       h.team_id AS home_team_id, a.team_id AS away_team_id
FROM clean g
LEFT JOIN team_snapshot h ON h.team_abbr = g.home_team
LEFT JOIN team_snapshot a ON a.team_abbr = g.away_team
