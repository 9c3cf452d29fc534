-- Rows of each season's newest schedule snapshot rejected from the clean games, with their
-- copy rank and the first reason that applies: missing key, later copy, failed rule.
WITH newest AS (
    SELECT season, max(ingest_date) AS ingest_date FROM schedules GROUP BY season
), snapshot AS (
    SELECT s.* FROM schedules s
    JOIN newest n ON s.season IS NOT DISTINCT FROM n.season AND s.ingest_date = n.ingest_date
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY game_id) AS INTEGER) AS key_rank FROM snapshot
)
SELECT game_id, season, game_type, week, gameday, weekday, gametime, away_team, away_score,
       home_team, home_score, location, result, total, overtime, div_game, roof, surface, temp,
       wind, spread_line, total_line, stadium, home_coach, away_coach, home_qb_name,
       away_qb_name, referee, ingest_date, key_rank,
       CASE WHEN game_id IS NULL THEN 'missing_key'
            WHEN key_rank > 1 THEN 'duplicate_key'
            ELSE 'failed_rule' END AS quarantine_reason
FROM ranked
WHERE game_id IS NULL OR key_rank > 1
   OR NOT coalesce(season BETWEEN 1999 AND 2100, false)
   OR NOT coalesce(week BETWEEN 1 AND 23, false)
