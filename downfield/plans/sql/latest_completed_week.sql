-- The greatest regular-season week of season 2026 whose game, in the newest schedule
-- snapshot, has both scores; NULL when there is none.
WITH newest AS (
    SELECT season, max(ingest_date) AS ingest_date FROM schedules GROUP BY season
), snapshot AS (
    SELECT s.* FROM schedules s
    JOIN newest n ON s.season IS NOT DISTINCT FROM n.season AND s.ingest_date = n.ingest_date
), clean AS (
    SELECT * FROM snapshot
    WHERE game_id IS NOT NULL
      AND coalesce(season BETWEEN 1999 AND 2100, false)
      AND coalesce(week BETWEEN 1 AND 23, false)
)
SELECT CAST(max(week) AS INTEGER) AS week
FROM clean
WHERE season = 2026 AND game_type = 'REG' AND home_score IS NOT NULL AND away_score IS NOT NULL
