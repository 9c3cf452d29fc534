-- Per warning rule, the clean games that violate it: a date that does not parse, or a
-- kickoff time present whose instant cannot be formed (two-digit hour and minute).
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
), parsed AS (
    SELECT gametime,
           CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(gameday, '%Y-%m-%d') END AS day,
           CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND regexp_full_match(gametime, '[0-9]{2}:[0-9]{2}')
                THEN try_strptime(gameday || ' ' || gametime, '%Y-%m-%d %H:%M') END AS kickoff
    FROM clean
)
SELECT 'gameday_parsed' AS rule, CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS violations FROM parsed
UNION ALL
SELECT 'kickoff_parsed', CAST(count(*) FILTER (WHERE gametime IS NOT NULL AND kickoff IS NULL) AS BIGINT) FROM parsed
