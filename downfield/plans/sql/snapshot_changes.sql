-- Per season with two or more pbp snapshots: play keys added, deleted or revised by the
-- newest snapshot against the one before it.
WITH versions AS (
    SELECT season, ingest_date,
           row_number() OVER (PARTITION BY season ORDER BY ingest_date DESC) AS n
    FROM (SELECT DISTINCT season, ingest_date FROM pbp)
), pair AS (
    SELECT season,
           max(CASE WHEN n = 1 THEN ingest_date END) AS new_ingest_date,
           max(CASE WHEN n = 2 THEN ingest_date END) AS old_ingest_date
    FROM versions GROUP BY season HAVING count(*) >= 2
), sides AS (
    SELECT p.*, CASE WHEN p.ingest_date = pair.new_ingest_date THEN 'new' ELSE 'old' END AS side,
           pair.new_ingest_date, pair.old_ingest_date
    FROM pbp p JOIN pair ON p.season = pair.season
     AND p.ingest_date IN (pair.new_ingest_date, pair.old_ingest_date)
    WHERE p.game_id IS NOT NULL AND p.play_id IS NOT NULL
), content_counts AS (
    SELECT * EXCLUDE (side),
           count(*) FILTER (WHERE side = 'old') AS o, count(*) FILTER (WHERE side = 'new') AS nn
    FROM (SELECT * EXCLUDE (ingest_date) FROM sides)
    GROUP BY ALL
), per_key AS (
    SELECT season, game_id, play_id, new_ingest_date, old_ingest_date,
           sum(o) AS old_rows, sum(nn) AS new_rows, bool_or(o <> nn) AS differs
    FROM content_counts GROUP BY ALL
)
SELECT season, game_id, play_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'deleted' ELSE 'revised' END AS change,
       CAST(old_rows AS BIGINT) AS old_rows, CAST(new_rows AS BIGINT) AS new_rows,
       old_ingest_date, new_ingest_date
FROM per_key
WHERE differs
