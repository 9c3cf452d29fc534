-- Rows of the newest teams snapshot that lack an abbreviation or lose to another copy of it.
WITH snapshot AS (
    SELECT * FROM teams WHERE ingest_date = (SELECT max(ingest_date) FROM teams)
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY team_abbr ORDER BY team_id, team_name) AS INTEGER) AS key_rank
    FROM snapshot
)
SELECT team_abbr, team_id, team_name, team_nick, team_conf, team_division, team_color,
       team_color2, team_logo_espn, team_logo_squared, team_wordmark, ingest_date, key_rank,
       CASE WHEN team_abbr IS NULL THEN 'missing_key' ELSE 'duplicate_key' END AS quarantine_reason
FROM ranked
WHERE team_abbr IS NULL OR key_rank > 1
