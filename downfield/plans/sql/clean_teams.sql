-- One row per team abbreviation of the newest whole-table teams snapshot.
WITH snapshot AS (
    SELECT * FROM teams WHERE ingest_date = (SELECT max(ingest_date) FROM teams)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY team_abbr ORDER BY team_id, team_name) AS key_rank
    FROM snapshot
)
SELECT team_abbr, team_id, team_name, team_nick, team_conf, team_division, team_color,
       team_color2, team_logo_espn, team_logo_squared, team_wordmark, ingest_date
FROM ranked
WHERE team_abbr IS NOT NULL AND key_rank = 1
