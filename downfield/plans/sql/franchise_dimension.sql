-- One row per franchise of the newest teams snapshot, with one current abbreviation:
-- the first (code-point order) of its abbreviations used as posteam by a clean play,
-- else the first of all its abbreviations.
WITH team_snapshot AS (
    SELECT DISTINCT * FROM teams WHERE ingest_date = (SELECT max(ingest_date) FROM teams)
), newest AS (
    SELECT season, max(ingest_date) AS ingest_date FROM pbp GROUP BY season
), snapshot AS (
    SELECT p.* FROM pbp p
    JOIN newest n ON p.season IS NOT DISTINCT FROM n.season AND p.ingest_date = n.ingest_date
), keyed AS (
    SELECT *, count(*) OVER (PARTITION BY game_id, play_id) AS copies FROM snapshot
), used AS (
    SELECT DISTINCT nullif(posteam, '') AS team_abbr FROM keyed
    WHERE game_id IS NOT NULL AND play_id IS NOT NULL
      AND coalesce(trunc(week) BETWEEN 1 AND 23, false)
      AND coalesce(season BETWEEN 1999 AND 2100, false)
      AND (rush IS NULL OR trunc(rush) BETWEEN -128 AND 127)
      AND (pass IS NULL OR trunc(pass) BETWEEN -128 AND 127)
      AND nullif(posteam, '') IS NOT NULL
), chosen AS (
    SELECT t.team_id,
           coalesce(min(CASE WHEN u.team_abbr IS NOT NULL THEN t.team_abbr END COLLATE "C"),
                    min(t.team_abbr COLLATE "C")) AS team_abbr
    FROM team_snapshot t LEFT JOIN used u ON u.team_abbr = t.team_abbr
    GROUP BY t.team_id
)
SELECT t.team_id, t.team_abbr, t.team_name, t.team_nick, t.team_conf, t.team_division,
       t.team_color, t.team_color2, t.team_logo_espn, t.team_logo_squared, t.team_wordmark
FROM team_snapshot t JOIN chosen c ON c.team_id = t.team_id AND c.team_abbr = t.team_abbr
