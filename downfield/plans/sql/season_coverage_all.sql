-- Seasons each seasonal dataset pulls for the request 'all' with current season 2026:
-- first season through 2026 minus the dataset's lag, and whether its table holds that season.
WITH spec(dataset, first_season, lag) AS (
    VALUES ('pbp', 1999, 0), ('schedules', 1999, 0), ('participation', 2016, 1),
           ('nextgen_stats', 2016, 0), ('pfr_advstats', 2018, 0)
), wanted AS (
    SELECT dataset, CAST(s.range AS INTEGER) AS season
    FROM spec, range(first_season, 2026 - lag + 1) AS s
), held AS (
    SELECT DISTINCT 'pbp' AS dataset, season FROM pbp
    UNION ALL SELECT DISTINCT 'schedules', season FROM schedules
    UNION ALL SELECT DISTINCT 'participation', season FROM participation
    UNION ALL SELECT DISTINCT 'nextgen_stats', season FROM nextgen_stats
    UNION ALL SELECT DISTINCT 'pfr_advstats', season FROM pfr_advstats
)
SELECT w.dataset, w.season, (h.season IS NOT NULL) AS landed
FROM wanted w LEFT JOIN held h ON h.dataset = w.dataset AND h.season = w.season
