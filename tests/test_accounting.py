"""Row accounting: the parts that do not depend on which differing copy wins
match plain SQL, and clean plus quarantined rows always equal the snapshot."""

from __future__ import annotations

import pytest

from downfield.plans import jobs
from frames import duckdb_views

SNAPSHOT_COUNTS = """
WITH pn AS (SELECT season, max(ingest_date) d FROM pbp GROUP BY season),
plays AS (SELECT p.* FROM pbp p JOIN pn ON p.season IS NOT DISTINCT FROM pn.season AND p.ingest_date = pn.d),
sn AS (SELECT season, max(ingest_date) d FROM schedules GROUP BY season),
games AS (SELECT s.* FROM schedules s JOIN sn ON s.season IS NOT DISTINCT FROM sn.season AND s.ingest_date = sn.d),
pl AS (SELECT * FROM players WHERE ingest_date = (SELECT max(ingest_date) FROM players)),
tm AS (SELECT * FROM teams WHERE ingest_date = (SELECT max(ingest_date) FROM teams))
SELECT 'plays' AS t, count(*) AS n,
       count(*) FILTER (WHERE game_id IS NULL OR play_id IS NULL) AS missing,
       count(*) FILTER (WHERE game_id IS NOT NULL AND play_id IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT game_id, play_id FROM plays
                                  WHERE game_id IS NOT NULL AND play_id IS NOT NULL)) AS dup
FROM plays
UNION ALL
SELECT 'games', count(*), count(*) FILTER (WHERE game_id IS NULL),
       count(game_id) - count(DISTINCT game_id) FROM games
UNION ALL
SELECT 'players', count(*), count(*) FILTER (WHERE gsis_id IS NULL),
       count(gsis_id) - count(DISTINCT gsis_id) FROM pl
UNION ALL
SELECT 'teams', count(*), count(*) FILTER (WHERE team_abbr IS NULL),
       count(team_abbr) - count(DISTINCT team_abbr) FROM tm
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_row_accounting(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb_views(folder, ["pbp", "schedules", "players", "teams"])
    expected = {r[0]: tuple(int(v) for v in r[1:]) for r in con.execute(SNAPSHOT_COUNTS).fetchall()}
    got = {r.table_name: r for r in jobs.row_accounting(spark, folder).collect()}
    assert set(got) == set(expected)
    for name, row in got.items():
        assert row.balanced, name
        assert (row.snapshot_rows, row.missing_key, row.duplicate_key) == expected[name], name
