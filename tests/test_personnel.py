"""On-off, scheme and opponent-adjusted figures against brute-force versions on small made-up plays."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from downfield.plans import personnel

FACT = (
    "game_id string, play_id long, season int, season_type string, posteam_team_id string, "
    "defteam_team_id string, epa double, success int, is_scrimmage_play int"
)
CHARTED = (
    "game_id string, play_id long, offense_players string, defense_players string, offense_formation string, "
    "offense_personnel string, defense_personnel string, defenders_in_box double, number_of_pass_rushers double, "
    "defense_man_zone_type string, defense_coverage_type string, was_pressure boolean"
)


@pytest.fixture(scope="module")
def plays():
    draw = random.Random(5)
    fact, charted = [], []
    for i in range(400):
        game = draw.randrange(6)
        teams = [str(game % 3), str(3 + game % 2)]
        draw.shuffle(teams)
        offense = draw.choice([teams[0]] * 9 + [None])
        epa = draw.choice([None, draw.uniform(-3, 3), draw.uniform(-3, 3)])
        kind = draw.choice(["REG", "REG", None]) if game == 5 else "REG"
        fact.append((f"g{game}", i, 2024, kind, offense, teams[1], epa, draw.choice([0, 1, None]), int(i % 7 > 0)))
        if i % 11:
            ids = [draw.choice([" a", "b", "c ", "", "b"]) for _ in range(3)]
            listed = draw.choice([";".join(ids), None])
            box = draw.choice([None, 6.0, 7.0])
            charted.append((f"g{game}", i, listed, "x;y" if i % 2 else "y", "GUN", None, "4-3", box, 4.0, None, "C2", i % 3 == 0))
    return fact, charted


def _sides(plays):
    fact, charted = plays
    seen = {row[:2]: row for row in charted}
    for row in fact:
        if row[8] and row[:2] in seen:
            yield "offense", row[4], row, seen[row[:2]], seen[row[:2]][2]
            yield "defense", row[5], row, seen[row[:2]], seen[row[:2]][3]


def _total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_player_on_off(spark, plays):
    games, players = defaultdict(list), defaultdict(set)
    for side, team, row, _, listed in _sides(plays):
        ids = {i.strip() for i in (listed or "").split(";")} - {""}
        if team is not None and ids:
            games[(2024, row[3], side, team, row[0])].append((ids, row[6]))
            for player in ids:
                players[(2024, row[3], side, team, player)].add(row[0])
    expected = {}
    for (*team, player), where in players.items():
        shown = [p for g in where for p in games[(*team, g)]]
        on, off = [e for ids, e in shown if player in ids], [e for ids, e in shown if player not in ids]
        expected[(*team, player)] = (len(where), len(on), _total(on), len(off), _total(off))
    rows = personnel.player_on_off(spark.createDataFrame(plays[0], FACT), spark.createDataFrame(plays[1], CHARTED))
    got = {tuple(r)[:5]: tuple(r)[5:10] for r in rows.collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values), key


def test_scheme_shares_and_counts(spark, plays):
    expected = defaultdict(int)
    for side, team, row, chart, _ in _sides(plays):
        box = None if chart[7] is None else str(int(chart[7]))
        expected[(row[3], side, team, "defenders_in_box", box)] += 1
        expected[(row[3], side, team, "was_pressure", str(chart[11]).lower())] += 1
    rows = personnel.scheme_efficiency(
        spark.createDataFrame(plays[0], FACT), spark.createDataFrame(plays[1], CHARTED)
    ).collect()
    got = {(r.season_type, r.side, r.team_id, r.facet, r.value): r.plays for r in rows}
    assert {k: n for k, n in got.items() if k[3] in ("defenders_in_box", "was_pressure")} == expected
    shares = defaultdict(float)
    for r in rows:
        shares[(r.season_type, r.side, r.team_id, r.facet)] += r.play_share
    assert len(shares) % len(personnel.FACETS) == 0
    assert all(total == pytest.approx(1) for total in shares.values())


def test_adjusted_epa_is_the_least_squares_solution_over_plays(spark, plays):
    used = [r for r in plays[0] if r[8] and r[3] == "REG" and r[4] is not None and r[6] is not None]
    teams = sorted({t for r in used for t in r[4:6]})
    design = np.zeros((len(used), 2 * len(teams)))
    for i, r in enumerate(used):
        design[i, teams.index(r[4])] = design[i, len(teams) + teams.index(r[5])] = 1
    epa = np.array([r[6] for r in used])
    effects = np.linalg.pinv(design) @ (epa - epa.mean())
    rows = {r.team_id: r for r in personnel.adjusted_team_epa(spark.createDataFrame(plays[0], FACT)).collect()}
    assert sorted(rows) == teams
    for i, team in enumerate(teams):
        assert rows[team].adj_off_epa == pytest.approx(epa.mean() + effects[i], abs=1e-6)
        assert rows[team].adj_def_epa == pytest.approx(epa.mean() + effects[len(teams) + i], abs=1e-6)
        assert rows[team].off_plays == sum(r[4] == team for r in used)


def test_a_side_without_plays_is_null(spark):
    one = [("g", 1, 2024, "REG", "A", "B", 0.5, 1, 1)]
    rows = {r.team_id: r for r in personnel.adjusted_team_epa(spark.createDataFrame(one, FACT)).collect()}
    assert (rows["A"].def_plays, rows["A"].def_epa_per_play, rows["A"].adj_def_epa) == (0, None, None)
    assert rows["A"].adj_off_epa == pytest.approx(0.5)
