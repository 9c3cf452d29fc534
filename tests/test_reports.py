"""All nine reports and their audit against a plain Python version on made-up seasons."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from downfield.plans import reports

STEADY = ("Consistent, but inefficient", "Efficient and consistent",
          "Inefficient and inconsistent", "Efficient, but inconsistent")
ROLE = ("Efficient in a small role", "Big role, efficient", "Small role, inefficient", "Big role, inefficient")
# volume, cutoff per team game, x, y, position, labels from top left to bottom right
OF_PLAYERS = {
    "qb_epa_cpoe": ("pass_plays", 6, "cpoe", "passing_epa_per_play", None, (
        "Efficient, but inaccurate", "Efficient and accurate", "Inefficient and inaccurate", "Accurate, but inefficient")),
    "qb_air_vs_yac": ("pass_plays", 6, "air", "yac", None, (
        "Leans on yards after catch", "Strong throws and strong YAC", "Little from either", "Leans on the throw")),
    "rb_efficiency": ("carries", 8, "rushing_epa_per_carry", "rushing_success_rate", None, STEADY),
    "wr_role_efficiency": ("targets", 5, "target_share", "receiving_epa_per_target", "WR", ROLE),
    "te_role_efficiency": ("targets", 3, "target_share", "receiving_epa_per_target", "TE", ROLE),
}
# x, y, whether low x and low y are good, labels
OF_TEAMS = {
    "team_epa": ("off_epa_per_play", "def_epa_per_play", False, True, (
        "Efficient defense only", "Efficient on both sides", "Inefficient on both sides", "Efficient offense only")),
    "team_success_rate": ("off_success_rate", "def_success_rate", False, True, (
        "Consistent defense only", "Consistent on both sides", "Inconsistent on both sides", "Consistent offense only")),
    "offense_epa_vs_success": ("off_epa_per_play", "off_success_rate", False, False, STEADY),
    "defense_epa_vs_success": ("def_epa_per_play", "def_success_rate", True, True, STEADY),
}
RATES = ["cpoe", "passing_epa_per_play", "rushing_epa_per_carry", "rushing_success_rate", "target_share",
         "receiving_epa_per_target"]
TEAM_RATES = ["off_epa_per_play", "def_epa_per_play", "off_success_rate", "def_success_rate"]


def missing(value) -> bool:
    return value is None or value != value


@pytest.fixture(scope="module")
def season_rows():
    """Invented players, teams and passes with missing rates, teams and volumes."""
    draw = random.Random(8)

    def rate():
        return draw.choice([None, float("nan")]) if draw.random() < 0.15 else draw.uniform(-1, 1)

    teams = [
        {"season": s, "season_type": t, "team_id": i, "team_abbr": i, "team_logo_espn": f"{i}.png", "games": 2}
        | {name: rate() for name in TEAM_RATES}
        for s in (2025, 2026) for t in ("REG", "POST") for i in ("A", "B", "C", "D", None)
    ]
    players, plays = [], []
    for i in range(160):
        player = {
            "season": draw.choice([2025, 2026]), "season_type": draw.choice(["REG"] * 4 + ["POST"]),
            "team_id": draw.choice(["A", "B", "C", "D", "gone", None]), "player_id": f"p{i}",
            "player_name": draw.choice(["x", "y", None]), "position": draw.choice(["WR", "TE", None]),
            "team_abbr": "T",
        }
        player |= {name: draw.choice([None, 5, 6, 10, 12, 16, 30]) for name in ("pass_plays", "carries", "targets")}
        players.append(player | {name: rate() for name in RATES})
        for _ in range(draw.randint(0, 4)):
            plays.append({
                "season": player["season"], "season_type": draw.choice(["REG", "REG", "POST"]),
                "passer_player_id": f"p{i}", "play_type": "pass", "complete_pass": draw.choice([1, 1, 0]),
                "two_point_attempt": draw.choice([0, None, 1]), "comp_air_epa": draw.choice([None, 0.5, -0.25]),
                "comp_yac_epa": draw.choice([None, 1.0, 0.75]),
            })
    return players, teams, plays


@pytest.fixture(scope="module")
def tables(spark, season_rows):
    def frame(rows):
        kinds = {"season": "int", "games": "bigint", "pass_plays": "bigint", "carries": "bigint", "targets": "bigint",
                 "complete_pass": "int", "two_point_attempt": "int"}
        doubles = {*RATES, *TEAM_RATES, "comp_air_epa", "comp_yac_epa"}
        types = {name: kinds.get(name, "double" if name in doubles else "string") for name in rows[0]}
        return spark.createDataFrame(
            [tuple(r.values()) for r in rows], ", ".join(f"{name} {kind}" for name, kind in types.items())
        )

    players, teams, plays = map(frame, season_rows)
    views = dict.fromkeys(["agg_qb_season", "agg_rb_season", "agg_wr_te_season"], players)
    return views | {"agg_team_season": teams, "fact_play": plays}


def expected(season_rows):
    """Rows by report and season, and the fate of each candidate."""
    players, teams, plays = season_rows
    comps = defaultdict(list)
    for p in plays:
        if p["season_type"] == "REG" and p["complete_pass"] == 1 and p["two_point_attempt"] != 1:
            comps[p["passer_player_id"]].append(p)

    def per_completion(player_id, name):
        known = [p[name] for p in comps[player_id] if p[name] is not None]
        return sum(known) / len(comps[player_id]) if known else None

    games = {(t["season"], t["team_id"]): t["games"] for t in teams if t["season_type"] == "REG" and t["team_id"]}
    points, fates = defaultdict(list), Counter()
    for name, (volume, cutoff, x, y, position, _) in OF_PLAYERS.items():
        for p in players:
            if p["season_type"] != "REG" or position not in (None, p["position"]):
                continue
            if x == "air":
                if not comps[p["player_id"]]:
                    continue
                p = p | {a: per_completion(p["player_id"], f"comp_{a}_epa") for a in (x, y)}
            key = (name, p["season"])
            needed = cutoff * games.get((p["season"], p["team_id"]), float("inf"))
            if p[volume] is None or p[volume] < needed:
                fates[*key, "not_qualified"] += 1
            elif missing(p[x]) or missing(p[y]):
                fates[*key, "skipped"] += 1
            else:
                fates[*key, "plotted"] += 1
                points[key].append((p["player_id"], p[x], p[y], (p[volume], p["player_name"] or "~", p["player_id"])))
    for name, (x, y, *_) in OF_TEAMS.items():
        for t in teams:
            if t["season_type"] == "REG":
                skipped = missing(t[x]) or missing(t[y])
                fates[name, t["season"], "skipped" if skipped else "plotted"] += 1
                if not skipped:
                    points[name, t["season"]].append((t["team_id"], t[x], t[y], None))
    return points, fates


def test_reports(tables, season_rows):
    points, _ = expected(season_rows)
    found = defaultdict(dict)
    for r in reports.all_reports(tables, None).collect():
        found[r.report, r.season][r.label_id] = (r.x, r.y, r.quadrant, r.draw_order)
    assert {key: len(rows) for key, rows in found.items()} == {key: len(rows) for key, rows in points.items()}
    for (name, season), rows in points.items():
        low_x, low_y, labels = OF_TEAMS[name][2:] if name in OF_TEAMS else (False, False, OF_PLAYERS[name][5])
        mean_x, mean_y = (sum(row[i] for row in rows) / len(rows) for i in (1, 2))
        drawn = sorted(row[3] for row in rows) if name in OF_PLAYERS else None
        for label_id, x, y, order in rows:
            right, top = (x <= mean_x if low_x else x >= mean_x), (y <= mean_y if low_y else y >= mean_y)
            got = found[name, season][label_id]
            assert got[:2] == pytest.approx((x, y))
            assert got[2] == labels[right + 2 * (not top)], (name, label_id)
            assert got[3] == (drawn.index(order) + 1 if drawn else None)


def test_audit_accounts_for_every_candidate(tables, season_rows):
    _, fates = expected(season_rows)
    found = reports.report_audit(tables).collect()
    assert {(r.report, r.season) for r in found} == {(n, s) for n in (*OF_PLAYERS, *OF_TEAMS) for s in (2025, 2026)}
    for r in found:
        wanted = [fates[r.report, r.season, fate] for fate in ("not_qualified", "skipped", "plotted")]
        assert [r.not_qualified, r.skipped, r.plotted] == wanted
        assert r.candidates == sum(wanted)
    nobody = {name: df.limit(0) if name != "agg_team_season" else df for name, df in tables.items()}
    empty = reports.report_audit(nobody, [2026]).where("report LIKE '%b_e%'").collect()
    assert sorted(tuple(r) for r in empty) == [(2026, "qb_epa_cpoe", 0, 0, 0, 0), (2026, "rb_efficiency", 0, 0, 0, 0)]
