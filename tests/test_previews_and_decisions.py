"""Pregame form and fourth-down values on small made-up games and plays."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from downfield.plans.decisions import fourth_down_decisions
from downfield.plans.previews import pregame_form

GAMES = (
    "game_id string, season int, gameday date, home_team_id string, away_team_id string, "
    "home_score int, away_score int, is_completed boolean"
)
PLAYS = "game_id string, posteam_team_id string, defteam_team_id string, epa double, is_scrimmage_play int"
DOWNS = (
    "game_id string, play_id long, season int, posteam_team_id string, down int, play_type string, "
    "ydstogo int, yardline_100 int, epa double"
)


def _ratio(plays, column, team):
    mine = [p[3] for p in plays if p[column] == team]
    known = [e for e in mine if e is not None]
    return sum(known) / len(mine) if known else None


def test_form_counts_only_earlier_days(spark):
    draw = random.Random(8)
    games, plays = [], []
    for i in range(90):
        day = draw.choice([None, *[date(2024, 9, 1) + timedelta(days=d) for d in range(12)]])
        home, away = draw.choice("ABC"), draw.choice(["A", "B", "D", None])
        scores = draw.choice([(None, None), (7, 3), (3, 7), (3, 3)])
        games.append((f"g{i:02}", 2024 + i % 2, day, home, away, *scores, scores[0] is not None))
        for _ in range(draw.randrange(4)):
            sides = [home, away] if draw.random() < 0.5 else [away, home]
            plays.append((f"g{i:02}", *sides, draw.choice([None, 0.5, -1.25, 2.0]), draw.choice([0, 1, 1])))
    expected = {}
    for game, season, day, home, away, *_ in games:
        for is_home, team in ((True, home), (False, away)):
            if day is None or team is None:
                continue
            past = [g for g in games if g[1] == season and g[2] and g[2] < day and g[7] and team in g[3:5]]
            past.sort(key=lambda g: (g[2], g[0]))
            margins = [(g[5] - g[6]) * (1 if g[3] == team else -1) for g in past]
            figures = []
            for chosen in (past, past[-3:]):
                ids = {g[0] for g in chosen}
                shown = [p for p in plays if p[0] in ids and p[4] == 1]
                figures += [_ratio(shown, 1, team), _ratio(shown, 2, team)]
            expected[game, is_home] = (
                len(past), sum(m > 0 for m in margins), sum(m < 0 for m in margins), sum(m == 0 for m in margins),
                (day - past[-1][2]).days if past else None, *figures,
            )
    rows = pregame_form(spark.createDataFrame(games, GAMES), spark.createDataFrame(plays, PLAYS), recent=3).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert tuple(row)[6:] == pytest.approx(expected[row.game_id, row.is_home]), row


def _downs(epa_of, seasons=(2022, 2023, 2024), count=3000):
    draw = random.Random(4)
    rows = []
    for i in range(count):
        kind = draw.choice(["run", "pass", "punt", "field_goal"])
        togo, yards = draw.randint(1, 20), draw.randint(1, 99)
        rows.append((f"g{i}", i, seasons[i % len(seasons)], "A", 4, kind, togo, yards, epa_of(draw, kind, togo, yards)))
    return rows


def test_values_follow_the_distances(spark):
    def exact(_, kind, togo, yards):
        return yards / 50 - (0 if kind == "field_goal" else togo / 10)

    found = fourth_down_decisions(spark.createDataFrame(_downs(exact), DOWNS), 2024).collect()
    assert len(found) == 1000
    for name, kind in (("epa_go", "run"), ("epa_punt", "punt"), ("epa_field_goal", "field_goal")):
        errors = [abs(r[name] - exact(None, kind, r.ydstogo, r.yardline_100)) for r in found]
        assert sum(errors) / len(errors) < 0.05
    for r in found:
        values = {"go": r.epa_go, "punt": r.epa_punt, "field_goal": r.epa_field_goal}
        assert values[r.best_choice] == max(values.values())
        assert r.epa_lost == pytest.approx(max(values.values()) - values[r.choice])


def test_noise_is_not_mistaken_for_skill(spark):
    """Where distance doesn't matter, the values predict about as well as the mean does."""
    rows = _downs(lambda draw, *_: draw.gauss(0.2, 1.5), count=9000)
    actual = {r[1]: r[8] for r in rows}
    for name, kinds in (("go", ("run", "pass")), ("punt", ("punt",)), ("field_goal", ("field_goal",))):
        past = [r[8] for r in rows if r[2] < 2024 and r[5] in kinds]
        mean = sum(past) / len(past)
        found = fourth_down_decisions(spark.createDataFrame(rows, DOWNS), 2024).where(f"choice = '{name}'").collect()
        errors = sum((r[f"epa_{name}"] - actual[r.play_id]) ** 2 for r in found)
        assert errors <= 1.05 * sum((actual[r.play_id] - mean) ** 2 for r in found)


def test_unseen_choices_and_unknown_distances(spark):
    rows = [
        ("a", 1, 2023, "A", 4, "run", 1, 5, 1.0), ("a", 2, 2023, "A", 4, "punt", 9, None, 1.0),
        ("a", 3, 2023, "A", 4, "run", 1, 5, float("nan")), ("a", 4, 2023, "A", 2, "field_goal", None, 30, 0.5),
        ("b", 1, 2024, "A", 4, "punt", 3, 40, -9.0), ("b", 2, 2024, "A", 4, "run", None, 40, 0.0),
        ("b", 3, 2024, None, 4, "pass", 2, 30, None), ("b", 4, 2024, "A", 3, "run", 2, 30, 0.0),
    ]
    found = {r.play_id: r for r in fourth_down_decisions(spark.createDataFrame(rows, DOWNS), 2024).collect()}
    assert found.keys() == {1, 3}
    assert (found[1].epa_punt, found[1].epa_lost, found[1].best_choice) == (None, None, "go")
    assert found[3].epa_go == pytest.approx(1.0) and found[3].epa_field_goal == pytest.approx(0.5)
    assert fourth_down_decisions(spark.createDataFrame([], DOWNS), 2024).isEmpty()
