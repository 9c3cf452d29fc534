"""Linking player ids by name and shared games, on small made-up tables."""

from __future__ import annotations

from downfield.plans import identity, jobs
from frames import most_joined_rows


def tables(spark):
    advanced = spark.createDataFrame(
        [
            ("A", "Jo  Smith Jr.", "g1"), ("A", "Jo Smith", "g2"), ("A", "Jo Smith", "g2"),
            ("B", "Al Twin", "g1"), ("C", "No Body", "g1"), ("D", None, "g1"), ("E", "Only One", None),
            ("F", "Éva Ray", "g3"), (None, "Jo Smith", "g1"),
        ],
        "pfr_player_id string, pfr_player_name string, game_id string",
    )
    players = spark.createDataFrame(
        [
            ("1", " jo SMITH"), ("2", "Jo Smith III"), ("2", "Jo Smith III"), ("3", "Al Twin"), ("4", "Al Twin"),
            ("5", "Only One"), ("6", "Eva Ray"), (None, "No Body"), ("7", None),
        ],
        "gsis_id string, display_name string",
    )
    roles = "game_id string, passer_player_id string, rusher_player_id string, receiver_player_id string"
    plays = spark.createDataFrame([("g1", "1", None, "3"), ("g1", "1", "4", None), ("g2", None, "2", None), (None, "2", None, None)], roles)
    field = spark.createDataFrame([("g1", "2;9", None), ("g1", "", "2")], "game_id string, offense_players string, defense_players string")
    return advanced, players, plays, field


def test_the_namesake_with_most_shared_games_is_chosen(spark):
    found = {r[0]: tuple(r)[1:] for r in identity.link_player_ids(*tables(spark)).collect()}
    assert found == {
        "A": ("2", 2, 2),        # two shared games against one
        "B": (None, None, 2),    # tied
        "C": (None, None, 0),    # a player without an id is no candidate
        "D": (None, None, 0),
        "E": ("5", 0, 1),        # the only candidate needs no shared game
        "F": (None, None, 0),    # accents count
    }


def test_no_player_season_is_lost_or_repeated(spark, small):
    found = jobs.player_season_profile(spark, small).cache()
    seasons = jobs.agg_player_season(spark, small).where("player_id IS NOT NULL")
    keys = ["season", "season_type", "player_id", "attempts", "carries", "targets"]
    assert found.select(keys).exceptAll(seasons.select(keys)).isEmpty()
    assert found.count() == seasons.count()
    assert found.where("times_pressured IS NOT NULL").count() and found.where("avg_separation IS NOT NULL").count()


def test_advanced_totals_count_a_repeated_row_once(spark):
    columns = ["passing_bad_throws", "times_pressured", "rushing_yards_after_contact", "rushing_broken_tackles",
               "receiving_broken_tackles", "receiving_drop"]
    row = (2024, "pass", "g1", "A", "REG", "2026-09-01", 3, None, None, None, 2, None)
    older = (2024, "pass", "g1", "A", "REG", "2026-08-01", 9, None, None, None, 9, None)
    playoff = (2024, "pass", "g2", "A", "WC", "2026-09-01", 1, 4, None, None, None, None)
    schema = "season int, stat_type string, game_id string, pfr_player_id string, game_type string, ingest_date string"
    rows = spark.createDataFrame([row, row, older, playoff], f"{schema}, {', '.join(f'{c} int' for c in columns)}")
    links = spark.createDataFrame([("A", "1")], "pfr_player_id string, gsis_id string")
    found = {r.season_type: (r.bad_throws, r.times_pressured, r.broken_tackles, r.drops)
             for r in identity.advanced_by_season(rows, links).collect()}
    assert found == {"REG": (3, None, 2, None), "POST": (1, 4, None, None)}


def test_namesakes_are_not_paired_with_each_other(spark):
    # Made-up players, all of one name and each in a game of their own.
    several = 300
    ids = spark.range(several).selectExpr("CAST(id AS string) AS id", "'g' || id AS game_id")
    advanced = ids.selectExpr("'p' || id AS pfr_player_id", "'Jo Smith' AS pfr_player_name", "game_id")
    players = ids.selectExpr("id AS gsis_id", "'Jo Smith' AS display_name")
    plays = ids.selectExpr("game_id", "id AS passer_player_id", "NULL AS rusher_player_id", "NULL AS receiver_player_id")
    field = spark.createDataFrame([], "game_id string, offense_players string, defense_players string")
    links = identity.link_player_ids(advanced, players, plays, field)
    found = links.collect()
    assert {(r.pfr_player_id[1:], r.shared_games, r.candidates) for r in found} == {(str(i), 1, several) for i in range(several)}
    assert all(r.gsis_id == r.pfr_player_id[1:] for r in found)
    assert most_joined_rows(links) <= 2 * several
