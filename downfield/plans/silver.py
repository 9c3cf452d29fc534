"""Clean tables of the football feed: plays, games, players and teams.

Each is the newest snapshot of its raw table (per season for plays and games,
whole table for players and teams), one row per key, with every rejected row
in a quarantine that says why.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions.scalars import clock_to_seconds, parse_date, zoned_timestamp
from downfield.operators.lookups import conform_ids
from downfield.operators.quality import CurationSpec

# 0/1 indicator columns of the play feed, typed tinyint so they sum. The
# feed's full list, in alphabetical order; columns a feed lacks are ignored.
PLAY_INDICATORS = [
    "aborted_play", "assist_tackle", "complete_pass",
    "defensive_extra_point_attempt", "defensive_extra_point_conv",
    "defensive_two_point_attempt", "defensive_two_point_conv",
    "drive_ended_with_score", "drive_inside20", "extra_point_attempt",
    "field_goal_attempt", "first_down", "first_down_pass",
    "first_down_penalty", "first_down_rush", "fourth_down_converted",
    "fourth_down_failed", "fumble", "fumble_forced", "fumble_lost",
    "fumble_not_forced", "fumble_out_of_bounds", "goal_to_go",
    "home_opening_kickoff", "incomplete_pass", "interception",
    "kickoff_attempt", "kickoff_downed", "kickoff_fair_catch",
    "kickoff_in_endzone", "kickoff_inside_twenty", "kickoff_out_of_bounds",
    "lateral_reception", "lateral_recovery", "lateral_return", "lateral_rush",
    "no_huddle", "out_of_bounds", "own_kickoff_recovery",
    "own_kickoff_recovery_td", "pass", "pass_attempt", "pass_touchdown",
    "penalty", "play", "play_deleted", "punt_attempt", "punt_blocked",
    "punt_downed", "punt_fair_catch", "punt_in_endzone", "punt_inside_twenty",
    "punt_out_of_bounds", "qb_dropback", "qb_hit", "qb_kneel", "qb_scramble",
    "qb_spike", "quarter_end", "replay_or_challenge", "return_touchdown",
    "rush", "rush_attempt", "rush_touchdown", "sack", "safety",
    "series_success", "shotgun", "solo_tackle", "sp", "special",
    "special_teams_play", "success", "tackle_with_assist", "tackled_for_loss",
    "third_down_converted", "third_down_failed", "timeout", "touchback",
    "touchdown", "two_point_attempt",
]

# Whole-number columns of the play feed (yards, clock, downs, scores),
# typed int. The feed's full list, in alphabetical order.
PLAY_INTEGERS = [
    "air_yards", "away_timeouts_remaining", "defteam_score",
    "defteam_score_post", "defteam_timeouts_remaining", "down", "drive",
    "drive_first_downs", "drive_play_count", "drive_play_id_ended",
    "drive_play_id_started", "drive_quarter_end", "drive_quarter_start",
    "drive_yards_penalized", "fixed_drive", "fumble_recovery_1_yards",
    "fumble_recovery_2_yards", "game_seconds_remaining",
    "half_seconds_remaining", "home_timeouts_remaining", "kick_distance",
    "lateral_receiving_yards", "lateral_rushing_yards", "passing_yards",
    "penalty_yards", "posteam_score", "posteam_score_post",
    "posteam_timeouts_remaining", "qtr", "quarter_seconds_remaining",
    "receiving_yards", "return_yards", "rushing_yards", "score_differential",
    "score_differential_post", "series", "total_away_score",
    "total_home_score", "yardline_100", "yards_after_catch", "yards_gained",
    "ydsnet", "ydstogo",
]

SEASON_WEEK_TYPES = {"season": "int", "week": "int"}

PLAY_TYPES: dict[str, str] = {
    **{c: "tinyint" for c in PLAY_INDICATORS},
    **{c: "int" for c in PLAY_INTEGERS},
    "play_id": "bigint",
    **SEASON_WEEK_TYPES,
}

PLAY_TEAM_COLUMNS = {
    "posteam": "posteam_team_id",
    "defteam": "defteam_team_id",
    "home_team": "home_team_id",
    "away_team": "away_team_id",
}

GAME_TEAM_COLUMNS = {"home_team": "home_team_id", "away_team": "away_team_id"}

# Kickoff times in the schedule feed are wall-clock times in this zone.
KICKOFF_ZONE = "America/New_York"


def season_week_rules() -> dict:
    """Drop rules for plays and games; a NULL season or week fails."""
    return {
        "season_in_range": lambda c: c("season").between(1999, 2100),
        "week_in_range": lambda c: c("week").between(1, 23),
    }


def _null_or_between(name: str, lo, hi):
    return lambda c: c(name).isNull() | c(name).between(lo, hi)


# Warning rules over clean plays: counted, never dropped.
PLAY_WARNINGS = {
    "posteam_timeouts_sane": _null_or_between("posteam_timeouts_remaining", 0, 3),
    "defteam_timeouts_sane": _null_or_between("defteam_timeouts_remaining", 0, 3),
    "home_wp_post_in_range": _null_or_between("home_wp_post", 0, 1),
    "away_wp_post_in_range": _null_or_between("away_wp_post", 0, 1),
    "down_in_range": _null_or_between("down", 1, 4),
    "yardline_100_in_range": _null_or_between("yardline_100", 1, 99),
    "ydstogo_in_range": _null_or_between("ydstogo", 0, 99),
    "scrimmage_play_has_distance": lambda c: c("down").isNull() | (c("ydstogo") >= 1),
    "game_date_parsed": lambda c: c("game_date").isNotNull(),
}

# Warning rules over clean games.
GAME_WARNINGS = {
    "gameday_parsed": lambda c: c("gameday").isNotNull(),
    "kickoff_parsed": lambda c: c("gametime").isNull() | c("kickoff_ts").isNotNull(),
}


def derive_plays(teams: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Derived play columns: parsed date, possession seconds, franchise ids."""

    def derive(df: DataFrame) -> DataFrame:
        df = df.withColumns({"game_date": parse_date("game_date")})
        if "drive_time_of_possession" in df.columns:
            df = df.withColumn(
                "drive_time_of_possession_sec", clock_to_seconds("drive_time_of_possession")
            )
        return conform_ids(df, teams, PLAY_TEAM_COLUMNS)

    return derive


def derive_games(teams: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Derived game columns: date, kickoff instant, franchise ids."""

    def derive(df: DataFrame) -> DataFrame:
        df = df.withColumn("kickoff_ts", zoned_timestamp("gameday", "gametime", KICKOFF_ZONE))
        df = df.withColumn("gameday", parse_date("gameday"))
        return conform_ids(df, teams, GAME_TEAM_COLUMNS)

    return derive


def plays_spec(teams_clean: DataFrame) -> CurationSpec:
    return CurationSpec(
        name="plays",
        keys=["game_id", "play_id"],
        snapshot_per=["season"],
        types=PLAY_TYPES,
        blanks=list(PLAY_TEAM_COLUMNS),
        drop_rules=season_week_rules(),
        warn_rules=PLAY_WARNINGS,
        derive=derive_plays(teams_clean),
    )


def games_spec(teams_clean: DataFrame) -> CurationSpec:
    return CurationSpec(
        name="games",
        keys=["game_id"],
        snapshot_per=["season"],
        types=SEASON_WEEK_TYPES,
        drop_rules=season_week_rules(),
        warn_rules=GAME_WARNINGS,
        derive=derive_games(teams_clean),
    )


PLAYERS_SPEC = CurationSpec(name="players", keys=["gsis_id"], snapshot_per=[])

TEAMS_SPEC = CurationSpec(name="teams", keys=["team_abbr"], snapshot_per=[])
