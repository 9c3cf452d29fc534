"""Efficiency by who and what was on the field, and by the strength of the opponent.

    player_on_off       a team's plays with a player on the field against those without
    scheme_efficiency   plays by formation, personnel, box count, rush, coverage and pressure
    adjusted_team_epa   team offense and defense corrected for the opponents faced
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from downfield.functions.scalars import safe_ratio
from downfield.operators.lookups import conform_ids
from downfield.operators.quality import CurationSpec

# Participation columns that describe how a play was run or defended.
FACETS = [
    "offense_formation", "offense_personnel", "defense_personnel", "defenders_in_box",
    "number_of_pass_rushers", "defense_man_zone_type", "defense_coverage_type", "was_pressure",
]
SEASON_SIDE = ["season", "season_type", "side", "team_id"]


def participation_spec(teams_clean: DataFrame) -> CurationSpec:
    """Clean participation: one row per play, at most eleven on offense, with the franchise id."""
    return CurationSpec(
        name="participation",
        keys=["game_id", "play_id"],
        snapshot_per=["season"],
        types={"defenders_in_box": "int"},
        blanks=["possession_team"],
        drop_rules={
            "season_in_range": lambda c: c("season").between(1999, 2100),
            "offense_at_most_eleven": lambda c: c("n_offense") <= 11,
        },
        warn_rules={
            "eleven_on_offense": lambda c: c("n_offense") == 11,
            "eleven_on_defense": lambda c: c("n_defense") == 11,
        },
        derive=lambda rows: conform_ids(rows, teams_clean, {"possession_team": "possession_team_id"}),
        order=["season", "possession_team", "defenders_in_box", "n_offense", "n_defense"],
    )


def _charted_plays(fact: DataFrame, participation: DataFrame, columns: list[str]) -> DataFrame:
    """Scrimmage plays that have a participation row, once per side of the ball."""
    plays = fact.where("is_scrimmage_play = 1").select(
        "game_id", "play_id", "season", "season_type", "posteam_team_id", "defteam_team_id", "epa", "success"
    )
    charted = plays.join(participation.select("game_id", "play_id", *columns), ["game_id", "play_id"])
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(team).alias("team_id"))
        for side, team in (("offense", "posteam_team_id"), ("defense", "defteam_team_id"))
    ])
    return charted.select("*", F.inline(sides)).drop("posteam_team_id", "defteam_team_id")


def player_on_off(fact: DataFrame, participation: DataFrame) -> DataFrame:
    """Per season, side, team and player: the team's plays with and without the player.

    Plays without the player count only in games where the player was on the
    field. Each play is credited to its players and to a NULL player who stands
    for the whole team, so one aggregate gives both totals of a game.
    """
    plays = _charted_plays(fact, participation, ["offense_players", "defense_players"])
    listed = F.when(F.col("side") == "offense", F.col("offense_players")).otherwise(F.col("defense_players"))
    ids = F.filter(F.transform(F.split(listed, ";"), lambda i: F.trim(i)), lambda i: i != "")
    plays = plays.withColumn("ids", F.array_distinct(ids)).where("team_id IS NOT NULL AND size(ids) > 0")
    team_game = [*SEASON_SIDE, "game_id"]
    credited = plays.select(
        *team_game, "epa", F.explode(F.concat("ids", F.array(F.lit(None).cast("string")))).alias("player_id")
    )
    games = credited.groupBy(*team_game, "player_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("epa").alias("epa"), F.count("epa").alias("rated")
    )

    def of_team(name: str) -> Column:
        whole = F.when(F.col("player_id").isNull(), F.col(name))
        return F.max(whole).over(Window.partitionBy(*team_game))

    games = games.withColumns({f"team_{name}": of_team(name) for name in ("plays", "epa", "rated")})
    rest = F.col("team_epa") - F.coalesce("epa", F.lit(0.0))
    seasons = (
        games.where("player_id IS NOT NULL")
        .groupBy(*SEASON_SIDE, "player_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("plays").alias("plays_on"),
            F.sum("epa").alias("epa_on"),
            F.sum(F.col("team_plays") - F.col("plays")).alias("plays_off"),
            F.sum(F.when(F.col("team_rated") > F.col("rated"), rest)).alias("epa_off"),
        )
    )
    return seasons.withColumns({
        "epa_per_play_on": safe_ratio("epa_on", "plays_on"),
        "epa_per_play_off": safe_ratio("epa_off", "plays_off"),
    }).withColumn("epa_difference", F.col("epa_per_play_on") - F.col("epa_per_play_off"))


def scheme_efficiency(fact: DataFrame, participation: DataFrame) -> DataFrame:
    """Per season, side, team, facet and value: plays, EPA, successes and the share of plays.

    Values are text; NULL is a value of its own, so shares add up to 1 in each facet.
    """
    plays = _charted_plays(fact, participation, FACETS)

    def text(name: str) -> Column:
        number = isinstance(plays.schema[name].dataType, NumericType)
        return (F.col(name).try_cast("bigint") if number else F.col(name)).cast("string")

    facets = F.array(*[F.struct(F.lit(f).alias("facet"), text(f).alias("value")) for f in FACETS])
    counted = (
        plays.select(*SEASON_SIDE, "epa", "success", F.inline(facets))
        .groupBy(*SEASON_SIDE, "facet", "value")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum("epa").alias("epa"),
            F.sum("success").cast("bigint").alias("successes"),
        )
    )
    in_facet = F.sum("plays").over(Window.partitionBy(*SEASON_SIDE, "facet"))
    return counted.withColumns({
        "epa_per_play": safe_ratio("epa", "plays"),
        "success_rate": safe_ratio("successes", "plays"),
        "play_share": F.col("plays") / in_facet,
    })


def _solve_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares effects of a season's offenses and defenses from totals per pairing."""
    teams, codes = np.unique(np.concatenate([pairs["offense"], pairs["defense"]]), return_inverse=True)
    offense, defense = codes[: len(pairs)], codes[len(pairs) :]
    plays, epa = pairs["plays"].to_numpy(float), pairs["epa"].to_numpy(float)
    mean = epa.sum() / plays.sum()
    weight, row = np.sqrt(plays), np.arange(len(pairs))
    design = np.zeros((len(pairs), 2 * len(teams)))
    design[row, offense] = weight
    design[row, len(teams) + defense] = weight
    effects = np.linalg.lstsq(design, (epa / plays - mean) * weight, rcond=None)[0]
    out = {"season": pairs["season"].iloc[0], "team_id": teams}
    for side, code, found in (("off", offense, effects[: len(teams)]), ("def", defense, effects[len(teams) :])):
        count = np.bincount(code, plays, len(teams))
        total = np.bincount(code, epa, len(teams))
        some = count > 0
        out[f"{side}_plays"] = count.astype(np.int64)
        out[f"{side}_epa_per_play"] = np.where(some, total / np.maximum(count, 1), np.nan)
        out[f"adj_{side}_epa"] = np.where(some, mean + found, np.nan)
    return pd.DataFrame(out)


def adjusted_team_epa(fact: DataFrame) -> DataFrame:
    """Per regular season and team: EPA per play on both sides, plain and adjusted for opponents.

    A play's EPA is modelled as the season's mean plus an effect of its offense
    and one of its defense; of all least-squares solutions the one with the
    smallest effects is taken. Plays are first summed per pairing of teams, so a
    season reaches its task as at most one row per pairing, whatever its plays.
    """
    plays = fact.where(
        "is_scrimmage_play = 1 AND season_type = 'REG' AND abs(epa) < double('Infinity') "
        "AND posteam_team_id IS NOT NULL AND defteam_team_id IS NOT NULL"
    )
    pairs = plays.groupBy(
        "season", F.col("posteam_team_id").alias("offense"), F.col("defteam_team_id").alias("defense")
    ).agg(F.count(F.lit(1)).alias("plays"), F.sum("epa").alias("epa"))
    schema = (
        "season int, team_id string, off_plays long, def_plays long, off_epa_per_play double, "
        "def_epa_per_play double, adj_off_epa double, adj_def_epa double"
    )
    return pairs.groupBy("season").applyInPandas(_solve_season, schema)
