"""What was known about both teams before each game: record, efficiency, form and rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions.scalars import safe_ratio
from downfield.operators.lookups import broadcast_if_small

TEAM_DAY = ["season", "team_id", "gameday"]
RECORD = ["games", "wins", "losses", "ties"]
PLAYED = ["off_epa", "off_plays", "def_epa", "def_plays"]


def _team_games(dim_game: DataFrame, fact_play: DataFrame) -> DataFrame:
    """Every dated game once per known side, with the side's plays; ``games`` is 1 if it counts later.

    A game that lists one team on both sides counts once for it, as a home game.
    """
    def side(home: bool, us: str, them: str) -> Column:
        return F.struct(
            F.lit(home).alias("is_home"),
            F.col(f"{us}_team_id").alias("team_id"),
            F.col(f"{them}_team_id").alias("opponent_team_id"),
            (F.col(f"{us}_score") - F.col(f"{them}_score")).alias("margin"),
        )

    both = F.inline(F.array(side(True, "home", "away"), side(False, "away", "home")))
    games = dim_game.where("gameday IS NOT NULL").select("game_id", "season", "gameday", "is_completed", both)
    counts = F.col("is_completed") & (F.col("is_home") | ~F.col("team_id").eqNullSafe(F.col("opponent_team_id")))

    def one_if(condition: Column) -> Column:
        return F.when(counts & condition, 1).otherwise(0)

    games = games.where("team_id IS NOT NULL").withColumns({
        "games": one_if(F.lit(True)),
        "wins": one_if(F.col("margin") > 0),
        "losses": one_if(F.col("margin") < 0),
        "ties": one_if(F.col("margin") == 0),
    })
    ball = F.array(*[
        F.struct(F.lit(name).alias("side"), F.col(team).alias("team_id"))
        for name, team in (("off", "posteam_team_id"), ("def", "defteam_team_id"))
    ])
    plays = fact_play.where("is_scrimmage_play = 1").select("game_id", "epa", F.inline(ball))
    totals = plays.groupBy("game_id", "team_id").agg(*[
        total.alias(f"{name}_{what}")
        for name in ("off", "def")
        for what, total in (
            ("epa", F.sum(F.when(F.col("side") == name, F.col("epa")))),
            ("plays", F.count_if(F.col("side") == name)),
        )
    ])
    return games.join(totals, ["game_id", "team_id"], "left")


def pregame_form(dim_game: DataFrame, fact_play: DataFrame, recent: int = 4) -> DataFrame:
    """One row per game and side with what the team had done earlier that season.

    Only completed games on earlier days count, so nothing that happens on a day
    changes that day's rows. ``recent_`` figures cover the last ``recent`` of them,
    of one day those with the greatest ids. Games are first summed per team
    and day; the running totals then see one row per day of a season.
    """
    games = _team_games(dim_game, fact_play).checkpoint(eager=True)
    totals = games.groupBy(*TEAM_DAY).agg(
        *[F.sum(c).alias(c) for c in RECORD],
        *[F.sum(F.when(F.col("games") == 1, F.col(c))).alias(c) for c in PLAYED],
    )
    newest = F.row_number().over(Window.partitionBy(*TEAM_DAY).orderBy(F.desc("game_id")))
    last = (
        games.where("games = 1").withColumn("__n", newest).where(F.col("__n") <= recent)
        .groupBy(*TEAM_DAY).agg(F.collect_list(F.struct("gameday", "game_id", *PLAYED)).alias("last"))
    )
    earlier = Window.partitionBy("season", "team_id").orderBy("gameday").rowsBetween(Window.unboundedPreceding, -1)
    before = F.sort_array(F.flatten(F.collect_list("last").over(earlier)), asc=False)
    days = totals.join(last, TEAM_DAY, "left").select(
        *TEAM_DAY,
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in RECORD],
        *[F.sum(c).over(earlier).alias(c) for c in PLAYED],
        F.max(F.when(F.col("games") > 0, F.col("gameday"))).over(earlier).alias("latest"),
        F.slice(before, 1, recent).alias("recent"),
    )

    def recent_total(name: str) -> Column:
        known = F.filter(F.col("recent")[name], lambda v: v.isNotNull())
        return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, v: a + v))

    days = days.withColumns({f"recent_{c}": recent_total(c) for c in PLAYED}).drop("recent")
    shown = games.select("game_id", "is_home", "opponent_team_id", *TEAM_DAY)
    return shown.join(broadcast_if_small(days), TEAM_DAY).select(
        "game_id", "is_home", "season", "gameday", "team_id", "opponent_team_id", *RECORD,
        F.date_diff("gameday", "latest").alias("rest_days"),
        *[
            safe_ratio(f"{part}{side}_epa", f"{part}{side}_plays").alias(f"{part}{side}_epa_per_play")
            for part in ("", "recent_") for side in ("off", "def")
        ],
    )
