"""Players across sources that know them by different ids.

The advanced stats have an id scheme of their own. Names narrow each of its ids down
to a few players; the games in which both were seen decide between namesakes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.functions.scalars import safe_ratio
from downfield.operators.snapshots import latest_snapshot


def plain_name(column: str) -> Column:
    """A name for comparison: lower case, single blanks, without a suffix such as Jr. or III."""
    spaced = F.trim(F.regexp_replace(F.lower(column), r"(?U)\s+", " "))
    return F.regexp_replace(spaced, r" (jr|sr|ii|iii|iv|v)\.?$", "")


def appearances(plays: DataFrame, participation: DataFrame) -> DataFrame:
    """(gsis_id, game_id) of everyone with a role in a play or on the field for one; may repeat."""
    roles = F.array("passer_player_id", "rusher_player_id", "receiver_player_id")
    field = F.split(F.concat_ws(";", "offense_players", "defense_players"), ";")
    seen = plays.select("game_id", F.explode(roles).alias("gsis_id")).union(
        participation.select("game_id", F.explode(field).alias("gsis_id"))
    )
    return seen.where("game_id IS NOT NULL AND gsis_id <> ''")


def link_player_ids(
    advanced: DataFrame, players: DataFrame, plays: DataFrame, participation: DataFrame
) -> DataFrame:
    """For each player id of the advanced stats, the player it stands for.

    Candidates are all players of one of its names (see :func:`plain_name`). The one
    with the most shared games wins; a tie, like a missing candidate, gives NULL.
    Returns pfr_player_id, gsis_id, shared_games and candidates, their number.
    """
    known = advanced.where(F.col("pfr_player_id").isNotNull())
    names = known.select("pfr_player_id", plain_name("pfr_player_name").alias("name")).dropna().distinct()
    people = players.select("gsis_id", plain_name("display_name").alias("name")).dropna().distinct()
    # Namesakes meet within a game: pairing them all would grow with the square of their number.
    played = known.select("pfr_player_id", "game_id").dropna().distinct().join(names, "pfr_player_id")
    seen = appearances(plays, participation).distinct().join(people, "gsis_id")
    shared = (
        played.join(seen, ["game_id", "name"])
        .select("pfr_player_id", "gsis_id", "game_id").distinct()
        .groupBy("pfr_player_id", "gsis_id")
        .agg(F.count("*").alias("games"))
    )
    best = shared.groupBy("pfr_player_id").agg(
        # First and last id among those with the most games: the same one unless tied.
        F.max(F.struct("games", "gsis_id")).alias("last"),
        F.min(F.struct((-F.col("games")).alias("games"), "gsis_id")).alias("first"),
    )
    # Ids with the same names have the same candidates, which are counted once for all of them.
    named = names.groupBy("pfr_player_id").agg(F.sort_array(F.collect_set("name")).alias("names"))
    counted = (
        named.select("names").distinct().select("names", F.explode("names").alias("name"))
        .join(people, "name")
        .groupBy("names")
        .agg(F.count_distinct("gsis_id").alias("candidates"), F.min("gsis_id").alias("any"))
    )
    alone = F.col("last").isNull() & (F.col("candidates") == 1)
    clear = F.col("first.gsis_id") == F.col("last.gsis_id")
    ids = known.select("pfr_player_id").distinct().join(named.join(counted, "names"), "pfr_player_id", "left")
    return ids.join(best, "pfr_player_id", "left").select(
        "pfr_player_id",
        F.when(alone, F.col("any")).when(clear, F.col("last.gsis_id")).alias("gsis_id"),
        F.when(alone, F.lit(0)).when(clear, F.col("last.games")).cast("bigint").alias("shared_games"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


# Measures of the advanced stats, each the sum of the columns that hold it.
ADVANCED_TOTALS = {
    "times_pressured": ["times_pressured"],
    "bad_throws": ["passing_bad_throws"],
    "yards_after_contact": ["rushing_yards_after_contact"],
    "broken_tackles": ["rushing_broken_tackles", "receiving_broken_tackles"],
    "drops": ["receiving_drop"],
}
# Season figures of the tracking stats and the variant that has them.
TRACKING_FIGURES = {
    "avg_time_to_throw": "passing", "rush_yards_over_expected": "rushing", "avg_separation": "receiving",
}
PLAYER_SEASON = ["season", "season_type", "player_id"]


def advanced_by_season(advanced: DataFrame, links: DataFrame) -> DataFrame:
    """Totals of the advanced stats per linked player, season and season type."""
    columns = list(dict.fromkeys(c for parts in ADVANCED_TOTALS.values() for c in parts))
    grain = ["stat_type", "game_id", "pfr_player_id"]
    season_type = F.when(F.col("game_type") == "REG", "REG").when(F.col("game_type").isNotNull(), "POST")
    # Of repeated rows, the greatest one counts, whole.
    rows = (
        latest_snapshot(advanced, ["season", "stat_type"])
        .dropna(subset=grain)
        .groupBy(*grain)
        .agg(F.max(F.struct("season", season_type.alias("season_type"), *columns)).alias("row"))
        .select("pfr_player_id", "row.*")
    )
    linked = rows.join(links.select("pfr_player_id", F.col("gsis_id").alias("player_id")), "pfr_player_id")
    sums = linked.groupBy(*PLAYER_SEASON).agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])

    def total(parts: list[str]) -> Column:
        known = F.coalesce(*parts).isNotNull()
        return F.when(known, sum((F.coalesce(p, F.lit(0)) for p in parts), F.lit(0).cast("bigint")))

    return sums.select(*PLAYER_SEASON, *[total(parts).alias(name) for name, parts in ADVANCED_TOTALS.items()])


def tracking_by_season(tracking: DataFrame) -> DataFrame:
    """The published season figures of the tracking stats, one row per player season."""
    whole_season = latest_snapshot(tracking, ["season", "stat_type"]).where("week = 0")
    figures = [
        F.max(F.when(F.col("stat_type") == variant, F.col(name))).alias(name)
        for name, variant in TRACKING_FIGURES.items()
    ]
    return whole_season.groupBy("season", "season_type", F.col("player_gsis_id").alias("player_id")).agg(*figures)


def player_season_profile(
    player_season: DataFrame, advanced: DataFrame, tracking: DataFrame, links: DataFrame
) -> DataFrame:
    """Play-based totals of each player season beside its advanced and tracking stats.

    Each source is brought to one row per player season before it joins, so no player
    season is lost or repeated. Figures that a source lacks are NULL.
    """
    plays = player_season.where(F.col("player_id").isNotNull())
    plays = plays.select(*PLAYER_SEASON, "attempts", "carries", "targets")
    joined = plays.join(advanced_by_season(advanced, links), PLAYER_SEASON, "left")
    joined = joined.join(tracking_by_season(tracking), PLAYER_SEASON, "left")
    return joined.select(
        *plays.columns,
        *ADVANCED_TOTALS,
        safe_ratio("bad_throws", "attempts").alias("bad_throw_rate"),
        safe_ratio("yards_after_contact", "carries").alias("yards_after_contact_per_carry"),
        *TRACKING_FIGURES,
    )
