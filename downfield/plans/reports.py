"""Report datasets: qualified players and teams of a regular season as scatter points.

Each report is x, y, a label, a volume and a logo per row, plus the row's
quadrant relative to the unweighted means and, for player reports, a draw
order (largest volume last). Player reports keep players whose volume reaches
``cutoff`` per game their team has played. Every report is computed for all
requested seasons in one job, grouped by season.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from downfield.functions import football as fb
from downfield.functions.scalars import safe_ratio
from downfield.operators.scatter import (
    NoPointsError,
    Quadrants,
    logo_reference,
    plottable_points,
    with_draw_order,
    with_quadrants,
)

REGULAR_SEASON = "REG"

# Quadrant wording shared by several reports.
EFFICIENT_CONSISTENT = Quadrants(
    "Consistent, but inefficient", "Efficient and consistent",
    "Inefficient and inconsistent", "Efficient, but inconsistent",
)
ROLE_EFFICIENCY = Quadrants(
    "Efficient in a small role", "Big role, efficient",
    "Small role, inefficient", "Big role, inefficient",
)


@dataclass(frozen=True)
class PlayerReport:
    name: str
    view: str
    volume: str
    x: str
    y: str
    quadrants: Quadrants
    cutoff: float
    position: str | None = None


@dataclass(frozen=True)
class TeamReport:
    name: str
    x: str
    y: str
    quadrants: Quadrants
    invert_x: bool = False
    invert_y: bool = False


PLAYER_REPORTS = {
    "qb_epa_cpoe": PlayerReport(
        "qb_epa_cpoe", "agg_qb_season", "pass_plays", "cpoe", "passing_epa_per_play",
        Quadrants("Efficient, but inaccurate", "Efficient and accurate",
                  "Inefficient and inaccurate", "Accurate, but inefficient"),
        6,
    ),
    "qb_air_vs_yac": PlayerReport(
        "qb_air_vs_yac", "agg_qb_season", "pass_plays", "air_epa_per_completion", "yac_epa_per_completion",
        Quadrants("Leans on yards after catch", "Strong throws and strong YAC",
                  "Little from either", "Leans on the throw"),
        6,
    ),
    "rb_efficiency": PlayerReport(
        "rb_efficiency", "agg_rb_season", "carries", "rushing_epa_per_carry", "rushing_success_rate",
        EFFICIENT_CONSISTENT, 8,
    ),
    "wr_role_efficiency": PlayerReport(
        "wr_role_efficiency", "agg_wr_te_season", "targets", "target_share", "receiving_epa_per_target",
        ROLE_EFFICIENCY, 5, position="WR",
    ),
    "te_role_efficiency": PlayerReport(
        "te_role_efficiency", "agg_wr_te_season", "targets", "target_share", "receiving_epa_per_target",
        ROLE_EFFICIENCY, 3, position="TE",
    ),
}

TEAM_REPORTS = {
    "team_epa": TeamReport(
        "team_epa", "off_epa_per_play", "def_epa_per_play",
        Quadrants("Efficient defense only", "Efficient on both sides",
                  "Inefficient on both sides", "Efficient offense only"),
        invert_y=True,
    ),
    "team_success_rate": TeamReport(
        "team_success_rate", "off_success_rate", "def_success_rate",
        Quadrants("Consistent defense only", "Consistent on both sides",
                  "Inconsistent on both sides", "Consistent offense only"),
        invert_y=True,
    ),
    "offense_epa_vs_success": TeamReport(
        "offense_epa_vs_success", "off_epa_per_play", "off_success_rate", EFFICIENT_CONSISTENT,
    ),
    "defense_epa_vs_success": TeamReport(
        "defense_epa_vs_success", "def_epa_per_play", "def_success_rate", EFFICIENT_CONSISTENT,
        invert_x=True, invert_y=True,
    ),
}

REPORT_NAMES = [*PLAYER_REPORTS, *TEAM_REPORTS]


def _regular(df: DataFrame, seasons: list[int] | None) -> DataFrame:
    out = df.filter(F.col("season_type") == REGULAR_SEASON)
    return out if seasons is None else out.filter(F.col("season").isin(list(seasons)))


def completion_split(fact: DataFrame, seasons: list[int] | None = None) -> DataFrame:
    """Per passer and season: completions and their air and after-catch EPA per completion."""
    comps = _regular(fact, seasons).filter(fb.completion_play())
    grouped = comps.groupBy("season", F.col("passer_player_id").alias("player_id")).agg(
        F.count(F.lit(1)).alias("completions"),
        F.sum("comp_air_epa").alias("air_epa"),
        F.sum("comp_yac_epa").alias("yac_epa"),
    )
    return grouped.select(
        "season", "player_id",
        safe_ratio("air_epa", "completions").alias("air_epa_per_completion"),
        safe_ratio("yac_epa", "completions").alias("yac_epa_per_completion"),
    )


def qualified_players(
    view: DataFrame, team_season: DataFrame, volume: str, cutoff: float, seasons: list[int] | None
) -> DataFrame:
    """Regular-season rows of a position view whose volume reaches ``cutoff`` per team game.

    Inner join on (season, season_type, team_id): a NULL team never qualifies.
    """
    p = _regular(view, seasons)
    ts = _regular(team_season, seasons).select(
        "season", "season_type", "team_id", F.col("games").alias("__team_games"),
        F.col("team_logo_espn").alias("__team_logo"),
    )
    joined = p.join(ts, ["season", "season_type", "team_id"], "inner")
    return joined.filter(F.col(volume) >= F.lit(cutoff) * F.col("__team_games"))


def report_players(tables, spec: PlayerReport, seasons: list[int] | None) -> DataFrame:
    """The players that a report chooses from, before its cutoff."""
    players = _regular(tables[spec.view], seasons)
    if spec.position:
        players = players.filter(F.col("position") == spec.position)
    if spec.x == "air_epa_per_completion":
        players = players.join(completion_split(tables["fact_play"], seasons), ["season", "player_id"], "inner")
    return players


def player_report(
    tables,
    name: str,
    seasons: list[int] | None = None,
    cutoff: float | None = None,
    logo_dir: str | None = None,
) -> tuple[DataFrame, Observation]:
    """One player report for the given seasons (all when ``None``).

    Columns: season, player_id, player_name, [position,] team_abbr, logo,
    volume column, x, y, quadrant, draw_order. Quadrant means and draw order
    are per season.
    """
    spec = PLAYER_REPORTS[name]
    q = qualified_players(
        report_players(tables, spec, seasons), tables["agg_team_season"], spec.volume,
        spec.cutoff if cutoff is None else cutoff, seasons,
    )
    q = q.withColumn("logo", logo_reference("team_abbr", "__team_logo", logo_dir))
    head = ["season", "player_id", "player_name"] + (["position"] if spec.position else [])
    points = q.select(*head, "team_abbr", "logo", spec.volume, spec.x, spec.y)
    kept, obs = plottable_points(points, spec.x, spec.y, name)
    labelled = with_quadrants(kept, spec.x, spec.y, spec.quadrants, ["season"])
    ordered = with_draw_order(labelled, ["season"], [spec.volume, "player_name", "player_id"])
    return ordered, obs


def team_report(
    tables, name: str, seasons: list[int] | None = None, logo_dir: str | None = None
) -> tuple[DataFrame, Observation]:
    """One team report: every regular-season team row (NULL team included)."""
    spec = TEAM_REPORTS[name]
    ts = _regular(tables["agg_team_season"], seasons)
    points = ts.select(
        "season", "team_id", "team_abbr",
        logo_reference("team_abbr", "team_logo_espn", logo_dir).alias("logo"),
        "games", spec.x, spec.y,
    )
    kept, obs = plottable_points(points, spec.x, spec.y, name)
    labelled = with_quadrants(
        kept, spec.x, spec.y, spec.quadrants, ["season"], invert_x=spec.invert_x, invert_y=spec.invert_y
    )
    return labelled, obs


def report(tables, name: str, seasons=None, cutoff=None, logo_dir=None) -> tuple[DataFrame, Observation]:
    if name in PLAYER_REPORTS:
        return player_report(tables, name, seasons, cutoff, logo_dir)
    return team_report(tables, name, seasons, logo_dir)


def as_points(name: str, df: DataFrame) -> DataFrame:
    """A report's rows in the shared long form used by multi-report runs."""
    if name in PLAYER_REPORTS:
        spec = PLAYER_REPORTS[name]
        return df.select(
            F.lit(name).alias("report"), "season",
            F.col("player_id").alias("label_id"), F.col("player_name").alias("label"), "logo",
            F.col(spec.volume).cast("bigint").alias("volume"),
            F.col(spec.x).alias("x"), F.col(spec.y).alias("y"), "quadrant", "draw_order",
        )
    spec = TEAM_REPORTS[name]
    return df.select(
        F.lit(name).alias("report"), "season",
        F.col("team_id").alias("label_id"), F.col("team_abbr").alias("label"), "logo",
        F.col("games").cast("bigint").alias("volume"),
        F.col(spec.x).alias("x"), F.col(spec.y).alias("y"), "quadrant",
        F.lit(None).cast("int").alias("draw_order"),
    )


def all_reports(
    tables, seasons: list[int] | None, cutoffs: dict[str, float] | None = None, logo_dir: str | None = None
) -> DataFrame:
    """The nine reports in long form, for the given seasons, in one plan."""
    cutoffs = cutoffs or {}
    parts = []
    for name in REPORT_NAMES:
        df, _ = report(tables, name, seasons, cutoffs.get(name), logo_dir)
        parts.append(as_points(name, df))
    return reduce(lambda a, b: a.unionByName(b), parts)


def report_audit(tables, seasons: list[int] | None = None) -> DataFrame:
    """Per season and report: candidates, and how many were not_qualified, skipped and plotted.

    Candidates are all rows that the report chooses from. Those below the cutoff or
    without a team season are not qualified; of the rest, those whose x or y is NULL
    or NaN are skipped. Every season with team rows lists all nine reports.
    """
    teams = _regular(tables["agg_team_season"], seasons)

    def judged(qualified: Column, spec: PlayerReport | TeamReport) -> Column:
        x, y = F.col(spec.x), F.col(spec.y)
        whole = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
        outcome = F.when(~qualified, "not_qualified").when(whole, "plotted").otherwise("skipped")
        return F.struct(F.lit(spec.name).alias("report"), outcome.alias("outcome"))

    # One read of the team table serves all team reports.
    of_teams = F.array(*(judged(F.lit(True), spec) for spec in TEAM_REPORTS.values()))
    outcomes = [teams.select("season", F.inline(of_teams))]
    games = teams.select("season", "team_id", F.col("games").alias("team_games"))
    for spec in PLAYER_REPORTS.values():
        players = report_players(tables, spec, seasons).join(games, ["season", "team_id"], "left")
        qualified = F.coalesce(F.col(spec.volume) >= spec.cutoff * F.col("team_games"), F.lit(False))
        outcomes.append(players.select("season", F.inline(F.array(judged(qualified, spec)))))
    counts = reduce(DataFrame.unionByName, outcomes).groupBy("season", "report").agg(
        F.count("*").alias("candidates"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in ("not_qualified", "skipped", "plotted")),
    )
    every = teams.select("season").distinct().select("season", F.explode(F.array(*map(F.lit, REPORT_NAMES))).alias("report"))
    return every.join(counts, ["season", "report"], "left").na.fill(0, counts.columns[2:])


def latest_completed_week(dim_game: DataFrame, season: int) -> DataFrame:
    """Exactly one row: the greatest regular-season week with a completed game (NULL if none)."""
    return (
        dim_game.filter(
            (F.col("season") == season) & (F.col("game_type") == REGULAR_SEASON) & F.col("is_completed")
        )
        .agg(F.max("week").cast("int").alias("week"))
    )


def require_every_report(points: DataFrame, names: list[str]) -> None:
    """Raise :class:`NoPointsError` if any report has no row (one small aggregate)."""
    present = {r["report"] for r in points.groupBy("report").count().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise NoPointsError(f"reports without plottable rows: {', '.join(missing)}")
