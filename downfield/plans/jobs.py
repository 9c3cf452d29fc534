"""Runnable jobs: each takes a session and the folder holding the raw tables.

The raw folder holds one Parquet table per dataset (``<root>/pbp.parquet``
and so on), each a history of dated snapshots. Jobs that land files, stream
bronze tables or publish tables work in a fresh folder below the session's
``spark.checkpoint.dir``. Every job returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import quality
from downfield.operators.scatter import NoPointsError
from downfield.operators.scatter import scatter_points as points_of
from downfield.plans import checks, decisions, history, identity, ingest, personnel, previews, profile, reports
from downfield.plans.catalog import FootballTables, read_with_positions
from downfield.plans.refresh import full_refresh as refresh_all
from downfield.session import prepare, run_dir
from downfield.sources import landing
from downfield.sources.layout import KNOWN_DATASETS, WHOLE_TABLE, land_history
from downfield.sources.store import TableStore

# The season reports and landing runs treat as current.
CURRENT_SEASON = 2026

# An ingest date for landing runs: the day after the newest snapshot in the feed.
LANDING_DATE = "2027-01-06"

# Columns each job returns, in order.
SILVER_PLAY_COLUMNS = [
    "game_id", "play_id", "season", "week", "season_type", "game_date", "posteam", "defteam",
    "home_team", "away_team", "play_type", "down", "ydstogo", "yardline_100", "yards_gained",
    "pass", "rush", "two_point_attempt", "passer_player_id", "rusher_player_id",
    "receiver_player_id", "epa", "success", "drive_time_of_possession", "ingest_date",
    "drive_time_of_possession_sec", "posteam_team_id", "defteam_team_id", "home_team_id", "away_team_id",
]
PLAY_QUARANTINE_COLUMNS = [
    "game_id", "play_id", "season", "week", "season_type", "game_date", "posteam", "defteam",
    "home_team", "away_team", "play_type", "down", "ydstogo", "yardline_100", "yards_gained",
    "pass", "rush", "two_point_attempt", "passer_player_id", "rusher_player_id",
    "receiver_player_id", "epa", "success", "drive_time_of_possession", "ingest_date",
    "key_rank", "quarantine_reason",
]
SCHEDULE_COLUMNS = [
    "game_id", "season", "game_type", "week", "gameday", "weekday", "gametime", "away_team",
    "away_score", "home_team", "home_score", "location", "result", "total", "overtime", "div_game",
    "roof", "surface", "temp", "wind", "spread_line", "total_line", "stadium", "home_coach",
    "away_coach", "home_qb_name", "away_qb_name", "referee", "ingest_date",
]
PLAYER_COLUMNS = [
    "gsis_id", "display_name", "first_name", "last_name", "position", "position_group",
    "latest_team", "jersey_number", "headshot", "birth_date", "college_name", "draft_team",
    "status", "height", "weight", "rookie_season", "years_of_experience", "draft_year",
    "draft_round", "draft_pick", "ingest_date",
]
TEAM_COLUMNS = [
    "team_abbr", "team_id", "team_name", "team_nick", "team_conf", "team_division", "team_color",
    "team_color2", "team_logo_espn", "team_logo_squared", "team_wordmark", "ingest_date",
]
FACT_COLUMNS = [
    "game_id", "play_id", "season", "week", "season_type", "game_date", "posteam", "defteam",
    "home_team", "away_team", "play_type", "down", "yardline_100", "yards_gained", "pass", "rush",
    "two_point_attempt", "passer_player_id", "rusher_player_id", "receiver_player_id", "epa",
    "success", "ingest_date", "drive_time_of_possession_sec", "posteam_team_id", "defteam_team_id",
    "home_team_id", "away_team_id", "is_scrimmage_play", "is_explosive",
]
PLAYER_GAME_COLUMNS = [
    "season", "season_type", "week", "game_id", "player_id", "team_id", "opponent_team_id",
    "attempts", "completions", "passing_yards", "passing_tds", "interceptions", "sacks",
    "passing_epa", "carries", "rushing_yards", "rushing_tds", "rushing_epa", "targets",
    "receptions", "receiving_yards", "receiving_tds", "receiving_air_yards", "receiving_epa",
    "team_targets", "team_air_yards", "completion_pct", "yards_per_carry", "target_share",
    "air_yards_share",
]
PLAYER_SEASON_COLUMNS = [
    "season", "season_type", "player_id", "games", "team_id", "attempts", "completions",
    "passing_yards", "passing_tds", "interceptions", "sacks", "passing_epa", "carries",
    "rushing_yards", "rushing_epa", "targets", "receptions", "receiving_yards",
    "receiving_air_yards", "receiving_epa", "team_targets", "team_air_yards", "completion_pct",
    "yards_per_carry", "target_share", "air_yards_share", "scrimmage_yards", "total_tds", "total_epa",
]
TEAM_GAME_COLUMNS = [
    "season", "season_type", "week", "game_id", "team_id", "off_plays", "off_epa", "off_successes",
    "off_yards", "off_turnovers", "def_plays", "def_epa", "def_successes", "def_yards",
    "def_takeaways", "gameday", "is_completed", "is_home", "opponent_team_id", "points_for",
    "points_against", "wins", "losses", "ties", "off_epa_per_play", "off_success_rate",
    "def_epa_per_play", "def_success_rate", "point_differential", "turnover_margin",
]
TEAM_SEASON_COLUMNS = [
    "season", "season_type", "team_id", "games", "off_plays", "off_epa", "off_successes",
    "off_yards", "off_turnovers", "def_plays", "def_epa", "def_successes", "def_yards",
    "def_takeaways", "points_for", "points_against", "wins", "losses", "ties", "off_epa_per_play",
    "off_success_rate", "def_epa_per_play", "def_success_rate", "point_differential",
    "turnover_margin", "off_yards_per_game", "points_for_per_game", "def_yards_per_game",
    "points_against_per_game",
]
DIM_TEAM_COLUMNS = [
    "team_id", "team_abbr", "team_name", "team_nick", "team_conf", "team_division", "team_color",
    "team_color2", "team_logo_espn", "team_logo_squared", "team_wordmark",
]


def tables(spark: SparkSession, root: str, seasons: list[int] | None = None) -> FootballTables:
    return FootballTables.from_folder(spark, root, seasons)


def _raw(spark: SparkSession, root: str):
    return lambda name: read_with_positions(spark, f"{root.rstrip('/')}/{name}.parquet")


# -- clean tables ---------------------------------------------------------------

def silver_plays(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["silver_plays"].select(*SILVER_PLAY_COLUMNS)


def plays_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["plays_quarantine"].select(*PLAY_QUARANTINE_COLUMNS)


def play_warnings(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["play_warnings"]


def silver_games(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["silver_games"].select(
        *SCHEDULE_COLUMNS, "kickoff_ts", "home_team_id", "away_team_id"
    )


def games_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["games_quarantine"].select(*SCHEDULE_COLUMNS, "key_rank", "quarantine_reason")


def game_warnings(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["game_warnings"]


def silver_players(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["silver_players"].select(*PLAYER_COLUMNS)


def players_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["players_quarantine"].select(*PLAYER_COLUMNS, "key_rank", "quarantine_reason")


def silver_teams(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["silver_teams"].select(*TEAM_COLUMNS)


def teams_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["teams_quarantine"].select(*TEAM_COLUMNS, "key_rank", "quarantine_reason")


# -- gold tables ----------------------------------------------------------------

def dim_team(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["dim_team"].select(*DIM_TEAM_COLUMNS)


def dim_player(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["dim_player"]


def dim_game(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["dim_game"]


def fact_play(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["fact_play"].select(*FACT_COLUMNS)


def agg_player_game(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["agg_player_game"].select(*PLAYER_GAME_COLUMNS)


def agg_player_season(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["agg_player_season"].select(*PLAYER_SEASON_COLUMNS)


def agg_qb_season(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["agg_qb_season"]


def agg_rb_season(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["agg_rb_season"]


def agg_wr_te_season(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["agg_wr_te_season"]


def agg_team_game(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["agg_team_game"].select(*TEAM_GAME_COLUMNS)


def agg_team_season(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["agg_team_season"].select(*TEAM_SEASON_COLUMNS)


# -- curation of any table, personnel and opponents ----------------------------------

CURATED_PARTICIPATION_COLUMNS = [
    "game_id", "play_id", "season", "possession_team", "defenders_in_box", "n_offense", "n_defense",
    "ingest_date", "key_rank", "outcome", "warnings", "possession_team_id",
]


def curate_table(
    spark: SparkSession, root: str, dataset: str = "participation",
    spec: quality.CurationSpec | None = None, warehouse: str | None = None,
) -> DataFrame:
    """Clean and quarantine any landed table by a spec; each row with its outcome.

    The clean table, its quarantine and the counts per warning rule are published
    as ``<spec name>_clean``, ``_quarantine`` and ``_warnings`` below ``warehouse``
    (default: a new folder). Without a spec, the participation rules apply.
    """
    t = tables(spark, root)
    columns = CURATED_PARTICIPATION_COLUMNS if spec is None else ["*"]
    spec = spec or personnel.participation_spec(t["silver_teams"])
    classified = quality.classify_once(t.raw(dataset), spec)
    clean = quality.clean_rows(classified, spec)
    parts = {
        "clean": clean,
        "quarantine": quality.quarantine_rows(classified),
        "warnings": quality.warning_counts(clean, spec.warn_rules),
    }
    store = TableStore(spark, f"{warehouse or run_dir(spark, 'curate_table')}/tables")
    store.publish([store.write_version(f"{spec.name}_{part}", rows)[1] for part, rows in parts.items()])
    return quality.row_outcomes(classified, spec).select(*columns)


def player_on_off(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return personnel.player_on_off(t["fact_play"], t["silver_participation"])


def scheme_efficiency(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return personnel.scheme_efficiency(t["fact_play"], t["silver_participation"])


def adjusted_team_epa(spark: SparkSession, root: str) -> DataFrame:
    return personnel.adjusted_team_epa(tables(spark, root)["fact_play"])


# -- reports ----------------------------------------------------------------------

REPORT_COLUMNS = {
    "qb_epa_cpoe": ["player_id", "player_name", "team_abbr", "logo", "pass_plays", "cpoe",
                    "passing_epa_per_play", "quadrant", "draw_order"],
    "qb_air_vs_yac": ["player_id", "player_name", "team_abbr", "logo", "pass_plays",
                      "air_epa_per_completion", "yac_epa_per_completion", "quadrant", "draw_order"],
    "rb_efficiency": ["player_id", "player_name", "team_abbr", "logo", "carries",
                      "rushing_epa_per_carry", "rushing_success_rate", "quadrant", "draw_order"],
    "wr_role_efficiency": ["player_id", "player_name", "position", "team_abbr", "logo", "targets",
                           "target_share", "receiving_epa_per_target", "quadrant", "draw_order"],
    "te_role_efficiency": ["player_id", "player_name", "position", "team_abbr", "logo", "targets",
                           "target_share", "receiving_epa_per_target", "quadrant", "draw_order"],
    "team_epa": ["team_id", "team_abbr", "logo", "games", "off_epa_per_play", "def_epa_per_play", "quadrant"],
    "team_success_rate": ["team_id", "team_abbr", "logo", "games", "off_success_rate", "def_success_rate",
                          "quadrant"],
    "offense_epa_vs_success": ["team_id", "team_abbr", "logo", "games", "off_epa_per_play",
                               "off_success_rate", "quadrant"],
    "defense_epa_vs_success": ["team_id", "team_abbr", "logo", "games", "def_epa_per_play",
                               "def_success_rate", "quadrant"],
}


# Gold tables the reports read, built once before a multi-report run.
REPORT_INPUTS = ["dim_team", "agg_team_season", "agg_player_season"]


def season_report_and_skipped(
    spark: SparkSession, root: str, name: str, season: int = CURRENT_SEASON,
    cutoff: float | None = None, logo_dir: str | None = None,
) -> tuple[DataFrame, int]:
    """One report for one regular season, and how many rows lacked an x or y to plot.

    The result is checkpointed, so the count, the emptiness check and the caller's
    read share one computation. No plottable row at all is an error.
    """
    df, counts = reports.report(tables(spark, root), name, [season], cutoff, logo_dir)
    out = df.select(*REPORT_COLUMNS[name]).checkpoint(eager=True)
    if out.isEmpty():
        raise NoPointsError(f"{name}: no plottable rows for season {season}")
    return out, counts.get["skipped"]


def season_report(spark: SparkSession, root: str, name: str, *args, **settings) -> DataFrame:
    """The rows of :func:`season_report_and_skipped`."""
    return season_report_and_skipped(spark, root, name, *args, **settings)[0]


def qb_epa_cpoe(spark, root):
    return season_report(spark, root, "qb_epa_cpoe")


def qb_air_vs_yac(spark, root):
    return season_report(spark, root, "qb_air_vs_yac")


def rb_efficiency(spark, root):
    return season_report(spark, root, "rb_efficiency")


def wr_role_efficiency(spark, root):
    return season_report(spark, root, "wr_role_efficiency")


def te_role_efficiency(spark, root):
    return season_report(spark, root, "te_role_efficiency")


def team_epa(spark, root):
    return season_report(spark, root, "team_epa")


def team_success_rate(spark, root):
    return season_report(spark, root, "team_success_rate")


def offense_epa_vs_success(spark, root):
    return season_report(spark, root, "offense_epa_vs_success")


def defense_epa_vs_success(spark, root):
    return season_report(spark, root, "defense_epa_vs_success")


def drive_results(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root)["drive_results"]


def latest_completed_week(spark: SparkSession, root: str, season: int = CURRENT_SEASON) -> DataFrame:
    return reports.latest_completed_week(tables(spark, root)["dim_game"], season)


def weekly_charts(
    spark: SparkSession, root: str, season: int = CURRENT_SEASON,
    cutoffs: dict[str, float] | None = None, logo_dir: str | None = None,
) -> DataFrame:
    """All nine reports for one regular season with the subtitle's latest week.

    The gold tables the reports read are built first, once; the four team
    reports then share one read of the stored team season table.
    """
    t = tables(spark, root)
    t.materialize_tables(REPORT_INPUTS)
    points = reports.all_reports(t, [season], cutoffs, logo_dir)
    week = reports.latest_completed_week(t["dim_game"], season).collect()[0]["week"]
    out = points.drop("season").withColumn("through_week", F.lit(week).cast("int")).checkpoint(eager=True)
    reports.require_every_report(out, reports.REPORT_NAMES)
    return out


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """All nine reports for every season with regular-season team data."""
    t = tables(spark, root)
    t.materialize_tables(REPORT_INPUTS)
    points = reports.all_reports(t, None)
    return points.select("report", "season", "label_id", "label", "logo", "volume", "x", "y", "quadrant", "draw_order")


def report_audit(spark: SparkSession, root: str) -> DataFrame:
    """What became of every player and team that each report chose from, for all seasons."""
    t = tables(spark, root)
    t.materialize_tables(REPORT_INPUTS)
    return reports.report_audit(t)


# -- reconciliations and monitoring -----------------------------------------------

def row_accounting(spark: SparkSession, root: str) -> DataFrame:
    return checks.row_accounting(spark, tables(spark, root))


def league_balance(spark: SparkSession, root: str) -> DataFrame:
    return checks.league_balance(tables(spark, root)["agg_team_season"])


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return checks.snapshot_changes(spark.read.parquet(f"{root.rstrip('/')}/pbp.parquet"))


def reconcile_published_stats(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    nextgen = spark.read.parquet(f"{root.rstrip('/')}/nextgen_stats.parquet")
    return checks.reconcile_published_stats(nextgen, t["agg_player_game"], t["agg_player_season"])


def quarantine_alerts(spark: SparkSession, root: str, max_rise: float = 0.01) -> DataFrame:
    """Share of rejected rows in every snapshot landed, with jumps flagged."""
    return checks.quarantine_alerts(tables(spark, root), max_rise)


def team_season_history(spark: SparkSession, root: str) -> DataFrame:
    """Team season figures as they stood after every pull of plays."""
    t = tables(spark, root)
    histories = [t.raw(name) for name in ("pbp", "schedules", "teams")]
    specs = [replace(t.spec("plays"), derive=None), replace(t.spec("games"), derive=None), t.spec("teams")]
    return history.team_season_history(*histories, *specs)


def _player_links(t: FootballTables) -> DataFrame:
    return identity.link_player_ids(*(t.raw(name) for name in ("pfr_advstats", "players", "pbp", "participation")))


def link_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """The player that each id of the advanced stats stands for, by name and shared games."""
    return _player_links(tables(spark, root))


def player_season_profile(spark: SparkSession, root: str) -> DataFrame:
    """Play-based totals, advanced stats and tracking stats of every player season."""
    t = tables(spark, root)
    return identity.player_season_profile(
        t["agg_player_season"], t.raw("pfr_advstats"), t.raw("nextgen_stats"), _player_links(t)
    )


WIND_AND_POINTS = "SELECT game_id, wind, total FROM dim_game WHERE is_completed"


def scatter_points(
    spark: SparkSession, root: str, sql: str | None = None, x: str = "wind", y: str = "total",
    label: str | None = "game_id", on_top: str | None = "total", warehouse: str | None = None, **settings,
) -> DataFrame:
    """SQL over the published tables as scatter data; by default wind against points scored.

    ``warehouse`` is the folder of an earlier refresh, whose tables are read as they
    are. Without it, the tables that the SQL may name are published first. ``settings``
    go to :func:`downfield.operators.scatter.scatter_points`.
    """
    if warehouse is None and sql is None:
        warehouse = run_dir(spark, "scatter_points")
        store = TableStore(spark, f"{warehouse}/tables")
        store.publish([store.write_version("dim_game", tables(spark, root)["dim_game"])[1]])
    rows = sql_over_gold(spark, root, sql or WIND_AND_POINTS, {}, warehouse)
    return points_of(rows, x, y, label, on_top, **settings)


def sql_over_gold(
    spark: SparkSession,
    root: str,
    sql: str | None = None,
    args: dict | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run SQL with named parameters over the published clean and gold tables as views.

    ``warehouse`` is the folder of an earlier refresh, whose tables are read as
    they are. Without it, a refresh from ``root`` publishes them first.
    """
    if warehouse is None:
        warehouse = run_dir(spark, "sql_over_gold")
        raw = _raw(spark, root)
        refresh_all(spark, {n: raw(n) for n in ("pbp", "schedules", "players", "teams")}, warehouse)
    TableStore(spark, f"{warehouse}/tables").register_views()
    text = sql or (
        "SELECT s.season, s.team_id, d.team_abbr, s.games, s.off_epa_per_play, s.def_epa_per_play "
        "FROM agg_team_season s LEFT JOIN dim_team d ON d.team_id = s.team_id "
        "WHERE s.season_type = :season_type"
    )
    return spark.sql(text, args=args if args is not None else {"season_type": "REG"})


# -- previews, decisions and the landed history -------------------------------------

def pregame_form(spark: SparkSession, root: str, recent: int = 4) -> DataFrame:
    """Record, efficiency, form and rest of both teams before every game."""
    t = tables(spark, root)
    return previews.pregame_form(t["dim_game"], t["fact_play"], recent)


def fourth_down_decisions(spark: SparkSession, root: str, season: int = CURRENT_SEASON) -> DataFrame:
    """What each choice on the fourth downs of a season was worth, by earlier seasons."""
    return decisions.fourth_down_decisions(tables(spark, root)["fact_play"], season)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every landed table: NULLs, distinct values, range and proposed type."""
    read = prepare(spark).read
    return profile.profile_columns(spark, {n: read.parquet(f"{root.rstrip('/')}/{n}.parquet") for n in KNOWN_DATASETS})


def snapshot_history(spark: SparkSession, root: str, dataset: str = "pbp", target: str | None = None) -> DataFrame:
    """Write all snapshots of a landed table as versions of rows with validity dates.

    ``target`` is the folder to write (default: a new one). It keeps every landed column,
    so :func:`snapshots_as_of` can restore any past day from it. For plays, the
    result shows their keys and EPA.
    """
    target = target or f"{run_dir(spark, 'snapshot_history')}/{dataset}"
    landed = prepare(spark).read.parquet(f"{root.rstrip('/')}/{dataset}.parquet")
    versions = history.row_versions(landed, [] if dataset in WHOLE_TABLE else ["season"])
    versions.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    if dataset != "pbp":
        return written
    return written.select("season", "game_id", "play_id", "epa", "copies", "valid_from", "valid_to")


def snapshots_as_of(spark: SparkSession, folder: str, day: str) -> DataFrame:
    """The landed rows that were current on ``day``, from a folder of :func:`snapshot_history`."""
    return history.restore_snapshots(spark.read.parquet(folder), day)


# -- landing and bronze -------------------------------------------------------------

def _landed(spark: SparkSession, root: str, job: str, datasets: list[str]) -> tuple[str, dict]:
    work = run_dir(spark, job)
    raw = _raw(spark, root)
    for name in datasets:
        land_history(raw(name), f"{work}/landing", name)
    return work, ingest.bronze_tables(f"{work}/landing", work)


def _bronze_job(spark: SparkSession, root: str, dataset: str, columns: list[str] | None) -> DataFrame:
    _, bronze = _landed(spark, root, f"bronze_{dataset}", [dataset])
    ingest.ingest(spark, bronze, [dataset])
    table = ingest.read(spark, bronze[dataset])
    return table.select(*columns) if columns else table


BRONZE_PBP_COLUMNS = [
    "game_id", "play_id", "season", "week", "season_type", "game_date", "posteam", "defteam",
    "home_team", "away_team", "play_type", "desc", "down", "ydstogo", "yardline_100",
    "yards_gained", "pass", "rush", "two_point_attempt", "passer_player_id", "rusher_player_id",
    "receiver_player_id", "epa", "success", "drive_time_of_possession", "ingest_date",
    "source_file", "ingested_at", "_rescued_data",
]
LINEAGE_COLUMNS = ["source_file", "ingested_at", "_rescued_data"]
PARTICIPATION_COLUMNS = [
    "game_id", "play_id", "season", "possession_team", "offense_formation", "offense_personnel",
    "defenders_in_box", "defense_personnel", "number_of_pass_rushers", "offense_players",
    "defense_players", "n_offense", "n_defense", "time_to_throw", "was_pressure", "route",
    "defense_man_zone_type", "defense_coverage_type", "ingest_date",
]


def bronze_pbp(spark, root):
    return _bronze_job(spark, root, "pbp", BRONZE_PBP_COLUMNS)


def bronze_schedules(spark, root):
    return _bronze_job(spark, root, "schedules", SCHEDULE_COLUMNS + LINEAGE_COLUMNS)


def bronze_players(spark, root):
    return _bronze_job(spark, root, "players", PLAYER_COLUMNS + LINEAGE_COLUMNS)


def bronze_teams(spark, root):
    return _bronze_job(spark, root, "teams", TEAM_COLUMNS + LINEAGE_COLUMNS)


def bronze_participation(spark, root):
    return _bronze_job(spark, root, "participation", PARTICIPATION_COLUMNS + LINEAGE_COLUMNS)


def _variant_job(spark, root, dataset: str, counted: str) -> DataFrame:
    _, bronze = _landed(spark, root, f"bronze_{dataset}", [dataset])
    names = list(ingest.variant_tables(dataset, bronze))
    prefix = "nextgen" if dataset == "nextgen_stats" else "pfr"
    ingest.ingest(spark, bronze, [f"{prefix}_{n}" for n in names])
    return ingest.variant_summary(spark, dataset, bronze, counted)


def bronze_nextgen(spark, root):
    return _variant_job(spark, root, "nextgen_stats", "null_player_ids")


def bronze_pfr(spark, root):
    return _variant_job(spark, root, "pfr_advstats", "players")


def land_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each stat_type variant landed under its own prefix and loaded into its own table."""
    parts = []
    for dataset, counted in (("nextgen_stats", "null_player_ids"), ("pfr_advstats", "players")):
        summary = _variant_job(spark, root, dataset, counted)
        parts.append(summary.select(F.lit(dataset).alias("dataset"), "stat_type", "ingest_date", "rows"))
    return parts[0].unionByName(parts[1])


def land_snapshots(
    spark: SparkSession, root: str, ingest_date: str = LANDING_DATE,
    datasets: str | list[str] | None = None, seasons: str | None = None,
) -> DataFrame:
    """Land today's pull of each dataset; one row per dataset with attempts and rows."""
    work = run_dir(spark, "land_snapshots")
    results = landing.land_snapshots(_raw(spark, root), f"{work}/landing", ingest_date, datasets, seasons, CURRENT_SEASON)
    return landing.landing_summary(spark, results)


def ingest_audit(
    spark: SparkSession, root: str, request: str | list[str] | None = None, ingest_date: str = LANDING_DATE
) -> DataFrame:
    """Audit of a landing run over the requested datasets (default: every known one)."""
    work = run_dir(spark, "ingest_audit")
    req = request if request is not None else list(KNOWN_DATASETS)
    results = landing.land_snapshots(_raw(spark, root), f"{work}/landing", ingest_date, req, None, CURRENT_SEASON)
    return landing.ingest_audit(spark, results)


def backfill_history(
    spark: SparkSession, root: str, ingest_date: str = LANDING_DATE, target: str | None = None
) -> DataFrame:
    """Every season of every seasonal dataset landed at one ingest date.

    ``target`` is the folder to land in (default: a new one). A rerun into the
    same folder reports 0 rows for each season; a dataset that fails to land
    fails the run.
    """
    work = target or run_dir(spark, "backfill_history")
    datasets = ["pbp", "schedules", "participation", "nextgen_stats", "pfr_advstats"]
    results = landing.land_snapshots(_raw(spark, root), f"{work}/landing", ingest_date, datasets, "all", CURRENT_SEASON)
    failed = {r.dataset: r.error for r in results if r.error}
    if failed:
        raise RuntimeError(f"datasets that did not land: {failed}")
    rows = []
    for r in results:
        per: dict[int, int] = {}
        for part in r.parts:
            for season, n in part.seasons.items():
                per[season] = per.get(season, 0) + n
        rows.extend((r.dataset, s, n) for s, n in sorted(per.items()))
    return spark.createDataFrame(rows, "dataset string, season int, rows bigint")


def season_coverage(spark: SparkSession, root: str, request: str | None = "all") -> DataFrame:
    """Seasons each seasonal dataset pulls for ``request`` and whether its table holds them."""
    raw = _raw(spark, root)
    seasonal = ["pbp", "schedules", "participation", "nextgen_stats", "pfr_advstats"]
    return landing.season_coverage(
        spark, {d: raw(d) for d in seasonal}, {d: request for d in seasonal}, CURRENT_SEASON
    )


# -- refresh ----------------------------------------------------------------------

def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land, stream to bronze and rebuild every table; one row per table with its rows."""
    work = run_dir(spark, "full_refresh")
    raw = _raw(spark, root)
    return refresh_all(spark, {n: raw(n) for n in ("pbp", "schedules", "players", "teams")}, work)


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Warnings, quarantine reasons and rescued rows of a refresh in one table."""
    _, bronze = _landed(spark, root, "quality_summary", KNOWN_DATASETS)
    ingest.ingest(spark, bronze)
    t = FootballTables(ingest.bronze_source(spark, bronze))
    return checks.quality_summary(spark, t, ingest.rescued_by_table(spark, bronze))
