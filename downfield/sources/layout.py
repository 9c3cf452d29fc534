"""The landed snapshot layout and landing a pull.

Layout, coarsest first, so every snapshot of a season sits together and
season filters prune directories:

    <root>/<dataset>/season=<S>/ingest_date=<D>/part-*.parquet
    <root>/<dataset>/stat_type=<T>/season=<S>/ingest_date=<D>/part-*.parquet
    <root>/<dataset>/ingest_date=<D>/part-*.parquet          (whole tables)

A partition that already exists is never rewritten: the first write of a day
wins and a rerun adds nothing. An empty pull writes nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from downfield.sources.store import path_exists

# Seasonal datasets: first season with data and how many seasons the newest
# available one trails the current season.
SEASONAL = {
    "pbp": (1999, 0),
    "schedules": (1999, 0),
    "participation": (2016, 1),
    "nextgen_stats": (2016, 0),
    "pfr_advstats": (2018, 0),
}

# Datasets snapshotted as a whole table.
WHOLE_TABLE = ["players", "teams"]

KNOWN_DATASETS = ["pbp", "schedules", "players", "teams", "participation", "nextgen_stats", "pfr_advstats"]

# Landed by default; participation changes once a year and is asked for by name.
DEFAULT_DATASETS = ["pbp", "schedules", "players", "teams", "nextgen_stats", "pfr_advstats"]

# Columns shared by every variant of the per-player stats datasets.
VARIANT_SHARED = {
    "nextgen_stats": [
        "season", "season_type", "week", "player_display_name", "player_position", "team_abbr",
        "player_gsis_id", "player_first_name", "player_last_name", "player_jersey_number",
        "player_short_name",
    ],
    "pfr_advstats": [
        "game_id", "pfr_game_id", "season", "week", "game_type", "team", "opponent",
        "pfr_player_name", "pfr_player_id",
    ],
}

# Each variant's own columns, as the feed defines them.
VARIANT_COLUMNS = {
    "nextgen_stats": {
        "passing": [
            "avg_time_to_throw", "avg_completed_air_yards", "aggressiveness", "attempts",
            "pass_yards", "completion_percentage_above_expectation",
        ],
        "rushing": [
            "efficiency", "percent_attempts_gte_eight_defenders", "avg_time_to_los",
            "rush_attempts", "rush_yards", "rush_yards_over_expected",
        ],
        "receiving": [
            "avg_cushion", "avg_separation", "percent_share_of_intended_air_yards",
            "receptions", "targets", "avg_yac_above_expectation",
        ],
    },
    "pfr_advstats": {
        "pass": [
            "passing_drops", "passing_drop_pct", "passing_bad_throws", "passing_bad_throw_pct",
            "times_sacked", "times_blitzed", "times_hurried", "times_hit", "times_pressured",
            "times_pressured_pct",
        ],
        "rush": [
            "carries", "rushing_yards_before_contact", "rushing_yards_before_contact_avg",
            "rushing_yards_after_contact", "rushing_yards_after_contact_avg",
            "rushing_broken_tackles",
        ],
        "rec": [
            "receiving_broken_tackles", "receiving_drop", "receiving_drop_pct", "receiving_int",
            "receiving_rat",
        ],
        "def": [
            "def_ints", "def_targets", "def_completions_allowed", "def_completion_pct",
            "def_yards_allowed", "def_receiving_td_allowed", "def_times_blitzed",
            "def_times_hurried", "def_sacks", "def_pressures", "def_tackles_combined",
            "def_missed_tackles",
        ],
    },
}

# Columns whose type drifts between seasons of the feed, and the one type
# every landed snapshot uses.
PINNED_TYPES = {
    "participation": {"play_id": "bigint"},
    "pbp": {"goal_to_go": "double", "xyac_median_yardage": "double"},
}

_PART = re.compile(r"/(stat_type|season|ingest_date)=([^/]+)")


def pin_types(df: DataFrame, dataset: str) -> DataFrame:
    """Cast the dataset's drifting columns to their declared types; others untouched."""
    casts = {c: F.col(c).cast(t) for c, t in PINNED_TYPES.get(dataset, {}).items() if c in df.columns}
    return df.withColumns(casts) if casts else df


def variant_columns(dataset: str, stat_type: str) -> list[str]:
    """The shared columns followed by the variant's own columns."""
    return [*VARIANT_SHARED[dataset], *VARIANT_COLUMNS[dataset][stat_type]]


def dataset_root(root: str, dataset: str, stat_type: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{dataset}"
    return f"{base}/stat_type={stat_type}" if stat_type else base


def existing_partitions(spark: SparkSession, path: str) -> set[tuple[str | None, str | None]]:
    """(season, ingest_date) pairs already landed below ``path`` (text values).

    Lists the files Spark would read; a missing folder has none. A listing that
    fails raises: taking it for an empty folder would land everything again.
    """
    if not path_exists(spark, path):
        return set()
    files = spark.read.schema("season int").parquet(path).inputFiles()
    found = set()
    for f in files:
        parts = dict(_PART.findall(f))
        found.add((parts.get("season"), parts.get("ingest_date")))
    return found


@dataclass
class LandedPart:
    dataset: str
    stat_type: str | None
    attempts: int
    rows: int
    seasons: dict[int, int]


def _pair_key(season, ingest_date):
    """``<season>|<ingest_date>`` text, with an empty season for whole tables."""
    return F.concat(F.coalesce(season.cast("string"), F.lit("")), F.lit("|"), ingest_date.cast("string"))


def _write_new(df: DataFrame, path: str, seasonal: bool, name: str) -> tuple[int, dict[int, int]]:
    """Append the (season, ingest_date) partitions of ``df`` that do not exist yet.

    ``df`` carries ``ingest_date`` (and ``season`` when seasonal). Returns the
    rows written and, for seasonal data, rows per season. The row count is
    observed during the write itself; per-season counts read only the new
    partitions' footers.
    """
    spark = df.sparkSession
    have = existing_partitions(spark, path)
    season = F.col("season") if seasonal else F.lit(None)
    taken = sorted(f"{s if seasonal and s is not None else ''}|{d}" for s, d in have)
    fresh = df.filter(~_pair_key(season, F.col("ingest_date")).isin(taken)) if taken else df
    obs = Observation(f"land_{name}")
    observed = fresh.observe(obs, F.count(F.lit(1)).alias("rows"))
    parts = ["season", "ingest_date"] if seasonal else ["ingest_date"]
    observed.write.mode("append").partitionBy(*parts).parquet(path)
    rows = int(obs.get.get("rows", 0) or 0)
    per_season = {int(s): 0 for s, _ in have if s and s.isdigit()} if seasonal else {}
    if seasonal and rows:
        written = spark.read.option("basePath", path).parquet(path)
        if taken:
            written = written.filter(~_pair_key(F.col("season"), F.col("ingest_date")).isin(taken))
        counts = written.groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()
        per_season |= {r["season"]: r["n"] for r in counts}
    return rows, per_season


def todays_pull(raw: DataFrame, dataset: str, seasons: list[int] | None) -> DataFrame:
    """The newest snapshot per season (or of the whole table) within ``seasons``."""
    from downfield.operators.snapshots import latest_snapshot

    if dataset in SEASONAL:
        scoped = raw if seasons is None else raw.filter(F.col("season").isin(list(seasons)))
        pull = latest_snapshot(scoped, ["season"])
    else:
        pull = latest_snapshot(raw, [])
    keep = [c for c in pull.columns if c not in ("ingest_date", "_src_file", "_src_row")]
    return pull.select(*keep)


def land_pull(
    pull: DataFrame, root: str, dataset: str, ingest_date: str | None, seasons: list[int] | None = None
) -> list[LandedPart]:
    """Land one dataset's pull at ``ingest_date``; one entry per variant (or one).

    A pull that already carries ``ingest_date`` keeps it (a history of
    snapshots). ``seasons`` is the resolved season list, used to count attempts.
    """
    pinned = pin_types(pull, dataset)
    if "ingest_date" not in pinned.columns:
        pinned = pinned.withColumn("ingest_date", F.lit(ingest_date).cast("date"))
    seasonal = dataset in SEASONAL
    attempts = len(seasons) if seasonal and seasons is not None else 1
    out = []
    if dataset in VARIANT_COLUMNS:
        for stat_type in VARIANT_COLUMNS[dataset]:
            cols = [c for c in variant_columns(dataset, stat_type) if c in pinned.columns]
            part = pinned.filter(F.col("stat_type") == stat_type).select(*cols, "ingest_date")
            target = dataset_root(root, dataset, stat_type)
            rows, per = _write_new(part, target, True, f"{dataset}_{stat_type}")
            out.append(LandedPart(dataset, stat_type, attempts, rows, per))
        return out
    rows, per = _write_new(pinned, dataset_root(root, dataset), seasonal, dataset)
    out.append(LandedPart(dataset, None, attempts, rows, per))
    return out


def land_history(raw: DataFrame, root: str, dataset: str) -> list[LandedPart]:
    """Land every snapshot of a raw history table at its own ingest date, in one write.

    The history holds many snapshots, each named by ``ingest_date``; each goes
    to its own partition as if it had been pulled that day. Existing
    partitions are left untouched.
    """
    data = raw.drop("_src_file", "_src_row")
    return land_pull(data, root, dataset, ingest_date=None)


def scan_landed(spark: SparkSession, root: str, dataset: str, stat_type: str | None = None) -> DataFrame:
    """Read a landed tree, taking ``season`` and ``ingest_date`` from the path."""
    path = dataset_root(root, dataset, stat_type)
    return spark.read.option("basePath", path).parquet(path)
