"""Refreshing every clean, quarantine, dimension, fact and aggregate table.

A refresh appends unread landed files to bronze, then brings the clean and gold
tables up to date in dependency order. Tables with a season are published season
by season, and only seasons whose sources changed are rebuilt. A rebuilt
season is replaced as a whole, which lets deletions in a newer snapshot
propagate. New versions are published together once all are complete; later
tables read the written copy, so no table is computed twice.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.plans import ingest
from downfield.plans.catalog import REFRESH_ORDER, FootballTables
from downfield.plans.gold import PLAYER_DISPLAY, ROLES, TEAM_DISPLAY
from downfield.sources.layout import land_history
from downfield.sources.store import WHOLE, TableStore, scope_of
from downfield.streaming.bronze import loaded_batches

# Raw datasets the clean and gold tables are built from.
REFRESH_DATASETS = ["pbp", "schedules", "players", "teams"]

# What each published table is built from: raw datasets (through bronze) and
# other tables. A table is rebuilt when anything upstream changed.
UPSTREAM = {
    "silver_teams": ["teams"],
    "teams_quarantine": ["teams"],
    "silver_players": ["players"],
    "players_quarantine": ["players"],
    "silver_plays": ["pbp", "silver_teams"],
    "plays_quarantine": ["pbp", "silver_teams"],
    "play_warnings": ["silver_plays"],
    "silver_games": ["schedules", "silver_teams"],
    "games_quarantine": ["schedules", "silver_teams"],
    "game_warnings": ["silver_games"],
    "dim_team": ["silver_teams", "silver_plays"],
    "dim_player": ["silver_players"],
    "dim_game": ["silver_games"],
    "fact_play": ["silver_plays"],
    "drive_results": ["fact_play"],
    "agg_player_game": ["fact_play", "dim_player", "dim_team"],
    "agg_team_game": ["fact_play", "dim_game", "dim_team"],
    "agg_player_season": ["agg_player_game", "dim_player", "dim_team"],
    "agg_team_season": ["agg_team_game", "dim_team"],
    "agg_qb_season": ["agg_player_season"],
    "agg_rb_season": ["agg_player_season"],
    "agg_wr_te_season": ["agg_player_season"],
}

WARNING_TABLES = ["play_warnings", "game_warnings"]


# Besides the tables that a refresh counts, SQL can query the drives and the warnings.
TABLES = [*REFRESH_ORDER, "drive_results", *WARNING_TABLES]

# A clean table and its quarantine come from one classification.
CLASSIFIED_TOGETHER = [
    ("silver_teams", "teams_quarantine"),
    ("silver_players", "players_quarantine"),
    ("silver_plays", "plays_quarantine"),
    ("silver_games", "games_quarantine"),
]

# Tables published as a whole; all others have a season and are published by it.
WHOLE_TABLES = [
    "silver_teams", "teams_quarantine", "silver_players", "players_quarantine",
    "dim_team", "dim_player", *WARNING_TABLES,
]

# Tables made row by row from stored ones, whose files hold few seasons each.
ROW_BY_ROW = ["silver_plays", "silver_games", "dim_game", "fact_play"]

# Datasets with a snapshot per season.
SEASONAL_DATASETS = ["pbp", "schedules"]

# Columns that season tables take from whole tables: a change elsewhere, such as a new
# team colour for the player tables, leaves them as they are. Season aggregates describe
# the same players and teams as the game tables below them, which tell of any change.
TEAM_CODES = ["team_abbr", "team_id"]
SHARED_COLUMNS = {
    "silver_plays": {"silver_teams": TEAM_CODES},
    "plays_quarantine": {"silver_teams": TEAM_CODES},
    "silver_games": {"silver_teams": TEAM_CODES},
    "games_quarantine": {"silver_teams": TEAM_CODES},
    "agg_player_game": {
        "dim_player": ["player_id", *(c for c in PLAYER_DISPLAY if c != "team_abbr")],
        "dim_team": TEAM_CODES,
    },
    "agg_team_game": {"dim_team": ["team_id", *TEAM_DISPLAY]},
}


def season_marks(bronze: DataFrame) -> dict[str, str]:
    """Scope of each season -> the newest snapshot that bronze holds of it, with its rows."""
    counts = bronze.groupBy(scope_of("season").alias("scope"), "ingest_date").count()
    newest = counts.groupBy("scope").agg(F.max(F.struct("ingest_date", "count")).alias("newest"))
    return {row["scope"]: f"{row['newest'][0]}/{row['newest'][1]}" for row in newest.collect()}


def _content(columns: list[str]) -> Column:
    """A digest of ``columns`` over all rows of a group, whatever their order."""
    row = F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))
    return F.struct(F.sum(row.cast("decimal(38,0)")), F.count("*")).cast("string")


def named_player_marks(plays: DataFrame, players: DataFrame, columns: list[str]) -> dict[str, str]:
    """Scope of each season -> a digest of the ``players`` that its plays name."""
    ids = F.explode(F.array(*(column for column, _, _ in ROLES.values())))
    named = plays.select(scope_of("season").alias("scope"), ids.alias("player_id")).distinct()
    marks = named.join(players.select(columns), "player_id").groupBy("scope").agg(_content(columns).alias("mark"))
    return {row["scope"]: row["mark"] for row in marks.collect()}


def _digest(parts: list[str]) -> str:
    return hashlib.sha256(";".join(parts).encode()).hexdigest()[:32]


class _Refresh:
    """One refresh: which scopes of which tables are stale, and their rebuilding."""

    def __init__(self, spark: SparkSession, source, store: TableStore, loaded: dict[str, int], seasons):
        self.spark, self.source, self.store, self.seasons = spark, source, store, seasons
        self.published = store.published()
        in_scope = "all" if seasons is None else ",".join(map(str, sorted(seasons)))
        # What each dataset or table is at: by season, or under WHOLE for all of it.
        self.marks = {name: {WHOLE: f"{in_scope}/{batches}"} for name, batches in loaded.items()}
        for name in SEASONAL_DATASETS:
            self.marks[name] |= season_marks(source(name))
        self.scopes = sorted(set().union(*(self.marks[name] for name in SEASONAL_DATASETS)) - {WHOLE})
        self.entries: dict[str, list[tuple]] = {}
        self.rebuilt: list[tuple] = []

    def _wanted(self, name: str) -> dict[str, str]:
        """The marks that the table's scopes should have."""
        if name in WHOLE_TABLES:
            return {WHOLE: _digest([self.marks[u][WHOLE] for u in UPSTREAM[name]])}
        in_scope = "all" if self.seasons is None else str(sorted(self.seasons))
        marks = [self.marks[u] for u in UPSTREAM[name] if u not in WHOLE_TABLES]
        marks += [self._shared_marks(name, u, columns) for u, columns in SHARED_COLUMNS.get(name, {}).items()]
        return {scope: _digest([in_scope, *(m.get(scope, "none") for m in marks)]) for scope in self.scopes}

    def _shared_marks(self, name: str, upstream: str, columns: list[str]) -> dict[str, str]:
        """Per season, the mark of what table ``name`` takes from a whole table."""
        rows = self.store.open(self.entries[upstream])
        if upstream == "dim_player":
            return named_player_marks(self.store.open(self.entries["fact_play"]), rows, columns)
        return dict.fromkeys(self.scopes, rows.agg(_content(columns)).first()[0])

    def _tables(self, name: str, scopes: list[str] | None) -> FootballTables:
        """A catalog that sees the written upstream tables, of some seasons only if given."""

        def source(dataset: str) -> DataFrame:
            rows = self.source(dataset)
            return rows if scopes is None or dataset not in SEASONAL_DATASETS else rows.where(scope_of("season").isin(scopes))

        tables = FootballTables(source, self.seasons)
        for upstream in UPSTREAM[name]:
            if upstream in self.entries:
                tables.put(upstream, self.store.open(self.entries[upstream], scopes))
        return tables

    def build(self, names: tuple[str, ...]) -> None:
        """Bring tables up to date that share a classification, or one table alone."""
        classified = None
        for name in names:
            wanted = self._wanted(name)
            old = {entry["scope"]: entry for entry in self.published.get(name, [])}
            stale = {scope: mark for scope, mark in wanted.items() if scope not in old or old[scope]["mark"] != mark}
            current = [tuple(entry) for scope, entry in old.items() if scope not in stale]
            if stale and name in WHOLE_TABLES:
                classified = classified or self._tables(name, None)
                _, entry = self.store.write_version(name, classified[name], stale[WHOLE])
                new = [entry]
            elif stale:
                # A quarantine reuses the verdicts of its clean table, stale in the same seasons.
                if classified is None or classified.built_for != sorted(stale):
                    classified = self._tables(name, sorted(stale))
                    classified.built_for = sorted(stale)
                new = self.store.write_scopes(name, classified[name], "season", stale, in_place=name in ROW_BY_ROW)
            else:
                new = []
            self.rebuilt += new
            self.entries[name] = current + new
            self.marks[name] = dict(wanted)
            self.marks[name][WHOLE] = _digest([f"{s}={m}" for s, m in sorted(wanted.items())])


def rebuild(
    spark: SparkSession, source, store: TableStore, loaded: dict[str, int], seasons: list[int] | None
) -> list[tuple[str, int]]:
    """Rebuild what has changed since the published versions; (table_name, rows) for all tables.

    Tables that don't need each other are written side by side. The new versions
    are published together at the end, so readers never see tables of two
    refreshes, and a run that stops earlier leaves the old ones with their old
    marks for the next run to replace.
    """
    refresh = _Refresh(spark, source, store, loaded, seasons)
    waiting = [*CLASSIFIED_TOGETHER, *((name,) for name in TABLES if name not in chain(*CLASSIFIED_TOGETHER))]
    with ThreadPoolExecutor(max_workers=4) as pool:
        while waiting:
            ready = [
                names for names in waiting
                if all(u in refresh.entries or u in names or u not in UPSTREAM for n in names for u in UPSTREAM[n])
            ]
            list(pool.map(refresh.build, ready))
            waiting = [names for names in waiting if names not in ready]
    store.publish(refresh.rebuilt)
    return [(name, sum(entry[5] for entry in refresh.entries[name])) for name in REFRESH_ORDER]


def refresh_from_landing(
    spark: SparkSession, landing: str, warehouse: str, seasons: list[int] | None = None
) -> DataFrame:
    """Append unread landed files to bronze, then rebuild the tables and seasons they affect.

    Whatever was built from the same snapshots, lookups and season scope stays. That
    also catches up after a run that loaded bronze but stopped before publishing.
    Game ids must not occur in two seasons, as seasons are judged apart.
    """
    bronze = ingest.bronze_tables(landing, warehouse)
    ingest.ingest(spark, bronze, REFRESH_DATASETS)
    loaded = {name: loaded_batches(spark, bronze[name]) for name in REFRESH_DATASETS}
    store = TableStore(spark, f"{warehouse}/tables")
    counts = rebuild(spark, ingest.bronze_source(spark, bronze), store, loaded, seasons)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def full_refresh(
    spark: SparkSession, raw: dict[str, DataFrame], warehouse: str, seasons: list[int] | None = None
) -> DataFrame:
    """Land a raw snapshot history, then refresh from it.

    ``raw`` maps each of pbp, schedules, players and teams to its history of
    snapshots (an ``ingest_date`` per row). Landing skips partitions that
    exist, so a second run on unchanged input lands nothing and bronze adds
    nothing, and the rebuilt tables are identical.
    """
    landing = f"{warehouse}/landing"
    for name in REFRESH_DATASETS:
        land_history(raw[name], landing, name)
    return refresh_from_landing(spark, landing, warehouse, seasons)
