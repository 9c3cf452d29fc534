"""The football tables as one lazily built, optionally materialized set.

``FootballTables`` builds each clean, quarantine, dimension, fact and
aggregate table on first use from the tables it depends on. Nothing runs
until a result is needed, so a single report pulls in only the plan it
needs and Catalyst prunes columns and pushes filters end to end. A refresh
materializes the tables in dependency order and swaps each written table in,
so later tables read the written copy instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.operators import quality
from downfield.plans import gold, silver
from downfield.plans.personnel import participation_spec
from downfield.session import prepare

# Raw datasets of the feed.
RAW_DATASETS = ["pbp", "schedules", "players", "teams", "participation", "nextgen_stats", "pfr_advstats"]

# Tables a refresh writes, in dependency order: teams before plays and
# games, dimensions and fact before game grain, game grain before season
# grain and the position views.
REFRESH_ORDER = [
    "silver_teams", "teams_quarantine",
    "silver_players", "players_quarantine",
    "silver_plays", "plays_quarantine",
    "silver_games", "games_quarantine",
    "dim_team", "dim_player", "dim_game", "fact_play",
    "agg_player_game", "agg_team_game",
    "agg_player_season", "agg_team_season",
    "agg_qb_season", "agg_rb_season", "agg_wr_te_season",
]


def read_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table plus hidden ``_src_file``/``_src_row`` file positions.

    The positions tell exact copies apart when copies of a key are ranked.
    The session gets the settings the football plans need (see
    :func:`downfield.session.prepare`).
    """
    prepare(spark, wide_tables=True)
    df = spark.read.parquet(path)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )


class FootballTables:
    """Clean and gold football tables over one set of raw snapshot tables.

    ``source(name)`` returns the raw (or bronze) rows of a dataset, with an
    ``ingest_date`` column naming each row's snapshot. ``seasons`` limits the
    gold tables to the listed seasons (``None`` keeps all).
    """

    def __init__(
        self, source: Callable[[str], DataFrame], seasons: list[int] | None = None, materialize: bool = True
    ):
        self._source = source
        self.seasons = seasons
        self.materialize = materialize
        # The scopes that a refresh built this catalog for.
        self.built_for: list[str] | None = None
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, seasons: list[int] | None = None) -> "FootballTables":
        """Raw tables stored as ``<root>/<dataset>.parquet``."""
        return cls(lambda name: read_with_positions(spark, f"{root.rstrip('/')}/{name}.parquet"), seasons)

    def raw(self, name: str) -> DataFrame:
        return self._source(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            build = getattr(self, f"_build_{name}", None)
            if build is None:
                raise KeyError(f"unknown table {name!r}")
            self._tables[name] = build()
        return self._tables[name]

    def materialize_tables(self, names: list[str]) -> None:
        """Compute the named tables once and cut their lineage.

        Each is checkpointed to the session's reliable checkpoint folder, in
        the order given, so tables built afterwards (and every branch of a
        multi-report plan) read the stored copy instead of recomputing it.
        """
        for name in names:
            self._tables[name] = self[name].checkpoint(eager=True)

    def put(self, name: str, df: DataFrame) -> None:
        """Replace a table, for example by its materialized copy."""
        self._tables[name] = df

    def view_names(self) -> list[str]:
        return list(REFRESH_ORDER)

    # -- clean tables --------------------------------------------------------

    def _classified(self, name: str, dataset: str, spec: quality.CurationSpec) -> DataFrame:
        """The ranked, classified newest snapshot of one table, judged once.

        Every clean, quarantine and gold table of a dataset reads this one
        classification. With ``materialize`` its verdicts are stored on first use
        (see :func:`downfield.operators.quality.classify_once`), so a plan that
        reaches it through several branches ranks the snapshot once and still
        reads only the columns it needs.
        """
        key = f"__classified_{name}"
        if key not in self._tables:
            judge = quality.classify_once if self.materialize else quality.classify
            self._tables[key] = judge(self.raw(dataset), spec)
        return self._tables[key]

    def spec(self, kind: str) -> quality.CurationSpec:
        """The rules of the clean plays, games, players or teams."""
        own = {"players": silver.PLAYERS_SPEC, "teams": silver.TEAMS_SPEC}
        return own.get(kind) or getattr(self, f"_{kind}_spec")()

    def _plays_spec(self) -> quality.CurationSpec:
        return silver.plays_spec(self["silver_teams"])

    def _games_spec(self) -> quality.CurationSpec:
        return silver.games_spec(self["silver_teams"])

    def _build_silver_teams(self):
        return quality.clean_rows(self._classified("teams", "teams", silver.TEAMS_SPEC), silver.TEAMS_SPEC)

    def _build_teams_quarantine(self):
        return quality.quarantine_rows(self._classified("teams", "teams", silver.TEAMS_SPEC))

    def _build_silver_players(self):
        return quality.clean_rows(self._classified("players", "players", silver.PLAYERS_SPEC), silver.PLAYERS_SPEC)

    def _build_players_quarantine(self):
        return quality.quarantine_rows(self._classified("players", "players", silver.PLAYERS_SPEC))

    def _build_silver_plays(self):
        spec = self._plays_spec()
        return quality.clean_rows(self._classified("plays", "pbp", spec), spec)

    def _build_plays_quarantine(self):
        return quality.quarantine_rows(self._classified("plays", "pbp", self._plays_spec()))

    def _build_play_warnings(self):
        return quality.warning_counts(self["silver_plays"], silver.PLAY_WARNINGS)

    def _build_silver_games(self):
        spec = self._games_spec()
        return quality.clean_rows(self._classified("games", "schedules", spec), spec)

    def _build_games_quarantine(self):
        return quality.quarantine_rows(self._classified("games", "schedules", self._games_spec()))

    def _build_game_warnings(self):
        return quality.warning_counts(self["silver_games"], silver.GAME_WARNINGS)

    def _build_silver_participation(self):
        spec = participation_spec(self["silver_teams"])
        return quality.clean_rows(self._classified("participation", "participation", spec), spec)

    # -- gold tables ---------------------------------------------------------

    def _build_dim_team(self):
        # One row per franchise, joined by nearly every gold table (twice by
        # the team tables): stored once rather than re-derived in each plan.
        dim = gold.dim_team(self["silver_teams"], self["silver_plays"], self.seasons)
        return dim.checkpoint(eager=True) if self.materialize else dim

    def _build_dim_player(self):
        return gold.dim_player(self["silver_players"])

    def _build_dim_game(self):
        return gold.dim_game(self["silver_games"], self.seasons)

    def _build_fact_play(self):
        return gold.fact_play(self["silver_plays"], self.seasons)

    def _build_drive_results(self):
        return gold.drive_results(self["fact_play"])

    def _build_agg_player_game(self):
        return gold.agg_player_game(self["fact_play"], self["dim_player"], self["dim_team"])

    def _build_agg_player_season(self):
        return gold.agg_player_season(self["agg_player_game"], self["dim_player"], self["dim_team"])

    def _build_agg_qb_season(self):
        return gold.position_view(self["agg_player_season"], "agg_qb_season")

    def _build_agg_rb_season(self):
        return gold.position_view(self["agg_player_season"], "agg_rb_season")

    def _build_agg_wr_te_season(self):
        return gold.position_view(self["agg_player_season"], "agg_wr_te_season")

    def _build_agg_team_game(self):
        return gold.agg_team_game(self["fact_play"], self["dim_game"], self["dim_team"])

    def _build_agg_team_season(self):
        return gold.agg_team_season(self["agg_team_game"], self["dim_team"])
