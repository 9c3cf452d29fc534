"""Bronze tables of the football feed and their incremental loads.

Eleven bronze tables: pbp, schedules, players, teams and participation, the
three tracking-stats variants and the four advanced-stats variants, each a
separate stream with its own checkpoint reading only its own landed prefix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.sources.layout import PINNED_TYPES, VARIANT_COLUMNS, dataset_root
from downfield.streaming import bronze
from downfield.streaming.bronze import BronzeTable, read_bronze, run_bronze

PLAIN_BRONZE = ["pbp", "schedules", "players", "teams", "participation"]


def bronze_tables(landing: str, warehouse: str) -> dict[str, BronzeTable]:
    """Every bronze table, keyed by name (``nextgen_passing``, ``pfr_def``, ...)."""
    out = {}
    for dataset in PLAIN_BRONZE:
        out[dataset] = BronzeTable(
            dataset, dataset_root(landing, dataset), f"{warehouse}/bronze/{dataset}",
            f"{warehouse}/_checkpoints/bronze_{dataset}", PINNED_TYPES.get(dataset),
        )
    for dataset, prefix in (("nextgen_stats", "nextgen"), ("pfr_advstats", "pfr")):
        for stat_type in VARIANT_COLUMNS[dataset]:
            name = f"{prefix}_{stat_type}"
            out[name] = BronzeTable(
                name, dataset_root(landing, dataset, stat_type), f"{warehouse}/bronze/{name}",
                f"{warehouse}/_checkpoints/bronze_{name}",
            )
    return out


def variant_tables(dataset: str, tables: dict[str, BronzeTable]) -> dict[str, BronzeTable]:
    prefix = "nextgen" if dataset == "nextgen_stats" else "pfr"
    return {t: tables[f"{prefix}_{t}"] for t in VARIANT_COLUMNS[dataset]}


def ingest(spark: SparkSession, tables: dict[str, BronzeTable], names: list[str] | None = None) -> dict[str, int]:
    """Run each named bronze stream until no unread file is left.

    Returns, per table, the number of files appended by this run.
    """
    return {name: run_bronze(spark, tables[name]) for name in names or list(tables)}


def load_log(spark: SparkSession, tables: dict[str, BronzeTable]) -> DataFrame:
    """Every load of every bronze table with its rows and the ``nothing_rescued`` warning."""
    return reduce(lambda a, b: a.union(b), [bronze.load_log(spark, table) for table in tables.values()])


def read(spark: SparkSession, table: BronzeTable) -> DataFrame:
    return read_bronze(spark, table)


def bronze_source(spark: SparkSession, tables: dict[str, BronzeTable]):
    """A raw-table source for :class:`FootballTables` reading bronze with file positions.

    Positions (file and row index) tell exact copies apart when ranking.
    """

    def source(name: str) -> DataFrame:
        return read_bronze(spark, tables[name], positions=True)

    return source


def variant_summary(spark: SparkSession, dataset: str, tables: dict[str, BronzeTable], counted: str) -> DataFrame:
    """Per variant and ingest date: rows appended, a per-dataset count, rescued rows.

    ``counted`` is ``null_player_ids`` (tracking stats) or ``players``
    (advanced stats: distinct player ids).
    """
    parts = []
    for stat_type, table in variant_tables(dataset, tables).items():
        b = read_bronze(spark, table)
        if counted == "null_player_ids":
            measure = F.count_if(F.col("player_gsis_id").isNull()).alias(counted)
        else:
            measure = F.count_distinct("pfr_player_id").alias(counted)
        parts.append(
            b.groupBy("ingest_date").agg(
                F.count(F.lit(1)).alias("rows"),
                measure,
                F.count_if(F.col("_rescued_data").isNotNull()).alias("rescued_rows"),
            ).select(F.lit(stat_type).alias("stat_type"), "ingest_date", "rows", counted, "rescued_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rescued_by_table(spark: SparkSession, tables: dict[str, BronzeTable]) -> DataFrame:
    """(table_name, count) of rows with rescued data for every bronze table."""
    parts = [
        read_bronze(spark, t).agg(F.count_if(F.col("_rescued_data").isNotNull()).alias("count"))
        .select(F.lit(name).alias("table_name"), "count")
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
