"""Reconciliations and monitoring tables over the curated and gold tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.operators import quality
from downfield.operators.quality import REASONS
from downfield.operators.snapshots import latest_snapshot, previous_versions

# Clean tables, their raw dataset and snapshot scope.
CLEAN_TABLES = {
    "plays": ("pbp", ["season"], "silver_plays", "plays_quarantine"),
    "games": ("schedules", ["season"], "silver_games", "games_quarantine"),
    "players": ("players", [], "silver_players", "players_quarantine"),
    "teams": ("teams", [], "silver_teams", "teams_quarantine"),
}


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """One row with a count per quarantine reason (0 when absent)."""
    return quarantine.agg(
        *[F.count_if(F.col("quarantine_reason") == r).alias(r) for r in REASONS]
    )


def row_accounting(spark: SparkSession, tables) -> DataFrame:
    """Per clean table: newest-snapshot rows against clean plus quarantined rows."""
    parts = []
    for name, (dataset, per, clean, quarantine) in CLEAN_TABLES.items():
        snap = latest_snapshot(tables.raw(dataset), per).agg(F.count(F.lit(1)).alias("snapshot_rows"))
        kept = tables[clean].agg(F.count(F.lit(1)).alias("clean_rows"))
        rejected = reason_counts(tables[quarantine])
        # Three one-row aggregates side by side, joined on a constant key.
        parts.append(
            snap.withColumn("__k", F.lit(1))
            .join(kept.withColumn("__k", F.lit(1)), "__k")
            .join(rejected.withColumn("__k", F.lit(1)), "__k")
            .drop("__k")
            .select(F.lit(name).alias("table_name"), "snapshot_rows", "clean_rows", *REASONS)
        )
    out = reduce(lambda a, b: a.unionByName(b), parts)
    total = F.col("clean_rows") + F.col("missing_key") + F.col("duplicate_key") + F.col("failed_rule")
    return out.withColumn("balanced", total == F.col("snapshot_rows"))


def quarantine_alerts(tables, max_rise: float = 0.01) -> DataFrame:
    """The share of rejected rows in every snapshot landed, and whether it jumped.

    All snapshots of a table are classified at once, each by itself. ``alert`` is set
    where the share exceeds that of the same scope's snapshot before by more than
    ``max_rise``; before the first one, no rejected row is expected.
    """
    parts = []
    for name, (dataset, per, _, _) in CLEAN_TABLES.items():
        spec = tables.spec(name)
        rows = quality.apply_blanks(quality.drop_lineage(tables.raw(dataset)), spec.blanks)
        judged = quality.classify_rows(rows, spec, within=[*per, "ingest_date"])
        season = F.col("season") if per else F.lit(None)
        parts.append(
            judged.groupBy(season.cast("int").alias("season"), "ingest_date")
            .agg(
                F.count("*").alias("snapshot_rows"),
                *[F.count_if(F.col("quarantine_reason") == r).alias(r) for r in REASONS],
            )
            .select(F.lit(name).alias("table_name"), "*")
        )
    counts = reduce(lambda a, b: a.unionByName(b), parts)
    share = reduce(lambda a, b: a + b, map(F.col, REASONS)) / F.col("snapshot_rows")
    before = F.lag("rejected_share").over(Window.partitionBy("table_name", "season").orderBy("ingest_date"))
    shares = counts.withColumn("rejected_share", share).withColumn("previous_share", F.coalesce(before, F.lit(0.0)))
    return shares.withColumn("alert", F.col("rejected_share") - F.col("previous_share") > max_rise)


def league_balance(team_season: DataFrame) -> DataFrame:
    """Per season and season type: offense totals over all teams against defense totals."""
    pairs = [("off_plays", "def_plays"), ("off_epa", "def_epa"), ("off_yards", "def_yards"),
             ("off_turnovers", "def_takeaways")]
    sums = team_season.groupBy("season", "season_type").agg(
        *[F.sum(c).alias(c) for pair in pairs for c in pair]
    )
    exact = [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs if a != "off_epa"]
    epa_close = F.col("off_epa").eqNullSafe(F.col("def_epa")) | (
        F.abs(F.col("off_epa") - F.col("def_epa"))
        <= F.lit(1e-9) * F.greatest(F.abs(F.col("off_epa")), F.abs(F.col("def_epa")))
    )
    balanced = F.coalesce(reduce(lambda a, b: a & b, exact) & epa_close, F.lit(False))
    return sums.select(
        "season", "season_type", "off_plays", "def_plays", "off_epa", "def_epa",
        "off_yards", "def_yards", "off_turnovers", "def_takeaways", balanced.alias("balanced"),
    )


def snapshot_changes(pbp: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys added, deleted or revised by each season's newest pull against the one before.

    Rows of the two snapshots are compared as multisets: identical rows are
    grouped (with map-side combining, so many copies cost little) and counted
    per side; a key is revised when any of its row groups has different
    counts. NULLs compare equal to NULLs. Rows with a NULL key are ignored.
    """
    keys = keys or ["game_id", "play_id"]
    data = pbp.drop("_src_file", "_src_row").filter(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    )
    versions = previous_versions(data, ["season"])
    pair_rows = versions.collect()
    if not pair_rows:
        return data.sparkSession.createDataFrame(
            [], "season int, game_id string, play_id double, change string, old_rows bigint, "
                "new_rows bigint, old_ingest_date date, new_ingest_date date"
        )
    newest = F.create_map(*[x for r in pair_rows for x in (F.lit(r["season"]), F.lit(r["new_version"]))])
    before = F.create_map(*[x for r in pair_rows for x in (F.lit(r["season"]), F.lit(r["old_version"]))])
    side = (
        F.when(F.element_at(newest, F.col("season")) == F.col("ingest_date"), F.lit("new"))
        .when(F.element_at(before, F.col("season")) == F.col("ingest_date"), F.lit("old"))
    )
    tagged = data.withColumn("__side", side).filter(F.col("__side").isNotNull())
    values = [c for c in data.columns if c != "ingest_date"]
    groups = tagged.groupBy(*values).agg(
        F.count_if(F.col("__side") == "old").alias("__old"),
        F.count_if(F.col("__side") == "new").alias("__new"),
    )
    per_key = groups.groupBy("season", *keys).agg(
        F.sum("__old").alias("old_rows"),
        F.sum("__new").alias("new_rows"),
        F.max((F.col("__old") != F.col("__new")).cast("int")).alias("__differs"),
    )
    change = (
        F.when(F.col("old_rows") == 0, F.lit("added"))
        .when(F.col("new_rows") == 0, F.lit("deleted"))
        .when(F.col("__differs") == 1, F.lit("revised"))
    )
    dates = F.broadcast(versions)
    return (
        per_key.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .join(dates, "season", "inner")
        .select(
            "season", *keys, "change",
            F.col("old_rows").cast("bigint").alias("old_rows"),
            F.col("new_rows").cast("bigint").alias("new_rows"),
            F.col("old_version").alias("old_ingest_date"),
            F.col("new_version").alias("new_ingest_date"),
        )
    )


# Published tracking-stats measures and the player-game measure each is compared with.
PUBLISHED_MEASURES = {
    "passing": [("attempts", "attempts"), ("pass_yards", "passing_yards")],
    "rushing": [("rush_attempts", "carries"), ("rush_yards", "rushing_yards")],
    "receiving": [("targets", "targets"), ("receptions", "receptions")],
}


def reconcile_published_stats(nextgen: DataFrame, player_game: DataFrame, player_season: DataFrame) -> DataFrame:
    """Differences between our player totals and the published weekly tracking stats.

    Week 0 rows are season totals and compare with the season table; other
    weeks compare with the week's sum of game rows. Differences are reported,
    never corrected.
    """
    published = nextgen.drop("_src_file", "_src_row").filter(F.col("player_gsis_id").isNotNull()).distinct()
    stacked = []
    for stat_type, measures in PUBLISHED_MEASURES.items():
        for published_col, ours_col in measures:
            stacked.append(
                published.filter(F.col("stat_type") == stat_type).select(
                    "season", "season_type", F.col("week").cast("int").alias("week"),
                    F.col("player_gsis_id").alias("player_id"),
                    F.lit(published_col).alias("measure"),
                    F.lit(ours_col).alias("__ours_col"),
                    F.col(published_col).cast("bigint").alias("published"),
                )
            )
    pub = reduce(lambda a, b: a.unionByName(b), stacked).distinct()
    ours_cols = sorted({o for m in PUBLISHED_MEASURES.values() for _, o in m})

    def unpivot(df: DataFrame, week: F.Column) -> DataFrame:
        exprs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in ours_cols)
        return df.select("season", "season_type", week.alias("week"), "player_id", *ours_cols).selectExpr(
            "season", "season_type", "week", "player_id",
            f"stack({len(ours_cols)}, {exprs}) AS (__ours_col, ours)",
        )

    weekly = player_game.groupBy("season", "season_type", "week", "player_id").agg(
        *[F.sum(c).alias(c) for c in ours_cols]
    )
    ours = unpivot(weekly, F.col("week").cast("int")).unionByName(
        unpivot(player_season, F.lit(0).cast("int"))
    )
    keys = ["season", "season_type", "week", "player_id", "__ours_col"]
    joined = pub.join(ours, [pub[k].eqNullSafe(ours[k]) for k in keys], "left").select(
        *[pub[k] for k in keys], pub["measure"], pub["published"], ours["ours"]
    )
    diff = F.col("ours") - F.col("published")
    return joined.select(
        "season", "season_type", "week", "player_id", "measure", "published", "ours",
        diff.alias("diff"), F.coalesce(diff == 0, F.lit(False)).alias("matches"),
    )


def quality_summary(spark: SparkSession, tables, rescued: dict[str, int] | DataFrame) -> DataFrame:
    """Every data-quality signal of a refresh, by table, kind and check.

    ``rescued`` gives each bronze table's rows with rescued data, either as a
    mapping or as a DataFrame of (table_name, count).
    """
    parts = []
    for table, warnings in (("plays", "play_warnings"), ("games", "game_warnings")):
        w = tables[warnings]
        parts.append(w.select(F.lit(table).alias("table_name"), F.lit("warning").alias("kind"),
                              F.col("rule").alias("check_name"), F.col("violations").alias("count")))
    for table, (_, _, _, quarantine) in CLEAN_TABLES.items():
        counts = reason_counts(tables[quarantine])
        stacked = ", ".join(f"'{r}', `{r}`" for r in REASONS)
        parts.append(counts.selectExpr(
            f"'{table}' AS table_name", "'quarantine' AS kind",
            f"stack({len(REASONS)}, {stacked}) AS (check_name, count)",
        ))
    if isinstance(rescued, dict):
        rescued = spark.createDataFrame(list(rescued.items()), "table_name string, count bigint")
    parts.append(rescued.select("table_name", F.lit("rescue").alias("kind"),
                                F.lit("nothing_rescued").alias("check_name"), F.col("count").cast("bigint")))
    out = reduce(lambda a, b: a.unionByName(b), [p.withColumn("count", F.col("count").cast("bigint")) for p in parts])
    return out.withColumn("ok", F.col("count") == 0)
