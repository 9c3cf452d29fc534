"""Selecting the newest snapshot of a table.

Each snapshot is complete, so the newest one per scope (a season, or the whole
table) is the truth and rows missing from it were deleted upstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.operators.lookups import broadcast_if_small

# Up to this many snapshot scopes the choice becomes a plain filter, which
# Spark pushes into the scan and uses to prune partitions.
INLINE_SCOPE_LIMIT = 512


def newest_versions(df: DataFrame, per: list[str], version: str = "ingest_date") -> DataFrame:
    """One row per scope value with its greatest version (NULL scope is a group)."""
    return df.groupBy(*per).agg(F.max(version).alias(version))


def _newest_filter(rows, per: list[str], version: str) -> Column:
    """A predicate keeping rows at their scope's newest version.

    A coarse ``version IN (...)`` term reaches the Parquet scan and prunes
    snapshots that are nobody's newest; the exact test looks the scope up in
    a literal map (one expression, whatever the number of scopes).
    """
    versions = sorted({r[version] for r in rows})
    coarse = F.col(version).isin(versions)
    if not per:
        return F.col(version) == F.lit(rows[0][version])
    if len(per) == 1:
        key = F.col(per[0])
        with_key = [r for r in rows if r[per[0]] is not None]
        null_rows = [r for r in rows if r[per[0]] is None]
        exact = F.lit(False)
        if with_key:
            pairs = [x for r in with_key for x in (F.lit(r[per[0]]), F.lit(r[version]))]
            exact = F.coalesce(F.element_at(F.create_map(*pairs), key) == F.col(version), F.lit(False))
        if null_rows:
            exact = exact | (key.isNull() & (F.col(version) == F.lit(null_rows[0][version])))
        return coarse & exact
    scope = F.to_json(F.struct(*[F.col(c) for c in per]))
    pairs = []
    for r in rows:
        pairs += [F.to_json(F.struct(*[F.lit(r[c]).alias(c) for c in per])), F.lit(r[version])]
    return coarse & F.coalesce(F.element_at(F.create_map(*pairs), scope) == F.col(version), F.lit(False))


def latest_snapshot(df: DataFrame, per: list[str], version: str = "ingest_date") -> DataFrame:
    """Rows of ``df`` at the newest ``version`` of their ``per`` scope.

    ``per = []`` keeps the newest snapshot of the whole table. The newest
    versions are found with a narrow aggregate over the scope and version
    columns only. When there are few scopes they are applied as a filter that
    reaches the Parquet scan (partition pruning on a landed tree); otherwise
    as a semi join, broadcast once its size has been checked.
    """
    latest = newest_versions(df, per, version)
    rows = latest.limit(INLINE_SCOPE_LIMIT + 1).collect()
    if len(rows) <= INLINE_SCOPE_LIMIT:
        if not rows:
            return df.limit(0)
        return df.filter(_newest_filter(rows, per, version))
    side = broadcast_if_small(latest)
    cond = [df[c].eqNullSafe(side[c]) for c in per] + [df[version] == side[version]]
    return df.join(side, cond, "left_semi")


def previous_versions(df: DataFrame, per: list[str], version: str = "ingest_date") -> DataFrame:
    """Per scope with at least two versions: the newest and the one before it.

    Columns: the scope columns, ``new_version`` and ``old_version``. The input
    is reduced to distinct (scope, version) pairs first, so the window sees
    one row per snapshot, never per data row.
    """
    from pyspark.sql import Window

    scope = per or ["_whole_table"]
    if not per:
        df = df.withColumn("_whole_table", F.lit(0))
    pairs = df.select(*scope, version).distinct()
    w = Window.partitionBy(*scope).orderBy(F.col(version).desc())
    ranked = pairs.withColumn("_n", F.row_number().over(w))
    # Pivot the first two versions of each scope onto one row.
    two = ranked.filter("_n <= 2").groupBy(*scope).agg(
        F.max(F.when(F.col("_n") == 1, F.col(version))).alias("new_version"),
        F.max(F.when(F.col("_n") == 2, F.col(version))).alias("old_version"),
    )
    return two.filter(F.col("old_version").isNotNull()).select(*per, "new_version", "old_version")
