"""Numbering the copies of a key, robust to hot keys.

Each row gets ``key_rank``: its position among the rows sharing its key
(NULLs alike), 1 for the winner. The order is by a hash of the row's values,
so the winner depends only on the data: a clean table and its quarantine
computed separately, or a table rebuilt from differently laid-out files,
always agree on it.

A plain ``row_number()`` over ``partitionBy(keys)`` sends every copy of a key
to one task; one key holding a third of the data (all NULL keys, say) would
stall the job. Here the wide rows are numbered within (key, content bucket,
content hash, copy bucket) groups, so distinct contents spread by their hash
and exact copies spread by their position; a group's starting offset comes
from narrow counts, and only repeated keys have a nonzero offset to join
back. The wide rows are shuffled once, as a plain window would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.operators.lookups import BROADCAST_NUMBER_LIMIT, broadcast_if_small

DEFAULT_BUCKETS = 16

# Rows of one key that a single task may sort.
SORTED_COPIES = 50_000


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Left join on ``cols`` treating NULL as equal to NULL."""
    renamed = right.select(
        *[F.col(c).alias(f"__r_{i}") for i, c in enumerate(cols)],
        *[c for c in right.columns if c not in cols],
    )
    cond = [F.col(c).eqNullSafe(F.col(f"__r_{i}")) for i, c in enumerate(cols)]
    out = left.join(renamed, cond, "left")
    return out.drop(*[f"__r_{i}" for i in range(len(cols))])


def rank_copies(
    df: DataFrame,
    keys: list[str],
    content: list[str] | None = None,
    tiebreak: list[str] | None = None,
    rank_col: str = "key_rank",
    buckets: int = DEFAULT_BUCKETS,
    most_copies: int | None = None,
) -> DataFrame:
    """``df`` plus ``rank_col``: 1..n over the rows of each key.

    Copies are ordered by a hash of ``content`` (default: every column except
    ``tiebreak``), so which copy wins depends only on the rows' values, never
    on how the input happens to be split into files. ``tiebreak`` optionally
    names columns that identify each row, such as a file position; they only
    order exact copies, whose order does not change any output, and spread
    them over buckets.

    Rows are grouped by (key, content bucket, content hash, copy bucket).
    Each group numbers its rows locally; its offset is the number of rows of
    the same key in earlier groups. Offsets come from two narrow steps: rows
    per (key, content bucket), summed over earlier content buckets (at most
    ``buckets`` rows per key), plus rows of earlier groups within the same
    content bucket. Only nonzero offsets, which exist only for repeated keys,
    are joined back to the wide rows.

    Where no key has more than :data:`SORTED_COPIES` rows, as ``most_copies`` may
    tell, each key is simply sorted, which gives the same ranks.
    """
    tiebreak = list(tiebreak or [])
    content = list(content or [c for c in df.columns if c not in tiebreak])
    # The hash skips NULLs, so where they lie is hashed beside the values.
    digest = F.xxhash64(*[F.col(c) for c in content], F.array(*[F.col(c).isNull() for c in content]))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(buckets)) if tiebreak else F.lit(0)
    staged = df.withColumns({"__h": digest}).withColumns({
        "__hb": F.pmod(F.col("__h"), F.lit(buckets)).cast("int"),
        "__pb": spread.cast("int"),
    })
    group = [*keys, "__hb", "__h", "__pb"]
    if most_copies is not None and most_copies <= SORTED_COPIES:
        whole = Window.partitionBy(*keys).orderBy("__hb", "__h", "__pb", *tiebreak)
        return staged.withColumn(rank_col, F.row_number().over(whole)).drop("__h", "__hb", "__pb")
    local = staged.withColumn(
        "__local",
        F.row_number().over(Window.partitionBy(*group).orderBy(*[F.col(c) for c in tiebreak] or [F.lit(0)])),
    )
    sizes = staged.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.unboundedPreceding, -1
    within = sizes.withColumn(
        "__within",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy(*keys, "__hb").orderBy("__h", "__pb").rowsBetween(*earlier)
            ),
            F.lit(0),
        ),
    )
    per_bucket = sizes.groupBy(*keys, "__hb").agg(F.sum("__n").alias("__bn"))
    before = per_bucket.withColumn(
        "__before",
        F.coalesce(F.sum("__bn").over(Window.partitionBy(*keys).orderBy("__hb").rowsBetween(*earlier)), F.lit(0)),
    ).drop("__bn")
    offsets = (
        _null_safe_join(within, before, [*keys, "__hb"])
        .select(*group, (F.col("__within") + F.col("__before")).alias("__offset"))
        .filter(F.col("__offset") > 0)
    )
    ranked = _null_safe_join(local, broadcast_if_small(offsets), group)
    position = F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")
    return ranked.withColumn(rank_col, position.cast("int")).drop(
        "__h", "__hb", "__pb", "__local", "__offset"
    )


def rank_by_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    tiebreak: list[str] | None = None,
    rank_col: str = "key_rank",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``df`` plus ``rank_col``: 1..n within each key by ascending ``order``, NULLs first.

    Rows alike in key and order are spread over buckets by ``tiebreak`` (default:
    every column) and numbered there. Where a bucket starts comes from a running
    sum over counts, which has a row per distinct order value and bucket of a
    key, however many copies the key has.
    """
    tiebreak = list(tiebreak or df.columns)
    staged = df.withColumn("__pb", F.pmod(F.xxhash64(*tiebreak), F.lit(buckets)))
    group = [*dict.fromkeys([*keys, *order]), "__pb"]
    ascending = [F.col(c).asc_nulls_first() for c in [*order, "__pb"]]
    earlier = Window.partitionBy(*keys).orderBy(*ascending).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        staged.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(*group, F.sum("__n").over(earlier).alias("__offset"))
        .where("__offset > 0")
    )
    local = staged.withColumn("__local", F.row_number().over(Window.partitionBy(*group).orderBy(*tiebreak)))
    position = F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")
    ranked = _null_safe_join(local, starts, group).withColumn(rank_col, position.cast("int"))
    return ranked.drop("__pb", "__local", "__offset")


def rank_where_repeated(
    df: DataFrame, keys: list[str], rank: Callable[[DataFrame, int], DataFrame], rank_col: str = "key_rank"
) -> DataFrame:
    """``df`` plus ``rank_col``: 1 for a key of its own, else what ``rank`` gives the copies.

    Repeated keys are found by counting key hashes alone. Only rows whose hash occurs
    twice, few in most tables, are shuffled; ``rank`` compares their real keys, so two
    keys that happen to share a hash cost nothing but that. ``rank`` also gets the most
    rows that one key can have.
    """
    hashed = df.withColumn("__key_hash", F.xxhash64(*keys))
    counts = hashed.groupBy("__key_hash").agg(F.count(F.lit(1)).alias("__copies"))
    repeated = counts.where("__copies > 1").checkpoint(eager=True)
    found = repeated.agg(F.count("*").alias("keys"), F.max("__copies").alias("most")).first()
    if not found["keys"]:
        return df.withColumn(rank_col, F.lit(1))
    side = F.broadcast(repeated) if found["keys"] <= BROADCAST_NUMBER_LIMIT else repeated
    marked = hashed.join(side, "__key_hash", "left").drop("__key_hash")
    single = marked.where(F.col("__copies").isNull()).drop("__copies").withColumn(rank_col, F.lit(1))
    copies = rank(marked.where(F.col("__copies").isNotNull()).drop("__copies"), found["most"])
    return single.unionByName(copies)
