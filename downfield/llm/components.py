"""Tables written to the shared folder, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.session import run_dir


# Lets Spark delete an execution's shuffle files at its end instead of when the driver
# next collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` below the shared folder and read them back, which cuts their lineage.

    What was shuffled on the way is deleted once the rows are written. Texts stay on
    disk until the session's folder goes, so they are compressed well.
    """
    folder = run_dir(rows.sparkSession, name)
    settings = rows.sparkSession.conf
    before = settings.get(_CLEAN_UP, "false")
    settings.set(_CLEAN_UP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(folder)
    finally:
        settings.set(_CLEAN_UP, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def numbered(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` with a key each: ``row``, a number that no other row has, and ``doc``.

    Keys tell rows apart whose ids are missing or repeated. ``doc`` packs the
    columns of ``rows``, so none of them clashes with the key.
    """
    return stored(rows.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")


def _toward_least(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, link to the least."""
    links = links.select("node", "other")
    both = links.union(links.select("other", "node"))
    least = both.groupBy(F.col("node").alias("hub")).agg(F.min("other").alias("least"))
    least = least.select("hub", F.least("hub", "least").alias("least"))
    larger = (
        both.where("other > node")
        .join(least, F.col("node") == F.col("hub"))
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
        .distinct()
    )
    lowest = larger.groupBy(F.col("node").alias("hub")).agg(F.min("other").alias("least"))
    moved = larger.join(lowest, F.col("node") == F.col("hub")).select("other", "least")
    return moved.where("other <> least").union(lowest).toDF("node", "other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the least node connected to it, ``root``, for all but the roots.

    ``links`` has two long columns, undirected; NULL ends and self links are
    ignored. The links of each round are stored, and rounds end when they no
    longer change: after about the logarithm of the longest chain.
    """
    links = links.toDF("node", "other").where("node <> other")
    links = links.select(F.greatest("node", "other"), F.least("node", "other"))
    links = stored(links.toDF("node", "other").distinct(), "links")
    state = None
    while True:
        mark = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if mark == state:
            return links.toDF("node", "root")
        state = mark
        links = stored(_toward_least(links), "links")
