"""Numbering rows in a global order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order: list[Column], out: str, group: list[str] | None = None) -> DataFrame:
    """``df`` plus ``out``: 1..n by ``order``, within each ``group`` if given.

    Rows are dealt to tasks in ranges of the order and numbered there; each range
    starts where the ones before it end. A hash of the row breaks ties, so equal rows
    in the order spread as well. The ranges come from a sample, so the dealt
    rows are stored before they are counted.
    """
    group = group or []
    full = [*[F.col(c) for c in group], *order, F.xxhash64(*df.columns)]
    dealt = df.repartitionByRange(*full).withColumn("__range", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*group, "__range").count().select(
        *[F.col(c).alias(f"__of_{c}") for c in group],
        F.col("__range").alias("__at"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start"),
    )
    here = F.row_number().over(Window.partitionBy(*group, "__range").orderBy(*full))
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in group]
    numbered = dealt.withColumn("__here", here).join(starts, [*same, F.col("__range") == F.col("__at")])
    return numbered.select(*df.columns, (F.col("__start") + F.col("__here")).cast("int").alias(out))
