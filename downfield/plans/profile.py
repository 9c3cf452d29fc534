"""Profiles of landed columns, with the type that each should get in a clean table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

VALUE = "whole bigint, number double, text string"


def _value(field: StructField) -> Column:
    """A column's name and value, in the field of :data:`VALUE` that holds its type exactly."""
    column = F.col(f"`{field.name}`")
    kind = (
        "whole" if isinstance(field.dataType, IntegralType)
        else "number" if isinstance(field.dataType, (DoubleType, FloatType))
        else "text"
    )
    # Adding zero makes -0 the same value as 0.
    exact = {"whole": column.cast("bigint"), "number": column.cast("double") + F.lit(0.0), "text": column.cast("string")}
    values = [
        (exact[kind] if name == kind else F.lit(None).cast(type_name)).alias(name)
        for name, type_name in (part.split() for part in VALUE.split(", "))
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *values)


def profile_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, NULLs, exact distinct values, range and proposed type.

    Every table is read once. Its values are counted per column before anything else,
    so frequent values shrink where they are read and all figures follow from the
    distinct ones. Columns of numbers get the narrowest type that holds every value
    unchanged; other columns and those without a value keep the type they landed with.
    """
    landed = [(t, f.name, f.dataType.simpleString()) for t, df in tables.items() for f in df.schema.fields]
    columns = spark.createDataFrame(landed, "table_name string, column_name string, landed_type string")
    values = reduce(DataFrame.unionAll, [
        df.select(F.lit(name).alias("table_name"), F.inline(F.array(*[_value(f) for f in df.schema.fields])))
        for name, df in tables.items()
    ])
    counted = values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("copies"))

    number = F.coalesce(F.col("number"), F.col("whole").cast("double"))
    some = F.coalesce(F.col("text"), number.cast("string")).isNotNull()
    fits = F.col("whole").isNotNull() | (
        (F.col("number") % 1 == 0) & (F.col("number") >= -(2.0**63)) & (F.col("number") < 2.0**63)
    )
    range_of = F.when(~F.isnan(number), number)
    profile = counted.groupBy("table_name", "column_name").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(~some, F.col("copies")).otherwise(0)).alias("nulls"),
        F.count_if(some).alias("distinct_values"),
        F.min(range_of).alias("min_value"),
        F.max(range_of).alias("max_value"),
        F.bool_and(F.when(number.isNotNull(), fits)).alias("fits"),
    )
    lowest, highest = F.col("min_value"), F.col("max_value")
    proposed = (
        F.when(F.col("fits") & (lowest >= 0) & (highest <= 1), "tinyint")
        .when(F.col("fits") & (lowest >= -(2.0**31)) & (highest < 2.0**31), "int")
        .when(F.col("fits"), "bigint")
        .when(~F.col("fits"), "double")
        .otherwise(F.col("landed_type"))
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "distinct_values")]
    return columns.join(profile, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *counts, "min_value", "max_value", proposed.alias("proposed_type")
    )
