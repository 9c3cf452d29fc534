"""File-system checks and the versioned table store.

Tables are written to a fresh version folder and then published by appending
rows to the store's catalog, so a reader sees either the previous complete
version or the new complete one, never a half-written table. A table may be
published in scopes, such as seasons, each of which is replaced on its own.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# The scope of a table that is published as a whole, and the hidden column that names scopes.
WHOLE = "all"
SCOPE = "_scope"
CATALOG = "table_name string, scope string, version string, path string, written_at timestamp, rows bigint, mark string, schema string"

CATALOG_FIELDS = [field.split()[0] for field in CATALOG.split(", ")]


def scope_of(column: str) -> Column:
    """The name of a row's scope: its value in ``column`` as text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("null"))


def _schema(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))


class TableStore:
    """Named tables under one root, each swapped in only once completely written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    def write_version(self, name: str, df: DataFrame, mark: str = "") -> tuple[DataFrame, tuple]:
        """Write ``df`` as a new version of ``name``; return its read-back and catalog entry.

        Readers see the version only after :meth:`publish`. Rows are counted while
        writing. ``mark`` says what the version was built from.
        """
        version, now, path = self._new_version(name)
        counted = Observation(f"rows_{name}_{version}")
        observed = df.observe(counted, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").parquet(path)
        rows = int(counted.get.get("rows", 0) or 0)
        return self.spark.read.parquet(path), (name, WHOLE, version, path, now, rows, mark, df.schema.json())

    def write_scopes(
        self, name: str, df: DataFrame, column: str, marks: dict[str, str], in_place: bool = False
    ) -> list[tuple]:
        """Write new versions of the scopes that ``marks`` names; return their catalog entries.

        ``df`` holds all rows of those scopes, told apart by ``column``. A scope without
        rows gets an entry too, so that its old rows go. A large scope spreads over
        several tasks and small ones share one, which keeps files few. ``in_place`` spares
        that shuffle for rows that already lie together by scope, as in a stored table.
        """
        version, now, path = self._new_version(name)
        rows = df.withColumn(SCOPE, scope_of(column))
        rows = rows if in_place else rows.hint("rebalance", SCOPE)
        rows.write.mode("errorifexists").partitionBy(SCOPE).parquet(path)
        written = self.spark.read.schema(f"{SCOPE} string").parquet(path)
        counts = {row[SCOPE]: row["count"] for row in written.groupBy(SCOPE).count().collect()}
        schema = df.schema.json()
        return [(name, s, version, path, now, counts.get(s, 0), mark, schema) for s, mark in marks.items()]

    def _new_version(self, name: str) -> tuple[str, datetime, str]:
        now = datetime.now(timezone.utc)
        version = f"{now.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        return version, now.replace(tzinfo=None), f"{self.root}/{name}/v={version}"

    def publish(self, entries: list[tuple]) -> None:
        """Make written versions the current ones, all at once."""
        if entries:
            catalog = self.spark.createDataFrame(entries, CATALOG).coalesce(1)
            catalog.write.mode("append").parquet(self.catalog_path)

    def published(self) -> dict[str, list[Row]]:
        """Table name -> the newest catalog entry of each of its scopes."""
        if not path_exists(self.spark, self.catalog_path):
            return {}
        catalog = self.spark.read.schema(CATALOG).parquet(self.catalog_path)
        newest = catalog.groupBy("table_name", "scope").agg(
            F.max_by(F.struct("*"), F.struct("written_at", "version")).alias("entry")
        )
        found: dict[str, list[Row]] = {}
        for row in newest.orderBy("table_name", "scope").collect():
            found.setdefault(row["table_name"], []).append(row["entry"])
        return found

    def open(self, entries: list[Row | tuple], scopes: list[str] | None = None) -> DataFrame:
        """The rows of catalog entries of one table, of some scopes only if given.

        Scopes of one version lie in one folder and are read together; the choice
        prunes that folder's partitions.
        """
        entries = [Row(*CATALOG_FIELDS)(*entry) for entry in entries]
        if entries[0].scope == WHOLE:
            return self.spark.read.parquet(entries[0].path)
        folders: dict[tuple[str, str], list[str]] = {}
        for entry in entries:
            if entry.rows and (scopes is None or entry.scope in scopes):
                folders.setdefault((entry.path, entry.schema), []).append(entry.scope)
        if not folders:
            return self.spark.createDataFrame([], _schema(entries[0].schema))
        parts = []
        for (path, schema), chosen in folders.items():
            # With a declared type, folder names such as 2024 stay text.
            part = self.spark.read.schema(_schema(schema).add(SCOPE, "string")).parquet(path)
            parts.append(part.where(F.col(SCOPE).isin(chosen)).drop(SCOPE))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def read(self, name: str) -> DataFrame:
        found = self.published()
        if name not in found:
            raise KeyError(f"table {name!r} has not been published")
        return self.open(found[name])

    def register_views(self) -> list[str]:
        """Register every published table as a temporary view under its name."""
        found = self.published()
        for name, entries in found.items():
            self.open(entries).createOrReplaceTempView(name)
        return sorted(found)
