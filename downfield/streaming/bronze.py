"""Incremental bronze ingestion of landed snapshot files.

A bronze table is the append-only history of every landed file, each read
exactly once, with ``source_file`` and ``ingested_at`` lineage. The stream
watches the landed tree for new *file names* (Spark's file source with its
checkpointed file log, reading paths only), and each micro-batch:

1. groups the new files by folder (one landed snapshot each, so one schema),
   reads each group with its own footer schema and the path's partition
   columns;
2. evolves the table schema: columns never seen before join at the end, in
   first-seen order; earlier rows read NULL there;
3. conforms every group to the table schema. A value whose type differs is
   converted when that is lossless (int 2 from double 2.0); otherwise it is
   stored as NULL and kept, as JSON keyed by column name, in ``_rescued_data``;
4. writes the batch to its own ``batch=<id>`` folder with overwrite, so a
   batch replayed after a failure replaces its own output and never doubles.

``trigger(availableNow=True)`` consumes every unread file and stops; a rerun
with nothing new adds nothing, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downfield.session import prepare
from downfield.sources.store import path_exists

LINEAGE = ["source_file", "ingested_at", "_rescued_data"]

# Spark's binary file source schema; only ``path`` is read, never the content.
FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class BronzeTable:
    """One bronze table: where its files land, where it lives, its checkpoint."""

    name: str
    source: str
    target: str
    checkpoint: str
    declared: dict[str, str] | None = None

    @property
    def data_path(self) -> str:
        return f"{self.target}/data"

    @property
    def schema_path(self) -> str:
        return f"{self.target}/_schema"

    @property
    def loads_path(self) -> str:
        return f"{self.target}/_loads"


def stored_schema(spark: SparkSession, table: BronzeTable) -> T.StructType | None:
    """The table schema recorded by the newest batch, or None before the first."""
    if not path_exists(spark, table.schema_path):
        return None
    stored = spark.read.parquet(table.schema_path)
    rows = stored.orderBy(F.col("batch_id").desc()).limit(1).collect()
    return T.StructType.fromJson(json.loads(rows[0]["schema_json"])) if rows else None


def _record_schema(spark: SparkSession, table: BronzeTable, schema: T.StructType, batch_id: int) -> None:
    row = [(int(batch_id), json.dumps(schema.jsonValue()))]
    frame = spark.createDataFrame(row, "batch_id bigint, schema_json string")
    frame.coalesce(1).write.mode("overwrite").parquet(f"{table.schema_path}/batch={batch_id:012d}")


LOAD_COLUMNS = "batch_id bigint, ingest_date date, rows bigint, rescued_rows bigint"


def _record_load(spark: SparkSession, table: BronzeTable, counts: dict, batch_id: int) -> None:
    """Store what a batch appended; a replayed batch overwrites its own entry."""
    row = [(int(batch_id), counts["ingest_date"], int(counts["rows"]), int(counts["rescued_rows"]))]
    frame = spark.createDataFrame(row, LOAD_COLUMNS).coalesce(1)
    frame.write.mode("overwrite").parquet(f"{table.loads_path}/batch={batch_id:012d}")


def load_log(spark: SparkSession, table: BronzeTable) -> DataFrame:
    """One row per load of the table: its newest ingest date, rows, and the rescue warning.

    ``nothing_rescued`` is true when no row of the load holds a value that didn't fit.
    """
    if not path_exists(spark, table.loads_path):
        loads = spark.createDataFrame([], LOAD_COLUMNS)
    else:
        loads = spark.read.schema(LOAD_COLUMNS).parquet(table.loads_path)
    return loads.select(
        F.lit(table.name).alias("table_name"), "ingest_date", "rows", "rescued_rows",
        (F.col("rescued_rows") == 0).alias("nothing_rescued"),
    )


def evolve(current: T.StructType | None, incoming: list[T.StructType], declared: dict[str, str] | None) -> T.StructType:
    """Merge new files' columns into the table schema, first seen first.

    Existing columns keep their type; a declared type wins when a column is
    first added.
    """
    fields = list(current.fields) if current else []
    names = {f.name for f in fields}
    for schema in incoming:
        for f in schema.fields:
            if f.name in names:
                continue
            dtype = f.dataType
            if declared and f.name in declared:
                dtype = T._parse_datatype_string(declared[f.name])
            fields.append(T.StructField(f.name, dtype, True))
            names.add(f.name)
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """``df`` projected onto ``schema`` with mismatched values rescued.

    Returns the projection (table columns plus ``__rescued`` JSON) and the
    names of columns whose type differed.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    rescued: list[Column] = []
    mismatched = []
    for f in schema.fields:
        if f.name not in have:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        if have[f.name] == f.dataType:
            out.append(F.col(f.name))
            continue
        mismatched.append(f.name)
        original = F.col(f.name)
        converted = original.try_cast(f.dataType)
        lossless = converted.isNotNull() & (converted.cast(have[f.name]) == original)
        keep = F.coalesce(lossless, F.lit(False))
        out.append(F.when(keep, converted).alias(f.name))
        rescued.append(F.when(original.isNotNull() & ~keep, original).alias(f.name))
    if rescued:
        text = F.to_json(F.struct(*rescued))
        out.append(F.when(text != F.lit("{}"), text).alias("__rescued"))
    else:
        out.append(F.lit(None).cast("string").alias("__rescued"))
    return df.select(*out, "source_file"), mismatched


def _parent(path: str) -> str:
    return path.rsplit("/", 1)[0]


def _read_groups(spark: SparkSession, base: str, paths: list[str]) -> list[DataFrame]:
    """The new files as DataFrames whose columns each have one type.

    One read with merged footers when the files agree on every shared
    column's type (new columns merge fine); otherwise one read per landed
    folder, each with its own schema.
    """
    try:
        merged = spark.read.option("basePath", base).option("mergeSchema", "true").parquet(*paths)
        merged.schema
        return [merged]
    except Exception:
        pass
    groups: dict[str, list[str]] = {}
    for p in paths:
        groups.setdefault(_parent(p), []).append(p)
    return [spark.read.option("basePath", base).parquet(*groups[f]) for f in sorted(groups)]


def process_batch(spark: SparkSession, table: BronzeTable, paths: list[str], batch_id: int) -> None:
    """Ingest one micro-batch of new files (idempotent for a replayed batch id)."""
    if not paths:
        return
    frames = [
        df.select("*", F.col("_metadata.file_path").alias("source_file"))
        for df in _read_groups(spark, table.source, sorted(paths))
    ]
    schema = evolve(
        stored_schema(spark, table),
        [T.StructType([f for f in d.schema.fields if f.name != "source_file"]) for d in frames],
        table.declared,
    )
    conformed = [conform(d, schema)[0] for d in frames]
    batch = conformed[0]
    for other in conformed[1:]:
        batch = batch.unionByName(other)
    stamped = batch.select(
        *[F.col(f.name) for f in schema.fields],
        "source_file",
        F.current_timestamp().alias("ingested_at"),
        F.col("__rescued").alias("_rescued_data"),
    )
    counted = Observation(f"load_{table.name}_{batch_id}")
    newest = F.max("ingest_date") if "ingest_date" in stamped.columns else F.lit(None)
    observed = stamped.observe(
        counted,
        newest.cast("date").alias("ingest_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_rescued_data").isNotNull()).alias("rescued_rows"),
    )
    observed.write.mode("overwrite").parquet(f"{table.data_path}/batch={batch_id:012d}")
    _record_load(spark, table, counted.get, batch_id)
    _record_schema(spark, table, schema, batch_id)


def run_bronze(
    spark: SparkSession,
    table: BronzeTable,
    max_files_per_batch: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> int:
    """Append every unread landed file to the bronze table, then stop.

    Returns the number of files appended by this run (0 when nothing was
    new). ``after_batch(batch_id)`` is called once a batch's output is
    written and before the stream commits it (a hook for metrics or alerts).
    A source folder that does not exist yet has nothing to read.
    """
    if not path_exists(spark, table.source):
        return 0
    appended = [0]
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_LISTING)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    files = reader.load(table.source).select("path")

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        process_batch(spark, table, paths, batch_id)
        appended[0] += len(paths)
        if after_batch:
            after_batch(batch_id)

    query = (
        files.writeStream.foreachBatch(handle)
        .option("checkpointLocation", table.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return appended[0]


def read_bronze(spark: SparkSession, table: BronzeTable, positions: bool = False) -> DataFrame:
    """The bronze table: every appended row under the newest table schema.

    ``positions`` adds hidden ``_src_file``/``_src_row`` (bronze file and row
    index), which tell exact copies apart when copies are ranked.
    """
    prepare(spark, wide_tables=True)
    schema = stored_schema(spark, table)
    if schema is None:
        raise FileNotFoundError(f"bronze table {table.name} has no data yet")
    full = T.StructType(
        [*schema.fields,
         T.StructField("source_file", T.StringType()),
         T.StructField("ingested_at", T.TimestampType()),
         T.StructField("_rescued_data", T.StringType())]
    )
    extra = []
    if positions:
        extra = [F.col("_metadata.file_path").alias("_src_file"), F.col("_metadata.row_index").alias("_src_row")]
    return spark.read.schema(full).parquet(table.data_path).select(*full.fieldNames(), *extra)


def loaded_batches(spark: SparkSession, table: BronzeTable) -> int:
    """How many batches the bronze table holds; grows with every load that found new files."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.data_path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return 0
    return sum(1 for entry in files.listStatus(folder) if entry.getPath().getName().startswith("batch="))

