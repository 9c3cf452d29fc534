"""The bronze stream on small hand-made files: exactly-once appends, reruns that
add nothing, a new column joining the table and a conflicting type rescued."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from downfield.session import run_dir
from downfield.streaming.bronze import BronzeTable, load_log, process_batch, read_bronze, run_bronze


def _land(spark, root, rows, schema, day):
    df = spark.createDataFrame(rows, schema).withColumn("ingest_date", F.lit(day).cast("date"))
    df.coalesce(1).write.mode("append").partitionBy("season", "ingest_date").parquet(f"{root}/landing/plays")


def test_stream_appends_each_file_once_and_evolves(spark):
    root = run_dir(spark, "bronze-test")
    table = BronzeTable("plays", f"{root}/landing/plays", f"{root}/bronze/plays", f"{root}/_checkpoints/plays",
                        {"play_id": "bigint"})
    _land(spark, root, [(2024, "g1", 1), (2024, "g1", 2), (2024, "g1", 2)], "season int, game_id string, play_id bigint",
          "2026-09-01")
    assert run_bronze(spark, table) == 1
    assert run_bronze(spark, table) == 0
    assert read_bronze(spark, table).count() == 3

    # A later file adds a column and sends play_id as a double, one value fractional.
    _land(spark, root, [(2025, "g2", 3.0, "x"), (2025, "g2", 4.5, "y")],
          "season int, game_id string, play_id double, note string", "2026-10-13")
    assert run_bronze(spark, table) == 1
    bronze = read_bronze(spark, table)
    assert bronze.columns[-4:] == ["note", "source_file", "ingested_at", "_rescued_data"]
    rows = {(r.game_id, r.play_id, r.note, r._rescued_data) for r in bronze.collect()}
    assert ("g1", 1, None, None) in rows
    assert ("g2", 3, "x", None) in rows
    rescued = [r for r in rows if r[3] is not None]
    assert len(rescued) == 1 and rescued[0][1] is None
    assert json.loads(rescued[0][3]) == {"play_id": 4.5}
    assert bronze.filter(F.col("source_file").isNull() | F.col("ingested_at").isNull()).count() == 0
    assert bronze.count() == 5

    # Each load is logged once, with its rescued values, and a replayed one replaces its entry.
    loads = {(str(r.ingest_date), r.rows, r.rescued_rows, r.nothing_rescued) for r in load_log(spark, table).collect()}
    assert loads == {("2026-09-01", 3, 0, True), ("2026-10-13", 2, 1, False)}
    process_batch(spark, table, [r.source_file for r in bronze.where("season = 2024").select("source_file").distinct().collect()], 0)
    assert load_log(spark, table).count() == 2
