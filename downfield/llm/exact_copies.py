"""Exact deduplication that stays balanced when one text makes up much of the data.

Copies meet in three steps, each comparing whole texts beside their digests:
first within an Arrow batch of one task, then within (text, salt) groups, and
last among the winners of the salts. No step gathers all copies of a text, and
no step after the first moves a copy's text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.llm.components import numbered, stored


def _local_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch with the ids of its copies."""
    for batch in batches:
        places: dict[str, list[int]] = {}
        for i, text in enumerate(batch.column("text").to_pylist()):
            places.setdefault(text, []).append(i)
        ids = batch.column("doc_id").take(pa.array(chain.from_iterable(places.values()), pa.int64()))
        ends = pa.array(accumulate(map(len, places.values()), initial=0), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(places.keys(), pa.string()), pa.ListArray.from_arrays(ends, ids)],
            ["text", "members"],
        )


def group_exact_copies(docs: DataFrame, salts: int | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): keep_id, group_size, kept and text_sha256.

    Texts are equal when identical; NULL counts as empty. The row with the
    largest doc_id of a text is kept. A NULL doc_id is smaller than any other,
    and of rows with equal text and doc_id exactly one is kept. ``salts`` is the
    number of parts that a frequent text is split into, by default the number
    of shuffle partitions. An empty table gives an empty result.
    """
    return _grouped(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), salts)


def _grouped(docs: DataFrame, salts: int | None = None) -> DataFrame:
    """:func:`group_exact_copies` for a doc_id of any type that has an order."""
    if salts is None:
        salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    local = (
        texts.mapInArrow(_local_groups, f"text string, members array<{id_type}>")
        .withColumn("members", F.sort_array("members", asc=False))
        .withColumn("text_sha256", F.sha2("text", 256))
        .withColumn("best", F.col("members")[0])
        .withColumn("salt", F.pmod(F.xxhash64("best"), F.lit(salts)))
    )
    group = Window.partitionBy("text_sha256", "text", "salt")
    ranked = group.orderBy(F.desc_nulls_last("best"))
    salted = (
        local.withColumn("place", F.row_number().over(ranked))
        .withColumn("salt_best", F.max("best").over(group))
        .withColumn("salt_rows", F.sum(F.size("members")).over(group))
    )
    winners = (
        salted.where("place = 1")
        .groupBy("text_sha256", "text")
        .agg(
            F.max(F.struct("salt_best", "salt")).alias("winner"),
            F.sum("salt_rows").alias("group_size"),
            F.collect_list(F.struct("salt", "salt_best")).alias("parts"),
        )
        .select("text_sha256", "winner", "group_size", F.explode("parts").alias("part"))
        .select(
            F.col("text_sha256").alias("w_sha256"),
            F.col("part.salt").alias("w_salt"),
            F.col("part.salt_best").alias("w_best"),
            F.col("winner.salt_best").alias("keep_id"),
            F.col("winner.salt").alias("keep_salt"),
            "group_size",
        )
    )
    # Two texts of one digest would still differ in the id of their best copy.
    same = (
        (F.col("text_sha256") == F.col("w_sha256"))
        & (F.col("salt") == F.col("w_salt"))
        & F.col("salt_best").eqNullSafe(F.col("w_best"))
    )
    return (
        salted.select("text_sha256", "salt", "salt_best", "place", "members")
        .join(winners, same)
        .select("*", F.posexplode("members").alias("position", "doc_id"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (
                (F.col("position") == 0)
                & (F.col("place") == 1)
                & (F.col("salt") == F.col("keep_salt"))
            ).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, every column kept.

    The row with the largest doc_id stays, one without a doc_id only if all
    copies lack it. Rows are told apart by keys of their own, so missing and
    repeated ids are safe. The keys to drop are stored first, so Spark knows how
    many there are and moves whole documents only when they don't fit a broadcast.
    """
    rows = numbered(docs)
    key = F.struct(F.col("doc.doc_id").cast("long").alias("doc_id"), "row")
    copies = _grouped(rows.select(key.alias("doc_id"), F.col("doc.text").alias("text")))
    # The size of a group keeps both uses of the shuffled texts alike, so they share one shuffle.
    dropped = stored(copies.where("not kept").select("doc_id", "group_size"), "copies")
    dropped = dropped.select(F.col("doc_id.row").alias("dropped"))
    return rows.join(dropped, F.col("row") == F.col("dropped"), "left_anti").select("doc.*")
