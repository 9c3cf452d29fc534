"""Work on texts in chunks of documents, and corpus-wide counts for each chunk.

A chunk holds a few megabytes of text. Counting something over the corpus
takes two exchanges of packed arrays: each chunk sends its distinct 64-bit keys
with their counts to hash buckets, and gets the corpus totals back in the same
order. However often a key occurs, a chunk sends it once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 3 << 20
BUCKET_BYTES = 12 << 20


def in_chunks(docs: DataFrame, chunk_bytes: int | None = None) -> tuple[DataFrame, int]:
    """(doc_id, text, chunk) of ``docs``, and how many hash buckets suit their size.

    A chunk holds about ``chunk_bytes`` of text, :data:`CHUNK_BYTES` by default.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(size // (chunk_bytes or CHUNK_BYTES) + 1))
    return texts.withColumn("chunk", number), size // BUCKET_BYTES + 1


def bucket_edges(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of sorted keys, and where each begins and the last ends."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))
    return bucket[edges], np.append(edges, len(keys))


def cut(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The values between each pair of edges, as binary.

    All first bytes of the values come first, then all second ones and so on.
    Sorted keys and small counts share most of their high bytes, so that order
    compresses far better in the exchange.
    """
    bytewise = values.view(np.uint8).reshape(len(values), values.itemsize)
    return pa.array([bytewise[a:b].tobytes("F") for a, b in zip(edges[:-1], edges[1:])], pa.binary())


def uncut(data: bytes, kind: type) -> np.ndarray:
    """The values of one entry of :func:`cut`."""
    size = np.dtype(kind).itemsize
    bytewise = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(bytewise.T).view(kind).ravel()


def corpus_counts(
    chunks: DataFrame, buckets: int, count: Callable[..., tuple[np.ndarray, np.ndarray]], known: DataFrame | None = None
) -> DataFrame:
    """Rows of chunk, part (the bucket) and data: corpus totals of the chunk's keys.

    ``count`` gives a chunk's sorted distinct keys and their counts. Joined in the
    order of ``part``, the data holds an unsigned 32-bit total for each key; totals
    beyond its range stay at the largest value. ``count`` also gets the chunk's rows of
    ``known``, if there is such a table.
    """

    def packed(chunk: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        bucket, edges = bucket_edges(keys, buckets)
        number = chunk.column("chunk")[0].as_py()
        return pa.table(
            {
                "bucket": bucket,
                "chunk": np.full(len(bucket), number),
                "keys": cut(keys, edges),
                "counts": cut(counts.astype(np.uint32), edges),
            }
        )

    def add(rows: pa.Table) -> pa.Table:
        keys = [uncut(k, np.uint64) for k in rows.column("keys").to_pylist()]
        counts = np.concatenate([uncut(c, np.uint32) for c in rows.column("counts").to_pylist()])
        codes, _ = pd.factorize(np.concatenate(keys))
        totals = np.minimum(np.bincount(codes, counts)[codes], 2**32 - 1).astype(np.uint32)
        edges = np.append(0, np.cumsum([len(k) for k in keys]))
        return pa.table(
            {
                "chunk": rows.column("chunk"),
                "part": rows.column("bucket"),
                "data": cut(totals, edges),
            }
        )

    columns = "bucket long, chunk long, keys binary, counts binary"
    groups = chunks.groupBy("chunk")
    if known is None:
        sent = groups.applyInArrow(lambda chunk: packed(chunk, *count(chunk)), columns)
    else:
        both = groups.cogroup(known.groupBy("chunk"))
        sent = both.applyInArrow(lambda chunk, rows: packed(chunk, *count(chunk, rows)), columns)
    return sent.groupBy("bucket").applyInArrow(add, "chunk long, part long, data binary")


def joined_data(rows: pa.Table, kind: type) -> np.ndarray:
    """The data of a chunk's rows in the order of their parts."""
    order = np.argsort(rows.column("part").to_numpy())
    data = rows.column("data").to_pylist()
    return np.concatenate([np.empty(0, kind), *(uncut(data[i], kind) for i in order)])
