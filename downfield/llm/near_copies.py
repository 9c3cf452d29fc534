"""SimHash near-duplicate groups through a binary-trie self-join.

A document's fingerprint has a bit for each bit that most of its shingle hashes
set. Distinct fingerprints, not documents, are compared, so any number of
copies costs as much as one. Two fingerprints within the bit budget agree in
one of ``budget + 1`` bit blocks, and each block value forms a group. In a group, a
trie over the fingerprints is joined with itself: node pairs descend together
and end where their differing bits exceed the budget. Links found in a task
leave it as one link per fingerprint to its local root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.components import connected_components, numbered, stored

# Node pairs, and shingle hashes, that are worked on at once.
_FRONT = 1 << 20
_HASHES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    span = min(shingle_words, len(words))
    begins, ends = (ends - sizes)[: len(words) - span + 1], ends[span - 1 :]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(begins), _HASHES):
        cut = slice(at, at + _HASHES)
        pairs = zip(begins[cut].tolist(), ends[cut].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(begins)).tobytes())


def trie_links(
    values: np.ndarray, depth: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``values`` that share ``depth`` bits and differ in at most ``budget``.

    ``values`` are distinct, sorted and unsigned. A node is a range of them with
    a common prefix. A stack of bounded fronts keeps memory level.
    """
    shift = np.uint64(64 - depth)
    edges = np.flatnonzero(np.diff(values >> shift)) + 1
    low, high = np.append(0, edges), np.append(edges, len(values))
    wide = high - low > 1
    stack = [(depth, low[wide], high[wide], low[wide], high[wide], np.zeros(wide.sum(), np.int8))]
    while stack:
        depth, a, a_end, b, b_end, errors = stack.pop()
        if len(a) > _FRONT:
            half = len(a) // 2
            for cut in (slice(half), slice(half, None)):
                stack.append((depth, *(x[cut] for x in (a, a_end, b, b_end, errors))))
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[single], b[single]
        near = np.bitwise_count(values[i] ^ values[j]) <= budget
        yield i[near], j[near]
        a, a_end, b, b_end, errors = (x[~single] for x in (a, a_end, b, b_end, errors))
        if not len(a):
            continue
        bit = np.uint64(63 - depth)
        a_mid, b_mid = (
            np.clip(np.searchsorted(values, (values[x] >> bit | np.uint64(1)) << bit), x, end)
            for x, end in ((a, a_end), (b, b_end))
        )
        own = a == b
        children = [
            (a, a_mid, b, b_mid, errors, np.ones(len(a), bool)),
            (a_mid, a_end, b_mid, b_end, errors, np.ones(len(a), bool)),
            (a, a_mid, b_mid, b_end, errors + 1, np.ones(len(a), bool)),
            (a_mid, a_end, b, b_mid, errors + 1, ~own),
        ]
        parts = []
        for c, c_end, d, d_end, spent, wanted in children:
            alive = wanted & (c < c_end) & (d < d_end) & (spent <= budget)
            alive &= (c != d) | (c_end - c > 1)
            parts.append([x[alive] for x in (c, c_end, d, d_end, spent)])
        stack.append((depth + 1, *map(np.concatenate, zip(*parts))))


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked entries the same, smallest root."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def close_fingerprints(prints: DataFrame, budget: int) -> DataFrame:
    """Links between fingerprints at most ``budget`` bits apart, enough to connect all such pairs.

    ``prints`` has one long column of distinct fingerprints.
    """
    edges = [round(64 * i / (budget + 1)) for i in range(budget + 2)]
    widths = {i: end - begin for i, (begin, end) in enumerate(zip(edges, edges[1:]))}
    blocks = F.array(*(F.struct(F.lit(i).alias("b"), F.lit(e).alias("at")) for i, e in enumerate(edges[:-1])))
    turned = (
        prints.toDF("print")
        .select("print", F.explode(blocks).alias("x"))
        .select(
            F.col("x.b").alias("block"),
            F.expr("shiftleft(print, x.at) | if(x.at = 0, 0L, shiftrightunsigned(print, 64 - x.at))").alias("turned"),
        )
        .withColumn("value", F.expr("shiftrightunsigned(turned, 64 - %d)" % min(widths.values())))
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[np.asarray(column) for column in batch.columns] for batch in batches]
        if not columns:
            return
        block, turned = map(np.concatenate, zip(*columns))
        turned = turned.view(np.uint64)
        for number, width in widths.items():
            values = np.sort(turned[block == number])
            if len(values) < 2:
                continue
            roots = np.arange(len(values))
            for a, b in trie_links(values, width, budget):
                _join_roots(roots, a, b)
            at = np.uint64(edges[number])
            original = values >> at | (values << (np.uint64(64) - at) if at else np.uint64(0))
            linked = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(original[x].view(np.int64)) for x in (linked, roots[linked])], ["node", "other"]
            )

    dealt = turned.repartition("block", "value").select("block", "turned")
    return dealt.mapInArrow(join, "node long, other long")


def group_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): fingerprint (16 hex digits) and component_id.

    Texts are lower-cased in A-Z and cut at ASCII white space. Rows are in one
    component when a chain of fingerprints, each at most ``max_bits`` from the
    next, joins them; its id is the smallest doc_id in it. Texts without words,
    NULL among them, have fingerprint 0 and link like any other. A component
    whose rows all lack a doc_id has a NULL id.
    """
    return _grouped(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words, max_bits)


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """:func:`group_near_copies` for a doc_id of any type that has an order."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed)], ["doc_id", "print"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string"))
    rows = stored(rows.mapInArrow(hashed, f"doc_id {id_type}, print long"), "fingerprints")
    firsts = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = close_fingerprints(firsts.select("print"), max_bits)
    roots = connected_components(links)
    rooted = firsts.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy(F.col("root").alias("key")).agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, F.col("root") == F.col("key")).select(
        F.col("print").alias("same"), "component_id"
    )
    return rows.join(named, F.col("print") == F.col("same")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, every column kept.

    The row with the smallest doc_id stays, one without a doc_id only if the whole
    group lacks it. Rows are told apart by keys of their own, so missing and
    repeated ids are safe.
    """
    rows = numbered(docs)
    doc_id = F.col("doc.doc_id").cast("long")
    key = F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), "row")
    groups = _grouped(rows.select(key.alias("doc_id"), F.col("doc.text").alias("text")), shingle_words, max_bits)
    dropped = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias("dropped"))
    dropped = stored(dropped, "near-copies")
    return rows.join(dropped, F.col("row") == F.col("dropped"), "left_anti").select("doc.*")
