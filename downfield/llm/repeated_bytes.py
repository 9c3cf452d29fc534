"""Removal of long byte strings that occur earlier, by distributed prefix doubling.

The order of a suffix array is refined until strings of the threshold length
have ranks of their own. A position's rank for twice the width comes from a pair:
its own rank and that of the position one width further on. Pairs of all texts
are sorted together, in ranges spread over tasks, and numbered anew; a position
whose pair is unique leaves. After the last width, equal ranks are equal strings.

Most positions never enter that sort. Every string of the threshold length has an
anchor, the seed string within it of least hash, and all strings with one anchor
make up a context. A context that occurred earlier is repeated as a whole, and one
whose seed occurs in no other context is new as a whole. Only the first
occurrence of a context that shares its seed with others stays open.

Texts are handled in chunks of a few megabytes. A chunk sends each distinct pair
once, however often it holds it, and gets one answer back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm import chunks, texts
from downfield.llm.components import stored

# The share of the threshold length that a seed takes.
SEED_SHARE = 0.4
# Text in a chunk: a task holds a few numbers for each of its bytes.
CHUNK_BYTES = 1 << 20
# Bytes of text searched for anchors at once, which bounds the arrays held for it.
SEARCHED_BYTES = 128 << 10
# Answers about a context: new, seen earlier, or open.
NEW, SEEN, OPEN = 0, 1, 2
# The rank of a string that no other position has.
UNIQUE = np.uint64(0xFFFFFFFFFFFFFFFF)
_LAST_ID = np.iinfo(np.int64).max


def rank_widths(length: int) -> list[int]:
    """The first width, whose rank is a fingerprint, then those that doubling reaches."""
    widths = [-(-length // 4)]
    while widths[-1] < length:
        widths.append(min(2 * widths[-1], length))
    return widths


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - span : width - span + count])


class _Pairs:
    """Pairs of numbers of a chunk: the distinct ones in order, and which of them each item has."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        order = np.lexsort((second, first))
        new = np.ones(len(order), bool)
        a, b = first[order], second[order]
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        self.first, self.second = a[new], b[new]
        # The sort is stable, so the first item of each pair is its earliest.
        self.earliest = order[new]
        self.codes = np.empty(len(order), np.int64)
        self.codes[order] = np.cumsum(new) - 1
        self.several = np.diff(np.append(np.flatnonzero(new), len(order))) > 1

    def later(self) -> np.ndarray:
        """Items whose pair an earlier item of the chunk has."""
        return self.earliest[self.codes] != np.arange(len(self.codes))


class _Chunk:
    """The texts of a chunk in the order of their ids, and what is known of their strings."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.length, self.widths = length, rank_widths(length)
        self.data, self.offsets = texts.byte_column(pa.concat_arrays(self.rows.column("text").chunks))
        up, self.down = texts._Powers.upto(len(self.data) + 1)
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        terms = self.sums[1:]
        terms[:] = self.data
        terms += np.uint64(1)
        terms *= up[: len(self.data)]
        np.cumsum(terms, out=terms)
        self.level = 0
        self._find_contexts()
        self.pairs = _Pairs(self.seeds, self._prints(self.low, self.high + length) ^ self._shape())
        self.at = self.low

    def _prints(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return texts.mix((self.sums[ends] - self.sums[begins]) * self.down[begins])

    def _shape(self) -> np.ndarray:
        """Where the anchor lies in its context, and how many strings that holds."""
        places = np.stack([self.anchors - self.low, self.high - self.low]).astype(np.uint64)
        return texts.mix(places[0] << np.uint64(32) | places[1])

    def _find_contexts(self) -> None:
        """Anchors with the first and last start of the strings that they stand for.

        Starts are searched a stretch at a time, so a very long text takes no more memory
        than many short ones; what an anchor stands for is joined where stretches meet.
        """
        seed = max(int(self.length * SEED_SHARE), 1)
        sizes = np.diff(self.offsets)
        room = np.maximum(sizes - self.length + 1, 0)
        inside = np.repeat(np.tile([True, False], len(sizes)), np.stack([room, sizes - room], axis=1).ravel())
        found = [np.empty((3, 0), np.int64)]
        last = len(self.data) - self.length + 1
        for begin in range(0, last, SEARCHED_BYTES):
            end = min(begin + SEARCHED_BYTES, last)
            at = np.arange(begin, end + self.length - seed)
            prints = self._prints(at, at + seed)
            keyed = prints >> np.uint64(32) << np.uint64(32) | (at - begin).astype(np.uint64)
            anchor = _sliding_least(keyed, self.length - seed + 1) & np.uint64(0xFFFFFFFF)
            starts = np.flatnonzero(inside[begin:end])
            anchor = anchor.astype(np.int64)[starts]
            firsts = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
            lasts = np.append(firsts[1:], len(starts))[: len(firsts)] - 1
            found.append(np.stack([anchor[firsts], starts[firsts], starts[lasts]]) + begin)
        anchors, low, high = np.concatenate(found, axis=1)
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (low[1:] != high[:-1] + 1)
        self.anchors, self.low, self.high = anchors[new], low[new], high[np.append(new[1:], True)[: len(new)]]
        # Anchors have the least hashes of all; mixed again, they spread evenly over tasks.
        self.seeds = texts.mix(self._prints(self.anchors, self.anchors + seed))

    def owners(self) -> np.ndarray:
        """The doc_id of the earliest item of each distinct pair; a missing one comes last."""
        ids = pc.fill_null(self.rows.column("doc_id"), _LAST_ID).to_numpy()
        document = np.searchsorted(self.offsets, self.at[self.pairs.earliest], "right") - 1
        return ids[document]

    def learn(self, answers: np.ndarray) -> None:
        """Take the answers to the distinct pairs of this level and form those of the next."""
        found = answers[self.pairs.codes]
        if self.level == 0:
            later = self.pairs.later()
            seen = later | (found == SEEN)
            self.repeated = [(self.low[seen], self.high[seen])]
            still = (found == OPEN) & ~later
            self.starts = texts.ranges(self.low[still], (self.high - self.low + 1)[still])
            # Each width needs the ranks of the width before at two places.
            self.places = [self.starts]
            for narrow, wide in zip(self.widths[-2:0:-1], self.widths[:1:-1]):
                self.places.insert(0, np.union1d(self.places[0], self.places[0] + wide - narrow))
            self.at = self.places[0]
            step = self.widths[1] - self.widths[0]
            ranks = (self._prints(p, p + self.widths[0]) for p in (self.at, self.at + step))
        elif self.level < len(self.widths) - 1:
            known = np.full(len(self.places[self.level - 1]), UNIQUE)
            known[np.searchsorted(self.places[self.level - 1], self.at)] = found
            step = self.widths[self.level + 1] - self.widths[self.level]
            at = self.places[self.level]
            both = [known[np.searchsorted(self.places[self.level - 1], p)] for p in (at, at + step)]
            alive = (both[0] != UNIQUE) & (both[1] != UNIQUE)
            self.at = at[alive]
            ranks = (b[alive] for b in both)
        else:
            again = self.pairs.later() | (found == SEEN)
            self.repeated.append((self.at[again], self.at[again]))
            return
        self.pairs = _Pairs(*ranks)
        self.level += 1

    def removed(self) -> np.ndarray:
        """Which bytes a repeated string covers."""
        change = np.zeros(len(self.data) + 1, np.int64)
        for first, last in self.repeated:
            np.add.at(change, first, 1)
            np.add.at(change, last + self.length, -1)
        return np.cumsum(change[:-1]) > 0


def _joined(rows: pa.Table, level: int) -> np.ndarray:
    return chunks.joined_data(rows.filter(pc.equal(rows.column("level"), level)), np.uint64 if level else np.uint8)


def _informed(rows: pa.Table, answers: pa.Table, length: int, levels: int) -> _Chunk:
    chunk = _Chunk(rows, length)
    for level in range(levels):
        known = _joined(answers, level) if answers.num_rows else np.empty(0, np.uint64)
        chunk.learn(known)
    return chunk


def _sorted_answers(rows: pa.Table, level: int, last: int, buckets: int) -> list[np.ndarray]:
    """Sort all pairs of a bucket and answer each chunk in the order that it sent them."""
    first, second, owner = (
        np.concatenate([chunks.uncut(x, kind) for x in rows.column(name).to_pylist()])
        for name, kind in (("first", np.uint64), ("second", np.uint64), ("owner", np.int64))
    )
    sizes = [len(x) // 8 for x in rows.column("first").to_pylist()]
    sender = np.repeat(rows.column("chunk").to_numpy(), sizes)
    order = np.lexsort((sender, owner, second, first))
    a, b = first[order], second[order]
    other_first = np.append(True, a[1:] != a[:-1])
    new = other_first | np.append(True, b[1:] != b[:-1])
    group = np.cumsum(new) - 1
    if level == 0:
        seed = np.cumsum(other_first) - 1
        shared = np.bincount(seed, new)[seed] > 1
        answers = np.where(new, np.where(shared, OPEN, NEW), SEEN).astype(np.uint8)
    elif level == last:
        answers = np.where(new, NEW, SEEN).astype(np.uint64)
    else:
        several = np.concatenate([np.frombuffer(x, np.uint8) for x in rows.column("several").to_pylist()])
        alone = np.bincount(group, 1 + several[order])[group] == 1
        # Ranks begin where the bucket's range does, so they keep the order of all pairs.
        begin = -(-(rows.column("bucket")[0].as_py() << 32) // buckets) << 32
        answers = np.where(alone, UNIQUE, group.astype(np.uint64) + np.uint64(begin))
    placed = np.empty_like(answers)
    placed[order] = answers
    return np.split(placed, np.cumsum(sizes)[:-1])


_ANSWERS = "chunk long, level int, part long, data binary"


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut from each row of ``docs`` (doc_id, text) the bytes of strings that start earlier.

    Texts are UTF-8 bytes, a missing one is empty. A byte goes if some string of
    ``length`` bytes covers it that also starts earlier: in a row with a smaller
    doc_id, or further ahead in the same text. Strings are judged on the input and
    never span two texts. Returns doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept, the other bytes joined. Rows without a doc_id come
    last; of rows with equal ids, any one may count as the first, the same in each run.
    """
    if length < 4:
        raise ValueError("length must be at least 4")
    spark = docs.sparkSession
    parts, buckets = chunks.in_chunks(docs, CHUNK_BYTES)
    last = len(rank_widths(length)) - 1
    known = spark.createDataFrame([], _ANSWERS)

    def send(level: int):
        def pairs(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
            chunk = _informed(rows, answers, length, level)
            bucket, edges = chunks.bucket_edges(chunk.pairs.first, buckets)
            columns = {
                "bucket": bucket,
                "chunk": np.full(len(bucket), key[0].as_py()),
                "first": chunks.cut(chunk.pairs.first, edges),
                "second": chunks.cut(chunk.pairs.second, edges),
                # Only the first and last level ask which occurrence is the earliest.
                "owner": chunks.cut(chunk.owners() * (level in (0, last)), edges),
                "several": chunks.cut(chunk.pairs.several.astype(np.uint8), edges),
            }
            # Workers live on between chunks; what they no longer use goes back at once.
            del chunk
            pa.default_memory_pool().release_unused()
            return pa.table(columns)

        return pairs

    def answer(level: int):
        def sort(rows: pa.Table) -> pa.Table:
            found = _sorted_answers(rows, level, last, buckets)
            edges = np.cumsum([0, *map(len, found)])
            pa.default_memory_pool().release_unused()
            return pa.table({
                "chunk": rows.column("chunk"),
                "level": np.full(len(found), level, np.int32),
                "part": rows.column("bucket"),
                "data": chunks.cut(np.concatenate(found), edges),
            })

        return sort

    for level in range(last + 1):
        sent = parts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
            send(level), "bucket long, chunk long, first binary, second binary, owner binary, several binary"
        )
        answers = sent.groupBy("bucket").applyInArrow(answer(level), _ANSWERS)
        known = known.union(stored(answers, f"ranks-{level}"))

    def cut(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _informed(rows, answers, length, last + 1)
        removed, offsets = chunk.removed(), chunk.offsets
        opened = removed.copy()
        opened[1:] &= ~removed[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        opened[inner] = removed[inner]
        upto, spans = (np.append(0, np.cumsum(flags))[offsets] for flags in (removed, opened))
        kept, ends = chunk.data[~removed].tobytes(), offsets - upto
        return pa.table({
            "doc_id": chunk.rows.column("doc_id"),
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(upto),
            "n_spans": np.diff(spans),
            "kept": pa.array([kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()),
        })

    return parts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
