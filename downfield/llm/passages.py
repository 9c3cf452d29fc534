"""Remove passages that an earlier document holds already, found in FM-indexes.

Any two equal windows of words have the same least-hashed phrase, their anchor.
Runs of windows with one anchor make a segment, and segments are sharded by their
anchor, so equal windows always meet in one shard while the work stays in
proportion to the text. Segments whose anchor only one document has are left
out. A shard builds an FM-index over its segments: the Burrows-Wheeler transform
in a wavelet matrix of packed bits. Windows are searched backwards in it, word by
word, and the interval that is left tells the first document that holds them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm import texts
from downfield.llm.chunks import bucket_edges, corpus_counts, cut, in_chunks, joined_data, uncut

WINDOW_WORDS = 13
PHRASE_WORDS = 3
# Beyond so many documents, an anchor's windows are dealt out one by one, by their own hash.
HOT_ANCHOR = 500
SHARDS_PER_BUCKET = 4
LAST = np.iinfo(np.int64).max


class PackedBits:
    """Bits in 64-bit words with running counts, for the number of ones before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        self.before = np.append(0, counts)[:-1].astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Backward search for up to ``depth`` symbols in a text of symbols from 1; 0 separates."""

    def __init__(self, text: np.ndarray, depth: int):
        self.order = self._suffixes(text, depth)
        last = text[self.order - 1]
        self.bits = max(int(text.max(initial=0)).bit_length(), 1)
        self.begins = np.append(0, np.cumsum(np.bincount(text, minlength=(1 << self.bits) + 1)))
        self.levels = []
        for bit in reversed(range(self.bits)):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, PackedBits(ones), int(len(last) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        symbols = np.arange(1 << self.bits)
        self.bases = self._descend(symbols, np.zeros(len(symbols), np.int64))

    @staticmethod
    def _suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Places of the text in the order of the ``depth`` symbols from there on."""
        ranks, known = text.astype(np.int64), 1
        while known < depth:
            step = min(known, depth - known)
            after = np.zeros_like(ranks)
            after[:-step] = ranks[step:]
            pairs = ranks * (int(ranks.max(initial=0)) + 1) + after
            order = np.argsort(pairs, kind="stable")
            steps = np.diff(pairs[order], prepend=pairs[order[:1]]) != 0
            ranks[order] = np.cumsum(steps)
            known += step
        return order

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, zeros in self.levels:
            ones = packed.ones(at)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with each row of ``patterns``."""
        low, high = self.begins[patterns[:, -1]], self.begins[patterns[:, -1] + 1]
        for symbols in patterns.T[-2::-1]:
            base = self.begins[symbols] - self.bases[symbols]
            low, high = (base + self._descend(symbols, x) for x in (low, high))
        return low, high


class ChunkSegments:
    """The words, anchors and segments of a chunk: equal in every pass over it."""

    def __init__(self, chunk: pa.Table):
        ids = chunk.column("doc_id").combine_chunks().fill_null(LAST)
        self.doc_ids = ids.to_numpy(zero_copy_only=False)
        self.data, self.offsets = texts.byte_column(chunk.column("text").combine_chunks())
        self.begins, self.ends, self.firsts = texts.word_spans(self.data, self.offsets)
        self.hashes = texts.span_hashes(self.data, self.begins, self.ends)
        sizes = np.diff(self.firsts)
        places = np.maximum(sizes - WINDOW_WORDS + 1, 0)
        self.windows = texts.ranges(self.firsts[:-1], places)
        self.text = np.repeat(np.arange(len(sizes)), places)
        choices = WINDOW_WORDS - PHRASE_WORDS + 1
        if len(self.windows):
            phrase = self.hashes[: len(self.hashes) - PHRASE_WORDS + 1].copy()
            for k in range(1, PHRASE_WORDS):
                phrase = texts.mix(phrase * np.uint64(3) + self.hashes[k : k + len(phrase)])
            count = len(phrase) - choices + 1
            least, where = phrase[:count].copy(), np.zeros(count, np.int8)
            for k in range(1, choices):
                other = phrase[k : k + count]
                lower = other < least
                np.copyto(least, other, where=lower)
                where[lower] = k
            self.anchors = least[self.windows]
            self.anchor_at = self.windows + where[self.windows]
        else:
            self.anchors, self.anchor_at = np.empty(0, np.uint64), np.empty(0, np.int64)

    def _codes(self) -> tuple[np.ndarray, np.ndarray]:
        codes, keys = pd.factorize(self.anchors)
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        return place[codes], keys[order]

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors and the number of documents with each."""
        codes, keys = self._codes()
        both = np.unique(codes * np.int64(len(self.doc_ids) + 1) + self.text)
        return keys, np.bincount(both // (len(self.doc_ids) + 1), minlength=len(keys))

    def select(self, totals: np.ndarray) -> None:
        """Find the distinct segments whose anchors several documents have.

        Sets ``first`` and ``count`` (windows of each distinct segment), ``shard_key``,
        ``content`` (its hash) and ``holder`` (the least doc_id), all in the order of the shard key, and
        for each window of the chunk its ``segment`` (-1: none) and place in it.
        """
        codes, _ = self._codes()
        documents = totals[codes] if len(codes) else np.empty(0, np.uint32)
        used = np.flatnonzero(documents > 1)
        windows, hot = self.windows[used], documents[used] > HOT_ANCHOR
        fresh = np.ones(len(used), bool)
        fresh[1:] = (
            (np.diff(windows) != 1) | (np.diff(self.anchor_at[used]) != 0) | hot[1:] | hot[:-1]
        )
        begin = np.flatnonzero(fresh)
        count = np.diff(np.append(begin, len(used)))
        first = windows[begin]
        content = texts.run_hashes(self.hashes, first, first + count + WINDOW_WORDS - 1)
        key = np.where(hot[begin], content, texts.mix(self.anchors[used][begin]))
        order = np.lexsort((content, key))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(content[order]) != 0) | (np.diff(key[order]) != 0)
        starts = np.flatnonzero(new)
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        holders = self.doc_ids[self.text[used][begin]][order]
        self.holder = np.minimum.reduceat(holders, starts) if len(starts) else holders
        self.first, self.count = first[order][starts], count[order][starts]
        self.shard_key, self.content = key[order][starts], content[order][starts]
        self.segment = np.full(len(self.windows), -1)
        self.place = np.zeros(len(self.windows), np.int64)
        self.segment[used] = np.repeat(number, count)
        self.place[used] = texts.ranges(np.zeros(len(count), np.int64), count)


def _send_segments(chunk: pa.Table, counts: pa.Table, shards: int) -> pa.Table:
    found = ChunkSegments(chunk)
    found.select(joined_data(counts, np.uint32))
    shard, edges = bucket_edges(found.shard_key, shards)
    begins = found.begins[found.first]
    sizes = found.ends[found.first + found.count + WINDOW_WORDS - 2] - begins
    upto = np.append(0, np.cumsum(sizes))
    data = found.data[texts.ranges(begins, sizes)]
    return pa.table(
        {
            "shard": shard,
            "chunk": np.full(len(shard), chunk.column("chunk")[0].as_py()),
            "contents": cut(found.content, edges),
            "sizes": cut(sizes.astype(np.uint32), edges),
            "holders": cut(found.holder, edges),
            "words": [data[a:b].tobytes() for a, b in zip(upto[edges[:-1]], upto[edges[1:]])],
        }
    )


def _search_shard(rows: pa.Table) -> pa.Table:
    """For each window of each segment of a shard, the least doc_id that holds it."""
    contents = [uncut(x, np.uint64) for x in rows.column("contents").to_pylist()]
    sizes = np.concatenate([uncut(x, np.uint32) for x in rows.column("sizes").to_pylist()])
    holders = np.concatenate([uncut(x, np.int64) for x in rows.column("holders").to_pylist()])
    # Chunks send equal segments; the index holds each once, with its least doc_id.
    codes, _ = pd.factorize(np.concatenate(contents))
    own = np.full(codes.max() + 1, LAST)
    np.minimum.at(own, codes, holders)
    example = np.empty(len(own), np.int64)
    example[codes[::-1]] = np.arange(len(codes))[::-1]
    ends = np.cumsum(sizes, dtype=np.int64)
    raw = b"".join(rows.column("words").to_pylist())
    spans = zip((ends - sizes)[example].tolist(), ends[example].tolist())
    data = np.frombuffer(b"".join([raw[a:b] for a, b in spans]), np.uint8)
    del raw
    offsets = np.append(0, np.cumsum(sizes[example], dtype=np.int64))
    begins, ends, firsts = texts.word_spans(data, offsets)
    hashes = texts.span_hashes(data, begins, ends)
    length = np.diff(firsts)
    symbols, _ = pd.factorize(hashes)
    text = np.zeros(int((length + 1).sum()), np.int64)
    start = np.cumsum(length + 1) - length - 1
    text[texts.ranges(start, length)] = symbols + 1
    index = FMIndex(text, WINDOW_WORDS)
    windows = length - WINDOW_WORDS + 1
    at = texts.ranges(start, windows)
    first = np.empty(len(at), np.int64)
    by_place = np.repeat(own, length + 1)[index.order]
    for cut_at in range(0, len(at), 1 << 16):
        some = at[cut_at : cut_at + (1 << 16)]
        low, high = index.search(text[some[:, None] + np.arange(WINDOW_WORDS)])
        # Equal windows have equal intervals, so the least of each is taken once.
        lows, same = np.unique(low, return_inverse=True)
        highs = np.empty_like(lows)
        highs[same] = high
        inside = texts.ranges(lows, highs - lows)
        edges = np.cumsum(highs - lows) - (highs - lows)
        first[cut_at : cut_at + len(some)] = np.minimum.reduceat(by_place[inside], edges)[same]
    base = np.cumsum(windows) - windows
    answer = first[texts.ranges(base[codes], windows[codes])]
    per_row = np.append(0, np.cumsum([len(c) for c in contents]))
    edges = np.append(0, np.cumsum(windows[codes]))[per_row]
    return pa.table(
        {
            "chunk": rows.column("chunk"),
            "part": rows.column("shard"),
            "data": cut(answer, edges),
        }
    )


def _remove(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    found = ChunkSegments(chunk)
    totals = answers.filter(pc.equal(answers.column("kind"), 0))
    found.select(joined_data(totals, np.uint32))
    first = joined_data(answers.filter(pc.equal(answers.column("kind"), 1)), np.int64)
    base = np.cumsum(found.count) - found.count
    used = np.flatnonzero(found.segment >= 0)
    earliest = first[base[found.segment[used]] + found.place[used]]
    repeated = found.windows[used][earliest < found.doc_ids[found.text[used]]]
    change = np.bincount(repeated, minlength=len(found.begins) + 1)
    change = change[: len(found.begins) + 1] - np.bincount(
        repeated + WINDOW_WORDS, minlength=len(found.begins) + 1
    )
    removed = np.cumsum(change)[:-1] > 0
    raw, kept = found.data.tobytes(), []
    for a, b in zip(found.firsts[:-1], found.firsts[1:]):
        words = raw[found.begins[a] : found.ends[b - 1]].split() if b > a else []
        if removed[a:b].any():
            words = [word for word, gone in zip(words, removed[a:b]) if not gone]
        kept.append(b" ".join(words).decode())
    sums = np.append(0, np.cumsum(removed))
    return pa.table(
        {
            "doc_id": chunk.column("doc_id"),
            "n_words": np.diff(found.firsts),
            "n_removed": np.diff(sums[found.firsts]),
            "kept_text": kept,
        }
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_removed and kept_text.

    A word goes if a window of 13 words covers it that also starts in a document
    with a smaller doc_id; windows are judged on the input. The words that stay are
    joined by single spaces. Rows with a NULL doc_id come after all others, and
    rows with equal ids don't count as earlier than each other. NULL and short
    texts lose nothing.
    """
    chunks, buckets = in_chunks(docs)
    counts = corpus_counts(chunks, buckets, lambda chunk: ChunkSegments(chunk).anchor_counts())
    sent = (
        chunks.groupBy("chunk")
        .cogroup(counts.groupBy("chunk"))
        .applyInArrow(
            lambda chunk, totals: _send_segments(chunk, totals, SHARDS_PER_BUCKET * buckets),
            "shard long, chunk long, contents binary, sizes binary, holders binary, words binary",
        )
    )
    found = sent.groupBy("shard").applyInArrow(_search_shard, "chunk long, part long, data binary")
    answers = counts.withColumn("kind", F.lit(0)).union(found.withColumn("kind", F.lit(1)))
    return (
        chunks.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string")
    )
