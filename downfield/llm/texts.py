"""Whole columns of text as byte arrays: words, hashes and cached encodings.

Tasks that read text in Arrow batches use these helpers instead of looping
over words. A word is a run of bytes other than the six ASCII white-space
characters; NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are taken in slices of about this many bytes, which bounds the arrays
# held at once; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE.encode())] = True
_FACTOR = 0x9E3779B97F4A7C15


def _powers(factor: int, count: int) -> np.ndarray:
    steps = np.full(count, factor, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the hash factor and of its inverse, grown as longer slices come."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up = _powers(_FACTOR, count)
            cls.down = _powers(pow(_FACTOR, -1, 1 << 64), count)
        return cls.up, cls.down


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(
    batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``size`` bytes."""
    for batch in batches:
        _, offsets = byte_column(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and for each text the number of its first word."""
    inside = ~_IS_SPACE[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edges[1:-1]
    ends[:-1] &= ~inside[1:] | edges[1:-1]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes."""
    return run_hashes(data.astype(np.uint64) + np.uint64(1), begins, ends)


def run_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of 64-bit values, such as the words of a passage."""
    up, down = _Powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def ranges(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``begin, begin + 1, ...`` for each begin and count."""
    total = int(counts.sum())
    first = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(begins - first, counts)


class EncodingCache:
    """Token ids of spans of text, encoded once for each distinct span.

    ``encode`` gets a list of distinct byte strings and returns one id array
    each. Spans are known by a 64-bit hash. The cache starts afresh above
    ``limit`` spans, so its memory doesn't grow with the data.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[np.ndarray]], limit: int = 1_500_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.begins = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, spans: list[bytes]) -> None:
        if len(self.keys) + len(keys) > self.limit:
            self._clear()
        found = self.encode(spans)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, *found]).astype(np.uint32, copy=False)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.begins = np.concatenate([self.begins, begins])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return at, self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def __call__(
        self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans in a row, and the number of ids of each span."""
        if not len(begins):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        codes, keys = pd.factorize(span_hashes(data, begins, ends))
        order = np.argsort(keys)
        at, known = self._find(keys[order])
        if not known.all():
            first = np.empty(len(keys), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            new = order[~known]
            raw = data.tobytes()
            spans = [raw[a:b] for a, b in zip(begins[first[new]], ends[first[new]])]
            cleared = len(self.keys) + len(new) > self.limit
            if cleared:
                spans = [raw[a:b] for a, b in zip(begins[first[order]], ends[first[order]])]
                new = order
            self._learn(keys[new], spans)
            at, _ = self._find(keys[order])
        place = np.empty(len(keys), np.int64)
        place[order] = at
        place = place[codes]
        counts = self.counts[place]
        return self.ids[ranges(self.begins[place], counts)], counts
