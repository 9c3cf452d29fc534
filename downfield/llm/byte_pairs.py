"""Byte-level BPE by tree reduction, and its inverse.

The encoding of a piece of text is built like a sum over a tree: each half is
encoded on its own, and two neighbours join by re-encoding a window around
their boundary. The window grows until its first and last tokens come out as
they were. Tokens further out then keep the neighbours they had, and a token
sequence is the BPE encoding of its text exactly when each pair of neighbours
is the encoding of theirs, so nothing outside the window can change. Work on
one very long piece thus stays near its length instead of its square.
"""

from __future__ import annotations

import base64
import hashlib
import re as ascii_re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm import texts

# How the text is split before the merges of rank files for byte-level BPE.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LEAF_BYTES = 24
# Ids that are decoded at once; longer rows are halved.
LEAF_IDS = 1 << 12
# Rows decoded at once, which bounds the texts held in a task.
DECODED_ROWS = 256
# White space to the split pattern but not to the word helpers, by code point.
_WIDE = "".join(
    map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_WIDE_SPACE = ascii_re.compile(f"[{_WIDE}]")
# The regex module counts the separators 1C to 1F as white space too; the pattern must not.
_SPACE = rf"\t-\r {_WIDE}"


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes with one set of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        own_space = pattern.replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]")
        own_space = own_space.replace(r"\s", f"[{_SPACE}]")
        self.split = regex.compile(own_space).findall

    def _merge(self, piece: bytes) -> list[bytes]:
        """Join the adjacent pair of lowest rank until none is a token."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks, last = self.ranks, len(self.ranks) + 1
        scores = [ranks.get(a + b, last) for a, b in zip(parts, parts[1:])]
        while scores:
            low = min(scores)
            if low == last:
                break
            i = scores.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i < len(scores):
                scores[i] = ranks.get(parts[i] + parts[i + 1], last)
            if i:
                scores[i - 1] = ranks.get(parts[i - 1] + parts[i], last)
        return parts

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two encoded neighbours taken together."""
        if not left or not right:
            return left + right
        reach_left = reach_right = 1
        while True:
            begin, end = max(len(left) - reach_left, 0), min(reach_right, len(right))
            window = self._merge(b"".join(left[begin:] + right[:end]))
            fixed_left = begin == 0 or window[0] == left[begin]
            fixed_right = end == len(right) or window[-1] == right[end - 1]
            if fixed_left and fixed_right:
                return left[:begin] + window + right[end:]
            reach_left *= 1 if fixed_left else 2
            reach_right *= 1 if fixed_right else 2

    def reduce(self, piece: bytes) -> list[bytes]:
        """Tokens of one piece of the split."""
        if piece in self.ranks:
            return [piece]
        if len(piece) <= LEAF_BYTES:
            return self._merge(piece)
        half = len(piece) // 2
        return self.join(self.reduce(piece[:half]), self.reduce(piece[half:]))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, each piece of the split encoded separately."""
        rank = self.ranks.__getitem__
        return np.array(
            [rank(t) for piece in self.split(text) for t in self.reduce(piece.encode())], np.uint32
        )


class BytePairDecoder:
    """Decodes ids up the tree: each half on its own, then both bytes concatenated."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        ordered = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.counts = np.fromiter(map(len, ordered), np.int64, len(ordered))
        self.begins = np.cumsum(self.counts) - self.counts

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) > LEAF_IDS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return self.bytes[texts.ranges(self.begins[ids], self.counts[ids])].tobytes()


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text before every run of white space that follows a word.

    The split pattern always ends a piece there. A text that holds other white
    space than the six ASCII characters is one chunk.
    """
    _, ends, _ = texts.word_spans(data, offsets)
    cuts = np.union1d(ends, offsets)
    # All other white space of Unicode begins with one of these bytes.
    if np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)).any():
        raw = data.tobytes()
        whole = [
            i
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]))
            if _WIDE_SPACE.search(raw[a:b].decode())
        ]
        for i in whole:
            cuts = cuts[(cuts <= offsets[i]) | (cuts >= offsets[i + 1])]
    return cuts[:-1], cuts[1:]


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and the text's token ids, ``ids``.

    NULL counts as an empty text, which has no ids. Rows are independent, so
    repeated rows and NULL doc ids come back as they are. :func:`decode_documents`
    gives the texts back.
    """
    ranks = load_ranks(ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks)
        cache = texts.EncodingCache(lambda chunks: [encoder.encode(c.decode()) for c in chunks])
        for batch in texts.slices(batches, "text"):
            data, offsets = texts.byte_column(batch.column("text"))
            begins, ends = _chunks(data, offsets)
            ids, counts = cache(data, begins, ends)
            upto = np.append(0, np.cumsum(counts))[np.searchsorted(begins, offsets)]
            lists = pa.ListArray.from_arrays(upto.astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that each row's ids stand for.

    The ids of a whole text give exactly that text. Where ids begin or end within
    a character, its bytes become replacement characters. NULL counts as no ids.
    """
    ranks = load_ranks(ranks_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = BytePairDecoder(ranks)
        for batch in batches:
            for begin in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(begin, DECODED_ROWS)
                found = [
                    decoder.decode(ids.values.to_numpy()).decode(errors="replace") if ids.is_valid else ""
                    for ids in part.column("ids")
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.string())], ["doc_id", "ids", "text"]
                )

    rows = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return rows.mapInArrow(decode, "doc_id long, ids array<int>, text string")


def ids_sha256(column: str) -> Column:
    """SHA-256 of a column of ids as little-endian unsigned 32-bit integers, in hex."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4").tobytes()).hexdigest()
                if ids.is_valid
                else None
                for ids in lists
            ],
            pa.string(),
        )

    return digest(column)
