"""How two tokenizers cut the same text: overlap links, shared groups and their counts.

The tokens of a run of texts form an incidence matrix over its bytes, held in
compressed sparse rows (CSR). Gustavson's row-by-row product A·Bᵀ then gives
each pair of tokens that share bytes. Byte offsets where tokens of both kinds
end cut a text into groups; the products of the group incidence matrices give
the pairs that share a group, which are counted but not listed.

How often a pair of ids is linked in the whole corpus takes two exchanges of
packed arrays. A chunk of texts sends each distinct pair once, so frequent pairs
stay cheap, and all pairs of an id of B meet in one place, which finds the most
frequent ones.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from downfield.llm import chunks, texts
from downfield.llm.components import stored

# Distinct spans whose encodings a task remembers for each tokenizer.
CACHED_SPANS = 800_000
# Spans encoded, and bytes of text aligned and stored in a row, at once. Both bound the
# memory of a task.
ENCODED_SPANS = 4096
ALIGNED_BYTES = 256 << 10
# Stands for a span whose tokens don't give its bytes back.
_BROKEN = np.uint32(0xFFFFFFFF)
_SCRAMBLE = 0x9E3779B1

COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_shared"]


class Csr:
    """A 0/1 matrix in compressed sparse rows."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray):
        self.starts, self.columns = starts, columns

    @classmethod
    def spans(cls, sizes: np.ndarray) -> Csr:
        """Row i holds the next ``sizes[i]`` columns: tokens over the bytes that they cover."""
        starts = np.append(0, np.cumsum(sizes))
        return cls(starts, np.arange(starts[-1]))

    def transposed_spans(self) -> Csr:
        """The transpose of a matrix whose every column lies in exactly one row."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Csr(np.arange(len(rows) + 1), rows)

    def __matmul__(self, other: Csr) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of each nonzero entry of the product, in order.

        Every entry of a row picks a row of ``other``; those rows together hold the
        columns of the product's row. Both factors are runs, so equal columns of a
        row come one after the other.
        """
        sizes = np.diff(other.starts)[self.columns]
        columns = other.columns[texts.ranges(other.starts[self.columns], sizes)]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        first = np.ones(len(rows), bool)
        first[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
        return rows[first], columns[first]


class _SpanCache(texts.EncodingCache):
    """An encoding cache whose ``encode`` gives all ids in a row and the number for each span."""

    def _learn(self, keys: np.ndarray, spans: list[bytes]) -> None:
        if len(self.keys) + len(keys) > self.limit:
            self._clear()
        ids, counts = self.encode(spans)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(counts) - counts])
        self.keys, self.begins = keys[order], begins[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])


class _Vocabulary:
    """A tokenizer's tokens as bytes, with its encoder for spans that begin with a space."""

    def __init__(self, tokens: list[bytes], encode: Callable[[list[bytes]], list[list[int]]]):
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.encode = encode
        self.cache = _SpanCache(self._checked, CACHED_SPANS)

    def _checked(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the spans; those of a span that they don't give back are marked as broken."""
        found = []
        for at in range(0, len(spans), ENCODED_SPANS):
            found += self.encode(spans[at : at + ENCODED_SPANS])
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))
        given = np.frombuffer(b"".join(spans), np.uint8)
        sizes = np.fromiter(map(len, spans), np.int64, len(spans))
        back = self.bytes[texts.ranges(self.begins[ids], self.sizes[ids])]
        back_sizes = np.diff(_upto(self.sizes[ids])[_upto(counts)])
        broken = back_sizes != sizes
        # Compare span by span: from the first one of another size on, bytes are shifted.
        both = ~broken
        same = given[np.repeat(both, sizes)] == back[np.repeat(both, back_sizes)]
        broken[both] = np.diff(_upto(~same)[_upto(sizes[both])]) > 0
        ids[np.repeat(broken, counts)] = _BROKEN
        return ids, counts


def _byte_level(path: str) -> _Vocabulary:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write printable bytes as they are and the others from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        tokens[number] = bytes(byte_of.get(c, 0) for c in token)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))

    def encode(spans: list[bytes]) -> list[list[int]]:
        # One call for many spans is faster; a span that ends in white space ends its call.
        closed = [0x20 < span[-1] < 0x7F for span in spans]
        edges = [0, *(i for i, after in enumerate(closed[:-1], 1) if not after), len(spans)]
        joined = [b"".join(spans[a:b]).decode() for a, b in zip(edges, edges[1:])]
        ids = [i for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False) for i in e.ids]
        upto = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([len(span) for span in spans]), "left") + 1
        return [ids[a:b] for a, b in zip([0, *upto.tolist()], upto.tolist())]

    return _Vocabulary(tokens, encode)


def _pieces(path: str) -> _Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def as_bytes(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    tokens = [as_bytes(model.id_to_piece(i)) for i in range(model.get_piece_size())]
    space = [model.piece_to_id("▁")]

    def encode(spans: list[bytes]) -> list[list[int]]:
        # The model adds the leading space itself, but not to an empty text.
        found = model.encode([span[1:].decode() for span in spans], num_threads=1)
        return [ids or space for ids in found]

    return _Vocabulary(tokens, encode)


def _padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts, each with a space before it; empty texts stay empty."""
    data, offsets = texts.byte_column(column)
    filled = np.diff(offsets) > 0
    spaces = offsets[:-1][filled]
    return np.insert(data, spaces, 0x20), offsets + np.append(0, np.cumsum(filled))


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Edges of spans that both tokenizers encode as they would within the whole text.

    Neither has a token that goes on from a printable ASCII character to a space.
    """
    edges = np.zeros(len(data) + 1, bool)
    edges[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F) & (data[1:] == 0x20)
    edges[offsets] = True
    return np.flatnonzero(edges)


class _Digits:
    """The decimal numbers 0, 1, 2, ... followed by one of three separators, as one byte array."""

    def __init__(self, count: int, last: str):
        words = [f"{i}{end}".encode() for end in (",", last) for i in range(count)]
        self.count = count
        self.bytes = np.frombuffer(b"".join(words), np.uint8)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.begins = np.cumsum(self.sizes) - self.sizes


def _written(a: np.ndarray, b: np.ndarray, ends_a, ends_b, names: tuple[_Digits, _Digits]):
    """``a1,a2|b1;a3|b2,b3;``: the groups as text, and for each group where its text ends.

    ``ends_a`` and ``ends_b`` have the number of tokens up to the end of each group.
    """
    sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    place_a = np.arange(len(a)) + np.repeat(ends_b - sizes_b, sizes_a)
    place_b = np.arange(len(b)) + np.repeat(ends_a, sizes_b)
    begins, sizes = (np.empty(len(a) + len(b), np.int64) for _ in "ab")
    base = 0
    for ids, ends, places, digits in ((a, ends_a, place_a, names[0]), (b, ends_b, place_b, names[1])):
        word = ids.astype(np.int64)
        word[ends - 1] += digits.count
        begins[places], sizes[places] = digits.begins[word] + base, digits.sizes[word]
        base += len(digits.bytes)
    table = np.concatenate([digits.bytes for digits in names])
    upto = np.append(0, np.cumsum(sizes))
    return table[texts.ranges(begins, sizes)].tobytes(), upto[ends_a + ends_b]


def _upto(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))


class _Aligner:
    """Aligns the texts of Arrow batches."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.a, self.b = _byte_level(byte_level_file), _pieces(piece_file)
        self.names = _Digits(len(self.a.sizes), "|"), _Digits(len(self.b.sizes), ";")

    def _tokens(self, vocabulary: _Vocabulary, data, cuts, offsets) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and for each text the number of its first one."""
        ids, counts = vocabulary.cache(data, cuts[:-1], cuts[1:])
        return ids, _upto(counts)[np.searchsorted(cuts, offsets)]

    def __call__(self, column: pa.Array) -> tuple[dict[str, np.ndarray], list[str], np.ndarray]:
        """Counts and group digests per text, and the id pairs of all links."""
        data, offsets = _padded(column)
        rows = len(offsets) - 1
        cuts = _cuts(data, offsets)
        (a, first_a), (b, first_b) = (self._tokens(v, data, cuts, offsets) for v in (self.a, self.b))
        broken = np.zeros(rows, bool)
        for ids, first in ((a, first_a), (b, first_b)):
            broken |= np.diff(_upto(ids == _BROKEN)[first]) > 0
        kept_a, kept_b = (np.repeat(~broken, np.diff(first)) for first in (first_a, first_b))
        a, b = a[kept_a], b[kept_b]
        first_a, first_b = _upto(kept_a)[first_a], _upto(kept_b)[first_b]

        rows_a, rows_b = Csr.spans(self.a.sizes[a]), Csr.spans(self.b.sizes[b])
        link_a, link_b = rows_a @ rows_b.transposed_spans()
        at_a, at_b = (np.zeros(rows_a.starts[-1] + 1, bool) for _ in "ab")
        at_a[rows_a.starts[1:]], at_b[rows_b.starts[1:]] = True, True
        ends_a = np.flatnonzero(at_b[rows_a.starts[1:]]) + 1
        ends_b = np.flatnonzero(at_a[rows_b.starts[1:]]) + 1
        group_upto = np.searchsorted(ends_a, first_a, "right")
        link_upto = np.searchsorted(link_a, first_a)
        # Row sums of the product of group incidences: tokens of A times tokens of B in a group.
        shared = _upto(np.diff(ends_a, prepend=0) * np.diff(ends_b, prepend=0))
        written, text_ends = _written(a, b, ends_a, ends_b, self.names)
        text_upto = np.append(0, text_ends)[group_upto]
        digests = [
            hashlib.sha256(written[begin : end - 1]).hexdigest() if end > begin else ""
            for begin, end in zip(text_upto[:-1].tolist(), text_upto[1:].tolist())
        ]
        counts = {
            "n_a": np.diff(first_a),
            "n_b": np.diff(first_b),
            "n_groups": np.diff(group_upto),
            "n_links": np.diff(link_upto),
            "n_shared": np.diff(shared[group_upto]),
        }
        scrambled = b[link_b].astype(np.uint64) * np.uint64(_SCRAMBLE) & np.uint64(0xFFFFFFFF)
        return counts, digests, scrambled << np.uint64(32) | a[link_a]


_DOCUMENTS = "doc_id: array<bigint>, groups_sha256: array<string>, " + ", ".join(
    f"{name}: array<bigint>" for name in ("n_a", "n_b", "n_groups", "n_links", "n_shared")
)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how the tokens of two vocabularies overlap in its text.

    A is a byte-level BPE file of the tokenizers library, B a sentencepiece model;
    both encode a space and the text, without special tokens. Returns doc_id,
    groups_sha256 and the counts n_a, n_b (tokens), n_groups (runs of text at whose
    ends both kinds of token end), n_links (overlapping pairs), n_best (links whose
    id pair is the most frequent one of its B id in the corpus, ties included),
    count_sum (corpus-wide counts of the links' id pairs, summed) and n_shared (pairs
    that share a group). ``groups_sha256`` digests the groups written as
    ``a1,a2|b1;a3|b2,b3``. Missing and empty texts, and those that the tokens of a
    vocabulary don't give back, have no tokens: zeros and an empty digest. Rows
    are independent; missing and repeated doc ids come back as they are.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(byte_level_file, piece_file)
        for batch in texts.slices(batches, "text", ALIGNED_BYTES):
            counts, found, links = aligner(batch.column("text"))
            digests = pa.array(found, pa.string())
            codes, pairs = pd.factorize(links)
            order = np.argsort(pairs)
            place = np.empty(len(pairs), np.uint32)
            place[order] = np.arange(len(pairs))
            packed = {
                "pairs": pairs[order],
                "totals": np.bincount(codes, minlength=len(pairs))[order].astype(np.uint32),
                "codes": place[codes],
            }
            columns = {"doc_id": batch.column("doc_id"), "groups_sha256": digests}
            columns |= {name: pa.array(values) for name, values in counts.items()}
            yield pa.RecordBatch.from_pydict(
                {name: pa.ListArray.from_arrays([0, len(c)], c) for name, c in columns.items()}
                | {name: chunks.cut(values, np.array([0, len(values)])) for name, values in packed.items()}
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = _DOCUMENTS.replace(":", "") + ", pairs binary, totals binary, codes binary"
    aligned = stored(
        rows.mapInArrow(align, schema).withColumn("chunk", F.monotonically_increasing_id()), "token-links"
    )
    size = aligned.agg(F.sum(F.octet_length("pairs"))).first()[0] or 0
    buckets = size // chunks.BUCKET_BYTES + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = chunks.uncut(row["pairs"], np.uint64)
                bucket, edges = chunks.bucket_edges(pairs, buckets)
                yield pa.RecordBatch.from_pydict({
                    "bucket": bucket,
                    "chunk": np.full(len(bucket), row["chunk"]),
                    "keys": chunks.cut(pairs, edges),
                    "counts": chunks.cut(chunks.uncut(row["totals"], np.uint32), edges),
                })

    def add(rows: pa.Table) -> pa.Table:
        """Corpus totals of the pairs, doubled, plus one where it is the most of the B id."""
        keys = [chunks.uncut(k, np.uint64) for k in rows.column("keys").to_pylist()]
        counts = [chunks.uncut(c, np.uint32) for c in rows.column("counts").to_pylist()]
        pairs, codes = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(pairs), np.int64)
        np.add.at(totals, codes, np.concatenate(counts).astype(np.int64))
        _, of_b = np.unique(pairs >> np.uint64(32), return_inverse=True)
        most = np.zeros(len(pairs), np.int64)
        np.maximum.at(most, of_b, totals)
        answers = (2 * totals + (totals == most[of_b]))[codes]
        edges = _upto([len(k) for k in keys])
        return pa.table({
            "chunk": rows.column("chunk"), "part": rows.column("bucket"), "data": chunks.cut(answers, edges)
        })

    def total(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        answers = chunks.joined_data(right, np.int64)[chunks.uncut(row["codes"], np.uint32)]
        upto = _upto(row["n_links"])
        sums = {"n_best": _upto(answers & 1)[upto], "count_sum": _upto(answers >> 1)[upto]}
        columns = row | {name: np.diff(sums) for name, sums in sums.items()}
        return pa.table({name: pa.array(columns[name], kind) for name, kind in result.items()})

    result = {"doc_id": pa.int64()} | dict.fromkeys(COUNTS, pa.int64()) | {"groups_sha256": pa.string()}
    sent = aligned.select("chunk", "pairs", "totals").mapInArrow(
        send, "bucket long, chunk long, keys binary, counts binary"
    )
    answers = sent.groupBy("bucket").applyInArrow(add, "chunk long, part long, data binary")
    # A chunk of texts without links has no answers but keeps its rows.
    return (
        aligned.drop("pairs", "totals")
        .groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(total, ", ".join(f"{n} {'string' if t == pa.string() else 'long'}" for n, t in result.items()))
    )
