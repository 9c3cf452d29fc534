"""Token-id files: documents as fixed-width packed ids with block offsets.

A file holds the ids of many documents in a row. Each id takes as many bits as
the vocabulary needs, and every :data:`BLOCK_IDS` ids start on a fresh byte, so
any block unpacks on its own with numpy. Layout, little-endian::

    8 bytes   b"PACKIDS1"
    blocks    BLOCK_IDS ids each (the last may hold fewer), packed
    table     doc_id int64, first id uint64 per document
              file offset uint64 per block
    24 bytes  documents, ids, bits per id as uint64

Files are written by tasks to the shared folder and named in a manifest table
that Spark commits; files of failed attempts are in no manifest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm import texts
from downfield.llm.task_files import (
    new_task_file,
    one_task_each,
    open_file,
    with_running_total,
    write_manifest,
)

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 16
_HEAD, _TAIL = len(MAGIC), 24


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, most significant first, padded to a byte."""
    if bits % 8 == 0:
        return ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - bits // 8 :].tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of :func:`pack`."""
    wide = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        packed = np.frombuffer(data, np.uint8, count * bits // 8)
        wide[:, 4 - bits // 8 :] = packed.reshape(count, -1)
    else:
        spread = np.zeros((count, 32), np.uint8)
        flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits)
        spread[:, 32 - bits :] = flat.reshape(count, bits)
        wide = np.packbits(spread, axis=1)
    return np.ascontiguousarray(wide).view(">u4").ravel().astype(np.uint32)


class IdWriter:
    """Writes one file; documents arrive in order and blocks leave as they fill."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.at = stream.write(MAGIC)
        self.docs: list[np.ndarray] = []
        self.firsts: list[np.ndarray] = []
        self.blocks: list[int] = []
        self.rest = np.empty(0, np.uint32)
        self.total = 0

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.at)
        self.at += self.stream.write(pack(ids, self.bits))

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Append documents: their ids in a row and the number of ids of each."""
        self.docs.append(doc_ids)
        self.firsts.append(self.total + np.cumsum(counts) - counts)
        self.total += len(ids)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) - len(ids) % BLOCK_IDS
        for begin in range(0, whole, BLOCK_IDS):
            self._block(ids[begin : begin + BLOCK_IDS])
        self.rest = ids[whole:]

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        docs = np.concatenate([np.empty(0, np.int64), *self.docs])
        firsts = np.concatenate([np.empty(0, np.int64), *self.firsts])
        self.stream.write(docs.astype("<i8").tobytes())
        self.stream.write(firsts.astype("<u8").tobytes())
        self.stream.write(np.array(self.blocks, "<u8").tobytes())
        self.stream.write(np.array([len(docs), self.total, self.bits], "<u8").tobytes())
        self.stream.close()


class IdReader:
    """Random access to one file: only the blocks that hold a document are read."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.seek(0, 2)
        docs, self.total, self.bits = self._table(size - _TAIL, 3).tolist()
        blocks = -(-self.total // BLOCK_IDS)
        table = size - _TAIL - 8 * (2 * docs + blocks)
        stream.seek(0)
        if size < _HEAD + _TAIL or stream.read(_HEAD) != MAGIC or table < _HEAD:
            raise ValueError("not a packed id file")
        self.doc_ids = self._table(table, docs).astype(np.int64)
        self.firsts = np.append(self._table(table + 8 * docs, docs), self.total).astype(np.int64)
        self.blocks = np.append(self._table(table + 16 * docs, blocks), table).astype(np.int64)
        self.cached = (-1, np.empty(0, np.uint32))

    def _table(self, at: int, count: int) -> np.ndarray:
        self.stream.seek(at)
        return np.frombuffer(self.stream.read(8 * count), "<u8")

    def _block(self, number: int) -> np.ndarray:
        if self.cached[0] != number:
            begin, end = self.blocks[number : number + 2].tolist()
            self.stream.seek(begin)
            count = min(BLOCK_IDS, self.total - number * BLOCK_IDS)
            self.cached = number, unpack(self.stream.read(end - begin), count, self.bits)
        return self.cached[1]

    def ids(self, position: int) -> np.ndarray:
        """The ids of the document at ``position`` of this file."""
        begin, end = self.firsts[position : position + 2].tolist()
        parts = [
            self._block(b)[max(begin - b * BLOCK_IDS, 0) : end - b * BLOCK_IDS]
            for b in range(begin // BLOCK_IDS, -(-end // BLOCK_IDS))
        ]
        return np.concatenate([np.empty(0, np.uint32), *parts])


def _piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, cut again where a Latin letter meets ASCII punctuation.

    The tokenizer separates the two as well, so pieces encode alone, and far
    fewer of them are distinct than of words with their commas and stops.
    """
    begins, ends, _ = texts.word_spans(data, offsets)
    before, after = data[:-1], data[1:]
    letter = (before >= 97) & (before <= 122)
    if len(data) > 2:
        accent = (before[1:] >= 0x80) & (before[1:] != 0x97) & (before[1:] != 0xB7)
        letter[1:] |= accent & (data[:-2] == 0xC3)
    stop = np.isin(after, np.frombuffer(b'.,;:!?"()|', np.uint8))
    cuts = np.flatnonzero(letter & stop) + 1
    inner = cuts[~np.isin(cuts, begins)]
    return np.sort(np.append(begins, inner)), np.sort(np.append(ends, inner))


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def _tokenizer(vocabulary: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_texts(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Doc ids, id counts and ids of each slice; every document ends with ``end_id``."""
    tokenizer = _tokenizer(vocabulary)
    cache = texts.EncodingCache(
        lambda pieces: [
            np.array(found.ids, np.uint32)
            for found in tokenizer.encode_batch_fast(
                [piece.decode() for piece in pieces], add_special_tokens=False
            )
        ]
    )
    for batch in texts.slices(batches, "text"):
        data, offsets = texts.byte_column(batch.column("text"))
        data = _lower(data)
        begins, ends = _piece_spans(data, offsets)
        ids, counts = cache(data, begins, ends)
        upto = np.append(0, np.cumsum(counts))[np.searchsorted(begins, offsets)]
        doc_ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
        yield doc_ids, np.diff(upto) + 1, np.insert(ids, upto[1:], end_id)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2
) -> DataFrame:
    """Write ``docs`` (doc_id, text) in ascending doc_id order; return the manifest.

    The manifest has a row per file: ``path``, ``part`` (their order), ``n_docs``,
    ``n_ids``, and ``start``, the ids in all files before it. ``tokenizer_file``
    must lower-case its input and drop white space. NULL texts hold only the end
    id; NULL doc ids come first and read back as -1; rows with equal ids stay
    rows of their own; an empty table makes no file.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        vocabulary = source.read()
    bits = int(max(_tokenizer(vocabulary).get_vocab_size() - 1, end_id)).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for doc_ids, counts, ids in encode_texts(batches, vocabulary, end_id):
            if writer is None:
                part, path, stream = new_task_file(folder, "ids")
                writer, n_docs = IdWriter(stream, bits), 0
            writer.add(doc_ids, counts, ids)
            n_docs += len(doc_ids)
        if writer is not None:
            writer.close()
            row = {"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [writer.total]}
            yield pa.RecordBatch.from_pydict(row)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long")
    return with_running_total(write_manifest(files, folder), "part", "n_ids", "start")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                with open_file(path) as stream:
                    reader = IdReader(stream)
                    sums = [
                        zlib.crc32(reader.ids(i).astype("<u4").tobytes())
                        for i in range(len(reader.doc_ids))
                    ]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": reader.doc_ids,
                            "start": start + reader.firsts[:-1],
                            "n_tokens": np.diff(reader.firsts),
                            "ids_crc32": pa.array(sums, pa.int64()),
                        }
                    )

    return one_task_each(manifest).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
