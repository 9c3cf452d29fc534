"""Stupid-backoff language-model scores of every document under the rest of the corpus.

N-gram counts live in tables partitioned by the n-grams' hash. The n-grams of the
documents join them chunk by chunk, and the logarithms are summed per document.
A document's own n-grams are taken out of the counts that score it; otherwise no
n-gram would ever be unseen.

Words and pairs are counted first, then longer n-grams length by length. Another
document can hold an n-gram only if it holds both parts of one word less, so
all others are left out of the exchange.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm import texts
from downfield.llm.chunks import corpus_counts, in_chunks, joined_data
from downfield.llm.components import stored

BACKOFF = 0.4


def rounds(order: int) -> list[list[int]]:
    """The lengths of n-grams that are counted together, in turn."""
    return [[1, 2][:order], *([n] for n in range(3, order + 1))]


class ChunkNgrams:
    """The n-grams of a chunk's texts, and how often other texts hold them.

    ``others`` has an array for each length counted so far, with the n-gram that
    ends at each word. No n-gram spans two texts.
    """

    def __init__(self, chunk: pa.Table):
        data, offsets = texts.byte_column(chunk.column("text").combine_chunks())
        begins, ends, firsts = texts.word_spans(data, offsets)
        self.words = self.grams = texts.span_hashes(data, begins, ends)
        self.sizes = np.diff(firsts)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = texts.ranges(np.zeros(len(self.sizes), np.int64), self.sizes)
        self.others: list[np.ndarray] = []

    def ends(self, length: int) -> np.ndarray:
        """The words with which an n-gram ends."""
        return np.flatnonzero(self.place >= length - 1)

    def shared(self, lengths: list[int]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Hashes of the n-grams that other texts may hold, and their last words by length."""
        hashes, lasts = [], []
        for n in lengths:
            if n > 1:
                self.grams = texts.mix(self.grams[:-1] * np.uint64(3) + texts.mix(self.words[n - 1 :]))
            last = self.ends(n)
            if n > 2:
                shorter = self.others[n - 2]
                last = last[(shorter[last] > 0) & (shorter[last - 1] > 0)]
            hashes.append(self.grams[last - (n - 1)])
            lasts.append(last)
        return np.concatenate(hashes), lasts

    def learn(self, totals: pa.Table, order: int) -> None:
        """Take in the corpus totals of all rounds up to n-grams of ``order`` words."""
        for number, lengths in enumerate(rounds(order)):
            hashes, lasts = self.shared(lengths)
            _, codes, _ = _distinct(hashes)
            total = joined_data(totals.filter(pc.equal(totals.column("round"), number)), np.uint32).astype(np.float64)
            for last, level in zip(lasts, np.split(codes, np.cumsum([len(last) for last in lasts])[:-1])):
                found = np.zeros(len(self.words))
                found[last] = _others(total, level, self.text[last])
                self.others.append(found)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the place of each value among them, and their counts."""
    codes, keys = pd.factorize(values)
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    codes = place[codes]
    return keys[order], codes, np.bincount(codes, minlength=len(keys))


def _others(totals: np.ndarray, codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Corpus counts of n-grams without those in the same text."""
    own, _ = pd.factorize(text * np.int64(len(totals) + 1) + codes)
    return totals[codes] - np.bincount(own)[own] if len(own) else np.empty(0)


def _counter(lengths: list[int]) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """A function giving a chunk's n-grams of these lengths and their counts, from the totals of shorter ones."""

    def count(chunk: pa.Table, known: pa.Table | None = None) -> tuple[np.ndarray, np.ndarray]:
        grams = ChunkNgrams(chunk)
        if known is not None:
            grams.learn(known, lengths[0] - 1)
        keys, _, counts = _distinct(grams.shared(lengths)[0])
        return keys, counts

    return count


def score_documents(docs: DataFrame, backoff: float = BACKOFF, order: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, log_score and mean_log_score.

    A word is scored after the ``order`` - 1 words before it, or as many as the
    text has: count(those words and it) / count(those words). If no other document
    has them together, the score is ``backoff`` times that after one word less. A
    word after none has its share of all words, and one found nowhere else counts
    as half a word. Natural logarithms are summed over the text. Texts without
    words, NULL among them, have a sum of 0 and a NULL mean. Repeated rows are
    documents of their own and see each other.
    """
    chunks, buckets = in_chunks(docs)
    counted: list[DataFrame] = []
    for number, lengths in enumerate(rounds(order)):
        if counted:
            # Storing the totals of a round deletes what was shuffled for them.
            counted[-1] = stored(counted[-1], "ngrams")
        known = reduce(DataFrame.unionByName, counted) if counted else None
        counted.append(corpus_counts(chunks, buckets, _counter(lengths), known).withColumn("round", F.lit(number)))
    totals = reduce(DataFrame.unionByName, counted)

    def score(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        grams = ChunkNgrams(chunk)
        grams.learn(counts, order)
        text, sizes = grams.text, grams.sizes
        logs = np.log(np.maximum(grams.others[0], 0.5) / max(corpus_words, 1))
        for n, (shorter, found) in enumerate(zip(grams.others, grams.others[1:]), 2):
            last = grams.ends(n)
            logs[last] = np.where(
                found[last] > 0,
                np.log(np.maximum(found[last], 1) / np.maximum(shorter[last - 1], 1)),
                logs[last] + np.log(backoff),
            )
        sums = np.bincount(text, logs, len(sizes))
        means = np.divide(sums, sizes, out=np.zeros(len(sizes)), where=sizes > 0)
        return pa.table(
            {
                "doc_id": chunk.column("doc_id"),
                "n_words": sizes,
                "log_score": sums,
                "mean_log_score": pa.array(means, mask=sizes == 0),
            }
        )

    corpus_words = word_total(chunks)
    return (
        chunks.groupBy("chunk")
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(score, "doc_id long, n_words long, log_score double, mean_log_score double")
    )


def word_total(chunks: DataFrame) -> int:
    """All words of the corpus."""

    def count(batches):
        for batch in texts.slices(batches, "text"):
            begins, _, _ = texts.word_spans(*texts.byte_column(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"n": [len(begins)]})

    return chunks.select("text").mapInArrow(count, "n long").groupBy().sum("n").first()[0] or 0
