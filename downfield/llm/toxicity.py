"""Toxicity scores from a small bidirectional recurrent network, trained in numpy.

Each word enters with what is known of it as a word and of its character
n-grams: how much likelier they make the toxic label, learned from the
documents of the training sample. Gated recurrent units read every window of
words in both directions, attention pools their states into the window's
score, and the worst window decides a document's. Windows overlap and cover the
whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm import texts

WINDOW, STRIDE, UNITS = 32, 24, 8
_LEVELS = 255
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def word_keys(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each word, numbers for all its character n-grams, and how many it has of those.

    The first 6, 7 and 8 bytes stand for a word's stem, every run of 5 bytes for its
    endings and parts. An n-gram's number consists of its bytes.
    """
    marked = [f"<{word}>".encode() for word in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    begins = np.cumsum(sizes + 8) - sizes - 8
    data = np.frombuffer(bytes(8).join([*marked, b""]), np.uint8)
    own = texts.span_hashes(data, begins, begins + sizes)

    def packed(at: np.ndarray, count: int) -> np.ndarray:
        number = np.zeros(len(at), np.uint64)
        for i in range(count):
            number = number << np.uint64(8) | data[at + i]
        return number

    runs = np.maximum(sizes - 4, 1)
    each = runs + 3
    first = np.cumsum(each) - each
    found = np.empty(each.sum(), np.uint64)
    for i in range(3):
        found[first + i] = packed(begins, 6 + i)
    found[texts.ranges(first + 3, runs)] = packed(texts.ranges(begins, runs), 5)
    return own, found, each


def _parts(words: list[str]) -> Iterator[list[str]]:
    """A vocabulary in parts, as all its n-grams at once take far more memory than the words."""
    return (words[at : at + 10_000] for at in range(0, len(words), 10_000))


def plain(word: str) -> str:
    """A word in lower case without punctuation or symbols around it."""
    word = word.lower()
    return word if word.isalnum() else _EDGES.sub("", word)


class Evidence:
    """How much likelier words and n-grams make the toxic label, from training documents.

    ``split`` has each document's words as places in ``vocabulary``.
    """

    def __init__(self, vocabulary: list[str], split: list[np.ndarray], labels: np.ndarray, prior: float):
        self.prior = prior
        self.keys = np.unique(np.concatenate(
            [np.empty(0, np.uint64), *(np.unique(np.concatenate(word_keys(some)[:2])) for some in _parts(vocabulary))]
        ))
        own, found, each = self._places(vocabulary)
        first = np.cumsum(each) - each
        self.counts = np.zeros((2, len(self.keys)), np.int64)
        for words, toxic in zip(split, labels.astype(int)):
            words = np.unique(words)
            parts = found[texts.ranges(first[words], each[words])]
            self.counts[toxic, np.unique(np.concatenate([own[words], parts]))] += 1

    def _places(self, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """:func:`word_keys` of the vocabulary, as places in ``keys``."""
        owns, founds, eaches = [np.empty(0, np.int32)], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for some in _parts(vocabulary):
            own, found, each = word_keys(some)
            owns.append(np.searchsorted(self.keys, own).astype(np.int32))
            founds.append(np.searchsorted(self.keys, found).astype(np.int32))
            eaches.append(each)
        return np.concatenate(owns), np.concatenate(founds), np.concatenate(eaches)

    def weigh(self, own: int | None = None) -> WordInputs:
        """Weights of all words and n-grams found in more than one document.

        ``own`` is the label of training documents; their own count is then left
        out, as it is missing for a new document.
        """
        common = self.counts.sum(0) > 1
        clean, toxic = self.counts[:, common]
        clean, toxic = np.maximum(clean - (own == 0), 0), np.maximum(toxic - (own == 1), 0)
        share = (toxic + 3 * self.prior) / (clean + toxic + 3)
        weights = np.log(share / (1 - share)) - log(self.prior / (1 - self.prior))
        weights[clean + toxic < 2] = 0
        # Key 0 stands for no word, so the table is never empty.
        return WordInputs(np.append(np.uint64(0), self.keys[common]), np.append(0, weights).astype(np.float32))


@dataclass
class WordInputs:
    """The network's inputs of words, each word's packed into the bytes of one number."""

    keys: np.ndarray
    weights: np.ndarray

    def _find(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.weights[at], np.float32(0))

    def __call__(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.empty(0, np.uint32)
        own, found, each = word_keys(words)
        by_gram, first = self._find(found), np.cumsum(each) - each
        inputs = self._find(own), np.maximum.reduceat(by_gram, first), np.add.reduceat(by_gram, first) / each
        own, most, mean = ((np.clip(x / 8 + 0.5, 0, 1) * _LEVELS).astype(np.uint32) for x in inputs)
        return own | most << 8 | mean << 16


def unpack_inputs(codes: np.ndarray) -> np.ndarray:
    """The three inputs of each packed word."""
    levels = np.stack([(codes >> s) & 0xFF for s in (0, 8, 16)], axis=-1)
    return (levels.astype(np.float32) / _LEVELS - 0.5) * 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


@dataclass
class Network:
    """Weights by name; each direction has its own recurrent set."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)
        weights = {}
        for way in "fb":
            weights[f"{way}x"] = draw.normal(0, 0.4, (3, 3 * UNITS))
            weights[f"{way}h"] = draw.normal(0, 0.2, (UNITS, 3 * UNITS))
            weights[f"{way}0"] = np.zeros(3 * UNITS)
        weights["look"] = draw.normal(0, 0.2, 2 * UNITS)
        weights["out"] = draw.normal(0, 0.2, 2 * UNITS)
        weights["bias"] = np.zeros(1)
        return cls({name: w.astype(np.float32) for name, w in weights.items()})

    def _read(self, x: np.ndarray, there: np.ndarray, way: str, trace: list | None) -> np.ndarray:
        """States after each word, read from the front; words come first in all arrays."""
        w, u = self.weights, UNITS
        given = x @ w[f"{way}x"] + w[f"{way}0"]
        state = np.zeros((x.shape[1], u), np.float32)
        states = np.empty((*x.shape[:2], u), np.float32)
        missing = ~there
        for t in range(len(x)):
            inner = state @ w[f"{way}h"]
            gates = _sigmoid(given[t, :, : 2 * u] + inner[:, : 2 * u])
            hold, reset = gates[:, :u], gates[:, u:]
            new = np.tanh(given[t, :, 2 * u :] + reset * inner[:, 2 * u :])
            if missing[t].any():
                hold[missing[t]] = 1
            if trace is not None:
                trace.append((state, hold, reset, new, inner[:, 2 * u :]))
            state = new + hold * (state - new)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, there: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """A logit per window. ``x`` is (words, windows, inputs); ``there`` marks real words."""
        steps = {way: [] if trace is not None else None for way in "fb"}
        ahead = self._read(x, there, "f", steps["f"])
        back = self._read(x[::-1], there[::-1], "b", steps["b"])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        looks = np.where(there, states @ self.weights["look"], np.float32(-1e9))
        looks = np.exp(looks - looks.max(0))
        looks /= looks.sum(0)
        pooled = (looks[..., None] * states).sum(0)
        if trace is not None:
            trace |= {"steps": steps, "states": states, "looks": looks, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradients(self, x: np.ndarray, there: np.ndarray, error: np.ndarray, trace: dict) -> dict:
        """Gradients of the loss, given its derivative by each logit."""
        w, u = self.weights, UNITS
        states, looks = trace["states"], trace["looks"]
        found = {"out": error @ trace["pooled"], "bias": error.sum(keepdims=True)}
        by_pooled = error[:, None] * w["out"]
        by_look = (by_pooled * states).sum(2)
        by_look = looks * (by_look - (looks * by_look).sum(0))
        found["look"] = (by_look[..., None] * states).sum((0, 1))
        by_state = looks[..., None] * by_pooled + by_look[..., None] * w["look"]
        for way, part in (("f", by_state[..., :u]), ("b", by_state[::-1, :, u:])):
            seen = x if way == "f" else x[::-1]
            sums = {k: np.zeros_like(w[way + k]) for k in "xh0"}
            carry = np.zeros((x.shape[1], u), np.float32)
            for t in reversed(range(len(x))):
                state, hold, reset, new, inner = trace["steps"][way][t]
                carry = carry + part[t]
                by_new = carry * (1 - hold) * (1 - new * new)
                by_hold = carry * (state - new) * hold * (1 - hold)
                by_reset = by_new * inner * reset * (1 - reset)
                by_given = np.concatenate([by_hold, by_reset, by_new], axis=1)
                by_inner = np.concatenate([by_hold, by_reset, by_new * reset], axis=1)
                sums["x"] += seen[t].T @ by_given
                sums["0"] += by_given.sum(0)
                sums["h"] += state.T @ by_inner
                carry = carry * hold + by_inner @ w[f"{way}h"].T
            found |= {way + k: v for k, v in sums.items()}
        return found

    def train(self, codes: np.ndarray, there: np.ndarray, labels: np.ndarray, steps: int = 500) -> None:
        """Fit by Adam on windows of packed words, 128 a step."""
        draw = np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order = np.empty(0, np.int64)
        for step in range(1, steps + 1):
            while len(order) < 128:
                order = np.append(order, draw.permutation(len(labels)))
            rows, order = order[:128], order[128:]
            x, mask, trace = unpack_inputs(codes[rows].T), there[rows].T, {}
            error = _sigmoid(self.forward(x, mask, trace)) - labels[rows]
            slopes = self.gradients(x, mask, (error / len(rows)).astype(np.float32), trace)
            for k, g in slopes.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                size = np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                self.weights[k] -= (0.01 * first[k] / (1 - 0.9**step) / size).astype(np.float32)


def windows(codes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts: packed words, which are real, and the text of each.

    ``firsts`` has the number of each text's first word and the count of all. The
    last window of a text is moved back to be full where the text allows.
    """
    counts = np.diff(firsts)
    each = np.where(counts > 0, 1 + np.maximum(-(-(counts - WINDOW) // STRIDE), 0), 0)
    text = np.repeat(np.arange(len(counts)), each)
    begin = np.minimum(texts.ranges(np.zeros(len(each), np.int64), each) * STRIDE, np.maximum(counts - WINDOW, 0)[text])
    at = begin[:, None] + np.arange(WINDOW)
    there = at < counts[text][:, None]
    at += firsts[text][:, None]
    np.minimum(at, max(len(codes) - 1, 0), out=at)
    return codes[at] if len(codes) else np.zeros(at.shape, np.uint32), there, text


def _cuts(count: int) -> Iterator[slice]:
    """Slices of 1024 windows, since their unpacked inputs take far more memory than the windows."""
    return (slice(at, at + 1024) for at in range(0, count, 1024))


@dataclass
class ToxicityModel:
    """A trained scorer: word evidence, network, and the scale of its logits."""

    inputs: WordInputs
    network: Network
    slope: float
    offset: float

    def logits(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The logit of each text's worst window; texts without words have the lowest."""
        words, there, text = windows(codes, firsts)
        worst = np.full(len(firsts) - 1, -10.0)
        for cut in _cuts(len(text)):
            found = self.network.forward(unpack_inputs(words[cut].T), there[cut].T)
            np.maximum.at(worst, text[cut], found)
        return worst

    def scores(self, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.logits(codes, firsts) + self.offset)


def fit(sample: list[tuple[str | None, int]]) -> ToxicityModel:
    """Train on (text, label) pairs. One class alone, or no rows, gives a constant score."""
    vocabulary: dict[str, int] = {}
    places: dict[str, int] = {}
    split = []
    for text, _ in sample:
        words = re.findall(texts.WORD_PATTERN, text or "")
        for word in words:
            if word not in places:
                places[word] = vocabulary.setdefault(plain(word), len(vocabulary))
        split.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
    labels = np.array([label for _, label in sample], np.float32)
    prior = (float(labels.sum()) + 1) / (len(labels) + 2)
    evidence = Evidence(list(vocabulary), split, labels, prior)
    model = ToxicityModel(evidence.weigh(), Network.fresh(), 1.0, 0.0)
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.0
        model.slope, model.offset = 0.0, 6.0 * (2 * share - 1)
        return model
    weighed = [evidence.weigh(own) for own in (0, 1)]
    del evidence
    inputs = [np.concatenate([np.empty(0, np.uint32), *map(w, _parts(list(vocabulary)))]) for w in weighed]
    codes = np.concatenate([inputs[int(y)][words] for words, y in zip(split, labels)])
    firsts = np.append(0, np.cumsum([len(words) for words in split]))
    words, there, text = windows(codes, firsts)
    # A toxic text is toxic somewhere: learn from the windows with the strongest words.
    strength = np.empty(len(text), np.float32)
    for cut in _cuts(len(text)):
        strength[cut] = np.where(there[cut], unpack_inputs(words[cut])[..., :2].sum(-1), -99).max(1)
    order = np.lexsort((-strength, text))
    place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
    chosen = order[(place < 2) | (place == 7)]
    chosen = chosen[(labels[text[chosen]] == 0) | (strength[chosen] >= 0)]
    model.network.train(words[chosen], there[chosen], labels[text[chosen]])
    logits = model.logits(codes, firsts)
    for _ in range(300):
        error = _sigmoid(model.slope * logits + model.offset) - labels
        model.slope -= 0.3 * float((error * logits).mean()) / (1 + float((logits**2).mean()))
        model.offset -= 0.5 * float(error.mean())
    return model


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> ToxicityModel:
    """Fit on labelled documents outside the held-out quarter.

    At most ``max_rows`` of them, chosen by a hash of their ids, come to Spark's
    driver. NULL labels and ids don't take part.
    """
    marked = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label"))
    marked = marked.where(F.col("label").isin(0, 1) & ~held_out(F.col("id")))
    marked = marked.orderBy(F.xxhash64("id"), "label").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(marked), F.col("doc_id") == F.col("id"))
    found = rows.orderBy("doc_id", "text").select("text", "label").toPandas()
    return fit(list(found.itertuples(index=False, name=None)))


def _batch_scores(model: ToxicityModel) -> Callable[[pa.RecordBatch], np.ndarray]:
    """A function giving the scores of the texts in a batch."""
    cache = texts.EncodingCache(lambda words: model.inputs([plain(w.decode()) for w in words])[:, None])

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = texts.byte_column(batch.column("text"))
        begins, ends, firsts = texts.word_spans(data, offsets)
        codes, _ = cache(data, begins, ends)
        return model.scores(codes, firsts)

    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): held_out, score from 0 to 1, and predicted.

    Only the text decides. NULL texts and texts without words get the score of
    the mildest window. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _batch_scores(shared.value)
        for batch in texts.slices(batches, "text"):
            found = pa.array(scores(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text is predicted toxic, every column kept.

    Each row is judged where it stands, so missing and repeated ids are safe.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _batch_scores(shared.value)
        for batch in texts.slices(batches, "text"):
            yield batch.filter(pa.array(scores(batch) < threshold))

    return docs.mapInArrow(clean, docs.schema)
