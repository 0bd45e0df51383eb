"""Quality classifier: a factorisation machine over hashed words and the structure of a text.

Each document becomes a sparse vector: its words, hashed into buckets and
weighted by log count, plus standardised measures of its structure (shares of
capitals, digits, symbols and line breaks, word length, repetition) and its
length. The score adds a weight per feature and, for every pair of features,
the product of their low-rank vectors. By the sum-of-squares identity the sum
over all pairs is (|sum of v x|^2 - sum of |v x|^2) / 2, which takes time in
proportion to the document's length.

The model is fitted on a sample of at most ``SAMPLE_ROWS`` labelled documents,
which reach the driver as vectors of at most ``WORD_BUCKETS`` entries each, never
as texts; every document is scored from its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import held_out, sample
from orderlens.llm.texts import map_slices, slices, utf8, word_hashes

SAMPLE_ROWS = 6_000
WORD_BUCKETS = 1 << 16
RANK = 8
ACCEPT = 0.3

# Kinds of bytes whose shares describe a text's structure.
_KINDS = np.full(256, 0, np.uint8)
for _kind, _members in enumerate(
    [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",;:'\"-()?", b"!", b"|", b"#$%&*+/<=>@\\^_`{}~[]"], 1
):
    _KINDS[list(_members)] = _kind
N_KINDS = 10
N_STATS = N_KINDS + 5


@dataclass
class Vectors:
    """Sparse word features of several texts (``bounds`` has where each begins) and their dense structure measures."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    stats: np.ndarray


def describe(texts: pa.Array) -> Vectors:
    """Features of each text; an empty or null text has no words and zero measures."""
    data, ends = utf8(texts)
    words, at = word_hashes(data, ends)
    n = len(texts)
    sizes, counts = np.diff(ends), np.diff(at)
    kinds = np.bincount(np.repeat(np.arange(n) * N_KINDS, sizes) + _KINDS[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    keys, times = np.unique(
        np.repeat(np.arange(n) * WORD_BUCKETS, counts) + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True
    )
    bounds = np.searchsorted(keys, np.arange(n + 1) * WORD_BUCKETS)
    values = np.log1p(times)
    norms = np.sqrt(np.bincount(keys // WORD_BUCKETS, values**2, minlength=n))
    distinct = np.diff(bounds)
    per_byte, per_word = 1 / np.maximum(sizes, 1), 1 / np.maximum(counts, 1)
    line = kinds[:, 4] + (sizes > 0)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    again = np.bincount(np.searchsorted(at, again, "right") - 1, minlength=n)[:n]
    more = [np.sqrt(again * per_word), np.log1p(sizes), counts * per_byte * 5, distinct * per_word, np.log1p(counts / np.maximum(line, 1))]
    stats = np.column_stack([np.sqrt(kinds * per_byte[:, None]), *more])
    return Vectors(bounds, keys % WORD_BUCKETS, (values / norms[keys // WORD_BUCKETS]), stats)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def described(documents: DataFrame) -> DataFrame:
    """The features of each document beside its label ``quality``, as lists."""

    def make(part: pa.RecordBatch) -> dict:
        x = describe(part["text"])
        stats = _lists(x.stats.ravel(), np.arange(part.num_rows + 1) * N_STATS)
        return {
            "quality": part["quality"].cast(pa.float64()),
            "buckets": _lists(x.buckets.astype(np.int32), x.bounds),
            "values": _lists(x.values.astype(np.float32), x.bounds),
            "stats": stats,
        }

    fields = {"quality": "double", "buckets": "array<int>", "values": "array<float>", "stats": "array<double>"}
    return map_slices(documents.select("text", "quality"), fields, make)


def gathered(rows: pa.Table) -> Vectors:
    """The vectors held by rows of ``described``."""
    sizes = pc.list_value_length(rows["buckets"]).to_numpy()
    bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])
    buckets, values, stats = (pc.list_flatten(rows[c]).to_numpy() for c in ("buckets", "values", "stats"))
    return Vectors(bounds, buckets, values, stats.reshape(-1, N_STATS))


def _sums(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows between bounds; an empty range gives zeros."""
    total = np.zeros((len(bounds) - 1, rows.shape[1]))
    full = np.diff(bounds) > 0
    if full.any():
        total[full] = np.add.reduceat(rows, bounds[:-1][full], axis=0)
    return total


@dataclass
class FactorisationMachine:
    """``table`` has a row per feature: its weight, then its low-rank vector. Structure features follow the words."""

    bias: float
    table: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def standard(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((stats - self.mean) / self.scale, -4, 4)

    def parts(self, x: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit, and the sums of ``v x`` and ``|v x|^2`` that the identity needs."""
        stats = self.standard(x.stats)
        scaled = self.table[x.buckets] * x.values[:, None]
        own = self.table[WORD_BUCKETS:]
        linear = _sums(scaled, x.bounds) + stats @ own
        squares = _sums(scaled[:, 1:] ** 2, x.bounds) + stats**2 @ own[:, 1:] ** 2
        logit = self.bias + linear[:, 0] + 0.5 * (linear[:, 1:] ** 2 - squares).sum(axis=1)
        return logit, linear[:, 1:], squares

    def score(self, x: Vectors) -> np.ndarray:
        """Probability of label 1 per text."""
        return 1 / (1 + np.exp(-np.clip(self.parts(x)[0], -30, 30)))


def fit(x: Vectors, labels: np.ndarray, epochs: int = 10, batch: int = 64, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss. With one class only, every score is that class's smoothed share."""
    rng = np.random.default_rng(11)
    n = len(labels)
    share = (labels.sum() + 1) / (n + 2)
    table = np.zeros((WORD_BUCKETS + N_STATS, 1 + RANK))
    spread = x.stats.std(axis=0) if n else np.ones(N_STATS)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), table, x.stats.mean(axis=0) if n else np.zeros(N_STATS), np.where(spread > 1e-6, spread, 1)
    )
    if len(np.unique(labels)) < 2:
        return model
    table[:, 1:] = rng.normal(0, 0.02, (len(table), RANK))
    seen, seen_bias = np.full_like(table, 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(n)
        for a in range(0, n, batch):
            docs = order[a : a + batch]
            sizes = x.bounds[docs + 1] - x.bounds[docs]
            at = np.concatenate([[0], np.cumsum(sizes)])
            pick = np.arange(at[-1]) + np.repeat(x.bounds[docs] - at[:-1], sizes)
            part = Vectors(at, x.buckets[pick], x.values[pick], x.stats[docs])
            logit, linear, _ = model.parts(part)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[docs]) / len(docs)
            # d logit / d v = x * (sum of v x) - v * x^2
            e, value = np.repeat(error, sizes), part.values
            words = np.empty((len(pick), 1 + RANK))
            words[:, 0] = e * value
            words[:, 1:] = (e * value)[:, None] * (np.repeat(linear, sizes, axis=0) - table[part.buckets, 1:] * value[:, None])
            features, place = np.unique(part.buckets, return_inverse=True)
            slope = np.column_stack([np.bincount(place, words[:, k], minlength=len(features)) for k in range(1 + RANK)])
            stats = model.standard(part.stats)
            own = np.column_stack([error @ stats, stats.T @ (error[:, None] * linear) - table[WORD_BUCKETS:, 1:] * (error @ stats**2)[:, None]])
            features = np.concatenate([features, np.arange(WORD_BUCKETS, len(table))])
            slope = np.concatenate([slope, own]) + decay * table[features]
            seen[features] += slope**2
            table[features] -= rate * slope / np.sqrt(seen[features])
            seen_bias += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return model


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents outside the held-out fifth.

    Labels that are null or belong to no document are ignored; a document
    labelled more than once takes the lower label. The sample of ids is bounded
    by ``rows``, so it can be broadcast.
    """
    marks = labels.where("doc_id is not null and quality is not null").where(~held_out())
    chosen = sample(marks.groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id", rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = described(texts).limit(2 * rows).toArrow()
    return fit(gathered(found), found["quality"].to_numpy())


def score_documents(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """One row (doc_id, score) per document; an empty or null text gets the score of its zero measures."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make(part: pa.RecordBatch) -> dict:
        return {"doc_id": part["doc_id"], "score": shared.value.score(describe(part["text"]))}

    return map_slices(documents.select("doc_id", "text"), {"doc_id": "long", "score": "double"}, make)


def keep_good(documents: DataFrame, model: FactorisationMachine, accept: float = ACCEPT) -> DataFrame:
    """The documents that score at least ``accept``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part in slices(batches, "text"):
            yield part.filter(pa.array(shared.value.score(describe(part["text"])) >= accept))

    return documents.mapInArrow(run, documents.schema)
