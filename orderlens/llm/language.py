"""Language identification with a small convolutional network over bytes.

A text is lower-cased and cut into windows of ``WINDOW`` bytes, so that every
byte lies in one. Each byte has a learned vector; filters of two, three and four
bytes slide over them, the strongest response of each filter within the
window is kept (max pooling), and a softmax layer turns the responses into
language probabilities. A document's probabilities are the mean over its
windows, weighted by their length.

The network is trained in numpy on up to ``WINDOWS_PER_TEXT`` windows of each of at
most ``SAMPLE_ROWS`` labelled documents, and only these windows reach the driver;
prediction covers every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlens.llm.labelled import held_out, sample
from orderlens.llm.texts import map_slices, slices, utf8

SAMPLE_ROWS = 4_000
WINDOWS_PER_TEXT = 4
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 10
BYTE_DIM = 6
UNKNOWN = "und"
# Below this probability a document is treated as having no clear language.
ACCEPT = 0.4


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts as rows of bytes, the text each belongs to, and its length. The rest of a row is spaces."""
    data, ends = utf8(pc.utf8_lower(texts))
    sizes = np.diff(ends)
    per_text = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), per_text)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = ends[:-1][owner] + nth * WINDOW
    length = np.minimum(WINDOW, ends[1:][owner] - start)
    padded = np.concatenate([data, np.full(WINDOW, 0x20, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start].copy()
    rows[np.arange(WINDOW) >= length[:, None]] = 0x20
    return rows, owner, length


@dataclass
class ByteNetwork:
    """``filters`` has a column per filter over the vectors of ``max(WIDTHS)`` bytes, zero beyond its own width."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def patches(self, rows: np.ndarray) -> np.ndarray:
        span = max(WIDTHS)
        flat = self.vectors[rows].reshape(len(rows), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, span * BYTE_DIM, axis=1)[:, ::BYTE_DIM]

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The byte patches of each window, where each filter responds most, and how much."""
        patches = self.patches(rows)
        response = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(*patches.shape[:2], -1)
        return patches, response.argmax(axis=1), np.maximum(response.max(axis=1) + self.offsets, 0)

    def probabilities(self, rows: np.ndarray, at_once: int = 256) -> np.ndarray:
        out = np.empty((len(rows), len(self.languages)))
        for a in range(0, len(rows), at_once):
            patches = self.patches(rows[a : a + at_once])
            response = patches.reshape(-1, patches.shape[2]) @ self.filters
            strongest = np.maximum(response.reshape(*patches.shape[:2], -1).max(axis=1) + self.offsets, 0)
            out[a : a + at_once] = softmax(strongest @ self.output + self.bias)
        return out

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and its probability per text; ``und`` and 0 for a text that is null or has no letter."""
        n = len(texts)
        if not self.languages:
            return np.full(n, UNKNOWN, object), np.zeros(n)
        rows, owner, length = windows(texts)
        weighted = self.probabilities(rows) * length[:, None]
        total = np.column_stack([np.bincount(owner, weighted[:, k], minlength=n) for k in range(len(self.languages))])
        total = total / np.maximum(np.bincount(owner, length, minlength=n), 1)[:, None]
        best = total.argmax(axis=1)
        letters = has_letter(texts)
        names = np.where(letters, np.array(self.languages, object)[best], UNKNOWN)
        return names, np.where(letters, np.minimum(total[np.arange(n), best], 1), 0.0)


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def spread_windows(texts: pa.Array, per_text: int = WINDOWS_PER_TEXT) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``per_text`` windows of each text, spread evenly over it, and the text each belongs to."""
    rows, owner, _ = windows(texts)
    nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
    step = np.maximum(np.bincount(owner, minlength=len(texts)) // per_text, 1)[owner]
    chosen = (nth % step == 0) & (nth // step < per_text)
    return rows[chosen], owner[chosen]


def fit(rows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.004) -> ByteNetwork:
    """Train by Adam on windows of texts and the language of each."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(5)
    span, n_filters = max(WIDTHS), FILTERS * len(WIDTHS)
    mask = np.repeat(np.arange(span)[:, None] < np.repeat(WIDTHS, FILTERS), BYTE_DIM, axis=0).astype(np.float32)
    net = ByteNetwork(
        languages,
        rng.normal(0, 0.5, (256, BYTE_DIM)).astype(np.float32),
        (rng.normal(0, 0.3, (span * BYTE_DIM, n_filters)) * mask).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.2, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    if not languages:
        return net
    y = np.searchsorted(languages, labels)
    weights = [net.vectors, net.filters, net.offsets, net.output, net.bias]
    first, second, t = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for a in range(0, len(y), batch):
            pick = order[a : a + batch]
            m, x = len(pick), rows[pick]
            patches, at, strongest = net.pool(x)
            error = softmax(strongest @ net.output + net.bias)
            error[np.arange(m), y[pick]] -= 1
            error /= m
            back = (error @ net.output.T) * (strongest > 0)
            # only the patch where a filter responds most passes its error on
            used = patches[np.arange(m)[:, None], at]
            to_patch = back[:, :, None] * net.filters.T[None]
            bytes_used = x[np.arange(m)[:, None, None], at[:, :, None] + np.arange(span)]
            place = (bytes_used[..., None].astype(np.int64) * BYTE_DIM + np.arange(BYTE_DIM)).ravel()
            slopes = [
                np.bincount(place, to_patch.ravel(), minlength=256 * BYTE_DIM).reshape(256, BYTE_DIM),
                np.einsum("mf,mfp->pf", back, used) * mask,
                back.sum(axis=0),
                strongest.T @ error,
                error.sum(axis=0),
            ]
            t += 1
            for w, s, m1, m2 in zip(weights, slopes, first, second):
                m1 += 0.1 * (s - m1)
                m2 += 0.001 * (s**2 - m2)
                w -= rate * (m1 / (1 - 0.9**t)) / (np.sqrt(m2 / (1 - 0.999**t)) + 1e-8)
    return net


def train(documents: DataFrame, rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Fit on at most ``rows`` documents with a language label, outside the held-out fifth."""
    labelled = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null").where(~held_out())
    chosen = sample(labelled.select("doc_id"), "doc_id", rows)
    texts = labelled.join(chosen.distinct(), "doc_id", "left_semi").select("text", "lang")

    def make(part: pa.RecordBatch) -> dict:
        found, owner = spread_windows(part["text"])
        return {"lang": part["lang"].take(pa.array(owner)), "bytes": pa.array([row.tobytes() for row in found], pa.binary())}

    found = map_slices(texts, {"lang": "string", "bytes": "binary"}, make).limit(2 * rows * WINDOWS_PER_TEXT).toArrow()
    data = np.frombuffer(b"".join(found["bytes"].to_pylist()), np.uint8)
    return fit(data.reshape(-1, WINDOW), np.array(found["lang"].to_pylist(), object))


def identify(documents: DataFrame, net: ByteNetwork) -> DataFrame:
    """One row (doc_id, lang_pred, score) per document."""
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def make(part: pa.RecordBatch) -> dict:
        names, score = shared.value.predict(part["text"])
        return {"doc_id": part["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": score}

    return map_slices(documents.select("doc_id", "text"), {"doc_id": "long", "lang_pred": "string", "score": "double"}, make)


def keep_identified(documents: DataFrame, net: ByteNetwork, accept: float = ACCEPT) -> DataFrame:
    """The documents with a clear language, with all their columns; those without letters or below ``accept`` go.

    A network that has learned no language tells nothing of a text, so all documents with letters stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def run(batches):
        for part in slices(batches, "text"):
            keep = has_letter(part["text"])
            if shared.value.languages:
                names, score = shared.value.predict(part["text"])
                keep = (names != UNKNOWN) & (score >= accept)
            yield part.filter(pa.array(keep))

    return documents.mapInArrow(run, documents.schema)
