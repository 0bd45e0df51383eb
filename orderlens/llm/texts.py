"""Shared helpers for text columns: bounded slices of rows, word hashes and shingle sets.

Work on texts runs in ``mapInArrow``: Spark deals the rows out, and each task
sees a few megabytes of text at a time, as numpy arrays over the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}
# Text handled at once; the working arrays take about 40 times as much memory.
SLICE_BYTES = 2 << 20

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BYTE_CODES[ASCII_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each slice stays near ``limit`` bytes; one longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def map_slices(df: DataFrame, fields: dict[str, str], make: Callable[[pa.RecordBatch], dict], text: str = "text") -> DataFrame:
    """Apply ``make`` to slices of ``df``; it returns the columns named in ``fields`` with their Spark types."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield pa.RecordBatch.from_pydict(make(part), schema=schema)

    return df.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and n + 1 bounds; a null counts as an empty text."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], width, len(texts) + 1, texts.offset * width().itemsize).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z as a-z, and the n + 1 bounds of each text's words.

    A word is a longest run of characters other than ASCII white space.
    """
    n = len(data)
    space = ASCII_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    edge[:-1] |= space
    edge[1:] |= space
    # edge[i]: no word runs on from byte i - 1 to byte i
    first = edge[:-1] & ~space
    begin = np.flatnonzero(first)
    end = np.flatnonzero(edge[1:] & ~space) + 1
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    powers = np.full(int((end - begin).max()), _STEP)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    codes = _BYTE_CODES[data]
    inside = ~space
    codes[inside] *= powers[np.arange(n)[inside] - np.repeat(begin, end - begin)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    return mix(sums[end] - sums[begin]), np.searchsorted(begin, bounds)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words counts as one run of all its words; a text
    without words has an empty set.
    """
    words, at = word_hashes(*utf8(texts))
    factors = np.cumprod(np.full(size, _STEP), dtype=np.uint64)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(at.tolist(), at[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            sets.append(mix(np.sum(words[a:b] * factors[: b - a], keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
