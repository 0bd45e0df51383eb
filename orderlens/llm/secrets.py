"""Secret scan: fixed patterns, and strings that look random beyond what ordinary words of their length do.

Three patterns always count: values assigned to names such as ``password``,
access keys, and long hexadecimal strings. Beside them, every unbroken string
of ``MIN_LENGTH`` or more letters, digits and ``+/_-`` gets a battery of
randomness tests under the encoding inferred from its characters: chi-squared
for an even use of the alphabet, a runs test around the middle of the alphabet,
and the serial correlation of neighbours. Fisher's method combines the three
into one value, near 0 for words and spread over 0 to 1 for random strings.

How random must a string look? The corpus itself answers: plain words (letters
only, no capital inside) show how often ordinary text of that length reaches a
value; where none of them does, a fixed rate measured on English prose stands
in, so that small corpora are judged too. These rates are p-values, and the
Benjamini-Hochberg procedure over all other strings sets the limit per length,
so that at most ``FALSE_SHARE`` of the added finds are expected to be ordinary
text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import map_slices, slices

FALSE_SHARE = 0.01
MIN_LENGTH = 16
# A string that the tests themselves reject at this level is not random, whatever ordinary words do.
REJECTED = 1e-3
# How often ordinary words pass ``REJECTED``, for corpora whose own words are too few to tell: of 128,509 different runs
# of 16 letters from English prose without its spaces none did, and longer runs stay further away.
WORD_RATE = 1e-5
BINS = 200
BANDS = 12

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
STRING = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % MIN_LENGTH)
PLAIN_WORD = re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+")

# Alphabets in the order tried; a string takes the first that holds all its characters.
ENCODINGS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
)
_PLACES = [{c: i for i, c in enumerate(alphabet)} for alphabet in ENCODINGS]
# Marks that stand only in URL-safe or only in standard base64 leave 64 of the last alphabet's 66 characters in use.
_SIZES = [len(a) for a in ENCODINGS[:-1]] + [64]

Span = tuple[str, int, int]


def fixed_spans(text: str) -> list[Span]:
    """Finds of the three patterns as (kind, start, end)."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return spans + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(string: str) -> float:
    """Fisher's combined p-value of the three tests against an evenly random string; ordinary words come near 0."""
    kind = next(k for k, places in enumerate(_PLACES) if places.keys() >= set(string))
    size, n = _SIZES[kind], len(string)
    values = [_PLACES[kind][c] for c in string]
    expected = n / size
    chi = sum(c * c for c in Counter(values).values()) / expected - n
    # Wilson and Hilferty: the cube root of chi-squared over its degrees of freedom is nearly normal
    spread = 2 / (9 * (size - 1))
    uniform = _upper_tail(((max(chi, 0) / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread))
    high = [v * 2 >= size for v in values]
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mixed = 2 * _upper_tail(abs(runs - (n + 1) / 2) / math.sqrt((n - 1) / 4))
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / variance
    even = 2 * _upper_tail(abs(serial) / math.sqrt(n - 1))
    x = -sum(math.log(max(p, 1e-300)) for p in (uniform, mixed, even))
    return min(1.0, math.exp(-x) * (1 + x + x * x / 2))


def _place(string: str) -> tuple[int, int]:
    """Length band (half powers of two from ``MIN_LENGTH``) and bin of the combined value, 0 for the most random."""
    band = min(BANDS - 1, int(2 * math.log2(len(string) / MIN_LENGTH)))
    return band, min(BINS - 1, int(-10 * math.log10(max(randomness(string), 1e-300))))


def limits(documents: DataFrame, false_share: float = FALSE_SHARE) -> list[int]:
    """Per length band, one more than the last bin that counts as random; 0 where ordinary words look alike.

    One pass over all texts counts strings by band, bin and plainness; at most
    ``2 * BANDS * BINS`` sums reach the driver.
    """

    def make(part: pa.RecordBatch) -> dict:
        counts = Counter(
            (*_place(m[0]), PLAIN_WORD.fullmatch(m[0]) is not None)
            for text in part["text"].to_pylist()
            if text
            for m in STRING.finditer(text)
        )
        keys = list(counts)
        return {"band": [k[0] for k in keys], "bin": [k[1] for k in keys], "plain": [k[2] for k in keys], "n": list(counts.values())}

    fields = {"band": "long", "bin": "long", "plain": "boolean", "n": "long"}
    totals = map_slices(documents.select("text"), fields, make).groupBy("band", "bin", "plain").agg(F.sum("n").alias("n"))
    table = np.zeros((2, BANDS, BINS))
    for row in totals.collect():
        table[int(row["plain"]), row["band"], row["bin"]] = row["n"]
    strings = table[0]
    # Shorter words look more random than longer ones, so they may stand in for those.
    words = np.cumsum(table[1], axis=0)
    reached = np.cumsum(words, axis=1)
    rates = (reached + 1) / (words.sum(axis=1, keepdims=True) + 1)
    most = int(-10 * math.log10(REJECTED))
    unseen = (reached == 0) & (np.arange(BINS) < most)
    rates[unseen] = np.minimum(rates[unseen], WORD_RATE)
    order = np.argsort(rates, axis=None)
    ranked, found = rates.ravel()[order], np.cumsum(strings.ravel()[order])
    passed = np.flatnonzero(ranked * max(found[-1], 1) <= false_share * found)
    limit = ranked[passed[-1]] if len(passed) else 0.0
    return np.minimum((rates <= limit).sum(axis=1), most).tolist()


def all_spans(text: str, limit: list[int]) -> list[Span]:
    """Finds of the patterns, and random-looking strings outside them, ordered by start and kind."""
    spans = fixed_spans(text)
    # Both are read in order of their starts, so each pattern find is looked at once.
    starts = sorted((a, b) for _, a, b in spans)
    at = reach = 0
    for m in STRING.finditer(text):
        while at < len(starts) and starts[at][0] < m.end():
            reach = max(reach, starts[at][1])
            at += 1
        if reach > m.start() or PLAIN_WORD.fullmatch(m[0]):
            continue
        band, place = _place(m[0])
        if place < limit[band]:
            spans.append(("random", m.start(), m.end()))
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    kinds = ("assign", "access", "hex", "random")
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(documents: DataFrame, limit: list[int]) -> DataFrame:
    """Per document: finds per pattern, a digest of the pattern finds, and all finds as ``kind:start:end``.

    Positions are code points, ends exclusive. A null text counts as empty.
    """

    def make(part: pa.RecordBatch) -> dict:
        found = [all_spans(text or "", limit) for text in part["text"].to_pylist()]
        base = [[s for s in spans if s[0] != "random"] for spans in found]
        out = {f"n_{kind}": [sum(s[0] == kind for s in spans) for spans in base] for kind in ("assign", "access", "hex")}
        return out | {
            "doc_id": part["doc_id"],
            "base_sha256": [hashlib.sha256(written(spans).encode()).hexdigest() for spans in base],
            "spans": [written(spans) for spans in found],
        }

    fields = {"doc_id": "long", "n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string", "spans": "string"}
    return map_slices(documents.select("doc_id", "text"), fields, make)


def masked(text: str | None, limit: list[int], mask: str = "[secret]") -> str | None:
    """The text with each find, or run of overlapping finds, replaced."""
    if not text:
        return text
    out, at = [], 0
    for _, start, end in all_spans(text, limit):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def mask_secrets(documents: DataFrame, limit: list[int]) -> DataFrame:
    """The documents with secrets masked in ``text`` and, where there is such a column, ``n_chars`` renewed."""

    def run(batches):
        for part in slices(batches, "text"):
            at = part.schema.get_field_index("text")
            texts = pa.array([masked(t, limit) for t in part["text"].to_pylist()], part.schema.field(at).type)
            yield part.set_column(at, part.schema.field(at), texts)

    clean = documents.mapInArrow(run, documents.schema)
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return clean
