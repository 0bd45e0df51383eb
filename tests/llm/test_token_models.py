"""Operators on tokens and terms, against brute-force versions on small tables built here. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import sentence_pieces, source_divergence, token_alignment

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SQL = Path(source_divergence.__file__).parent / "sql" / "source_divergence.sql"
PARTS = [" ", " ", " ", "  ", "\n", "\t", "a", "the", "ing", "1", "'s", "!", "漢", "\0", "▁", "　", "é", "😀", "<s>", "<|endoftext|>", "<0x41>", "naïve"]
FIELDS = "doc_id long, text string, n_a string, pair int"


def documents(spark, n: int):
    """Odd texts, random ones and repeated ones, with further columns named like results."""
    rng = random.Random(n)
    texts = [None, "", " ", "a", "word " * 30_000, "x" * 20_000, "same text", "same text"]
    texts += ["".join(rng.choices(PARTS, k=rng.randint(1, 15))) for _ in range(n)]
    return texts, spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], FIELDS)


def test_pieces_equal_the_library(spark):
    texts, docs = documents(spark, 500)
    model = SentencePieceProcessor(model_file=PIECES)
    got = {r.doc_id: r for r in sentence_pieces.encode_documents(docs, PIECES).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = [model.bos_id(), *model.encode(text or ""), model.eos_id()]
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(b"".join(k.to_bytes(4, "little") for k in ids)).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()
    assert sentence_pieces.encode_documents(docs.limit(0), PIECES).count() == 0


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    at, found = 0, []
    for token in tokens:
        found.append((at, at + len(token)))
        at += len(token)
    return found


def aligned(text: str, a: Tokenizer, b: SentencePieceProcessor) -> tuple[int, int, int, str, Counter]:
    """Tokens of both kinds, groups, their digest and links of one text, by comparing the tokens' bytes one by one."""
    of = token_alignment.byte_level()
    left, right = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    left_bytes = [bytes(of[c] for c in a.id_to_token(i)) for i in left]
    names = [b.id_to_piece(i) for i in right]
    right_bytes = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(right, names)]
    if not text or not b"".join(left_bytes) == b"".join(right_bytes) == (" " + text).encode():
        return 0, 0, 0, "", Counter()
    x, y = spans(left_bytes), spans(right_bytes)
    groups, i, j = [], 0, 0
    for end in sorted({e for _, e in x} & {e for _, e in y}):
        own = [[], []]
        while i < len(x) and x[i][1] <= end:
            own[0].append(str(left[i]))
            i += 1
        while j < len(y) and y[j][1] <= end:
            own[1].append(str(right[j]))
            j += 1
        groups.append("|".join(map(",".join, own)))
    links, j = Counter(), 0
    for (begin, end), token in zip(x, left):
        while y[j][1] <= begin:
            j += 1
        k = j
        while k < len(y) and y[k][0] < end:
            links[token, right[k]] += 1
            k += 1
    return len(left), len(right), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 40, 0])
def test_alignment_equals_brute_force(spark, common):
    texts, docs = documents(spark, 400)
    a, b = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    want = [aligned(text or "", a, b) for text in texts]
    held = Counter(pair for *_, links in want for pair in links)
    highest = Counter()
    for (token, _), n in held.items():
        highest[token] = max(highest[token], n)
    rows = {r.doc_id: r for r in token_alignment.align_documents(docs, BYTES, PIECES, common).collect()}
    assert len(rows) == len(texts)
    for i, (n_a, n_b, n_groups, digest, links) in enumerate(want):
        best = sum(k for pair, k in links.items() if held[pair] == highest[pair[0]])
        total = sum(k * held[pair] for pair, k in links.items())
        assert tuple(rows[i]) == (i, n_a, n_b, n_groups, sum(links.values()), best, total, digest)


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], FIELDS)
    assert token_alignment.align_documents(docs, BYTES, PIECES).count() == 0


@pytest.mark.parametrize("sources, terms", [(64, 1 << 14), (2, 10)])
def test_divergence_equals_sql(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(source_divergence, "SLICE_TERMS", terms)
    rng = random.Random(6)
    words = [a + b for a in ("ba", "Öl", "x漢", "THE", "no") for b in ("", "r", "ing", "É", "st")]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "s4", None]), " 1-".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(900)]
    # A source without terms, a language with rare terms only, and repeated rows.
    rows += [("en", "silent", None), ("en", "silent", "12 34"), ("fr", "s1", "mot"), ("fr", "s2", None), ("de", "s1", "ba " * 20_000), *rows[:50]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term int, n int")
    got = sorted(map(tuple, source_divergence.audit_sources(docs).collect()))
    documents = docs.select("lang", "source", "text").toArrow()
    con = duckdb.connect()
    con.register("documents", documents)
    assert got == sorted(con.sql(SQL.read_text()).fetchall())
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0
