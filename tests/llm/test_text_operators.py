"""Operators on single documents and pages, on small tables built here. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from orderlens.llm import byte_bpe, language, packing, pages, quality, secrets
from orderlens.llm.labelled import held_out

ODD = [None, "", " ", "a", "\n\n", "word " * 30_000, "x" * 50_000, "é ß 漢字 😀", "a  b   c \n\n d\t", "same", "same"]
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark, texts, **more):
    """Documents with further columns, also ones named like results."""
    rows = [(i, t, "en", 0.5, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string, score double", *(f"{k} int" for k in more)]))


def test_byte_bpe_equals_tiktoken(spark):
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "a", "the", "ing", "1", "'s", "!", " ", "漢", "\0", "ab", "aa"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(500)]
    bpe = byte_bpe.ByteBpe.from_file(RANKS)
    ranks = {bpe.token_bytes[i].as_py(): i for i in range(len(bpe.token_bytes))}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.encode_documents(table(spark, texts), RANKS).collect()}
    for i, text in enumerate(texts):
        ids = plain.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing_places_every_id_once(spark):
    texts = ODD + ["<|endoftext|>", "two <|endoftext|>words", "<|ENDOFTEXT|> a", "<|startoftext|>." * 3]
    texts += ["some words, and More. " * k for k in range(1, 300)]
    rows = packing.pack_documents(table(spark, texts), WORDS).collect()
    plain = Tokenizer.from_file(WORDS)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE


def test_fill_finds_the_closest_sum():
    rng = random.Random(2)
    for _ in range(200):
        sizes = [rng.randint(1, 15) for _ in range(rng.randint(1, 8))]
        room = rng.randint(1, 40)
        sums = {0}
        for size in sizes:
            sums |= {s + size for s in sums}
        counts = {s: sizes.count(s) for s in sizes}
        chosen = packing.fill(counts, sorted(counts, reverse=True), room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(s) <= counts[s] for s in chosen)


def test_secret_patterns_and_random_strings(spark):
    rng = random.Random(9)
    words = " ".join("".join(rng.choices(["an", "the", "er", "ing", "on"], k=8)) for _ in range(300))
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(20)]
    texts = [*ODD, words, 'password = "hunter2hunter2"', "token: secret: abcdefghijklmn", "AKIA" + "Q" * 14, "f" * 16, *keys]
    docs = table(spark, texts)
    limit = secrets.limits(docs)
    rows = {r.doc_id: r for r in secrets.scan(docs, limit).collect()}
    n = len(ODD)
    assert all(rows[i].spans == "" for i in (*range(n), n, n + 2) if i != 6)
    assert (rows[n + 1].spans, rows[n + 3].spans, rows[n + 4].spans) == ("assign:0:26", "access:0:18", "hex:0:16")
    assert sum(rows[n + 5 + k].spans == "random:0:32" for k in range(20)) >= 17
    clean = {r.doc_id: r.text for r in secrets.mask_secrets(docs, limit).collect()}
    assert clean[n + 1] == '[secret]"' and clean[n] == words and clean[0] is None
    assert secrets.scan(docs.limit(0), secrets.limits(docs.limit(0))).count() == 0


def test_random_strings_outside_the_patterns():
    rng = random.Random(3)
    limit = [secrets.BINS] * secrets.BANDS
    # Made-up pieces that hold pattern finds, random strings and both at once.
    pieces = [" ", "secret=", "AKIA", "token: "]
    for _ in range(200):
        pieces[4:] = ["".join(rng.choices(alphabet, k=rng.randint(10, 40))) for alphabet in ("0123456789abcdef", string.ascii_letters + string.digits)]
        text = "".join(rng.choices(pieces, k=12))
        fixed = secrets.fixed_spans(text)
        alone = [("random", *m.span()) for m in secrets.STRING.finditer(text) if not secrets.PLAIN_WORD.fullmatch(m[0])]
        alone = [r for r in alone if not any(a < r[2] and r[1] < b for _, a, b in fixed)]
        assert secrets.all_spans(text, limit) == secrets.in_order(fixed + alone)


def test_random_strings_in_a_small_corpus(spark):
    rng = random.Random(9)
    # made-up keys
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(20)]
    docs = table(spark, ["a few short words", "internationalisation", *keys])
    rows = {r.doc_id: r.spans for r in secrets.scan(docs, secrets.limits(docs)).collect()}
    assert rows[0] == rows[1] == "" and sum(rows[2 + k] == "random:0:32" for k in range(20)) >= 17


def made_up_text(rng, syllables, n=60):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    good = [i % 3 > 0 for i in range(600)]
    texts = [made_up_text(rng, ["an", "the", "er", "ing", "on"]) for _ in good]
    texts = [t if g else re.sub(" ", "!! ", t.upper()) for t, g in zip(texts, good)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    rows = quality.score_documents(docs, model).where(held_out()).collect()
    assert len(rows) > 50 and np.mean([(r.score >= quality.ACCEPT) == good[r.doc_id] for r in rows]) > 0.97
    odd = table(spark, ODD)
    assert all(0 <= r.score <= 1 for r in quality.score_documents(odd, model).collect())
    assert quality.keep_good(docs, model).columns == docs.columns
    unlabelled = quality.train(odd, labels.limit(0))
    assert {round(r.score, 6) for r in quality.score_documents(odd, unlabelled).collect()} == {0.5}


def test_training_vectors_reach_the_driver_unchanged(spark):
    texts = [t for t in ODD if t is None or len(t) < 10_000] + ["some words and Some MORE 12!"]
    docs = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, quality int").coalesce(1)
    got, x = quality.gathered(quality.described(docs).toArrow()), quality.describe(pa.array(texts))
    assert all(np.allclose(getattr(got, name), getattr(x, name)) for name in ("bounds", "buckets", "values", "stats"))


def test_quality_training_takes_ten_passes():
    x = quality.describe(pa.array(["good words here", "BAD!! TEXT!!"] * 20))
    labels = np.array([1.0, 0.0] * 20)
    assert np.array_equal(quality.fit(x, labels).table, quality.fit(x, labels, epochs=10).table)


def test_language_on_held_out_documents(spark):
    rng = random.Random(1)
    syllables = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "ö"], "fr": ["eau", "ç", "oi"]}
    names = [rng.choice(list(syllables)) for _ in range(600)]
    docs = spark.createDataFrame([(i, made_up_text(rng, syllables[n]), n) for i, n in enumerate(names)], "doc_id long, text string, lang string")
    net = language.train(docs)
    rows = language.identify(docs, net).where(held_out()).collect()
    assert np.mean([r.lang_pred == names[r.doc_id] for r in rows]) > 0.97
    odd = {r.doc_id: r for r in language.identify(table(spark, [*ODD, "123 !"]), net).collect()}
    assert {odd[i].lang_pred for i in (0, 1, 2, 4, len(ODD))} == {"und"} and all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(["some words", "más palabras", "12 !", "", None])], "doc_id long, text string, lang string")
    kept = language.keep_identified(docs, language.train(docs)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1]


def test_filters_match_whole_network():
    windows, owner = language.spread_windows(pa.array(["the thing", "schön und gut"] * 20))
    net = language.fit(windows, np.array(["en", "de"] * 20, object)[owner])
    rows = language.windows(pa.array(["one text of some length " * 40]))[0]
    assert np.allclose(net.probabilities(rows, 1), net.probabilities(rows, 4), atol=1e-5)


@pytest.mark.parametrize(
    "source, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>a<p>b &copy;\n c<div class='side-bar sidebar'>x</div><ul><li>1<li>2</ul>", "a\nb © c\n1\n2"),
        ("<nav>n</nav><article><header><h1>T</h1></header><p>x<br>y<script>if (a</p>)</script></article><p>z</p>", "T\nx y"),
        ("<p>unclosed <b>bold<!-- never ends", "unclosed bold"),
        # Words in values, longer names and layout classes tell nothing of the text below.
        ('<div title="the hidden valley">text</div>', "text"),
        ('<div aria-hidden="false">text</div>', "text"),
        ('<div data-id="menu">text</div>', "text"),
        ('<div class="layout with-sidebar"><nav>n</nav><article>text</article></div>', "text"),
        ('<div class="page sidebar"><article>text<div class="ads">x</div></article></div>', "text"),
        ('<div class="sidebar"><article>x</article></div><p>text</p>', "text"),
        ('<div class="comments"><article>x</article></div>', ""),
        # Odd tags and quotes.
        ("<title-card>text</title-card> more", "text more"),
        ('<p title="a"b">text</p>', "text"),
        ("<p title=it's>text</p>", "text"),
        ('<p title="<script>">text</p>', "text"),
        ('text<p class="cut', "text"),
        ("a < b", "a < b"),
    ],
)
def test_read_page(source, text):
    assert pages.read_page(source).text(set()) == text


@pytest.mark.parametrize("part", ["<p", "<p <p ", "<div>", '<a title="', "<a b='c\" ", "<!x", "<script ", "</p>"])
def test_a_megabyte_of_unclosed_tags_is_read_quickly(part):
    begun = time.perf_counter()
    pages.read_page("<div>" * 20_000 + part * (1_000_000 // len(part)))
    assert time.perf_counter() - begun < 10


def brute_force_texts(rows: list[tuple[int, str, str]]) -> dict[int, str]:
    """Texts of pages made of <div> elements of one paragraph: those on at least 10 and a fifth of a host's distinct pages go."""
    parts = {i: re.findall("<div><p>(.*?)</p></div>", source) for i, _, source in rows}
    hosts = {}
    for i, url, _ in rows:
        hosts.setdefault(url.split("/")[2].lower(), {})[tuple(parts[i])] = None
    texts = {}
    for i, url, _ in rows:
        distinct = hosts[url.split("/")[2].lower()]
        often = {p for p in parts[i] if (n := sum(p in page for page in distinct)) >= 10 and n >= 0.2 * len(distinct)}
        texts[i] = "\n".join(p for p in parts[i] if p not in often)
    return texts


def test_templates_equal_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        chosen = [f"part {rng.randrange(rng.choice([4, 60, 4000]))}" for _ in range(rng.randint(1, 6))]
        source = "".join(f"<div><p>{p}</p></div>" for p in chosen)
        rows += [(i, f"https://{rng.choice(['a', 'b', 'B', 'c'])}.example/{i}", source)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.extract(table).collect()} == brute_force_texts(rows)
    assert pages.extract(table.limit(0)).count() == 0


def test_site_templates_go(spark):
    repeated = "<div><p>Read all our other stories</p><p>and more</p></div>"
    rows = [(i, f"https://a.example/{i}", f"<p>story {i}</p>{repeated}") for i in range(12)]
    rows += [(99, "https://b.example/", f"<p>own</p>{repeated}"), (100, None, None), (100, None, None)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "story 3" and got[99] == "own\nRead all our other stories\nand more" and got[100] == ""


def test_recurring_main_text_stays(spark):
    copy = "<div><h2>Method</h2><p>one story under many addresses</p></div>"
    rows = [(i, f"https://a.example/{i}", f"<article><h2>Method</h2><p>story {i}</p></article>") for i in range(12)]
    rows += [(20 + i, f"https://a.example/copy/{i}", f"<nav>{i}</nav>{copy}") for i in range(12)]
    rows += [(40 + i, f"https://b.example/{i}", "<article><p>the same article</p></article>") for i in range(12)]
    rows += [(60 + i, None, f"<p>Summary</p><p>page {i}</p>") for i in range(12)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Method\nstory {i}" for i in range(12))
    assert {got[20 + i] for i in range(12)} == {"Method\none story under many addresses"}
    assert {got[40 + i] for i in range(12)} == {"the same article"}
    assert all(got[60 + i] == f"Summary\npage {i}" for i in range(12))
