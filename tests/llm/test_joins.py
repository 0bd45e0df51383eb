"""Vector search, near duplicates, shingle join and tool calls against brute force. All rows are made up for the tests."""

from __future__ import annotations

import itertools
import json
import random

import numpy as np

import corpus_pipeline
from orderlens.llm import near_vectors, neighbours, shingle_join
from orderlens.llm.tool_calls import link_tool_calls
from tests.conftest import data_root

ODD_VECTORS = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, None] + [1.0] * 6]


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def vectors(spark, n=400):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 8))
    x[n // 2 :] = x[: n - n // 2] + rng.normal(size=(n - n // 2, 8)) * 0.1
    x[:30] = x[0]
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i % 50 else None) for i, v in enumerate(x)] + [(n + i, v, 1) for i, v in enumerate(ODD_VECTORS)]
    return x.astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_nearest_is_exact_with_factor_one(spark):
    x, table = vectors(spark)
    got = {}
    for r in neighbours.nearest(table, "vec_id % 20 = 0", k=5, relax=1.0, shard_rows=150, block_queries=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(got) == set(range(0, 400, 20))
    for q, found in got.items():
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-(x[q] * x[i]).sum(), i))[:5]
        assert [found[k] for k in range(1, 6)] == order
    assert neighbours.nearest(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = [i % 2 if i % 50 else None for i in range(400)]
    links = [(a, b) for a, b in itertools.combinations(range(400), 2) if label[a] == label[b] is not None and unit[a] @ unit[b] >= 0.98]
    want = smallest_reachable(range(406), links)
    for cell_rows in (2_048, 5):
        got = {r.vec_id: r for r in near_vectors.near_duplicates(table, cell_rows=cell_rows).collect()}
        assert {i: r.component_id for i, r in got.items()} == want
        assert all(r.n_links == sum(i in pair for pair in links) and r.kept == (i == want[i]) for i, r in got.items())
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "one two", "One  TWO", "word " * 5_000]
    for size in (6, 9, 25, 60, 300):
        for _ in range(6):
            base = [f"w{rng.randint(0, 10**6)}" for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 5):
                words = list(base)
                for _ in range(edits):
                    words[rng.randrange(size)] = "edit"
                texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(range(len(sets)), links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: r for r in shingle_join.similar_documents(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) for i, r in got.items())
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    copied, single = " ".join(f"word{k}" for k in range(40)), " ".join(f"other{k}" for k in range(40))
    docs = spark.createDataFrame([(1, copied), (2, copied + " more"), (2, single), (3, copied)], "doc_id long, text string")
    kept = shingle_join.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, copied), (2, single)]


def test_one_of_each_group_stays(spark):
    texts = {i: " ".join(f"t{i}w{k}" for k in range(30)) for i in range(40)}
    rows = [(i, t, "x") for i, t in texts.items()]
    rows += [(100 + i, texts[i].upper(), "x") for i in range(20)] + [(200 + i, texts[i] + " end", "x") for i in range(10)]
    # Repeated rows, rows without words or without id.
    rows += [rows[0], rows[30], (None, texts[0], "y"), (None, None, "y"), (None, None, "y"), (300, "", None), (301, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = sorted(map(tuple, shingle_join.keep_one_each(docs).collect()), key=str)
    wanted = [(i, t, "x") for i, t in texts.items()] + [(None, texts[0], "y"), (None, None, "y"), (300, "", None), (301, "", None)]
    assert kept == sorted(wanted, key=str)
    assert shingle_join.keep_one_each(docs.limit(0)).count() == 0


def test_tool_calls(spark):
    events = [
        (1, 5, "call", "b", "a", "find", '{"n": "x"}'),
        (1, 1, "call", "a", None, "find", '{"z": {"b": 1, "a": [1, 2.50]}, "n": 3.0}'),
        (1, 1, "call", "a", None, "find", '{"z": {"b": 1, "a": [1, 2.50]}, "n": 3.0}'),
        (1, 2, "result", "a", None, None, "plain"),
        (1, 6, "call", "c", "c", "find", "{}"),
        (1, 7, "result", "q", None, None, None),
        (2, 1, "call", "a", "gone", "what", "[]"),
        (None, 1, "call", "a", None, "find", "{}"),
    ]
    events += [(3, k, "call", f"s{k:03}", f"s{k - 1:03}" if k else None, "find", '{"n": 1}') for k in range(100)]
    table = spark.createDataFrame(events, "conv_id long, turn long, kind string, call_id string, parent_id string, tool string, payload string")
    schemas = spark.createDataFrame([("find", '{"properties": {"n": {"type": "integer"}}, "required": ["n"]}')], "tool string, schema string")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(table, schemas).collect()}
    first = got[1, "a"]
    assert (first.level, first.status, first.errors) == (0, "answered", [])
    assert first.record == '{"arguments":{"n":3,"z":{"a":[1,2.5],"b":1}},"errors":[],"id":"a","result":"plain","tool":"find"}'
    assert (got[1, "b"].level, got[1, "b"].status, got[1, "b"].errors) == (1, "unanswered", ["wrong type: n"])
    assert (got[1, "c"].level, got[1, "c"].errors, got[1, "q"].status) == (None, ["circular"], "no call")
    assert got[2, "a"].errors == ["arguments are no JSON object"] and len(got) == 105
    assert [got[3, f"s{k:03}"].level for k in range(100)] == list(range(100))
    assert all(json.loads(r.record) for r in got.values())


def test_nested_arguments_are_checked(spark):
    point = {"type": "object", "properties": {"x": {"type": "number"}}, "required": ["x"], "additionalProperties": False}
    schemas = [
        ("draw", json.dumps({"properties": {"at": point, "tags": {"type": "array", "items": {"type": "string"}}}})),
        ("wait", json.dumps({"properties": {"s": {"type": "integer", "minimum": 1, "title": "seconds"}}})),
    ]
    payloads = [("draw", {"at": {"x": 1}, "tags": ["a"]}), ("draw", {"at": {"y": 1}, "tags": ["a", 2]}), ("draw", {"at": {"x": "1"}}), ("wait", {"s": 0})]
    events = [("c", i, "call", str(i), None, tool, json.dumps(p)) for i, (tool, p) in enumerate(payloads)]
    events = spark.createDataFrame(events, "conv_id string, turn int, kind string, call_id string, parent_id string, tool string, payload string")
    got = {r.turn: r.errors for r in link_tool_calls(events, spark.createDataFrame(schemas, "tool string, schema string")).collect()}
    assert got == {0: [], 1: ["missing: at.x", "unknown: at.y", "wrong type: tags[1]"], 2: ["wrong type: at.x"], 3: ["not checked: minimum"]}


def test_pipeline_on_odd_tables(spark):
    rows = corpus_pipeline.run(spark, f"{data_root()}/odd")
    assert rows.count() > 0 and rows.where("offset + length > 2048").count() == 0
