"""Components of hand-made link tables."""

from __future__ import annotations

from orderlens.operators.components import connected_components
from orderlens.operators.linking import customer_email_clusters


def found(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    return {r.node: r.component for r in connected_components(df, "a", "b").collect()}


def test_no_links(spark):
    assert found(spark, []) == {}
    assert found(spark, [(3, 3), (None, 1), (4, None)]) == {}


def test_repeated_links_and_two_components(spark):
    assert found(spark, [(5, 2), (2, 5), (5, 2), (9, 5), (7, 8)]) == {2: 2, 5: 2, 9: 2, 7: 7, 8: 7}


def test_long_chain_of_customers(spark):
    rows = [(f"C{i:04d}", f"m{i + k}@example.com") for i in range(1000) for k in (0, 1)]
    got = customer_email_clusters(spark.createDataFrame(rows, "customer_id string, email string")).collect()
    assert len(got) == 1000
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("C0000", 1000)}
