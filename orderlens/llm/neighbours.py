"""Nearest vectors by inner product, with a vantage-point tree per shard.

Largest inner product becomes smallest distance when every vector x gets one more
component, sqrt(M^2 - |x|^2) with M the largest norm, and every query a zero:
the squared distance is then |q|^2 + M^2 - 2 q.x. Vectors are dealt over shards
by a hash. Within a shard, a vantage-point tree splits the vectors again and
again at the median distance from one of them. A block of queries goes down the
tree together: first each query to its own leaf, for a first estimate of its
k-th nearest distance, then through every branch that may hold nearer ones.

By the triangle inequality a branch can be skipped if the query lies farther than that
distance from the boundary. ``relax`` multiplies the gap before the comparison:
1 gives exact results; higher values skip more branches and may miss neighbours.

Every query meets every shard, as one (shard, query block) group each, so a
task holds one shard and one block whatever the size of the tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.vectors import one_per_id, usable

NEAREST = 20
RELAX = 3.0
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 256


class VantageTree:
    """Splits ``points`` (one per row) into leaves; each inner node has a vantage point and a radius."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.points = points
        self.squares = np.einsum("ij,ij->i", points, points)
        self.leaf_rows = leaf_rows
        self.rng = np.random.default_rng(len(points))
        self.root = self.build(np.arange(len(points)))

    def distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distance of each query to each of some points."""
        square = np.einsum("ij,ij->i", queries, queries)[:, None] + self.squares[rows] - 2 * queries @ self.points[rows].T
        return np.sqrt(np.maximum(square, 0))

    def build(self, rows: np.ndarray) -> tuple:
        """A leaf is (rows,), an inner node (vantage, radius, inside, outside)."""
        if len(rows) <= self.leaf_rows:
            return (rows,)
        vantage = self.rng.choice(rows, 1)
        far = self.distances(self.points[vantage], rows)[0]
        radius = float(np.median(far))
        inside = far <= radius
        if inside.all():
            return (rows,)
        return vantage, radius, self.build(rows[inside]), self.build(rows[~inside])

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) that hold each query's ``k`` nearest found, and some more; rounding may hide no tie."""
        reach = np.full(len(queries), np.inf)
        best = np.full((len(queries), k), np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        home = np.full(len(queries), -1)
        leaves = 0

        def visit(who: np.ndarray, rows: np.ndarray) -> None:
            far = self.distances(queries[who], rows)
            merged = np.concatenate([best[who], far], axis=1)
            best[who] = np.partition(merged, k - 1, axis=1)[:, :k]
            reach[who] = best[who].max(axis=1) * (1 + 1e-9) + 1e-9
            q, p = np.nonzero(far <= reach[who][:, None])
            found.append((who[q], rows[p], far[q, p]))

        def go(node: tuple, who: np.ndarray, first: bool) -> None:
            """First go: each query takes the side it lies on. Second go: it takes every side in reach but its own leaf."""
            nonlocal leaves
            if len(node) == 1:
                leaf, leaves = leaves, leaves + 1
                who = who if first else who[home[who] != leaf]
                if first:
                    home[who] = leaf
                if len(who) and len(node[0]):
                    visit(who, node[0])
                return
            vantage, radius, inside, outside = node
            gap = self.distances(queries[who], vantage)[:, 0] - radius if len(who) else np.zeros(0)
            limit = 0 if first else reach[who]
            go(inside, who[gap * relax <= limit], first)
            limit = 0 if first else reach[who]
            go(outside, who[-gap * relax < limit] if first else who[-gap * relax <= limit], first)

        everyone = np.arange(len(queries))
        go(self.root, everyone, True)
        leaves = 0
        go(self.root, everyone, False)
        q, p, far = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        near = far <= reach[q]
        return q[near], p[near]


def nearest(
    vectors: DataFrame, is_query, k: int = NEAREST, relax: float = RELAX, shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """One row (query_id, rank, vec_id, score) per query and each of its ``k`` nearest vectors other than itself.

    ``vectors`` has columns vec_id and embedding; rows for which the condition
    ``is_query`` holds are the queries. The score is the inner product in double
    precision, ties go to the smaller vec_id. Vectors that are null, zero or
    hold a null or non-finite component take no part, nor does one of another
    length than the query. Rows that repeat a vec_id count once, with the smallest vector.
    """
    rows = one_per_id(usable(vectors.select("vec_id", "embedding")))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    points = rows.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1).drop("nth")
    total, norm = rows.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") ** 2))).first()
    shards = max(1, math.ceil(total / shard_rows))
    blocks = max(1, math.ceil(rows.where(is_query).count() / block_queries))
    norm = norm or 0.0

    def place(column: str, n: int, seed: int):
        return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    points = points.withColumn("shard", place("vec_id", shards, 1)).withColumn("block", every(blocks))
    queries = rows.where(is_query).withColumn("block", place("vec_id", blocks, 2)).withColumn("shard", every(shards))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, own in asked.groupby(asked["embedding"].map(len)):
            there = held[held["embedding"].map(len) == size]
            if not len(there):
                continue
            q = np.stack(own["embedding"].to_numpy()).astype(float)
            x = np.stack(there["embedding"].to_numpy()).astype(float)
            extra = np.sqrt(np.maximum(norm - np.einsum("ij,ij->i", x, x), 0))
            tree = VantageTree(np.column_stack([x, extra]))
            # one more than k, since a query may meet itself
            i, j = tree.search(np.column_stack([q, np.zeros(len(q))]), min(k + 1, len(x)), relax)
            pairs = pd.DataFrame({"query_id": own["vec_id"].to_numpy()[i], "vec_id": there["vec_id"].to_numpy()[j]})
            # row by row, so that equal vectors get equal scores
            pairs["score"] = np.concatenate([(q[i[a : a + 8192]] * x[j[a : a + 8192]]).sum(axis=1) for a in range(0, len(i), 8192)] or [[]])
            pairs = pairs[pairs["query_id"] != pairs["vec_id"]]
            pairs = pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(pairs.groupby("query_id").head(k))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = queries.groupBy("shard", "block").cogroup(points.groupBy("shard", "block"))
    near = near.applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
