"""Connected components of a link table, in a number of rounds that grows with the logarithm of the longest chain.

Each round runs the two "star" steps of Kiveris et al. (Connected Components
in MapReduce and Beyond, 2014) as aggregations and joins: every node sends its
larger neighbours to the smallest node around it, then its smaller neighbours.
Chains halve, and the links end as one star per component. The smallest
neighbour is found with partial aggregation, so a node with very many links
does not gather them in one task. Each round is written to the checkpoint
folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    around = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("least", "node").alias("least"))
    return around.where("other > node").join(smallest, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(smallest, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return smallest.select("hi", F.col("least").alias("lo")).union(moved).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per value that occurs in a link between two different values.

    ``links`` holds one link per row in columns ``a`` and ``b``, of one
    orderable type; repeated links, links in both directions and links of a
    value to itself are allowed, links with a null are ignored. ``component``
    is the smallest node that can be reached.
    """
    state = cut_lineage(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    before = None
    while True:
        # Equal count and digest sums in two rounds mean that the links have settled.
        digest = F.xxhash64("hi", "lo").cast("decimal(38,0)")
        after = tuple(state.agg(F.count("*"), F.sum(digest)).first())
        if after == before or after[0] == 0:
            break
        before = after
        state = cut_lineage(_small_star(_large_star(state)))
    roots = state.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    return state.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
