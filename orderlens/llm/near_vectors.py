"""Near-duplicate vectors within a label, found with randomly rotated binary codes.

Vectors are scaled to length 1 and turned by random rotations; the signs of the
turned components are their binary code, kept with a correction factor: the
inner product of the code with the vector it stands for. Dividing the inner
product of a code and another turned vector by this factor gives an unbiased
estimate of the cosine, with a known spread (Gao and Long, RaBitQ, 2024).

Bands of code bits deal the vectors into buckets. Two vectors of the least cosine
that counts share a bucket in at least one band but for a chance of ``MISSED``,
and the number of bands grows much slower than the table. Within a bucket, a pair is dropped
when the estimate's upper confidence bound is below the threshold, and computed
exactly otherwise. Tasks return sums and one link per vector, never the pairs,
so a large group of near copies makes no large output; buckets above
``CELL_ROWS`` are dealt over several tasks, one for each pair of their parts.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.vectors import one_per_id, usable
from orderlens.operators.components import connected_components
from orderlens.session import cut_lineage

THRESHOLD = 0.98
MISSED = 1e-6
CELL_ROWS = 2_048
# Width of the confidence bound in standard deviations.
SPREADS = 6.0


def bands(rows: int, threshold: float, missed: float = MISSED) -> tuple[int, int]:
    """Bits of a band, so that unrelated vectors rarely meet, and the bands needed to miss a pair with this chance only."""
    width = min(30, max(6, math.ceil(math.log2(max(rows, 1)))))
    same = (1 - math.acos(threshold) / math.pi) ** width
    return width, math.ceil(math.log(missed) / math.log1p(-same))


@cache
def rotation(size: int, number: int) -> np.ndarray:
    """One of many random rotations of vectors with ``size`` components, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def band_keys(x: np.ndarray, width: int, count: int) -> np.ndarray:
    """Per vector and band, the band's code bits as a number."""
    size = x.shape[1]
    turned = [x @ rotation(size, k) > 0 for k in range(math.ceil(width * count / size))]
    bits = np.concatenate(turned, axis=1)[:, : width * count].reshape(len(x), count, width)
    return bits @ (1 << np.arange(width))


def close_pairs(x: np.ndarray, threshold: float, rows: slice = slice(None)) -> np.ndarray:
    """Which of the given rows (first axis) have at least this cosine with which of all rows."""
    size = x.shape[1]
    turned = x @ rotation(size, 0)
    codes = np.where(turned[rows] > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (codes * turned[rows]).sum(axis=1)
    estimate = codes @ turned.T / factor[:, None]
    # At the threshold, the estimate strays by the part of the other vector that lies across this one.
    spread = min(1.0, SPREADS / math.sqrt(max(size - 1, 1))) * math.sqrt(1 - threshold**2)
    bound = np.sqrt(np.maximum(1 - factor**2, 0)) / factor * spread + 1e-9
    i, j = np.nonzero(estimate + bound[:, None] >= threshold)
    close = np.zeros(estimate.shape, bool)
    own = x[rows]
    for a in range(0, len(i), 1 << 16):
        p, q = i[a : a + (1 << 16)], j[a : a + (1 << 16)]
        close[p, q] = (own[p] * x[q]).sum(axis=1) >= threshold
    return close


def roots(close: np.ndarray) -> np.ndarray:
    """Per row of a symmetric link matrix, the first row that it is connected with."""
    root = np.full(len(close), -1)
    for start in range(len(close)):
        if root[start] < 0:
            reached = new = np.arange(len(close)) == start
            while new.any():
                new = close[new].any(axis=0) & ~reached
                reached = reached | new
            root[reached] = start
    return root


def compare(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within the buckets of a cell: per vector how many, counted in the first band a pair shares, and its root.

    Where a bucket is dealt over several cells, pairs within one part count
    only in the cell that holds nothing else.
    """
    out = []
    for (_, band, _, _), rows in cell.groupby(["label", "band", "bucket", "size"], sort=False):
        rows = rows.sort_values("vec_id")
        x, ids = unit(rows["embedding"]), rows["vec_id"].to_numpy()
        keys = np.stack(rows["keys"].to_numpy())[:, :band]
        part, copies = rows["part"].to_numpy(), rows["copies"].to_numpy()
        mixed = part.min() != part.max()
        close = np.zeros((len(x), len(x)), bool)
        links = np.zeros(len(x), np.int64)
        for a in range(0, len(x), 512):
            block = slice(a, a + 512)
            close[block] = close_pairs(x, threshold, block)
            i, j = np.nonzero(close[block])
            fresh = (i + a != j) & ~(mixed & (part[i + a] == part[j]))
            i, j = i[fresh] + a, j[fresh]
            for b in range(0, len(i), 1 << 16):
                p, q = i[b : b + (1 << 16)], j[b : b + (1 << 16)]
                first = ~(keys[p] == keys[q]).any(axis=1)
                links += np.bincount(p[first], copies[q[first]], minlength=len(x)).astype(np.int64)
        out.append(pd.DataFrame({"vec_id": ids, "links": links, "root": ids[roots(close | close.T)]}))
    return pd.concat(out)


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per row of ``vectors``.

    ``vectors`` has columns vec_id, embedding and label. Two vectors are linked if
    their labels are equal and not null and their cosine is at least
    ``threshold``. Vectors that are null, zero or hold a null or non-finite
    component link with nothing and form components of their own. Rows that
    repeat a vec_id count as one vector, with the smallest label; a null vec_id gives
    a null component and is not kept.
    """
    rows = one_per_id(usable(vectors.select("vec_id", "label", "embedding")).where("label is not null"))
    same = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    same = cut_lineage(same.withColumn("size", F.size("embedding")))
    width, count = bands(same.count(), threshold)

    def keyed(batches):
        for batch in batches:
            for _, own in batch.groupby("size"):
                own = own.copy()
                own["keys"] = list(band_keys(unit(own["embedding"]), width, count))
                yield own

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in same.schema)}, keys array<long>"
    coded = cut_lineage(same.mapInPandas(keyed, schema))
    bucket = ["label", "size", "band", "bucket"]
    members = coded.select("label", "size", "vec_id", F.posexplode("keys").alias("band", "bucket"))
    crowded = members.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(crowded, bucket).withColumn("parts", F.ceil(F.col("n") / cell_rows).cast("int"))
    # A bucket of one part joins others in a cell; a larger one gets a cell for each pair of its parts.
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = members.withColumn("part", part).withColumn("other", other)
    cells = max(1, math.ceil(coded.count() * count / cell_rows))
    where = F.xxhash64(*bucket)
    members = members.select(
        "vec_id", "band", "bucket", "part",
        F.when(F.col("parts") == 1, F.pmod(where, F.lit(cells))).otherwise(where).alias("cell"),
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
    )
    full = members.join(coded, "vec_id")
    found = full.groupBy("cell", "low", "high").applyInPandas(lambda cell: compare(cell, threshold), "vec_id long, links long, root long")
    found = cut_lineage(found.groupBy("vec_id", "root").agg(F.sum("links").alias("links")))
    # Copies follow the smallest of them.
    copies = rows.join(same.select("label", "embedding", F.col("vec_id").alias("first_id"), "copies"), ["label", "embedding"])
    copies = copies.select("vec_id", "first_id", "copies")
    clusters = connected_components(found, "vec_id", "root").withColumnRenamed("node", "first_id")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    result = copies.join(links, "first_id", "left").join(clusters, "first_id", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    return vectors.select("vec_id").join(result, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )
