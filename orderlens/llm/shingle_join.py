"""Groups of documents whose word shingles overlap: a size-aware heavy-light Jaccard join.

Every document is the set of its runs of five words. Two different sets link when
their Jaccard similarity reaches the threshold. The join follows the size-aware
method of Deng, Tao and Li (Overlap Set Similarity Joins with Theoretical
Guarantees, 2018), carried over from overlap to Jaccard:

* All sets order their shingles alike, frequent ones last. Two sets that link
  must share two shingles near the start of that order. A small ("light") set
  lists every pair of shingles there, and light sets meet where they list the
  same pair.
* For a large ("heavy") set there would be too many pairs. It enters the inverted
  lists of single shingles from the start of its order, and meets every set in
  these lists, light ones of a similar size included.
* The boundary is the size where listing pairs begins to cost more than scanning
  lists, by the mean list length that the corpus shows.

Exact copies are joined before, by a digest of their set. Large groups of near copies
never expand into all pairs: each list first links its members to one
leader, and only members that are still in different components are then compared
one by one. A pair that shares a list is compared exactly, after short signatures
have ruled out most that cannot link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.llm.texts import map_slices, mix, shingle_sets, slices
from orderlens.operators.components import connected_components
from orderlens.session import cut_lineage

WORDS = 5
PERCENT = 80
# Counters that tell frequent shingles; a fixed size whatever the corpus.
CELLS = 1 << 20
CHUNK = 1 << 12
# Two linked sets differ in all of their first ``FIRST`` rare shingles with a chance below 1e-14,
# rarer than two shingles with the same hash, so heavy sets enter no more lists than that.
FIRST = 32
# Signatures have two parts. In the first, each shingle flips one of ``FLIPS`` bits, so two sets differ in no more bits
# than shingles. The second has one bit for the first shingle in each of ``BINS`` bins and serves large sets: linked ones
# differ in a tenth of the bits on average, and pairs further than ``SPREADS`` standard deviations above that (a chance
# below 1e-11) are not compared.
FLIPS = 1024
BINS = 256
SPREADS = 7
# Bits that tell which sets have a possible partner.
PARTNER_BITS = 1 << 25
# Times that lists compare their members with a leader before all that are left are compared with each other.
ROUNDS = 1
_PAIR = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Order:
    """What all documents need to list their shingles alike: which cells are frequent, and the light-heavy boundary."""

    frequent: np.ndarray
    boundary: int


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - 20)).astype(np.int64)


def _least(n: int) -> int:
    """Shingles that a set of n must share with any set it links to."""
    return -(-n * PERCENT // 100)


def corpus_order(documents: DataFrame) -> Order:
    """Count the shingles of all texts in ``CELLS`` counters, and set the boundary by cost."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for part in slices(batches, "text"):
            counts += np.bincount(_cell(np.concatenate(shingle_sets(part["text"], WORDS))), minlength=CELLS)
        chunks = counts.reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        # in the fewest bytes that hold the largest count
        packed = [chunks[c].astype(np.min_scalar_type(chunks[c].max())).tobytes() for c in used]
        yield pa.RecordBatch.from_pydict({"chunk": used, "counts": pa.array(packed, pa.binary())})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, f"u{len(c) // CHUNK}").astype("<i8") for c in rows["counts"])
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "counts": [total.tobytes()]})

    schema = "chunk long, counts binary"
    found = documents.select("text").mapInArrow(count, schema).groupBy("chunk").applyInPandas(add, schema)
    counts = np.zeros((CELLS // CHUNK, CHUNK))
    for row in found.collect():
        counts[row["chunk"]] = np.frombuffer(row["counts"], "<i8")
    counts = counts.ravel()
    mean = counts.mean()
    frequent = counts > mean + 6 * math.sqrt(mean) + 50
    rare = counts[~frequent]
    # A shingle's cell also counts unrelated ones, as many as the mean; what is above that shares its list.
    shared = max(0.0, float((rare**2).sum() / max(rare.sum(), 1)) - 1 - mean)
    return Order(frequent, boundary(shared))


def boundary(shared: float) -> int:
    """Largest set size for which listing pairs costs no more than entering lists and meeting ``shared`` others in each."""
    size = 4
    while math.comb(size + 1 - _least(size + 1) + 2, 2) <= min(size + 1 - _least(size + 1) + 1, FIRST) * (1 + shared):
        size += 1
    return size


def list_keys(shingles: np.ndarray, order: Order) -> np.ndarray:
    """The lists that a set enters. Sets below four shingles link with equal sets only and enter none."""
    n = len(shingles)
    if n < 4:
        return shingles[:0]
    frequent = order.frequent[_cell(shingles)]
    ordered = np.concatenate([shingles[~frequent], shingles[frequent]])
    first = n - _least(n) + 1
    keys = []
    if n <= order.boundary:
        start = ordered[: first + 1]
        i, j = np.triu_indices(len(start), 1)
        keys.append(mix(start[i] * _PAIR + start[j]))
    # light sets that a heavy one may link to also enter its kind of list
    if n >= _least(order.boundary + 1):
        few = frequent.sum() * 4 <= n
        keys.append(ordered[: min(first, FIRST) if few else first])
    return np.concatenate(keys)


def node(shingles: np.ndarray) -> int:
    """A digest that stands for a set; equal sets have equal digests."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Both parts, as numbers of 64 bits. Empty bins have the bit 0."""
    flips = np.bincount((shingles // np.uint64(2 * BINS) % np.uint64(FLIPS)).astype(np.int64), minlength=FLIPS) % 2
    bits = np.zeros(BINS, np.uint8)
    downwards = shingles[::-1]
    bits[(downwards % np.uint64(BINS)).astype(np.int64)] = downwards // np.uint64(BINS) % np.uint64(2)
    return np.packbits(np.concatenate([flips.astype(np.uint8), bits])).view(np.int64)


def set_index(documents: DataFrame, order: Order) -> DataFrame:
    """Per document its number of shingles, digest, lists and signature."""
    shared = documents.sparkSession.sparkContext.broadcast(order)

    def make(part: pa.RecordBatch) -> dict:
        sets = shingle_sets(part["text"], WORDS)
        return {
            "doc_id": part["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "node": [node(s) for s in sets],
            "keys": [list_keys(s, shared.value).view(np.int64) for s in sets],
            "signature": [signature(s) for s in sets],
        }

    fields = {"doc_id": "long", "n_shingles": "long", "node": "long", "keys": "array<long>", "signature": "array<long>"}
    return map_slices(documents.select("doc_id", "text"), fields, make)


class Marks:
    """A set of whole numbers in a bitmap of fixed size. It holds all that were put in, and a few others."""

    def __init__(self, numbers: DataFrame) -> None:
        """``numbers`` has one column; null counts as 0."""
        bit = F.pmod(F.coalesce(numbers.columns[0], F.lit(0)), F.lit(PARTNER_BITS))
        marks = numbers.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        self.bits = np.zeros((PARTNER_BITS // 32768 + 2, 4096), np.uint8)
        for row in marks.collect():
            self.bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)

    def __contains__(self, value: int | None) -> bool:
        # Spark's buckets begin with 1, except that bit 0 is in bucket 0
        place = (value or 0) % PARTNER_BITS
        bucket, position = (1 + (place - 1) // 32768, (place - 1) % 32768) if place else (0, 0)
        return bool(self.bits[bucket, position >> 3] >> (position & 7) & 1)


def sets_with_partners(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row (node, shingles) per set whose node is in ``nodes``, and per few others.

    A bitmap tells the tasks which sets to keep, so texts are read once more but
    never shuffled. When it fills up, more sets are kept in vain.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Marks(nodes))

    def make(part: pa.RecordBatch) -> dict:
        found = {node(s): s for s in shingle_sets(part["text"], WORDS)}
        found = {k: s for k, s in found.items() if k in shared.value}
        return {"node": list(found), "shingles": pa.array([s.tobytes() for s in found.values()], pa.binary())}

    return map_slices(documents.select("text"), {"node": "long", "shingles": "binary"}, make).groupBy("node").agg(F.first("shingles").alias("shingles"))


def may_link() -> Column:
    """Whether sizes and signatures of two sets, in columns n_a, n_b, signature_a and signature_b, allow a link."""
    low, high = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")

    def differ(first: int, last: int) -> Column:
        return sum(F.bit_count(F.col("signature_a")[k].bitwiseXOR(F.col("signature_b")[k])) for k in range(first // 64, last // 64))

    # bins that hold a shingle of either set
    used = F.least(F.lit(BINS), low * 100 / PERCENT)
    share = (100 - PERCENT) / 200
    apart = (low + high) * (100 - PERCENT) / (100 + PERCENT)
    close = differ(FLIPS, FLIPS + BINS) <= share * used + SPREADS * F.sqrt(share * (1 - share) * used)
    return (100 * low >= PERCENT * high) & (differ(0, FLIPS) <= apart) & close


def described(pairs: DataFrame, sizes: DataFrame, side: str) -> DataFrame:
    """Add the size and signature of the sets in column ``side``."""
    names = {"node": side, "n_shingles": f"n_{side}", "signature": f"signature_{side}"}
    return pairs.join(sizes.select(*(F.col(c).alias(name) for c, name in names.items())), side)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets link."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch["shingles_a"], batch["shingles_b"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                overlap = int((both[1:] == both[:-1]).sum())
                kept.append(100 * overlap >= PERCENT * (len(both) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(link, "a long, b long")


def linked_sets(documents: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row (node, component) per set that links with another.

    ``sizes`` has one row per distinct set: node, n_shingles, keys and signature.
    """
    entries = sizes.select("node", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = cut_lineage(entries.join(shared, "key"))
    # The original of edited copies meets more sets than they do, so it leads first; then chance has a growing say.
    company = entries.groupBy("node").agg(F.sum("n").alias("company"))
    entries = cut_lineage(entries.drop("n").join(company, "node"))
    # Kept in partitions by node, so that comparing pairs moves no set on the first side.
    sets = sets_with_partners(documents, entries.select("node").distinct()).persist(StorageLevel.MEMORY_AND_DISK)
    components = sizes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    open_entries = entries.withColumn("component", F.col("node"))
    for turn in range(ROUNDS + 1):
        if turn < ROUNDS:
            chance = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1000)) / 1000
            weight = F.col("company") * (1 - chance * turn / ROUNDS)
            leader = F.max(F.struct(weight, F.col("node").alias("b"), F.col("component").alias("other"))).alias("leader")
            pairs = open_entries.join(open_entries.groupBy("key").agg(leader), "key").where("component != leader.other")
            pairs = pairs.select(F.col("node").alias("a"), "leader.b").distinct()
            pairs = described(described(pairs, sizes, "a"), sizes, "b").where(may_link())
        else:
            ones = described(open_entries.select("key", "component", F.col("node").alias("a")), sizes, "a")
            others = described(open_entries.select(F.col("key").alias("same"), F.col("component").alias("other"), F.col("node").alias("b")), sizes, "b")
            pairs = ones.join(others, (F.col("key") == F.col("same")) & (F.col("component") < F.col("other")) & may_link())
        found = verified(pairs.select("a", "b").distinct(), sets)
        components = connected_components(components.union(found), "a", "b").toDF("a", "b")
        if turn < ROUNDS:
            # Lists whose members are all connected by now have nothing left to tell.
            named = components.toDF("node", "component")
            labelled = open_entries.drop("component").join(named, "node", "left").withColumn("component", F.coalesce("component", "node"))
            ends = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            open_entries = cut_lineage(labelled.join(ends.where("low != high").select("key"), "key").select("key", "node", "company", "component"))
    sets.unpersist()
    return components.toDF("node", "component")


def keep_one_each(documents: DataFrame) -> DataFrame:
    """One document of each group of similar ones: the one with the smallest id. All columns are kept.

    Documents without words are in no group and stay, and so do those without
    id. Rows that repeat both id and text become one. Where different texts
    share an id, each is judged by its own group.

    Only ids and digests are shuffled to find what goes. A bitmap of ids then parts
    the documents: most are surely kept and stay where they are. The others, with
    few kept ones among them, meet the list of what goes in a join.
    """
    ids = similar_sets(documents).groupBy("doc_id", "node").agg(F.count("*").alias("n"), F.min("component_id").alias("component_id"))
    ids = cut_lineage(ids.where("n > 1 OR doc_id != component_id"))
    shared = documents.sparkSession.sparkContext.broadcast(Marks(ids.select("doc_id")))

    # A name that no column has, since it is longer than all of them.
    digest = "node" + "_" * max(map(len, documents.columns))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array([i not in shared.value for i in part["doc_id"].to_pylist()], pa.bool_()))

    def doubtful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            part = part.filter(pa.array([i in shared.value for i in part["doc_id"].to_pylist()], pa.bool_()))
            if part.num_rows:
                yield part.append_column(digest, pa.array([node(s) for s in shingle_sets(part["text"], WORDS)], pa.int64()))

    others = ids.where("doc_id != component_id").select("doc_id", F.col("node").alias(digest))
    judged = documents.mapInArrow(doubtful, StructType([*documents.schema.fields, StructField(digest, LongType())]))
    judged = judged.join(others, ["doc_id", digest], "left_anti").dropDuplicates(["doc_id", "text"])
    return documents.mapInArrow(kept, documents.schema).union(judged.select(documents.columns))


def similar_documents(documents: DataFrame) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per document.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included. Documents without words have no shingles and link
    with nothing.
    """
    return similar_sets(documents).drop("node")


def similar_sets(documents: DataFrame) -> DataFrame:
    """Like ``similar_documents``, with the digest ``node`` of each document's set, which tells texts of one doc_id apart."""
    index = cut_lineage(set_index(documents, corpus_order(documents)))
    filled = index.where("n_shingles > 0")
    one = filled.groupBy("node").agg(F.min(F.struct("doc_id", "n_shingles", "keys", "signature")).alias("one"))
    sizes = cut_lineage(one.select("node", "one.*"))
    components = linked_sets(documents, sizes)
    # doc_id may be null in a set's first row only if it is null in all
    smallest = filled.groupBy("node").agg(F.min("doc_id").alias("smallest"))
    labelled = smallest.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = labelled.join(heads, "component").select("node", "component_id")
    empty = index.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "node")
    return filled.join(labels, "node").select("doc_id", "n_shingles", "component_id", "node").union(empty)
