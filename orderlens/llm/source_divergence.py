"""Source divergence audit: how far apart the vocabularies of a language's sources are, and which terms set a source apart.

Terms are counted per language and source. Each count becomes a whole-number
frequency in billionths, so all sums are exact. The distance of two sources is
the sum of the differences of their frequencies over all kept terms.

For the distances, each (source, count level) is an indicator column over the
terms. The columns times their transpose give, for each two sources and levels,
how many terms stand at the one level here and at the other there. Each such
joint table is priced once by the differences of the levels' frequencies. Terms
are dealt into slices, and sources into blocks, so no task holds a whole
vocabulary or all sources of a language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import slices, utf8
from orderlens.session import work_dir

# Text counted at once.
TEXT_BYTES = 4 << 20
# Documents of its language that must hold a term.
MIN_DOCUMENTS = 30
# Added to each count, so that a term missing from a source has a frequency there, too.
PRIOR = 5
# Distinguishing terms reported per source.
TOP_TERMS = 50
# Terms and sources compared in one task, and terms in one matrix product.
SLICE_TERMS = 1 << 14
BLOCK_SOURCES = 64
PRODUCT_TERMS = 32

_LETTER = np.arange(256) >= 0x80
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts end to end, and the text that each is from.

    A term is a longest run of ASCII letters and characters beyond ASCII; only A-Z become lower case.
    """
    data, bounds = utf8(texts)
    letter = _LETTER[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    opening = bounds[:-1][np.diff(bounds) > 0]
    first[opening] = letter[opening]
    begin = np.flatnonzero(first)
    kept = np.cumsum(letter)
    offsets = np.append(kept[begin] - 1, kept[-1] if len(kept) else 0)
    found = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[data[letter]]))
    return found, np.searchsorted(bounds, begin, "right") - 1


def term_counts(documents: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: its occurrences ``n`` and how many ``docs`` hold it."""

    def run(batches):
        for part in slices(batches, "text", TEXT_BYTES):
            found, owner = terms(part["text"])
            found = found.dictionary_encode()
            names, codes = found.dictionary, found.indices.to_numpy().astype(np.int64)
            width = max(1, len(names))
            # Group by document first, then by language and source.
            held, n = np.unique(owner * width + codes, return_counts=True)
            groups = pa.StructArray.from_arrays([part["lang"], part["source"]], ["lang", "source"])
            labels = {}
            group = np.array([labels.setdefault((g["lang"], g["source"]), len(labels)) for g in groups.to_pylist()], np.int64)
            keys, at = np.unique(group[held // width] * width + held % width, return_inverse=True)
            langs, sources = (pa.array([label[k] for label in labels], pa.string()) for k in (0, 1))
            of = pa.array(keys // width)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": langs.take(of),
                    "source": sources.take(of),
                    "term": names.take(pa.array(keys % width)).cast(pa.string()),
                    "n": np.bincount(at, n, len(keys)).astype(np.int64),
                    "docs": np.bincount(at, minlength=len(keys)),
                }
            )

    parts = documents.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequency(count: str, total: str) -> Column:
    """The smoothed share of a count in billionths, rounded down, plus 1; ``v`` terms are kept. Decimals keep it exact."""
    share = f"(1000000000BD * ({count} + {PRIOR})) div (CAST({total} AS DECIMAL(20, 0)) + {PRIOR} * v)"
    return F.expr(f"CASE WHEN v = 0 THEN 0 ELSE 1 + {share} END")


def distances(p: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sums over all terms (rows) of the differences between the frequencies of each left and each right source (columns of ``p``)."""
    total = np.zeros((len(left), len(right)), np.int64)
    # Terms of like frequency share levels, which keeps the products small.
    p = p[np.argsort(p.sum(axis=1), kind="stable")]
    for at in range(0, len(p), PRODUCT_TERMS):
        rows = p[at : at + PRODUCT_TERMS]
        (x, x_levels, x_first), (y, y_levels, y_first) = (_indicators(rows[:, side]) for side in (left, right))
        joint = (x.T @ y).astype(np.int64)
        joint *= np.abs(x_levels[:, None] - y_levels)
        total += np.add.reduceat(np.add.reduceat(joint, x_first, axis=0), y_first, axis=1)
    return total


def _indicators(p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One column of 0 and 1 per source and level, the level of each column, and the first column of each source."""
    n, sources = p.shape
    order = np.argsort(p, axis=0, kind="stable")
    ranked = np.take_along_axis(p, order, axis=0)
    new = np.ones((n, sources), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    column = np.cumsum(new.T).reshape(sources, n) - 1
    found = np.zeros((n, column[-1, -1] + 1), np.float32)
    found[order.T, column] = 1
    return found, ranked.T[new.T], column[:, 0]


def _compare(cells: pa.Table) -> pa.Table:
    """Distances between the sources of two blocks over one slice of terms.

    A row without a term has the frequency of all terms that its source lacks.
    ``seen`` counts the terms found in either block.
    """
    lang, low, high = (cells[c][0].as_py() for c in ("lang", "low", "high"))
    absent = cells["term"].is_null().to_numpy()
    frequencies, sources = cells["p"].to_numpy(), cells["source"].combine_chunks().dictionary_encode()
    names, source = sources.dictionary, sources.indices.to_numpy()
    missing, block = np.zeros((2, len(names)), np.int64)
    missing[source[absent]] = frequencies[absent]
    block[source] = cells["block"].to_numpy()
    found = cells["term"].combine_chunks().filter(pa.array(~absent)).dictionary_encode()
    p = np.tile(missing, (len(found.dictionary), 1))
    p[found.indices.to_numpy(), source[~absent]] = frequencies[~absent]

    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    value = distances(p, left, right).ravel()
    one, other = np.repeat(left, len(right)), np.tile(right, len(left))
    if low == high:
        apart = one != other
        one, other, value = one[apart], other[apart], value[apart]
    else:
        one, other, value = np.append(one, other), np.append(other, one), np.append(value, value)
    return pa.table(
        {
            "lang": pa.array([lang] * len(value), pa.string()),
            "source": names.take(pa.array(one)),
            "item": names.take(pa.array(other)),
            "value": value,
            "seen": np.full(len(value), len(p)),
            "unseen_value": np.abs(missing[one] - missing[other]),
        }
    )


def audit_sources(documents: DataFrame) -> DataFrame:
    """Compare the sources of each language, and name the terms that each uses more than its language does.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``
    the item is another source of the language and the value their distance. In
    part ``term`` the item is a term and the value by how much its frequency in
    the source exceeds that in the whole language; the ``TOP_TERMS`` highest are
    listed. Frequencies are in billionths.

    Terms in fewer than ``MIN_DOCUMENTS`` documents of a language are left out there.
    A null text, lang or source counts as ''. Repeated rows count as documents
    of their own. A source without terms is compared like any other, and
    where a language keeps no term, all its distances are 0. Other columns than
    ``text``, ``lang`` and ``source`` are not read. No documents give no rows.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "divergence")
    documents = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    term_counts(documents).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = kept.where(F.col("docs") >= MIN_DOCUMENTS).drop("docs")
    counts.drop("docs").join(kept, ["lang", "term"]).write.parquet(f"{folder}/kept")
    cells = spark.read.parquet(f"{folder}/kept")

    # A language's terms all occur in some source, so sums over sources give its own counts.
    vocabulary = cells.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("v"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = groups.fillna(0, ["total", "v"])
    of_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("sources"))
    groups = groups.join(of_lang, "lang").withColumns(
        {
            "blocks": F.ceil(F.col("sources") / BLOCK_SOURCES),
            "slices": F.greatest(F.lit(1), F.ceil(F.col("v") / SLICE_TERMS)),
            "block": F.expr("pmod(xxhash64(source), blocks)"),
            "missing": frequency("0", "total"),
        }
    )
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    cells = cells.join(groups, ["lang", "source"]).withColumn("p", frequency("n", "total"))
    excess = cells.withColumn("value", F.col("p") - frequency("lang_n", "lang_total")).where("value > 0")
    best_terms = excess.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    # Rows without a term tell each task the frequency of terms that a source lacks.
    lacking = groups.withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)")))
    lacking = lacking.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("missing").alias("p"), "block", "blocks", "slice")
    found = cells.withColumn("slice", F.expr("pmod(xxhash64(term), slices)")).select(lacking.columns)
    met = found.union(lacking).withColumn("partner", F.explode(F.expr("sequence(0, blocks - 1)")))
    met = met.select("lang", "source", "term", "p", "block", "slice", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
    fields = "lang string, source string, item string, value long, seen long, unseen_value long"
    compared = met.groupBy("lang", "slice", "low", "high").applyInArrow(_compare, fields)
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.max("unseen_value").alias("rest"))
    pairs = pairs.join(groups.select("lang", "source", "v"), ["lang", "source"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("value") + (F.col("v") - F.col("seen")) * F.col("rest")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(best_terms.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))
