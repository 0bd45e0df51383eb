"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers read a text with a space before it. Where a token of each ends at
the same byte, the text is cut into groups. Two tokens are linked when their bytes
overlap, and a pair of ids counts the documents that hold it linked.

Most links join tokens of the same bytes. An array over the first vocabulary names
the id of the same bytes in the second, so such a pair is known by its first id
alone and counted in an array as long as the vocabulary, without a shuffle per
pair. Only the other pairs are counted by a shuffle. The most frequent of them,
up to a fixed number, are sent to all tasks along with that array; documents meet
the rest in a join.

Words between single spaces are tokenised apart by both tokenizers, so each
distinct word is aligned once per few megabytes of text.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.byte_bpe import join
from orderlens.llm.ragged import gather
from orderlens.llm.sentence_pieces import Pieces, marked_words
from orderlens.llm.texts import slices
from orderlens.session import work_dir

# Text aligned at once.
TEXT_BYTES = 8 << 20
# Words tokenised as one text.
LINE = 1000
# Pairs of tokens with different bytes that are sent to all tasks; 16 bytes each.
COMMON_PAIRS = 1 << 19

ALIGNED = {
    "row": "long",
    "doc_id": "long",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "groups_sha256": "string",
    "pairs": "array<long>",
    "times": "array<int>",
}
_EMPTY = pa.scalar("", pa.large_string())
RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def byte_level() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1 stands for itself, the rest follows from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B).

    A pair of ids is one number: the A id alone if the B id is the one with
    the same bytes, otherwise A id + 1 in the upper half and B id in the lower.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = Pieces(piece_file)
        of = byte_level()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        a_bytes = [bytes(of.get(c, 0) for c in name) for name in names]
        b_bytes = self.b.token_bytes
        # Where two pieces have the same bytes, the one that is no single-byte fallback counts.
        ids = {piece: i for i, piece in sorted(enumerate(b_bytes), key=lambda x: not self.b.model.is_byte(x[0]))}
        self.same = np.array([ids.get(token, -1) for token in a_bytes])
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in found]) for found in (a_bytes, b_bytes))
        self.decimals = pa.array([str(i) for i in range(max(len(a_bytes), len(b_bytes)))], pa.large_string())

    def words(self, words: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Align words with a space before each: per word ``whole`` (both tokenizers keep its bytes), counts, groups and links."""
        marked = pc.binary_join_element_wise(_EMPTY, words.cast(_EMPTY.type), pa.scalar(" ", _EMPTY.type))
        data = marked.cast(pa.large_binary())
        a, a_at = self._segment(marked)
        b, b_at = self.b.segment(words)
        whole = pc.and_(pc.equal(join(self.a_bytes, a, a_at, b""), data), pc.equal(join(self.b_bytes, b, b_at, b""), data))
        whole = whole.to_numpy(zero_copy_only=False)
        # A word that is not kept whole takes part with no tokens.
        a, b = a[np.repeat(whole, np.diff(a_at))], b[np.repeat(whole, np.diff(b_at))]
        n_a, n_b = np.diff(a_at) * whole, np.diff(b_at) * whole
        size = np.cumsum(pc.binary_length(data).to_numpy() * whole)

        # A link for each stretch between neighbouring ends of tokens: it lies in one token of each kind.
        a_end, b_end = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends_a, ends_b = np.zeros((2, size[-1] + 1 if len(size) else 1), bool)
        ends_a[a_end] = ends_b[b_end] = True
        ends = np.flatnonzero(ends_a | ends_b)
        left, right = a[np.searchsorted(a_end, ends)], b[np.searchsorted(b_end, ends)]
        both = np.flatnonzero(ends_a & ends_b)
        return {
            "whole": whole,
            "n_a": n_a,
            "n_b": n_b,
            "groups_at": np.append(0, np.searchsorted(both, size, "right")),
            "links": np.where(self.same[left] == right, left, left + 1 << 32 | right),
            "links_at": np.append(0, np.searchsorted(ends, size, "right")),
            "written": self._written(a, b, a_end, b_end, both, np.cumsum(n_a + n_b)),
        }

    def _segment(self, marked: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A ids of all marked words end to end, and their n + 1 bounds.

        Words that begin and end with visible ASCII characters are tokenised
        many at a time, as one text, and told apart by their bytes.
        """
        plain = pc.match_substring_regex(marked, r"^ [!-~](?:[^\x00]*[!-~])?$").to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        names, n = marked.take(pa.array(order)), int(plain.sum())
        joined = pa.LargeListArray.from_arrays(np.append(np.arange(0, n, LINE), n), names[:n])
        texts = pc.binary_join(joined, _EMPTY).to_pylist() + names[n:].to_pylist()
        ids = [np.array(x.ids, np.int64) for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int64), *ids])
        ends = np.cumsum(pc.binary_length(names).to_numpy())
        bounds = np.append(0, np.searchsorted(np.cumsum(self.a_sizes[ids]), ends, "right"))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return gather(ids, bounds, place)

    def _written(self, a, b, a_end, b_end, both, at) -> pa.Array:
        """Per word its groups as text: A ids, a bar, B ids, a semicolon. ``at`` has the number of tokens up to each word's end."""
        group = np.concatenate([2 * np.searchsorted(both, a_end), 2 * np.searchsorted(both, b_end) + 1])
        order = np.argsort(group, kind="stable")
        last = np.append(np.diff(group[order]) != 0, True)[: len(order)]
        sign = np.where(last, np.where(group[order] % 2, 2, 1), 0)
        signs = pa.array([",", "|", ";"], pa.large_string()).take(pa.array(sign))
        tokens = pc.binary_join_element_wise(self.decimals.take(pa.array(np.concatenate([a, b])[order])), signs, _EMPTY)
        return pc.binary_join(pa.LargeListArray.from_arrays(np.append(0, at), tokens), _EMPTY)

    def texts(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """The columns of ``ALIGNED`` for each text, but for the ids of the rows."""
        words, at = marked_words(texts) if self.b.by_word else _whole(texts)
        words = words.dictionary_encode()
        index = words.indices.to_numpy()
        found = self.words(words.dictionary)
        owner = np.repeat(np.arange(len(texts)), np.diff(at))
        broken = np.zeros(len(texts), bool)
        broken[owner[~found["whole"][index]]] = True
        # The words of a text that is not kept whole are left out.
        kept = ~broken[owner]
        index, at = index[kept], np.append(0, np.cumsum(kept))[at]

        def total(counts: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(counts[index]))[at])

        links, links_at = gather(found["links"], found["links_at"], index)
        links_at = links_at[at]
        pairs, pairs_at, times = _distinct(links, links_at)
        written = join(found["written"], index, at, "").to_pylist()
        return {
            "n_a": total(found["n_a"]),
            "n_b": total(found["n_b"]),
            "n_groups": total(np.diff(found["groups_at"])),
            "n_links": np.diff(links_at),
            "groups_sha256": pa.array([hashlib.sha256(w[:-1].encode()).hexdigest() if w else "" for w in written], pa.string()),
            "pairs": pa.ListArray.from_arrays(pairs_at.astype(np.int32), pairs),
            "times": pa.ListArray.from_arrays(pairs_at.astype(np.int32), times.astype(np.int32)),
        }


def _whole(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts that are not empty as one word each."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    filled = pc.not_equal(texts, "")
    return texts.filter(filled), np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))


def _distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per range its distinct values end to end, their bounds, and how often each occurs."""
    names = np.sort(values)
    names = names[np.append(True, names[1:] != names[:-1])[: len(names)]]
    keys = np.searchsorted(names, values) + len(names) * np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    keys = keys[first]
    return names[keys % max(1, len(names))], np.searchsorted(keys, len(names) * np.arange(len(bounds))), np.diff(np.append(first, len(values)))


_loaded: dict[tuple[str, str], Aligner] = {}


def load(byte_name: str, piece_name: str) -> Aligner:
    """The aligner of two files that were sent with ``SparkContext.addFile``, made once per worker process."""
    if (byte_name, piece_name) not in _loaded:
        _loaded[byte_name, piece_name] = Aligner(SparkFiles.get(byte_name), SparkFiles.get(piece_name))
    return _loaded[byte_name, piece_name]


def align_texts(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document the columns of ``ALIGNED``: counts, a digest of its groups, and its distinct linked pairs with their numbers."""
    for path in (byte_file, piece_file):
        documents.sparkSession.sparkContext.addFile(path)
    files = os.path.basename(byte_file), os.path.basename(piece_file)

    def run(batches):
        row = TaskContext.get().partitionId() << 33
        for part in slices(batches, "text", TEXT_BYTES):
            found = load(*files).texts(part["text"])
            rows = pa.array(np.arange(row, row + part.num_rows))
            row += part.num_rows
            yield pa.RecordBatch.from_pydict({"row": rows, "doc_id": part["doc_id"].cast(pa.int64()), **found})

    return documents.select("doc_id", "text").mapInArrow(run, ", ".join(f"{k} {v}" for k, v in ALIGNED.items()))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair: ``pair``, ``n``."""

    def run(batches):
        # Pairs of the same bytes: one counter per A id for the whole task.
        same = np.zeros(0, np.int64)
        for part in batches:
            pairs = part["pairs"].flatten().to_numpy()
            plain = pairs < 1 << 32
            counts = np.bincount(pairs[plain], minlength=len(same))
            counts[: len(same)] += same
            same = counts
            rest, n = np.unique(pairs[~plain], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": rest, "n": n})
        held = np.flatnonzero(same)
        yield pa.RecordBatch.from_pydict({"pair": held, "n": same[held]})

    return aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _token(pair: np.ndarray) -> np.ndarray:
    """The A id of each pair."""
    return np.where(pair < 1 << 32, pair, (pair >> 32) - 1)


def common_level(counts: DataFrame, limit: int) -> int:
    """The lowest power of two such that at most ``limit`` pairs of different bytes are in that many documents or more."""
    sizes = counts.where(F.col("pair") >= 1 << 32).groupBy(F.length(F.bin("n")).alias("bits")).count().collect()
    total, level = 0, 63
    for bits, n in sorted(((r.bits, r["count"]) for r in sizes), reverse=True):
        total += n
        if total > limit:
            return 1 << level - 1
        level = bits
    return 1


def align_documents(documents: DataFrame, byte_file: str, piece_file: str, common: int = COMMON_PAIRS) -> DataFrame:
    """Align both tokenizers on every document and weigh its links by how many documents share them.

    Returns per document ``doc_id``; its tokens ``n_a`` and ``n_b``, ``n_groups``
    and ``n_links``; ``n_best``, the links whose pair is in the most documents
    of all pairs with its A id, ties included; ``count_sum``, the documents of its
    links' pairs added up; and ``groups_sha256``, a digest of the groups written
    as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty, or that one tokenizer does not keep byte by
    byte has no tokens: its numbers are 0 and its digest is ''. Repeated rows
    count as documents of their own. Other columns than ``doc_id`` and ``text``
    are not read. Both files are paths on the driver; Spark sends them to the
    executors. At most ``common`` pairs of different bytes are sent to all tasks.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "alignment")
    align_texts(documents, byte_file, piece_file).write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")

    token = F.when(F.col("pair") < 1 << 32, F.col("pair")).otherwise(F.shiftright("pair", 32) - 1)
    # One row per A id, so no longer than the vocabulary.
    highest = counts.groupBy(token.alias("token")).agg(F.max("n").alias("highest"))
    least = common_level(counts, common)
    sent = counts.where((F.col("pair") < 1 << 32) | (F.col("n") >= least)).toArrow()
    order = np.argsort(sent["pair"].to_numpy())
    tops = highest.toArrow()
    top = np.zeros(int(pc.max(tops["token"]).as_py() or 0) + 1, np.int64)
    top[tops["token"].to_numpy()] = tops["highest"].to_numpy()
    known = spark.sparkContext.broadcast((np.append(sent["pair"].to_numpy()[order], 1 << 62), np.append(sent["n"].to_numpy()[order], 0), top))

    def weigh(batches):
        names, numbers, top = known.value
        for part in batches:
            pairs, times = (part[c].flatten().to_numpy() for c in ("pairs", "times"))
            bounds = np.append(0, np.cumsum(pc.list_value_length(part["pairs"]).to_numpy()))
            at = np.searchsorted(names, pairs)
            met = names[at] == pairs
            n = np.where(met, numbers[at], 0)
            best = met & (n == top[_token(pairs)])
            left = np.append(0, np.cumsum(~met))[bounds].astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    **{c: part[c] for c in part.schema.names if c not in ("pairs", "times")},
                    "n_best": np.diff(np.append(0, np.cumsum(times * best))[bounds]),
                    "count_sum": np.diff(np.append(0, np.cumsum(times * n))[bounds]),
                    "rare": pa.ListArray.from_arrays(left, pairs[~met]),
                    "rare_times": pa.ListArray.from_arrays(left, times[~met]),
                }
            )

    fields = {k: v for k, v in ALIGNED.items() if k not in ("pairs", "times")}
    fields |= {"n_best": "long", "count_sum": "long", "rare": "array<long>", "rare_times": "array<int>"}
    weighed = aligned.mapInArrow(weigh, ", ".join(f"{k} {v}" for k, v in fields.items()))
    if least == 1:
        # All pairs were sent, so no document has a rare one left.
        return weighed.select(RESULT)
    rare = counts.where((F.col("pair") >= 1 << 32) & (F.col("n") < least)).withColumn("token", token)
    rare = rare.join(F.broadcast(highest), "token").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    held = weighed.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("link"))
    held = held.select("row", F.col("link.rare").alias("pair"), F.col("link.rare_times").alias("k"))
    sums = held.join(rare, "pair").groupBy("row").agg(F.sum(F.col("k") * F.col("best")).alias("more_best"), F.sum(F.col("k") * F.col("n")).alias("more_sum"))
    return (
        weighed.join(sums, "row", "left")
        .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0)))
        .select(RESULT)
    )
