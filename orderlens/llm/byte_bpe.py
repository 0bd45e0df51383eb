"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A text is split by the tokenizer's pattern, and each piece is merged on its
own: always the pair of lowest rank, leftmost among equals. All distinct pieces
of a few megabytes of text are merged together, as one linked list of tokens
with breaks between the pieces. Every pair that can merge waits in the bucket of
its rank. A bitmap has a bit per bucket that is not empty, and two coarser
bitmaps a bit per word of the one below, so three find-first-set steps find the
lowest rank however many pairs wait. Taking a bucket merges its pairs in numpy;
an entry whose pair has changed since it was queued is skipped. The work is close
to proportional to the number of bytes, also for a piece of many thousand bytes.

Ranks come from a file in the format of the tiktoken library: base64 bytes and
rank on each line.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from orderlens.llm.ragged import gather
from orderlens.llm.texts import ARROW_TYPES, slices, utf8

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text encoded at once.
TEXT_BYTES = 16 << 20
NO_RANK = 1 << 30


class RankQueue:
    """Buckets of list positions by merge rank; ``pop`` empties the bucket of the lowest rank."""

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * ((ranks >> 6) + 1)
        self.groups = [0] * ((ranks >> 12) + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        buckets, words = self.buckets, self.words
        for rank, a, b in zip(ranks[[0, *cuts]].tolist() if len(ranks) else (), [0, *cuts], [*cuts, len(ranks)]):
            if rank in buckets:
                buckets[rank].append(positions[a:b])
                continue
            buckets[rank] = [positions[a:b]]
            word = rank >> 6
            if not words[word]:
                self.groups[word >> 6] |= 1 << (word & 63)
                self.top |= 1 << (word >> 6)
            words[word] |= 1 << (rank & 63)

    def pop(self) -> tuple[int, np.ndarray]:
        group = (self.top & -self.top).bit_length() - 1
        word = group << 6 | (self.groups[group] & -self.groups[group]).bit_length() - 1
        rank = word << 6 | (self.words[word] & -self.words[word]).bit_length() - 1
        self.words[word] &= self.words[word] - 1
        if not self.words[word]:
            self.groups[group] &= self.groups[group] - 1
            if not self.groups[group]:
                self.top &= self.top - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.concatenate(found)


class ByteBpe:
    """Encodes and decodes by a table of ranks; the rank of a token is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        self.token_bytes = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())
        self.decimals = pa.array([str(i) for i in range(max(tokens) + 1)], pa.large_string())
        self.split = regex.compile(pattern)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {
            ranks[token[:k]] << 32 | ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), 1 << 62])
        self.pair_ranks = np.array([pairs.get(p, NO_RANK) for p in self.pairs.tolist()])

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens, ``NO_RANK`` where they don't merge or one is missing (-1)."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def merge(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and their n + 1 bounds, from the pieces' bytes and bounds. No piece is empty."""
        n = len(data)
        owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        # Tokens are known by their first byte's position. Position n stands for "none" and holds the token -1.
        token = np.append(self.single[data], -1) if n else np.array([-1])
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[bounds[1:] - 1], before[bounds[:-1]] = n, n
        after[n] = before[n] = n
        waiting = self.rank(token, token[after])
        queue = RankQueue(int(self.pair_ranks.max()) if len(self.pairs) > 1 else 0)
        ready = np.flatnonzero(waiting < NO_RANK)
        queue.push(waiting[ready], ready)
        while queue.top:
            rank, at = queue.pop()
            at = at[waiting[at] == rank]
            if len(at) > 1:
                at.sort()
                at = at[np.append(True, at[1:] != at[:-1])]
                at, later = self.together(rank, at, owner, token, after, before)
                if len(later):
                    queue.push(np.full(len(later), rank), later)
            if not len(at):
                continue
            second = after[at]
            third = after[second]
            token[at] = rank
            token[second] = -1
            waiting[second] = NO_RANK
            after[at] = third
            before[third] = at
            before[n] = n
            left = before[at]
            changed = np.concatenate([at, left[left < n]])
            fresh = self.rank(token[changed], token[after[changed]])
            waiting[changed] = fresh
            ready = fresh < NO_RANK
            if ready.any():
                queue.push(fresh[ready], changed[ready])
        left = np.flatnonzero(token[:n] >= 0)
        return token[left], np.searchsorted(left, bounds)

    def together(self, rank, at, owner, token, after, before) -> tuple[np.ndarray, np.ndarray]:
        """Which of the sorted positions of one rank can merge at once, and which must be queued again.

        Of overlapping pairs every second one merges. One by one from the left
        gives the same result unless a merge makes a pair of lower rank, which
        would go first; such a piece merges its leftmost pair only.
        """
        queued = at
        touching = after[at[:-1]] == at[1:]
        if touching.any():
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.append(False, touching), 0, place))
            at = at[(place - run) % 2 == 0]
        piece = owner[at]
        repeated = np.append(False, piece[1:] == piece[:-1])
        if not repeated.any():
            return at, at[:0]
        merged = np.full(len(at), rank)
        lower = np.minimum(self.rank(merged, token[after[after[at]]]), self.rank(token[before[at]], merged)) < rank
        lower |= self.rank(merged[:1], merged[:1]) < rank
        wait = repeated & np.isin(piece, piece[lower])
        return at[~wait], queued[np.isin(owner[queued], piece[wait])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and their n + 1 bounds."""
        parts, texts_at = cut(texts)
        words = parts.dictionary_encode()
        found = [self.split.findall(word) for word in words.dictionary.to_pylist()]
        pieces = pa.array([piece for word in found for piece in word], pa.string()).dictionary_encode()
        ids, at = self.merge(*utf8(pieces.dictionary))
        ids, at = gather(ids, at, pieces.indices.to_numpy())
        at = at[np.cumsum([0, *map(len, found)])]
        ids, at = gather(ids, at, words.indices.to_numpy())
        return ids, at[texts_at]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The bytes of each text."""
        return join(self.token_bytes, ids, bounds, b"")


def join(names: pa.Array, ids: np.ndarray, bounds: np.ndarray, between: str | bytes) -> pa.Array:
    """Per range of ids, their names joined."""
    return pc.binary_join(pa.LargeListArray.from_arrays(bounds, names.take(pa.array(ids))), pa.scalar(between, names.type))


# White space on both sides of a space, or a space at the end after other white space. NUL marks the cuts.
_WIDE_SPACE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] (?:[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)|\x00"


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts of texts that are encoded on their own, so that a repeated word is encoded once, and each text's bounds.

    The split pattern always cuts before a space that has other characters on
    both sides. Texts with longer runs of white space around a space stay whole.
    """
    whole = pc.match_substring_regex(texts, _WIDE_SPACE)
    marked = pc.split_pattern(pc.if_else(whole, "", pc.replace_substring(texts, " ", "\0 ")), "\0")
    sizes = pc.list_value_length(marked).to_numpy()
    at = np.concatenate([[0], np.cumsum(sizes)])
    parts = marked.flatten()
    kept = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    if len(kept):
        mask = np.zeros(len(parts), bool)
        mask[at[kept]] = True
        parts = pc.replace_with_mask(parts, pa.array(mask), texts.take(pa.array(kept)))
    return parts, at


_loaded: dict[str, ByteBpe] = {}


def load(name: str) -> ByteBpe:
    """The tokenizer of a file that was sent with ``SparkContext.addFile``, read once per worker process."""
    if name not in _loaded:
        _loaded[name] = ByteBpe.from_file(SparkFiles.get(name))
    return _loaded[name]


def digests(values: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(value.as_buffer()).hexdigest() for value in values], pa.string())


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document: its number of tokens, digests of its ids and of the text decoded from them.

    A null text counts as empty. ``rank_file`` is a path on the driver; Spark
    sends the file to the executors.
    """
    documents.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    fields = {"doc_id": "long", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}

    def run(batches):
        for part in slices(batches, "text", TEXT_BYTES):
            bpe = load(name)
            ids, bounds = bpe.encode(pc.fill_null(part["text"], ""))
            written = join(bpe.decimals, ids, bounds, " ")
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].cast(ARROW_TYPES["long"]),
                    pa.array(np.diff(bounds)),
                    digests(written.cast(pa.large_binary() if pa.types.is_large_string(written.type) else pa.binary())),
                    digests(bpe.decode(ids, bounds)),
                ],
                names=list(fields),
            )

    return documents.select("doc_id", "text").mapInArrow(run, ", ".join(f"{k} {v}" for k, v in fields.items()))
