"""Packing tokenised documents into sequences of a fixed length by minimum bin slack.

Each document's ids, closed by an end id, are cut into full sequences and one
remainder. Remainders are then packed: starting with the longest that is left,
a subset-sum dynamic programme over the lengths still waiting finds the choice that
fills the sequence closest to its capacity. The reachable sums are the bits of
one integer; adding a length shifts and merges it, and the states kept on the way
tell which lengths made the best sum. The search ends as soon as the sequence can
be filled exactly, which is nearly always.

Each Spark task packs the documents it reads, so nothing is shuffled, and the
last sequence of a task is the only one with much padding. A task keeps a
length and a digest per remainder, not the text.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlens.llm.ragged import gather
from orderlens.llm.texts import slices

SEQUENCE = 2048
END_ID = 1
TEXT_BYTES = 32 << 20
# Words encoded as one text.
LINE = 1000
# Remainders packed together; a task with more packs them group by group.
GROUP = 50_000

FIELDS = {
    "doc_id": "long",
    "start": "long",
    "length": "long",
    "ids_crc32": "long",
    "doc_tokens": "long",
    "sequence_id": "long",
    "offset": "long",
}


def fill(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """Lengths whose sum is the largest one not above ``room``; ``counts`` says how often each may be used.

    ``lengths`` are the distinct lengths, longest first.
    """
    within = (1 << room + 1) - 1
    states, used, reachable = [1], [], 1
    for length in lengths:
        if length > room:
            continue
        # Doubling steps reach every multiple up to the count.
        left, step = min(counts[length], room // length), 1
        while left:
            take = min(step, left)
            reachable |= reachable << take * length & within
            states.append(reachable)
            used.append((length, take))
            left, step = left - take, step * 2
        if reachable >> room & 1:
            break
    total = reachable.bit_length() - 1
    chosen = []
    for k in range(len(used) - 1, -1, -1):
        if not states[k] >> total & 1:
            length, take = used[k]
            chosen += [length] * take
            total -= length * take
    return chosen


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Place every item (1 to ``capacity`` long) in one sequence; returns the items of each sequence."""
    waiting: dict[int, list[int]] = {}
    for item in range(len(sizes) - 1, -1, -1):
        waiting.setdefault(sizes[item], []).append(item)
    counts = {length: len(items) for length, items in waiting.items()}
    lengths = sorted(counts, reverse=True)

    def take(length: int) -> int:
        counts[length] -= 1
        if not counts[length]:
            lengths.remove(length)
        return waiting[length].pop()

    sequences = []
    while lengths:
        longest = lengths[0]
        sequence = [take(longest)]
        if longest < capacity:
            sequence += [take(length) for length in fill(counts, lengths, capacity - longest)]
        sequences.append(sequence)
    return sequences


_tokenizers: dict[str, Tokenizer] = {}


def load(name: str) -> Tokenizer:
    """The tokenizer of a file that was sent with ``SparkContext.addFile``, read once per worker process."""
    if name not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[name] = Tokenizer.from_file(SparkFiles.get(name))
        _tokenizers[name].encode_special_tokens = True
    return _tokenizers[name]


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and n + 1 bounds; a null text counts as empty.

    Texts that hold the name of a special token, which becomes that token, are
    encoded whole. All others go by words.
    """
    texts = pc.fill_null(texts, "")
    special = pc.match_substring_regex(texts, _special_names(tokenizer)).to_numpy(zero_copy_only=False)
    ids, at = _word_ids(tokenizer, pc.if_else(pa.array(~special), texts, ""))
    if not special.any():
        return ids, at
    tokenizer.encode_special_tokens = False
    whole = tokenizer.encode_batch_fast(texts.filter(pa.array(special)).to_pylist(), add_special_tokens=False)
    tokenizer.encode_special_tokens = True
    at = np.append(at, at[-1] + np.cumsum([len(x) for x in whole]))
    index = np.arange(len(texts))
    index[special] = len(texts) + np.arange(len(whole))
    return gather(np.concatenate([ids, _flat(whole)]), at, index)


@cache
def _special_names(tokenizer: Tokenizer) -> str:
    """A pattern of the names of all special tokens."""
    names = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    return "|".join(names) or r"[^\s\S]"


def _word_ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts without special tokens end to end, and n + 1 bounds.

    The tokenizer lower-cases, drops white space and splits letters from marks,
    so texts are cut at spaces, distinct words before a closing mark, and what
    is then distinct is encoded once.
    """
    words, at = _distinct(pc.split_pattern(texts, " "))
    apart = pc.replace_substring_regex(pc.ascii_lower(words.dictionary), r"([a-z])([.,!?])", r"\1 \2")
    stems, word_at = _distinct(pc.split_pattern(apart, " "))
    ids, stem_at = gather(*_stem_ids(tokenizer, stems.dictionary), stems.indices.to_numpy())
    ids, all_at = gather(ids, stem_at[word_at], words.indices.to_numpy())
    return ids, all_at[at]


def _stem_ids(tokenizer: Tokenizer, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each stem end to end, and their bounds.

    Stems of small letters are one word to the tokenizer, so many are encoded
    as one text and told apart by the tokens that end a word.
    """
    plain = pc.match_substring_regex(stems, r"^\p{Ll}+$").to_numpy(zero_copy_only=False)
    order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
    n_plain, names = int(plain.sum()), stems.take(pa.array(order)).to_pylist()
    lines = [" ".join(names[a : min(a + LINE, n_plain)]) for a in range(0, n_plain, LINE)]
    joined = _flat(tokenizer.encode_batch_fast(lines, add_special_tokens=False))
    single = tokenizer.encode_batch_fast(names[n_plain:], add_special_tokens=False)
    word_ends = np.flatnonzero(_ends_word(tokenizer)[joined]) + 1
    bounds = np.concatenate([[0], word_ends, len(joined) + np.cumsum([len(x) for x in single], dtype=np.int64)])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return gather(np.concatenate([joined, _flat(single)]), bounds, place)


def _flat(encodings: list) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in encodings)])


@cache
def _ends_word(tokenizer: Tokenizer) -> np.ndarray:
    """By id, whether a token ends a word."""
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True
    return ends


def _distinct(parts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The parts of all texts by their distinct values, and each text's bounds among them."""
    return parts.flatten().dictionary_encode(), np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence, and a digest of its ids.

    An empty or null text is packed as its end id alone. ``tokenizer_file`` is
    a path on the driver; Spark sends the file to the executors.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def placed(pieces: list[tuple], first: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack([piece[2] for piece in pieces], capacity)
        rows = []
        for number, members in enumerate(sequences, first):
            offset = 0
            for item in members:
                rows.append((*pieces[item], number, offset))
                offset += pieces[item][2]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=list(FIELDS)), first + len(sequences)

    def run(batches):
        # Task numbers keep the sequences of different tasks apart; a task that runs again makes the same ones.
        number, pieces = TaskContext.get().partitionId() << 32, []
        for part in slices(batches, "text", TEXT_BYTES):
            ids, at = token_ids(load(name), part["text"])
            data = ids.astype("<u4").tobytes()
            for doc_id, a, b in zip(part["doc_id"].to_pylist(), at.tolist(), at[1:].tolist()):
                own, total = data[4 * a : 4 * b] + end, b - a + 1
                for start in range(0, total, capacity):
                    piece = own[4 * start : 4 * (start + capacity)]
                    pieces.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            if len(pieces) >= GROUP:
                batch, number = placed(pieces, number)
                pieces = []
                yield batch
        if pieces:
            yield placed(pieces, number)[0]

    return documents.select("doc_id", "text").mapInArrow(run, ", ".join(f"{k} {v}" for k, v in FIELDS.items()))
