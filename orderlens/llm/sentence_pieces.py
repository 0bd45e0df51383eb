"""SentencePiece encoding and decoding with a table of distinct words.

The tokenizer writes a space as a marker and puts one before the text. Where no
piece of the vocabulary holds a marker behind another character, pieces never
reach from one marked word into the next. So a text is cut into marked words,
each distinct word of a few megabytes of text is segmented once, and the ids are
joined back by the positions of the words. With any other vocabulary, each
distinct text is segmented as a whole.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from orderlens.llm.byte_bpe import digests, join
from orderlens.llm.ragged import gather
from orderlens.llm.texts import ARROW_TYPES, slices, utf8

MARKER = "▁"
# Text encoded at once.
TEXT_BYTES = 16 << 20
# First bytes of the characters among which Unicode's white space and the marker are.
_WIDE = np.zeros(256, bool)
_WIDE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, without the space before each, and n + 1 bounds; an empty text has none.

    A text is cut at single spaces between visible characters. Other white
    space stays inside a word, and so do spaces next to characters that start
    with the same byte as a wide white space does.
    """
    data, bounds = utf8(texts)
    inner = np.ones(len(data) + 1, bool)
    inner[bounds] = inner[bounds[1:] - 1] = False
    at = np.flatnonzero((data == 0x20) & inner[:-1])
    before, after = data[at - 1], data[at + 1]
    far = before >= 0x80
    wide = _WIDE[after] | far & (_WIDE[data[at - 2]] | _WIDE[data[at - 3]] & (data[at - 2] >= 0x80))
    at = at[(before > 0x20) & (after > 0x20) & ~wide]
    # Leave the cut spaces out; every word then starts where the one before it ends.
    kept = np.ones(len(data), bool)
    kept[at] = False
    first = ~kept
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(first)
    offsets = np.append(starts - np.searchsorted(at, starts), len(data) - len(at))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept]))
    return words, np.searchsorted(starts, bounds)


class Pieces:
    """Encodes and decodes with a SentencePiece model; pieces are known by their ids."""

    def __init__(self, model_file: str) -> None:
        self.model = SentencePieceProcessor(model_file=model_file)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.token_bytes = [
            b"" if self.model.is_control(i) else bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace(MARKER, " ").encode()
            for i, name in enumerate(names)
        ]
        # By id, and then again by id for a piece that opens a text, whose first marker is not a space of the text.
        self.decoded = pa.array([*self.token_bytes, *(piece.removeprefix(b" ") for piece in self.token_bytes)], pa.large_binary())
        unchanged = self.model.encode("ﬁ  a", out_type=str)
        self.by_word = "".join(unchanged) == f"{MARKER}ﬁ{MARKER * 2}a" and not any(MARKER in name.lstrip(MARKER) for name in names)

    def segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, each with a marker before it, and their n + 1 bounds."""
        found = self.model.encode(words.to_pylist(), num_threads=1)
        bounds = np.cumsum([0, *map(len, found)])
        return np.fromiter((i for ids in found for i in ids), np.int64, bounds[-1]), bounds

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, without begin and end ids, and their n + 1 bounds; a null text counts as empty."""
        words, texts_at = marked_words(texts) if self.by_word else (pc.fill_null(texts, ""), np.arange(len(texts) + 1))
        words = words.dictionary_encode()
        ids, at = gather(*self.segment(words.dictionary), words.indices.to_numpy())
        return ids, at[texts_at]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The UTF-8 bytes of each text that ``encode`` gave these ids for. A marker in a text comes back as a space."""
        opening = np.zeros(len(ids), np.int64)
        opening[bounds[:-1][np.diff(bounds) > 0]] = len(self.token_bytes)
        return join(self.decoded, ids + opening, bounds, b"")


_loaded: dict[str, Pieces] = {}


def load(name: str) -> Pieces:
    """The model of a file that was sent with ``SparkContext.addFile``, read once per worker process."""
    if name not in _loaded:
        _loaded[name] = Pieces(SparkFiles.get(name))
    return _loaded[name]


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Per document: its number of ids with begin and end id, and digests of these ids and of the text decoded from them.

    A null text counts as empty, and repeated rows each get a row. Other
    columns than ``doc_id`` and ``text`` are not read. ``model_file`` is a path
    on the driver; Spark sends the file to the executors.
    """
    documents.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    fields = {"doc_id": "long", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}

    def run(batches):
        for part in slices(batches, "text", TEXT_BYTES):
            pieces = load(name)
            ids, bounds = pieces.encode(part["text"])
            data = ids.astype("<u4").tobytes()
            first, last = (np.array([i], "<u4").tobytes() for i in (pieces.model.bos_id(), pieces.model.eos_id()))
            cuts = (4 * bounds).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].cast(ARROW_TYPES["long"]),
                    pa.array(np.diff(bounds) + 2),
                    pa.array([hashlib.sha256(first + data[a:b] + last).hexdigest() for a, b in zip(cuts, cuts[1:])], pa.string()),
                    digests(pieces.decode(ids, bounds)),
                ],
                names=list(fields),
            )

    return documents.select("doc_id", "text").mapInArrow(run, ", ".join(f"{k} {v}" for k, v in fields.items()))
