"""SentencePiece encoding and decoding of whole texts by tables of distinct chunks.

Encoding writes white space as a marker. If no piece of the vocabulary has a marker after
another character, no piece crosses from one marked word to the next, so words can be cut
on their own. A task lists the distinct marked words of some megabytes of text, segments each
once with the library, and joins the ids back by the words' positions. Decoding works alike:
a table holds the text of every piece, and only texts with pieces for bytes beyond ASCII,
whose characters are spread over several pieces, go through the library.

Ids and texts are those of the library without begin and end ids and without sampling. Defined
cases: a null text is encoded as an empty one, to no ids; no ids decode to an empty text; a
very long word (text without spaces) is segmented whole, one at a time; all columns are kept,
except that one named like the new column is replaced.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from playrec.llm.common import slices, text_bytes

MARKER = "▁"
# Bytes of text that share a table of distinct words.
SLICE = 8 << 20


def model_file(path: str | None = None) -> str:
    """``path``, or the model in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def marked_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All marked words of the texts, each without its first marker, and how many each text has.

    Every text gets a marker in front, as the library does, unless it is empty. A word is a
    run of markers with what follows them."""
    texts = pc.replace_substring(pc.fill_null(column, ""), MARKER, " ")
    data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
    space = data == 0x20
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    counts = np.diff(np.searchsorted(starts, offsets))
    # The marker that opens a word is left out, as the library adds it again.
    keep = np.ones(len(data), bool)
    keep[starts] = False
    ends = np.concatenate([starts, [len(data)]]) - np.arange(len(starts) + 1)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts),
                                             [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep])])
    return words, counts


class ChunkEncoder:
    """Ids of marked words, each distinct one segmented once."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        crossing = re.compile(f"[^{MARKER}]{MARKER}")
        if any(crossing.search(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())):
            raise ValueError(f"{path} has pieces that cross white space")

    def table(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` end to end, and how many each has."""
        ids = self.model.encode(pc.cast(words, pa.large_string()).to_pylist(), num_threads=1)
        # An empty text has no ids, but a lone marker stands for a space.
        ids = [i or [self.model.piece_to_id(MARKER)] for i in ids]
        widths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), np.int32, int(widths.sum())), widths

    def __call__(self, column: pa.Array) -> pa.ListArray:
        words, counts = marked_words(column)
        coded = words.dictionary_encode()
        flat, widths = self.table(coded.dictionary)
        # The ids of the word at each position, one after the other.
        places = coded.indices.to_numpy()
        taken = widths[places]
        ends = np.concatenate([[0], np.cumsum(taken)])
        shift = (np.cumsum(widths) - widths)[places] - ends[:-1]
        ids = flat[np.arange(ends[-1]) + np.repeat(shift, taken)]
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))


class ChunkDecoder:
    """Texts of id lists, joined from the texts of single pieces."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        n = self.model.get_piece_size()
        texts, self.alone = [], np.ones(n, bool)
        for i in range(n):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                byte = int(piece[3:5], 16)
                self.alone[i] = byte < 0x80
                texts.append(chr(byte) if byte < 0x80 else "")
            else:
                self.alone[i] = not (self.model.is_unknown(i) or self.model.is_control(i))
                texts.append(piece.replace(MARKER, " "))
        self.texts = pa.array(texts, pa.large_string())

    def __call__(self, lists: pa.ListArray) -> pa.Array:
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(False))])
        ids = lists.flatten()
        numbers = ids.to_numpy()
        plain = np.concatenate([[0], np.cumsum(~self.alone[numbers])])[bounds]
        pieces = self.texts.take(ids)
        data, ends = text_bytes(pieces)
        whole = data.tobytes()
        texts = []
        for a, b, odd in zip(bounds[:-1].tolist(), bounds[1:].tolist(), np.diff(plain).tolist()):
            if odd:
                texts.append(self.model.decode(numbers[a:b].tolist()))
            else:
                text = whole[ends[a]:ends[b]].decode()
                texts.append(text[1:] if text.startswith(" ") and numbers[a] != self.model.piece_to_id("<0x20>") else text)
        return pa.array(texts, pa.string())


@functools.cache
def _shared(kind: type, path: str):
    """A worker keeps its tables from one task to the next."""
    return kind(path)


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids`` (array of integers) in place of ``text``."""
    docs, path = docs.drop("ids"), model_file(model)
    schema = StructType([StructField("ids", ArrayType(IntegerType())) if f.name == "text" else f for f in docs.schema])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _shared(ChunkEncoder, path)
        for batch in slices(batches, max_bytes=SLICE):
            yield pa.RecordBatch.from_arrays([of(c) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns)],
                                             schema.names)

    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of its ``ids``."""
    encoded, path = encoded.drop("decoded"), model_file(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _shared(ChunkDecoder, path)
        for whole in batches:
            sizes = pc.fill_null(pc.list_value_length(whole.column("ids")), 0).to_numpy(False)
            group = np.cumsum(sizes, dtype=np.int64) >> 20  # about a million ids at a time
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), whole.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                batch = whole.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*batch.columns, of(batch.column("ids"))], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))
