"""Write documents as token ids in binary files, and read them back.

Files hold documents in ascending doc_id order, across files too. A file is

    magic "TOKS0001" and the width of an id in bytes,
    the ids of all documents end to end,
    Elias-Fano: doc_ids less the smallest one,
    Elias-Fano: the document boundaries, 0 to the number of ids,
    the smallest doc_id, the number of null doc_ids, and the sizes of those two parts.

Ids take two bytes where the vocabulary allows. Boundaries cost a few bits a document, and
any document is read alone by selecting its two boundaries.

Files are written below a folder that all executors share, under a name of their own for
each attempt of a task; the returned table names the files of the attempts that counted.
Defined cases: a null text has only the end id; null doc_ids come first; rows with equal
doc_ids follow each other; an empty table gives an empty list of files.
"""

from __future__ import annotations

import functools
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playrec.llm import elias_fano
from playrec.llm.common import new_folder, slices, written
from playrec.llm.word_pieces import LONGEST, SPECIAL, PieceCutter, tokenizer_file

MAGIC = b"TOKS0001"
KNOWN_WORDS = 500_000
# Documents of a file, which bounds what its writer and reader hold besides a stretch of ids.
FILE_DOCS = 200_000
# Tasks that read files at most; beyond it a task reads several.
MAX_TASKS = 20_000
_HEAD = "<8sB"
_TAIL = "<qQQQ"
_FILES = "path string, smallest bigint, part int, turn int, n_docs bigint, n_ids bigint"


def _open(path: str, write: bool = False):
    """A file in any store that executors share (a mounted folder, HDFS, S3, ...)."""
    uri = path.replace("s3a://", "s3://", 1)
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    store, place = fs.FileSystem.from_uri(uri)
    if write:
        store.create_dir(place.rpartition("/")[0], recursive=True)
        return store.open_output_stream(place)
    return store.open_input_file(place)


class Remembered(dict):
    """What ``find`` gives for each key, asked once for short ones. It starts afresh when it
    holds too many."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        found = self.find(key)
        if len(key) <= LONGEST:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[key] = found
        return found


@functools.cache
def library_encoder(path: str) -> tuple[Callable[[list], list[bytes]], int]:
    """A function from texts to the ids of each as little-endian 32-bit integers, which asks the
    tokenizers library once for each piece of a word, and the size of the vocabulary. A worker
    keeps what it knows from one task to the next."""
    tokenizer = Tokenizer.from_file(path)
    cut, model = PieceCutter(tokenizer), tokenizer.model

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    pieces = Remembered(lambda piece: packed([t.id for t in model.tokenize(piece)]))

    def encode_word(word: bytes) -> bytes:
        # Most words are Latin letters, perhaps with one mark or digit after them.
        if word.isalpha():
            return pieces[word.decode().lower()]
        text = word.decode()
        if word[:-1].isalpha() and 0x21 <= word[-1] <= 0x7E:
            return pieces[text[:-1].lower()] + pieces[text[-1]]
        if SPECIAL in text:
            return packed(tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join([pieces[piece] for piece in cut(text)])

    words = Remembered(encode_word)

    def encode(texts: list[str | None]) -> list[bytes]:
        return [b"".join(map(words.__getitem__, (text or "").encode().split())) for text in texts]

    return encode, tokenizer.get_vocab_size()


def _write_files(folder: str, vocabulary: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, size = library_encoder(vocabulary)
        width = 2 if max(size, end_id + 1) <= 1 << 16 else 4
        end, out, path, doc_ids, counts = np.array([end_id], "<u4").tobytes(), None, "", [], []

        def finish() -> pa.RecordBatch:
            given = np.array([d for d in doc_ids if d is not None], np.int64)
            first = int(given[0]) if len(given) else 0
            bounds = np.cumsum([0, *counts])
            parts = [elias_fano.encode(given - first), elias_fano.encode(bounds)]
            for part in parts:
                out.write(part)
            out.write(struct.pack(_TAIL, first, len(doc_ids) - len(given), *map(len, parts)))
            out.close()
            return pa.RecordBatch.from_pydict({
                "path": [path], "smallest": pa.array(doc_ids[:1], pa.int64()), "part": [TaskContext.get().partitionId()],
                "turn": [turn], "n_docs": [len(doc_ids)], "n_ids": [int(bounds[-1])]},
                pa.schema([("path", pa.string()), ("smallest", pa.int64()), ("part", pa.int32()), ("turn", pa.int32()),
                           ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

        turn = 0
        for batch in slices(batches):
            if out is not None and len(doc_ids) + batch.num_rows > FILE_DOCS:
                yield finish()
                out, doc_ids, counts, turn = None, [], [], turn + 1
            if out is None:
                path = f"{folder}/{uuid.uuid4().hex}.tok"
                out = _open(path, write=True)
                out.write(struct.pack(_HEAD, MAGIC, width))
            for coded in encode(batch.column("text").to_pylist()):
                ids = np.frombuffer(coded + end, "<u4")
                out.write(ids.astype(f"<u{width}").tobytes())
                counts.append(len(ids))
            doc_ids += batch.column("doc_id").to_pylist()
        if out is not None:
            yield finish()

    return write


def write_token_files(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them; returns one row per file: ``path``,
    ``smallest`` doc_id, ``n_docs``, ``n_ids`` and ``start``, the ids in all files before."""
    folder = new_folder(docs.sparkSession, "tokens")
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = written(ordered.mapInArrow(
        _write_files(folder, tokenizer_file(vocabulary), end_id), _FILES), "token-files")
    # Partitions are ranges of doc_ids, and a partition's files follow each other.
    before = (Window.orderBy("part", "turn")
              .rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class TokenFile:
    """One file, open for reading; ids stay on disk until they are asked for."""

    def __init__(self, path: str):
        self.file = _open(path)
        size = self.file.size()
        magic, self.width = struct.unpack(_HEAD, self.file.read_at(struct.calcsize(_HEAD), 0))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        first, n_null, doc_bytes, bound_bytes = struct.unpack(_TAIL, self.file.read_at(struct.calcsize(_TAIL), size - struct.calcsize(_TAIL)))
        at = size - struct.calcsize(_TAIL) - doc_bytes - bound_bytes
        given = elias_fano.EliasFano(self.file.read_at(doc_bytes, at)).all() + first
        self.doc_ids = [None] * n_null + given.tolist()
        self.bounds = elias_fano.EliasFano(self.file.read_at(bound_bytes, at + doc_bytes))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at places ``start`` to ``stop`` of the file's one long array."""
        raw = self.file.read_at((stop - start) * self.width, struct.calcsize(_HEAD) + start * self.width)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        return self.ids(self.bounds[i], self.bounds[i + 1])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            file = TokenFile(path)
            bounds = file.bounds.all()
            group = bounds[:-1] >> 20  # about a million ids are held at a time
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                ids, own = file.ids(int(bounds[a]), int(bounds[b])), bounds[a:b + 1] - bounds[a]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.doc_ids[a:b], pa.int64()),
                    "start": pa.array(bounds[a:b] + start), "n_tokens": pa.array(np.diff(own)),
                    "ids": pa.array([ids[x:y].tobytes() for x, y in zip(own[:-1], own[1:])], pa.binary())})


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before),
    ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, files.count())
    return (files.select("path", "start").repartition(min(tasks, MAX_TASKS), "path")
            .mapInArrow(_read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
