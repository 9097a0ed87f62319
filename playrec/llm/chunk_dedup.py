"""Find passages that an earlier document already has, by content-defined chunks.

A gear hash rolls over the bytes of each text: every byte value has a random 32-bit
number, and the hash of a place is the sum of the last 32 bytes' numbers, each shifted
once per byte. A chunk ends where the hash is the smallest of those around it, so its ends
depend on the nearest bytes alone: text inserted elsewhere shifts no chunk. Any stretch has
a smallest hash, so text that repeats a word or a phrase is cut once per repetition, in
every document at the same place of it.

Every two neighbouring chunks form a piece, and pieces are found again by digest over the
whole corpus. Runs of overlapping repeated pieces are the repeated passages: a run goes on
only where its next chunk followed the last one before, too. ``remove_repeated_passages``
cuts them out. The first occurrence of each chunk stays, so no text is lost from the corpus.

Defined cases: null and empty texts have no passages; the first occurrence in doc_id order
is never reported, later ones within the same document are; rows that share a doc_id count
as one document and are never each other's copies, but each of their texts has its own
passages, equal ones once; rows without a doc_id come last and are reported with a null
doc_id. Only doc_id and text are read, so other columns can't clash; removal keeps them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playrec.llm.common import LAST, document_order, later_occurrences, slices, text_bytes, written

GEAR = np.random.default_rng(20).integers(0, 2**32, 256, dtype=np.uint32)
# The lower half of a hash depends on the last 16 bytes.
REACH = 16
# A chunk ends at the smallest hash among this many places before and after it. Only equal
# hashes leave ends closer together; an end this close to the last one kept is passed over.
MIN_CHUNK = REACH - 1
# Repeats shorter than this (stock phrases, a licence line) are ordinary text.
MIN_PASSAGE = 100

# Makes the digest of two chunks depend on their order.
FIRST_OF_TWO = np.uint64(0x9E3779B97F4A7C15)

_PRINTS = "place bigint, text_hash bigint, start int, length int, digest bigint, again boolean, n_more int"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte. Shifts push a byte's number out of 32 bits after 32
    places, so five doublings of the summed stretch give the same as rolling from the start."""
    hashes = GEAR[data]
    for stretch in (1, 2, 4, 8, 16):
        hashes[stretch:] += hashes[:-stretch] << np.uint32(stretch)
    return hashes


def smallest_around(values: np.ndarray, radius: int) -> np.ndarray:
    """For each place, the smallest value at most ``radius`` places away."""
    smallest = np.pad(values, radius, constant_values=np.iinfo(values.dtype).max)
    width, covered = 2 * radius + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    return smallest


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of the texts that lie end to end in ``data``: starts, ends and text numbers."""
    hashes = gear_hashes(data) & np.uint32(0xFFFF)
    # These hashes reach into the text before. They also keep the texts' ends apart.
    early = (offsets[:-1, None] + np.arange(REACH - 1)).ravel()
    hashes[early[early < len(data)]] = 2**16
    ends = np.flatnonzero((hashes == smallest_around(hashes, MIN_CHUNK)) & (hashes < 2**16)) + 1
    following = np.searchsorted(ends, ends + MIN_CHUNK).tolist()
    kept, at = [], 0
    while at < len(ends):
        kept.append(at)
        at = following[at]
    bounds = np.union1d(ends[kept], offsets)
    starts, stops = bounds[:-1], bounds[1:]
    return starts, stops, np.searchsorted(offsets, starts, "right") - 1


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        if not len(data):
            continue
        starts, stops, owner = chunk_bounds(data, offsets)
        view = memoryview(data)
        digests = np.array([xxhash.xxh3_64_intdigest(view[a:b])
                            for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)
        # Each chunk with the next one of its text; the only chunk of a text is a piece of its own.
        paired = np.append(owner[1:] == owner[:-1], False)
        second = np.arange(len(starts)) + paired
        digests = np.where(paired, digests * FIRST_OF_TWO + digests[second], digests).view(np.int64)
        piece = paired | ~np.append(False, paired[:-1])
        starts, stops, owner, digests, paired = (
            x[piece] for x in (starts, stops[second], owner, digests, paired))
        order = np.lexsort((starts, digests, owner))
        same = (np.diff(digests[order]) == 0) & (np.diff(owner[order]) == 0)
        again = np.zeros(len(order), bool)
        again[order[1:]] = same
        # Equal pieces in a row are one row but for the first, so that text which repeats a
        # word for pages does not make its digest a hot key.
        follows = np.zeros(len(starts), bool)
        follows[1:] = (np.diff(digests) == 0) & (np.diff(owner) == 0)
        first = np.flatnonzero(~follows | ~np.concatenate([[False], follows[:-1]]))
        n_pieces = np.diff(first, append=len(starts))
        starts, stops = starts[first], stops[first + n_pieces - 1]
        owner, digests, again = owner[first], digests[first], again[first]
        rows = pa.array(owner)
        yield pa.RecordBatch.from_arrays(
            [batch.column("place").take(rows), batch.column("text_hash").take(rows),
             pa.array((starts - offsets[owner]).astype(np.int32)), pa.array((stops - starts).astype(np.int32)),
             pa.array(digests), pa.array(again), pa.array((n_pieces * paired[first]).astype(np.int32))],
            names=["place", "text_hash", "start", "length", "digest", "again", "n_more"])


def text_pieces(docs: DataFrame) -> DataFrame:
    """A row per two neighbouring chunks: document (``place``), hash of the whole text, first byte,
    length, digest, whether the same text has the piece before (``again``), and how many chunks it
    adds to a run (``n_more``), above 1 where a row stands for that many equal pieces in a row."""
    return (docs.select(document_order().alias("place"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(_hash_pieces, _PRINTS))


def _passages(docs: DataFrame, min_bytes: int) -> DataFrame:
    # Equal rows have equal pieces, which follow each other here and count once.
    by_text = Window.partitionBy("place", "text_hash").orderBy("start")
    new = F.coalesce(F.lag("start").over(by_text) != F.col("start"), F.lit(True))
    opens = new & F.coalesce(F.lag("stop").over(by_text) <= F.col("start"), F.lit(True))
    return (later_occurrences(written(text_pieces(docs), "pieces"), ["digest"])
            .withColumn("stop", F.col("start") + F.col("length"))
            .withColumns({"new": new.cast("int"), "opens": opens.cast("int")})
            .withColumn("run", F.sum("opens").over(by_text))
            .groupBy("place", "text_hash", "run")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
                 (F.sum(F.col("new") * F.col("n_more")) + 1).alias("n_chunks"), F.min("first_place").alias("first_place"))
            .where(F.col("stop") - F.col("start") >= min_bytes))


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE) -> DataFrame:
    """Passages that occurred before: ``doc_id``, the byte range ``start`` to ``stop`` of
    the UTF-8 text, ``n_chunks``, and ``first_doc_id``, the earliest document that has a
    part of the passage.

    A 64-bit digest is enough: two different pieces that share one by chance are too short
    to make a passage.
    """
    return _passages(docs, min_bytes).select(
        F.when(F.col("place") != LAST, F.col("place")).alias("doc_id"), "start", "stop", "n_chunks",
        F.when(F.col("first_place") != LAST, F.col("first_place")).alias("first_doc_id"))


def cut_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given byte ranges. A range may begin or end inside a character;
    that character then stays."""
    data, kept, at = text.encode("utf-8"), [], 0
    inside = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
    for start, stop in sorted(spans):
        while inside(start):
            start += 1
        while inside(stop):
            stop -= 1
        kept.append(data[at:start])
        at = max(at, stop, start)
    return b"".join([*kept, data[at:]]).decode("utf-8")


@F.pandas_udf(StringType())
def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else cut_passages(t, [(s["start"], s["stop"]) for s in found])
                      for t, found in zip(text, spans)], dtype=object)


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE) -> DataFrame:
    """``docs`` with the same columns, each text without the passages that occurred before. A text
    that is nothing but such a passage becomes empty. A document's own length bounds its spans."""
    spans = (_passages(docs, min_bytes).groupBy("place", "text_hash")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    rows = docs.select(F.struct("*").alias("doc"), document_order().alias("place"),
                       F.xxhash64("text").alias("text_hash"))
    # Only texts with something to cut are sent to Python.
    repeated = F.col("spans").isNotNull()
    cut = _cut(F.when(repeated, F.col("doc.text")), F.col("spans"))
    return (rows.join(spans, ["place", "text_hash"], "left")
            .select(F.col("doc").withField("text", F.when(repeated, cut).otherwise(F.col("doc.text"))).alias("doc"))
            .select("doc.*"))
