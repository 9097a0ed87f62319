"""What several operators of this subpackage share."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrec.workspace import checkpoint_root

# Documents without an id take this place in every "earlier document" order: the last.
LAST = 2**63 - 1


def new_folder(spark, name: str) -> str:
    """A path below the session's shared checkpoint folder that nothing has used yet."""
    return posixpath.join(checkpoint_root(spark), "playrec-llm", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back: it is
    computed once, its lineage ends there, and a lost executor costs no recomputation."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_order(doc_id: str = "doc_id") -> Column:
    """A document's place in the order that decides which copy came first."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.lit(LAST))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text (one longer text
    makes a slice of its own), which bounds the memory of vectorised work on them."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of UTF-8 bytes, and the n + 1 offsets of the
    texts in it; a null text is empty."""
    filled = pc.cast(pc.fill_null(column, ""), pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)
    offsets = offsets[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def first_occurrences(prints: DataFrame, digest: list[str]) -> DataFrame:
    """Digests that occur again, each with the earliest document that has them.

    ``prints`` holds a row per piece of a document: the digest columns, ``place`` (the
    document's order) and ``again`` (the same document has the piece before). Only sums
    per digest leave a task, so a piece that a third of all documents share is no burden.
    """
    return (prints.groupBy(*digest)
            .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"),
                 F.max("again").alias("any_again"))
            .where("first_place < last_place or any_again")
            .select(*digest, "first_place"))


def later_occurrences(prints: DataFrame, digest: list[str]) -> DataFrame:
    """The rows of ``prints`` whose piece occurred before, with ``first_place``.

    A frequent digest makes a hot key on the left side only. Adaptive execution splits it, as
    the right side is a written table; an aggregate there would keep the key in one task."""
    return (prints.join(written(first_occurrences(prints, digest), "first-occurrences"), digest)
            .where("again or place > first_place"))
