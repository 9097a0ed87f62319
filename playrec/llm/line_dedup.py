"""Remove passages of three or more lines that an earlier document already has.

Every three consecutive lines of a document form a window. Windows are found again by
digest over the whole corpus; the lines that later occurrences cover are merged and
removed, the first occurrence stays. Every removed line is therefore still to be found
at an earlier place.

Lines are compared without surrounding white space. Blank lines are no part of a window;
each goes with the line above it. Defined cases: a null or empty text, and one of fewer
than three lines, stays as it is; a text whose every line is a repeat becomes empty; rows
that share a doc_id count as one document and are never each other's copies; rows without
a doc_id come after all others and take part. All columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playrec.llm.common import document_order, later_occurrences, slices, written

WINDOW = 3

_PRINTS = "place bigint, text_hash bigint, high bigint, low bigint, line int, again boolean"


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        owners, digests, numbers, again = [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            lines = [line for line in map(str.strip, (text or "").split("\n")) if line]
            seen = set()
            for i in range(len(lines) - WINDOW + 1):
                digest = xxhash.xxh3_128_digest("\n".join(lines[i:i + WINDOW]))
                owners.append(row)
                digests.append(digest)
                numbers.append(i)
                again.append(digest in seen)
                seen.add(digest)
        pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        owners = pa.array(owners, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("place").take(owners), batch.column("text_hash").take(owners),
             pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()),
             pa.array(numbers, pa.int32()), pa.array(again, pa.bool_())],
            names=["place", "text_hash", "high", "low", "line", "again"])


def line_windows(docs: DataFrame) -> DataFrame:
    """A row per window: the document (``place``, ``text_hash``), the digest (``high``,
    ``low``), the number of its first line among the lines that are not blank, and
    whether the same document has the window before (``again``)."""
    return docs.select(document_order().alias("place"), F.xxhash64("text").alias("text_hash"),
                       "text").mapInArrow(_hash_windows, _PRINTS)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document with repeats (``place``, ``text_hash``), the first lines of all windows
    that occurred before. A document's own lines bound the list."""
    windows = written(line_windows(docs), "line-windows")
    return (later_occurrences(windows, ["high", "low"])
            .groupBy("place", "text_hash").agg(F.collect_set("line").alias("starts")))


def _without(text: str | None, starts: np.ndarray | None) -> str | None:
    """``text`` without the lines that the windows starting at ``starts`` cover."""
    if text is None or starts is None:
        return text
    covered = {start + k for start in map(int, starts) for k in range(WINDOW)}
    kept, number = [], -1
    for line in text.split("\n"):
        number += bool(line.strip())
        if number not in covered:
            kept.append(line)
    return "\n".join(kept)


@F.pandas_udf(StringType())
def _remove(text: pd.Series, starts: pd.Series) -> pd.Series:
    return pd.Series([_without(t, s) for t, s in zip(text, starts)], dtype=object)


def remove_repeated_lines(docs: DataFrame, keep_emptied: bool = True) -> DataFrame:
    """``docs`` with the same columns, each text without its repeated lines. Documents of
    which no line is left stay with an empty text, or go if ``keep_emptied`` is false."""
    rows = docs.select(F.struct("*").alias("doc"), document_order().alias("place"),
                       F.xxhash64("text").alias("text_hash"))
    joined = rows.join(repeated_lines(docs), ["place", "text_hash"], "left")
    # Only texts with something to remove are sent to Python.
    repeated = F.col("starts").isNotNull()
    text = F.when(repeated, _remove(F.when(repeated, F.col("doc.text")), F.col("starts"))).otherwise(F.col("doc.text"))
    cut = joined.select(F.col("doc").withField("text", text).alias("doc"),
                        F.col("starts").isNotNull().alias("changed"))
    if not keep_emptied:
        cut = cut.where(~F.col("changed") | F.col("doc.text").rlike(r"\S"))
    return cut.select("doc.*")
