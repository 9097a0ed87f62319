"""Score documents by a classifier with learned subword embeddings.

Each word, each pair of neighbouring words and each sequence of 3 to 5 characters within a
word (its ends count as characters) is hashed to one of a fixed number of vectors. A pair's
hash is the difference of its words' hashes, so all words that follow themselves share a
vector and the model can learn what repetition means. A document is the mean of the
vectors of all its parts, and a softmax over a linear map of that mean gives the chance of
each label. Vectors and map are fitted together by stochastic gradient descent.

The fit uses at most ``max_rows`` labelled documents, chosen by a hash of their ids; tasks
reduce each to its counts per vector, so what reaches Spark's driver is bounded by
``max_rows`` x ``BUCKETS`` whatever the texts. Scoring covers all documents, whole.

Defined cases: a document without a single part (null, empty or blank text) gets the score
of the fitted bias alone; without labelled documents every score is 0.5; labelled ids that
are null, missing in the documents or labelled null are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from playrec.llm.common import slices

BUCKETS = 1 << 16
SIZES = (3, 4, 5)
# The score from which a document counts as good.
GOOD = 0.7
_P, _MIX = np.uint64(1_000_003), np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint64(64 - 16)).astype(np.int32)


def text_parts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all parts of the texts and the number of the text that each is from, first
    for words and pairs of words, then for each length of character sequences."""
    joined = " " + " ".join(t or "" for t in texts) + " "
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    chars[space] = 32
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t or "") + 1 for t in texts])
    owner = np.concatenate([owner[:1], owner])  # a text's parts may begin with the space before it
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    stops = np.flatnonzero(~space[:-1] & space[1:]) + 1
    if not len(starts):
        return
    lengths = stops - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), _P))
    letters = chars[~space] * powers[place]
    words, of = np.add.reduceat(letters, np.cumsum(lengths) - lengths), owner[starts]
    yield _bucket(words), of
    same = of[1:] == of[:-1]
    yield _bucket((words[1:] - words[:-1] + np.uint64(1))[same]), of[1:][same]
    hashes, inner = chars, np.zeros(len(chars), bool)
    for size in range(2, max(SIZES) + 1):
        hashes = hashes[:-1] * _P + chars[size - 1:]
        inner = inner[:-1] | space[size - 2:-1] if size > 2 else inner[:-1]
        if size in SIZES:
            whole = np.flatnonzero(~inner)
            yield _bucket(hashes[whole]), owner[whole + 1]


@dataclass
class QualityModel:
    """What a fitted classifier adds to the log odds: per part, and at all events."""

    gain: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, owner in text_parts(texts):
            total += np.bincount(owner, self.gain[buckets], len(texts))
            n += np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-(total / np.maximum(n, 1) + self.bias)))


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in one, two or four bytes each, as the largest needs. Most texts need one."""
    largest = int(max(counts, default=0))
    return np.asarray(counts, "<u1" if largest < 1 << 8 else "<u2" if largest < 1 << 16 else "<u4").tobytes()


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            found = [b for b, _ in text_parts([text])]
            rows.append(np.unique(np.concatenate(found), return_counts=True) if found else ([], []))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([np.asarray(r[0], "<u2").tobytes() for r in rows], pa.binary()),
             pa.array([_narrow(r[1]) for r in rows], pa.binary())],
            ["label", "parts", "counts"])


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, dim: int = 8, epochs: int = 5,
        rate: float = 0.5, seed: int = 0) -> QualityModel:
    """Fit on ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``."""
    chosen = (labels.where("doc_id is not null and label is not null")
              .select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.xxhash64(F.lit(seed), "doc_id").alias("order"), "label", "text"))
    counted = rows.select("label", "text").mapInArrow(
        _count_parts, "label int, parts binary, counts binary").toArrow()
    # Sorted, the rows are the same in whatever order they arrive.
    texts = sorted(zip(*(counted[name].to_pylist() for name in ("label", "parts", "counts"))))
    del counted
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    output, bias, step = np.zeros((dim, 2)), np.zeros(2), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            label, parts, counts = texts[i]
            if not parts:
                continue
            parts = np.frombuffer(parts, "<u2")
            counts = np.frombuffer(counts, f"<u{len(counts) // len(parts)}").astype(np.float32)
            now = rate * (1 - step / (epochs * len(texts)))
            mean = counts @ vectors[parts] / counts.sum()
            odds = mean @ output + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[label] -= 1
            # The step over all parts has the same length for short and long texts.
            vectors[parts] -= np.outer(counts / np.sqrt(counts @ counts), now * (output @ error)).astype(np.float32)
            output -= now * np.outer(mean, error)
            bias -= 0.1 * now * error
            step += 1
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def score(text: Column, model: QualityModel) -> Column:
    """The chance of label 1 for each text of a column."""
    @F.pandas_udf(DoubleType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            ends = texts.str.len().fillna(0).cumsum().to_numpy() // 1_000_000
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
            yield pd.Series(np.concatenate([model.scores(texts.iloc[a:b].tolist())
                                            for a, b in zip(cuts[:-1], cuts[1:])]))

    return of(text)
