"""Exact search for the largest inner products, by buckets of vector length.

Vectors are dealt into stripes by hash, queries into blocks; a task searches one stripe for
one block and keeps each query's k best, and a window merges the stripes. No pair of
vectors is ever a row. Within a task the stripe's vectors are sorted by length and cut into
buckets. A query's k-th best score so far, divided by its own length and the bucket's
largest, is the least cosine that a vector of the bucket needs to matter:

* above 1, no vector of this bucket or any later one can matter;
* high values prune by coordinate: at the query's largest coordinate, a unit vector of that
  cosine lies in a narrow range;
* low values prune by length alone.

What remains is verified by exact integer products.

Components are quantised to floor(scale * x). Defined cases: a vector that is null, empty or
has a null or non-finite component takes no part; of vectors of different dimension the
shorter counts as filled up with zeros; zero vectors take part with score 0; equal scores
go to the smaller vec_id, and rows that repeat a vec_id are separate
candidates but one query; scores
beyond 64 bits are given as the nearest 64-bit number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a stripe and of a query block, and what a stripe has at least before another one
# is worth its cost. Copies of the data grow with the number of blocks only.
STRIPE_ROWS, BLOCK_ROWS, LEAST_ROWS = 250_000, 20_000, 4_000
BUCKET_ROWS = 1_000
# From this cosine on a coordinate prunes more than it costs.
COORDINATE_COSINE = 0.6

_FOUND = "query_id bigint, vec_id bigint, score bigint"


def usable(vector: Column) -> Column:
    """Whether every component is a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def _matrix(vectors: pd.Series, dim: int, scale: int) -> np.ndarray:
    out = np.zeros((len(vectors), dim))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.floor(out * scale)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles hold them while they stay below 2^53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -2**63, 2**63 - 1).astype(np.int64)


class _Best:
    """The k highest (score, smaller id first) of each query so far."""

    def __init__(self, n: int, k: int):
        self.scores = [np.zeros(0, np.int64)] * n
        self.ids = [np.zeros(0, np.int64)] * n
        self.k = k

    def least(self) -> np.ndarray:
        return np.array([s[-1] if len(s) == self.k else -math.inf for s in self.scores])

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.scores[query]) == self.k:
            worth = scores >= self.scores[query][-1]
            scores, ids = scores[worth], ids[worth]
        scores = np.concatenate([self.scores[query], scores])
        ids = np.concatenate([self.ids[query], ids])
        top = np.lexsort((ids, ~scores))[:self.k]
        self.scores[query], self.ids[query] = scores[top], ids[top]


def search_stripe(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                  ids: np.ndarray, k: int) -> _Best:
    """The best ``k`` of one stripe for each query."""
    best = _Best(len(queries), k)
    lengths, own = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    focus = np.abs(queries).argmax(axis=1)
    at_focus = queries[np.arange(len(queries)), focus] / np.maximum(own, 1e-300)
    for start in range(0, len(vectors), BUCKET_ROWS):
        bucket = slice(start, start + BUCKET_ROWS)
        inside, names, long = vectors[bucket], ids[bucket], lengths[bucket]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(best.least() / (own * long[0]), nan=-1.0) - 1e-9
        by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
        for part in np.array_split(by_length, -(-len(by_length) // 512) or 1):
            if not len(part):
                continue
            scores = _products(queries[part], inside)
            for query, row in zip(part.tolist(), scores):
                # Shorter vectors at the bucket's end can't reach the score that is needed.
                reach = len(long) if cosine[query] <= 0 else int(np.searchsorted(
                    -long, -cosine[query] * long[0] * (1 - 1e-9), "right"))
                other = names[:reach] != query_ids[query]
                best.offer(query, row[:reach][other], names[:reach][other])
        units = None
        for query in np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1)).tolist():
            units = inside / np.maximum(long, 1e-300)[:, None] if units is None else units
            c, x = cosine[query], at_focus[query]
            spread = math.sqrt(max(0.0, (1 - c * c) * (1 - x * x))) + 1e-9
            value = units[:, focus[query]]
            # Beyond x the range stays open: a closer vector may have a larger coordinate.
            low, high = (c * x - spread, math.inf) if x > 0 else (-math.inf, c * x + spread)
            fits = np.flatnonzero((value >= low) & (value <= high) & (names != query_ids[query]))
            best.offer(query, _products(queries[query:query + 1], inside[fits])[0], names[fits])
    return best


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query (vec_id, embedding) the ``k`` vectors of the highest score, but for
    those of its own vec_id: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``."""
    queries = queries.select("vec_id", "embedding").where(usable(F.col("embedding"))).dropDuplicates(["vec_id"])
    vectors = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    n, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    stripes = max(1, math.ceil(n / STRIPE_ROWS), min(2 * cores, n // LEAST_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))
    deal = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = queries.withColumn("block", deal(blocks)).withColumn("stripe", every(stripes))
    held = vectors.withColumn("stripe", deal(stripes)).withColumn("block", every(blocks))

    def search(wanted: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(given):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        dim = max(wanted.embedding.str.len().max(), given.embedding.str.len().max())
        best = search_stripe(_matrix(wanted.embedding, dim, scale), wanted.vec_id.to_numpy(),
                             _matrix(given.embedding, dim, scale), given.vec_id.to_numpy(), k)
        return pd.DataFrame({
            "query_id": np.repeat(wanted.vec_id.to_numpy(), [len(s) for s in best.scores]),
            "vec_id": np.concatenate(best.ids), "score": np.concatenate(best.scores)})

    found = (asked.groupBy("stripe", "block").cogroup(held.groupBy("stripe", "block"))
             .applyInPandas(search, _FOUND))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
