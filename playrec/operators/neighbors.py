"""Exact k nearest neighbours by squared Euclidean distance.

Queries and corpus are hashed into blocks of bounded size. Every (query block,
corpus block) pair meets in one task, which computes the block's distances with
NumPy and keeps only each query's k best there; the per-block winners are then
merged with a ranked window. No pair of players is ever emitted as a row, and a
task's memory is bounded by the block size, not by the data.

Distances are exact: matrix products in single precision only shortlist candidates
nearer than a query's k-th best so far, with a margin that covers their rounding error,
and the shortlisted pairs are recomputed directly in double precision from the stored
floats. Ties go to the smaller neighbour id, so identical vectors rank by id; of equal
vectors only the k smallest ids can rank, and only they take part.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Vectors per block on each side of a block pair; a block's copies grow with the number of
# blocks on the other side, so blocks are as large as a task's memory comfortably allows.
BLOCK_ROWS = 262_144
# Fewer queries than this are not worth another copy of the corpus.
LEAST_QUERIES = 256
# Queries and corpus vectors whose products a task holds at once; the first few corpus
# vectors only give each query a distance to beat.
QUERY_ROWS, CORPUS_ROWS, FIRST_ROWS = 512, 2048, 256
# Pairs to recompute that a task holds in memory at once.
HELD_PAIRS = 1 << 16
# Squared lengths up to which products in single precision can't overflow, and what they
# may lose where they underflow.
LONGEST, UNDERFLOW = 1e30, 1e-35
# Shuffle partitions at most; beyond that many block pairs, a task takes several in turn.
MAX_PARTITIONS = 20_000

KNN_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows, in the precision they are stored in."""
    return np.stack(vectors.to_list())


def _shortlist(q: np.ndarray, q_sq: np.ndarray, c: np.ndarray, c_sq: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that hold each query's ``k`` nearest, ties included, by fast distances.

    Every pair has its own rounding margin, so a huge vector widens only its own pairs.
    Pairs with an infinite value are infinitely far apart; of them a query that lacks
    finite ones gets the first ``k``.
    """
    with np.errstate(invalid="ignore"):
        fast = q @ c.T
        fast *= -2.0
        fast += q_sq[:, None]
        fast += c_sq[None, :]
        margin = (q.shape[1] + 8) * 2.0 ** -49 * (q_sq[:, None] + c_sq[None, :])
    far = ~np.isfinite(fast)
    fast[far], margin[far] = np.inf, 0.0
    kth = np.partition(fast + margin, k - 1, axis=1)[:, k - 1]
    near = fast - margin <= kth[:, None]
    few = np.isinf(kth)
    near[few] &= ~far[few] | (np.cumsum(far[few], axis=1) <= k)
    return np.nonzero(near)


def _few_true(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for flags that are rarely set: it passes over eight at a time."""
    flat = flags.reshape(-1)
    whole = len(flat) // 8 * 8
    words = np.flatnonzero(flat[:whole].view(np.uint64) != 0)
    hit, place = np.nonzero(flat[:whole].reshape(-1, 8)[words])
    return np.concatenate([words[hit] * 8 + place, np.flatnonzero(flat[whole:]) + whole])


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x, dtype=np.float64)


class _Best:
    """The ``k`` nearest corpus rows found so far for each of some queries."""

    def __init__(self, q: np.ndarray, c: np.ndarray, c_ids: np.ndarray, k: int):
        self.q, self.c, self.c_ids, self.k = q, c, c_ids, k
        self.distance = np.full((len(q), k), np.inf)
        self.found = np.full((len(q), k), -1)

    def add(self, rows: np.ndarray, cols: np.ndarray) -> None:
        """Compare pairs of a query and a corpus row by their exact distance, then by id."""
        for at in range(0, len(rows), HELD_PAIRS):
            self._add(rows[at:at + HELD_PAIRS], cols[at:at + HELD_PAIRS])

    def _add(self, rows: np.ndarray, cols: np.ndarray) -> None:
        with np.errstate(invalid="ignore"):
            exact = _squares(self.q[rows] - self.c[cols].astype(np.float64))
        exact[np.isnan(exact)] = np.inf
        met = np.unique(rows)
        rows = np.concatenate([np.repeat(met, self.k), rows])
        cols = np.concatenate([self.found[met].ravel(), cols])
        exact = np.concatenate([self.distance[met].ravel(), exact])
        order = np.lexsort((self.c_ids[cols], exact, cols < 0, rows))
        rows = rows[order]
        best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k]
        self.distance[met] = exact[best].reshape(-1, self.k)
        self.found[met] = cols[best].reshape(-1, self.k)


def _tiles(n_corpus: int):
    """Every query meets the whole corpus, a tile at a time."""
    edges = [0, *range(min(FIRST_ROWS, n_corpus), n_corpus, CORPUS_ROWS), n_corpus]
    return [(None, slice(a, b)) for a, b in zip(edges, edges[1:]) if a < b]


def local_top_k(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int,
                meetings: Callable[[np.ndarray], Iterable] | None = None,
                query_rows: int = QUERY_ROWS):
    """Each query's ``k`` nearest rows of ``c``: (query index, corpus index, distance, rank).

    Ordered by exact squared distance, then corpus id. Exact for all 32-bit float values.
    ``meetings`` can restrict the search: for some queries it gives pairs of the queries'
    places (None: all) and the slice of ``c``, by ascending id, that they meet.
    """
    if len(q) == 0 or len(c) == 0:
        return (np.array([], dtype=np.int64),) * 2 + (np.array([]), np.array([], dtype=np.int32))
    kk = min(k, len(c))
    by_id = np.arange(len(c)) if meetings else np.argsort(c_ids, kind="stable")
    c_ids, c = c_ids[by_id], c[by_id]
    c_sq = _squares(c)
    ordinary = c_sq < LONGEST
    # Around their middle, vectors are short, and so are the margins.
    some = c[ordinary][::max(1, len(c) // 1000)]
    middle = np.median(some, axis=0).astype(np.float64) if len(some) else np.zeros(c.shape[1])
    slack = (c.shape[1] + 12) * 2.0 ** -23
    # One product gives q.c - |c|^2 / 2, which grows as the distance shrinks, and its margin.
    right = np.zeros((len(c), c.shape[1] + 1), np.float32)
    for at in range(0, len(c), HELD_PAIRS):
        part = slice(at, at + HELD_PAIRS)
        moved = np.where(ordinary[part, None], c[part], middle) - middle
        right[part, :-1] = moved
        right[part, -1] = (slack - 0.5) * _squares(moved)
    tiles = None if meetings else _tiles(len(c))
    held_scores = np.empty(query_rows * min(CORPUS_ROWS, len(c)), np.float32)
    held_near = np.empty(len(held_scores), bool)
    out = []
    for start in range(0, len(q), query_rows):
        qc = q[start:start + query_rows].astype(np.float64)
        q_sq = _squares(qc)
        plain = q_sq < LONGEST
        moved = np.where(plain[:, None], qc, middle) - middle
        left = np.ones((len(qc), c.shape[1] + 1), np.float32)
        left[:, :-1] = moved
        moved_sq = _squares(moved)
        best = _Best(qc, c, c_ids, kk)
        for places, held in tiles or meetings(qc):
            places = np.arange(len(qc)) if places is None else places
            kth = best.distance[places, -1]
            known = plain[places] & np.isfinite(kth)
            least = np.where(known, (0.5 - slack) * moved_sq[places] - (0.5 + slack) * kth - UNDERFLOW, np.inf)
            least = np.nextafter(least.astype(np.float32), np.float32(-np.inf))
            width = held.stop - held.start
            scores, near = (x[:len(places) * width].reshape(-1, width) for x in (held_scores, held_near))
            np.matmul(left[places], right[held].T, out=scores)
            np.greater_equal(scores, least[:, None], out=near)
            odd = np.flatnonzero(~ordinary[held])
            near[:, odd] = False
            rows, cols = np.divmod(_few_true(near), width)
            # Where single precision tells too little, double precision does.
            unclear = ~known | (np.bincount(rows, minlength=len(places)) > max(4 * kk, width // 8))
            if unclear.any():
                keep = ~unclear[rows]
                rows, cols = rows[keep], cols[keep]
                at = np.flatnonzero(unclear)
                again = _shortlist(qc[places[at]], q_sq[places[at]], c[held].astype(np.float64), c_sq[held],
                                   min(kk, width))
                best.add(places[at[again[0]]], again[1] + held.start)
            if len(odd) and not unclear.all():
                at = np.flatnonzero(~unclear)
                again = _shortlist(qc[places[at]], q_sq[places[at]], c[held][odd].astype(np.float64),
                                   c_sq[held][odd], min(kk, len(odd)))
                best.add(places[at[again[0]]], odd[again[1]] + held.start)
            if len(rows):
                best.add(places[rows], cols + held.start)
        rows, ranks = np.nonzero(best.found >= 0)
        out.append((rows + start, best.found[rows, ranks], best.distance[rows, ranks], ranks + 1))
    qi, ci, distance, rank = map(np.concatenate, zip(*out))
    return qi, by_id[ci], distance, rank.astype(np.int32)


def _empty_hits() -> pd.DataFrame:
    return pd.DataFrame({"player_id": pd.Series(dtype="int64"),
                         "neighbor_id": pd.Series(dtype="int64"),
                         "distance": pd.Series(dtype="float64"),
                         "rank": pd.Series(dtype="int32")})


def block_top_k(k: int, meetings_in: Callable | None = None, query_rows: int = QUERY_ROWS):
    """``cogroup(...).applyInPandas`` function: queries (player_id, q_vec) against corpus
    (neighbor_id, c_vec, cell), each query's k best in the block. ``meetings_in`` makes the
    ``meetings`` of ``local_top_k`` from the cells of the corpus, which are in order."""
    def run(queries: pd.DataFrame, corpus: pd.DataFrame) -> pd.DataFrame:
        if len(queries) == 0 or len(corpus) == 0:
            return _empty_hits()
        # In one order whatever the shuffle did, so that reruns agree.
        queries = queries.sort_values("player_id", kind="stable")
        corpus = corpus.sort_values(["cell", "neighbor_id"])
        q_ids = queries["player_id"].to_numpy(dtype=np.int64)
        c_ids = corpus["neighbor_id"].to_numpy(dtype=np.int64)
        qi, ci, dist, rank = local_top_k(
            q_ids, _matrix(queries["q_vec"]), c_ids, _matrix(corpus["c_vec"]), k,
            meetings_in and meetings_in(corpus["cell"].to_numpy()), query_rows)
        return pd.DataFrame({"player_id": q_ids[qi], "neighbor_id": c_ids[ci],
                             "distance": dist, "rank": rank})
    return run


def _spread_keys(spark: SparkSession, n_pairs: int, n_partitions: int) -> list[int]:
    """A key for each block pair. Few pairs get keys that ``repartition`` deals to a partition
    each; numbered plainly, some tasks would take several pairs and others none."""
    if n_pairs > 1000:
        return list(range(n_pairs))
    place = F.pmod(F.hash("id"), F.lit(n_partitions)).alias("place")
    first = {r["place"]: r["id"] for r in spark.range(0, 40 * n_pairs, 1, 1).groupBy(place)
             .agg(F.min("id").alias("id")).collect()}
    return [first.get(i, -1 - i) for i in range(n_pairs)]


def search_blocks(queries: DataFrame, corpus: DataFrame, k: int, block_rows: int,
                  top_k: Callable) -> DataFrame:
    """Let every block of queries (player_id, embedding) meet every block of the corpus
    (player_id, embedding, cell) in ``top_k``, and merge each query's hits."""
    # Equal vectors are equally far from any query, so only the k smallest ids can be hits.
    copies = Window.partitionBy("embedding").orderBy("player_id")
    corpus = (corpus.withColumn("_copy", F.row_number().over(copies))
              .filter(F.col("_copy") <= k).drop("_copy"))
    n_q = queries.count()
    n_c = corpus.count()
    c_blocks = max(1, math.ceil(n_c / block_rows))
    # Enough block pairs to keep every core busy; extra query blocks only
    # replicate the corpus a few more times.
    min_pairs = 2 * queries.sparkSession.sparkContext.defaultParallelism
    q_blocks = max(1, math.ceil(n_q / block_rows),
                   min(math.ceil(min_pairs / c_blocks), math.ceil(n_q / LEAST_QUERIES)))

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    n_partitions = min(q_blocks * c_blocks, MAX_PARTITIONS)
    keys = F.lit(_spread_keys(queries.sparkSession, q_blocks * c_blocks, n_partitions))
    pair = keys[(F.col("qb") * c_blocks + F.col("cb")).cast("int")].alias("pair")
    q = (queries.select("player_id", F.col("embedding").alias("q_vec"),
                        F.pmod(F.xxhash64("player_id"), F.lit(q_blocks)).alias("qb"))
         .withColumn("cb", each(c_blocks)).select(pair, "player_id", "q_vec"))
    c = (corpus.select(F.col("player_id").alias("neighbor_id"), F.col("embedding").alias("c_vec"), "cell",
                       F.pmod(F.xxhash64("player_id"), F.lit(c_blocks)).alias("cb"))
         .withColumn("qb", each(q_blocks)).select(pair, "neighbor_id", "c_vec", "cell"))
    # An explicit repartition keeps adaptive execution from merging these small shuffles into
    # a few busy tasks.
    q, c = (side.repartition(n_partitions, "pair") for side in (q, c))
    local = q.groupBy("pair").cogroup(c.groupBy("pair")).applyInPandas(top_k, KNN_SCHEMA)
    if c_blocks > 1:
        best = Window.partitionBy("player_id").orderBy("distance", "neighbor_id")
        local = (local.withColumn("rank", F.row_number().over(best))
                 .filter(F.col("rank") <= k))
    return local.select("player_id", F.col("rank").cast("int"), "neighbor_id", "distance")


def knn_exact(queries: DataFrame, corpus: DataFrame, k: int = 10,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every query row, the ``k`` nearest corpus rows (fewer if the corpus is smaller).

    ``queries``: (player_id, embedding); ``corpus``: (player_id, embedding), all
    vectors valid and of one length. Returns (player_id, rank, neighbor_id, distance),
    rank from 1, ordered by (distance, neighbor_id).
    """
    corpus = corpus.select("player_id", "embedding", F.lit(0).cast("bigint").alias("cell"))
    return search_blocks(queries, corpus, k, block_rows, block_top_k(k))


def merge_nearest(one: DataFrame, other: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of two corpora without common players, from those of each."""
    best = Window.partitionBy("player_id").orderBy("distance", "neighbor_id")
    return (one.unionByName(other).withColumn("rank", F.row_number().over(best).cast("int"))
            .filter(F.col("rank") <= k))
