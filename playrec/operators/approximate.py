"""Approximate k nearest neighbours: an inverted file over k-means cells.

1. k-means over all corpus vectors splits them into about sqrt(n) cells. It starts from
   vectors chosen by a hash of their ids, and adds vectors up as scaled integers, so the
   cells do not depend on how the rows are partitioned.
2. Each query probes its nearest cells: as many as find the share ``RECALL`` of the true
   neighbours of a sample of queries, which the exact search gives; at least the share
   ``probe_share`` of all cells (none by default), and enough to hold k vectors.
3. Blocks of queries meet blocks of the corpus as in the exact search, so a vector has as many
   copies as there are blocks, however many cells are probed. In a block pair, a query is
   compared only with the vectors of its probed cells. Blocks are cut by a hash of the ids, so
   a cell holding a third of all vectors (or probed by a third of all queries) spreads over
   all of them.
4. Each query's hits are merged by exact distance, ties to the smaller id.

Distances of the returned pairs are exact; what may be missed is a true
neighbour in a cell that was not probed.
"""

from __future__ import annotations

import math
import posixpath
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrec.operators.neighbors import BLOCK_ROWS, CORPUS_ROWS, block_top_k, knn_exact, search_blocks
from playrec.workspace import work_path

ITERATIONS = 10
# Beyond this multiple of the largest value among the starting vectors, a value counts as
# that much in a cell's mean, which keeps the integer sums within 64 bits.
OUTLIER = 1024
# The share of true neighbours to find, measured on so many queries.
RECALL, SAMPLE = 0.95, 500
# Queries that a task compares with one cell at once.
QUERY_ROWS = 4096


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def _cell_sums(centers: np.ndarray, limit: float, scale: float):
    """For each cell, the number of a partition's vectors nearest to it and their sum."""
    def run(batches):
        counts = np.zeros(len(centers), np.int64)
        sums = np.zeros(centers.shape, np.int64)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for x in _chunks(_stacked(pdf["embedding"]), len(centers)):
                cells = _cell_order(x, centers, first_only=True)
                counts += np.bincount(cells, minlength=len(centers))
                np.add.at(sums, cells, np.rint(np.clip(x, -limit, limit) * scale).astype(np.int64))
        used = np.flatnonzero(counts)
        if len(used):
            yield pd.DataFrame({"cell": used, "n": counts[used], "sums": list(sums[used])})
    return run


def _centroids(corpus: DataFrame, n_cells: int, seed: int, n_corpus: int) -> np.ndarray:
    """Means of the cells. Only sums per cell reach the driver, about sqrt(n) rows."""
    start = (corpus.orderBy(F.xxhash64("player_id", F.lit(seed)), "player_id", "embedding")
             .limit(n_cells).toPandas())
    centers = _stacked(start["embedding"])
    largest = np.abs(centers[np.isfinite(centers)]).max(initial=0.0) or 1.0
    limit = OUTLIER * largest
    scale = 2.0 ** (62 - math.ceil(math.log2(n_corpus + 1))) / limit
    centers = np.unique(np.clip(centers, -limit, limit), axis=0)
    total = [F.sum(F.col("sums")[i]) for i in range(centers.shape[1])]
    for _ in range(ITERATIONS):
        found = (corpus.mapInPandas(_cell_sums(centers, limit, scale),
                                    "cell bigint, n bigint, sums array<bigint>")
                 .groupBy("cell").agg(F.sum("n").alias("n"), F.array(*total).alias("sums")).toPandas())
        moved = centers.copy()
        moved[found["cell"]] = _stacked(found["sums"]) / found["n"].to_numpy()[:, None] / scale
        if (moved == centers).all():
            break
        centers = moved
    return centers


def _nearest_cell(centers: np.ndarray):
    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            cells = [_cell_order(chunk, centers, first_only=True)
                     for chunk in _chunks(_stacked(pdf["embedding"]), len(centers))]
            yield pdf.assign(cell=np.concatenate(cells).astype("int64"))
    return run


def _chunks(x: np.ndarray, n_cells: int):
    """Row chunks whose distance matrix to ``n_cells`` centroids stays near 32 MB."""
    rows = max(1, (4 << 20) // max(n_cells, 1))
    for start in range(0, len(x), rows):
        yield x[start:start + rows]


def _cell_order(x: np.ndarray, centers: np.ndarray, first_only: bool = False) -> np.ndarray:
    """Cells ordered by distance from each row of ``x`` (or only the nearest one)."""
    # Infinite values are as far from one cell as from another.
    x = np.where(np.isinf(x), 0.0, x)
    d = (x ** 2).sum(axis=1)[:, None] + (centers ** 2).sum(axis=1)[None, :] - 2.0 * x @ centers.T
    if first_only:
        return d.argmin(axis=1)
    return np.argsort(d, axis=1, kind="stable")


def _probed_cells(centers: np.ndarray, sizes: np.ndarray, n_probe: int, k: int):
    """For a block's corpus, given its cells in order, what some queries must be compared with:
    for each cell, the places of the queries that probe it, and slices of its vectors."""
    def meetings_in(cells: np.ndarray):
        held, starts = np.unique(cells, return_index=True)
        stops = [*starts[1:], len(cells)]

        def meetings(x: np.ndarray):
            probed = np.zeros((len(x), len(centers)), bool)
            at = 0
            for chunk in _chunks(x, len(centers)):
                order = _cell_order(chunk, centers)
                # Cells needed to hold k vectors, and never fewer than n_probe.
                need = np.maximum(n_probe, (np.cumsum(sizes[order], axis=1) < k).sum(axis=1) + 1)
                take = np.arange(len(centers))[None, :] < need[:, None]
                np.put_along_axis(probed[at:at + len(chunk)], order, take, axis=1)
                at += len(chunk)
            for cell, start, stop in zip(held, starts, stops):
                places = np.flatnonzero(probed[:, cell])
                if len(places):
                    for first in range(start, stop, CORPUS_ROWS):
                        yield places, slice(first, min(first + CORPUS_ROWS, stop))
        return meetings
    return meetings_in


def _cells_to_probe(queries: DataFrame, corpus_cells: DataFrame, centers: np.ndarray, k: int,
                    seed: int) -> int:
    """How many of its nearest cells a query must probe to find ``RECALL`` of its true
    neighbours, measured on queries chosen by a hash of their ids; another one than chose the
    cells' starting vectors, whose neighbours are found more easily."""
    sample = (queries.select("player_id", "embedding")
              .orderBy(F.xxhash64("player_id", F.lit(seed), F.lit("sample")), "player_id", "embedding")
              .limit(SAMPLE).toPandas())
    if not len(sample):
        return 1
    asked = queries.sparkSession.createDataFrame(
        list(zip(sample["player_id"].tolist(), map(list, sample["embedding"]))),
        queries.select("player_id", "embedding").schema)
    true = (knn_exact(asked, corpus_cells.select("player_id", "embedding"), k)
            .join(corpus_cells.select(F.col("player_id").alias("neighbor_id"), "cell"), "neighbor_id")
            .select("player_id", "cell").toPandas())
    # The place of each cell in each query's order.
    places = np.argsort(_cell_order(_stacked(sample["embedding"]), centers), axis=1)
    row = pd.Series(np.arange(len(sample)), sample["player_id"]).groupby(level=0).first()
    needed = np.sort(places[row[true["player_id"]].to_numpy(), true["cell"].to_numpy()]) + 1
    return int(needed[math.ceil(RECALL * len(needed)) - 1])


def _written(df: DataFrame, run: str, name: str) -> DataFrame:
    """Write an intermediate table once; later steps read it instead of recomputing."""
    path = posixpath.join(run, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def knn_ivf(queries: DataFrame, corpus: DataFrame, k: int = 10, probe_share: float = 0.0,
            n_cells: int | None = None, seed: int = 1,
            block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, dict]:
    """Approximate top-k: (player_id, rank, neighbor_id, distance), and the settings used.

    Values beyond ``OUTLIER`` times the largest starting value count as that much where cells
    are fitted; the distances returned are exact all the same."""
    spark = queries.sparkSession
    run = work_path(spark, "approximate", uuid.uuid4().hex)
    n_corpus = corpus.count()
    if not n_corpus:
        return knn_exact(queries, corpus, k), {"n_cells": 0, "n_probe": 0}
    n_cells = min(n_cells or round(math.sqrt(n_corpus)), n_corpus)
    vectors = corpus.select("player_id", "embedding")
    if vectors.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        vectors = vectors.repartition(spark.sparkContext.defaultParallelism)
    vectors = _written(vectors, run, "corpus")
    centers = _centroids(vectors, n_cells, seed, n_corpus)
    with_cell = T.StructType([*vectors.schema.fields, T.StructField("cell", T.LongType())])
    corpus_cells = _written(vectors.mapInPandas(_nearest_cell(centers), with_cell), run, "corpus_cells")
    sizes = {r["cell"]: r["count"] for r in corpus_cells.groupBy("cell").count().collect()}
    size_arr = np.asarray([sizes.get(i, 0) for i in range(len(centers))])

    n_probe = max(math.ceil(probe_share * len(centers)),
                  _cells_to_probe(queries, corpus_cells, centers, k, seed))

    top_k = block_top_k(k, _probed_cells(centers, size_arr, n_probe, k), QUERY_ROWS)
    result = search_blocks(queries.select("player_id", "embedding"), corpus_cells, k, block_rows, top_k)
    return result, {"n_cells": len(centers), "n_probe": n_probe}
