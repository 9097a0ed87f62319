"""Segments of similar vectors by k-means that runs until it is stable.

One round is one pass over the vectors: each task adds up the vectors nearest to each centre,
and only these sums, a row per task and segment, reach the Spark driver. A round also counts
the vectors whose nearest centre changed; when hardly any did, every segment's centre is the
mean of its vectors and nearly all vectors are nearest to their own.

A segment left without vectors gets the vector that is farthest from its centre. Sums are
whole numbers (coordinates scaled to 64 bits), and each distance is computed for itself, so
neither the order of rows nor the partitions change the result, and equal vectors share a
segment.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playrec.workspace import written

# The share of vectors that may still be nearer to another centre.
UNSETTLED = 0.002
# Coordinates beyond this multiple of the largest one among the starting centres count as that
# much in a mean, which keeps the sums within 64 bits.
OUTLIER = 1024


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, and the squared distance to it."""
    found, least = np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    for i, center in enumerate(centers):
        distance = ((x - center) ** 2).sum(axis=1)
        nearer = distance < least
        found[nearer], least[nearer] = i, distance[nearer]
    return found, least


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def _as_bytes(precision: str):
    """Each vector as the bytes of its values, which every round reads faster than arrays."""
    def run(batches):
        for pdf in batches:
            if len(pdf):
                rows = _matrix(pdf["embedding"]).astype(precision)
                yield pd.DataFrame({"vector": [row.tobytes() for row in rows]})
    return run


def _round(centers: np.ndarray, before: np.ndarray | None, limit: float, scale: float, precision: str):
    """For each centre, a task's number of nearest vectors, their sum, how many of them were
    nearest to another of the centres ``before``, and the farthest one."""
    def run(batches):
        k, dim = centers.shape
        counts, changed = np.zeros(k, np.int64), np.zeros(k, np.int64)
        sums, apart, far = np.zeros((k, dim), np.int64), np.full(k, -1.0), np.zeros((k, dim))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.frombuffer(b"".join(pdf["vector"]), precision).reshape(len(pdf), dim).astype(np.float64)
            own, distance = _nearest(x, centers)
            counts += np.bincount(own, minlength=k)
            if before is not None:
                changed += np.bincount(own[_nearest(x, before)[0] != own], minlength=k)
            np.add.at(sums, own, np.rint(np.clip(x, -limit, limit) * scale).astype(np.int64))
            for i in np.unique(own):
                mine = np.flatnonzero(own == i)
                at = max(mine[distance[mine] == distance[mine].max()], key=lambda j: x[j].tolist())
                if (distance[at], x[at].tolist()) > (apart[i], far[i].tolist()):
                    apart[i], far[i] = distance[at], x[at]
        used = np.flatnonzero(counts)
        if len(used):
            yield pd.DataFrame({"segment": used, "n": counts[used], "changed": changed[used],
                                "sums": list(sums[used]), "apart": apart[used], "far": list(far[used])})
    return run


def _assign(centers: np.ndarray):
    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"player_id": pdf["player_id"],
                                    "segment": _nearest(_matrix(pdf["embedding"]), centers)[0].astype(np.int32)})
    return run


def segment_players(vectors: DataFrame, k: int = 10, seed: int = 1,
                    unsettled: float = UNSETTLED) -> DataFrame:
    """(player_id, segment) for ``vectors`` (player_id, embedding) of one length and only finite
    values. Segments are numbered from 0 to k - 1, all used unless there are fewer different
    vectors. At most the share ``unsettled`` of players is nearer to another segment's mean."""
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    vectors = written(vectors.select("player_id", "embedding").repartition(tasks), "segment-vectors")
    # Adding zero makes negative zeros positive, which are no different vectors.
    distinct = vectors.select(F.transform("embedding", lambda v: v + F.lit(0.0).cast("float")).alias("embedding")).distinct()
    start = distinct.orderBy(F.xxhash64("embedding", F.lit(seed)), "embedding").limit(k).toPandas()
    if not len(start):
        return vectors.selectExpr("player_id", "0 as segment").limit(0)
    centers, before, n = _matrix(start["embedding"]), None, vectors.count()
    limit = OUTLIER * (np.abs(centers).max() or 1.0)
    scale = 2.0 ** (62 - math.ceil(math.log2(n + 1))) / limit
    precision = "f8" if vectors.schema["embedding"].dataType.elementType == T.DoubleType() else "f4"
    packed = written(vectors.select("embedding").mapInPandas(_as_bytes(precision), "vector binary"), "segment-bytes")
    while True:
        parts = packed.mapInPandas(
            _round(centers, before, limit, scale, precision),
            "segment bigint, n bigint, changed bigint, sums array<bigint>, apart double, far array<double>").toPandas()
        counts = np.bincount(parts["segment"], parts["n"], len(centers))
        if before is not None and parts["changed"].sum() <= unsettled * n and filled:
            return vectors.mapInPandas(_assign(before), "player_id bigint, segment int")
        sums = np.zeros(centers.shape, np.int64)
        np.add.at(sums, parts["segment"].to_numpy(), np.stack(parts["sums"]))
        moved = sums / np.maximum(counts, 1)[:, None] / scale
        # Vectors far from their centres, farthest first, take the place of empty segments.
        far = iter(sorted(zip(parts["apart"], map(list, parts["far"])), reverse=True))
        for i in np.flatnonzero(counts == 0):
            moved[i] = next(far)[1]
        filled = counts.all()
        before, centers = centers, moved
