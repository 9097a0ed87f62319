"""Approximate nearest neighbours by inner product, on one small-world graph per shard.

Vectors are dealt into shards by hash. A shard's index is a hierarchy of graphs: all its
vectors are in the lowest layer and ever fewer in those above. A search descends greedily
and explores the lowest layer with a beam. Nodes are numbered from the top layer down, so a
layer is a flat array with a fixed number of neighbours for its first nodes. Indexes are
one row per shard, written as a table; every query asks all shards, and a window merges
their answers.

Inner products become angles for linking: each vector gets one more component that makes
all equally long. Equal vectors share a node, which keeps their lists free for others; as
ties go to the smaller vec_id, only the k + 1 smallest ids of a node can ever be an answer.

Defined cases: vectors that are null, empty or zero, or have a null or non-finite
component, take no part; rows that share a vec_id are one query, that of any of them, but
each may be found; of vectors of different dimension the shorter counts as filled up
with zeros; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrec.llm.common import written
from playrec.llm.norm_search import usable

SHARD_ROWS, BLOCK_ROWS = 10_000, 20_000
LINKS = 16  # of a node in the upper layers; twice as many in the lowest
BUILD_BEAM, SEARCH_BEAM = 64, 160
BATCH = 256

_INDEX = "shard int, dim int, vectors binary, ids binary, n_ids binary, layers array<binary>"
_FOUND = "query_id bigint, vec_id bigint, score double"


def explore(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
            beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and inner products of the best found for each query, best first (-1 where there
    are fewer than ``beam``). All queries take their steps together."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    nodes = np.full((n, beam), -1)
    nearness = np.full((n, beam), -np.inf, np.float32)
    nodes[:, 0] = entries
    nearness[:, 0] = np.einsum("bd,bd->b", vectors[entries], queries)
    seen = np.zeros((n, len(links)), bool)
    seen[rows[:, 0], entries] = True
    fresh = nodes >= 0
    width = min(4, beam)
    while fresh.any():
        active = np.flatnonzero(fresh.any(axis=1))
        own = active[:, None]
        # Nodes are sorted, so the first fresh ones are the nearest.
        turn = np.argsort(~fresh[active], axis=1, kind="stable")[:, :width]
        chosen = np.where(fresh[own, turn], nodes[own, turn], -1)
        fresh[own, turn] = False
        near = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        new = (near >= 0) & ~seen[own, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        at, column = np.nonzero(new)
        seen[active[at], near[at, column]] = True
        close = np.full(near.shape, -np.inf, np.float32)
        close[at, column] = np.einsum("nd,nd->n", vectors[near[at, column]], queries[active[at]])
        all_close = np.concatenate([nearness[active], close], axis=1)
        best = np.argsort(-all_close, axis=1, kind="stable")[:, :beam]
        line = np.arange(len(active))[:, None]
        nearness[active] = all_close[line, best]
        nodes[active] = np.where(nearness[active] > -np.inf,
                                 np.concatenate([nodes[active], near], axis=1)[line, best], -1)
        fresh[active] = np.concatenate([fresh[active], new], axis=1)[line, best]
    return nodes, nearness


def choose_links(vectors: np.ndarray, nearness: np.ndarray, candidates: np.ndarray, n: int) -> np.ndarray:
    """Of each row's candidates (best first, -1 for none), ``n`` in different directions: one
    is passed over while it is nearer to a chosen one than to the node itself."""
    taken = vectors[candidates]
    between = np.einsum("bid,bjd->bij", taken, taken)
    closest = np.full(candidates.shape, -np.inf, np.float32)
    chosen = np.zeros(candidates.shape, bool)
    for i in range(candidates.shape[1]):
        chosen[:, i] = (candidates[:, i] >= 0) & (closest[:, i] < nearness[:, i])
        closest = np.where(chosen[:, i, None], np.maximum(closest, between[:, i]), closest)
    # Free places go to the nearest of the others.
    order = np.argsort(np.where(candidates < 0, 2, ~chosen), axis=1, kind="stable")[:, :n]
    return np.take_along_axis(candidates, order, axis=1)


def _best(nodes: np.ndarray, nearness: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-nearness, axis=1, kind="stable")[:, :n]
    nearness = np.take_along_axis(nearness, order, axis=1)
    return np.where(nearness > -np.inf, np.take_along_axis(nodes, order, axis=1), -1), nearness


def build_layer(vectors: np.ndarray, n_links: int, above: list[np.ndarray]) -> np.ndarray:
    """Neighbours of every vector, linked batch after batch to those before and to its own."""
    n, start = len(vectors), 0
    links = np.full((n, n_links), -1, np.int32)
    while start < n:
        stop = min(n, start + min(BATCH, max(32, start)))
        new = np.arange(start, stop)
        own = vectors[new] @ vectors[new].T
        np.fill_diagonal(own, -np.inf)
        nodes, nearness = np.broadcast_to(new, own.shape), own
        if start:
            entries = np.minimum(descend(vectors, above, vectors[new]), start - 1)
            found, close = explore(vectors, links[:start], vectors[new], entries, BUILD_BEAM)
            nodes, nearness = np.concatenate([found, nodes], axis=1), np.concatenate([close, own], axis=1)
        nodes, nearness = _best(nodes, nearness, BUILD_BEAM)
        links[new, :min(n_links, nodes.shape[1])] = choose_links(vectors, nearness, nodes, n_links)
        # The other way round: each node linked to weighs its new neighbours with its old.
        source, place = np.nonzero(links[new] >= 0)
        target, source = links[new][source, place], new[source]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        changed, first, count = np.unique(target, return_index=True, return_counts=True)
        for part in np.array_split(np.arange(len(changed)), -(-len(changed) // BATCH) or 1):
            if not len(part):
                continue
            lists = np.full((len(part), n_links + count[part].max()), -1)
            lists[:, :n_links] = links[changed[part]]
            row = np.repeat(np.arange(len(part)), count[part])
            within = np.arange(len(row)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
            lists[row, n_links + within] = source[np.repeat(first[part], count[part]) + within]
            lists.sort(axis=1)
            lists[:, 1:][lists[:, 1:] == lists[:, :-1]] = -1
            close = np.einsum("bkd,bd->bk", vectors[lists], vectors[changed[part]])
            lists, close = _best(lists, np.where(lists >= 0, close, -np.inf), 2 * n_links)
            picked = choose_links(vectors, close, lists, n_links)
            links[changed[part]] = -1
            links[changed[part], :picked.shape[1]] = picked
        start = stop
    return links


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the layer below ``layers`` (top layer first)."""
    entries = np.zeros(len(queries), np.int64)
    for links in layers:
        entries = explore(vectors, links, queries, entries, 1)[0][:, 0]
    return entries


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The layers, top first; layer sizes shrink by the number of links."""
    longest = np.einsum("nd,nd->n", vectors, vectors)
    extra = np.sqrt(np.maximum(longest.max() - longest, 0))[:, None]
    equal = np.concatenate([vectors, extra], axis=1).astype(np.float32)
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        layers.append(build_layer(equal[:size], 2 * LINKS if size == sizes[0] else LINKS, layers))
    return layers


def _matrix(vectors: pd.Series) -> np.ndarray:
    out = np.zeros((len(vectors), vectors.str.len().max()))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def build_index(vectors: DataFrame, shards: int, k: int) -> DataFrame:
    """One row per shard: its distinct vectors, the ids of each, and its layers."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        distinct, node = np.unique(_matrix(rows.embedding), axis=0, return_inverse=True)
        # np.unique sorts; neighbours in that order would come in batches, so it is mixed.
        mixed = np.random.default_rng(0).permutation(len(distinct))
        place = np.argsort(mixed)[node.ravel()]
        members = rows.vec_id.groupby(place).head(k + 1)
        ids = members.to_numpy()[np.argsort(place[rows.index.get_indexer(members.index)], kind="stable")]
        counts = np.minimum(np.bincount(place), k + 1)
        distinct = distinct[mixed]
        layers = [layer.tobytes() for layer in build_graph(distinct)]
        return pd.DataFrame({"shard": [rows.shard.iloc[0]], "dim": [distinct.shape[1]], "vectors": [distinct.tobytes()],
                             "ids": [ids.astype(np.int64).tobytes()], "n_ids": [counts.astype(np.int64).tobytes()],
                             "layers": [layers]})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return written(dealt.repartition(shards, "shard").groupBy("shard").applyInPandas(build, _INDEX), "graph-index")


def search_index(index: pd.Series, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The best ``k`` of one shard for each query, by exact products with what was found."""
    vectors = np.frombuffer(index.vectors).reshape(-1, index.dim)
    ids, n_ids = np.frombuffer(index.ids, np.int64), np.frombuffer(index.n_ids, np.int64)
    first = np.cumsum(n_ids) - n_ids
    layers = [np.frombuffer(layer, np.int32).reshape(-1, LINKS) for layer in index.layers[:-1]]
    layers.append(np.frombuffer(index.layers[-1], np.int32).reshape(-1, 2 * LINKS))
    dim = max(index.dim, queries.shape[1])
    pad = lambda m: np.pad(m, ((0, 0), (0, dim - m.shape[1])))
    vectors, queries = pad(vectors), pad(queries)
    coarse = vectors.astype(np.float32)
    for start in range(0, len(queries), BATCH):
        asked, names = queries[start:start + BATCH], query_ids[start:start + BATCH]
        near = asked.astype(np.float32)
        nodes, _ = explore(coarse, layers[-1], near, descend(coarse, layers[:-1], near), max(SEARCH_BEAM, 2 * k))
        row, column = np.nonzero(nodes >= 0)
        node = nodes[row, column]
        scores = np.einsum("nd,nd->n", vectors[node], asked[row])
        each = n_ids[node]
        row, scores, begin = np.repeat(row, each), np.repeat(scores, each), np.repeat(first[node], each)
        found = ids[begin + np.arange(len(begin)) - np.repeat(np.cumsum(each) - each, each)]
        out = pd.DataFrame({"query_id": names[row], "vec_id": found, "score": scores})
        out = out[out.query_id != out.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        yield out.groupby("query_id").head(k)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """For each query (vec_id, embedding) the ``k`` nearest found but for those of its own
    vec_id: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``."""
    takes_part = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    queries = queries.select("vec_id", "embedding").where(takes_part).dropDuplicates(["vec_id"])
    vectors = vectors.select("vec_id", "embedding").where(takes_part)
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", every(shards)))
    held = build_index(vectors, shards, k).withColumn("block", every(blocks))

    def search(wanted: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(given):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(search_index(given.iloc[0], _matrix(wanted.embedding), wanted.vec_id.to_numpy(), k))

    found = (asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInPandas(search, _FOUND))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
