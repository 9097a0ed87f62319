"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; a bit is set if more than half of its word shingles
have it set in their hash. Documents whose fingerprints differ in few bits are linked.

Links are found without comparing all pairs. The 64 bits are cut into one block more than
bits may differ, so two linked fingerprints agree in at least one block, and each
fingerprint goes once to the group of each of its blocks. A group's fingerprints lie in Gray
order, in which neighbours share long bit patterns, under a hierarchy of nodes for ever
longer shared patterns. Pairs of nodes are compared from the top: a node pair adds the
differences of its next bits to those above, and all pairs below it are dropped as soon as
there are too many. Groups with very many fingerprints are cut again by a block of their
other bits, which keeps every task's share bounded and loses no link.

Within a group links become a tree to the smallest fingerprint of their connected part, so
a large group of near copies yields one link per fingerprint, not one per pair.

Defined cases: a null or blank text has fingerprint zero, linked like any other; repeated
rows have equal fingerprints and are linked; rows without a doc_id take part and get the
smallest doc_id they reach, null if there is none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrec.llm.common import slices, written
from playrec.llm.components import connected_components

# A group of more fingerprints is cut again; pairs of nodes are compared so many at a time.
MAX_GROUP = 20_000
TASK_ROWS = 500_000
MAX_PAIRS = 1_000_000
LEVEL_BITS = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of the lower-cased (A-Z) words of a text, as an unsigned integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)], ">u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed 64-bit integer."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(bits.view(np.int64))],
                                             ["doc_id", "text_hash", "bits"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(of, "doc_id bigint, text_hash bigint, bits bigint"))


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each 64-bit pattern in the Gray sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(groups: np.ndarray, bits: np.ndarray,
                distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``bits`` that are of one group and differ in at most ``distance``
    bits; a bounded number at a time. Each group's patterns are distinct and in Gray order."""
    # starts[d]: where the nodes of level d begin, those that share a group and 8 d leading
    # bits. In Gray order such patterns lie together.
    opens = np.concatenate([[True], groups[1:] != groups[:-1]])
    starts = [np.flatnonzero(opens)]
    for level in range(1, 64 // LEVEL_BITS + 1):
        lead = bits >> np.uint64(64 - LEVEL_BITS * level)
        starts.append(np.flatnonzero(opens | np.concatenate([[True], lead[1:] != lead[:-1]])))
    # For each node, its children on the level below.
    first = [np.searchsorted(below, above) for above, below in zip(starts[:-1], starts[1:])]
    last = [np.append(f[1:], len(below)) for f, below in zip(first, starts[1:])]
    roots = np.arange(len(starts[0]))
    pending = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
    while pending:
        level, a, b, apart = pending.pop()
        if level == len(first):
            keep = a < b
            yield starts[level][a[keep]], starts[level][b[keep]]
            continue
        wide_a, wide_b = last[level][a] - first[level][a], last[level][b] - first[level][b]
        pairs = np.cumsum(wide_a * wide_b)
        if pairs[-1] > MAX_PAIRS and len(a) > 1:
            half = min(max(1, int(np.searchsorted(pairs, pairs[-1] // 2))), len(a) - 1)
            pending += [(level, a[half:], b[half:], apart[half:]), (level, a[:half], b[:half], apart[:half])]
            continue
        parent = np.repeat(np.arange(len(a)), wide_a * wide_b)
        within = np.arange(len(parent)) - np.repeat(pairs - wide_a * wide_b, wide_a * wide_b)
        a = first[level][a][parent] + within // wide_b[parent]
        b = first[level][b][parent] + within % wide_b[parent]
        below = starts[level + 1]
        shift = np.uint64(64 - LEVEL_BITS * (level + 1))
        differ = ((bits[below[a]] ^ bits[below[b]]) >> shift) & np.uint64(2**LEVEL_BITS - 1)
        apart = apart[parent] + np.bitwise_count(differ)
        keep = (apart <= distance) & (a <= b)
        if keep.any():
            pending.append((level + 1, a[keep], b[keep], apart[keep]))


def local_roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For 0 to n - 1, the smallest number each is connected to by the pairs."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            if (x == y).all():
                break
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def _link_groups(distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        groups, bits = table["group"].to_numpy(), table["bits"].to_numpy().view(np.uint64)
        _, member, sizes = np.unique(groups, return_inverse=True, return_counts=True)
        groups, bits = groups[sizes[member] > 1], bits[sizes[member] > 1]
        if not len(bits):
            return
        order = np.lexsort((gray_rank(bits), groups))
        groups, bits = groups[order], bits[order]
        roots = local_roots(len(bits), close_pairs(groups, bits, distance))
        linked = roots != np.arange(len(bits))
        yield pa.RecordBatch.from_arrays(
            [pa.array(bits[linked].view(np.int64)), pa.array(bits[roots[linked]].view(np.int64))], ["a", "b"])

    return link


def _blocks(low: int, high: int, n: int) -> list[Column]:
    """Group keys for ``n`` blocks of the bits from ``low`` up to ``high``."""
    cuts = [low + (high - low) * i // n for i in range(n + 1)]
    return [F.xxhash64(F.lit(a), F.shiftrightunsigned("bits", a).bitwiseAND(F.lit(2**(b - a) - 1)))
            for a, b in zip(cuts[:-1], cuts[1:])]


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints (``bits``, no repeats) which
    chains of at most ``distance`` differing bits connect."""
    n = distance + 1
    cuts = [64 * i // n for i in range(n + 1)]
    keys = _blocks(0, 64, n)
    # A large group is cut again by blocks of the bits outside its own block.
    others = [F.array(*(F.xxhash64(key, more) for part in ((0, a), (b, 64)) if part[0] < part[1]
                        for more in _blocks(*part, n))) for key, a, b in zip(keys, cuts[:-1], cuts[1:])]
    grouped = distinct.select("bits", F.inline(F.array(*(
        F.struct(key.alias("group"), other.alias("cut")) for key, other in zip(keys, others)))))
    large = written(grouped.groupBy("group").count().where(F.col("count") > MAX_GROUP), "large-groups")
    if large.isEmpty():
        dealt = grouped.select("group", "bits")
    else:
        dealt = (grouped.join(large, "group", "left")
                 .withColumn("group", F.explode(F.when(F.col("count").isNull(), F.array("group"))
                                                .otherwise(F.col("cut")))).select("group", "bits"))
    # A task holds its partition, so their number follows that of the fingerprints.
    tasks = max(distinct.sparkSession.sparkContext.defaultParallelism, distinct.count() * n // TASK_ROWS + 1)
    return dealt.repartition(tasks, "group").mapInArrow(_link_groups(distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Per document: ``doc_id``, ``bits`` and ``component_id``, the smallest doc_id that is
    reached over links of at most ``distance`` differing bits; also ``text_hash``, and ``root``,
    which documents of one group share."""
    prints = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    reached = connected_components(fingerprint_links(distinct.select("bits"), distance))
    rooted = distinct.join(reached.withColumnRenamed("node", "bits"), "bits")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = rooted.join(smallest, "root").select("bits", "root", "component_id")
    # Written, so that adaptive execution can split a fingerprint that very many documents have.
    known = written(distinct.join(linked, "bits", "left").select(
        "bits", F.coalesce("root", "bits").alias("root"), F.coalesce("component_id", "first").alias("component_id")), "known")
    return prints.join(known, "bits").select("doc_id", "bits", "component_id", "text_hash", "root")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest doc_id, and of
    different texts with this doc_id the one of the smallest hash. Rows without a doc_id come last."""
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = (near_duplicates(docs, shingle, distance).groupBy("root")
            .agg(F.min(first).alias("first")).select("first.*"))
    counted = docs.groupBy("doc_id", F.xxhash64("text").alias("text_hash")).count().where("count > 1")
    same = lambda left, right: left["own_id"].eqNullSafe(right["doc_id"]) & (left["own_hash"] == right["text_hash"])
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    chosen = rows.join(kept, same(rows, kept), "left_semi")
    # Only equal rows can be left several times; they are few, and one of them stays.
    alone = chosen.join(counted, same(chosen, counted), "left_anti")
    repeated = chosen.join(counted, same(chosen, counted), "left_semi").dropDuplicates(["own_id", "own_hash"])
    return alone.union(repeated).select("doc.*")
