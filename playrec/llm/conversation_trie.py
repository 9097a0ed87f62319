"""Find out what conversations share: a trie of their common beginnings.

A node is a distinct sequence of first turns (role and text); the root is the empty one.
Every node tells how many conversations begin with it, and how many characters of text are
saved below it if each shared turn is kept, or processed, once.

1. Each turn gets a 128-bit digest that depends on its place; the digest of a beginning is
   the sum of its turns' digests, so all beginnings of a shard come from one running sum.
2. Conversations are dealt to shards. A shard enumerates its distinct digests and gives each
   a slot by a minimal perfect hash; every lookup is verified against the digest kept in the
   slot. Counts are scattered into flat arrays by slot, and sums of subtrees flow up through
   an array of parent slots, deepest level first.
3. A node that several shards know is merged from one row per shard. So the root, a common
   first turn or thousands of copies of a conversation burden no task.

A node belongs to its smallest conversation. What a node adds to the sums above it is counted
only in the shard of that conversation, which also knows all nodes above.

Defined cases: turns are ordered by ``turn``, null first, ties by role and text; a null role
or text is empty; repeated rows are repeated turns; rows without a conv_id are passed over;
an empty table gives no nodes. Only the four columns named are read. One conversation's turns
are held by one task, some 100 bytes each whatever their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrec.llm.common import written

# Turns per shard, on average.
SHARD_ROWS = 1_000_000
# Conversations of a node whose ids are joined to one text before hashing.
ID_BLOCK = 10_000

_EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
_PLACED = "shard int, conv_id bigint, depth int, high bigint, low bigint, up_high bigint, up_low bigint, chars bigint"
_COUNTED = "high bigint, low bigint, up_high bigint, up_low bigint, depth int, chars bigint, conv_id bigint, n_convs bigint"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all bits of the result depend on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SlotTable:
    """A minimal perfect hash: n distinct digests get the slots 0 to n - 1.

    Level after level, digests that meet no other in a bit array keep their bit, the others
    try the next level. A slot is the number of set bits before the digest's own."""

    def __init__(self, high: np.ndarray, low: np.ndarray):
        pairs = np.unique(np.rec.fromarrays([high, low], names="high,low"))
        high, low = pairs.high.copy(), pairs.low.copy()
        self.levels, self.n = [], 0
        left = np.arange(len(high))
        while len(left):
            size = 2 * len(left) + 1
            place = self._place(high[left], low[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append((alone, np.cumsum(alone) - 1 + self.n))
            self.n += int(alone.sum())
            left = left[~alone[place]]
        self.high, self.low = np.empty(self.n, np.uint64), np.empty(self.n, np.uint64)
        slots = self._find(high, low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (_mix(high + _mix(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(high), -1), np.arange(len(high))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(high[left], low[left], level, len(alone))
            slots[left] = np.where(alone[place], rank[place], -1)
            left = left[~alone[place]]
        return slots

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for digests that the table doesn't hold."""
        found = self._find(high, low)
        held = (found >= 0) & (self.high[found] == high) & (self.low[found] == low) if self.n else found >= 0
        return np.where(held, found, -1)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The columns of each shard as arrays, digests unsigned. A task's rows are sorted by shard."""
    def arrays(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(parts)
        columns = {name: table[name].to_numpy() for name in table.column_names}
        return {name: c.view(np.uint64) if name.endswith(("high", "low")) else c for name, c in columns.items()}

    held, shard = [], None
    for batch in batches:
        numbers = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a and held and numbers[a] != shard:
                yield shard, arrays(held)
                held = []
            if b > a:
                shard = int(numbers[a])
                held.append(batch.slice(a, b - a))
    if held:
        yield shard, arrays(held)


def _digest_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each turn's digest by that of the beginning that it ends, and add its parent's.
    Rows of one conversation follow each other by depth, from 0."""
    for shard, turns in _shards(batches):
        opens, sums = turns["depth"] == 0, {}
        for name, salt in (("high", 1), ("low", 2)):
            placed = _mix(turns[name] + _mix(turns["depth"].astype(np.uint64) + np.uint64(salt << 32)))
            running = np.cumsum(np.where(opens, np.uint64(0), placed))
            first = np.maximum.accumulate(np.where(opens, np.arange(len(opens)), 0))
            sums[name] = running - running[first]
            sums["up_" + name] = np.where(opens, np.uint64(0), np.roll(sums[name], 1))
        yield pa.RecordBatch.from_pydict(
            {"shard": np.full(len(opens), shard, np.int32), "conv_id": turns["conv_id"], "depth": turns["depth"]}
            | {name: sums[name].view(np.int64) for name in ("high", "low", "up_high", "up_low")}
            | {"chars": turns["chars"]})


def _count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per node of the shard, with the number and the smallest of its conversations."""
    for _, rows in _shards(batches):
        table = SlotTable(rows["high"], rows["low"])
        slot = table.slots(rows["high"], rows["low"])
        least = np.full(table.n, np.iinfo(np.int64).max)
        np.minimum.at(least, slot, rows["conv_id"])
        some = np.empty(table.n, np.int64)
        some[slot] = np.arange(len(slot))  # any row of the node; they agree in these columns
        yield pa.RecordBatch.from_pydict(
            {name: rows[name][some].view(np.int64) for name in ("high", "low", "up_high", "up_low")}
            | {"depth": rows["depth"][some], "chars": rows["chars"][some], "conv_id": least,
               "n_convs": np.bincount(slot, minlength=table.n)})


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shard's part of each node's sums over its subtree."""
    for _, rows in _shards(batches):
        table = SlotTable(rows["high"], rows["low"])
        slot = table.slots(rows["high"], rows["low"])
        parent, depth = np.full(table.n, -1), np.empty(table.n, np.int64)
        parent[slot] = np.where(rows["depth"] > 0, table.slots(rows["up_high"], rows["up_low"]), -1)
        depth[slot] = rows["depth"]
        sums = [np.zeros(table.n, np.int64) for _ in range(2)]
        for total, name in zip(sums, ("leaf", "saved")):
            np.add.at(total, slot, rows[name])
        by_depth = np.argsort(-depth, kind="stable")
        for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
            if len(level) and depth[level[0]] > 0:
                for total in sums:
                    np.add.at(total, parent[level], total[level])
        known = np.flatnonzero(sums[0] | sums[1])
        yield pa.RecordBatch.from_pydict({"high": table.high[known].view(np.int64), "low": table.low[known].view(np.int64),
                                          "n_leaves": sums[0][known], "saved": sums[1][known]})


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, fed block by block: a list of any length takes no memory."""
    node, state = None, None
    found = {"high": [], "low": [], "ends_sha256": []}

    def close():
        if node is not None:
            for name, value in zip(found, (*node, state.hexdigest())):
                found[name].append(value)

    for batch in batches:
        for high, low, ids in zip(*(batch.column(name).to_pylist() for name in ("high", "low", "ids"))):
            if (high, low) == node:
                state.update(b"," + ids.encode())
            else:
                close()
                node, state = (high, low), hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pydict(found, pa.schema([("high", pa.int64()), ("low", pa.int64()),
                                                           ("ends_sha256", pa.string())]))
        found = {name: [] for name in found}
    close()
    yield pa.RecordBatch.from_pydict(found, pa.schema([("high", pa.int64()), ("low", pa.int64()),
                                                       ("ends_sha256", pa.string())]))


def _end_digests(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids."""
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("high", "low"), "depth").alias("end"))
    blocks = (last.groupBy("end.high", "end.low", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (blocks.repartition("high", "low").sortWithinPartitions("high", "low", "block")
            .select("high", "low", "ids").mapInArrow(_hash_ids, "high bigint, low bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role,
    text), and of those in ``conversations`` (conv_id) that may have no turn:

    ``conv_id``, the smallest conversation that begins so; ``depth``, its number of turns;
    ``parent_conv_id``; ``n_convs``, ``n_children`` and ``n_leaves`` (ends of the subtree);
    ``saved_tokens``, the characters of repeated turns in the subtree; ``ends_sha256``, a
    hash of the ids of the conversations that end here, ascending with commas.
    """
    place = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .select("conv_id", F.row_number().over(place).alias("depth"),
                    F.xxhash64("role", "text").alias("high"), F.xxhash64(F.lit(1), "text", "role").alias("low"),
                    F.length("text").cast("bigint").alias("chars")))
    said = written(said, "turns")
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    zero = F.lit(0).cast("bigint")
    begun = ids.distinct().select("conv_id", F.lit(0).alias("depth"), zero.alias("high"), zero.alias("low"),
                                  zero.alias("chars"))
    n_shards = 1 + said.count() // shard_rows
    n_tasks = max(n_shards, turns.sparkSession.sparkContext.defaultParallelism)
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(n_tasks)).cast("int")
    rows = (said.union(begun).select(shard.alias("shard"), "*").repartition(n_tasks, "shard")
            .sortWithinPartitions("shard", "conv_id", "depth"))
    paths = written(rows.mapInArrow(_digest_beginnings, _PLACED), "paths")

    node = ["high", "low"]
    by_shard = lambda rows: rows.repartition(n_tasks, "shard").sortWithinPartitions("shard")
    nodes = written(by_shard(paths).mapInArrow(_count_nodes, _COUNTED).groupBy(*node)
                    .agg(*(F.min(name).alias(name) for name in ("up_high", "up_low", "depth", "chars", "conv_id")),
                         F.sum("n_convs").alias("n_convs")), "nodes")
    below = nodes.where("depth > 0").groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(below, node, "left").withColumn("n_children", F.coalesce("n_children", zero)), "linked")

    # What each node adds stands in the row of its own conversation, at its depth.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    weighted = paths.join(own, ["conv_id", "depth"], "left").na.fill(0, ["leaf", "saved"])
    sums = (by_shard(weighted.select("shard", "depth", *node, "up_high", "up_low", "leaf", "saved"))
            .mapInArrow(_sum_subtrees, "high bigint, low bigint, n_leaves bigint, saved bigint")
            .groupBy(*node).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    parents = nodes.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"),
                           F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, ["up_high", "up_low"])
    return (named.join(sums, node).join(_end_digests(paths), node, "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"),
                    F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256)).alias("ends_sha256")))
