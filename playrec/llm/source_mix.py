"""Mix sources to target weights: how many words of each document a training mix takes.

1. Every source is entitled to its weight's share of the mix, but to no more than a given
   number of passes over it; what it can't fill goes to the others by weight.
2. The mix is cut into blocks of equal numbers of words. Sainte-Laguë apportionment gives each
   source its integer quota: block after block goes to the source with the highest quotient of
   entitlement by 2 x blocks held + 1. Each source is dealt by hash into cells of bounded size,
   which share its quota in the same way.
3. Each cell takes its quota as whole passes over its documents, then a run of blocks that
   starts at a seeded place in a seeded order. So most documents are taken whole.

Blocks have 16 words, or fewer where a source's target is so small that whole blocks would miss
it. Only one row per source, or per cell of one source, is ever gathered in a task. Defined cases: a null text
counts no words; a null source is a source of its own, last in order; rows with equal
doc_ids are separate documents; empty tables give empty results. All expressions are
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrec.llm.common import written

WORD = r"[^\x20\x09-\x0D]+"
CELL_ROWS = 5_000
BLOCK_WORDS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], share: float, passes: float) -> DataFrame:
    """One row per source: ``source_size``, ``weight``, ``target`` in words and ``n_cells``.

    ``weights`` go to the sources by code point order, null last, and repeat. Targets are
    the level L at which the sum of min(passes x size, L x weight) is the mix's size: taken
    by size per weight, the sources that are capped come first, and the first that the
    remaining level leaves below its cap sets L for all after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                              F.ceil(F.count(F.lit(1)) / F.lit(CELL_ROWS)).alias("n_cells"))
               .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
               .withColumn("cap", F.col("source_size") * F.lit(float(passes))))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) * F.lit(float(share))
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                              F.col("level"))).over(every))
            .select("source", "source_size", "weight", "n_cells",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def apportion(claims: DataFrame, key: str, within: list[str]) -> DataFrame:
    """Add ``quota``: whole blocks for each row, by the highest quotients of its ``claim`` (a number
    of blocks) among the rows that agree in ``within``. Rows without a claim get none.

    Rounding each claim gives a number of blocks near its quota; how near follows from the number
    of rows. Only quotients in that stretch are ranked."""
    every = Window.partitionBy(*within)
    reach = F.ceil(2 * F.count(F.lit(1)).over(every) * F.col("claim") / F.sum("claim").over(every)) + 2
    held = (claims.where("claim > 0").withColumn("reach", reach)
            .withColumn("held", F.greatest(F.round("claim") - F.col("reach"), F.lit(0)).cast("bigint"))
            .withColumn("open", F.round(F.sum("claim").over(every)) - F.sum("held").over(every)))
    highest = every.orderBy(F.desc("quotient"), F.col(key).asc_nulls_last(), "seat")
    won = (held.withColumn("seat", F.explode(F.sequence("held", (F.col("held") + 2 * F.col("reach")).cast("bigint"))))
           .withColumn("quotient", F.col("claim") / (2 * F.col("seat") + 1))
           .withColumn("rank", F.row_number().over(highest)))
    return (won.groupBy(*claims.columns, "held").agg(F.count_if(F.col("rank") <= F.col("open")).alias("won"))
            .select(*claims.columns, (F.col("held") + F.col("won")).alias("quota")))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, passes: int = 2,
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``,
    the words that the mix takes of it with repeats; also ``copies``, the whole documents that a
    mix of whole documents takes."""
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sized, weights, share, passes)
    block = F.floor(F.min(F.when(F.col("target") > 0, F.col("target"))).over(Window.partitionBy()) / 64)
    block = F.greatest(F.least(F.coalesce(block, F.lit(1)), F.lit(block_words)), F.lit(1)).cast("bigint")
    targets = written(targets.withColumn("block", block), "targets")
    shares = apportion(targets.select("source", (F.col("target") / F.col("block")).alias("claim")), "source", [])
    shares = written(shares.select(F.col("source").alias("of"), F.col("quota").alias("blocks")), "source-quotas")
    targets = written(targets.join(shares, targets["source"].eqNullSafe(F.col("of")), "left").drop("of"), "sources")

    per_source = targets.select(F.col("source").alias("of"), "source_size", "target", "n_cells", "block", "blocks")
    celled = (sized.join(per_source, sized["source"].eqNullSafe(F.col("of"))).drop("of")
              .withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "n_cells")))
    cells = (celled.groupBy("source", "cell", "block", "blocks", "source_size").agg(F.sum("size").alias("cell_size"))
             .where("cell_size > 0")
             .withColumn("claim", F.col("blocks") * F.col("cell_size") / F.col("source_size")))
    quotas = written(apportion(cells, "cell", ["source"]), "quotas")

    # The cell's whole passes, and its run of single words from ``first`` on, round its end.
    words = F.least(F.col("quota") * F.col("block"), F.col("cell_size") * F.lit(passes))
    n_blocks = F.greatest(F.ceil(F.col("cell_size") / F.col("block")), F.lit(1))
    quotas = (quotas.withColumn("words", words)
              .withColumn("whole", F.expr("words div cell_size"))
              .withColumn("run", F.col("words") % F.col("cell_size"))
              .withColumn("first", F.pmod(F.xxhash64(F.lit(seed + 2), "source", "cell"), n_blocks) * F.col("block"))
              .select(F.col("source").alias("of"), F.col("cell").alias("in"), "cell_size", "whole", "run", "first"))
    order = Window.partitionBy("source", "cell").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    laid = celled.withColumn("stop", F.sum("size").over(upto))
    overlap = lambda start, stop: F.greatest(
        F.least("stop", stop) - F.greatest(F.col("stop") - F.col("size"), start), F.lit(0))
    last = F.col("first") + F.col("run")
    taken = (F.col("size") * F.col("whole") + overlap(F.col("first"), last)
             + overlap(F.lit(0), last - F.col("cell_size")))
    mixed = (laid.join(quotas, laid["source"].eqNullSafe(F.col("of")) & (laid["cell"] == F.col("in")), "left")
             .withColumn("taken", F.coalesce(taken, F.lit(0)).cast("bigint"))
             .withColumn("part", F.coalesce(F.try_divide("taken", "size"), F.lit(0.0))))
    # Rounded along the running sum, the parts of documents add up to whole ones.
    running = F.round(F.sum("part").over(upto), 6)
    copies = F.round(running) - F.round(F.coalesce(F.lag("running").over(order), F.lit(0.0)))
    return (mixed.withColumn("running", running)
            .select("doc_id", "source", "size", "source_size", "target", "taken", copies.cast("int").alias("copies")))


def take_mixed(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in whole copies that add up to each
    source's share. Rows that share a doc_id are taken alike."""
    times = (mix_sources(docs, weights, **options).groupBy(F.col("doc_id").alias("mixed_id"))
             .agg(F.round(F.avg("copies")).cast("int").alias("times"))
             .where("times > 0"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"))
    return (rows.join(times, F.col("own_id").eqNullSafe(F.col("mixed_id")))
            .select("doc", F.explode(F.sequence(F.lit(1), "times")).alias("copy")).select("doc.*"))
