"""From raw documents to token ids for training.

1. Documents that the quality classifier rejects go.
2. Passages of three or more lines that came before are removed, and documents of which
   nothing is left.
3. One document of each group of near duplicates stays.
4. Sources are mixed to their weights, which repeats some documents and leaves out others.
5. Texts become token ids.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes each result
as Parquet in the shared checkpoint folder, where the next stage reads it. Null and empty
texts pass stages 1 to 3 by the rules of their operators and end at stage 4, as a mix takes
no words of them. Columns beside doc_id, text and source are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.llm import bpe, jobs, line_dedup, quality, simhash, source_mix
from playrec.llm.common import written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = jobs.fit_quality(docs, jobs.read(spark, data_dir, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= quality.GOOD)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return line_dedup.remove_repeated_lines(docs, keep_emptied=False)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return source_mix.take_mixed(docs, [3, 1, 2])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
