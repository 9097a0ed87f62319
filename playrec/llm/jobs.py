"""The named jobs: each takes (spark, data_dir) and applies one operator to a whole table."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.llm import (bpe, chunk_dedup, collocations, graph_search, line_dedup, norm_search,
                         quality, sentence_pieces, shard_tree, simhash, source_mix, token_files)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document already has."""
    return chunk_dedup.repeated_passages(read(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Every document's shard, its slot in it, and its shard if there were one more."""
    docs = read(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text).cast("bigint") + 8).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shard_tree.choose_shard(rows, "doc_id", shard_tree.regular_tree(n_shards))
    grown = shard_tree.choose_shard(placed, "doc_id", shard_tree.regular_tree(n_shards + 1), "grown_shard")
    return (shard_tree.number_slots(grown, "doc_id", docs.count())
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of three or more lines that came before."""
    return line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"))


def token_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files and list the documents as read back."""
    files = token_files.write_token_files(read(spark, data_dir, "documents"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode_texts(bpe.encode_texts(docs)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of each document, sources weighing
    3, 1, 2 in turn and none passed over more than twice."""
    return source_mix.mix_sources(read(spark, data_dir, "documents"), [3, 1, 2]).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its near duplicates."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier, fitted on three quarters of the labels."""
    return quality.fit(docs, labels.where(~held_out()).withColumnRenamed("quality", "label"))


def held_out() -> Column:
    """Whether a document's label is kept from fitting."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = read(spark, data_dir, "documents")
    score = quality.score(F.col("text"), fit_quality(docs, read(spark, data_dir, "labels")))
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int")))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector the five others of the largest quantised inner product."""
    vectors = read(spark, data_dir, "embeddings")
    return norm_search.top_products(vectors.where("vec_id % 50 = 0"), vectors, k=5, scale=256)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector the twenty nearest others that the index finds."""
    vectors = read(spark, data_dir, "embeddings")
    return graph_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to sentence pieces, decode it again, and give digests of both."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's first 2000 phrases of two or three words that belong together."""
    return collocations.collocations(read(spark, data_dir, "documents"))
