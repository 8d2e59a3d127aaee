"""The operators of this package applied to whole tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    alignment, decontamination, exact_dedup, near_dedup, nearest, quality, ranking, sharding, suffix_dedup, token_counts, token_files, warc,
)
from tidepool.session import run_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the longest of its equals after deleting white space, which stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"), run_folder(spark, "exact-index"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, with each row's place in its shard."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    placed = sharding.shard_by_bytes(docs, run_folder(spark, "shards"), 40)
    return placed.select(
        "doc_id", sharding.row_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), limit=512)


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token-id files, read back: each one's place in the token stream, length and checksum."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), folder, end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages as WARC records, normalised to one gzip member each and read back by offset."""
    folder = run_folder(spark, "warc")
    archives = warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_records(warc.normalise(archives, folder)).drop("url", "payload")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 % or more, one of each marked as kept."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), run_folder(spark, "near-duplicates"), words=2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score from 0 to 1 for every document, learned from the labelled ones."""
    return quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"), run_folder(spark, "quality"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark item with few edits."""
    return decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when every 50-byte string that also starts in an earlier one goes."""
    found = suffix_dedup.remove_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors, by inner product, of every 50th embedding."""
    vectors = table(spark, root, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), run_folder(spark, "nearest"))


def linked_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document."""
    return alignment.linked_tokens(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), run_folder(spark, "aligned"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item by their shared terms."""
    return ranking.ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), run_folder(spark, "ranking"))
