"""From raw documents to token ids: quality, exact and near copies, benchmark passages, then encoding.

Each stage takes ``(spark, docs, tables_dir)``, works on what the stage before kept, and returns the documents that stay,
with their own columns; the last returns their token ids. Rows with the same doc_id stay or go together, but of rows
repeated in full the exact-copy stage keeps one. Rows without a doc_id go in the first stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import decontamination, exact_dedup, near_dedup, pieces, quality
from tidepool.llm.queries import table, tokenizer
from tidepool.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts. Without any quality label there is nothing to learn from, and all stay."""
    labels = table(spark, root, "labels")
    if labels.where("quality IS NOT NULL").isEmpty():
        return docs
    scores = quality.quality_scores(docs, labels, run_folder(spark, "stage-quality"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The longest document of each group that is equal but for white space."""
    found = exact_dedup.exact_duplicates(docs, run_folder(spark, "stage-exact"))
    return docs.join(found.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word shingles."""
    found = near_dedup.near_duplicates(docs, run_folder(spark, "stage-near"), words=5)
    return docs.join(found.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    found = decontamination.find_passages(docs, table(spark, root, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id and SentencePiece ids of every document that is left."""
    return pieces.encode_texts(docs, tokenizer("piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("encoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs = table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
