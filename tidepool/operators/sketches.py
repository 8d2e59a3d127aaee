"""Bounded-memory summaries of word streams: frequent words and distinct counts.

Frequent words use Misra-Gries summaries with ``k`` counters. A summary of ``N`` occurrences
under-counts any word by at most ``N / (k + 1)`` and never over-counts, and two summaries merge
into one with the same guarantee (add the counters, subtract the (k+1)-th largest, keep the
positive ones). Each task folds its words into one summary batch by batch, so its state is ``k``
counters plus one Arrow batch; summaries then merge up a tree with as many levels as their number needs, so no task ever holds
more than ``fan_in * k`` counters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.words import top_counts
from tidepool.session import run_folder

_SUMMARY_SCHEMA = "word string, count long"

# The per-task functions travel to executors by value, so executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_summaries(words: pd.Series, counts: pd.Series, k: int) -> pd.DataFrame:
    """Merge weighted words into a Misra-Gries summary of at most ``k`` counters."""
    summed = counts.groupby(words, sort=False).sum()
    if len(summed) > k:
        cut = summed.nlargest(k + 1).iloc[-1]
        summed = summed - cut
        summed = summed[summed > 0]
    return pd.DataFrame({"word": summed.index.astype(object), "count": summed.to_numpy(dtype="int64")})


def _fold_partition(k: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({"word": pd.Series([], dtype=object), "count": pd.Series([], dtype="int64")})
        for batch in batches:
            words = pd.concat([summary["word"], batch["word"]], ignore_index=True)
            counts = pd.concat([summary["count"], batch["count"]], ignore_index=True)
            summary = merge_summaries(words, counts, k)
        yield summary

    return fold


def merge_tree(summaries: DataFrame, k: int, fan_in: int = 32) -> DataFrame:
    """One summary of at most ``k`` counters from those that each partition of ``summaries`` (word, count) holds.

    Each level merges ``fan_in`` summaries at a time, until one is left.
    """
    spark = summaries.sparkSession
    folder = run_folder(spark, "summaries")
    summaries.withColumn("part", F.spark_partition_id().cast("long")).write.parquet(folder)
    merged = spark.read.schema(f"{_SUMMARY_SCHEMA}, part long").parquet(folder)
    left = (merged.agg(F.max("part")).first()[0] or 0) + 1

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return merge_summaries(group["word"], group["count"], k).assign(part=key[0])

    while left > 1:
        merged = merged.withColumn("part", F.floor(F.col("part") / fan_in)).groupBy("part").applyInPandas(merge, merged.schema)
        left = -(-left // fan_in)
    return merged.select("word", "count")


def frequent_words(words: DataFrame, k: int = 500, fan_in: int = 32) -> DataFrame:
    """Misra-Gries summary (``word``, ``count``) of the ``word`` column, at most ``k`` rows.

    Every word occurring more than N/(k+1) times is present, and each count lies within
    N/(k+1) below the true count.
    """
    weighted = words.select("word", F.lit(1).cast("long").alias("count"))
    return merge_tree(weighted.mapInPandas(_fold_partition(k), _SUMMARY_SCHEMA), k, fan_in)


def approx_top_words(words: DataFrame, k: int = 500) -> DataFrame:
    """At most ``k`` frequent words ranked by estimated count, then word."""
    return top_counts(frequent_words(words, k), k)


def approx_distinct(words: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """One row: HyperLogLog++ estimate of the number of distinct words (bounded state per task)."""
    return words.agg(F.approx_count_distinct("word", rsd=relative_sd).cast("double").alias("distinct_words"))
