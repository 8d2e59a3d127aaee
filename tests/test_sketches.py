"""Frequent-word summaries keep the Misra-Gries bound; distinct counts stay within 2%."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import SF
from tidepool.jobs import feed
from tidepool.operators.sketches import frequent_words, merge_summaries


def test_merge_keeps_at_most_k_counters():
    words = pd.Series(list("aaaabbbccd"))
    out = merge_summaries(words, pd.Series([1] * len(words)), 2)
    assert len(out) <= 2
    assert dict(zip(out.word, out["count"])) == {"a": 2, "b": 1}


@pytest.mark.parametrize("k,partitions", [(5, 3), (50, 8)])
def test_frequent_words_bound_against_exact_counts(spark, k, partitions):
    words = feed.posts(spark, SF).select(F.explode(F.split("text", " ")).alias("word")).repartition(partitions)
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    n = sum(exact.values())
    summary = {r.word: r["count"] for r in frequent_words(words, k, fan_in=2).collect()}
    assert len(summary) <= k
    for w, c in summary.items():
        assert exact[w] - n / (k + 1) <= c <= exact[w]
    for w, c in exact.items():
        if c > n / (k + 1):
            assert w in summary


def test_approx_distinct_within_two_percent(spark):
    exact = feed.distinct_words(spark, SF).collect()[0].distinct_words
    est = feed.approx_distinct_words(spark, SF).collect()[0].distinct_words
    assert abs(est - exact) <= 0.02 * exact
    top = feed.approx_top_vocabulary(spark, SF).collect()
    assert len(top) <= 500 and [r.rank for r in top] == list(range(1, len(top) + 1))
