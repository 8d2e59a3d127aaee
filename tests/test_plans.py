"""Plans stay on the JVM and number order rows over many ranges."""

import pytest
from pyspark.sql import functions as F

from helpers import SF
from tidepool.jobs import feed, orders
from tidepool.operators.sequence import number_rows
from tidepool.plans import exchange


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_counting_runs_without_python(spark):
    for job in (feed.word_counts, feed.top_words_by_lang, feed.hashtag_counts, feed.parse_tweets, feed.track_filter):
        plan = physical(job(spark, SF))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = physical(feed.word_counts(spark, SF))
    assert "ReadSchema: struct<raw:string>" in plan
    plan = physical(orders.filter_even(spark, SF))
    assert "PushedFilters: [IsNotNull(quantity)" in plan


def test_order_numbering_runs_over_many_ranges(spark):
    numbered = number_rows(spark.range(20_000).repartition(7), [F.desc("id")], "n", num_buckets=2000)
    assert numbered.where("n != 20000 - id").count() == 0 and numbered.count() == 20_000


@pytest.mark.parametrize("job", [
    orders.fan_out,
    orders.write_balanced,
    orders.order_processing_pooled,
])
def test_many_fills_are_written_by_many_tasks(spark, scratch, monkeypatch, job):
    monkeypatch.setattr(orders, "run_folder", lambda spark, name: f"{scratch}/run")
    monkeypatch.setattr(exchange, "FILLS_PER_TASK", 2000)
    job(spark, SF)
    fills = spark.read.parquet(f"{scratch}/run/executions")
    files = fills.groupBy(F.input_file_name()).agg(F.count("*").alias("rows"), F.countDistinct("writer").alias("writers")).collect()
    assert len(files) > 5 and max(f.rows for f in files) < 2500 and {f.writers for f in files} == {1}
