"""Batch writes are idempotent, and pooled ones store each row once."""

from pyspark.sql import functions as F

from tidepool.sinks.tables import write_batch, write_pooled


def test_replayed_batch_replaces_its_rows(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    write_batch(df, f"{scratch}/t", 0)
    write_batch(df, f"{scratch}/t", 1)
    write_batch(df, f"{scratch}/t", 1)
    assert spark.read.parquet(f"{scratch}/t").count() == 4


def test_pooled_write_sends_each_row_to_one_writer(spark, scratch):
    df = spark.range(1000).withColumn("fill_no", F.lit(0))
    write_pooled(df, f"{scratch}/p", [F.col("id"), F.col("fill_no")], writers=5)
    back = spark.read.parquet(f"{scratch}/p")
    assert back.count() == 1000 and back.select("id").distinct().count() == 1000
    assert {r.writer for r in back.select("writer").distinct().collect()} == set(range(5))


def test_a_pooled_writer_works_in_as_many_tasks_as_it_is_given(spark, scratch):
    write_pooled(spark.range(3000), f"{scratch}/p", [F.col("id")], writers=5, tasks=4)
    files = spark.read.parquet(f"{scratch}/p").groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("rows"), F.collect_set("writer").alias("writers")).collect()
    assert len(files) == 20 and sum(f.rows for f in files) == 3000 and max(f.rows for f in files) < 300
    assert sorted(w for f in files for w in f.writers) == sorted([*range(5)] * 4)
