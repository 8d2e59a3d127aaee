"""Tables kept by key: merges that are repeated, cut off, or grow the table, and rows that must stay as they are."""

import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from helpers import as_bag, spark_bag
from tidepool.sinks.keyed import KeyedTable

COUNTS = StructType([StructField("key", LongType()), StructField("n", LongType())])
NAMES = StructType([StructField("id", LongType()), StructField("name", StringType())])


def sums(rows):
    return rows.groupBy("key").sum("n").withColumnRenamed("sum(n)", "n")


def test_a_merge_counts_once_and_rewrites_what_it_changes(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/counts", COUNTS, "key", range_rows=30)
    assert table.read().collect() == [] and table.version() == -1
    table.merge(spark.createDataFrame([(i, 1) for i in range(100)], COUNTS), 0, sums)
    before = table.ranges()[1]
    assert len(before) > 3 and max(r.rows for r in before) <= 30
    one = spark.createDataFrame([(5, 1)], COUNTS)
    assert table.merge(one, 1, sums) and not table.merge(one, 1, sums) and not table.merge(one, 0, sums)
    assert {r.key: r.n for r in table.read().collect()} == {i: 1 + (i == 5) for i in range(100)}
    assert len(set(table.ranges()[1]) - set(before)) == 1
    assert table.merge(one.limit(0), 2, sums) and table.read().count() == 100


def test_a_merge_that_is_cut_off_changes_nothing(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/counts", COUNTS, "key")
    table.merge(spark.createDataFrame([(1, 1), (2, 1)], COUNTS), 0, sums)

    def broken(rows):
        sums(rows).write.parquet(f"{scratch}/counts/rows/1/whole")  # written in part, then lost
        raise RuntimeError("stopped while merging")

    with pytest.raises(RuntimeError):
        table.merge(spark.createDataFrame([(1, 5)], COUNTS), 1, broken)
    assert {r.key: r.n for r in table.read().collect()} == {1: 1, 2: 1}
    table.merge(spark.createDataFrame([(1, 5)], COUNTS), 1, sums)
    assert {r.key: r.n for r in table.read().collect()} == {1: 6, 2: 1}


def test_new_keys_touch_the_last_range_only(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/log", NAMES, "id", ordered=True, range_rows=50)
    table.upsert(spark.createDataFrame([(i, "old") for i in range(400)], NAMES), 0)
    before = table.ranges()[1]
    table.upsert(spark.createDataFrame([(i, "new") for i in range(400, 410)], NAMES), 1)
    after = table.ranges()[1]
    assert len(before) >= 8 and after[:-1] == before[:-1] and after[-1].rows == before[-1].rows + 10


def test_random_upserts_equal_a_dictionary(spark, scratch):
    # Made-up rows, among them stored ones with a repeated or a null key, which stay as they are until a new row has their key.
    pick = random.Random(8)
    rows = [(i, f"a{i}") for i in range(-40, 40)] + [(7, "again"), (None, "lost"), (None, "lost")]
    table = KeyedTable(spark, f"{scratch}/t", NAMES, "id", ordered=True, range_rows=16)
    table.upsert(spark.createDataFrame(rows, NAMES), 0)
    assert spark_bag(table.read()) == as_bag(rows)
    for version in range(1, 5):
        new = {pick.randrange(-60, 90): f"v{version}" for _ in range(25)}
        rows = [row for row in rows if row[0] not in new] + list(new.items())
        table.upsert(spark.createDataFrame(list(new.items()), NAMES), version)
        assert spark_bag(table.read()) == as_bag(rows)
        ranges = table.ranges()[1]
        assert len({r.start for r in ranges}) == len(ranges) and sum(r.rows for r in ranges) == len(rows)
