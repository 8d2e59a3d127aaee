"""Values carried forward through ordered rows, in several ranges."""

import random

from pyspark.sql import functions as F

from tidepool.operators.sequence import latest_before


def test_latest_value_before_each_row(spark):
    # One key has most rows, values are often missing, and some keys have none.
    pick = random.Random(5)
    rows = [(at, pick.choice("aaaaaabcd"), pick.choice([None, None, at])) for at in range(500)]
    rows = [(at, key, None if key == "d" else value) for at, key, value in rows]
    latest, expected = {}, []
    for at, key, value in rows:
        expected.append((at, latest.get(key)))
        latest[key] = latest.get(key) if value is None else value
    df = spark.createDataFrame(pick.sample(rows, len(rows)), "at int, key string, value int")
    for buckets in (1, 7):
        found = latest_before(df, ["key"], [F.col("at")], F.col("value"), "latest", buckets)
        assert sorted((r.at, r.latest) for r in found.collect()) == expected
    alone = latest_before(df, [], [F.col("at")], F.col("at"), "latest", 7)
    assert sorted((r.at, r.latest) for r in alone.collect()) == [(at, at - 1 if at else None) for at in range(500)]
