"""Order operators: an order sent twice, edge cases, and gapless numbering under any partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import SF, spark_bag
from tidepool.functions.orders import to_price
from tidepool.jobs import orders as jobs
from tidepool.operators import orders as ops
from tidepool.operators.stored import order_id_gaps
from tidepool.plans.exchange import run_order_batch
from tidepool.sources.tables import ORDER_REQUESTS

T0 = dt.datetime(2026, 10, 5, 12, 0, 0)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_REQUESTS)


def req(request_id, seconds, order_type=0, price=10.0, symbol="IBM", user=7, quantity=300):
    return (request_id, T0 + dt.timedelta(seconds=seconds), T0, order_type, price, symbol, user, quantity)


def test_same_order_twice_gets_two_ids_and_three_fills_each(spark, scratch):
    rows = [req(1, 0), req(2, 1)]
    rows[1] = (2,) + rows[0][1:]  # identical order under a new request id, same arrival time
    run = run_order_batch(requests_df(spark, rows), scratch, first_id=1)
    logged = sorted(r.order_id for r in run.batch(spark, "order_log").collect())
    assert logged == [1, 2]
    fills = run.batch(spark, "executions").groupBy("order_id").count().collect()
    assert sorted((r.order_id, r["count"]) for r in fills) == [(1, 3), (2, 3)]


def test_rejects_and_edge_quantities(spark):
    rows = [
        req(1, 0, quantity=2),
        req(2, 1, quantity=3),
        req(3, 2, order_type=5),
        req(4, 3, order_type=None),
        req(5, 4, price=1000.0),
        req(6, 5, price=None),
        req(7, 6, symbol="ABCDEFGHIJK"),
        req(8, 7, symbol=" goog "),
        req(9, 8, quantity=None),
    ]
    checked = ops.with_reject_reason(requests_df(spark, rows))
    got = {r.request_id: r.reason for r in checked.collect()}
    assert got == {1: "bad_quantity", 2: None, 3: "bad_order_type", 4: "bad_order_type", 5: "bad_price",
                   6: None, 7: "bad_symbol", 8: None, 9: "bad_quantity"}
    fills = ops.flat_fills(ops.assign_order_ids(ops.valid_requests(checked)).where("request_id = 2"))
    assert [r.quantity for r in fills.collect()] == [0, 0, 0]


@pytest.mark.parametrize("price,expected", [
    (99.995, "100.00"), (1.005, "1.01"), (0.015, "0.02"), (12.345, "12.35"), (28.3068, "28.31"),
    (999.995, None), (1000.0, None), (-0.005, "-0.01"), (None, None),
])
def test_price_rounding(spark, price, expected):
    df = spark.createDataFrame([(price,)], "p double")
    got = df.select(to_price(F.col("p")).alias("x")).collect()[0].x
    assert (str(got) if got is not None else None) == expected


def test_fill_sizes_are_in_range_and_repeatable(spark):
    numbered = jobs.numbered(spark, SF)
    clock = F.lit(T0).cast("timestamp")
    first = ops.flat_fills(ops.to_execution_requests(numbered), clock)
    second = ops.flatten_fills(ops.split_fills(ops.to_execution_requests(numbered), clock))
    joined = first.join(numbered.select("order_id", F.col("quantity").alias("ordered")), "order_id")
    bad = joined.where((F.col("quantity") < 0) | (F.col("quantity") >= F.floor(F.col("ordered") / 3)))
    assert bad.count() == 0
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    one = [r.quantity for r in ops.flat_fills(spark.createDataFrame([(1, 184)], "order_id long, quantity int")).collect()]
    assert one == [36, 3, 37]


@pytest.mark.parametrize("partitions", [1, 7, 13])
def test_numbering_is_gapless_under_any_partitioning(spark, partitions):
    valid = ops.valid_requests(ops.with_reject_reason(jobs.requests(spark, SF))).repartition(partitions)
    ids = [r.order_id for r in ops.assign_order_ids(valid, 101).select("order_id").collect()]
    assert sorted(ids) == list(range(101, 101 + len(ids)))
    again = ops.assign_order_ids(valid, 101).select("order_id", "request_id").collect()
    first = ops.assign_order_ids(valid, 101).select("order_id", "request_id").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_stored_orders_precede_their_fills(spark):
    run_dir = jobs.order_processing(spark, SF)
    assert run_dir.count() > 0
    ids = [r.order_id for r in run_dir.select("order_id").collect()]
    m = jobs.order_log(spark, SF).agg(F.max("order_id")).collect()[0][0]
    assert sorted(ids) == list(range(m + 1, m + 1 + len(ids)))


def test_pooled_writers_take_each_fill_once(spark):
    rows = jobs.order_processing_pooled(spark, SF)
    assert rows.count() == rows.select("order_id", "fill_no").distinct().count()
    assert {r.writer for r in rows.select("writer").distinct().collect()} <= set(range(5))
    balanced = jobs.write_balanced(spark, SF).collect()
    assert sum(r.rows for r in balanced) == rows.count()


def test_merge_executions_keys_follow_stored_maximum(spark):
    merged = jobs.merge_executions(spark, SF)
    stored = jobs.executions(spark, SF)
    top = stored.agg(F.max("execution_id")).collect()[0][0]
    new = merged.where(F.col("execution_id") > top)
    n_new = new.count()
    assert merged.count() == stored.count() + n_new
    assert spark_bag(merged.where(F.col("execution_id") <= top)) == spark_bag(stored.select(merged.columns))
    assert sorted(r.execution_id for r in new.collect()) == list(range(top + 1, top + 1 + n_new))


def test_traded_quantity_law(spark):
    traded = jobs.order_traded_quantity(spark, SF).collect()[0].traded_quantity
    valid = ops.valid_requests(ops.with_reject_reason(jobs.requests(spark, SF)))
    bound = valid.agg(F.sum(3 * (F.floor(F.col("quantity") / 3) - 1))).collect()[0][0]
    assert 0 <= traded <= bound


def test_stamp_time_uses_the_supplied_clock(spark):
    clock = dt.datetime(2026, 10, 19, 8, 30)
    rows = jobs.stamp_time(spark, SF, clock).collect()
    assert rows and {r.stamped_at for r in rows} == {clock}
    assert len(rows) == jobs.requests(spark, SF).count()


def test_written_executions_read_back_as_computed(spark):
    stored = jobs.write_executions(spark, SF)
    n = jobs.numbered(spark, SF).count()
    assert stored.count() == 3 * n
    assert stored.select("execution_id").distinct().count() == 3 * n
    computed = ops.to_executions(ops.flat_fills(ops.to_execution_requests(jobs.numbered(spark, SF)))).drop("execution_date")
    assert sorted(map(tuple, stored.drop("execution_date").collect())) == sorted(map(tuple, computed.collect()))


def test_fill_feed_has_three_rows_per_new_order(spark):
    feed_rows = jobs.order_execution_feed(spark, SF)
    per_order = feed_rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.collect_set("fill_no").alias("f"))
    assert per_order.where((F.col("n") != 3) | (F.size("f") != 3)).count() == 0
    assert per_order.count() == jobs.numbered(spark, SF).count()


def test_order_latency_against_exact_values(spark):
    rows = {r.symbol: r for r in jobs.order_latency(spark, SF).collect()}
    valid = ops.valid_requests(ops.with_reject_reason(jobs.requests(spark, SF))).where(F.col("execution_date").isNotNull())
    exact = valid.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.min((F.unix_micros("received_at") - F.unix_micros("execution_date")) / 1e6).alias("lo"),
        F.max((F.unix_micros("received_at") - F.unix_micros("execution_date")) / 1e6).alias("hi"),
    ).collect()
    for e in exact:
        r = rows[e.symbol]
        assert (r.requests, r.min_lag, r.max_lag) == (e.n, e.lo, e.hi)
        assert r.min_lag <= r.p50_lag <= r.p99_lag <= r.max_lag


def test_numbering_splits_a_hot_leading_key(spark):
    from tidepool.operators.sequence import number_rows

    # Made-up rows: a third share one timestamp, the rest are spread out.
    hot = [(T0, i) for i in range(3000)]
    rest = [(T0 + dt.timedelta(seconds=i + 1), 10_000 + i) for i in range(6000)]
    df = spark.createDataFrame(hot + rest, "received_at timestamp, request_id long").repartition(5)
    numbered = number_rows(df, [F.col("received_at"), F.col("request_id")], "n", num_buckets=12)
    rows = sorted(numbered.collect(), key=lambda r: r.n)
    assert [r.n for r in rows] == list(range(1, 9001))
    assert [(r.received_at, r.request_id) for r in rows] == sorted(hot + rest)


def test_order_jobs_accept_empty_tables(spark, scratch):
    for name in ("order_requests", "order_log", "order_executions"):
        spark.read.parquet(f"{SF}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert sorted(map(tuple, jobs.fan_out(spark, scratch).collect())) == [("fills", 0), ("order_log", 0)]
    for job in (jobs.write_balanced, jobs.order_processing_pooled, jobs.upsert_order_log, jobs.merge_executions):
        assert job(spark, scratch).collect() == []


def test_id_gaps_inside_and_between_blocks(spark):
    log = spark.createDataFrame([(i,) for i in (1, 2, 5, 6, 7, 20, 21, 24)], "order_id long")
    for block_size in (1, 3, 100):
        got = sorted(tuple(r) for r in order_id_gaps(log, block_size).collect())
        assert got == [(3, 4, 2), (8, 19, 12), (22, 23, 2)]
    assert order_id_gaps(log.where("order_id < 0")).count() == 0
