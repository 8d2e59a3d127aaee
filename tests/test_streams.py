"""Streams over several micro-batches equal the batch jobs, also after a failure and a restart."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from helpers import SF, as_bag, spark_bag
from tidepool.jobs import feed, orders, streams
from tidepool.sources.tables import ORDER_REQUESTS, TWEET_LINES, read_table, read_table_stream
from tidepool.streaming import feed as live
from tidepool.streaming import orders as live_orders


def split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` parquet files in ``order_col`` order (one micro-batch each)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:02d}"))
    return [os.path.join(folder, f"part{p:02d}") for p in range(1, parts + 1)]


def stream_of(spark, folder, schema):
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def run(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def test_running_top_words_over_batches_equals_batch_job(spark, scratch):
    split_into_files(read_table(spark, SF, "tweet_lines"), f"{scratch}/in", 4, "line_id")
    lines = stream_of(spark, f"{scratch}/in", TWEET_LINES)
    run(live.start_running_top(lines, f"{scratch}/out", f"{scratch}/ck", show=False))
    boards = spark.read.parquet(f"{scratch}/out/leaderboards")
    assert boards.select("batch_id").distinct().count() == 4
    assert spark_bag(live.final_board(spark, f"{scratch}/out")) == spark_bag(feed.trending_words(spark, SF))
    history = sorted(boards.collect(), key=lambda r: r.batch_id)
    last_seen = {}
    for r in history:
        assert r["count"] >= last_seen.get(r.word, 0)
        last_seen[r.word] = r["count"]


def test_batches_follow_the_amount_of_data_not_the_number_of_files(spark, scratch):
    rows = read_table(spark, SF, "order_executions")
    rows.repartition(12).write.parquet(f"{scratch}/order_executions.parquet")
    size = sum(os.path.getsize(f.path) for f in os.scandir(f"{scratch}/order_executions.parquet") if f.name.endswith(".parquet"))
    for name, limit, batches in (("all", streams.BATCH_BYTES, {1}), ("third", size // 3, {3, 4})):
        stream = read_table_stream(spark, scratch, "order_executions", max_bytes_per_trigger=limit)
        run(live_orders.start_running_totals(stream, f"{scratch}/{name}", f"{scratch}/{name}-ck"))
        totals = spark.read.parquet(f"{scratch}/{name}/totals")
        assert totals.select("batch_id").distinct().count() in batches and totals.agg(F.max("fills")).first()[0] == rows.count()


@pytest.mark.parametrize("job", [
    streams.trade_tape,
    streams.trader_sessions,
    streams.resume_word_counts,
    streams.running_top_words,
    streams.running_top_hashtags,
    streams.order_stream_processing,
    streams.order_fill_count_stream,
])
def test_small_files_share_a_micro_batch(spark, scratch, monkeypatch, job):
    for name in ("tweet_lines", "order_requests", "order_log", "order_executions"):
        read_table(spark, SF, name).limit(500).repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    monkeypatch.setattr(streams, "run_folder", lambda spark, name: f"{scratch}/run")
    job(spark, scratch)
    batches = glob.glob(f"{scratch}/run/checkpoint/*/commits/[0-9]*")
    assert batches and {os.path.basename(batch) for batch in batches} == {"0"}


def failing(monkeypatch, owner, name, call):
    """Let ``owner.name`` do its work and then fail, the ``call``-th time it is called."""
    real, calls = getattr(owner, name), []

    def broken(*args, **kwargs):
        calls.append(1)
        out = real(*args, **kwargs)
        if len(calls) == call:
            raise RuntimeError("stopped in the middle of a batch")
        return out

    monkeypatch.setattr(owner, name, broken)


def test_word_counts_resume_after_a_failure(spark, scratch, monkeypatch):
    split_into_files(read_table(spark, SF, "tweet_lines"), f"{scratch}/in", 4, "line_id")
    failing(monkeypatch, live.KeyedTable, "merge", 3)
    with pytest.raises(StreamingQueryException):
        run(live.start_word_counts(stream_of(spark, f"{scratch}/in", TWEET_LINES), f"{scratch}/out", f"{scratch}/ck"))
    run(live.start_word_counts(stream_of(spark, f"{scratch}/in", TWEET_LINES), f"{scratch}/out", f"{scratch}/ck"))
    table = live.word_count_table(spark, f"{scratch}/out")
    uninterrupted = feed._trending(spark, SF, "word", "counts")
    assert spark_bag(table.read()) == spark_bag(uninterrupted) and table.version() == 3


def test_order_stream_restart_leaves_no_gap(spark, scratch, monkeypatch):
    split_into_files(read_table(spark, SF, "order_requests"), f"{scratch}/in", 3, "received_at")
    first = orders.order_log(spark, SF).agg(F.max("order_id")).collect()[0][0] + 1
    failing(monkeypatch, live_orders, "run_order_batch", 2)
    with pytest.raises(StreamingQueryException):
        run(live_orders.start_order_stream(stream_of(spark, f"{scratch}/in", ORDER_REQUESTS), f"{scratch}/out", f"{scratch}/ck", first))
    run(live_orders.start_order_stream(stream_of(spark, f"{scratch}/in", ORDER_REQUESTS), f"{scratch}/out", f"{scratch}/ck", first))
    stored = spark.read.parquet(f"{scratch}/out/order_log").drop("batch_id")
    ids = [r.order_id for r in stored.select("order_id").collect()]
    assert sorted(ids) == list(range(first, first + len(ids)))
    assert spark_bag(stored) == spark_bag(orders.order_processing(spark, SF))
    executions = spark.read.parquet(f"{scratch}/out/executions")
    assert executions.count() == 3 * len(ids)
    assert executions.select("execution_id").distinct().count() == 3 * len(ids)


def test_a_new_output_folder_reuses_no_order_id(spark, scratch):
    parts = split_into_files(read_table(spark, SF, "order_requests").limit(400), f"{scratch}/all", 2, "received_at")
    os.makedirs(f"{scratch}/in")
    for part, out in zip(parts, ("old", "new"), strict=True):
        os.rename(part, f"{scratch}/in/{os.path.basename(part)}")
        run(live_orders.start_order_stream(stream_of(spark, f"{scratch}/in", ORDER_REQUESTS), f"{scratch}/{out}", f"{scratch}/ck", 10 if out == "old" else 1))
    for table, key, start in (("order_log", "order_id", 10), ("executions", "execution_id", 1)):
        ids = [r[0] for out in ("old", "new") for r in spark.read.parquet(f"{scratch}/{out}/{table}").select(key).collect()]
        assert sorted(ids) == list(range(start, start + len(ids)))


def test_landing_restart_reads_every_line_once(spark, scratch):
    parts = split_into_files(read_table(spark, SF, "tweet_lines"), f"{scratch}/all", 4, "line_id")
    os.makedirs(f"{scratch}/in")
    for p in parts[:2]:
        os.rename(p, f"{scratch}/in/{os.path.basename(p)}")
    run(live.start_landing(stream_of(spark, f"{scratch}/in", TWEET_LINES), f"{scratch}/out", f"{scratch}/ck"))
    for p in parts[2:]:
        os.rename(p, f"{scratch}/in/{os.path.basename(p)}")
    run(live.start_landing(stream_of(spark, f"{scratch}/in", TWEET_LINES), f"{scratch}/out", f"{scratch}/ck"))
    assert spark_bag(spark.read.parquet(f"{scratch}/out")) == spark_bag(read_table(spark, SF, "tweet_lines"))


def test_running_totals_restart_counts_each_fill_once(spark, scratch):
    from tidepool.jobs import orders as order_jobs

    parts = split_into_files(read_table(spark, SF, "order_executions"), f"{scratch}/all", 3, "execution_id")
    os.makedirs(f"{scratch}/in")
    os.rename(parts[0], f"{scratch}/in/part01")
    from tidepool.sources.tables import ORDER_EXECUTIONS

    run(live_orders.start_running_totals(stream_of(spark, f"{scratch}/in", ORDER_EXECUTIONS), f"{scratch}/out", f"{scratch}/ck"))
    for p in parts[1:]:
        os.rename(p, f"{scratch}/in/{os.path.basename(p)}")
    run(live_orders.start_running_totals(stream_of(spark, f"{scratch}/in", ORDER_EXECUTIONS), f"{scratch}/out", f"{scratch}/ck"))
    totals = spark.read.parquet(f"{scratch}/out/totals")
    last = totals.agg(F.max("batch_id")).collect()[0][0]
    final = totals.where(F.col("batch_id") == last).select("fills", "traded_quantity").collect()[0]
    expected_fills = order_jobs.total_fill_count(spark, SF).collect()[0].fills
    expected_qty = order_jobs.traded_quantity(spark, SF).collect()[0].traded_quantity
    assert (final.fills, final.traded_quantity) == (expected_fills, expected_qty)
    assert totals.select("batch_id").distinct().count() == 3


def test_a_damaged_log_of_ids_stops_the_numbering(spark, scratch):
    assert live_orders.first_ids(spark, f"{scratch}/none", 3, 7) == (7, 7)
    os.makedirs(f"{scratch}/ids")
    with open(f"{scratch}/ids/part-0.parquet", "w") as file:
        file.write("made-up damaged file")
    with pytest.raises(Exception):
        live_orders.first_ids(spark, f"{scratch}/ids", 3)


def test_sessions_do_not_depend_on_batches_or_restarts(spark, scratch):
    # Made-up requests: pauses of exactly 30 minutes, redeliveries, ties and one busy trader, landed out of order.
    pick, at, rows = random.Random(4), {}, []
    for request in range(600):
        trader = pick.choice([1, 1, 1, 2, 3, None])
        pause = pick.choice([0, 60_000, 1_799_999, 1_800_000, 1_800_001, 4_000_000])
        at[trader] = at.get(trader, dt.datetime(2026, 10, 5)) + dt.timedelta(milliseconds=pause)
        rows.append((request, at[trader], None, 0, 1.0, "A", trader, 5))
    expected = []
    for trader in (1, 2, 3):
        for when in (r[1] for r in rows if r[6] == trader):
            if expected and expected[-1][0] == trader and when - expected[-1][2] <= dt.timedelta(minutes=30):
                expected[-1] = (trader, expected[-1][1], when, expected[-1][3] + 1)
            else:
                expected.append((trader, when, when, 1))
    landed = rows + pick.sample(rows, 80)
    pick.shuffle(landed)
    for part in range(3):
        spark.createDataFrame(landed[part::3], ORDER_REQUESTS).coalesce(1).write.parquet(f"{scratch}/all/part{part}")
    os.makedirs(f"{scratch}/in")
    os.rename(f"{scratch}/all/part0", f"{scratch}/in/part0")
    run(live_orders.start_sessions(stream_of(spark, f"{scratch}/in", ORDER_REQUESTS), f"{scratch}/out", f"{scratch}/ck"))
    for part in (1, 2):
        os.rename(f"{scratch}/all/part{part}", f"{scratch}/in/part{part}")
    run(live_orders.start_sessions(stream_of(spark, f"{scratch}/in", ORDER_REQUESTS), f"{scratch}/out", f"{scratch}/ck"))
    assert spark_bag(live_orders.latest_sessions(spark, f"{scratch}/out")) == as_bag(expected)
