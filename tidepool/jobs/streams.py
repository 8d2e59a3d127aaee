"""Streaming jobs run to completion over the tables (``availableNow``), returning what they stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.exchange import next_order_id
from tidepool.session import run_folder
from tidepool.sources.tables import read_table, read_table_stream
from tidepool.streaming import feed as live
from tidepool.streaming import orders as live_orders

#: How much a micro-batch takes in: enough for its fixed costs not to count.
BATCH_BYTES = 1 << 30

_ONCE = {"availableNow": True}


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_tweet_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines streamed with their declared schema into a file table, exactly once."""
    folder = run_folder(spark, "tweet-stream")
    stream = read_table_stream(spark, root, "tweet_lines", max_bytes_per_trigger=BATCH_BYTES)
    _await(live.start_landing(stream, f"{folder}/lines", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/lines")


def _running_top(spark: SparkSession, root: str, unit: str) -> DataFrame:
    folder = run_folder(spark, f"running-{unit}")
    lines = read_table_stream(spark, root, "tweet_lines", max_bytes_per_trigger=BATCH_BYTES)
    quarantine = live.start_quarantine(lines, folder, f"{folder}/checkpoint", _ONCE)
    board = live.start_running_top(lines, folder, f"{folder}/checkpoint", unit=unit)
    _await(board)
    _await(quarantine)
    return live.final_board(spark, folder)


def running_top_words(spark: SparkSession, root: str) -> DataFrame:
    return _running_top(spark, root, "word")


def running_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return _running_top(spark, root, "hashtag")


def resume_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every word's count, kept by a checkpointed stream that a restart resumes."""
    folder = run_folder(spark, "word-counts")
    lines = read_table_stream(spark, root, "tweet_lines", max_bytes_per_trigger=BATCH_BYTES)
    _await(live.start_word_counts(lines, folder, f"{folder}/checkpoint"))
    return live.word_count_table(spark, folder).read()


def read_order_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "order-stream")
    stream = read_table_stream(spark, root, "order_requests", max_bytes_per_trigger=BATCH_BYTES)
    _await(live.start_landing(stream, f"{folder}/requests", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/requests")


def _order_stream(spark: SparkSession, root: str, fills: str) -> str:
    folder = run_folder(spark, "order-stream-job")
    first = next_order_id(read_table(spark, root, "order_log"))
    stream = read_table_stream(spark, root, "order_requests", max_bytes_per_trigger=BATCH_BYTES)
    _await(live_orders.start_order_stream(stream, folder, f"{folder}/checkpoint", first, fills=fills))
    return folder


def order_stream_processing(spark: SparkSession, root: str) -> DataFrame:
    folder = _order_stream(spark, root, "store")
    return spark.read.parquet(f"{folder}/order_log").drop("batch_id")


def order_fill_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """The fill-counting order job over a bounded stream, run to completion; a failed batch raises."""
    folder = _order_stream(spark, root, "count")
    orders = spark.read.parquet(f"{folder}/order_log").agg(F.count(F.lit(1)).alias("orders"))
    fills = spark.read.parquet(f"{folder}/fill_count").agg(F.coalesce(F.sum("fills"), F.lit(0)).alias("fills"))
    return orders.crossJoin(fills).select("orders", F.col("fills").cast("bigint"))


def running_traded_quantity(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "running-totals")
    stream = read_table_stream(spark, root, "order_executions", max_bytes_per_trigger=BATCH_BYTES)
    _await(live_orders.start_running_totals(stream, folder, f"{folder}/checkpoint"))
    totals = spark.read.parquet(f"{folder}/totals")
    last = totals.agg(F.max("batch_id")).collect()[0][0]
    return totals.where(F.col("batch_id") == last).select("fills", "traded_quantity")


def trader_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each trader's sessions of order requests, kept by a checkpointed stream."""
    folder = run_folder(spark, "sessions")
    stream = read_table_stream(spark, root, "order_requests", max_bytes_per_trigger=BATCH_BYTES)
    _await(live_orders.start_sessions(stream, folder, f"{folder}/checkpoint"))
    return live_orders.latest_sessions(spark, folder)


def trade_tape(spark: SparkSession, root: str) -> DataFrame:
    """Every stored fill with its order's symbol and price, joined as both tables are streamed."""
    folder = run_folder(spark, "trade-tape")
    log, fills = (read_table_stream(spark, root, name, max_bytes_per_trigger=BATCH_BYTES) for name in ("order_log", "order_executions"))
    _await(live_orders.start_trade_tape(log, fills, folder, f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/trades")


def merge_streams(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "merged")
    samples = read_table_stream(spark, root, "tick_samples")
    statuses = read_table_stream(spark, root, "status_messages")
    query = (
        live_orders.merged_kinds(samples, statuses)
        .writeStream.format("parquet")
        .option("path", f"{folder}/merged")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**_ONCE)
        .start()
    )
    _await(query)
    return spark.read.parquet(f"{folder}/merged")
