"""Order jobs over order_requests and the stored order_log / order_executions tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.orders import order_type_name as type_name_of, to_price as price_of
from tidepool.operators import orders as ops
from tidepool.operators import stored
from tidepool.plans.exchange import next_order_id, run_clock, run_order_batch
from tidepool.session import run_folder
from tidepool.sinks.keyed import KeyedTable
from tidepool.sinks.tables import write_batch, write_split
from tidepool.sources.tables import read_table


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_requests")


def order_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_log")


def executions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_executions")


def numbered(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests numbered 1, 2, ... in arrival order."""
    return ops.assign_order_ids(ops.valid_requests(ops.with_reject_reason(requests(spark, root))), 1)


# Row-level steps of the order job.

def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests with their reason, from the quarantine (``accepted=false``) stored beside the valid ones."""
    checked = ops.with_reject_reason(requests(spark, root)).withColumn("accepted", F.col("reason").isNull())
    return ops.rejected_requests(write_split(checked, f"{run_folder(spark, 'requests')}/requests", "accepted").where("NOT accepted"))


def resubmitted_orders(spark: SparkSession, root: str) -> DataFrame:
    return ops.resubmitted_orders(requests(spark, root))


def order_type_name(spark: SparkSession, root: str) -> DataFrame:
    r = requests(spark, root)
    return r.select("request_id", "order_type", type_name_of(F.col("order_type")).alias("order_type_name"))


def to_price(spark: SparkSession, root: str) -> DataFrame:
    r = requests(spark, root)
    return r.select("request_id", "execution_price", price_of(F.col("execution_price")).alias("price"))


def stamp_time(spark: SparkSession, root: str, clock: dt.datetime | None = None) -> DataFrame:
    """Every request stamped with one clock value supplied by the caller (the current time by default)."""
    stamp = F.lit(clock).cast("timestamp") if clock is not None else run_clock()
    return requests(spark, root).select("request_id", stamp.alias("stamped_at"))


def assign_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return numbered(spark, root).select("order_id", "request_id", "received_at")


def to_order_log(spark: SparkSession, root: str) -> DataFrame:
    return ops.to_order_log(numbered(spark, root))


def to_execution_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.to_execution_requests(numbered(spark, root))


def split_fills(spark: SparkSession, root: str) -> DataFrame:
    return ops.split_fills(ops.to_execution_requests(numbered(spark, root)), run_clock())


def flatten_fills(spark: SparkSession, root: str) -> DataFrame:
    return ops.flatten_fills(ops.split_fills(ops.to_execution_requests(numbered(spark, root)), run_clock()))


def assign_execution_ids(spark: SparkSession, root: str) -> DataFrame:
    fills = ops.flat_fills(ops.to_execution_requests(numbered(spark, root)), run_clock())
    return ops.assign_execution_ids(fills).select("order_id", "fill_no", "execution_id")


# Stored tables written by the order job.

def write_order_log(spark: SparkSession, root: str) -> DataFrame:
    """Order-log rows written as batch 0, written again as a replay, and read back."""
    table = f"{run_folder(spark, 'order-log')}/order_log"
    rows = ops.to_order_log(numbered(spark, root))
    write_batch(rows, table, 0)
    write_batch(rows, table, 0)
    return spark.read.parquet(table).drop("batch_id")


def write_executions(spark: SparkSession, root: str) -> DataFrame:
    table = f"{run_folder(spark, 'executions')}/executions"
    fills = ops.flat_fills(ops.to_execution_requests(numbered(spark, root)), run_clock())
    rows = ops.to_executions(fills)
    write_batch(rows, table, 0)
    write_batch(rows, table, 0)
    return spark.read.parquet(table).drop("batch_id")


def order_processing(spark: SparkSession, root: str) -> DataFrame:
    """The whole order job; returns the new order-log rows (quarantine and executions stored beside them)."""
    run = run_order_batch(requests(spark, root), run_folder(spark, "orders"), next_order_id(order_log(spark, root)))
    return run.batch(spark, "order_log")


def order_fill_count(spark: SparkSession, root: str) -> DataFrame:
    run = run_order_batch(
        requests(spark, root), run_folder(spark, "orders"), next_order_id(order_log(spark, root)), fills="count"
    )
    orders = run.batch(spark, "order_log").agg(F.count(F.lit(1)).alias("orders"))
    return orders.crossJoin(run.batch(spark, "fill_count")).select("orders", "fills")


def order_execution_feed(spark: SparkSession, root: str) -> DataFrame:
    run = run_order_batch(
        requests(spark, root), run_folder(spark, "orders"), next_order_id(order_log(spark, root)), fills="feed"
    )
    return run.batch(spark, "fill_feed")


def order_traded_quantity(spark: SparkSession, root: str) -> DataFrame:
    run = run_order_batch(requests(spark, root), run_folder(spark, "orders"), next_order_id(order_log(spark, root)))
    return stored.traded_quantity(run.batch(spark, "executions"))


def order_processing_pooled(spark: SparkSession, root: str) -> DataFrame:
    run = run_order_batch(
        requests(spark, root), run_folder(spark, "orders"), next_order_id(order_log(spark, root)), fills="pooled"
    )
    return run.batch(spark, "executions").select("order_id", "fill_no", "quantity", "writer")


def write_balanced(spark: SparkSession, root: str, writers: int = 5) -> DataFrame:
    run = run_order_batch(requests(spark, root), run_folder(spark, "orders"), 1, fills="pooled", writers=writers)
    return run.batch(spark, "executions").groupBy("writer").agg(F.count(F.lit(1)).alias("rows"))


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Both branches fed from one pass over the numbered orders; returns the rows each stored."""
    run = run_order_batch(requests(spark, root), run_folder(spark, "orders"), 1, fills="pooled")
    orders_rows = run.batch(spark, "order_log").agg(F.lit("order_log").alias("branch"), F.count(F.lit(1)).alias("rows"))
    fill_rows = run.batch(spark, "executions").agg(F.lit("fills").alias("branch"), F.count(F.lit(1)).alias("rows"))
    return orders_rows.unionByName(fill_rows)


def order_stage_metrics(spark: SparkSession, root: str) -> DataFrame:
    run = run_order_batch(requests(spark, root), run_folder(spark, "orders"), 1, fills="count")
    return run.batch(spark, "stage_counts")


def take_orders(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Admit the first ``n`` valid requests in arrival order (a distributed top-n) and store them."""
    valid = ops.valid_requests(ops.with_reject_reason(requests(spark, root)))
    order = [F.col("received_at"), F.col("request_id")]
    first = valid.orderBy(*order).limit(n)
    admitted = first.withColumn("order_id", F.row_number().over(Window.orderBy(*order)).cast("long"))
    table = f"{run_folder(spark, 'take-orders')}/order_log"
    write_batch(ops.to_order_log(admitted), table, 0)
    return spark.read.parquet(table).drop("batch_id")


def upsert_order_log(spark: SparkSession, root: str) -> DataFrame:
    """Merge a run's new order-log rows into (a copy of) the stored log by order_id, twice."""
    folder = run_folder(spark, "upsert")
    log = order_log(spark, root)
    table = KeyedTable(spark, f"{folder}/order_log", log.schema, "order_id", ordered=True)
    table.upsert(log, 0)
    run = run_order_batch(requests(spark, root), f"{folder}/run", next_order_id(log))
    for version in (1, 2):
        table.upsert(run.batch(spark, "order_log"), version)
    return table.read().select(*ops.ORDER_LOG_COLUMNS)


def merge_executions(spark: SparkSession, root: str) -> DataFrame:
    """Merge a run's executions (keys above the stored maximum) into (a copy of) the stored table, twice."""
    folder = run_folder(spark, "merge-executions")
    fills = executions(spark, root)
    table = KeyedTable(spark, f"{folder}/executions", fills.schema, "execution_id", ordered=True)
    table.upsert(fills, 0)
    base = int(fills.agg(F.max("execution_id")).first()[0] or 0)
    run = run_order_batch(requests(spark, root), f"{folder}/run", next_order_id(order_log(spark, root)), execution_base=base)
    for version in (1, 2):
        table.upsert(run.batch(spark, "executions"), version)
    return table.read()


def repair_executions(spark: SparkSession, root: str) -> DataFrame:
    """The stored fills after a repair; removed ones lie in the quarantine beside it (``judged/kept=false``)."""
    return stored.repair_executions(order_log(spark, root), executions(spark, root), run_folder(spark, "repair"), run_clock())


# Integer snippets.

def filter_even(spark: SparkSession, root: str) -> DataFrame:
    q = F.col("quantity")
    return requests(spark, root).where(q.isNotNull() & (q % 2 == 0)).select("request_id", "quantity")


def even_sum(spark: SparkSession, root: str) -> DataFrame:
    evens = filter_even(spark, root)
    return evens.agg(
        F.count(F.lit(1)).alias("even_count"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("even_sum")
    )


def sum_values(spark: SparkSession, root: str) -> DataFrame:
    return order_log(spark, root).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total"))


# Checks over the stored tables.

def incomplete_orders(spark: SparkSession, root: str) -> DataFrame:
    return stored.incomplete_orders(order_log(spark, root), executions(spark, root))


def orphan_executions(spark: SparkSession, root: str) -> DataFrame:
    return stored.orphan_executions(order_log(spark, root), executions(spark, root))


def order_id_gaps(spark: SparkSession, root: str) -> DataFrame:
    return stored.order_id_gaps(order_log(spark, root))


def order_fill_status(spark: SparkSession, root: str) -> DataFrame:
    return stored.order_fill_status(order_log(spark, root), executions(spark, root))


def traded_quantity_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return stored.traded_quantity_by_symbol(order_log(spark, root), executions(spark, root))


def symbol_price_bars(spark: SparkSession, root: str) -> DataFrame:
    return stored.symbol_price_bars(order_log(spark, root), executions(spark, root))


def order_market_price(spark: SparkSession, root: str) -> DataFrame:
    """Each logged order's price against the last trade of its symbol before it."""
    return stored.order_market_price(order_log(spark, root), executions(spark, root))


def order_totals_by_user(spark: SparkSession, root: str) -> DataFrame:
    return stored.order_totals_by_user(order_log(spark, root), executions(spark, root))


def traded_quantity(spark: SparkSession, root: str) -> DataFrame:
    return stored.traded_quantity(executions(spark, root))


def total_fill_count(spark: SparkSession, root: str) -> DataFrame:
    return stored.total_fill_count(executions(spark, root))


def fills_per_order(spark: SparkSession, root: str) -> DataFrame:
    return stored.fills_per_order(executions(spark, root))


def replayed_executions(spark: SparkSession, root: str) -> DataFrame:
    return stored.replayed_executions(executions(spark, root))


def traded_quantity_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return stored.traded_quantity_deduplicated(executions(spark, root))


def order_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol of valid requests: how long after creation orders reach the gateway (seconds).

    Requests without a creation time are left out. Percentiles are approximate (bounded memory).
    """
    valid = ops.valid_requests(ops.with_reject_reason(requests(spark, root))).where(F.col("execution_date").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("execution_date")) / 1e6
    return valid.select("symbol", lag.alias("lag")).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("lag").alias("min_lag"),
        F.percentile_approx("lag", 0.5, 10000).alias("p50_lag"),
        F.percentile_approx("lag", 0.99, 10000).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") >= 60, 1)).alias("late_requests"),
    )
