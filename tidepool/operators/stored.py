"""Checks and totals over the stored order-log and execution tables.

A replayed fill is a row equal to another in (order_id, execution_date, quantity), nulls
matching nulls, under a larger execution_id. All totals aggregate with partial (map-side)
aggregation, so a trader or symbol holding a large share of rows is pre-summed in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.orders import fill_quantity
from tidepool.operators.sequence import latest_before, number_rows

FILL_IDENTITY = ("order_id", "execution_date", "quantity")


def with_original_id(executions: DataFrame) -> DataFrame:
    """Add ``original_execution_id``: the smallest execution_id among rows with the same fill values."""
    w = Window.partitionBy(*FILL_IDENTITY)
    return executions.withColumn("original_execution_id", F.min("execution_id").over(w))


def replayed_executions(executions: DataFrame) -> DataFrame:
    """One row per replayed copy: execution_id, order_id, original_execution_id."""
    tagged = with_original_id(executions)
    return tagged.where(F.col("execution_id") != F.col("original_execution_id")).select(
        "execution_id", "order_id", "original_execution_id"
    )


def deduplicated_executions(executions: DataFrame) -> DataFrame:
    """Stored fills with replayed copies dropped (the original of each group kept)."""
    tagged = with_original_id(executions)
    return tagged.where(F.col("execution_id") == F.col("original_execution_id")).drop("original_execution_id")


def fills_by_order(executions: DataFrame) -> DataFrame:
    """Per order: fills and the sum of their non-null quantities."""
    return executions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fills"), F.sum("quantity").cast("bigint").alias("filled_quantity")
    )


def incomplete_orders(order_log: DataFrame, executions: DataFrame, fills_per_order: int = 3) -> DataFrame:
    per_order = fills_by_order(deduplicated_executions(executions))
    joined = order_log.select("order_id").join(per_order, "order_id", "left")
    stored = F.coalesce(F.col("fills"), F.lit(0)).cast("bigint")
    return joined.select("order_id", stored.alias("stored_fills")).where(F.col("stored_fills") < fills_per_order)


def orphan_executions(order_log: DataFrame, executions: DataFrame) -> DataFrame:
    return executions.join(order_log.select("order_id"), "order_id", "left_anti").select("execution_id", "order_id")


def order_id_gaps(order_log: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Maximal runs of ids missing between the smallest and largest stored order_id.

    Each id is compared with the next one in its block of ``block_size`` ids. Gaps between blocks come from a table with one
    row per block.
    """
    ids = order_log.select("order_id", F.floor(F.col("order_id") / block_size).alias("block"))
    following = F.lead("order_id").over(Window.partitionBy("block").orderBy("order_id"))
    inside = ids.select(F.col("order_id").alias("last"), following.alias("next"))
    ends = ids.groupBy("block").agg(F.min("order_id").alias("first"), F.max("order_id").alias("last"))
    between = ends.select("last", F.lead("first").over(Window.orderBy("block")).alias("next"))
    return inside.unionByName(between).where("next > last + 1").selectExpr(
        "last + 1 AS first_missing", "next - 1 AS last_missing", "next - last - 1 AS missing")


def order_fill_status(order_log: DataFrame, executions: DataFrame) -> DataFrame:
    per_order = fills_by_order(deduplicated_executions(executions))
    joined = order_log.select("order_id", "quantity").join(per_order, "order_id", "left")
    filled = F.coalesce(F.col("filled_quantity"), F.lit(0)).cast("bigint")
    return joined.select(
        "order_id",
        "quantity",
        F.coalesce(F.col("fills"), F.lit(0)).cast("bigint").alias("fills"),
        filled.alias("filled_quantity"),
        F.when(F.col("quantity").isNotNull(), filled == F.col("quantity")).alias("complete"),
    )


def _orders_with_fills(order_log: DataFrame, executions: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    per_order = fills_by_order(deduplicated_executions(executions))
    return order_log.select("order_id", *cols).join(per_order, "order_id", "left")


def traded_quantity_by_symbol(order_log: DataFrame, executions: DataFrame) -> DataFrame:
    joined = _orders_with_fills(order_log, executions, ("symbol",))
    return joined.groupBy("symbol").agg(
        F.coalesce(F.sum("fills"), F.lit(0)).cast("bigint").alias("fills"),
        F.coalesce(F.sum("filled_quantity"), F.lit(0)).cast("bigint").alias("traded_quantity"),
    )


def order_totals_by_user(order_log: DataFrame, executions: DataFrame) -> DataFrame:
    joined = _orders_with_fills(order_log, executions, ("user_id", "quantity"))
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("ordered_quantity"),
        F.coalesce(F.sum("filled_quantity"), F.lit(0)).cast("bigint").alias("traded_quantity"),
    )


def traded_quantity(executions: DataFrame) -> DataFrame:
    return executions.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("traded_quantity"))


def total_fill_count(executions: DataFrame) -> DataFrame:
    return executions.agg(F.count(F.lit(1)).alias("fills"))


def fills_per_order(executions: DataFrame) -> DataFrame:
    tagged = with_original_id(executions)
    return tagged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count(F.when(F.col("execution_id") == F.col("original_execution_id"), 1)).alias("distinct_fills"),
    )


def traded_quantity_deduplicated(executions: DataFrame) -> DataFrame:
    kept = deduplicated_executions(executions)
    return kept.agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("traded_quantity"),
        F.count(F.lit(1)).alias("fills"),
    )


def trades_of(order_log: DataFrame, executions: DataFrame) -> DataFrame:
    """Fills with a time and a quantity above 0, with the symbol and price of their logged order.

    Replayed copies don't count, nor do fills of orders without a price or symbol.
    """
    fills = deduplicated_executions(executions.where("quantity > 0 AND execution_date IS NOT NULL"))
    priced = order_log.where("execution_price IS NOT NULL AND symbol IS NOT NULL").select("order_id", "symbol", "execution_price")
    return fills.join(priced, "order_id")


def symbol_price_bars(order_log: DataFrame, executions: DataFrame) -> DataFrame:
    """Hourly bars (UTC) of the trades per symbol: open, high, low, close, trades, volume and volume-weighted price."""
    trades = trades_of(order_log, executions)
    price, order = F.col("execution_price"), F.struct("execution_date", "execution_id")
    value, volume = F.sum(price * F.col("quantity")), F.sum("quantity")
    bars = trades.groupBy("symbol", F.window("execution_date", "1 hour").alias("bar")).agg(
        F.min_by(price, order).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"), F.max_by(price, order).alias("close"),
        F.count("*").alias("trades"), volume.alias("volume"), (value.cast("double") / volume).alias("vwap"),
    )
    return bars.select("symbol", F.col("bar.start").alias("bar_start"), "open", "high", "low", "close", "trades", "volume", "vwap")


def removed_executions(order_log: DataFrame, executions: DataFrame) -> DataFrame:
    """Fills that a repair takes out, with ``reason``: ``replayed`` copies, else ``orphan`` fills of orders never logged."""
    logged = order_log.select("order_id", F.lit(True).alias("logged"))
    copied = F.col("execution_id") != F.col("original_execution_id")
    tagged = with_original_id(executions).join(logged, "order_id", "left")
    return tagged.select(*executions.columns, F.when(copied, "replayed").when(F.col("logged").isNull(), "orphan").alias("reason"))


def missing_fills(order_log: DataFrame, kept: DataFrame, first_id: int, clock: Column, fills_per_order: int = 3) -> DataFrame:
    """The fills that logged orders still lack, as stored rows with ids from ``first_id`` on in order of order_id.

    Orders of fewer than ``fills_per_order`` units get none. A new fill is dated by ``clock``, or just after the latest of its order if that is later.
    """
    per_order = kept.groupBy("order_id").agg(F.count("*").alias("fills"), F.max("execution_date").alias("latest"))
    fills = F.coalesce("fills", F.lit(0)).cast("int")
    lacking = order_log.where(F.col("quantity") >= fills_per_order).select("order_id", "quantity").join(per_order, "order_id", "left").where(fills < fills_per_order)
    new = lacking.select("order_id", "quantity", "latest", F.explode(F.sequence(fills, F.lit(fills_per_order - 1))).alias("fill_no"))
    at = F.timestamp_micros(F.unix_micros(F.greatest(clock, "latest")) + F.col("fill_no") + 1)
    rows = new.select("order_id", at.alias("execution_date"), fill_quantity(F.col("order_id"), F.col("fill_no"), F.col("quantity")).alias("quantity"), "fill_no")
    return number_rows(rows, [F.col("order_id"), F.col("fill_no")], "execution_id", start=first_id).select("execution_id", "order_id", "execution_date", "quantity")


def repair_executions(order_log: DataFrame, executions: DataFrame, folder: str, clock: Column) -> DataFrame:
    """The stored fills without replayed copies and orphans, and with those that logged orders still lack.

    Writes ``judged`` (all stored fills by reason, null for those that stay; the others are the quarantine) and ``added`` under ``folder``. Both
    come from the stored tables alone, so a run after a failure writes them anew and adds no fill twice. Repairing the result changes nothing.
    """
    spark = executions.sparkSession
    removed_executions(order_log, executions).withColumn("kept", F.col("reason").isNull()).write.mode("overwrite").partitionBy("kept").parquet(f"{folder}/judged")
    judged = spark.read.schema("execution_id long, order_id long, execution_date timestamp, quantity int, reason string, kept boolean").parquet(f"{folder}/judged")
    kept = judged.where("kept").select("execution_id", "order_id", "execution_date", "quantity")
    first = (judged.agg(F.max("execution_id")).first()[0] or 0) + 1
    missing_fills(order_log, kept, first, clock).write.mode("overwrite").parquet(f"{folder}/added")
    return kept.unionByName(spark.read.schema(kept.schema).parquet(f"{folder}/added"))


def order_market_price(order_log: DataFrame, executions: DataFrame) -> DataFrame:
    """order_id, market_price, traded_at, difference: each order's price against the last trade of its symbol before it was created.

    Of trades at the same time the one with the largest execution_id counts. Orders without a time, price or symbol are left out;
    those without an earlier trade have nulls.
    """
    trades = trades_of(order_log, executions).select(
        "symbol", F.col("execution_date").alias("at"), "execution_id", F.struct(F.col("execution_price").alias("price"), F.col("execution_date").alias("at")).alias("trade"))
    priced = order_log.where("execution_date IS NOT NULL AND execution_price IS NOT NULL AND symbol IS NOT NULL")
    orders = priced.select("symbol", F.col("execution_date").alias("at"), "order_id", "execution_price")
    events = orders.unionByName(trades, allowMissingColumns=True)
    order = [F.col("at"), F.col("trade").isNotNull(), F.col("execution_id")]  # an order goes before trades made at its own time
    found = latest_before(events, ["symbol"], order, F.col("trade"), "market").where("trade IS NULL")
    return found.select(
        "order_id", F.col("market.price").alias("market_price"), F.col("market.at").alias("traded_at"), (F.col("execution_price") - F.col("market.price")).alias("difference"))
