"""Order operators: validation, gapless numbering, order-log rows, fills and execution keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.orders import fill_quantity, order_type_name, to_price
from tidepool.operators.sequence import number_rows

FILLS_PER_ORDER = 3
MAX_SYMBOL_LENGTH = 10
REJECT_REASONS = ("bad_order_type", "bad_quantity", "bad_price", "bad_symbol")
ORDER_LOG_COLUMNS = (
    "order_id", "execution_date", "order_type", "quantity", "execution_price", "symbol", "user_id",
    "complete_batch_date",
)


def reject_reason(fills_per_order: int = FILLS_PER_ORDER) -> Column:
    """The first failing check of an order request, or null for a valid one."""
    t, q, p, s = F.col("order_type"), F.col("quantity"), F.col("execution_price"), F.col("symbol")
    return (
        F.when(t.isNull() | ~t.between(0, 4), F.lit("bad_order_type"))
        .when(q.isNull() | (q < fills_per_order), F.lit("bad_quantity"))
        .when(p.isNotNull() & to_price(p).isNull(), F.lit("bad_price"))
        .when(s.isNotNull() & (F.char_length(s) > MAX_SYMBOL_LENGTH), F.lit("bad_symbol"))
    )


def with_reject_reason(requests: DataFrame) -> DataFrame:
    return requests.withColumn("reason", reject_reason())


def rejected_requests(checked: DataFrame) -> DataFrame:
    """Quarantine rows: request_id, received_at, reason; repeated input rows give repeated rejects."""
    return checked.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


#: What makes two requests the same order.
ORDER_IDENTITY = ("execution_date", "order_type", "execution_price", "symbol", "user_id", "quantity")


def resubmitted_orders(requests: DataFrame) -> DataFrame:
    """Requests that repeat an earlier one under a new request_id, with the first one and the delay since it.

    Rows with the same request_id are redeliveries and count once. Only orders sent more than once are joined back.
    """
    once = requests.dropDuplicates(["request_id"])
    first = F.min(F.struct("received_at", "request_id")).alias("first")
    repeated = once.groupBy(*ORDER_IDENTITY).agg(first, F.count("*").alias("n")).where("n > 1").alias("o")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ORDER_IDENTITY]
    later = once.alias("r").join(repeated, same).where("r.request_id != o.first.request_id")
    return later.select(
        "r.request_id", F.col("o.first.request_id").alias("original_request_id"), "r.user_id",
        (F.unix_millis("r.received_at") - F.unix_millis("o.first.received_at")).alias("delay_ms"),
    )


def valid_requests(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")


def assign_order_ids(valid: DataFrame, first_id: int | Column = 1) -> DataFrame:
    """Number valid requests first_id, first_id + 1, ... in arrival order (received_at, request_id).

    Duplicates are numbered separately; rows equal in both keys are copies, so the result is fixed.
    """
    return number_rows(valid, [F.col("received_at"), F.col("request_id")], "order_id", start=first_id)


def to_order_log(numbered: DataFrame) -> DataFrame:
    """The stored order-log row of each numbered request."""
    return numbered.select(
        "order_id",
        "execution_date",
        order_type_name(F.col("order_type")).alias("order_type"),
        "quantity",
        to_price(F.col("execution_price")).alias("execution_price"),
        "symbol",
        "user_id",
        F.lit(None).cast("date").alias("complete_batch_date"),
    )


def to_execution_requests(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "quantity")


def split_fills(requests: DataFrame, clock: Column | None = None, fills_per_order: int = FILLS_PER_ORDER) -> DataFrame:
    """Each order as ``fills``: exactly ``fills_per_order`` structs (fill_no, quantity, execution_date).

    Sizes are repeatable hashes below a third of the quantity; execution_date is the run's clock.
    """
    clock = clock if clock is not None else F.current_timestamp()
    fills = F.transform(
        F.sequence(F.lit(0), F.lit(fills_per_order - 1)),
        lambda i: F.struct(
            i.cast("int").alias("fill_no"),
            fill_quantity(F.col("order_id"), i, F.col("quantity")).alias("quantity"),
            clock.alias("execution_date"),
        ),
    )
    return requests.select("order_id", fills.alias("fills"))


def flat_fills(requests: DataFrame, clock: Column | None = None, fills_per_order: int = FILLS_PER_ORDER) -> DataFrame:
    """One row per fill (order_id, fill_no, quantity, execution_date), built without an array.

    Same values as ``flatten_fills(split_fills(...))``; exploding a sequence keeps the fill-size
    expression in generated code instead of an interpreted array lambda.
    """
    clock = clock if clock is not None else F.current_timestamp()
    exploded = requests.select("order_id", "quantity", F.explode(F.sequence(F.lit(0), F.lit(fills_per_order - 1))).alias("fill_no"))
    return exploded.select(
        "order_id",
        F.col("fill_no").cast("int").alias("fill_no"),
        fill_quantity(F.col("order_id"), F.col("fill_no"), F.col("quantity")).alias("quantity"),
        clock.alias("execution_date"),
    )


def flatten_fills(fills: DataFrame) -> DataFrame:
    """One execution row per element of each fills array; an empty array gives none."""
    return fills.select("order_id", F.inline("fills")).select("order_id", "fill_no", "quantity", "execution_date")


def execution_id(order_id: Column, fill_no: Column, first_order_id: int | Column = 1, base: int | Column = 0,
                 fills_per_order: int = FILLS_PER_ORDER) -> Column:
    """Unique key increasing with (order_id, fill_no): base + (order_id - first_order_id) * n + fill_no + 1."""
    first = first_order_id if isinstance(first_order_id, Column) else F.lit(first_order_id)
    b = base if isinstance(base, Column) else F.lit(base)
    return (b + (order_id - first) * fills_per_order + fill_no + 1).cast("bigint")


def assign_execution_ids(fills: DataFrame, first_order_id: int | Column = 1, base: int | Column = 0) -> DataFrame:
    return fills.withColumn("execution_id", execution_id(F.col("order_id"), F.col("fill_no"), first_order_id, base))


def to_executions(fills: DataFrame, first_order_id: int | Column = 1, base: int | Column = 0) -> DataFrame:
    """Stored execution rows: execution_id, order_id, execution_date, quantity."""
    return assign_execution_ids(fills, first_order_id, base).select("execution_id", "order_id", "execution_date", "quantity")
