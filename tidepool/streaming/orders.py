"""Streaming order job: each micro-batch is numbered after all earlier ones, stored and split.

The ids that each batch took are logged beside the checkpoint, one row per batch, with the first id of the stream written before
anything else. A batch replayed after a restart finds the same earlier rows, so it gets the same ids and overwrites its own
output: no gap and no duplicate, whatever the batch sizes and restarts, and also if the output went to another folder in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.plans.exchange import run_clock, run_order_batch
from tidepool.session import keep_state_on_disk, read_if_written
from tidepool.sinks.tables import write_batch


_RANGES = "first bigint, numbered bigint"


def _log_ids(spark: SparkSession, log: str, batch_id: int, first: int, numbered: int) -> None:
    spark.createDataFrame([(first, numbered)], _RANGES).coalesce(1).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")


def first_ids(spark: SparkSession, log: str, batch_id: int, first_id: int = 1) -> tuple[int, int]:
    """The first id of the stream, and that of batch ``batch_id``. A stream without a log starts at ``first_id`` and keeps that."""
    entries = read_if_written(spark, log)
    if entries is None:
        _log_ids(spark, log, -1, first_id, 0)
        return first_id, first_id
    earlier = entries.where(F.col("batch_id") < batch_id)
    origin, numbered = earlier.agg(F.min("first"), F.sum("numbered")).first()
    return origin, origin + numbered


def start_order_stream(
    requests: DataFrame, out_dir: str, checkpoint: str, first_id: int, fills: str = "store", trigger: dict | None = None
) -> StreamingQuery:
    """Run the order job on every micro-batch of ``requests``; tables as in ``run_order_batch``.

    ``first_id`` counts when the stream starts for the first time; after that, the log of ids in ``checkpoint`` does.
    """
    spark = requests.sparkSession
    log = f"{checkpoint}/ids"

    def process(batch: DataFrame, batch_id: int) -> None:
        origin, start = first_ids(spark, log, batch_id, first_id)
        run = run_order_batch(batch, out_dir, start, batch_id=batch_id, clock=run_clock(), fills=fills, id_origin=origin)
        _log_ids(spark, log, batch_id, start, run.stages["numbered"])

    return (
        requests.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{checkpoint}/orders")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_running_totals(executions: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running fill count and traded quantity over a stream of stored fills, one row per batch."""
    totals = executions.agg(
        F.count(F.lit(1)).alias("fills"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("traded_quantity")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/totals/batch_id={batch_id}")

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(emit)
        .option("checkpointLocation", f"{checkpoint}/totals")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_sessions(
    requests: DataFrame, out_dir: str, checkpoint: str, pause: str = "30 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Each trader's requests grouped into sessions parted by more than ``pause``; every batch replaces the table of all sessions.

    The checkpoint keeps the request ids seen and, for each trader, the sessions with their counts. A request that arrives late joins the
    session it belongs to, and makes one of two that it connects. Redeliveries count once, in whatever batch they come.
    Sessions are summed within each task before rows are exchanged by trader, so a busy one sends few.
    """
    keep_state_on_disk(requests.sparkSession)
    requests.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    once = requests.where("user_id IS NOT NULL").dropDuplicates(["request_id"])
    sessions = once.groupBy("user_id", F.session_window("received_at", pause).alias("session")).agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"), F.count("*").alias("requests")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop("session"), f"{out_dir}/sessions", batch_id)

    return (
        sessions.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", f"{checkpoint}/sessions")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def latest_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions as of the last batch."""
    stored = read_if_written(spark, f"{out_dir}/sessions")
    if stored is None:
        return spark.createDataFrame([], "user_id int, session_start timestamp, session_end timestamp, requests long")
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).drop("batch_id")


def merged_kinds(samples: DataFrame, statuses: DataFrame) -> DataFrame:
    """Interleave samples and status notices into one stream with a ``kind`` tag, keeping duplicates."""
    tagged_samples = samples.select(F.lit("sample").alias("kind"), "current_time", "next_float")
    tagged_statuses = statuses.select(F.lit("status").alias("kind"), "text")
    return tagged_samples.unionByName(tagged_statuses, allowMissingColumns=True).select(
        "kind", "current_time", "next_float", "text"
    )


def start_trade_tape(
    order_log: DataFrame, executions: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each fill with its order's symbol and price to the table ``trades``, in the micro-batch in which the later of both arrives.

    Orders and fills wait for each other in the checkpointed state, however long it takes, and replayed copies of either count once. The file
    sink's log makes each trade appear once, also after a restart.
    """
    keep_state_on_disk(order_log.sparkSession)
    orders = order_log.selectExpr("order_id", "symbol", "execution_price AS price").dropDuplicates(["order_id"])
    fills = executions.select("order_id", "execution_date", "quantity").dropDuplicates(["order_id", "execution_date", "quantity"])
    return (
        fills.join(orders, "order_id").writeStream.format("parquet")
        .option("path", f"{out_dir}/trades")
        .option("checkpointLocation", f"{checkpoint}/trades")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
