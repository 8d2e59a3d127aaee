"""The order job: validate requests, number them after the stored ids, store orders, split and store fills.

One run, for one batch of requests (a whole table, or one streaming micro-batch):

1. every request gets its reject reason; rejects go to the ``quarantine`` table;
2. valid requests, repeats included, are numbered in arrival order after ``first_id - 1``
   (the largest stored id, plus the ids of earlier batches in a stream);
3. the order-log rows are written to ``order_log`` (batch folder), and read back;
4. the stored orders are split into three fills each, keyed and written to ``executions``.

Fills are derived from the stored order rows, so an order is always stored before its fills and
the two tables agree. Each table is written per batch folder, so re-running a batch (after a
failure) replaces its rows instead of adding copies; numbering is a function of the input, so
the rerun assigns the same ids. Stage counts are gathered with ``observe`` as a side output.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import orders as ops
from tidepool.sinks.tables import write_batch, write_pooled

#: How many fills a task of a pooled writer stores at most, on average.
FILLS_PER_TASK = 2_000_000

STAGE_COLUMNS = ("requests", *ops.REJECT_REASONS, "numbered", "fills")


def next_order_id(order_log: DataFrame) -> int:
    """One past the largest stored order_id (1 for an empty log)."""
    top = order_log.agg(F.max("order_id").alias("m")).collect()[0]["m"]
    return int(top or 0) + 1


def run_clock() -> Column:
    """The processing time of a run, read once on the driver so every row and replay share it."""
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


@dataclass
class OrderRun:
    out_dir: str
    batch_id: int
    first_id: int
    stages: dict = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/{name}")

    def batch(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/{name}/batch_id={self.batch_id}")


def run_order_batch(
    requests: DataFrame,
    out_dir: str,
    first_id: int,
    batch_id: int = 0,
    clock: Column | None = None,
    fills: str = "store",
    writers: int = 5,
    execution_base: int = 0,
    id_origin: int | None = None,
) -> OrderRun:
    """Run the order job on one batch of requests and store its tables under ``out_dir``.

    ``fills`` chooses the fill branch: ``store`` (write executions), ``count`` (only count them),
    ``feed`` (write executions and a feed of fill times) or ``pooled`` (log orders as an
    independent branch and write fills over ``writers`` writers).

    Execution keys are ``execution_base + (order_id - id_origin) * 3 + fill_no + 1``; a stream
    passes the id of its first order as ``id_origin`` so keys stay unique across its batches.
    """
    id_origin = first_id if id_origin is None else id_origin
    spark = requests.sparkSession
    clock = clock if clock is not None else run_clock()
    checked = ops.with_reject_reason(requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stages = Observation(f"order_stages_{batch_id}")
        observed = checked.observe(
            stages,
            F.count(F.lit(1)).alias("requests"),
            *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in ops.REJECT_REASONS],
        )
        write_batch(ops.rejected_requests(observed), f"{out_dir}/quarantine", batch_id)
        numbered = ops.assign_order_ids(ops.valid_requests(checked), first_id)
        order_rows = ops.to_order_log(numbered)
        if fills == "pooled":
            order_rows = order_rows.persist(StorageLevel.MEMORY_AND_DISK)
        logged = Observation(f"order_log_{batch_id}")
        write_batch(order_rows.observe(logged, F.count(F.lit(1)).alias("numbered")), f"{out_dir}/order_log", batch_id)
    finally:
        checked.unpersist()
    run = OrderRun(out_dir, batch_id, first_id)
    stored = run.batch(spark, "order_log") if fills != "pooled" else order_rows
    flat = ops.flat_fills(ops.to_execution_requests(stored), clock)
    if fills == "count":
        made = flat.count()
        spark.createDataFrame([(int(made),)], "fills bigint").write.mode("overwrite").parquet(
            f"{out_dir}/fill_count/batch_id={batch_id}"
        )
    elif fills == "pooled":
        keyed = ops.assign_execution_ids(flat, id_origin, execution_base)
        tasks = max(1, math.ceil((logged.get.get("numbered", 0) or 0) * ops.FILLS_PER_ORDER / (writers * FILLS_PER_TASK)))
        write_pooled(keyed, f"{out_dir}/executions/batch_id={batch_id}", [F.col("order_id"), F.col("fill_no")], writers, tasks)
        order_rows.unpersist()
    else:
        flat = flat.persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(ops.to_executions(flat, id_origin, execution_base), f"{out_dir}/executions", batch_id)
        if fills == "feed":
            feed = flat.select("order_id", "fill_no", "execution_date")
            write_batch(feed, f"{out_dir}/fill_feed", batch_id)
        flat.unpersist()
    numbered_count = logged.get.get("numbered", 0) or 0
    got = stages.get
    run.stages = {
        "requests": int(got.get("requests", 0) or 0),
        **{r: int(got.get(r, 0) or 0) for r in ops.REJECT_REASONS},
        "numbered": int(numbered_count),
        "fills": int(numbered_count) * ops.FILLS_PER_ORDER,
    }
    spark.createDataFrame([tuple(run.stages[c] for c in STAGE_COLUMNS)], ", ".join(f"{c} bigint" for c in STAGE_COLUMNS)).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/stage_counts/batch_id={batch_id}")
    return run
