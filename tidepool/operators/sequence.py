"""Ordered numbering and running totals without funnelling rows through one task.

``number_rows`` gives gapless numbers 1, 2, 3, ... in a total order. Rows are exchanged once into ranges of the
whole order key, sorted there, and stored with their range and place in it, so counting and numbering see
the same rows even after a lost executor. Range sizes are prefix-summed over a table of one row per
range, and each row adds its place.

``running_total`` gives an exclusive running sum within a key over integer positions: positions
are cut into blocks, each block is summed on its own, block offsets are prefix-summed over the
(much smaller) block table, and each row adds the sum of the rows before it in its block. No
task holds more than one block of a key, however large the key.

``latest_before`` finds, for each row, the latest value among the rows of its key before it. Rows lie in ranges as for
``number_rows``, so a key that fills many ranges is searched by many tasks. What a key brings into a range from earlier ones
is known from the last value of each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import run_folder


def _placed_in_order(df: DataFrame, order: list[Column], num_buckets: int | None = None) -> DataFrame:
    """``df`` stored in ranges of ``order``, with its range and its place in that (``_range``, ``_row``: 0, 1, 2, ...)."""
    ranges = df.repartitionByRange(num_buckets, *order) if num_buckets else df.repartitionByRange(*order)
    place = F.monotonically_increasing_id()  # the partition, then 33 bits for the row in it
    placed = ranges.sortWithinPartitions(*order).withColumn("_place", place)
    folder = run_folder(df.sparkSession, "ordered")
    placed.write.parquet(folder)
    stored = df.sparkSession.read.schema(placed.schema).parquet(folder)
    return stored.withColumns({"_range": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND((1 << 33) - 1)}).drop("_place")


def number_rows(
    df: DataFrame, order: list[Column], out_col: str = "row_no", start: int | Column = 1, num_buckets: int | None = None
) -> DataFrame:
    """Add ``out_col``: ``start``, ``start + 1``, ... in ``order``, with no gap, whatever the input partitioning.

    Rows tied on the whole order are numbered in an arbitrary order among themselves, so the order
    should be unique or ties should be interchangeable copies.
    """
    stored = _placed_in_order(df, order, num_buckets)
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = stored.join(F.broadcast(offsets), "_range").withColumn(out_col, (start_col + F.col("_offset") + F.col("_row")).cast("long"))
    return numbered.drop("_range", "_row", "_offset")


def latest_before(df: DataFrame, keys: list[str], order: list[Column], value: Column, out_col: str, num_buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the last ``value`` that is not null among the rows before this one with the same ``keys``, else null.

    ``order`` ranks the rows of a key. Keys must not be null; without keys, all rows form one sequence.
    """
    stored = _placed_in_order(df.withColumn("_value", value), [*map(F.col, keys), *order], num_buckets)
    earlier = (Window.unboundedPreceding, -1)
    within = F.last("_value", ignorenulls=True).over(Window.partitionBy("_range", *keys).orderBy("_row").rowsBetween(*earlier))
    ends = stored.groupBy("_range", *keys).agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_row"))).alias("_end"))
    brought = ends.withColumn("_brought", F.last("_end", ignorenulls=True).over(Window.partitionBy(*keys).orderBy("_range").rowsBetween(*earlier)))
    brought = brought.where("_brought IS NOT NULL").drop("_end")  # one row for each range at most: only its first key began before it
    found = stored.withColumn("_within", within).join(F.broadcast(brought), ["_range", *keys], "left")
    return found.withColumn(out_col, F.coalesce("_within", "_brought")).drop("_range", "_row", "_value", "_within", "_brought")


def running_total(
    df: DataFrame,
    keys: list[str],
    position: str,
    value: Column,
    out_col: str,
    total_col: str | None = None,
    block_size: int = 4096,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows of the same ``keys`` with a smaller ``position``.

    ``position`` is an integer, unique within a key (a sequence number). With ``total_col`` the
    key's grand total is added as well.
    """
    blocked = df.withColumn("_block", F.floor(F.col(position) / block_size)).withColumn("_value", value)
    within = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    rows = blocked.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    blocks = blocked.groupBy(*keys, "_block").agg(F.sum("_value").alias("_block_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_cols = [*keys, "_block", F.coalesce(F.sum("_block_sum").over(earlier), F.lit(0)).alias("_block_offset")]
    if total_col:
        block_cols.append(F.sum("_block_sum").over(Window.partitionBy(*keys)).alias(total_col))
    offsets = blocks.select(*block_cols)
    out = rows.join(offsets, [*keys, "_block"])
    return out.withColumn(out_col, F.col("_block_offset") + F.col("_within")).drop(
        "_block", "_value", "_within", "_block_offset"
    )
