"""Times at which the raw feed stood still."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.sequence import latest_before


def feed_outages(chunks: DataFrame, longest_pause: float = 90) -> DataFrame:
    """outage_start, outage_end, duration_ms, reconnected: each stretch of more than ``longest_pause`` seconds without any chunk.

    Any chunk ends an outage, whatever it holds. ``reconnected`` says that the feed came back on another connection. Chunks
    without a time are ignored.
    """
    seen = chunks.where("received_at IS NOT NULL").select("received_at", "chunk_id", "conn_id")
    order = [F.col("received_at"), F.col("chunk_id")]
    pairs = latest_before(seen, [], order, F.struct("received_at", "conn_id"), "before")
    pause = F.unix_micros("received_at") - F.unix_micros("before.received_at")
    return pairs.where(pause > int(longest_pause * 1_000_000)).select(
        F.col("before.received_at").alias("outage_start"), F.col("received_at").alias("outage_end"), F.floor(pause / 1000).alias("duration_ms"),
        (~F.col("conn_id").eqNullSafe(F.col("before.conn_id"))).alias("reconnected"))
