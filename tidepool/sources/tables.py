"""Declared schemas of the input tables and batch / streaming readers for them.

Streams are read with the declared schema (never inferred). A table is one Parquet file or a
folder of Parquet files named ``<table>.parquet`` inside a folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TWEET_LINES = _schema(
    ("line_id", LongType()), ("received_at", TimestampType()), ("feed_file", StringType()), ("raw", StringType())
)
FEED_CHUNKS = _schema(
    ("chunk_id", LongType()),
    ("conn_id", LongType()),
    ("chunk_no", IntegerType()),
    ("received_at", TimestampType()),
    ("body", BinaryType()),
)
ORDER_REQUESTS = _schema(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("execution_date", TimestampType()),
    ("order_type", IntegerType()),
    ("execution_price", DoubleType()),
    ("symbol", StringType()),
    ("user_id", IntegerType()),
    ("quantity", IntegerType()),
)
ORDER_LOG = _schema(
    ("order_id", LongType()),
    ("execution_date", TimestampType()),
    ("order_type", StringType()),
    ("quantity", IntegerType()),
    ("execution_price", DecimalType(5, 2)),
    ("symbol", StringType()),
    ("user_id", IntegerType()),
    ("complete_batch_date", DateType()),
)
ORDER_EXECUTIONS = _schema(
    ("execution_id", LongType()), ("order_id", LongType()), ("execution_date", TimestampType()), ("quantity", IntegerType())
)
TICK_SAMPLES = _schema(("current_time", LongType()), ("next_float", FloatType()))
STATUS_MESSAGES = _schema(("text", StringType()))

SCHEMAS: dict[str, StructType] = {
    "tweet_lines": TWEET_LINES,
    "feed_chunks": FEED_CHUNKS,
    "order_requests": ORDER_REQUESTS,
    "order_log": ORDER_LOG,
    "order_executions": ORDER_EXECUTIONS,
    "tick_samples": TICK_SAMPLES,
    "status_messages": STATUS_MESSAGES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema; nothing is inferred."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one table with its declared schema.

    ``max_bytes_per_trigger`` bounds a micro-batch by the size of its files, at least one. Every micro-batch costs the same few seconds
    for planning and checkpoints, so their number has to follow the amount of data, not the number of files it landed in.

    A table stored as a single file is streamed from its folder with a glob filter, since a
    file stream needs a folder; a folder table is streamed directly.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)
