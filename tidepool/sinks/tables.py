"""Idempotent table writes.

* ``write_batch`` stores one batch as the folder ``batch_id=<n>`` of a table; writing the same
  batch again replaces that folder, so a replay after a failure adds no copies.
* ``write_pooled`` spreads rows over ``writers`` output streams, each row going to exactly one, chosen by a
  hash of its key. A writer works in as many tasks as its rows need, and a task writes for one writer only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table: str, batch_id: int) -> str:
    path = f"{table}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_split(df: DataFrame, table: str, by: str) -> DataFrame:
    """Store ``df`` with a folder for each value of ``by``, and read it back; a table without rows can be read too."""
    df.write.partitionBy(by).parquet(table)
    return df.sparkSession.read.schema(df.schema).parquet(table)


def write_pooled(df: DataFrame, table: str, keys: list[Column], writers: int = 5, tasks: int = 1) -> None:
    """Store ``df`` through ``writers`` writers of ``tasks`` tasks each; column writer says which one got a row."""
    task = F.pmod(F.xxhash64(*keys), F.lit(writers * tasks)).cast("int")
    df.withColumn("writer", task % writers).repartitionById(writers * tasks, task).write.mode("overwrite").parquet(table)


def drain(df: DataFrame) -> None:
    """Run a branch to the end and discard its rows (the ``noop`` sink)."""
    df.write.format("noop").mode("overwrite").save()
