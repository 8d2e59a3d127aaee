"""Streaming word counts and live leaderboards over landed feed lines.

Running counts live in Spark's checkpointed state store (a streaming aggregation in update
mode), so each micro-batch only emits the words whose totals changed. The leaderboard after a
batch is the top ``n`` of those changed totals together with the previous leaderboard: counts
never fall, so a word that did not change cannot overtake the previous leaders. Each batch thus
costs its own updates, not a scan of the whole vocabulary.

Every batch's output is written to a folder named for its batch id, so a batch replayed after a
restart overwrites its own output and the tables stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.functions.text import TRACK_KEYWORDS
from tidepool.operators.records import judge_records, rejected_records, valid_posts
from tidepool.operators.words import exploded_hashtags, exploded_words, keep_matching, leaderboard, top_counts, unit_counts
from tidepool.sinks.keyed import KeyedTable
from tidepool.sinks.tables import drain, write_batch
from tidepool.session import read_if_written


def running_unit_counts(lines: DataFrame, unit: str = "word", keywords: tuple[str, ...] = TRACK_KEYWORDS) -> DataFrame:
    """Streaming counts of words (or hashtags) of keyword-matched valid posts."""
    posts = keep_matching(valid_posts(judge_records(lines)), keywords)
    units = exploded_words(posts) if unit == "word" else exploded_hashtags(posts)
    return unit_counts(units, unit)


def latest_per_unit(log: DataFrame, unit: str) -> DataFrame:
    """The newest total of each unit in a table of per-batch updates (totals only grow)."""
    return log.groupBy(unit).agg(F.max("count").alias("count"))


def _previous_board(spark, boards: str, batch_id: int, unit: str) -> DataFrame | None:
    stored = read_if_written(spark, boards)
    if stored is None:
        return None
    earlier = stored.where(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).collect()[0][0]
    if last is None:
        return None
    return earlier.where(F.col("batch_id") == last).select(unit, "count")


def start_quarantine(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write rejected records of the stream to a file table (exactly once via the file sink log)."""
    rejected = rejected_records(judge_records(lines))
    return (
        rejected.writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**trigger)
        .start()
    )


def start_running_top(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    unit: str = "word",
    n: int = 15,
    trigger: dict | None = None,
    show: bool = True,
) -> StreamingQuery:
    """Start the live top-``n`` leaderboard; tables: ``updates``, ``leaderboards``, ``lines``."""
    counts = running_unit_counts(lines, unit)
    boards = f"{out_dir}/leaderboards"
    spark = lines.sparkSession

    def emit(updates: DataFrame, batch_id: int) -> None:
        write_batch(updates.select(unit, "count"), f"{out_dir}/updates", batch_id)
        changed = spark.read.parquet(f"{out_dir}/updates/batch_id={batch_id}")
        previous = _previous_board(spark, boards, batch_id, unit)
        candidates = changed if previous is None else changed.unionByName(previous)
        top = top_counts(latest_per_unit(candidates, unit), n, unit)
        write_batch(top, boards, batch_id)
        board = spark.read.parquet(f"{boards}/batch_id={batch_id}")
        line = leaderboard(board, unit)
        write_batch(line, f"{out_dir}/lines", batch_id)
        if show:
            print(f"[batch {batch_id}] {line.collect()[0]['leaderboard']}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def final_board(spark, out_dir: str) -> DataFrame:
    """The leaderboard emitted by the last micro-batch."""
    boards = spark.read.parquet(f"{out_dir}/leaderboards")
    last = boards.agg(F.max("batch_id")).collect()[0][0]
    return boards.where(F.col("batch_id") == last).drop("batch_id")


WORD_COUNTS = StructType([StructField("word", StringType()), StructField("count", LongType())])


def word_count_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The table of every word's running total."""
    return KeyedTable(spark, f"{out_dir}/counts", WORD_COUNTS, "word")


def start_word_counts(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every word's running total in ``word_count_table``: each batch replaces the totals it changed.

    The table carries the number of the last batch merged, so a batch that is replayed after a restart isn't merged twice.
    """
    counts = running_unit_counts(lines, "word")
    table = word_count_table(lines.sparkSession, out_dir)

    def store(updates: DataFrame, batch_id: int) -> None:
        if not table.merge(updates.select("word", "count"), batch_id, lambda rows: latest_per_unit(rows, "word")):
            drain(updates)  # a replayed batch must still run, as that brings its state up to date

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_landing(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy a stream into a Parquet table; the file sink's log makes each row land exactly once."""
    return (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
