"""The trending-words job: landed feed records to a top-15 leaderboard, with side outputs.

One run judges every record once and stores what later steps need by status: the text of valid posts, the raw record
of rejected ones. From that table it writes the quarantine of rejected records with their reason, counts the words (or hashtags) of keyword-matched valid
posts, writes the counts, the top 15, the stage counts and the display line, and prints the line.
Record counts are gathered with ``observe`` on the write of that table (a result stage, committed
once per task even after retries), so they cost no extra scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import TRACK_KEYWORDS
from tidepool.operators.records import BLANK, MALFORMED, MISSING_FIELDS, VALID, post_columns, rejected_records
from tidepool.operators.words import exploded_hashtags, exploded_words, keep_matching, leaderboard, top_counts, unit_counts
from tidepool.sinks.tables import write_split

SUMMARY_COLUMNS = ("lines", "blank", "valid", "malformed", "missing_fields", "matched", "words")


@dataclass
class TrendingRun:
    """Where a run stored its outputs, and the leaderboard line it printed."""

    out_dir: str
    leaderboard_line: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/{name}")


def run_trending(
    judged: DataFrame,
    out_dir: str,
    keys: tuple[str, ...] = ("line_id",),
    unit: str = "word",
    keywords: tuple[str, ...] = TRACK_KEYWORDS,
    n: int = 15,
    show: bool = True,
) -> TrendingRun:
    """Run the job over judged records (``judge_records`` output) and store every output under ``out_dir``.

    ``unit`` is ``word`` (text words) or ``hashtag`` (usable top-level hashtags). Outputs:
    ``quarantine`` (keys, reason, raw), ``counts`` (unit, count), ``top`` (rank, unit, count),
    ``summary`` (one row of stage counts) and ``leaderboard`` (one display line).
    """
    spark = judged.sparkSession
    valid, fields = F.col("status") == VALID, post_columns(F.col("post"))
    held = [F.when(valid, fields[name]).alias(name) for name in (("text",) if unit == "word" else ("text", "hashtags"))]
    raw = F.when(F.col("status").isin(MALFORMED, MISSING_FIELDS), F.col("raw")).alias("raw")
    records = Observation("feed_records")
    observed = judged.select(*keys, "status", *held, raw).observe(
        records,
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in (BLANK, VALID, MALFORMED, MISSING_FIELDS)],
    )
    stored = write_split(observed, f"{out_dir}/records", "status")
    rejected_records(stored, keys).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    posts = keep_matching(stored.where(valid), keywords)
    units = exploded_words(posts) if unit == "word" else exploded_hashtags(posts)
    unit_counts(units, unit).write.mode("overwrite").parquet(f"{out_dir}/counts")
    # Counted with an action of its own: an observation upstream of the count's shuffle could
    # count twice if a lost executor made Spark re-run that stage.
    matched = posts.count()

    counts = spark.read.parquet(f"{out_dir}/counts")
    top = top_counts(counts, n, unit).persist()
    top.write.mode("overwrite").parquet(f"{out_dir}/top")
    total_units = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).collect()[0]["n"]
    stats = {**records.get, "matched": matched}
    summary_row = [int(stats.get(c, 0) or 0) for c in SUMMARY_COLUMNS[:-1]] + [int(total_units)]
    spark.createDataFrame([tuple(summary_row)], ", ".join(f"{c} bigint" for c in SUMMARY_COLUMNS)).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/summary")
    board = leaderboard(top, unit)
    board.write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    line = board.collect()[0]["leaderboard"]
    top.unpersist()
    if show:
        print(line)
    return TrendingRun(out_dir, line)
