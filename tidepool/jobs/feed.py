"""Feed jobs: judging, parsing, tokenizing and counting the words and hashtags of landed posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import TRACK_KEYWORDS, text_preview as preview_of, words_of
from tidepool.operators import records as rec
from tidepool.operators import archive, companions, influence, outages, sketches, threads, words
from tidepool.plans.trending import run_trending
from tidepool.session import run_folder
from tidepool.sinks.keyed import KeyedTable
from tidepool.sinks.tables import write_split
from tidepool.sources.chunks import frame_records as frame
from tidepool.sources.post_schema import post_schema
from tidepool.sources.tables import read_table

PARSED_COLUMNS = (
    "line_id", "id", "id_str", "created_at", "text", "source", "lang", "truncated", "retweet_count",
    "user_id", "screen_name", "hashtags", "is_retweet", "retweeted_id",
)


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweet_lines")


def judged(spark: SparkSession, root: str) -> DataFrame:
    return rec.judge_records(lines(spark, root))


def posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid posts of the landed feed, one per valid line."""
    return rec.valid_posts(judged(spark, root))


def reject_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows (line_id, reason, raw) of the lines that are not valid posts; blanks are skipped.

    All other lines are stored by status (``valid``, ``malformed``, ``missing_fields``), so valid posts pass on
    from the same table that holds the quarantine.
    """
    found = judged(spark, root).where(F.col("status") != rec.BLANK).select("line_id", "raw", "status")
    return rec.rejected_records(write_split(found, f"{run_folder(spark, 'judged-lines')}/lines", "status"))


def parse_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Typed main fields of every valid post."""
    return posts(spark, root).select(*PARSED_COLUMNS)


def parse_tweets_nested(spark: SparkSession, root: str, depth: int = 2) -> DataFrame:
    """Valid posts bound to the full nested schema (user, entities, place, nested retweet or quote)."""
    valid = judged(spark, root).where(F.col("status") == rec.VALID)
    bound = F.from_json("raw", post_schema(depth), {"mode": "PERMISSIVE"})
    return valid.select("line_id", bound.alias("post")).select("line_id", "post.*")


def tweet_text(spark: SparkSession, root: str) -> DataFrame:
    return posts(spark, root).select("line_id", "text")


def text_preview(spark: SparkSession, root: str) -> DataFrame:
    return posts(spark, root).select("line_id", preview_of(F.col("text")).alias("preview"))


def track_filter(spark: SparkSession, root: str) -> DataFrame:
    return words.track_filter(posts(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return words.tokenize(posts(spark, root))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return words.remove_stop_words(words.tokenize(posts(spark, root)))


def document_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return words.document_word_counts(posts(spark, root))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    return words.unit_counts(words.exploded_words(posts(spark, root)))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return words.top_counts(word_counts(spark, root), 15)


def top_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return words.top_counts(word_counts(spark, root), 500)


def distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return words.count_summary(word_counts(spark, root))


def top_words_by_lang(spark: SparkSession, root: str) -> DataFrame:
    counts = words.exploded_words(posts(spark, root), ("lang",)).groupBy("lang", "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return words.top_counts_by(counts, "lang", 15)


def explode_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return words.explode_hashtags(posts(spark, root))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return words.unit_counts(words.exploded_hashtags(posts(spark, root)), "hashtag")


def keyword_mentions(spark: SparkSession, root: str) -> DataFrame:
    return words.keyword_mentions(posts(spark, root), TRACK_KEYWORDS)


def approx_top_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_words(words.exploded_words(posts(spark, root)), 500)


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct(words.exploded_words(posts(spark, root)))


def _trending(spark: SparkSession, root: str, unit: str, output: str) -> DataFrame:
    run = run_trending(judged(spark, root), run_folder(spark, f"trending-{unit}"), unit=unit)
    return run.table(spark, output)


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """The whole word-count job; returns the stored top 15 (quarantine, counts and summary stored beside it)."""
    return _trending(spark, root, "word", "top")


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return _trending(spark, root, "hashtag", "top")


def feed_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stage counts of a trending-words run, reported as its side output."""
    return _trending(spark, root, "word", "summary")


def format_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return _trending(spark, root, "word", "leaderboard")


def chunks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_chunks")


def frame_records(spark: SparkSession, root: str) -> DataFrame:
    return frame(chunks(spark, root))


def judged_chunk_records(spark: SparkSession, root: str) -> DataFrame:
    return rec.judge_records(frame(chunks(spark, root)), raw_col="record").withColumnRenamed("record", "raw")


def trending_words_from_chunks(spark: SparkSession, root: str) -> DataFrame:
    """The word-count job fed by raw chunks; quarantine rows carry conn_id and record_no."""
    run = run_trending(
        judged_chunk_records(spark, root), run_folder(spark, "trending-chunks"), keys=("conn_id", "record_no")
    )
    return run.table(spark, "top")


def chunk_record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per connection: framed records, valid posts, rejects by reason and unterminated records.

    The rejected records are stored as a quarantine table (conn_id, record_no, reason, raw) on the way.
    """
    folder = run_folder(spark, "chunk-validation")
    raw = F.when(F.col("status").isin(rec.MALFORMED, rec.MISSING_FIELDS), F.col("raw")).alias("raw")
    found = judged_chunk_records(spark, root).select("conn_id", "record_no", "status", "terminated", raw)
    found = write_split(found, f"{folder}/records", "status")
    rec.rejected_records(found, ("conn_id", "record_no")).write.parquet(f"{folder}/quarantine")
    per_conn = found.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in (rec.VALID, rec.MALFORMED, rec.MISSING_FIELDS)],
        F.count(F.when(~F.col("terminated"), 1)).alias("unterminated"),
    )
    conns = chunks(spark, root).select("conn_id").distinct()
    counts = ("records", "valid", "malformed", "missing_fields", "unterminated")
    return conns.join(per_conn, "conn_id", "left").select("conn_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def trending_words_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 words of keyword-matched valid posts for each hour in which their lines landed."""
    j = judged(spark, root)
    matched = words.keep_matching(rec.valid_posts(j, ("line_id", "received_at")))
    hourly = matched.withColumn("hour", F.date_trunc("hour", "received_at"))
    counts = words.exploded_words(hourly, ("hour",)).groupBy("hour", "word").agg(F.count(F.lit(1)).alias("count"))
    return words.top_counts_by(counts, "hour", 15)


def rising_words(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Per UTC day, the ``n`` words whose share of the keyword-matched posts' words grew most since the day before.

    Each line is parsed once and stored by status; rejected lines stay there as the quarantine.
    """
    text = F.when(F.col("status") == rec.VALID, F.try_variant_get("post", "$.text", "string")).alias("text")
    raw = F.when(F.col("status") != rec.VALID, F.col("raw")).alias("raw")
    found = judged(spark, root).where(F.col("status") != rec.BLANK).select("line_id", "received_at", "status", text, raw)
    lines_by_status = write_split(found, f"{run_folder(spark, 'rising-words')}/lines", "status")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int")).alias("day")
    matched = words.keep_matching(lines_by_status.where(F.col("status") == rec.VALID)).select(day, "text")
    counts = words.exploded_words(matched, ("day",)).groupBy("day", "word").agg(F.count("*").alias("count"))
    return words.rising_counts(counts, n)


def trend_context(spark: SparkSession, root: str) -> DataFrame:
    """For each of the top 15 words, the ten words that accompany it in keyword-matched posts far more often than chance."""
    folder = run_folder(spark, "trend-context")
    run = run_trending(judged(spark, root), folder)
    matched = words.keep_matching(run.table(spark, "records").where(F.col("status") == rec.VALID))
    total = run.table(spark, "summary").first()["matched"]
    return companions.companions(matched, run.table(spark, "top"), total, f"{folder}/companions")


# Post creation time as written in the feed, e.g. "Mon Oct 05 00:07:04 +0000 2026" (weekday dropped).
_CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def late_posts(spark: SparkSession, root: str, min_lag_seconds: int = 3600) -> DataFrame:
    """Valid posts whose line landed at least ``min_lag_seconds`` after the post was created, with the lag."""
    j = judged(spark, root)
    p = rec.valid_posts(j, ("line_id", "received_at"))
    created = F.try_to_timestamp(F.expr("substring(created_at, 5)"), F.lit(_CREATED_AT_FORMAT))
    lag = F.col("received_at").cast("long") - F.col("created").cast("long")
    return (
        p.select("line_id", "received_at", created.alias("created"))
        .withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") >= min_lag_seconds)
        .select("line_id", F.col("created").alias("created_at"), "received_at", "lag_seconds")
    )


def account_share(spark: SparkSession, root: str) -> DataFrame:
    """Per posting account: valid posts, counted words, and their shares of all valid posts and words."""
    p = posts(spark, root)
    per_user = p.select("user_id", F.size(words_of(F.col("text"))).alias("_words")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("_words"), F.lit(0)).cast("bigint").alias("words")
    )
    totals = per_user.agg(F.sum("posts").alias("_all_posts"), F.sum("words").alias("_all_words"))
    return per_user.crossJoin(F.broadcast(totals)).select(
        "user_id",
        "posts",
        "words",
        (F.col("posts") / F.col("_all_posts")).alias("post_share"),
        F.when(F.col("_all_words") > 0, F.col("words") / F.col("_all_words")).otherwise(F.lit(0.0)).alias("word_share"),
    )


def account_influence(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of the feed with the number of accounts that link to them and their influence score."""
    return influence.link_scores(influence.account_links(judged(spark, root)), run_folder(spark, "influence"))


def post_archive(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every post seen in the feed but deleted ones, from the archive table; other rejected lines are set aside."""
    folder = run_folder(spark, "archive")
    landed = judged(spark, root)
    archive.other_rejects(landed).write.parquet(f"{folder}/quarantine")
    table = KeyedTable(spark, f"{folder}/posts", archive.ARCHIVE, "id")
    archive.archive_posts(landed, table, version=0)
    return archive.archived_posts(table)


def conversation_threads(spark: SparkSession, root: str) -> DataFrame:
    """Every post with the post that started its thread and how many steps lie between them."""
    return threads.conversation_threads(threads.post_parents(judged(spark, root)), run_folder(spark, "threads"))


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of more than 90 seconds in which no connection brought anything."""
    return outages.feed_outages(read_table(spark, root, "feed_chunks"))
