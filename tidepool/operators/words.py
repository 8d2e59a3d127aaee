"""Word and hashtag counting over valid posts: tokens, words, per-post and global counts, top-k.

Counting explodes words first and aggregates with Spark's hash aggregate: a partial count per
task (map-side combine), one shuffle by word, a final count. A word holding a large share of all
occurrences is pre-aggregated within each task, so no single task receives its raw occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import (
    STOP_WORDS,
    TRACK_KEYWORDS,
    is_stop_word,
    matched_keywords,
    raw_tokens_of,
    tokens_of,
    usable_hashtag,
    without_stop_words,
)


def tokenize(posts: DataFrame, key: str = "line_id", text_col: str = "text") -> DataFrame:
    """One row per post: its lower-case ASCII word tokens in text order."""
    return posts.select(key, tokens_of(F.col(text_col)).alias("tokens"))


def remove_stop_words(tokens: DataFrame, key: str = "line_id", stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """One row per post: its tokens without stop words, order and other repeats kept."""
    return tokens.select(key, without_stop_words(F.col("tokens"), stop_words).alias("words"))


def exploded_words(
    posts: DataFrame, keys: tuple[str, ...] = (), text_col: str = "text", stop_words: tuple[str, ...] = STOP_WORDS
) -> DataFrame:
    """One row per word occurrence (``keys`` plus ``word``), stop words removed.

    Explodes the raw pieces first, then lower-cases and drops stop words with plain column
    expressions (an ``InSet`` lookup), which stay inside whole-stage codegen.
    """
    pieces = posts.select(*keys, F.explode(raw_tokens_of(F.col(text_col))).alias("_piece"))
    words = pieces.select(*keys, F.lower("_piece").alias("word"))
    return words.where(~is_stop_word(F.col("word"), stop_words))


def exploded_hashtags(posts: DataFrame, keys: tuple[str, ...] = (), stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """One row per usable hashtag entry: one ASCII word, lower-cased, not a stop word."""
    tags = posts.select(*keys, F.explode("hashtags").alias("_tag"))
    return tags.select(*keys, usable_hashtag(F.col("_tag"), stop_words).alias("hashtag")).where(
        F.col("hashtag").isNotNull()
    )


def explode_hashtags(posts: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per top-level hashtag entry with a text: key, 0-based position, text as given."""
    return (
        posts.select(key, F.posexplode("hashtag_entries").alias("position", "hashtag"))
        .where(F.col("hashtag").isNotNull())
        .select(key, F.col("position").cast("int"), "hashtag")
    )


def document_word_counts(posts: DataFrame, key: str = "line_id", text_col: str = "text") -> DataFrame:
    """Occurrences of each word within each post."""
    return (
        exploded_words(posts, (key,), text_col)
        .groupBy(key, "word")
        .agg(F.count(F.lit(1)).cast("int").alias("count"))
    )


def unit_counts(units: DataFrame, unit_col: str = "word") -> DataFrame:
    """Exact total occurrences of every distinct unit (word or hashtag)."""
    return units.groupBy(unit_col).agg(F.count(F.lit(1)).alias("count"))


def top_counts(counts: DataFrame, n: int, unit_col: str = "word") -> DataFrame:
    """The ``n`` highest counts, by count descending then unit ascending (byte order), ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (``TakeOrderedAndProject``): each task
    keeps its own best ``n`` and only those reach the final merge, so nothing unbounded moves.
    The rank is then numbered over those ``n`` rows alone.
    """
    top = counts.orderBy(F.col("count").desc(), F.col(unit_col).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(unit_col).asc()))
    return top.select(rank.cast("int").alias("rank"), unit_col, "count")


def top_counts_by(counts: DataFrame, group_col: str, n: int, unit_col: str = "word") -> DataFrame:
    """The ``n`` highest counts within each group, ranked 1..n per group.

    Spark plans the rank filter as a window group limit, so each task trims every group to its
    best ``n`` before the shuffle by group.
    """
    w = Window.partitionBy(group_col).orderBy(F.col("count").desc(), F.col(unit_col).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(group_col, F.col("rank").cast("int"), unit_col, "count")


def count_summary(counts: DataFrame) -> DataFrame:
    """One row: the number of distinct units and their total occurrences (0 and 0 when empty)."""
    return counts.agg(
        F.count(F.lit(1)).alias("distinct_words"), F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_words")
    )


def track_filter(posts: DataFrame, key: str = "line_id", keywords: tuple[str, ...] = TRACK_KEYWORDS) -> DataFrame:
    """Posts whose text mentions a tracked keyword, with the distinct matched keywords sorted."""
    return (
        posts.select(key, matched_keywords(F.col("text"), keywords).alias("keywords"))
        .where(F.size("keywords") > 0)
    )


def keyword_mentions(posts: DataFrame, keywords: tuple[str, ...] = TRACK_KEYWORDS) -> DataFrame:
    """For every keyword, the number of posts mentioning it; keywords with no post show 0."""
    spark = posts.sparkSession
    matched = posts.select(F.explode(matched_keywords(F.col("text"), keywords)).alias("keyword"))
    counts = matched.groupBy("keyword").agg(F.count(F.lit(1)).alias("posts"))
    wanted = spark.createDataFrame([(k.lower(),) for k in keywords], "keyword string")
    return (
        F.broadcast(wanted)
        .join(counts, "keyword", "left")
        .select("keyword", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
    )


def keep_matching(posts: DataFrame, keywords: tuple[str, ...] = TRACK_KEYWORDS) -> DataFrame:
    """Valid posts whose top-level text mentions any keyword."""
    return posts.where(F.size(matched_keywords(F.col("text"), keywords)) > 0)


def leaderboard(top: DataFrame, unit_col: str = "word") -> DataFrame:
    """One row: the ranked rows as ``unit:count`` pairs joined by two spaces (empty when none)."""
    pairs = F.collect_list(F.struct("rank", F.col(unit_col).alias("label"), "count"))
    ordered = F.array_sort(pairs)
    line = F.array_join(F.transform(ordered, lambda p: F.concat(p["label"], F.lit(":"), p["count"].cast("string"))), "  ")
    return top.agg(F.coalesce(line, F.lit("")).alias("leaderboard"))


def rising_counts(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` words of each day whose share of the day's count grew most since the calendar day before.

    ``counts`` has day, word, count. Days whose day before has no words give no rows. Shares of two days are compared as
    whole numbers over the product of both totals, so equal rises tie exactly.
    """
    totals = counts.groupBy("day").agg(F.sum("count").alias("total"))
    before = totals.select(F.date_add("day", 1).alias("day"), F.col("total").alias("previous_total"))
    previous = counts.select(F.date_add("day", 1).alias("day"), "word", F.col("count").alias("previous_count"))
    both = counts.join(totals.join(before, "day"), "day").join(previous, ["day", "word"], "left").fillna(0, ["previous_count"])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("count", "previous_total", "previous_count", "total")}
    gain = wide["count"] * wide["previous_total"] - wide["previous_count"] * wide["total"]
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), "word"))
    ranked = both.withColumn("gain", gain).where("gain > 0").withColumn("rank", rank).where(F.col("rank") <= n)
    rise = F.col("gain").cast("double") / (F.col("total").cast("double") * F.col("previous_total"))
    return ranked.select("day", "rank", "word", "count", "previous_count", rise.alias("rise"))
