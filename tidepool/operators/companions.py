"""Words that accompany the leading words of a leaderboard in posts far more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import words_of


def _surprise(both: Column, first: Column, second: Column, total: int) -> Column:
    """Log-likelihood ratio of two words' 2x2 table of posts: 0 if they meet as often as chance has it."""
    all_posts = F.lit(float(total))
    cells = (
        (both, first, second),
        (first - both, first, all_posts - second),
        (second - both, all_posts - first, second),
        (all_posts - first - second + both, all_posts - first, all_posts - second),
    )
    return 2 * sum(F.when(seen > 0, seen * F.ln(seen * all_posts / (row * column))).otherwise(0.0) for seen, row, column in cells)


def companions(posts: DataFrame, top: DataFrame, total: int, folder: str, n: int = 10) -> DataFrame:
    """For each word of ``top`` (rank, word: a short leaderboard), the ``n`` words that most surely accompany it in ``posts``.

    ``total`` is the number of posts. A word counts once per post. Every word's posts, and those that it shares with each leading word, are counted in one
    pass and stored in ``folder``: one row per word, summed in each task before the exchange, so frequent words don't gather anywhere.
    Posts without words, or an empty leaderboard, give no rows; leading words that no post has are left out.
    """
    leading = [(row["rank"], row["word"]) for row in top.orderBy("rank").collect()]
    words = posts.select(F.array_distinct(words_of(F.col("text"))).alias("words"))
    beside = words.select(F.explode("words").alias("companion"), *[F.array_contains("words", word).alias(f"with_{rank}") for rank, word in leading])
    counts = beside.groupBy("companion").agg(F.count("*").alias("posts"), *[F.count_if(f"with_{rank}").alias(f"with_{rank}") for rank, _ in leading])
    counts.write.parquet(folder)
    counts = posts.sparkSession.read.schema(counts.schema).parquet(folder)

    held = {row["companion"]: row["posts"] for row in counts.where(F.col("companion").isin([word for _, word in leading])).collect()}
    pairs = [
        F.struct(F.lit(rank).alias("rank"), F.lit(word).alias("word"), F.lit(held.get(word, 0)).cast("long").alias("word_posts"), F.col(f"with_{rank}").alias("both"))
        for rank, word in leading
    ]
    none = F.expr("cast(array() as array<struct<rank: int, word: string, word_posts: bigint, both: bigint>>)")
    found = counts.select("companion", "posts", F.explode(F.array(*pairs) if pairs else none).alias("pair")).select("companion", "posts", "pair.*")
    wide = {name: F.col(name).cast("decimal(19,0)") for name in ("both", "word_posts", "posts")}
    often = found.where(F.col("word") != F.col("companion")).where(wide["both"] * F.lit(total).cast("decimal(19,0)") > wide["word_posts"] * wide["posts"])
    score = F.round(_surprise(*[F.col(name).cast("double") for name in ("both", "word_posts", "posts")], total), 6)
    place = F.row_number().over(Window.partitionBy("rank").orderBy(F.desc("score"), "companion"))
    ranked = often.withColumn("score", score).withColumn("place", place).where(F.col("place") <= n)
    return ranked.select("rank", "place", "word", "companion", F.col("both").alias("posts"), "score")
