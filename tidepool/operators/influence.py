"""Influence of accounts: who is reposted, quoted, answered and mentioned by accounts that are influential themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.records import VALID, json_type

_TARGETS = ("retweeted_status.user.id", "quoted_status.user.id", "in_reply_to_user_id")


def _integer(value: Column, path: str) -> Column:
    return F.when(json_type(value, path) == "BIGINT", F.try_variant_get(value, f"$.{path}", "bigint"))


def account_links(judged: DataFrame) -> DataFrame:
    """source, target: once for each pair of different accounts of which one reposts, quotes, answers or mentions the other."""
    post = F.col("post")
    mentions = F.coalesce(F.try_variant_get(post, "$.entities.user_mentions", "array<variant>"), F.array().cast("array<variant>"))
    targets = F.concat(F.array(*[_integer(post, path) for path in _TARGETS]), F.transform(mentions, lambda mention: _integer(mention, "id")))
    found = judged.where(F.col("status") == VALID).select(_integer(post, "user.id").alias("source"), F.explode(targets).alias("target"))
    return found.where("source != target").distinct()


def link_scores(links: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 1e-3, split: int = 1_000_000) -> DataFrame:
    """user_id, linked_by, score for every account of ``links`` (distinct source, target).

    An account passes ``damping`` of its score on in equal shares to those it links to; what accounts without links
    hold, and the rest, goes to all accounts alike. Rounds end when no score can be further than ``tolerance`` of itself from the
    solution: what is still to come is at most the last change times damping / (1 - damping). Scores sum to 1.

    Each round is written under ``folder``. Links of an account with more than ``split`` of them are dealt to several tasks.
    Accounts are joined by sorting and merging: broadcasts would bring them to the driver again in every round.
    """
    spark = links.sparkSession
    links.write.parquet(f"{folder}/links")
    links = spark.read.schema("source long, target long").parquet(f"{folder}/links")
    ends = links.selectExpr("stack(2, source, 1L, 0L, target, 0L, 1L) AS (user_id, links, linked_by)")
    accounts = ends.groupBy("user_id").agg(F.sum("links").alias("links"), F.sum("linked_by").alias("linked_by"))
    accounts.write.parquet(f"{folder}/accounts")
    scores = spark.read.schema("user_id long, links long, linked_by long").parquet(f"{folder}/accounts")
    count = scores.count()
    if not count:
        return spark.createDataFrame([], "user_id long, linked_by long, score double")
    parts = F.ceil(F.col("links") / split)
    sizes = scores.where("links > 0").select(F.col("user_id").alias("source"), parts.alias("parts"))
    dealt = links.join(sizes.hint("merge"), "source").select("source", F.pmod(F.xxhash64("target"), F.col("parts")).alias("part"), "target")
    dealt.write.parquet(f"{folder}/dealt")
    dealt = spark.read.schema("source long, part long, target long").parquet(f"{folder}/dealt")

    schema = "user_id long, links long, linked_by long, score double, change double"
    scores = scores.withColumn("score", F.lit(1 / count)).withColumn("change", F.lit(1.0))
    step = 0
    while True:
        idle, change, least, total = scores.agg(
            F.coalesce(F.sum(F.when(F.col("links") == 0, F.col("score"))), F.lit(0.0)), F.sum("change"), F.min("score"), F.sum("score")
        ).first()
        if change * damping / (1 - damping) <= tolerance * least:
            return scores.select("user_id", "linked_by", (F.col("score") / total).alias("score"))
        shares = scores.where("links > 0").select(
            F.col("user_id").alias("source"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), (F.col("score") / F.col("links")).alias("share")
        )
        passed = dealt.join(shares.hint("merge"), ["source", "part"]).groupBy(F.col("target").alias("user_id")).agg(F.sum("share").alias("passed"))
        score = F.lit((1 - damping + damping * idle) / count) + damping * F.coalesce("passed", F.lit(0.0))
        following = scores.join(passed.hint("merge"), "user_id", "left").select("user_id", "links", "linked_by", score.alias("score"), F.abs(score - F.col("score")).alias("change"))
        following.write.parquet(f"{folder}/{step}")
        scores = spark.read.schema(schema).parquet(f"{folder}/{step}")
        step += 1
