"""Conversations of the feed: which post started the thread that a post belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.records import VALID, has_required_fields, json_type

_PARENTS = ("retweeted_status.id", "in_reply_to_status_id", "quoted_status_id")
_LINKS = "id long, up long, steps int, open boolean"


def post_parents(judged: DataFrame) -> DataFrame:
    """id, parent_id: every post of the valid lines, embedded ones included, with the post that it reposts, answers or quotes.

    Ids grow with time, so a parent's is smaller than the post's own. Where occurrences of a post differ, the largest parent counts.
    """
    embedded = [F.try_variant_get("post", f"$.{name}", "variant") for name in ("retweeted_status", "quoted_status")]
    seen = judged.where(F.col("status") == VALID).select(F.explode(F.array(F.col("post"), *embedded)).alias("post"))
    post = F.col("post")
    number = F.try_variant_get(post, "$.id", "bigint")
    ids = [F.when(json_type(post, path) == "BIGINT", F.try_variant_get(post, f"$.{path}", "bigint")) for path in _PARENTS]
    parent = F.coalesce(*[F.when(i < number, i) for i in ids])
    return seen.where(post.isNotNull() & has_required_fields(post)).select(number.alias("id"), parent.alias("parent_id")).groupBy("id").agg(
        F.max("parent_id").alias("parent_id"))


def conversation_threads(parents: DataFrame, folder: str) -> DataFrame:
    """id, parent_id, root_id, depth for each post of ``parents`` (distinct id, parent_id).

    Every post points to its parent at first. In each round it takes over the pointer of the post that it points to, which doubles
    the distance, so a chain of a million answers takes 21 rounds. Posts that reached the start of their thread wait. Each round is
    written under ``folder``, a new shared folder.
    """
    spark = parents.sparkSession
    parents.write.parquet(f"{folder}/parents")
    parents = spark.read.schema("id long, parent_id long").parquet(f"{folder}/parents")
    links = parents.where("parent_id IS NOT NULL").selectExpr("id", "parent_id AS up", "1 AS steps", "true AS open")
    step = 0
    while True:
        links.write.parquet(f"{folder}/links-{step}")
        links = spark.read.schema(_LINKS).parquet(f"{folder}/links-{step}")
        if links.where("open").isEmpty():
            break
        further = links.selectExpr("id AS up", "up AS next_up", "steps AS next_steps", "open AS next_open")
        moved = links.where("open").join(further, "up", "left").selectExpr(
            "id", "coalesce(next_up, up) AS up", "steps + coalesce(next_steps, 0) AS steps", "coalesce(next_open, false) AS open")
        links, step = links.where("NOT open").unionByName(moved), step + 1
    return parents.join(links, "id", "left").select("id", "parent_id", F.coalesce("up", "id").alias("root_id"), F.coalesce("steps", F.lit(0)).alias("depth"))
