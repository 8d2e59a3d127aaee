"""An archive of posts: the latest version of each post seen in the feed, without deleted ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidepool.operators.records import BLANK, MISSING_FIELDS, VALID, has_required_fields, json_type
from tidepool.sinks.keyed import KeyedTable

#: The stored row of a post. ``line_id`` and ``place`` rank versions that landed at the same time; ``deleted`` rows keep only the id.
ARCHIVE = StructType([
    StructField("id", LongType()), StructField("user_id", LongType()), StructField("created_at", StringType()), StructField("text", StringType()),
    StructField("lang", StringType()), StructField("retweet_count", LongType()), StructField("last_seen", TimestampType()),
    StructField("line_id", LongType()), StructField("place", IntegerType()), StructField("deleted", BooleanType()),
])
POST_COLUMNS = ("id", "user_id", "created_at", "text", "lang", "retweet_count", "last_seen")


def _text(post: Column, path: str) -> Column:
    return F.when(json_type(post, path) == "STRING", F.try_variant_get(post, f"$.{path}", "string"))


def _deleted_id(post: Column) -> Column:
    return F.when(json_type(post, "delete.status.id") == "BIGINT", F.try_variant_get(post, "$.delete.status.id", "bigint"))


def seen_posts(judged: DataFrame) -> DataFrame:
    """Every post of the valid lines of ``judged``, those embedded as reposted or quoted included, as rows of ``ARCHIVE``."""
    embedded = [F.try_variant_get("post", f"$.{name}", "variant") for name in ("retweeted_status", "quoted_status")]
    versions = judged.where(F.col("status") == VALID).select("line_id", "received_at", F.posexplode(F.array(F.col("post"), *embedded)).alias("place", "post"))
    post = F.col("post")
    return versions.where(post.isNotNull() & has_required_fields(post)).select(
        F.try_variant_get(post, "$.id", "bigint").alias("id"), F.try_variant_get(post, "$.user.id", "bigint").alias("user_id"),
        *[_text(post, name).alias(name) for name in ("created_at", "text", "lang")],
        F.try_variant_get(post, "$.retweet_count", "bigint").alias("retweet_count"), F.col("received_at").alias("last_seen"), "line_id", "place",
        F.lit(False).alias("deleted"),
    )


def deletions(judged: DataFrame) -> DataFrame:
    """A deleted row of ``ARCHIVE`` for each post that a notice removes."""
    gone = judged.where(F.col("status") == MISSING_FIELDS).select(_deleted_id(F.col("post")).alias("id")).where("id IS NOT NULL").distinct()
    others = [F.lit(None).cast(field.dataType).alias(field.name) for field in ARCHIVE if field.name not in ("id", "deleted")]
    return gone.select("id", *others, F.lit(True).alias("deleted"))


def other_rejects(judged: DataFrame) -> DataFrame:
    """line_id, reason, raw of the lines that are neither valid, blank nor a deletion notice."""
    rejected = judged.where(~F.col("status").isin(VALID, BLANK)).where((F.col("status") != MISSING_FIELDS) | _deleted_id(F.col("post")).isNull())
    return rejected.select("line_id", F.col("status").alias("reason"), "raw")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row for each id: the deletion if there is one, else the version landed last; in one line, the outer post goes first."""
    others = [name for name in ARCHIVE.names if name != "id"]
    rank = F.struct("deleted", "last_seen", "line_id", -F.col("place"))
    return rows.groupBy("id").agg(F.max_by(F.struct(*others), rank).alias("row")).select("id", "row.*")


def archive_posts(judged: DataFrame, table: KeyedTable, version: int) -> None:
    """Merge the posts and deletion notices of ``judged`` into the archive ``table``. A deleted post never comes back."""
    new = latest_versions(seen_posts(judged).unionByName(deletions(judged)))
    table.merge(new, version, latest_versions)


def archived_posts(table: KeyedTable) -> DataFrame:
    return table.read().where("NOT deleted").select(*POST_COLUMNS)
