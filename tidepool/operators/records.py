"""Judging feed records: blank, valid post, malformed JSON, or a post missing required fields.

A non-blank record is a valid post when, ignoring surrounding white space, it is exactly one JSON
object whose required fields are present, non-null and of the right JSON type. Everything runs on
Spark's own JSON parser (``try_parse_json`` into a VARIANT) and column expressions; no Python code
touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields a post must carry, with the JSON type each must have. BIGINT means a JSON integer without
# fraction or exponent that fits 64 bits (larger or fractional numbers parse as DECIMAL or DOUBLE).
REQUIRED_FIELDS: tuple[tuple[str, str], ...] = (
    ("id", "BIGINT"),
    ("id_str", "STRING"),
    ("text", "STRING"),
    ("source", "STRING"),
    ("truncated", "BOOLEAN"),
    ("retweet_count", "BIGINT"),
    ("user.id", "BIGINT"),
)

# JSON white space, stripped from both ends before judging.
_JSON_SPACE = " \t\r\n"

BLANK, VALID, MALFORMED, MISSING_FIELDS = "blank", "valid", "malformed", "missing_fields"


def _trimmed(raw: Column) -> Column:
    return F.trim(raw, F.lit(_JSON_SPACE))


def json_type(post: Column, path: str) -> Column:
    """Spark's name of the JSON type at ``path`` (``BIGINT``, ``STRING``, ``OBJECT<...>``, ``VOID`` ...)."""
    return F.schema_of_variant(F.try_variant_get(post, f"$.{path}", "variant"))


def has_required_fields(post: Column, required: tuple[tuple[str, str], ...] = REQUIRED_FIELDS) -> Column:
    cond = F.lit(True)
    for path, type_name in required:
        cond = cond & F.coalesce(json_type(post, path) == F.lit(type_name), F.lit(False))
    return cond


def judge_records(
    df: DataFrame, raw_col: str = "raw", required: tuple[tuple[str, str], ...] = REQUIRED_FIELDS
) -> DataFrame:
    """Add ``status`` (blank / valid / malformed / missing_fields) and ``post`` (the parsed VARIANT).

    Spark's JSON parser reads the first value of a string and ignores what follows it, so the
    record is parsed twice inside wrappers: as the value of ``{"k": record}`` and as the element
    of ``[record]``. Content after the first value breaks at least one of the two (a wrapper
    accepts only ``}`` or ``,"key":...`` after the value, the other only ``]`` or ``,value``), so
    both parse exactly when the record is one JSON value; it is an object when it starts with ``{``.

    An object may repeat a key; the last value counts. Spark refuses such objects unless the session allows them, so this switches
    ``spark.sql.variant.allowDuplicateKeys`` on.

    Parse and verdict each run inside a one-element ``inline``: a generator is a barrier to filter
    push-down, so a later filter on ``status`` does not copy the parse into a second operator.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = _trimmed(F.col(raw_col))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    parsed = df.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    text.alias("_text"),
                    F.try_variant_get(in_object, "$.k", "variant").alias("post"),
                )
            )
        ),
    )
    t = F.col("_text")
    post = F.col("post")
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    status = (
        F.when(F.col(raw_col).isNull() | (t == ""), F.lit(BLANK))
        .when(post.isNull() | ~t.startswith("{"), F.lit(MALFORMED))
        .when(in_array.isNull(), F.lit(MALFORMED))
        .when(~has_required_fields(post, required), F.lit(MISSING_FIELDS))
        .otherwise(F.lit(VALID))
    )
    judged = parsed.select("*", F.inline(F.array(F.struct(status.alias("status")))))
    return judged.drop("_text")


def _get(post: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(post, f"$.{path}", dtype)


def post_columns(post: Column) -> dict[str, Column]:
    """Typed top-level fields of a valid post (column pruning drops the unused ones)."""
    tags = _get(post, "entities.hashtags", "array<variant>")
    tag_texts = F.transform(F.coalesce(tags, F.array().cast("array<variant>")), lambda e: _get(e, "text", "string"))
    retweeted_type = json_type(post, "retweeted_status")
    is_retweet = F.coalesce(retweeted_type.startswith("OBJECT"), F.lit(False))
    return {
        "id": _get(post, "id", "bigint"),
        "id_str": _get(post, "id_str", "string"),
        "created_at": _get(post, "created_at", "string"),
        "text": _get(post, "text", "string"),
        "source": _get(post, "source", "string"),
        "lang": _get(post, "lang", "string"),
        "truncated": _get(post, "truncated", "boolean"),
        "retweet_count": _get(post, "retweet_count", "int"),
        "user_id": _get(post, "user.id", "bigint"),
        "screen_name": _get(post, "user.screen_name", "string"),
        "hashtag_entries": tag_texts,
        "hashtags": F.filter(tag_texts, lambda x: x.isNotNull()),
        "is_retweet": is_retweet,
        "retweeted_id": F.when(is_retweet, _get(post, "retweeted_status.id", "bigint")),
    }


def valid_posts(judged: DataFrame, key_cols: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed rows of the valid posts of a judged frame, keyed by ``key_cols``."""
    fields = post_columns(F.col("post"))
    return judged.where(F.col("status") == VALID).select(*key_cols, *[c.alias(n) for n, c in fields.items()])


def rejected_records(judged: DataFrame, key_cols: tuple[str, ...] = ("line_id",), raw_col: str = "raw") -> DataFrame:
    """Quarantine rows: the key, the reason and the record unchanged."""
    return judged.where(F.col("status").isin(MALFORMED, MISSING_FIELDS)).select(
        *key_cols, F.col("status").alias("reason"), F.col(raw_col).alias("raw")
    )


def status_counts(judged: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Counts of blank, valid, malformed and missing_fields records (zero rows give zeros when ungrouped)."""
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in (BLANK, VALID, MALFORMED, MISSING_FIELDS)]
    return judged.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("records"), *counts)
