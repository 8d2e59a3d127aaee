"""Record judging, tokens and keywords on made-up records, and against Python's json on the odd table."""

import json

import pytest

from helpers import ODD
from tidepool.functions.text import STOP_WORDS, matched_keywords, text_preview, tokens_of, words_of
from tidepool.operators.records import judge_records
from tidepool.sources.tables import read_table
from pyspark.sql import functions as F

POST = '{"id":1,"id_str":"1","text":"t","source":"s","truncated":false,"retweet_count":0,"user":{"id":2}}'


def python_status(raw):
    if raw is None or raw.strip(" \t\r\n") == "":
        return "blank"
    try:
        obj = json.loads(raw)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"

    def is_int(x):
        return isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63

    user = obj.get("user")
    ok = (
        is_int(obj.get("id"))
        and isinstance(obj.get("id_str"), str)
        and isinstance(obj.get("text"), str)
        and isinstance(obj.get("source"), str)
        and isinstance(obj.get("truncated"), bool)
        and is_int(obj.get("retweet_count"))
        and isinstance(user, dict)
        and is_int(user.get("id"))
    )
    return "valid" if ok else "missing_fields"


# Made-up records for the test: trailing content, wrong types, deep nesting and white space.
CASES = [
    (POST, "valid"),
    ("  \t" + POST + "\r\n", "valid"),
    (POST[:-1] + ',"lang":"de","lang":"en"}', "valid"),
    (POST[:-1] + ',"text":null}', "missing_fields"),
    (POST + " x", "malformed"),
    (POST + POST, "malformed"),
    (POST + ',{"a":1}', "malformed"),
    (POST + '"tail"', "malformed"),
    (POST[:-1] + ',"deep":' + "[" * 40 + "]" * 40 + "}", "valid"),
    (POST.replace('"retweet_count":0', '"retweet_count":"0"'), "missing_fields"),
    (POST.replace('"id":1,', '"id":1.0,'), "missing_fields"),
    (POST.replace('"id":1,', '"id":18446744073709551615,'), "missing_fields"),
    (POST.replace('"text":"t"', '"text":null'), "missing_fields"),
    (POST.replace('{"id":2}', '"2"'), "missing_fields"),
    ('{"delete":{"status":{"id":1}}}', "missing_fields"),
    ("null", "malformed"),
    ("[]", "malformed"),
    ('"text"', "malformed"),
    (POST[:30], "malformed"),
    (" \t\r\n ", "blank"),
    ("", "blank"),
]


@pytest.mark.parametrize("raw,status", CASES)
def test_judging_made_up_records(spark, raw, status):
    df = spark.createDataFrame([(1, raw)], "line_id long, raw string")
    assert judge_records(df).select("status").collect()[0][0] == status
    assert python_status(raw) == status


def test_judging_agrees_with_python_json_on_odd_table(spark):
    lines = read_table(spark, ODD, "tweet_lines")
    rows = judge_records(lines).select("raw", "status").collect()
    assert all(r.status == python_status(r.raw) for r in rows)


TOKEN_CASES = [
    ("RT Spark spark  SPARK", ["rt", "spark", "spark", "spark"], ["spark", "spark", "spark"]),
    ("goals, #tag @bob don't win", ["win"], ["win"]),
    ("12 a_b café", ["12", "a_b"], ["12", "a_b"]),
    ("one\ntwo three\n four\tfive six", ["six"], ["six"]),
    ("Germany Spain USA Ukraine", ["germany", "spain", "usa", "ukraine"], ["spain", "ukraine"]),
    ("", [], []),
    (None, None, None),
]


@pytest.mark.parametrize("text,tokens,words", TOKEN_CASES)
def test_tokens_and_words(spark, text, tokens, words):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(tokens_of(F.col("text")).alias("t"), words_of(F.col("text")).alias("w")).collect()[0]
    assert row.t == tokens
    assert row.w == words


def test_stop_list_has_121_words():
    assert len(set(STOP_WORDS)) == 121
    assert {"rt", "germany", "usa"} <= set(STOP_WORDS)
    assert not {"spain", "ukraine"} & set(STOP_WORDS)


def test_keyword_matching_is_whole_word_and_caseless(spark):
    texts = ["SPAIN!", "#Ukraine", "Spain's", "Spaniard", "USA_2", "Ukrainian", "usa germany USA"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.k for r in df.select(matched_keywords(F.col("text")).alias("k")).collect()]
    assert got == [["spain"], ["ukraine"], ["spain"], [], [], [], ["germany", "usa"]]


def test_preview_counts_code_points(spark):
    df = spark.createDataFrame([("😀" * 25,), ("short",), ("",)], "text string")
    got = [r.p for r in df.select(text_preview(F.col("text")).alias("p")).collect()]
    assert got == ["😀" * 20 + "...", "short...", "..."]


def test_late_posts_have_the_lag_they_report(spark):
    from tidepool.jobs import feed

    rows = feed.late_posts(spark, ODD).collect()
    assert rows
    for r in rows:
        assert r.lag_seconds >= 3600
        assert int((r.received_at - r.created_at).total_seconds()) == r.lag_seconds


def test_nested_binding_agrees_with_main_fields(spark):
    from tidepool.jobs import feed

    nested = feed.parse_tweets_nested(spark, ODD).select(
        "line_id", F.col("user.id").alias("user_id"), F.col("retweeted_status.id").alias("retweeted_id"),
        F.size("entities.hashtags").alias("tags"),
    )
    main = feed.parse_tweets(spark, ODD).select("line_id", "user_id", "retweeted_id", F.size("hashtags").alias("tags"))
    assert sorted(map(tuple, nested.collect())) == sorted(map(tuple, main.collect()))
