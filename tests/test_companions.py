"""Companions of leading words where there is nothing to find, and where words always or never meet."""

from tidepool.operators.companions import companions

TOP = "rank int, word string"


def test_words_that_always_or_never_meet(spark, scratch):
    # Invented posts: storm and rain always meet, storm and sun never do, and calm is spread evenly.
    texts = ["storm rain calm", "storm rain storm rain", "sun calm", "sun", None, ""]
    posts = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, rank int")
    top = spark.createDataFrame([(1, "storm"), (2, "sun")], TOP)
    found = companions(posts, top, len(texts), f"{scratch}/counts").collect()
    assert [(r["word"], r["place"], r["companion"], r["posts"]) for r in sorted(found)] == [("storm", 1, "rain", 2), ("storm", 2, "calm", 1), ("sun", 1, "calm", 1)]
    # Two words that share both their posts of six: 2 * (2 ln 3 + 4 ln 1.5).
    assert abs(min(found)["score"] - 7.638170) < 1e-6


def test_nothing_to_explain(spark, scratch):
    posts = spark.createDataFrame([("a storm",)], "text string")
    assert companions(posts, spark.createDataFrame([], TOP), 1, f"{scratch}/none").count() == 0
    assert companions(posts.limit(0), spark.createDataFrame([], TOP), 0, f"{scratch}/empty").count() == 0
