"""Conversation threads against a plain walk from post to post."""

import json
import random

from tidepool.operators.records import judge_records
from tidepool.operators.threads import conversation_threads, post_parents


def post(number, **more):
    return {"id": number, "id_str": str(number), "text": "t", "source": "s", "truncated": False, "retweet_count": 0, "user": {"id": 1}} | more


def made_up_posts():
    """Invented posts: one chain of 300 answers, one post with 300 answers, and random links, some of them to later or unknown posts."""
    pick = random.Random(6)
    posts = [post(1000 + i, in_reply_to_status_id=999 + i) for i in range(300)] + [post(2000 + i, quoted_status_id=1999) for i in range(300)]
    for number in range(3000, 3400):
        link = {"in_reply_to_status_id": pick.choice([None, "3000", pick.randrange(2950, 3450)]), "quoted_status_id": pick.randrange(2950, 3450)}
        if pick.random() < 0.3:
            inner = post(pick.randrange(2950, 3450), in_reply_to_status_id=pick.randrange(2950, 3450))
            link["retweeted_status"] = inner if pick.random() < 0.8 else {"id": inner["id"]}
        posts += [post(number, **link)] * pick.choice([1, 1, 2])
    return posts


def walked(posts):
    parents = {}
    for outer in posts:
        for one in (outer, outer.get("retweeted_status")):
            if one is None or "text" not in one:
                continue
            links = [(one.get("retweeted_status") or {}).get("id"), one.get("in_reply_to_status_id"), one.get("quoted_status_id")]
            parent = next((i for i in links if isinstance(i, int) and i < one["id"]), None)
            known = parents.get(one["id"])
            parents[one["id"]] = max((p for p in (parent, known) if p is not None), default=None)
    for number, parent in parents.items():
        root, depth = number, 0
        while parents.get(root) is not None:
            root, depth = parents[root], depth + 1
        yield number, parent, root, depth


def test_threads_equal_a_walk(spark, scratch):
    posts = made_up_posts()
    lines = spark.createDataFrame([(i, json.dumps(p)) for i, p in enumerate(posts)], "line_id long, raw string")
    found = conversation_threads(post_parents(judge_records(lines)), f"{scratch}/threads")
    assert sorted(map(tuple, found.collect())) == sorted(walked(posts))
    assert conversation_threads(post_parents(judge_records(lines.limit(0))), f"{scratch}/none").count() == 0
