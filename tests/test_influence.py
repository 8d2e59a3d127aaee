"""Account links and influence scores against a direct solution."""

import json

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tidepool.operators.influence import account_links, link_scores
from tidepool.operators.records import judge_records


def solved(links):
    """Scores by solving the linear equations."""
    accounts = sorted({a for link in links for a in link})
    place = {a: i for i, a in enumerate(accounts)}
    n = len(accounts)
    flow = np.zeros((n, n))
    for source, target in links:
        flow[place[target], place[source]] = 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    return dict(zip(accounts, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n)), strict=True))


def test_scores_match_the_solution(spark, scratch):
    pick = np.random.default_rng(2)
    links = {(int(a), int(b)) for a, b in pick.zipf(1.5, (400, 2)) % 90 if a != b} | {(0, i) for i in range(1, 80)} | {(500, 501), (501, 500)}
    frame = spark.createDataFrame(sorted(links), "source long, target long")
    for name, split in (("whole", 1_000_000), ("split", 7)):
        found = {r.user_id: r for r in link_scores(frame, f"{scratch}/{name}", split=split).collect()}
        exact = solved(links)
        assert found.keys() == exact.keys()
        assert all(abs(found[a].score / exact[a] - 1) < 1e-3 for a in exact)
        assert abs(sum(r.score for r in found.values()) - 1) < 1e-9
        assert all(found[a].linked_by == sum(target == a for _, target in links) for a in exact)


def test_rounds_broadcast_no_accounts(spark, scratch, capfd):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "source long, target long")
    plans, write = [], DataFrameWriter.parquet

    def kept(writer, path, *args, **kwargs):
        writer._df.explain()
        plans.append(capfd.readouterr().out)
        return write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", kept)
        link_scores(links, f"{scratch}/links")
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_links_of_posts(spark, scratch):
    # Made-up posts for the test; ids given as text, fractions or null are no links.
    def post(user, **more):
        return json.dumps({"id": 1, "id_str": "1", "text": "t", "source": "s", "truncated": False, "retweet_count": 0, "user": {"id": user}} | more)

    rows = [
        post(1, retweeted_status={"user": {"id": 2}}, quoted_status={"user": {"id": 3}}, in_reply_to_user_id=4),
        post(1, entities={"user_mentions": [{"id": 5}, {"id": "6"}, {"id": 7.5}, {"id": None}, {}, {"id": 1}, {"id": 5}]}),
        post(1, retweeted_status={"user": {"id": 2}}), post(2, in_reply_to_user_id="8", entities={"user_mentions": None}), post(3), post("9"),
    ]
    judged = judge_records(spark.createDataFrame([(raw,) for raw in rows], "raw string"))
    assert sorted(map(tuple, account_links(judged).collect())) == [(1, 2), (1, 3), (1, 4), (1, 5)]
    assert link_scores(account_links(judged.limit(0)), scratch + "/none").collect() == []
