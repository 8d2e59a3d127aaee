"""The post archive against plain Python, over several merges."""

import datetime as dt
import json
import random

from tidepool.operators.archive import ARCHIVE, archive_posts, archived_posts, other_rejects
from tidepool.operators.records import judge_records
from tidepool.sinks.keyed import KeyedTable

START = dt.datetime(2026, 10, 5)


def post(number, version, **more):
    return {"id": number, "id_str": str(number), "text": f"v{version}", "source": "s", "truncated": False, "retweet_count": version, "user": {"id": number % 7}} | more


def made_up_lines():
    """Invented feed lines: posts in several versions, alone or embedded, deletion notices, and a few bad lines."""
    pick, rows = random.Random(3), []
    for line in range(400):
        kind, body = pick.random(), post(pick.randrange(60), line, lang=pick.choice(["de", None, 5]))
        if kind < 0.1:
            body = {"delete": {"status": {"id": pick.choice([pick.randrange(60), "7", 900])}}}
        elif kind < 0.5:
            body |= {pick.choice(["retweeted_status", "quoted_status"]): post(pick.randrange(60), -line) for _ in range(2)}
        elif kind < 0.55:
            del body["text"]
        rows.append((line, START + dt.timedelta(seconds=pick.randrange(50)), json.dumps(body)))
    return [*rows, (400, START, "{"), (401, START, " ")]


def expected(rows):
    latest, gone = {}, set()
    for line, at, raw in rows:
        try:
            body = json.loads(raw)
        except ValueError:
            continue
        notice = body.get("delete", {}).get("status", {}).get("id")
        if isinstance(notice, int):
            gone.add(notice)
        if "text" in body:
            for place, version in enumerate((body, body.get("retweeted_status"), body.get("quoted_status"))):
                if version:
                    lang = version.get("lang") if isinstance(version.get("lang"), str) else None
                    row = (version["id"], version["user"]["id"], None, version["text"], lang, version["retweet_count"], at)
                    latest[version["id"]] = max(latest.get(version["id"], ((START, -1, 0), ())), ((at, line, -place), row), key=lambda x: x[0])
    return sorted((row for number, (_, row) in latest.items() if number not in gone), key=str)


def test_archive_over_several_merges(spark, scratch):
    rows = made_up_lines()
    table = KeyedTable(spark, f"{scratch}/posts", ARCHIVE, "id", range_rows=20)
    for version, at in enumerate(range(0, 402, 150)):
        judged = judge_records(spark.createDataFrame(rows[at : at + 150], "line_id long, received_at timestamp, raw string"))
        archive_posts(judged, table, version)
        assert sorted(map(tuple, archived_posts(table).collect()), key=str) == expected(rows[: at + 150])
    everything = judge_records(spark.createDataFrame(rows, "line_id long, received_at timestamp, raw string"))
    archive_posts(everything, table, version + 1)
    assert sorted(map(tuple, archived_posts(table).collect()), key=str) == expected(rows)
    assert {r.line_id for r in other_rejects(everything).collect()} == {
        line for line, _, raw in rows if raw == "{" or raw.strip() and "text" not in (body := json.loads(raw)) and not isinstance(body.get("delete", {}).get("status", {}).get("id"), int)
    }
