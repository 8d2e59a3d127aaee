import base64
import gzip
import hashlib
import io

from tidepool.llm.warc import copy_members, normalise, read_head, read_records, write_archives

SCHEMA = "page_id long, url string, html string, size string, archive string"


def test_pages_come_back(spark, run_dir):
    texts = [None, "", "<p>a</p>", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "<p>a</p>", "tiny", "tiny"]
    rows = [(i * 5 - 7, None if i == 2 else f"http://a.example/ {i}\n", text, "clash", None) for i, text in enumerate(texts)]
    for limit in (0, 5):
        archives = write_archives(spark.createDataFrame(rows, SCHEMA), f"{run_dir}/{limit}", min_payload=limit)
        found = {row["page_id"]: row for row in read_records(normalise(archives, f"{run_dir}/{limit}")).collect()}
        assert len(found) == len(rows)
        for page_id, _, text, *_ in rows:
            payload, row = (text or "").encode(), found[page_id]
            first = min(p for p, _, t, *_ in rows if (t or "") == (text or ""))
            stored = page_id == first or len(payload) < limit
            assert row["record_type"] == ("response" if stored else "revisit") and row["refers_to"] == (None if stored else first)
            assert row["payload_bytes"] == len(payload) and row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert row["payload"] == (payload if stored else None)


def test_repeated_rows_and_rows_without_an_id(spark, run_dir):
    rows = [(1, "u", "same", None, None), (1, "v", "same", None, None), (2, None, "same", None, None), (None, "u", "same", None, None)]
    found = read_records(normalise(write_archives(spark.createDataFrame(rows, SCHEMA), run_dir), run_dir)).collect()
    assert sorted((r["page_id"], r["record_type"], r["url"]) for r in found) == [(1, "response", "u"), (1, "response", "v"), (2, "revisit", "about:blank")]


def test_each_member_is_one_record():
    # Two made-up records in one gzip stream.
    records = [b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body) for body in (b"one\r\n\r\n", b"")]
    out = io.BytesIO()
    members = list(copy_members(io.BytesIO(b"".join(records)), out, 6))
    data = out.getvalue()
    assert [gzip.decompress(data[start : start + n]) for start, n in members] == records and sum(n for _, n in members) == len(data)
    assert read_head(io.BytesIO(b"\r\n\r\n")) is None


def test_empty_table(spark, run_dir):
    archives = write_archives(spark.createDataFrame([], SCHEMA), run_dir)
    assert archives.count() == 0 and read_records(normalise(archives, run_dir)).collect() == []
