"""Chunk framing against a byte-level Python framer, on made-up chunks and the odd table."""

import duckdb

from helpers import ODD
from tidepool.jobs import feed
from tidepool.sources.chunks import frame_records


def python_frame(rows):
    by_conn = {}
    for conn, no, body in rows:
        by_conn.setdefault(conn, []).append((no, bytes(body)))
    out = []
    for conn, chunks in by_conn.items():
        parts = b"".join(b for _, b in sorted(chunks)).split(b"\r\n")
        k = 0
        for i, part in enumerate(parts):
            text = part.decode("utf-8", "replace")
            if text.strip(" \t\r\n") == "":
                continue
            out.append((conn, k, text, i < len(parts) - 1))
            k += 1
    return sorted(out)


def test_made_up_chunks(spark):
    # Made-up chunks: CR LF and a multi-byte character straddling chunks, blank records, a cut tail.
    rows = [
        (1, 0, b"ab\r"),
        (1, 1, b"\ncaf\xc3"),
        (1, 2, b"\xa9\r\n\r\n  \r\nx"),
        (2, 0, b"\r\n"),
        (3, 0, b"q\xe2\x82"),
        (4, 0, b"a\r\nb"),
        (4, 1, b"c\r"),
        (4, 2, b"\n"),
    ]
    df = spark.createDataFrame(rows, "conn_id long, chunk_no int, body binary")
    assert sorted(tuple(r) for r in frame_records(df).collect()) == python_frame(rows)


def test_odd_table(spark):
    rows = duckdb.sql(f"SELECT conn_id, chunk_no, body FROM '{ODD}/feed_chunks.parquet'").fetchall()
    got = sorted(tuple(r) for r in feed.frame_records(spark, ODD).collect())
    assert got == python_frame(rows)


def test_chunk_validation_counts_add_up(spark):
    rows = feed.chunk_record_validation(spark, ODD).collect()
    assert rows
    for r in rows:
        assert r.records == r.valid + r.malformed + r.missing_fields
        assert r.unterminated in (0, 1)


def python_top_words(records, n=15):
    import collections
    import json as _json

    import regex

    from test_records import python_status
    from tidepool.functions.text import STOP_WORDS, TRACK_KEYWORDS

    stop = set(STOP_WORDS)
    counts = collections.Counter()
    for raw in records:
        if python_status(raw) != "valid":
            continue
        text = _json.loads(raw)["text"]
        found = {w.lower() for w in regex.findall(r"[\p{L}\p{N}_]+", text)}
        if not found & set(TRACK_KEYWORDS):
            continue
        for piece in text.split(" "):
            if regex.fullmatch(r"[A-Za-z0-9_]+", piece) and piece.lower() not in stop:
                counts[piece.lower()] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:n]
    return [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]


def test_trending_from_chunks_matches_brute_force(spark):
    rows = duckdb.sql(f"SELECT conn_id, chunk_no, body FROM '{ODD}/feed_chunks.parquet'").fetchall()
    expected = python_top_words([rec for _, _, rec, _ in python_frame(rows)])
    got = [tuple(r) for r in feed.trending_words_from_chunks(spark, ODD).orderBy("rank").collect()]
    assert got == expected


def test_chunk_validation_matches_brute_force(spark):
    from test_records import python_status

    rows = duckdb.sql(f"SELECT conn_id, chunk_no, body FROM '{ODD}/feed_chunks.parquet'").fetchall()
    framed = python_frame(rows)
    expected = {}
    for conn in {r[0] for r in rows}:
        mine = [f for f in framed if f[0] == conn]
        st = [python_status(f[2]) for f in mine]
        expected[conn] = (len(mine), st.count("valid"), st.count("malformed"), st.count("missing_fields"),
                          sum(1 for f in mine if not f[3]))
    got = {r.conn_id: (r.records, r.valid, r.malformed, r.missing_fields, r.unterminated)
           for r in feed.chunk_record_validation(spark, ODD).collect()}
    assert got == expected
