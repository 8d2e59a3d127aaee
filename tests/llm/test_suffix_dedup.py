import random

import numpy as np

from tidepool.llm.suffix_dedup import find_common, remove_repeats, segments, suffix_order

SCHEMA = "doc_id long, text string, start string"


def brute_force(rows, span):
    seen = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - span + 1):
            seen[data[i : i + span]] = min(doc_id, seen.get(data[i : i + span], doc_id))
    out = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - span + 1):
            if seen[data[i : i + span]] < doc_id:
                gone[i : i + span] = b"\1" * span
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out.append((doc_id, len(data), sum(gone), runs, bytes(x for x, g in zip(data, gone, strict=True) if not g)))
    return sorted(out)


def test_suffix_order_is_sorted():
    choice = np.random.default_rng(4)
    for size, letters in ((1, 2), (2, 1), (70, 1), (300, 2), (3000, 3), (5000, 256)):
        data = choice.integers(0, letters, size).astype("uint8")
        order, raw = suffix_order(data, 50), data.tobytes()
        assert sorted(order.tolist()) == list(range(size))
        tops = [raw[i : i + 50] for i in order]
        assert tops == sorted(tops)


def test_matches_brute_force(spark):
    choice = random.Random(8)
    prose = lambda n: " ".join(choice.choice(["ab", "the", "löwe", "x", "of", "stone"]) for _ in range(n))
    passages = [prose(30) for _ in range(6)] + ["-" * 130, "y" * 50, "z" * 49]
    rows = [(i - 3, prose(choice.randrange(30)) + choice.choice(passages) + prose(choice.randrange(9)) + choice.choice(passages), "x") for i in range(120)]
    rows += [(500, None, None), (501, "", None), (502, rows[3][1], None), (503, rows[3][1], None), (503, rows[3][1], None), (504, "q\0" * 60, None), (505, "q\0" * 70, None)]
    for part_bytes, common in ((1 << 20, 5000), (2000, 5000), (2000, 20)):
        found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), part_bytes=part_bytes, common=common).collect()
        assert sorted((*row[:4], bytes(row[4])) for row in found) == brute_force(rows, 50)


def test_long_text_and_empty_table(spark):
    long = "".join(chr(97 + i * i % 23) + str(i) for i in range(300_000))
    rows = [(1, long, None), (2, long[1_000_000:1_100_000], None)]
    found = {row["doc_id"]: row for row in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1]["n_removed"], found[2]["n_removed"], found[2]["n_spans"]) == (0, 100_000, 1)
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_strings_at_the_end_meet_their_equals():
    choice = random.Random(5)
    for _ in range(300):
        text = choice.randbytes(50)
        (alone,), *_ = segments(np.array([1]), [text], np.array([0]), 50)
        (first, *_), *_ = segments(np.array([1]), [text + b"\0" * 50], np.array([0]), 50)
        assert alone["gram"] == first["gram"]


def test_copies_that_end_a_partition(spark):
    choice = random.Random(6)
    letters = lambda n: "".join(choice.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passages = [letters(50) for _ in range(100)]
    rows = [(i, passages[i] + letters(20), None) for i in range(100)] + [(100 + i, letters(20) + passages[i], None) for i in range(100)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 200), SCHEMA)
    found = remove_repeats(docs, part_bytes=1000).collect()
    assert sorted((*row[:4], bytes(row[4])) for row in found) == brute_force(rows, 50)


def test_common_passage_is_not_sent_to_one_task(spark):
    choice = random.Random(7)
    letters = lambda n: "".join(choice.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage, phrase = letters(300), letters(30)
    rows = [(i, letters(60) + (passage if i % 3 else phrase) + letters(60), None) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    common = find_common(docs, 50, 100)
    ids, texts = np.array([row[0] for row in rows]), [row[1].encode() for row in rows]
    largest = lambda *known: np.unique(segments(ids, texts, 0 * ids, 50, *known)[0]["gram"], return_counts=True)[1].max()
    assert largest() >= 400
    assert largest(common) < 100
    found = remove_repeats(docs, part_bytes=5000, common=100).collect()
    assert sorted((*row[:4], bytes(row[4])) for row in found) == brute_force(rows, 50)
