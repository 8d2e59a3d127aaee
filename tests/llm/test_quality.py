import random
import zlib

import numpy as np

from tidepool.llm.quality import isotonic, quality_scores, statistics


def test_held_out_accuracy_and_odd_rows(spark, run_dir):
    choice = random.Random(2)
    words = ["the", "river", "carried", "small", "boats", "toward", "a", "harbour", "where", "people", "waited", "for", "news"]
    docs, labels = [], []
    for i in range(800):
        good = choice.random() < 0.7
        text = " ".join(choice.choice(words) for _ in range(choice.randrange(20, 200)))
        docs.append((i, text + "." if good else text.upper().replace(" ", "!! "), good, "clash"))
        labels.append((i, int(good)))
    odd = [(900, None, None, None), (901, "", None, None), (902, "x" * 300_000, None, None), (5, docs[5][1], None, None)]
    labels += [(900, None), (None, 1), (5000, 0)]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, label boolean, score string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    found = quality_scores(frame, known, f"{run_dir}/all").collect()
    assert len(found) == len(docs) + len(odd) and all(0 <= row["score"] <= 1 for row in found)
    assert all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2) and row["predicted"] == int(row["score"] >= 0.7) for row in found)
    truth = {i: int(good) for i, _, good, _ in docs}
    held = [row["predicted"] == truth[row["doc_id"]] for row in found if row["held_out"] and row["doc_id"] in truth]
    assert len(held) > 100 and np.mean(held) > 0.97
    unknown = quality_scores(frame, known.limit(0), f"{run_dir}/unknown").collect()
    assert len(unknown) == len(found) and {row["score"] for row in unknown} == {0.5}
    assert quality_scores(frame.limit(0), known, f"{run_dir}/none").collect() == []


def test_isotonic_pools_falling_neighbours():
    assert isotonic(np.array([0, 3, 1, 4]), np.array([4, 4, 4, 4])).tolist() == [0, 0.5, 0.5, 1]


def test_statistics_are_finite():
    assert all(np.isfinite(statistics(text)).all() for text in (None, "", " ", "\n\n", "a", "é" * 10))
