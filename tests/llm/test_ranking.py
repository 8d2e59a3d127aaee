import math
import random
import re
from collections import Counter

import pytest

from tidepool.llm import ranking
from tidepool.llm.ranking import ranked_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string", "item_id int, text string, rank string"


def words(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), word) for word in TERM.findall(text or "")]


def expected(docs, items, k):
    """Every document scored for every item, straight from the formula."""
    counts = [(doc_id, Counter(words(text))) for doc_id, text, _ in docs if doc_id is not None]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(word for _, c in counts for word in c)
    found = []
    for item_id, text in {(i, t or "") for i, t, _ in items}:
        scored = []
        for (doc_id, c), n in zip(counts, sizes, strict=True):
            score = 0
            for word in words(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[word] + 1)))
                score += weight * (10**9 * c[word] // (1000 * c[word] + 12 * (75 + 25 * n * n_docs // total)))
            scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scored if s[0])[:k], 1)]
    return sorted(found, key=str)


def made_up(seed, rows):
    """Texts of invented words, a few of which are in most of them."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    return [(i, " ".join(pick.choices(vocabulary, [1 / (j + 1) for j in range(300)], k=pick.randint(0, 60))), None) for i in range(rows)]


@pytest.mark.parametrize("k", [1, 20])
def test_equals_scoring_every_document(spark, run_dir, k):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")  # several blocks in a task
    try:
        docs, items = made_up(1, 1500), made_up(2, 40)
        found = ranked_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), run_dir, k=k, batch_bytes=3000)
        assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items, k)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark, run_dir):
    docs = [
        (0, None, None), (1, "", None), (2, "!!", None), (3, "Äpfel, ÄPFEL apple's x-ray", None), (3, "Äpfel, ÄPFEL apple's x-ray", None),
        (None, "apple", None), (5, "apple " * 3000, None), (6, "X RAY x_ray\x00s", None), (7, "漢字 x", None),
    ]
    items = [(0, "APPLE apple x", None), (0, "APPLE apple x", None), (1, None, None), (2, "absent", None), (None, "äpfel Äpfel 漢字", None), (3, "x ray s", None)]
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    assert sorted(map(tuple, ranked_documents(*frames, f"{run_dir}/a").collect()), key=str) == expected(docs, items, 20)
    assert ranked_documents(frames[0].limit(0), frames[1], f"{run_dir}/b").collect() == []
    assert ranked_documents(frames[0], frames[1].limit(0), f"{run_dir}/c").collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(ranking, "PIECE", 7)
    text = "One two,three  four-FIVE sixseveneight \n nine"
    assert [word.decode() for part in terms_of(text) for word in part] == words(text)
