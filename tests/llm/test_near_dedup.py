import random

import numpy as np

from tidepool.llm.components import components
from tidepool.llm.near_dedup import least_matches, near_duplicates
from tidepool.llm.shingles import shingle_set, word_hashes

SCHEMA = "doc_id long, text string, kept string, root int"


def brute_force(rows, size):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    root = {doc_id: doc_id for doc_id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((d, len(sets[d]), find(d), find(d) == d) for d, *_ in rows)


def test_matches_brute_force(spark, run_dir):
    choice = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    bases = [[choice.choice(words) for _ in range(60)] for _ in range(12)]
    rows = [(i, text, "clash", 1) for i, text in enumerate([None, "", " \n", "One", "one", "a b", "A\tB", "b a", "long " * 9000, "é é", "É é"])]
    for i in range(260):
        text = list(bases[0] if i % 3 == 0 else choice.choice(bases))
        for _ in range(choice.choice([0, 0, 1, 2, 3, 4, 9])):
            text[choice.randrange(60)] = choice.choice(words)
        rows.append((100 + i, " ".join(text), None, None))
    rows.append(rows[20])
    for size in (2, 5):
        found = near_duplicates(spark.createDataFrame(rows, SCHEMA), f"{run_dir}/{size}", words=size)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, size)


def test_shingles():
    assert len(word_hashes(" A bc\x0bbc a ")) == 4 and len(np.unique(word_hashes(" A bc\x0bbc a "))) == 2
    assert [len(shingle_set(text, 3)) for text in (None, " ", "a", "a b", "a b c", "a b c a b c")] == [0, 0, 1, 1, 1, 3]


def test_batches_prune_only_unlikely_pairs():
    least = least_matches(0.8, 0.001)
    assert least == sorted(least) and least[0] < 12 and 70 < least[-1] < 96


def test_chains_and_loops_become_components(spark, run_dir):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (9, 3), (3, 9), (9, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), f"{run_dir}/some").collect()))
    assert found == {i: 100 for i in range(101, 161)} | {9: 3, 7: 3}


def test_empty_table(spark, run_dir):
    assert near_duplicates(spark.createDataFrame([], SCHEMA), run_dir).collect() == []
