import math

import numpy as np
import pytest

from tidepool.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, asked, k):
    """Every pair compared in plain Python."""
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in rows if usable(v)]
    found = []
    for query, q in {i: v for i, v in whole if asked(i)}.items():
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in whole if i != query)
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def rows_of(kind):
    random = np.random.default_rng(3)
    if kind == "clusters":  # far apart, so that most blocks aren't needed
        centres = random.normal(size=(12, 6)) * 20
        data = centres[random.integers(0, 12, 3000)] + random.normal(size=(3000, 6))
    elif kind == "ties":  # few different vectors, one of them in half of the rows
        data = random.integers(-1, 2, size=(900, 4)).astype(float)
        data[::2] = [1, 0, 1, 0]
    else:
        data = random.normal(size=(400, 5)) * 3e4  # products that need 64-bit numbers
    return [(i * 3, v.tolist(), "clash") for i, v in enumerate(data)]


@pytest.mark.parametrize("kind", ["clusters", "ties", "large"])
@pytest.mark.parametrize("task_rows", [500, 4_000_000])
def test_equals_comparing_all_pairs(spark, run_dir, kind, task_rows):
    rows = rows_of(kind)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(frame, frame.where("vec_id % 30 = 0"), run_dir, pivots=12, groups=3, task_rows=task_rows)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 30 == 0, 5)


def test_blocks_too_far_away_are_not_sent(spark, run_dir):
    frame = spark.createDataFrame(rows_of("clusters"), SCHEMA)
    found = nearest_vectors(frame, frame.where("vec_id % 300 = 0"), run_dir, pivots=60)
    assert found.count() == 150
    searched = spark.read.parquet(f"{run_dir}/needed").selectExpr("sum(size(asked))").first()[0]
    cells = spark.read.parquet(f"{run_dir}/queries").select("cell").distinct().count()
    assert searched < 0.3 * cells * spark.read.parquet(f"{run_dir}/blocks").count()


def test_odd_rows(spark, run_dir):
    rows = [
        (0, [1.0, 2.0], None), (1, None, None), (2, [None, 1.0], None), (3, [float("nan"), 1.0], None), (4, [float("inf"), 1.0], None),
        (5, [], None), (6, [1.0], None), (7, [-1.0, -1.0], None), (7, [-1.0, -1.0], None), (8, [1.0, 2.0], None),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(frame, frame, f"{run_dir}/a", k=3)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: True, 3)
    assert nearest_vectors(frame.limit(0), frame, f"{run_dir}/b").collect() == []
    assert nearest_vectors(frame, frame.limit(0), f"{run_dir}/c").collect() == []
    assert nearest_vectors(frame.where("vec_id = 0"), frame.where("vec_id = 0"), f"{run_dir}/d").collect() == []
