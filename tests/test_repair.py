"""Repairing stored fills: what goes, what stays unchanged and what is added."""

from collections import Counter, defaultdict

import pytest
from helpers import ODD, SF
from pyspark.sql import functions as F

from tidepool.operators.stored import repair_executions
from tidepool.sources.tables import read_table


@pytest.mark.parametrize("root", [SF, ODD])
def test_repair(spark, scratch, root):
    log, fills = read_table(spark, root, "order_log"), read_table(spark, root, "order_executions")
    clock = F.lit("2026-10-05 00:00:01").cast("timestamp")  # before most stored fills
    repaired = repair_executions(log, fills, f"{scratch}/a", clock)
    rows, orders = {r.execution_id: r for r in repaired.collect()}, {r.order_id: r for r in log.collect()}
    first = {}
    for r in sorted(fills.collect()):
        first.setdefault((r.order_id, r.execution_date, r.quantity), r)
    kept = {r.execution_id: r for r in first.values() if r.order_id in orders}
    top = fills.agg(F.max("execution_id")).first()[0]
    assert {i: r for i, r in rows.items() if i <= top} == kept
    added = sorted(r for i, r in rows.items() if i > top)
    stored = Counter(r.order_id for r in kept.values())
    lacking = {o: 3 - stored[o] for o, r in orders.items() if stored[o] < 3 and (r.quantity or 0) >= 3}
    assert [r.order_id for r in added] == [o for o in sorted(lacking) for _ in range(lacking[o])]
    assert [r.execution_id for r in added] == list(range(top + 1, top + 1 + len(added)))
    dates = defaultdict(list)
    for r in rows.values():
        dates[r.order_id].append(r.execution_date)
    for r in added:
        assert 0 <= r.quantity < orders[r.order_id].quantity // 3
        assert r.execution_date is not None and dates[r.order_id].count(r.execution_date) == 1
    removed = spark.read.parquet(f"{scratch}/a/judged").where("NOT kept")
    assert {r.execution_id: r.reason for r in removed.collect()} == {
        r.execution_id: "orphan" if first[r.order_id, r.execution_date, r.quantity] == r else "replayed" for r in fills.collect() if r.execution_id not in kept
    }
    again = repair_executions(log, repaired, f"{scratch}/b", clock)
    assert sorted(again.collect(), key=str) == sorted(rows.values(), key=str)
    rerun = repair_executions(log, fills, f"{scratch}/a", clock)  # over what an earlier run wrote
    assert sorted(rerun.collect(), key=str) == sorted(rows.values(), key=str)
