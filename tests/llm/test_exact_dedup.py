import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tidepool.llm.exact_dedup import directory, directory_bits, exact_duplicates

SCHEMA = "doc_id long, text string, kept string, address int"


def expected(rows):
    groups = defaultdict(list)
    clean = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    for doc_id, text, *_ in rows:
        groups[clean(text)].append((-len(text or ""), doc_id))
    return sorted(
        (d, min(groups[clean(t)])[1], len(groups[clean(t)]), d == min(groups[clean(t)])[1], hashlib.sha256(clean(t).encode()).hexdigest())
        for d, t, *_ in rows
    )


def odd_rows():
    texts = [None, "", " \t\n", "a b", "ab", "a  b", "a b", "é", "é", "x" * 50_000, "x " * 50_000, "a b", "\x0bq\x0c", "q", "\x1cq"]
    rows = [(i * 3 - 4, text, "clash", 1) for i, text in enumerate(texts)]
    return rows + [(1000 + i, "hot text" if i % 2 else f"own {i}", None, None) for i in range(200)] + [rows[3]]


def test_matches_brute_force(spark, run_dir):
    rows = odd_rows()
    for name, bits in (("full", 64), ("chained", 2)):
        found = exact_duplicates(spark.createDataFrame(rows, SCHEMA), f"{run_dir}/{name}", bucket_entries=20, address_bits=bits)
        assert sorted(map(tuple, found.collect())) == expected(rows)


def test_overfull_buckets_split(spark):
    entries = spark.range(4000).select(F.xxhash64("id").alias("address"))
    bits = directory_bits(4000, 300)
    found = directory(entries, 300, bits)
    sizes = entries.withColumn("cell", F.shiftrightunsigned("address", 64 - bits)).join(found, "cell").groupBy("bucket", "depth").count().collect()
    assert sum(r["count"] for r in sizes) == 4000 and max(r["count"] for r in sizes) <= 300 and min(r["depth"] for r in sizes) >= 4
    assert directory_bits(0, 300) == 2 and directory_bits(10**12, 100_000) > 20


def test_empty_table(spark, run_dir):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA), f"{run_dir}/none").collect() == []
