from collections import defaultdict

from pyspark.sql import functions as F

from tidepool.llm.sharding import row_size, shard_by_bytes

SCHEMA = "doc_id long, text string, shard string"


def test_near_equal_shards_with_a_hot_text(spark, run_dir):
    rows = [(i, "hot " * 50 if i % 3 == 0 else f"text {i} " * (i % 40), "clash") for i in range(6000)]
    rows += [(-5, None, None), (None, "no id", None), (7, "", None), (7, "", None)]
    for name, part_bytes in (("one", 1 << 30), ("several", 20_000)):
        placed = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), f"{run_dir}/{name}", 8, tolerance=0.02, part_bytes=part_bytes)
        found = placed.withColumn("size", row_size()).collect()
        assert len(found) == len(rows)
        sizes, slots = defaultdict(int), defaultdict(list)
        for row in found:
            sizes[row["shard"]] += row["size"]
            slots[row["shard"]].append(row["slot"])
        mean = sum(sizes.values()) / 8
        assert set(sizes) == set(range(8)) and all(abs(size - mean) < 0.05 * mean for size in sizes.values())
        assert all(sorted(of) == list(range(len(of))) for of in slots.values())


def test_equal_texts_share_a_shard(spark, run_dir):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("copy of "), F.col("id") % 1000).alias("text"))
    placed = shard_by_bytes(docs, run_dir, 5, tolerance=0.05)
    assert placed.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_borders_move_to_the_edge_of_a_group(spark, run_dir):
    # 400 texts of very different sizes, each found 1 to 40 times; the largest group is about a tenth of a shard.
    rows = [(i * 100 + copy, f"text {i} " * (1 + i % 7), None) for i in range(400) for copy in range(1 + i * 7 % 40)]
    for name, part_bytes in (("one", 1 << 30), ("several", 10_000)):
        found = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), f"{run_dir}/{name}", 12, group_tolerance=0.1, part_bytes=part_bytes).withColumn("size", row_size()).collect()
        shards, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
        for row in found:
            shards[row["text"]].add(row["shard"])
            sizes[row["shard"]] += row["size"]
            slots[row["shard"]].append(row["slot"])
        mean = sum(sizes.values()) / 12
        assert max(map(len, shards.values())) == 1 and len(found) == len(rows)
        assert all(abs(size - mean) <= 0.2 * mean for size in sizes.values())
        assert all(sorted(of) == list(range(len(of))) for of in slots.values())


def test_few_or_no_rows(spark, run_dir):
    assert shard_by_bytes(spark.createDataFrame([], SCHEMA), f"{run_dir}/none", 4).collect() == []
    one = shard_by_bytes(spark.createDataFrame([(1, "a", "x")], SCHEMA), f"{run_dir}/one", 4).collect()
    assert [r["slot"] for r in one] == [0] and 0 <= one[0]["shard"] < 4
