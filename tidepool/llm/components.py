"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """node, root: each node of ``links`` (columns a, b) that isn't the smallest of its component, with the smallest.

    Every round ties the larger neighbours of each node to its smallest one, then the smaller ones, so
    long chains shrink fast. Rounds are written under ``folder``, which cuts the lineage. Links of a node with
    itself, repeated links and links in either direction are fine; no links give no rows.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    step = 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        ends = edges.selectExpr("stack(2, a, 1, b, 0) AS (node, up)").groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
        if not ends.where("up > 0 AND n > 1").count():  # every node has one link to a root, or is a root
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        others = larger.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = others.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()
