"""A table kept by key, of which a merge rewrites only the parts that it changes.

Rows lie in ranges of an integer: the key itself where new keys follow the old ones, as with order ids, so that new rows
touch the last range only; else a hash of the key. A range that gets more rows than it may hold is split, so the number of
ranges follows the size of the table and a task never rewrites more than one.

A merge writes the ranges with new rows to a new folder and then lists, in one small file, the folder of every range.
Readers follow the newest list, so a merge that is cut off leaves the table as it was. Each list carries the version of its
merge: merging a version again changes nothing, which makes replays safe. Folders that no list names any more stay; they can be
removed when no reader uses them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.session import read_if_written

LOWEST = -(1 << 63)


class KeyRange(NamedTuple):
    """Rows from ``start`` up to the next range's start; without rows there is no folder."""

    start: int
    path: str | None
    rows: int


def range_of(position: Column, ranges: list[KeyRange]) -> Column:
    """The index of the range that holds ``position``."""
    starts = np.array([r.start for r in ranges], "int64")

    @F.pandas_udf("int")
    def find(positions: pd.Series) -> pd.Series:
        return pd.Series((np.searchsorted(starts, positions.to_numpy("int64"), "right") - 1).astype("int32"))

    return find(position) if len(ranges) > 1 else F.lit(0)


class KeyedTable:
    """The table in ``folder`` with columns ``schema``, kept by column ``key``.

    ``ordered`` says that the key is an integer that grows with time; it must stay the same for a table. A range holds up
    to ``range_rows`` rows, more only where a single key has them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str, ordered: bool = False, range_rows: int = 4_000_000):
        self.spark, self.folder, self.schema, self.key, self.range_rows = spark, folder, schema, key, range_rows
        self.position = F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)) if ordered else F.xxhash64(key)

    def ranges(self) -> tuple[int, list[KeyRange]]:
        """The version of the last merge, or -1, and all ranges in order."""
        lists = read_if_written(self.spark, f"{self.folder}/lists")
        if lists is None:
            return -1, [KeyRange(LOWEST, None, 0)]
        version = lists.agg(F.max("version")).first()[0]
        return version, sorted(KeyRange(*row) for row in lists.where(F.col("version") == version).select("start", "path", "rows").collect())

    def version(self) -> int:
        return self.ranges()[0]

    def read(self) -> DataFrame:
        return self._read(self.ranges()[1])

    def _read(self, ranges: Iterable[KeyRange]) -> DataFrame:
        paths = [r.path for r in ranges if r.path]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame, version: int, combine: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge ``rows`` as ``version``; False if that version, or a later one, was merged before.

        ``combine`` gets the stored and the new rows of changed ranges in one table and returns what stays of them.
        Its result must depend on rows with the same key only.
        """
        return self._merge(rows, version, lambda stored, new: combine(stored.unionByName(new)))

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Merge ``rows`` as ``version``, each in place of the stored rows with its key; all other stored rows stay as they are."""
        return self._merge(rows, version, lambda stored, new: stored.join(new.select(self.key), self.key, "left_anti").unionByName(new))

    def _merge(self, rows: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        known, ranges = self.ranges()
        if version <= known:
            return False
        staged = f"{self.folder}/incoming/{version}"
        rows.select(*self.schema.names, range_of(self.position, ranges).alias("key_range")).write.mode("overwrite").parquet(staged)
        incoming = self.spark.read.parquet(staged)
        sizes = {row["key_range"]: ranges[row["key_range"]].rows + row["count"] for row in incoming.groupBy("key_range").count().collect()}
        kept = [r for i, r in enumerate(ranges) if i not in sizes]
        overfull = {i for i, size in sizes.items() if size > self.range_rows}
        for name, chosen in (("split", overfull), ("whole", sizes.keys() - overfull)):
            if not chosen:
                continue
            new = incoming.where(F.col("key_range").isin(*chosen)).select(*self.schema.names)
            merged = combine(self._read(ranges[i] for i in chosen), new).select(*self.schema.names, range_of(self.position, ranges).alias("key_range"))
            if name == "split":  # in halves of what a range may hold, to leave room for more
                parts = -(-2 * sum(sizes[i] for i in chosen) // self.range_rows)
                placed = merged.repartitionByRange(parts, "key_range", self.position).withColumn("part", F.spark_partition_id())
            else:
                placed = merged.repartition("key_range").withColumn("part", F.lit(0))
            kept += self._write(placed, f"{self.folder}/rows/{version}/{name}", [(i, ranges[i].start) for i in sorted(chosen)])
        self.spark.createDataFrame(sorted(kept), "start long, path string, rows long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.folder}/lists/version={version}")
        return True

    def _write(self, placed: DataFrame, folder: str, starts: list[tuple[int, int]]) -> list[KeyRange]:
        """Store rows by ``key_range`` and ``part``, and list the ranges they make. The first of each old range begins where that did."""
        placed.write.mode("overwrite").partitionBy("key_range", "part").parquet(folder)
        stored = self.spark.read.schema(placed.schema).parquet(folder)
        found = stored.groupBy("key_range", "part").agg(F.min(self.position).alias("start"), F.count("*").alias("rows")).collect()
        made, firsts = [], dict(starts)
        for row in sorted(found, key=lambda row: (row["key_range"], row["start"])):
            start = firsts.pop(row["key_range"], row["start"])
            made.append(KeyRange(start, f"{folder}/key_range={row['key_range']}/part={row['part']}", row["rows"]))
        return made + [KeyRange(start, None, 0) for start in firsts.values()]
