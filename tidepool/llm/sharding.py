"""Sharding by histogram sort: split a table into shards of near equal bytes in one exchange.

Rows are ordered by a hash of their text, then by id, so equal texts lie side by side. Splitters
between shards start as evenly spaced guesses. Each round counts the exact bytes below a few
candidate keys around every splitter, in all partitions at once, and narrows the range in which the
splitter lies, until every splitter meets the tolerance. Only then are the rows exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Keys are pairs of unsigned 64-bit numbers (hash, id); as one integer, the hash leads.
ID_SPAN = 1 << 64
SIGN = 1 << 63
#: Candidate keys of one round over all open splitters; each gets 15 at least and 1,000 at most.
PROBES = 20_000


def row_size(text_col: str = "text"):
    """UTF-8 bytes of the text (null: none) plus 16 for the row itself."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long")


def _unsigned(values: pd.Series) -> np.ndarray:
    return values.to_numpy("int64").view("uint64") ^ np.uint64(SIGN)


def keys_below(hashes: np.ndarray, ids: np.ndarray, keys: list[int]) -> np.ndarray:
    """For each row, how many of the sorted ``keys`` are at most its own key."""
    key_hash = np.array([k // ID_SPAN for k in keys], "uint64")
    key_id = np.array([k % ID_SPAN for k in keys], "uint64")
    first, last = np.searchsorted(key_hash, hashes, "left"), np.searchsorted(key_hash, hashes, "right")
    tied = np.flatnonzero(first < last)
    for start in np.unique(first[tied]):
        rows = tied[first[tied] == start]
        last[rows] = start + np.searchsorted(key_id[start : last[rows[0]]], ids[rows], "right")
    return last


@dataclass
class Splitter:
    """A boundary between shards: the range [low, high] of keys it lies in and what is below ``low``."""

    target: float
    low: int
    high: int
    bytes_below: int = 0
    rows_below: int = 0
    done: bool = False

    def probes(self, count: int) -> list[int]:
        step = max(1, (self.high - self.low) // (count + 1))
        keys = {min(self.high, self.low + step * i) for i in range(1, count + 1)}
        whole_hashes = {-(-k // ID_SPAN) * ID_SPAN for k in keys}  # do not cut a group of equal texts if others will do
        return sorted(k for k in (whole_hashes if step >= ID_SPAN else keys | whole_hashes) if self.low < k <= self.high)


def count_below(rows: DataFrame, keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows of ``rows`` (hash, id, size) below each of the sorted ``keys``."""
    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, counts = np.zeros(len(keys) + 1, "int64"), np.zeros(len(keys) + 1, "int64")
        for batch in batches:
            bins = keys_below(_unsigned(batch["hash"]), _unsigned(batch["id"]), keys)
            np.add.at(sizes, bins, batch["size"].to_numpy("int64"))
            counts += np.bincount(bins, minlength=len(counts))
        full = np.flatnonzero(counts)
        yield pd.DataFrame({"bin": full, "size": sizes[full], "rows": counts[full]})

    bins = rows.mapInPandas(histogram, "bin long, size long, rows long").groupBy("bin").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows"))
    sizes, counts = np.zeros(len(keys) + 1, "int64"), np.zeros(len(keys) + 1, "int64")
    for row in bins.collect():
        sizes[row["bin"]], counts[row["bin"]] = row["size"], row["rows"]
    return np.cumsum(sizes)[:-1], np.cumsum(counts)[:-1]


def find_splitters(rows: DataFrame, parts: int, tolerance: float) -> list[Splitter]:
    """Splitters of ``rows`` (hash, id, size) into ``parts`` ranges of equal bytes.

    Each is off by at most ``tolerance`` of a range, or lies beside a single key that is larger.
    """
    whole = rows.agg(F.sum("size"), F.count("*")).first()
    total = whole[0] or 0
    slack = tolerance * total / parts
    splitters = [Splitter(total * i / parts, 0, ID_SPAN * ID_SPAN - 1) for i in range(1, parts)]
    while total and (open_ := [s for s in splitters if not s.done]):
        count = min(1000, max(15, PROBES // len(open_)))
        keys = sorted({k for s in open_ for k in s.probes(count)})
        if not keys:
            break
        below, rows_below = count_below(rows, keys)
        for s in open_:
            _narrow(s, keys, below, rows_below, slack)
    return splitters


def _narrow(s: Splitter, keys: list[int], below: np.ndarray, rows_below: np.ndarray, slack: float) -> None:
    at = int(np.searchsorted(below, s.target, "right")) - 1  # the last key with no more bytes below than wanted
    inside = [i for i in (at, at + 1) if 0 <= i < len(keys) and s.low <= keys[i] <= s.high]
    best = min(inside, key=lambda i: abs(below[i] - s.target), default=None)
    if at >= 0 and keys[at] >= s.low:
        s.low, s.bytes_below, s.rows_below = keys[at], int(below[at]), int(rows_below[at])
    if at + 1 < len(keys):
        s.high = min(s.high, keys[at + 1])
    if best is not None and abs(below[best] - s.target) <= slack:
        s.low, s.bytes_below, s.rows_below, s.done = keys[best], int(below[best]), int(rows_below[best]), True
    elif s.high - s.low <= 1:
        s.done = True


def keep_groups_whole(rows: DataFrame, splitters: list[Splitter], per_shard: int, slack: float) -> None:
    """Move each border of a shard that cuts a group of equal texts to the nearer edge of that group.

    A border stays where the move would put it off by more than ``slack`` bytes. Splitters within a shard that a border passes go along with it.
    """
    cut = [i for i in range(per_shard - 1, len(splitters), per_shard) if splitters[i].low % ID_SPAN]
    groups = {i: splitters[i].low // ID_SPAN for i in cut}
    edges = sorted({(group + side) * ID_SPAN for group in groups.values() for side in (0, 1) if group + side < ID_SPAN})
    if not edges:
        return
    below = dict(zip(edges, zip(*count_below(rows, edges), strict=True), strict=True))
    for i, group in groups.items():
        target = splitters[i].target
        edge = min((e for e in (group * ID_SPAN, (group + 1) * ID_SPAN) if e in below), key=lambda e: abs(below[e][0] - target))
        if abs(below[edge][0] - target) > slack:
            continue
        passed = [j for j, s in enumerate(splitters) if (j < i and s.low > edge) or (j > i and s.low < edge)]
        for j in (i, *passed):
            splitters[j].low, (splitters[j].bytes_below, splitters[j].rows_below) = edge, map(int, below[edge])


def shard_by_bytes(
    docs: DataFrame, folder: str, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
    tolerance: float = 0.005, group_tolerance: float = 0.05, part_bytes: int = 256 << 20,
) -> DataFrame:
    """``docs`` with shard (0 to ``shards`` - 1) and slot (0, 1, 2, ... within the shard) appended.

    Shards have near equal bytes (see row_size). Equal texts lie side by side and share a shard unless
    that would move a border by more than ``group_tolerance`` of a shard. Shards above ``part_bytes`` are sorted by several tasks. ``folder`` is a
    new shared folder for the sizes. Null texts count as empty; repeated rows get slots of their own; columns
    of ``docs`` named shard or slot are replaced; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    key = docs.select(text_hash.alias("hash"), F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"), row_size(text_col).alias("size"))
    key.write.parquet(f"{folder}/sizes")
    sizes = spark.read.schema(key.schema).parquet(f"{folder}/sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * part_bytes)))
    splitters = find_splitters(sizes, shards * per_shard, tolerance)
    keep_groups_whole(sizes, splitters, per_shard, group_tolerance * total / shards)
    borders = [s.low for s in splitters]

    @F.pandas_udf("int")
    def part_of(hashes: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(keys_below(_unsigned(hashes), _unsigned(ids), borders).astype("int32"))

    starts = [0, *(s.rows_below for s in splitters)]
    firsts = [(i, starts[i] - starts[i - i % per_shard]) for i in range(len(starts))]
    offsets = spark.createDataFrame(firsts, "`_part` int, `_first` long")
    keyed = docs.drop("shard", "slot").withColumns({"_hash": text_hash, "_id": F.coalesce(F.col(id_col).cast("long"), F.lit(0))})
    placed = keyed.withColumn("_part", part_of("_hash", "_id"))
    order = Window.partitionBy("_part").orderBy("_hash", "_id")
    numbered = placed.withColumn("_row", F.row_number().over(order)).join(F.broadcast(offsets), "_part")
    return numbered.withColumns({
        "shard": F.floor(F.col("_part") / per_shard).cast("int"), "slot": F.col("_first") + F.col("_row") - 1,
    }).drop("_hash", "_id", "_part", "_row", "_first")
