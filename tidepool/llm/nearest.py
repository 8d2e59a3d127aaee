"""Exact nearest vectors by inner product, with a join over Voronoi cells.

Each vector belongs to the nearest of a few pivots. The vectors of a cell are stored in blocks that lie about equally far from the
pivot, so a cell that holds a third of all vectors is many blocks. Summaries of the cells give, for every cell of queries, a
score that its ``k`` best vectors reach at least; by the triangle inequality, a block whose vectors all stay below it
isn't needed there. Cells of queries form a few groups. A block is sent once to each group that needs it, searched there for the cells
that need it, and the best of all blocks are merged. Pivots only decide how much is sent: results are exact for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of vectors in a block, and scores held at once while it is searched.
BLOCK, SCORES = 2 << 20, 4 << 20
#: Queries whose best vectors a task holds before it passes them on.
HELD = 1_000_000
LOWEST = np.iinfo("int64").min


def as_bytes(numbers: np.ndarray) -> tuple[list[bytes], int]:
    """Each row of whole numbers as bytes, and the size of a number: 2 where all fit, else 8."""
    width = 2 if not numbers.size or np.abs(numbers).max() < 2**15 else 8
    return [row.tobytes() for row in numbers.astype(f"<i{width}")], width


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products as whole numbers, in floating point where that is exact, since it is faster."""
    largest = [np.square(x, dtype="float64").sum(axis=1).max() for x in (queries, vectors)]
    bound = np.sqrt(largest[0] * largest[1])
    kind = "float32" if bound < 2**23 else "float64" if bound < 2**52 else "int64"
    return queries.astype(kind) @ vectors.astype(kind).T


class BestRows:
    """The ``k`` best rows for each of some queries: highest score first, then smallest id."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.ids = np.full((len(query_ids), k), np.iinfo("int64").max)
        self.scores = np.full((len(query_ids), k), LOWEST)

    def add(self, rows: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer ``vectors`` to the queries at ``rows``; none gets a vector with its own id."""
        step = max(1, SCORES // len(ids))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            matrix = scores(queries[at : at + step], vectors)
            own_who, own_what = np.nonzero(self.query_ids[some][:, None] == ids)
            matrix[own_who, own_what] = LOWEST
            last, last_id = self.scores[some, -1].astype(matrix.dtype), self.ids[some, -1]
            if (last == LOWEST).any() and len(ids) > self.k:
                least = np.partition(matrix, -self.k, axis=1)[:, -self.k]
                last_id = np.where(least > last, np.iinfo("int64").max, last_id)
                last = np.maximum(last, least)
            better = matrix > last[:, None]
            tie_who, tie_what = np.nonzero(matrix == last[:, None])
            better[tie_who, tie_what] = (ids[tie_what] < last_id[tie_who]) & (last[tie_who] > LOWEST)
            who, what = np.nonzero(better)
            self.merge(some, who, ids[what], matrix[who, what].astype("int64"))

    def merge(self, rows: np.ndarray, who: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        touched, who = np.unique(who, return_inverse=True)
        rows = rows[touched]
        who = np.append(who, np.repeat(np.arange(len(rows)), self.k))
        ids, score = np.append(ids, self.ids[rows]), np.append(score, self.scores[rows])
        order = np.lexsort((ids, -score.astype("float64") if (np.abs(score[score > LOWEST]) < 2**52).all() else ~score, who))
        who, ids, score = who[order], ids[order], score[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        top = place < self.k
        self.ids[rows[who[top]], place[top]], self.scores[rows[who[top]], place[top]] = ids[top], score[top]

    def table(self) -> pd.DataFrame:
        who, place = np.nonzero(self.scores > LOWEST)
        return pd.DataFrame({"query_id": self.query_ids[who], "vec_id": self.ids[who, place], "score": self.scores[who, place]})


def reached_scores(groups: pd.DataFrame, cells: pd.DataFrame, pivots: np.ndarray, count: int) -> pd.DataFrame:
    """For each cell of queries and each cell of vectors: how far apart their pivots are, and the score that ``count`` vectors reach.

    With d the distance of two vectors and a, b their lengths, their inner product is (a² + b² - d²) / 2. ``inner`` is a distance from
    the pivot within which a cell has ``n`` vectors.
    """
    tables = []
    for group in groups.itertuples(index=False):
        apart = np.sqrt(((pivots[cells["cell"]] - pivots[group.asked]) ** 2).sum(axis=1))
        least = (group.asked_short**2 + cells["short"].to_numpy() ** 2 - (apart + group.asked_far + cells["inner"].to_numpy()) ** 2) / 2
        order = np.argsort(-least)
        enough = np.searchsorted(np.cumsum(cells["n"].to_numpy()[order]), count)
        reached = least[order[enough]] if enough < len(order) else -np.inf
        tables.append(pd.DataFrame({
            "cell": cells["cell"], "asked": group.asked, "apart": apart, "asked_far": group.asked_far, "asked_long": group.asked_long,
            "reached": reached - 1e-6 * abs(reached) - 1 if np.isfinite(reached) else -1e300,  # rounding never drops a block
        }))
    return pd.concat(tables)


def highest_score() -> Column:
    """The highest score that a vector of a block can have with a query of another cell."""
    gap = F.greatest(F.lit(0.0), F.expr("apart - asked_far - far"), F.expr("near - apart - asked_far"))
    return (F.pow("asked_long", F.lit(2)) + F.pow("long", F.lit(2)) - gap * gap) / 2


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, folder: str, k: int = 5, scale: int = 256, pivots: int = 64, groups: int = 4,
    task_rows: int = 4_000_000, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """query_id, rank, vec_id, score: for each row of ``queries``, the ``k`` rows of ``vectors`` with the highest scores.

    A score is the inner product of both vectors after each component x became floor(``scale`` * x); scores that exceed 64 bits
    are undefined. Equal scores go by the smaller id. A query never finds rows with its own id; with fewer other rows than ``k``, it gets all.
    Vectors that are null or hold a null, an infinite component or NaN take no part, nor do rows without an id. A shorter vector counts as
    ending in zeros. Of queries with the same id, the smallest vector counts; repeated rows of ``vectors`` take a place each.
    Other columns are ignored; an empty table gives no rows. ``folder`` takes the stored blocks.

    Up to ``pivots`` vectors serve as pivots, whose cells form ``groups`` groups of queries; a block is sent to each group at most once.
    About ``task_rows`` vectors are searched in a task.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id IS NOT NULL")
        return named.where("v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")

    data = usable(vectors)
    asked = usable(queries).groupBy("id").agg(F.min("v").alias("v"))
    count, size = data.agg(F.count("*"), F.max(F.size("v"))).first()
    size = max(1, size or 0, asked.agg(F.max(F.size("v"))).first()[0] or 0)
    own = data.join(asked.select("id"), "id").groupBy("id").count().agg(F.max("count")).first()[0] or 0

    def whole(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), size))
        for row, vector in zip(out, column, strict=True):
            row[: len(vector)] = vector
        return np.clip(np.floor(out * scale), -(2.0**62), 2.0**62)

    sample = data.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()
    centres = whole(sample["v"]) if len(sample) else np.zeros((1, size))
    heads = centres[:groups]  # each cell is in the group of the nearest of the first pivots
    group_of = np.array([((heads - centre) ** 2).sum(axis=1).argmin() for centre in centres])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = whole(batch["v"])
            cell = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
            data, width = as_bytes(rows)
            yield pd.DataFrame({
                "id": batch["id"], "cell": cell, "part": group_of[cell], "away": np.sqrt(((rows - centres[cell]) ** 2).sum(axis=1)),
                "length": np.sqrt((rows**2).sum(axis=1)), "v": data, "width": width,
            })

    def stored_blocks(rows: DataFrame, by: str, name: str) -> DataFrame:
        """``rows`` in blocks with the same ``by``, each with its summary."""

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for (key, width), part in batch.groupby([by, "width"]):
                    step = max(1, BLOCK // (size * width))
                    for at in range(0, len(part), step):
                        some = part.iloc[at : at + step]
                        away, length = some["away"], some["length"]
                        yield pd.DataFrame({
                            by: [key], "n": [len(some)], "near": [away.min()], "far": [away.max()], "short": [length.min()], "long": [length.max()],
                            "width": [width], "ids": [some["id"].to_numpy("<i8").tobytes()], "cells": [some["cell"].to_numpy("<i4").tobytes()],
                            "v": [b"".join(some["v"])],
                        })

        schema = f"{by} int, n long, near double, far double, short double, long double, width int, ids binary, cells binary, v binary"
        ranges = rows.repartitionByRange(by, "away", "id").sortWithinPartitions(by, "away", "id")
        blocks = ranges.mapInPandas(pack, schema).withColumn("block", F.monotonically_increasing_id())
        blocks.write.parquet(f"{folder}/{name}")
        return spark.read.schema(blocks.schema).parquet(f"{folder}/{name}")

    placed = "id long, cell int, part int, away double, length double, v binary, width int"
    asked.mapInPandas(assign, placed).write.parquet(f"{folder}/queries")
    asked_rows = spark.read.schema(placed).parquet(f"{folder}/queries")
    asked_blocks = stored_blocks(asked_rows, "part", "query-blocks")
    blocks = stored_blocks(data.mapInPandas(assign, placed), "cell", "blocks")

    enough = k + own  # the best vectors of a query may be its own rows
    inner = F.min(F.when(F.col("n") >= enough, F.col("far")))
    cells = blocks.groupBy("cell").agg(
        F.when(inner.isNull(), F.sum("n")).otherwise(enough).alias("n"), F.coalesce(inner, F.max("far")).alias("inner"), F.min("short").alias("short")
    ).toPandas()
    asked_cells = asked_rows.groupBy(F.col("cell").alias("asked"), "part").agg(
        F.max("away").alias("asked_far"), F.min("length").alias("asked_short"), F.max("length").alias("asked_long")
    ).toPandas()
    if not len(cells) or not len(asked_cells):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    bounds = reached_scores(asked_cells, cells, centres, enough).merge(asked_cells[["asked", "part"]], on="asked")

    near = blocks.join(F.broadcast(spark.createDataFrame(bounds)), "cell").where(highest_score() >= F.col("reached"))
    spread = -(-count // task_rows)
    needed = near.groupBy("block", F.col("part").cast("int")).agg(F.collect_set(F.col("asked").cast("int")).alias("asked"))
    needed.write.parquet(f"{folder}/needed")
    needed = spark.read.schema("block long, part int, asked array<int>").parquet(f"{folder}/needed")
    sent = blocks.select("block", "ids", "v", "width").join(needed, "block").withColumn("share", F.pmod("block", F.lit(spread)))
    offered = asked_blocks.select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("share"), F.col("block").alias("query_block"),
        F.col("ids").alias("query_ids"), F.col("cells").alias("query_cells"), F.col("v").alias("q"), F.col("width").alias("q_width"),
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, BestRows] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.query_block not in found:
                    if sum(len(x.query_ids) for x in found.values()) > HELD:
                        yield from (x.table() for x in found.values())
                        found.clear()
                    found[row.query_block] = BestRows(np.frombuffer(row.query_ids, "<i8"), k)
                ids = np.frombuffer(row.ids, "<i8")
                rows = np.flatnonzero(np.isin(np.frombuffer(row.query_cells, "<i4"), row.asked))
                if len(rows):
                    asked_vectors = np.frombuffer(row.q, f"<i{row.q_width}").reshape(-1, size)[rows]
                    found[row.query_block].add(rows, asked_vectors, ids, np.frombuffer(row.v, f"<i{row.width}").reshape(-1, size))
        yield from (x.table() for x in found.values())

    best = sent.join(offered, ["part", "share"]).mapInPandas(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
