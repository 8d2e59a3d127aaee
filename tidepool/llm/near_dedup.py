"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents with equal shingle sets form a class, and one of them stands for it. Classes that agree on all
hashes of a band are candidates. A candidate pair's signatures are compared a batch of hashes at a time:
once the posterior chance that the pair reaches the threshold falls below the chosen miss probability, the
pair is dropped. Survivors are verified on their full shingle sets.

Groups of copies can be huge, so the members of a band are first compared with a few leaders only: the one that meets
most others in its bands, which tends to be the text they were copied from, and some at random. Members that still lie
in another component than most of their band are then compared with all of it, a block of members at a time. That finds
every link that joins components without listing the pairs inside one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.shingles import shingle_set

#: 24 bands of 5 hashes miss a pair of similarity 0.8 in one case of 13,000.
BANDS, ROWS = 24, 5
HASHES = BANDS * ROWS
BATCH = 20
_random = np.random.default_rng(20_260_101)
FACTORS = _random.integers(0, 1 << 31, (HASHES, 1), "uint32") * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, (HASHES, 1), "uint32")


def signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of the smallest hash under each of HASHES permutations."""
    low = np.full(HASHES, 0xFFFFFFFF, "uint32")
    values = (shingles >> np.uint64(32)).astype("uint32")
    for at in range(0, len(values), 4096):
        np.minimum(low, (FACTORS * values[at : at + 4096] + SHIFTS).min(axis=1), out=low)
    return low.astype("<u2").tobytes()


def least_matches(threshold: float, miss: float) -> list[int]:
    """For 20, 40, ... compared hashes, the fewest matches of a pair worth keeping.

    With a uniform prior, the similarity after m matches of n has a Beta(m + 1, n - m + 1) posterior. A pair is
    kept while its chance of reaching ``threshold`` is at least ``miss``.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, j) * threshold**j * (1 - threshold) ** (n + 1 - j) for j in range(m + 1))

    return [next(m for m in range(n + 1) if reaches(m, n) >= miss) for n in range(BATCH, HASHES + 1, BATCH)]


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.pop("text")]
            yield batch.assign(
                n_shingles=[len(s) for s in sets], set_key=[hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                signature=[signature(s) if len(s) else None for s in sets],
            )

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, set_key binary, signature binary")


def possible_pairs(one: np.ndarray, other: np.ndarray, i: np.ndarray, j: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs of rows ``one[i], other[j]`` leave the threshold behind ``least`` possible, a batch of hashes at a time."""
    open_, matches = np.arange(len(i)), np.zeros(len(i), "int64")
    for step, fewest in enumerate(least):
        part = slice(step * BATCH, (step + 1) * BATCH)
        matches[open_] += (one[i[open_], part] == other[j[open_], part]).sum(axis=1)
        open_ = open_[matches[open_] >= fewest]
    return open_


def _signatures(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), "<u2").reshape(-1, HASHES)


def _likely(pairs: DataFrame, classes: DataFrame, least: list[int]) -> DataFrame:
    """Those of ``pairs`` (a, b) that may be similar enough."""
    @F.pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series) -> pd.Series:
        rows = np.arange(len(left))
        return pd.Series(np.isin(rows, possible_pairs(_signatures(left), _signatures(right), rows, rows, least)))

    own = classes.select(F.col("class_id").alias("a"), F.col("signature").alias("left"))
    other = classes.select(F.col("class_id").alias("b"), F.col("signature").alias("right"))
    return pairs.join(own, "a").join(other, "b").where(possible("left", "right")).select("a", "b")


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share ``percent`` percent of their union."""
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(other) - both)


def _links_across(
    members: DataFrame, classes: DataFrame, texts: DataFrame, least: list[int], words: int, percent: int,
    block: int = 128, block_bytes: int = 2 << 20,
) -> DataFrame:
    """Pairs (a, b) of roots whose components a link joins in some band, without those that others make needless.

    ``members`` has band, place (the band's place in a signature), class_id and root. One side of such a link lies outside the
    band's largest component, so those members are compared with all, a block of each at a time. Each block verifies its
    likeliest pairs first and skips pairs that it has joined already. A pair is compared in the first band it shares only.
    """
    sized = members.join(texts.select("class_id", F.octet_length("text").alias("bytes")), "class_id")
    roots = sized.groupBy("band", "root").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    blocks = F.ceil(F.greatest(F.sum("n") / block, F.sum("bytes") / block_bytes)).alias("blocks")
    sizes = roots.groupBy("band").agg(blocks, F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("roots")).where("roots > 1")
    rows = members.join(sizes.drop("roots"), "band").join(classes.select("class_id", "signature"), "class_id").join(texts, "class_id")
    names = ("class_id", "root", "signature", "text")
    held = F.collect_list(F.struct(*names)).alias("rows")
    parts = ["band", "place", "main", "blocks", F.pmod(F.xxhash64("class_id"), "blocks").alias("block")]
    every = rows.groupBy(*parts).agg(held).select("band", "block", "place", "main", *(F.col(f"rows.{c}").alias(c) for c in names))
    strays = rows.where("root != main").groupBy(*parts).agg(held).select(
        "band", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), *(F.col(f"rows.{c}").alias(f"own_{c}") for c in names))
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fixed number: small blocks take long, so they stay apart
    strays, every = (side.repartition(tasks, "band", "block") for side in (strays, every))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = lru_cache(1000)(lambda text: shingle_set(text, words))
        for batch in batches:
            links = []
            for row in batch.itertuples(index=False):
                own, other = _signatures(list(row.own_signature)), _signatures(list(row.signature))
                apart = row.own_root[:, None] != row.root
                once = (row.root == row.main) | (row.own_class_id[:, None] > row.class_id)
                i, j = np.nonzero(apart & once)
                kept = possible_pairs(own, other, i, j, least)
                equal = own[i[kept]] == other[j[kept]]
                here = equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == row.place
                kept, matches = kept[here], equal[here].sum(axis=1)
                joined: dict[int, int] = {}

                def top(root: int, joined: dict[int, int] = joined) -> int:
                    while root in joined:
                        root = joined[root]
                    return root

                for at in kept[np.argsort(-matches, kind="stable")].tolist():
                    a, b = i[at], j[at]
                    roots = top(int(row.own_root[a])), top(int(row.root[b]))
                    if roots[0] != roots[1] and similar(shingles(row.own_text[a]), shingles(row.text[b]), percent):
                        joined[roots[0]] = roots[1]
                        links.append((row.own_root[a], row.root[b]))
            yield pd.DataFrame(np.array(links, "int64").reshape(-1, 2), columns=["a", "b"])

    return strays.join(every, ["band", "block"]).drop("band", "block").mapInPandas(compare, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, other = None, None
        for batch in batches:
            keep = []
            for b, text, other_text in zip(batch["b"], batch["text"], batch["other_text"], strict=True):
                if b != last:
                    last, other = b, shingle_set(other_text, words)
                keep.append(similar(shingle_set(text, words), other, percent))
            yield batch.loc[keep, ["a", "b"]]

    own = texts.select(F.col("class_id").alias("a"), "text")
    other = texts.select(F.col("class_id").alias("b"), F.col("text").alias("other_text"))
    return pairs.join(own, "a").join(other, "b").mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, folder: str, words: int = 5, percent: int = 80, miss: float = 0.001, leaders: int = 3,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles share ``percent`` percent of their union.
    component_id is the smallest id that links lead to, and kept marks that document. Null and blank texts have no
    shingles and stay alone; repeated rows get equal results; other columns are ignored; an empty table gives
    no rows. ``folder`` is a new shared folder for intermediate tables.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(rows, words), "sketches")
    first = F.min(F.struct("doc_id", "signature")).alias("first")
    classes = stored(sketches.where("n_shingles > 0").groupBy("set_key").agg(first).select(
        "set_key", F.col("first.doc_id").alias("class_id"), F.col("first.signature").alias("signature")), "classes")

    band = F.posexplode(F.array(*(
        F.xxhash64(F.substring("signature", 1 + 2 * ROWS * i, 2 * ROWS), F.lit(i)) for i in range(BANDS)))).alias("place", "band")
    members = classes.select("class_id", band)
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(members.join(shared, "band"), "bands")
    open_ = met.drop("n")
    candidates = open_.select("class_id").distinct()
    texts = stored(rows.withColumnRenamed("doc_id", "class_id").join(candidates, "class_id", "semi").dropDuplicates(["class_id"]), "texts")

    least = least_matches(percent / 100, miss)
    central = F.max(F.struct("met", "class_id"))["class_id"]
    order = [F.min(F.struct(F.xxhash64("class_id", F.lit(i)), "class_id"))["class_id"] for i in range(1, leaders)]
    ranked = met.join(met.groupBy("class_id").agg(F.sum("n").alias("met")), "class_id")
    led = open_.join(ranked.groupBy("band").agg(F.array(central, *order).alias("leaders")), "band")
    pairs = led.select("class_id", F.explode("leaders").alias("other")).where("class_id != other")
    pairs = pairs.select(F.greatest("class_id", "other").alias("a"), F.least("class_id", "other").alias("b")).distinct()
    links = stored(_confirmed(stored(_likely(pairs, classes, least), "led"), texts, words, percent), "led-links")
    roots = components(links, f"{folder}/led-components")
    members = stored(open_.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "band", "place", "class_id", F.coalesce("root", "class_id").alias("root")), "members")
    across = stored(_links_across(members, classes, texts, least, words, percent), "links")
    joined = components(across, f"{folder}/components").toDF("root", "smallest")

    own = classes.select("set_key", "class_id").join(roots.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "set_key", F.coalesce("root", "class_id").alias("root"))
    own = own.join(joined, "root", "left").select("set_key", F.coalesce("smallest", "root").alias("root"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(own, "set_key", "left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
