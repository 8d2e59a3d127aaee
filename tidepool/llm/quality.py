"""Document quality scores: kernel ridge regression over text statistics, calibrated to probabilities.

Statistics of each document are mapped to random Fourier features, which approximate a Gaussian kernel. Each task sums
its part of the normal equations, so the fit reads every labelled row and sends the driver one small
matrix. An isotonic step function, fitted on rows that the regression has not seen, turns its values into
the share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.shingles import word_hashes

STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "upper", "digits", "spaces", "newlines", "marks", "bars", "dots", "wide",
    "distinct_words", "top_word", "repeats", "distinct_pairs", "distinct_lines",
)
BINS = 2000


def statistics(text: str | None) -> list[float]:
    """STATISTICS of a whole text; shares of its bytes, words or lines where not stated otherwise."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), "uint8")
    counts = np.bincount(data, minlength=256)
    n = max(1, len(data))
    upper, digits = counts[0x41:0x5B].sum(), counts[0x30:0x3A].sum()
    marks = counts[0x21:0x30].sum() + counts[0x3A:0x41].sum() + counts[0x5B:0x61].sum() + counts[0x7B:0x7F].sum()
    words = word_hashes(text)
    n_words = max(1, len(words))
    _, uses = np.unique(words, return_counts=True)
    pairs = np.unique(words[1:] * np.uint64(31) + words[:-1])
    lines = [line for line in (text or "").split("\n") if line]
    return [
        np.log1p(len(data)), np.log1p(len(words)), min(40.0, len(data) / n_words), upper / n, digits / n, counts[0x20] / n,
        counts[0x0A] / n, marks / n, counts[0x7C] / n, (counts[0x2E] + counts[0x2C]) / n, counts[0x80:].sum() / n,
        len(uses) / n_words, uses.max(initial=0) / n_words, float((words[1:] == words[:-1]).sum()) / n_words,
        len(pairs) / n_words, len(set(lines)) / max(1, len(lines)),
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and stats, an array of STATISTICS, for every row."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(stats=[statistics(text) for text in batch.pop("text")])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(measure, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Centre and scale of the statistics, random directions, ridge weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: pd.Series) -> np.ndarray:
        values = np.clip((np.array(stats.tolist()) - self.centre) / self.scale, -8, 8)
        waves = np.cos(values @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(values), 1))])

    def raw(self, stats: pd.Series) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: pd.Series) -> np.ndarray:
        """The calibrated chance, from 0 to 1, that a document is good."""
        return np.interp(self.raw(stats), *self.steps)


def isotonic(good: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rising shares closest to ``good / rows``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for hits, n in zip(good, rows, strict=True):
        pools.append([hits, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last, strict=True)]
    return np.repeat([hits / n for hits, n, _ in pools], [int(width) for *_, width in pools])


def fit_quality(labelled: DataFrame, waves: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit on ``labelled`` (stats, label 0 or 1, calibrate): rows marked calibrate set the steps, others the weights.

    All rows are used. If there are none of a kind, scores are 1/2 or left uncalibrated between 0 and 1.
    """
    k = len(STATISTICS)
    moments = labelled.agg(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(k))).first()
    values = np.array([x or 0.0 for x in moments])
    random = np.random.default_rng(seed)
    scale = np.where(values[k:] > 1e-9, values[k:], 1.0)
    model = QualityModel(values[:k], scale, random.normal(0, 1 / width, (k, waves)), random.uniform(0, 2 * np.pi, waves))
    size = waves + 1
    upper = np.triu_indices(size)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        square, right, seen = np.zeros((size, size)), np.zeros(size), 0
        for batch in batches:
            if len(batch):
                x = model.features(batch["stats"])
                square, right, seen = square + x.T @ x, right + x.T @ batch["label"].to_numpy("float64"), seen + len(x)
        if seen:
            yield pd.DataFrame({"at": np.arange(len(upper[0]) + size), "value": np.concatenate([square[upper], right])})

    sums = labelled.where("not calibrate").mapInPandas(equations, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    found = np.zeros(len(upper[0]) + size)
    found[sums["at"]] = sums["value"]
    square = np.zeros((size, size))
    square[upper] = found[: len(upper[0])]
    square = square + np.triu(square, 1).T
    model.weights = np.linalg.solve(square + ridge * max(1.0, square[-1, -1]) / size * np.eye(size), found[len(upper[0]) :])

    @F.pandas_udf("int")
    def bin_of(stats: pd.Series) -> pd.Series:
        return pd.Series(np.clip((model.raw(stats) + 0.5) / 2 * BINS, 0, BINS - 1).astype("int32"))

    bins = labelled.where("calibrate").groupBy(bin_of("stats").alias("bin")).agg(
        F.sum("label").alias("good"), F.count("*").alias("n")).toPandas().sort_values("bin")
    middle = (bins["bin"].to_numpy("float64") + 0.5) / BINS * 2 - 0.5
    shares = isotonic(bins["good"].to_numpy("float64"), bins["n"].to_numpy("float64"))
    model.steps = (middle, shares) if len(bins) else (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    if not square[-1, -1]:
        model.steps = (np.array([0.0]), np.array([0.5]))
    return model


def quality_scores(
    docs: DataFrame, labels: DataFrame, folder: str, folds: int = 4, held_out: int = 2, calibration: int = 3, reject_below: float = 0.7,
) -> DataFrame:
    """doc_id, held_out, score, predicted (1: good) for every row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality, 1 for good documents. A document's fold is the CRC-32 of its id as text modulo
    ``folds``: fold ``held_out`` is never learned from and fold ``calibration`` sets the calibration. Only the text
    counts. Null texts are scored as empty ones, null labels are left out, repeated rows get equal scores, other columns
    are ignored, and an empty table gives no rows. ``folder`` is a new shared folder for the statistics.
    """
    document_statistics(docs).write.parquet(f"{folder}/statistics")
    stats = docs.sparkSession.read.schema("doc_id long, stats array<double>").parquet(f"{folder}/statistics")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    learned = stats.where(fold != held_out).join(known, "doc_id").select("stats", "label", (fold == calibration).alias("calibrate"))
    model = fit_quality(learned)

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(values))

    scored = stats.select("doc_id", (fold == held_out).alias("held_out"), score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= reject_below).cast("int"))
