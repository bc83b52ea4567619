"""Quality classifier: kernel ridge scores from random Fourier features, then calibration.

A document becomes a short vector of statistics (length, repetition, letter case, marks).
Random Fourier features approximate a Gaussian kernel over the standardised statistics, so
a linear ridge fit on them acts like kernel regression.  Every partition sums its share of
the normal equations; the driver adds the partial sums and solves a system whose size
depends on the number of features alone.  Isotonic regression then turns raw scores into
probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.common import text_column

UPPER = np.arange(65, 91)
LOWER = np.arange(97, 123)
DIGITS = np.arange(48, 58)
MARKS = np.frombuffer(b"#*$%&|<>@^~\\{}[]=+_", np.uint8)
SHOUTS = np.frombuffer(b"!?", np.uint8)
STOPS = np.frombuffer(b".,;:", np.uint8)


def document_statistics(text: str) -> list[float]:
    """Shape of one whole text; an empty text gives zeros."""
    words = text.split()
    if not words:
        return [0.0] * 13
    n = len(words)
    bytes_of = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    upper, lower = int(bytes_of[UPPER].sum()), int(bytes_of[LOWER].sum())
    lines = [line for line in text.split("\n") if line]
    distinct = len(set(words))
    return [
        math.log1p(n),
        math.log1p(len(text) / n),
        math.log1p(distinct) / math.log1p(n),
        distinct / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        upper / (upper + lower + 1),
        bytes_of[DIGITS].sum() / len(text),
        min(2.0, bytes_of[MARKS].sum() / n),
        min(2.0, bytes_of[SHOUTS].sum() / n),
        min(2.0, bytes_of[STOPS].sum() / n),
        bytes_of[128:].sum() / len(text),
        len(set(lines)) / len(lines),
        math.log1p(n / len(lines)),
    ]


def statistics_of(text: Column) -> Column:
    """``document_statistics`` of whole texts; a null text is empty."""
    return text_column(lambda texts: pd.Series([document_statistics(t) for t in texts]), "array<double>")(text)


@dataclass
class QualityModel:
    """Standardisation, random frequencies, ridge weights and calibration knots."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.scale, self.frequencies, self.phases)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1; a sliver of the raw score keeps the order within
        calibration steps."""
        raw = self.raw(statistics)
        level = np.interp(raw, self.knots, self.levels)
        return 0.99 * level + 0.01 / (1 + np.exp(-4 * (raw - 0.5)))

    def score(self, statistics: Column) -> Column:
        def run(batch: pd.Series) -> pd.Series:
            return pd.Series(self.scores(np.stack(batch.to_list())) if len(batch) else [], dtype="float64")

        return F.pandas_udf(run, "double")(statistics)


def fourier_features(x: np.ndarray, frequencies: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """``sqrt(2/D) cos(xW + b)``, whose inner products approximate the Gaussian kernel, and a constant."""
    z = np.cos(np.clip(x, -8, 8) @ frequencies + phases) * math.sqrt(2 / len(phases))
    return np.hstack([z, np.ones((len(x), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted least-squares non-decreasing fit by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += size
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(train: DataFrame, features: int = 256, width: float = 3.0, ridge: float = 1e-3,
                seed: int = 7) -> QualityModel:
    """Fit on rows of ``statistics array<double>, label`` (0 or 1; null labels are left out).

    ``width`` is the kernel's standard deviation in standardised units.  Partial sums come
    from at most 64 tasks, each ``(features + 2)`` squared numbers.  Without any labelled
    row every score is one half."""
    rows = train.where(F.col("label").isNotNull()).select("statistics", F.col("label").cast("double").alias("label"))
    rows = rows.coalesce(64)

    def summed(shape, of):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(shape)
            for batch in batches:
                if len(batch):
                    x = of(np.stack(batch["statistics"].to_list()), batch["label"].to_numpy())
                    total += x.T @ x
            yield pd.DataFrame({"total": [total.tobytes()]})

        parts = rows.mapInPandas(run, "total binary").collect()
        return sum((np.frombuffer(p.total).reshape(shape) for p in parts), np.zeros(shape))

    d = len(document_statistics(""))
    moments = summed((d + 1, d + 1), lambda s, _: np.hstack([s, np.ones((len(s), 1))]))
    n = max(moments[d, d], 1.0)
    mean = moments[:d, d] / n
    spread = np.sqrt(np.maximum(np.diag(moments)[:d] / n - mean**2, 0))
    scale = np.where(spread > 1e-9, spread, 1.0)
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(d, features)) / width
    phases = rng.uniform(0, 2 * math.pi, features)

    gram = summed((features + 2,) * 2, lambda s, y: np.hstack([
        fourier_features((s - mean) / scale, frequencies, phases), y[:, None]]))
    penalty = np.diag([ridge * n] * features + [1e-9 * n])
    if not moments[d, d]:
        return QualityModel(mean, scale, frequencies, phases, np.append(np.zeros(features), 0.5),
                            np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    weights = np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1])
    model = QualityModel(mean, scale, frequencies, phases, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def raw(batch: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(batch.to_list())), dtype="float64")

    bins = (rows.select(F.pandas_udf(raw, "double")("statistics").alias("raw"), "label")
            .groupBy(F.floor(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")) * 500).alias("bin"))
            .agg(F.avg("raw").alias("raw"), F.avg("label").alias("label"), F.count("*").alias("n"))
            .toPandas().sort_values("bin"))
    model.knots = bins["raw"].to_numpy()
    model.levels = isotonic(bins["label"].to_numpy(), bins["n"].to_numpy())
    return model
