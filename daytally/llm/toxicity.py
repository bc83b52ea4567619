"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

Words and their beginnings that labelled toxic documents use far more often than clean ones
are the features.  One weight per feature is shared by all severity thresholds:
``P(grade <= k) = sigmoid(threshold_k - weights . features)``.  The expected grade is the
document's severity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.common import text_column
from daytally.session import stage

#: Labelled documents that the model is fitted on, and features kept.
SAMPLE_ROWS = 12_000
FEATURES = 4_000
#: Expected grade from which a document counts as toxic.
SEVERE = 0.3


def word_features(word: str) -> tuple[str, ...]:
    """A word without case and outer marks, and its first four to seven letters."""
    bare = word.strip(".,;:!?\"'()[]#*$%&").lower()
    return (bare, *(f"{bare[:n]}-" for n in range(4, min(len(bare), 7) + 1))) if len(bare) > 3 else ()


@dataclass
class ToxicityModel:
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray
    seen: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def present(self, text: str) -> set[int]:
        """Features that occur in the whole text."""
        found: set[int] = set()
        if len(self.seen) > 500_000:
            self.seen.clear()
        for word in set(text.split()):
            known = self.seen.get(word)
            if known is None:
                known = tuple(self.features[f] for f in word_features(word) if f in self.features)
                self.seen[word] = known
            if known:
                found.update(known)
        return found

    def grade(self, texts: list[str]) -> pd.DataFrame:
        score = np.array([sum(self.weights[i] for i in self.present(t)) for t in texts])
        above = 1 - sigmoid(self.thresholds[None] - score.reshape(-1, 1))
        return pd.DataFrame({"severity": above.sum(axis=1), "grade": (above > 0.5).sum(axis=1)})

    def of(self, text: Column) -> Column:
        """Struct of ``severity`` (expected grade) and ``grade`` (from 0, the median grade)."""
        return text_column(self.grade, "severity double, grade int")(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int,
                ridge: float = 0.2, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds for documents whose features are listed as pairs of
    row and column, by gradient steps of adaptive size on the penalised likelihood."""
    levels = int(grades.max(initial=0))
    if not levels:
        return np.zeros(features), np.full(1, 40.0)
    at_most = np.array([(grades <= k).mean() for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(np.log(at_most / (1 - at_most)) + 0.01 * np.arange(levels))
    gaps = np.log(np.maximum(np.diff(thresholds), 1e-2))
    p = np.concatenate([np.zeros(features), thresholds[:1], gaps])
    first, second = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        weights, widths = p[:features], np.exp(p[features + 1:])
        thresholds = p[features] + np.concatenate([[0], np.cumsum(widths)])
        score = np.bincount(rows, weights[columns], minlength=len(grades))
        below = np.hstack([np.zeros((len(grades), 1)), sigmoid(thresholds - score[:, None]), np.ones((len(grades), 1))])
        slope = below * (1 - below)
        mine = np.arange(len(grades))
        chance = np.maximum(below[mine, grades + 1] - below[mine, grades], 1e-12)
        upper, lower = slope[mine, grades + 1] / chance, slope[mine, grades] / chance
        by_threshold = np.array([upper[grades == k].sum() - lower[grades == k + 1].sum() for k in range(levels)])
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(columns, (lower - upper)[rows], minlength=features) - ridge * weights,
            by_gap[:1], by_gap[1:] * widths])
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        p += 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return p[:features], p[features] + np.concatenate([[0], np.cumsum(np.exp(p[features + 1:]))])


def severity_grade(toxic: int, terms: int) -> int:
    """Grade of a document that is only labelled as clean (0) or toxic (1): toxic ones rise
    with the number of different toxic words, from 1 to 3."""
    return toxic * (1 + (terms > 1) + (terms > 3))


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from up to ``rows`` labelled documents, chosen by a hash of their id.

    ``toxic`` is 0 for clean documents and a whole severity from 1 for others.  Labels above 1
    are learned as they are; where there are none, grades come from ``severity_grade``.

    Of several labels for one document the highest counts; a repeated document counts each
    time; null texts are left out.  Without toxic examples nothing is toxic.  The chosen labels
    are few enough to be sent to every task, so documents aren't shuffled."""
    chosen = labels.where("toxic is not null and doc_id is not null") \
        .groupBy("doc_id").agg(F.greatest(F.max("toxic"), F.lit(0)).cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = stage(documents.where("text is not null").join(F.broadcast(chosen), "doc_id")
                   .select("doc_id", "text", "toxic"), "toxicity-sample")
    size = sample.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    clean_rows, toxic_rows = int(size.get(0, 0)), int(size.drop(0, errors="ignore").sum())
    graded = size.index.max() > 1

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[toxic > 0].update({f for word in set(text.split()) for f in word_features(word)})
        terms = list(counts[0] | counts[1])
        for start in range(0, len(terms), 10_000):
            part = terms[start:start + 10_000]
            yield pd.DataFrame({"feature": part, "toxic": [counts[1][t] for t in part], "clean": [counts[0][t] for t in part]})

    odds = F.log((F.col("toxic") + 0.1) / (toxic_rows + 1)) - F.log((F.col("clean") + 0.1) / (clean_rows + 1))
    picked = sample.mapInPandas(counted, "feature string, toxic long, clean long") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .where(F.col("toxic") >= 3).withColumn("odds", odds).where("odds > 2.5") \
        .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "feature").limit(FEATURES).collect()
    model = ToxicityModel({row["feature"]: i for i, row in enumerate(picked)}, np.zeros(len(picked)), np.full(1, 40.0))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [{w for w in map(str.lower, set(t.split())) if any(f in model.features for f in word_features(w))}
                     for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": list(map(len, words)),
                                "present": [sorted(model.present(t)) for t in batch["text"]]})

    rows_ = sample.mapInPandas(described, "toxic int, terms int, present array<int>").collect()
    grades = np.array([r["toxic"] if graded else severity_grade(r["toxic"], r["terms"]) for r in rows_], int)
    lengths = [len(r["present"]) for r in rows_]
    columns = np.array([i for r in rows_ for i in r["present"]], int)
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(rows_)), lengths), columns, grades, len(picked))
    return ToxicityModel(model.features, weights, thresholds)
