"""Mixing documents to target weights by soft domain membership.

A classifier learned from documents with a known domain gives every document a posterior
over the domains, so documents without one, or of mixed content, count where they belong.
Nonnegative document rates are then fitted by projected-gradient least squares, so that the
expected tokens of each domain meet their targets.  A rate is how often a document is to be
used: 0.4 means in four of ten cases, 2 means twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.common import blocks_by_length, text_column
from daytally.llm.hashing import SubstringHashes
from daytally.llm.tokens import BytePairCodec, count_tokens
from daytally.session import stage

BUCKETS = 1 << 14
#: Characters of text that are hashed at once.
BLOCK = 1 << 18


def word_buckets(texts: list[str], hashes: SubstringHashes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word of the texts, in order, and the number of the text it stands in."""
    bodies = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(bodies), np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes.load(data)
    buckets = (hashes.of(starts, ends) & np.uint64(BUCKETS - 1)).astype(np.int64)
    return buckets, np.searchsorted(np.cumsum([len(body) + 1 for body in bodies]), starts, "right")


@dataclass
class DomainModel:
    """Naive Bayes over hashed words."""

    domains: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def memberships(self, texts: list[str]) -> pd.DataFrame:
        """``posterior``, in steps of a percent or less that sum to one, and ``tokens`` (words) of each text.
        A text without words has the prior as its posterior."""
        rows, steps, hashes = [], max(100, 10 * len(self.domains)), SubstringHashes()
        for block in blocks_by_length(texts, BLOCK):
            buckets, number = word_buckets(block, hashes)
            words = np.bincount(number, minlength=len(block))
            each = np.unique(number * BUCKETS + buckets)
            sums = np.vstack([np.zeros(len(self.prior)), np.cumsum(self.weights[each % BUCKETS], axis=0)])
            ends = np.searchsorted(each, np.arange(len(block) + 1) * BUCKETS)
            for score, n in zip(self.prior + sums[ends[1:]] - sums[ends[:-1]], words.tolist(), strict=True):
                p = np.exp(score - score.max()) if len(score) else score
                p = np.round(steps * p / p.sum()) if len(p) else p
                if len(p):
                    p[p.argmax()] += steps - p.sum()
                rows.append(((p / steps).tolist(), n))
        return pd.DataFrame(rows, columns=["posterior", "tokens"])

    def of(self, text: Column) -> Column:
        return text_column(self.memberships, "posterior array<double>, tokens long")(text)


def fit_domains(labelled: DataFrame) -> DomainModel:
    """Learn from all rows of ``text, domain`` whose domain isn't null.

    Every task counts its words by domain and bucket, so only these counts move."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, found = SubstringHashes(), {}
        for batch in batches:
            for domain, texts in batch.groupby("domain")["text"]:
                for block in blocks_by_length(texts.tolist(), BLOCK):
                    found[domain] = found.get(domain, 0) + np.bincount(word_buckets(block, hashes)[0], minlength=BUCKETS)
        for domain, counts in found.items():
            buckets = np.flatnonzero(counts)
            yield pd.DataFrame({"domain": domain, "bucket": buckets, "count": counts[buckets]})

    counts = labelled.where("domain is not null").select("domain", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInPandas(run, "domain string, bucket int, count long") \
        .groupBy("domain", "bucket").agg(F.sum("count").alias("count")).toPandas()
    domains = sorted(counts["domain"].unique())
    table = np.full((BUCKETS, len(domains)), 0.5)
    np.add.at(table, (counts["bucket"].to_numpy(int), np.searchsorted(domains, counts["domain"].to_list())
                      if domains else np.empty(0, int)), counts["count"].to_numpy(float))
    total = table.sum(axis=0)
    return DomainModel(domains, np.log(total / max(total.sum(), 1)), np.log(table / total))


@dataclass
class Rates:
    """Document rates as the steps of the fit: every step lowers a document's rate by the
    step's values for its domains, and never below ``least``."""

    least: float
    steps: list[np.ndarray]

    def values(self, posteriors: np.ndarray) -> np.ndarray:
        rate = np.ones(len(posteriors))
        for step in self.steps:
            rate = np.maximum(self.least, rate - posteriors @ step)
        return rate

    def of(self, posterior: Column) -> Column:
        def run(batch: pd.Series) -> pd.Series:
            return pd.Series(self.values(np.stack(batch.to_list())) if len(batch) else [], dtype="float64")

        return F.pandas_udf(run, "double")(posterior)


def fit_rates(members: DataFrame, weights: dict[str, float] | None, domains: list[str], least: float = 0.0,
              rounds: int = 25, tolerance: float = 0.002) -> Rates:
    """Rates for rows of ``posterior, tokens`` whose expected domain totals match ``weights``.

    Without ``weights``, a domain's weight is its natural share to the power 0.7, which lifts
    small domains.  The overall number of tokens stays; with ``least`` of one or more it grows
    instead until no domain has to shrink, so that every document is kept.

    Documents of equal posterior have equal rates, so the sums run over distinct posteriors.
    Errors are weighted by the inverse of a domain's tokens and steps by that of a document's:
    then the largest eigenvalue of the problem is one, and full steps converge."""
    cells = stage(members.groupBy("posterior").agg(F.sum("tokens").alias("tokens")), "posteriors")

    def totals(rates: Rates) -> np.ndarray:
        used = cells.select(F.posexplode("posterior").alias("domain", "p"), F.col("tokens"),
                            rates.of(F.col("posterior")).alias("rate"))
        sums = used.groupBy("domain").agg(F.sum(F.expr("p * tokens * rate")).alias("total")).collect()
        out = np.zeros(len(domains))
        for row in sums:
            out[row["domain"]] = row["total"]
        return out

    rates = Rates(least, [])
    natural = totals(rates)
    if not natural.sum():
        return rates
    wanted = natural**0.7 if weights is None else np.array([float(weights.get(d, 0.0)) for d in domains])
    wanted = np.where(natural > 0, wanted, 0.0)
    if not wanted.sum():
        raise ValueError("no domain with a positive weight has any tokens")
    wanted *= natural.sum() / wanted.sum()
    if least >= 1:
        wanted *= (natural[wanted > 0] * least / wanted[wanted > 0]).max()
    now = natural
    for _ in range(rounds):
        if np.abs(now - wanted).max() <= tolerance * wanted.sum():
            break
        rates = Rates(least, [*rates.steps, (now - wanted) / np.maximum(natural, 1)])
        now = totals(rates)
    return rates


def copies(rate: Column, *key: str) -> Column:
    """Whole number of uses: the rate rounded up or down by a hash of the key, so that the
    expected number is the rate."""
    return F.floor(rate + F.pmod(F.xxhash64(*key), F.lit(1_000_000)) / 1_000_000).cast("int")


def mixed(documents: DataFrame, domain: str, weights: dict[str, float] | None = None, least: float = 0.0,
          text: str = "text", key: str = "doc_id", codec: BytePairCodec | None = None) -> tuple[DataFrame, DomainModel]:
    """Every row of ``documents`` packed as ``row``, with ``posterior``, ``tokens``, ``rate``
    and ``copies``; and the model that names the domains in the posterior's order.

    ``tokens`` are the ids that ``codec`` gives, so that targets hold for the encoded text:
    languages differ in ids per word, and some have no spaces.  Without a codec they are words.
    Null or unlearned domains follow the text.  Without any known domain all rates are one."""
    model = fit_domains(documents.select(F.col(text).alias("text"), F.col(domain).cast("string").alias("domain")))
    found = documents.select(F.struct(*documents.columns).alias("row"), model.of(F.col(text)).alias("m"),
                             *([count_tokens(F.col(text), codec).alias("ids")] if codec else []))
    members = stage(found.select("row", "m.posterior", F.col("ids" if codec else "m.tokens").alias("tokens")), "memberships")
    rate = F.lit(1.0)
    if model.domains:
        rate = fit_rates(members, weights, model.domains, least).of(F.col("posterior"))
    out = members.withColumn("rate", rate)
    return out.withColumn("copies", copies(F.col("rate"), f"row.{key}", "tokens")), model
