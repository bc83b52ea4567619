"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

``run`` passes the ``documents`` table of a folder through STAGES in order.  Each stage's
result is written before the next one starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import mixing, queries, secret_scan, simhash, tokens
from daytally.llm.quality import statistics_of
from daytally.session import stage
from daytally.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, accepts."""
    model, _ = queries.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(statistics_of(F.col("text"))) >= queries.GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, that with the smallest id."""
    return simhash.drop_near_duplicates(docs, "doc_id")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a placeholder and ``n_chars`` brought in line."""
    clean = docs.withColumn("text", F.when(F.col("text").isNotNull(), secret_scan.redact_secrets(F.col("text"))))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of small languages repeated so that each gets its target share of tokens;
    every document stays at least once."""
    mixed, _ = mixing.mixed(docs, "lang", least=1.0, codec=queries.default_codec())
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id, lang, source, n_tokens, tokens``."""
    ids = tokens.encode_text(F.col("text"), queries.default_codec())
    return docs.select("doc_id", "lang", "source", ids.alias("tokens")) \
        .select("doc_id", "lang", "source", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("secret scans", redact_secrets),
    ("mixing to target weights", mix_languages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the ``documents`` table in ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
