"""The corpus operators over a folder of tables: ``documents``, ``labels``, ``embeddings``
and ``pages``.  Each function reads whole tables and returns one row per document, page or
neighbour."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import (
    filter_audit,
    language,
    mixing,
    neighbours,
    phrases,
    quality,
    repeats,
    rules,
    secret_scan,
    simhash,
    tokens,
    toxicity,
    warc,
)
from daytally.llm.common import fold_of
from daytally.session import scratch_path, stage
from daytally.sources.tables import read_table

#: File in the tokenizer folder that holds the ranks of the byte-level vocabulary.
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Calibrated quality from which a document is good.
GOOD = 0.3


def default_codec(folder: str | None = None) -> tokens.BytePairCodec:
    """The byte-level codec of a tokenizer folder, by default that of TOKENIZER_DIR."""
    return tokens.BytePairCodec(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> tuple[quality.QualityModel, DataFrame]:
    """A quality model of the labelled documents outside fold 0 of 5, and the statistics of
    all documents."""
    described = stage(documents.select("doc_id", quality.statistics_of(F.col("text")).alias("statistics")), "statistics")
    labelled = described.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return quality.fit_quality(labelled.where(fold_of(F.col("doc_id"), 5) != 0)), described


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good text, as people have labelled it: ``doc_id,
    held_out`` (not learned from), ``score`` and ``predicted``."""
    model, described = fit_quality_model(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    held_out = F.coalesce(fold_of(F.col("doc_id"), 5) == 0, F.lit(False))
    return described.select("doc_id", held_out.alias("held_out"), model.score(F.col("statistics")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language each document is written in: ``doc_id, held_out`` (not learned from),
    ``lang_pred`` and ``score``."""
    documents = read_table(spark, root, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.fit_languages(documents.where(fold_of(F.col("doc_id"), 4) != 2).select(
        F.col("doc_id").alias("key"), "text", "lang"))
    return documents.select("doc_id", held_out.alias("held_out"), model.of(F.col("text")).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials left in documents: counts by kind, all ``spans``, and a digest of the spans
    that the fixed patterns found."""
    found = read_table(spark, root, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("s"))
    fixed = F.filter("s.spans", lambda span: ~span.startswith("novel:"))
    return found.select(
        "doc_id", "s.n_assign", "s.n_access", "s.n_hex", "s.n_novel",
        F.sha2(F.array_join(fixed, ","), 256).alias("base_sha256"), F.array_join("s.spans", ",").alias("spans"))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that small languages get a larger share: its
    ``tokens``, ``memberships`` by language, ``rate`` and whole number of ``copies``."""
    mixed, model = mixing.mixed(read_table(spark, root, "documents"), "lang", codec=default_codec())
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    return mixed.select("row.doc_id", "row.lang", "tokens", F.map_from_arrays(names, "posterior").alias("memberships"),
                        "rate", "copies")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of documents, with digests of the ids and of the text they decode to."""
    return read_table(spark, root, "documents").select(
        "doc_id", tokens.token_digests(F.col("text"), default_codec()).alias("t")).select("doc_id", "t.*")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings most alike to every twentieth one, by inner product."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected ``severity`` and ``grade`` of toxic language in each document, and whether
    it counts as ``toxic``."""
    documents = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(documents.select("doc_id", "text"), read_table(spark, root, "labels"))
    return documents.select("doc_id", model.of(F.col("text")).alias("t")).select("doc_id", "t.*") \
        .withColumn("toxic", F.col("severity") >= toxicity.SEVERE)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups: each document's ``fingerprint`` and ``component_id``, the
    smallest document id of its group."""
    prints = stage(read_table(spark, root, "documents").select(
        F.col("doc_id").alias("id"), simhash.fingerprints(F.col("text")).alias("fingerprint")), "fingerprints")
    return simhash.with_components(prints).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind each verdict."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return rules.apply_rules(documents, rules.trusted_texts(documents, read_table(spark, root, "labels")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives in the staging folder and list what reading them back
    gives.  Fails if any record is damaged."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    read = warc.read_archives(spark, folder, payloads=False)
    sound = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat(F.lit("damaged archive record: "), "problem")))
    return read.select("page_id", "payload_bytes", "payload_digest",
                       F.coalesce(sound.cast("string"), "record_type").alias("record_type"), "refers_to")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five document filters removes by language, in each of the 120 orders."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words most often stand together."""
    return phrases.collocations(read_table(spark, root, "documents").select("lang", "text"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document also stands elsewhere, in passages of 200 bytes or more, and a
    digest of the rest."""
    found = repeats.repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", repeats.kept_digest(F.col("row.text"), F.col("repeats")).alias("kept")) \
        .select("doc_id", "kept.*")
