"""Quality rules: n-gram likelihood ratio between trusted and raw text, and base rules.

Words and word pairs are hashed into buckets.  Two multinomials count the buckets, one over
trusted documents, one over the whole corpus; a document's verdict is the mean logarithm of
their ratio over its n-grams.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
#: Least mean log ratio of a document that is kept.
THRESHOLD = -0.08
#: Trusted documents that the target multinomial is counted over.
TRUSTED_ROWS = 4000
SPACES = " \t\n\x0b\x0c\r"
#: Bits that a window's position takes when packed with its hash.  Texts with more windows than
#: that can number are ordered by the slower way of sorting pairs.
POSITION_BITS = 24


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SPACES[1:], F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def pairs_of(hashes: Column) -> Column:
    """One hash for every two neighbouring entries of a bound array."""
    following = F.slice(hashes, F.lit(2), F.greatest(F.size(hashes) - 1, F.lit(0)))
    return F.slice(F.zip_with(hashes, following, lambda a, b: F.xxhash64(a, b)), F.lit(1), F.size(following))


def repeated_words(windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more, given the bound hashes of
    all windows.

    Positions are sorted by hash, which brings equal windows side by side; the full hashes
    decide.  Hash bits and position are packed in one number where the position fits.  Every
    repeated window then adds the words that the one before it, in order of position, doesn't
    reach."""
    positions = 1 << POSITION_BITS

    def repeats(ordered: Column) -> Column:
        def same(position: Column, i: Column) -> Column:
            mine = F.get(windows, position)
            after = F.get(windows, F.get(ordered, i + 1))
            before = F.get(windows, F.get(ordered, i - 1))
            return F.coalesce(mine == after, F.lit(False)) | F.coalesce(mine == before, F.lit(False))

        return F.sort_array(F.filter(ordered, same))

    def covered(positions: Column) -> Column:
        new = F.transform(positions, lambda p, i: F.when(i == 0, 3).otherwise(
            F.least(F.lit(3), p - F.get(positions, i - 1))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    packed = F.transform(windows, lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("long")))
    paired = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("position")))
    ordered = F.when(
        F.size(windows) <= positions,
        F.transform(F.sort_array(packed), lambda p: p.bitwiseAND(F.lit(positions - 1)).cast("int")),
    ).otherwise(F.transform(F.sort_array(paired), lambda p: p["position"]))
    return bind(bind(ordered, repeats), covered)


def base_counts(text: Column) -> Column:
    """Struct of the counts that the base rules use, and ``grams``, the hashes of all words
    and word pairs."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def counted(words: Column) -> Column:
        def from_pairs(hashes: Column, pairs: Column) -> Column:
            return F.struct(bind(pairs_of(pairs), repeated_words).alias("n_repeat_words"),
                            F.concat(hashes, pairs).alias("grams"))

        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            bind(F.transform(words, lambda w: F.xxhash64(w)),
                 lambda hashes: bind(pairs_of(hashes), lambda pairs: from_pairs(hashes, pairs))).alias("hashed"))

    return F.struct(
        bind(words_of(text), counted).alias("words"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(lines, lambda ls: (F.size(ls) - F.size(F.array_distinct(ls))).cast("long")).alias("n_dup_lines"))


def bucket_of(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def gram_counts(texts: DataFrame) -> dict[int, int]:
    """Occurrences of every bucket over all rows of ``text``; at most BUCKETS entries."""
    hashes = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    grams = bind(hashes, lambda h: F.concat(h, pairs_of(h)))
    counts = texts.select(F.explode(grams).alias("gram")).groupBy(bucket_of(F.col("gram")).alias("bucket")).count()
    return {row["bucket"]: row["count"] for row in counts.collect()}


def log_ratios(trusted: dict[int, int], raw: dict[int, int]) -> list[float]:
    """Smoothed ``log(p_trusted / p_raw)`` by bucket; all zero without trusted text."""
    of, total = sum(trusted.values()), sum(raw.values())
    if not of or not total:
        return [0.0] * BUCKETS
    prior = [(raw.get(b, 0) + 1) / (total + BUCKETS) for b in range(BUCKETS)]
    weight = min(of, BUCKETS)
    return [math.log((trusted.get(b, 0) + weight * p) / (of + weight) / p) for b, p in enumerate(prior)]


def trusted_texts(documents: DataFrame, labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Texts of up to ``rows`` documents labelled as good, chosen by a hash of their id.

    The chosen ids are few enough to be sent to every task, so documents aren't shuffled."""
    chosen = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")


def apply_rules(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, the base counts, ``log_ratio`` and the verdicts for every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word
    windows.  ``kept``: not so, and a mean log ratio of at least ``threshold``.  Texts without
    words have ratio 0.  Rows are judged one by one, so repeated ones get equal verdicts."""
    ratios = log_ratios(gram_counts(trusted), gram_counts(documents.select("text")))
    # A constant that the optimizer folds into one array.
    weights = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate("c.words.hashed.grams", F.lit(0.0), lambda so_far, gram: so_far + F.get(weights, bucket_of(gram)))
    counted = documents.select("doc_id", base_counts(F.col("text")).alias("c")).select(
        "doc_id", "c.words.n_words", "c.words.word_chars", "c.n_symbols", "c.n_dup_lines",
        "c.words.hashed.n_repeat_words",
        F.coalesce(total / F.nullif(F.size("c.words.hashed.grams"), F.lit(0)), F.lit(0.0)).alias("log_ratio"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed) \
        .withColumn("kept", ~failed & (F.col("log_ratio") >= threshold))
