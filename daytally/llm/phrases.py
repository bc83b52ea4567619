"""Word phrases that occur together more often than their parts would by chance.

Phrases are counted in suffix trees over words, cut off at a depth of five.  No task holds the
tree of a whole language: suffixes are parted by their first two words, and prefixes are
packed into groups of limited size.  Suffixes shrink to their frequent part and are counted
before they are shuffled.  Every group's subtree is then walked in the order of its suffixes,
which keeps one path in memory however large the group is; a phrase's count is the total of
the leaves below its node.

Words and phrases are keyed by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.common import blocks_by_length
from daytally.llm.hashing import SubstringHashes, key_filter, may_hold, mixed
from daytally.session import stage

DEPTH = 5
LEAST = 100
TOP = 2000
#: Suffixes that a group of prefixes may hold.
BUDGET = 2_000_000
BREAKS = ".,;:!?\n\x0b\x0c\r"
#: Characters of text that are taken apart at once.
BLOCK = 1 << 18
#: Rows that wait in a task to be added up.
WAITING = 250_000


def at_breaks(text: str) -> Iterator[str]:
    """A text in parts of little more than BLOCK characters, divided where phrases end."""
    start = 0
    while len(text) - start > BLOCK and (cut := re.compile(f"[{BREAKS}]").search(text, start + BLOCK)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Words:
    """Words of texts of one language in order: their hashes, and where a piece goes on."""

    def __init__(self, texts: list[str], seed: int, hashes: SubstringHashes):
        self.data = np.frombuffer("\n".join(texts).encode("utf-8", "replace"), np.uint8).copy()
        self.data[(self.data >= 65) & (self.data <= 90)] += 32
        ends_piece = np.isin(self.data, np.frombuffer(BREAKS.encode(), np.uint8))
        inside = np.concatenate([[False], ~ends_piece & (self.data != 32) & (self.data != 9), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        hashes.load(self.data)
        self.ids = mixed(hashes.of(self.starts, self.ends) ^ np.uint64(seed))
        piece = np.cumsum(ends_piece)[self.starts] if len(self.data) else self.starts
        #: Whether word i + 1 stands in the same piece as word i.
        self.goes_on = piece[1:] == piece[:-1]


def counted(documents: DataFrame, rows_of: Callable[[Words], pd.DataFrame], schema: str) -> DataFrame:
    """Rows that ``rows_of`` gives for all texts, with ``count`` and ``lang``; up to
    about WAITING rows of a batch are added up at once by all of their columns of numbers."""

    def added_up(found: list[pd.DataFrame], lang: str) -> pd.DataFrame:
        rows = pd.concat(found, ignore_index=True)
        keys = [c for c in rows if c not in ("count", "word")]
        how = {c: "sum" if c == "count" else "first" for c in rows if c not in keys}
        return rows.groupby(keys, as_index=False, sort=False).agg(how).assign(lang=lang)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts = (part for text in texts for part in at_breaks(text))
                found: list[pd.DataFrame] = []
                for block in blocks_by_length(parts, BLOCK):
                    found.append(rows_of(Words(block, xxhash.xxh64_intdigest(lang), hashes)))
                    if sum(map(len, found)) > WAITING:
                        yield added_up(found, lang)
                        found = []
                if found:
                    yield added_up(found, lang)

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, schema)


def single_words(words: Words) -> pd.DataFrame:
    ids, first, count = np.unique(words.ids, return_index=True, return_counts=True)
    data, starts, ends = words.data.tobytes(), words.starts[first].tolist(), words.ends[first].tolist()
    text = [data[s:e].decode() for s, e in zip(starts, ends, strict=True)]
    return pd.DataFrame({"id": ids.view(np.int64), "word": pd.Series(text, dtype=object), "count": count})


def pair_ids(ids: np.ndarray) -> np.ndarray:
    return mixed(ids[:-1] * np.uint64(3) + ids[1:])


def frequent_pairs(documents: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``id, count`` of all pairs of neighbouring words found ``least`` times or more."""
    known = key_filter(words, F.col("id"))

    def rows_of(words: Words) -> pd.DataFrame:
        often = may_hold(known, words.ids)
        ids, count = np.unique(pair_ids(words.ids)[words.goes_on & often[1:] & often[:-1]], return_counts=True)
        return pd.DataFrame({"id": ids.view(np.int64), "count": count})

    pairs = counted(documents, rows_of, "id long, count long, lang string")
    return stage(pairs.groupBy("id").agg(F.sum("count").alias("count")).where(F.col("count") >= least), "word-pairs")


def prefix_groups(pairs: DataFrame, budget: int) -> np.ndarray:
    """Group number by remainder of a prefix's hash: neighbouring remainders are packed
    together while their suffixes fit the budget.  A few entries for each budget of suffixes."""
    total = pairs.agg(F.sum("count")).first()[0] or 0
    shares = 8 * (total // budget + 1)
    sizes = np.zeros(shares, np.int64)
    for row in pairs.groupBy(F.pmod("id", F.lit(shares)).alias("share")).agg(F.sum("count").alias("n")).collect():
        sizes[row["share"]] = row["n"]
    groups, filled, group = [], 0, 0
    for size in sizes.tolist():
        if filled and filled + size > budget:
            group, filled = group + 1, 0
        filled += size
        groups.append(group)
    return np.array(groups, np.int32)


def frequent_nodes(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Nodes of at least ``least`` occurrences in the trees of suffixes that arrive in order.

    Only a batch and the path to its last suffix are held: a node can go on in the next batch
    only if it lies on that path, so its suffixes wait there as one."""
    path = np.zeros((0, DEPTH), np.int64)
    waiting = np.zeros(DEPTH, np.int64)
    for batch in batches:
        steps, leaves = batch[[f"w{i}" for i in range(DEPTH)]].to_numpy(), batch["count"].to_numpy()
        if not len(steps):
            continue
        steps, leaves = np.concatenate([path, steps]), np.concatenate([np.zeros(len(path), np.int64), leaves])
        new, found = np.zeros(len(steps), bool), []
        new[0] = True
        for depth in range(DEPTH):
            new[1:] |= steps[1:, depth] != steps[:-1, depth]
            nodes = np.flatnonzero(new)
            totals = np.add.reduceat(leaves, nodes)
            totals[0] += waiting[depth]
            waiting[depth] = totals[-1]
            found.append(named_nodes(steps[nodes[:-1]], totals[:-1], depth, least))
        path = steps[-1:]
        yield pd.concat(found, ignore_index=True)
    if len(path):
        yield pd.concat([named_nodes(path, waiting[d:d + 1], d, least) for d in range(DEPTH)], ignore_index=True)


def named_nodes(steps: np.ndarray, totals: np.ndarray, depth: int, least: int) -> pd.DataFrame:
    """``words, a`` of the nodes at a depth that are frequent phrases of two words or more."""
    kept = (totals >= least) & (steps[:, depth] != 0) & (depth > 0)
    return pd.DataFrame({"words": pd.Series(steps[kept, :depth + 1].tolist(), dtype=object), "a": totals[kept]})


def phrase_counts(documents: DataFrame, pairs: DataFrame, least: int, budget: int) -> DataFrame:
    """``words`` (hashes) and ``a``, the occurrences, of phrases of 2 to DEPTH words."""
    known, groups = key_filter(pairs, F.col("id")), prefix_groups(pairs, budget)

    def rows_of(words: Words) -> pd.DataFrame:
        pair = pair_ids(words.ids)
        linked = np.append(words.goes_on & may_hold(known, pair), np.zeros(DEPTH, bool))
        at = np.flatnonzero(linked[:len(pair)])
        ids, goes_on = np.append(words.ids, np.zeros(DEPTH, np.uint64)), np.ones(len(at), bool)
        columns = {"part": groups[(pair[at].view(np.int64) % len(groups))], "w0": ids[at].view(np.int64)}
        for step in range(1, DEPTH):
            goes_on &= linked[at + step - 1]
            columns[f"w{step}"] = np.where(goes_on, ids[at + step], np.uint64(0)).view(np.int64)
        return pd.DataFrame(columns).assign(count=1)

    steps = [f"w{i}" for i in range(DEPTH)]
    schema = f"part int, {', '.join(f'{s} long' for s in steps)}, count long, lang string"
    leaves = counted(documents, rows_of, schema).groupBy("part", *steps).agg(F.sum("count").alias("count"))
    ordered = leaves.repartition("part").sortWithinPartitions("part", *steps)
    return stage(ordered.mapInPandas(lambda batches: frequent_nodes(batches, least), "words array<long>, a long"), "phrases")


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP, budget: int = BUDGET) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and divided at ``.,;:!?`` and line ends; phrases are 2 to 5
    words, parted by spaces or tabs, of one such piece, found ``a >= least`` times.  ``n`` counts
    all words of the language.  Cutting a phrase in two parts found ``l`` and ``r`` times scores
    ``floor(1000 a n / (l r))``; the lowest score counts.  Phrases that never occur outside a
    longer one are dropped.

    Null texts are empty, a null language is ``und``, and repeated rows count each."""
    words = stage(counted(documents, single_words, "id long, word string, count long, lang string")
                  .groupBy("lang", "id").agg(F.sum("count").alias("count"), F.min("word").alias("word")), "words")
    often = words.where(F.col("count") >= least)
    phrases = phrase_counts(documents, frequent_pairs(documents, often, least), least, budget)
    size = F.size("words")
    inner = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = phrases.where(size > 2).select(inner.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    open_ones = phrases.join(longer, "words", "left").where("longer is null or longer < a").drop("longer")

    known = phrases.select("words", F.col("a").alias("n")).union(often.select(F.array("id"), "count"))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    cuts = open_ones.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size(words) - k)")) \
        .join(known.toDF("left", "l"), "left").join(known.toDF("right", "r"), "right") \
        .withColumn("id", F.get("words", F.lit(0))).join(often.select("id", "lang"), "id").join(totals, "lang")
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "anlr"}
    score = F.expr(f"(1000 * ({exact['a']} * {exact['n']})) div ({exact['l']} * {exact['r']})")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "words", "a", "n").agg(best)

    spelled = scored.select("words", F.posexplode("words").alias("at", "id")).join(often.select("id", "word"), "id") \
        .groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.join(spelled, "words").select(
        "lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score") \
        .withColumn("rank", rank.cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
