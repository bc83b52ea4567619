"""How document filters interact: what each removes, in every order they could run in.

Each document's outcome is a mask of the filters it fails.  Counts of masks make a decision
diagram per part of the corpus: one level per filter, a pass and a fail branch at every node,
and the number of documents at the leaves.  Swapping two neighbouring levels gives the diagram
of another order, and the path on which all filters pass tells what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.rules import bind, words_of
from daytally.session import stage

FILTERS = "ABCDE"
COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
           "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_filters(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; a null text is empty.

    A: fewer than 100 words.  B: less than 80 % of the words differ.  C: more than 10 % of the
    characters are capitals A-Z.  D: holds one of ``#$%&*|``."""
    whole = F.coalesce(text, F.lit(""))
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    short_or_repetitive = bind(words_of(text), lambda words: F.when(F.size(words) < 100, 1).otherwise(0) + F.when(
        F.lit(100).cast("long") * F.size(F.array_distinct(words)) < F.lit(80).cast("long") * F.size(words), 2).otherwise(0))
    return short_or_repetitive + F.when(F.lit(100).cast("long") * capitals > F.lit(10).cast("long") * F.length(whole), 4) \
        .otherwise(0) + F.when(whole.rlike("[#$%&*|]"), 8).otherwise(0)


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, docs, good, toxic``: documents by language and set of failed filters.

    Filter E removes all documents of one text but that with the smallest ``doc_id`` (null ids
    last, one of equal ids).  Copies are never gathered: the first of each text are counted
    and taken off the count of all, so both counts shrink before they are shuffled."""
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    measured = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters(F.col("text")).alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    marked = stage(measured.join(marks, "doc_id", "left").fillna(0, ["good", "bad"]), "filter-outcomes")
    kind = ["part", "mask", "good", "bad"]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kind)).alias("first")
    originals = marked.groupBy("digest").agg(first).select("first.*").groupBy(kind).agg(F.count("*").alias("first"))
    counted = marked.groupBy(kind).agg(F.count("*").alias("docs")).join(originals, kind, "left").fillna(0, ["first"])
    rows = F.explode(F.array(F.struct("mask", F.col("first").alias("docs")),
                             F.struct((F.col("mask") + 16).alias("mask"), (F.col("docs") - F.col("first")).alias("docs"))))
    return counted.select("part", "good", "bad", rows.alias("r")).groupBy("part", "r.mask").agg(
        F.sum("r.docs").alias("docs"), F.sum(F.col("good") * F.col("r.docs")).alias("good"),
        F.sum(F.col("bad") * F.col("r.docs")).alias("toxic"))


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions to swap with the next one, in turn, to pass through all orders of n things."""
    if n < 2:
        return
    sweep = range(n - 2, -1, -1)
    yield from sweep
    for swap in adjacent_swaps(n - 1):
        # The largest thing rests at one end, while the others change places.
        yield swap + (sweep[-1] == 0)
        sweep = sweep[::-1]
        yield from sweep


class Diagram:
    """Decision diagram with ``(docs, good, toxic)`` at its leaves.

    A node is the pair of its pass and fail branches; equal nodes are one object's worth of
    work, since totals and swaps are remembered by node."""

    def __init__(self, weights: dict[int, tuple[int, ...]], levels: int):
        none = (0,) * 3
        nodes = [("leaf", weights.get(mask, none)) for mask in range(1 << levels)]
        while len(nodes) > 1:  # the halves differ in the highest bit that is left; the root decides bit 0
            half = len(nodes) // 2
            nodes = list(zip(nodes[:half], nodes[half:], strict=True))
        self.root, self.order, self.totals = nodes[0], list(range(levels)), {}

    def total(self, node) -> tuple[int, ...]:
        """Sum of the leaves below a node."""
        if node[0] == "leaf":
            return node[1]
        if node not in self.totals:
            self.totals[node] = tuple(map(sum, zip(*map(self.total, node), strict=True)))
        return self.totals[node]

    def swap(self, level: int) -> None:
        """Exchange a level with the one below it."""
        done = {}

        def swapped(node, depth):
            if (node, depth) not in done:
                if depth:
                    done[node, depth] = tuple(swapped(branch, depth - 1) for branch in node)
                else:
                    (a, b), (c, d) = node
                    done[node, depth] = ((a, c), (b, d))
            return done[node, depth]

        self.root = swapped(self.root, level)
        self.order[level:level + 2] = self.order[level:level + 2][::-1]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], int]]:
        """Filter, removed ``(docs, good, toxic)`` and kept documents of each step."""
        node = self.root
        for which in self.order:
            node, removed = node[0], self.total(node[1])
            yield which, removed, self.total(node)[0]


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its counts by mask (at most 32 rows)."""
    weights = {int(m): tuple(map(int, w)) for m, *w in counts[["mask", "docs", "good", "toxic"]].itertuples(index=False)}
    n = len(FILTERS)
    fails = [sum(w[0] for m, w in weights.items() if m >> i & 1) for i in range(n)]
    alone = [weights.get(1 << i, (0,))[0] for i in range(n)]
    diagram, rows, shares = Diagram(weights, n), [], [0] * n
    for swap in [None, *adjacent_swaps(n)]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(FILTERS[i] for i in diagram.order)
        for step, (i, (removed, good, toxic), kept) in enumerate(diagram.steps(), 1):
            shares[i] += removed
            rows.append((order, step, kept, removed, fails[i] - removed, alone[i], good, toxic))
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")[1:-1]])
    frame.insert(0, "part", counts["part"].iloc[0])
    frame["shapley"] = [shares[FILTERS.index(order[step - 1])] for order, step, *_ in rows]
    return frame


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step: documents ``kept`` after it,
    ``removed`` by it, ``redundant`` (failing it but removed before), failing only it, labelled
    good or toxic among the removed, and the filter's removals summed over all orders.

    Rows of ``documents`` with repeated ids count each; a label that is repeated counts if any
    row has it.  An empty table has no parts and gives no rows."""
    return mask_counts(documents, labels).groupBy("part").applyInPandas(audit_part, COLUMNS)
