"""Near-duplicate detection by SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints of 64 bits that differ in at most four bits link their documents.  To find the
links without comparing all pairs, a fingerprint is cut into three segments, each short
enough for the binary Golay code of length 23.  That code is perfect: every segment lies
within three bits of exactly one codeword.  The codewords within four bits of a segment
(one, or six) serve as its fuzzy keys:

* segments one bit apart: the nearest codeword of either is among the keys of the other;
* segments two bits apart share at least one key.

Four differing bits leave either two segments with at most one error each, or one segment
exact and the two others with two errors each.  Keys made of two segments cover both cases,
so no link is missed; every pair that shares a key is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.common import text_column
from daytally.session import stage

SHINGLE = 4
DISTANCE = 4
#: First bit and length of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial x^11+x^10+x^6+x^5+x^4+x^2+1 of the Golay code.
GENERATOR = 0b110001110101
#: Fingerprints of one key that a task links at once; larger groups are split in blocks.
GROUP = 200_000


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Bit i is set if more than half the shingles' hashes have it set.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a text
    of fewer words than a shingle is one shingle, and one without words gives 0."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + n + 1))
    pieces = map(slice, [0, *(e + 1 for e in ends[:-1])], ends[shingle - 1:] or ends[-1:])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, pieces), repeat(42)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint as a long with the same 64 bits; a null text is empty."""

    def run(texts: list[str]) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return text_column(run, "long")(text)


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """``syndrome`` of every 23-bit word, and for every syndrome the up to six error
    patterns of weight four or less, lightest first (missing ones repeat the first)."""
    remainder = np.zeros(23, np.int32)
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GENERATOR << (high - 11)
        remainder[bit] = value
    syndrome = np.zeros(1, np.int16)
    for bit in range(23):
        syndrome = np.concatenate([syndrome, syndrome ^ np.int16(remainder[bit])])
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            patterns[syndrome[word]].append(word)
    return syndrome, np.array([p + p[:1] * (6 - len(p)) for p in patterns], np.int32)


def fuzzy_keys(values: np.ndarray, syndrome: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys sharing a value for fingerprints at most four bits apart, and the row of each."""
    words = [(values >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    # The upper 12 bits of a codeword tell it apart from all others.
    codes = [(w[:, None] ^ patterns[syndrome[w]]) >> 11 for w in words]
    keys = []
    for i in range(3):
        j = (i + 1) % 3
        exact = (words[i] << 12)[:, None] | codes[j]
        near = np.hstack([codes[i] << 12 | codes[j][:, :1], codes[i][:, :1] << 12 | codes[j]])
        keys += [exact << 3 | i, near << 3 | 3 + i]
    table = np.sort(np.hstack(keys), axis=1)
    fresh = np.ones(table.shape, bool)
    fresh[:, 1:] = table[:, 1:] != table[:, :-1]
    return table[fresh], np.nonzero(fresh)[0]


def link_group(values: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """Verified links that join exactly the connected values of one group, one fewer than
    the values of each component: a breadth-first walk in which every value is reached once."""
    left, links = values, []
    while len(left):
        level, left = left[:1], left[1:]
        while len(level) and len(left):
            following, at = [], 0
            while at < len(level) and len(left):
                chunk = level[at:at + max(1, 2_000_000 // len(left))]
                at += len(chunk)
                near = np.bitwise_count(chunk[:, None] ^ left) <= distance
                hit = near.any(axis=0)
                links.append(np.column_stack([chunk[near.argmax(axis=0)[hit]], left[hit]]))
                following.append(left[hit])
                left = left[~hit]
            level = np.concatenate(following)
    return np.concatenate(links) if links else np.empty((0, 2), np.uint64)


def link_sorted(keys: np.ndarray, values: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """Links within the groups of equal keys; groups of up to eight are compared side by side."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= 8, sizes)
    links = [link_group(values[s:s + n], distance) for s, n in zip(starts[sizes > 8], sizes[sizes > 8], strict=True)]
    keys, values = keys[small], values[small]
    for step in range(1, min(8, len(keys))):
        at = np.flatnonzero(keys[step:] == keys[:-step])
        at = at[np.bitwise_count(values[at] ^ values[at + step]) <= distance]
        links.append(np.column_stack([values[at], values[at + step]]))
    return np.concatenate(links) if links else np.empty((0, 2), np.uint64)


def near_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fingerprint``) at most
    ``distance`` (up to 4) bits apart, enough to connect all that belong together.

    A key's fingerprints are linked in one task while they are few.  A larger group leaves
    the task as numbered blocks, and every pair of its blocks is linked in a task of its own."""
    if not 0 <= distance <= DISTANCE:
        raise ValueError(f"distance must be from 0 to {DISTANCE}")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = golay_tables()
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, rows = fuzzy_keys(values.view(np.uint64), *tables)
            yield pd.DataFrame({"key": keys, "value": values[rows]})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values, block = np.empty(0, np.int64), np.empty(0, np.uint64), 0

        def rows(a, b, number) -> pd.DataFrame:
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64), "block": number}).drop_duplicates()

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            values = np.concatenate([values, batch["value"].to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if block and last:  # the rest of a group that has left in blocks
                first = int(np.searchsorted(keys, keys[0], "right"))
                yield rows(keys[:first], values[:first], block)
                keys, values, last, block = keys[first:], values[first:], last - first, 0
            if last:
                links = link_sorted(keys[:last], values[:last], distance)
                yield rows(links[:, 0].copy(), links[:, 1].copy(), 0)
                keys, values = keys[last:], values[last:]
            if len(keys) >= GROUP:
                block += 1
                yield rows(keys[:-1], values[:-1], block)
                keys, values = keys[-1:], values[-1:]
        if block:
            yield rows(keys, values, block + 1)
        elif len(keys):
            links = link_sorted(keys, values, distance)
            yield rows(links[:, 0].copy(), links[:, 1].copy(), 0)

    def linked_pair(group: pd.DataFrame) -> pd.DataFrame:
        links = link_group(np.unique(group["b"].to_numpy()).view(np.uint64), distance)
        return pd.DataFrame({"a": links[:, 0].copy().view(np.int64), "b": links[:, 1].copy().view(np.int64)})

    keys = distinct.select("fingerprint").mapInPandas(keyed, "key long, value long")
    found = stage(keys.repartition("key").sortWithinPartitions("key", "value")
                  .mapInPandas(linked, "a long, b long, block int"), "fingerprint-links")
    links, parts = found.where("block = 0").select("a", "b"), found.where("block > 0")
    if not parts.isEmpty():
        blocks = parts.groupBy("a").agg(F.max("block").alias("blocks"))
        other = F.explode(F.sequence(F.lit(1), "blocks")).alias("other")
        pairs = parts.join(blocks, "a").select("a", "b", "block", other).select(
            "a", "b", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        links = links.union(pairs.groupBy("a", "low", "high").applyInPandas(linked_pair, "a long, b long"))
    return links.distinct()


def connected(links: DataFrame) -> DataFrame | None:
    """``node, root`` for every node of the links ``a, b``; None if there are no links.

    Each round points every node to its smallest neighbour, follows that pointer once more
    and contracts the links to the nodes pointed to, so the links shrink until none is left."""
    links = stage(links.where("a != b"), "links")
    roots = None
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        parent = both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent"))
        up = parent.select(F.col("a").alias("parent"), F.col("parent").alias("root"))
        hop = stage(parent.join(up, "parent").select(F.col("a").alias("node"), "root"), "hops")
        if roots is None:
            roots = hop
        else:
            following = hop.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(following, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        ends = [hop.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b")]
        links = stage(links.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root")
                      .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                      .distinct(), "links")
    return roots


def with_components(documents: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` reachable over linked fingerprints, and
    ``root``, one fingerprint of the component, to rows of ``id, fingerprint``.

    Equal fingerprints meet once, whatever the number of copies.  ``component_id`` is null
    only where all ids of a component are."""
    distinct = stage(documents.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    roots = connected(near_links(distinct, distance))
    if roots is None:
        labels = distinct.select("fingerprint", F.col("fingerprint").alias("root"), F.col("id").alias("component_id"))
    else:
        rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
            .withColumn("root", F.coalesce("root", "fingerprint"))
        smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
        labels = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return documents.join(labels, "fingerprint", "left")


def drop_near_duplicates(documents: DataFrame, key: str, text: str = "text",
                         shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of every component: that with the smallest key, and the first of equal ones.

    Columns and rows are otherwise as given.  The rows are written once with a number of
    their own, so that repeated or null keys can't keep or drop more than one row."""
    packed = stage(documents.select(
        F.struct(*documents.columns).alias("row"), F.monotonically_increasing_id().alias("number"),
        F.col(key).alias("id"), fingerprints(F.col(text), shingle).alias("fingerprint")), "numbered-documents")
    labelled = with_components(packed.select("number", "id", "fingerprint"), distance)
    first = F.min(F.struct(F.col("id").isNull(), "id", "number"))
    kept = labelled.groupBy("root").agg(first["number"].alias("number"))
    return packed.join(kept.select("number"), "number", "left_semi").select("row.*")
