"""Long passages that occur twice or more in a corpus, found with a family of suffix arrays.

Every batch of documents gets its own suffix array.  Arrays form levels; before a new batch is
added, levels of equal size merge, so n batches make at most log2(n) + 1 levels.  A scan over
all levels then finds the passages of LENGTH bytes that stand in two places.

An array doesn't hold every suffix.  Of the substrings of GRAM bytes inside a window of LENGTH
bytes, the one with the smallest hash is the window's anchor.  Equal windows have equal anchors
at equal places, so it is enough to index the suffixes that start at anchors, about one in 70.
They are ordered by the hash of their first GRAM bytes, since only equality counts.  An entry
stands for the run of all windows with its anchor:

* if the whole stretch under the run occurs twice, all of its windows do;
* if other runs share the anchor but not the stretch, the windows are compared one by one.

Documents are told apart by a 64-bit hash of their text, so copies share their entries' results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.hashing import SubstringHashes, key_filter, may_hold
from daytally.session import stage

LENGTH = 200
GRAM = 40
#: Bytes of text that are hashed at once, a power of two.
BLOCK = 1 << 18
#: Different stretches around one anchor that a task compares; the windows of more are counted apart.
CROWD = 10_000
ENTRIES = "gram long, stretch long, doc long, at int, windows int"


def overlapping_parts(docs: list[int], texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Blocks of ``(doc, offset, bytes)``.  Long texts are divided into parts that overlap so
    that every window lies in exactly one of them."""
    block, size = [], 0
    for doc, text in zip(docs, texts, strict=True):
        for at in range(0, len(text) - LENGTH + 1, BLOCK):
            part = text[at:at + BLOCK + LENGTH - 1]
            block.append((doc, at, part))
            size += len(part)
            if size >= BLOCK:
                yield block
                block, size = [], 0
    if block:
        yield block


def window_starts(sizes: np.ndarray, lengths: np.ndarray | int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows in a block of joined parts, and the part that each is in."""
    counts, ends = sizes - lengths + 1, np.cumsum(sizes)
    part = np.repeat(np.arange(len(sizes)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + (ends - sizes)[part], part


def anchored_runs(block: list[tuple[int, int, bytes]], hashes: SubstringHashes) -> pd.DataFrame:
    """Entries of a suffix array for one block."""
    data = np.frombuffer(b"".join(part for *_, part in block), np.uint8)
    hashes.load(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(places, places + GRAM)
    # The upper bits of the hash and the place, so that the first of equal ones is the least.
    low = np.uint64(4 * BLOCK - 1)
    least, width = (grams & ~low) | places.astype(np.uint64), 1
    while width < LENGTH - GRAM + 1:
        step = min(width, LENGTH - GRAM + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    starts, part = window_starts(np.array([len(p) for *_, p in block]))
    anchors = (least[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (part[1:] != part[:-1])]))
    windows = np.diff(np.append(first, len(starts)))
    begin, part = starts[first], part[first]
    docs, offsets = (np.array([p[i] for p in block], np.int64) for i in (0, 1))
    parts_begin = np.cumsum([0, *(len(p) for *_, p in block[:-1])])
    return pd.DataFrame({
        "gram": grams[anchors[first]].view(np.int64), "stretch": hashes.of(begin, begin + windows + LENGTH - 1).view(np.int64),
        "doc": docs[part], "at": begin - parts_begin[part] + offsets[part], "windows": windows})


def suffix_array(texts: DataFrame) -> DataFrame:
    """Entries for ``doc, body`` (the text's bytes), each task's share in order of anchors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        for batch in batches:
            for block in overlapping_parts(batch["doc"].tolist(), batch["body"].tolist()):
                yield anchored_runs(block, hashes)

    return texts.where(F.length("body") >= LENGTH).mapInPandas(run, ENTRIES).sortWithinPartitions("gram")


def add_batch(levels: list[tuple[int, DataFrame]], texts: DataFrame) -> list[tuple[int, DataFrame]]:
    """Levels, as ``(batches, entries)`` from large to small, with one more batch of texts.

    First the smallest levels merge while they are of equal size."""
    while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
        (size, a), (_, b) = levels[-2:]
        merged = stage(a.union(b).repartition("gram").sortWithinPartitions("gram"), "suffix-level")
        levels = [*levels[:-2], (2 * size, merged)]
    return [*levels, (1, stage(suffix_array(texts), "suffix-batch"))]


def repeated_windows(pieces: pd.DataFrame, hashes: SubstringHashes) -> pd.DataFrame:
    """``doc, at, windows`` of the windows in ``pieces`` that occur in them twice or more."""
    data = np.frombuffer(b"".join(pieces["piece"]), np.uint8)
    hashes.load(data)
    starts, part = window_starts(pieces["piece"].str.len().to_numpy())
    windows = hashes.of(starts, starts + LENGTH)
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(count[which] > 1)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(twice) != 1) | (np.diff(part[twice]) != 0)]))[:len(twice)]
    inside = starts - np.concatenate([[0], np.cumsum(pieces["piece"].str.len())])[part]
    at = twice[first]
    return pd.DataFrame({"doc": pieces["doc"].to_numpy()[part[at]], "at": pieces["at"].to_numpy()[part[at]] + inside[at],
                         "windows": np.diff(np.append(first, len(twice)))})


def small_shares(pieces: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Pieces, which are in order of ``gram``, in shares of about BLOCK bytes that divide no gram:
    comparing takes some fifty times the memory of what is compared at once."""
    before = pieces["piece"].str.len().cumsum().groupby(pieces["gram"], sort=False).transform("first")
    for _, share in pieces.groupby(before // BLOCK, sort=False):
        yield share


def compare_windows(pieces: DataFrame) -> DataFrame:
    """Repeated windows among pieces of text, which need to be compared where ``gram`` is equal."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, rest = SubstringHashes(), None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            whole = rest["gram"] != rest["gram"].iloc[-1]
            for share in small_shares(rest[whole]):
                yield repeated_windows(share, hashes)
            rest = rest[~whole]
        if rest is not None and len(rest):
            yield repeated_windows(rest, hashes)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        for batch in (share for whole in batches for _, share in whole.groupby(whole["piece"].str.len().cumsum() // BLOCK)):
            hashes.load(np.frombuffer(b"".join(batch["piece"]), np.uint8))
            starts, part = window_starts(batch["piece"].str.len().to_numpy())
            begin = np.concatenate([[0], np.cumsum(batch["piece"].str.len())])[part]
            yield pd.DataFrame({"window": hashes.of(starts, starts + LENGTH).view(np.int64),
                                "doc": batch["doc"].to_numpy()[part], "at": batch["at"].to_numpy()[part] + starts - begin})

    spans = "doc long, at int, windows int"
    few = pieces.where(F.col("variants") <= CROWD).repartition("gram").sortWithinPartitions("gram").mapInPandas(run, spans)
    many = pieces.where(F.col("variants") > CROWD).mapInPandas(split, "window long, doc long, at int")
    twice = many.groupBy("window").count().where("count > 1").select("window")
    return few.union(many.join(twice, "window").select("doc", "at", F.lit(1)))


def long_matches(levels: list[tuple[int, DataFrame]], texts: DataFrame) -> DataFrame:
    """``doc`` and ``spans``, the sorted, separate ``start, end`` (bytes) of everything that lies
    in a passage of LENGTH bytes found twice or more in the levels.  ``texts`` holds their texts."""
    entries = levels[0][1]
    for _, level in levels[1:]:
        entries = entries.union(level)
    one = F.min(F.struct("doc", "at", "windows")).alias("one")
    stretches = stage(entries.groupBy("gram", "stretch").agg(F.count("*").alias("n"), one)
                      .join(entries.groupBy("gram").agg(F.count("*").alias("all")).where(F.col("all") > 1), "gram"), "stretches")
    whole = entries.join(stretches.where("n > 1").select("gram", "stretch"), ["gram", "stretch"]).select("doc", "at", "windows")

    # Anchors with different stretches, at least one of which is found only once.
    mixed = stretches.groupBy("gram").agg(F.count("*").alias("variants"), F.min("n").alias("least")) \
        .where("variants > 1 and least = 1")
    unsure = stage(stretches.join(mixed, "gram").select("gram", "variants", "one.*"), "unsure-stretches")
    wanted = unsure.groupBy("doc").agg(F.collect_list(F.struct("gram", "variants", "at", "windows")).alias("runs"))
    bodies = texts.where(maybe_in(unsure)).groupBy("doc").agg(F.any_value("body").alias("body"))
    piece = F.expr(f"substring(body, run.at + 1, run.windows + {LENGTH - 1})").alias("piece")
    pieces = bodies.join(wanted, "doc").select("doc", "body", F.explode("runs").alias("run")) \
        .select("run.gram", "run.variants", "doc", "run.at", piece)

    found = whole.union(compare_windows(stage(pieces, "unsure-texts"))).distinct()
    ends = (F.col("at") + F.col("windows") + LENGTH - 1).alias("end")
    spans = found.select("doc", F.col("at").alias("start"), ends).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return stage(spans.withColumn("spans", joined_spans(F.col("spans"))), "repeated-spans")


def joined_spans(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap made one."""

    def run(column: pd.Series) -> pd.Series:
        joined = []
        for spans in column:
            out = []
            for span in spans:
                if out and span["start"] <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], span["end"])
                else:
                    out.append(dict(span))
            joined.append(out)
        return pd.Series(joined)

    return F.pandas_udf(run, "array<struct<start:int,end:int>>")(spans)


def maybe_in(keys: DataFrame) -> Column:
    """Whether ``doc`` is among those of ``keys``.  Also true for a few others, so it only serves
    to spare rows that a join would drop from being moved."""
    bits = key_filter(keys, F.col("doc"))
    return F.pandas_udf(lambda doc: pd.Series(may_hold(bits, doc.to_numpy())), "boolean")("doc")


def repeated_passages(documents: DataFrame, text: str = "text", batches: int = 4) -> DataFrame:
    """``row`` (all columns of a document) and ``repeats``: the spans of its text, in bytes of
    UTF-8, that are covered by passages of LENGTH bytes which start anywhere else too, in the
    same or another document.

    Null texts are empty; repeated rows are copies like any other.  Rows without repeats have
    an empty list."""
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64(whole).alias("doc"))
    texts = documents.select(F.xxhash64(whole).alias("doc"), whole.cast("binary").alias("body"))
    levels = []
    for batch in range(batches):
        levels = add_batch(levels, texts.where(F.pmod("doc", F.lit(batches)) == batch))
    matches = long_matches(levels, texts)
    none = F.array().cast("array<struct<start:int,end:int>>")
    marked = keyed.withColumn("known", maybe_in(matches))
    return marked.where("known").join(matches, "doc", "left").select("row", F.coalesce("spans", none).alias("repeats")) \
        .union(marked.where("not known").select("row", none))


def kept_digest(text: Column, repeats: Column) -> Column:
    """Size of a text in bytes, and size, number and digest of what is left without its repeats."""

    def run(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for body, cuts in zip(texts, spans, strict=True):
            body, at, left = body or b"", 0, hashlib.sha256()
            for cut in cuts:
                left.update(body[at:cut["start"]])
                at = cut["end"]
            left.update(body[at:])
            rows.append((len(body), sum(c["end"] - c["start"] for c in cuts), len(cuts), left.hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return F.pandas_udf(run, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")(text.cast("binary"), repeats)
