"""Language identification by cross-parsing entropy.

For every language a suffix automaton recognises all substrings of a sample of labelled
text.  A document is parsed greedily into phrases, each the longest match found in the
sample; the fewer phrases a language needs, normalised by sample and document length, the
closer the document is to it.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.common import blocks_by_length, text_column

UNKNOWN = "und"
#: Texts are parsed in blocks of so many symbols side by side; a phrase ends with its block.
BLOCK = 512
BREAK = 1 << 30


@dataclass
class Alphabet:
    """Maps code points to symbols: 0 for anything but letters, one each for the most
    frequent letters, and sixteen shared ones for the rest."""

    symbol_of: np.ndarray
    size: int

    @classmethod
    def of(cls, samples: list[str], letters: int = 96) -> Alphabet:
        common = [c for c, _ in Counter(c for s in samples for c in s.lower() if c.isalpha()).most_common(letters)]
        symbol_of = np.zeros(0x110000, np.uint8)
        letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        codes = np.flatnonzero(letter)
        symbol_of[codes] = 1 + len(common) + codes % 16
        symbol_of[[ord(c) for c in common]] = 1 + np.arange(len(common))
        return cls(symbol_of, 17 + len(common))

    def symbols(self, text: str) -> np.ndarray:
        """Lower-cased letters as symbols, runs of other characters as one 0."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        symbols = self.symbol_of[codes]
        keep = symbols > 0
        keep[1:] |= symbols[:-1] > 0
        return symbols[keep]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton whose paths from state 0 spell every substring."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] != length[p] + 1:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    return step


def parse_table(symbols: np.ndarray, size: int) -> np.ndarray:
    """The automaton as one flat array: at ``state * (size + 1) + symbol`` stands the next
    state's offset.  Where no transition exists, the parse restarts from the root and the
    entry is marked with BREAK.  The last column, for padding, stays in place."""
    step = suffix_automaton(symbols.tolist())
    width = size + 1
    table = np.zeros((len(step), width), np.int32)
    for c in range(size):
        table[:, c] = BREAK | step[0].get(c, 0) * width
    for state, following in enumerate(step):
        for c, target in following.items():
            table[state, c] = target * width
    table[:, size] = np.arange(len(step)) * width
    return table.ravel()


@dataclass
class LanguageModel:
    alphabet: Alphabet
    languages: list[str]
    tables: list[np.ndarray]
    sample_sizes: list[int]

    def phrases(self, documents: list[np.ndarray]) -> np.ndarray:
        """Phrases needed by every document (rows) and language (columns)."""
        blocks = [max(1, -(-len(d) // BLOCK)) for d in documents]
        padded = np.full(sum(blocks) * BLOCK, self.alphabet.size, np.uint8)
        starts = np.cumsum([0, *blocks[:-1]])
        for start, d in zip(starts, documents, strict=True):
            padded[start * BLOCK:start * BLOCK + len(d)] = d
        columns = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
        counts = np.empty((len(documents), len(self.tables)))
        for k, table in enumerate(self.tables):
            state = np.zeros(columns.shape[1], np.int32)
            breaks = np.ones(columns.shape[1], np.int32)
            for symbols in columns:
                state = table[state + symbols]
                breaks += state >> 30
                state &= BREAK - 1
            counts[:, k] = np.add.reduceat(breaks, starts)
        return counts

    def predict(self, texts: list[str]) -> pd.DataFrame:
        names, scores = [], []
        for run in blocks_by_length(texts, 4_000_000):
            documents = [self.alphabet.symbols(t) for t in run]
            lettered = np.array([bool(d.any()) for d in documents])
            if not self.languages:
                lettered[:] = False
                entropy = np.zeros((len(run), 1))
            else:
                sizes = np.array([max(len(d), 1) for d in documents])[:, None]
                entropy = self.phrases(documents) * np.log2(np.array(self.sample_sizes) + 1.0) / sizes
            best = entropy.argmin(axis=1)
            share = 1 / np.exp2(8 * (entropy.min(axis=1, keepdims=True) - entropy)).sum(axis=1)
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            scores += np.where(lettered, share, 0.0).tolist()
        return pd.DataFrame({"lang_pred": names, "score": scores})

    def of(self, text: Column) -> Column:
        """Struct of ``lang_pred`` (``und`` for texts without a letter) and ``score``."""
        return text_column(self.predict, "lang_pred string, score double")(text)


def fit_languages(labelled: DataFrame, rows: int = 64, characters: int = 600) -> LanguageModel:
    """Learn from ``key, text, lang``: one passage of at most ``characters`` from each of
    ``rows`` texts of every language, both chosen by a hash of the key.

    Null languages and texts are left out; texts shorter than a passage serve only where
    longer ones run out.  ``languages`` come in alphabetical order, which settles ties."""
    length, pick = F.length("text"), F.xxhash64("key")
    start = F.pmod(pick, F.greatest(length - characters, F.lit(0)) + 1) + 1
    passages = labelled.where("lang is not null and text is not null").select(
        "lang", (length < characters).alias("short"), pick.alias("pick"),
        F.substr("text", start.cast("int"), F.lit(characters)).alias("passage"))
    order = Window.partitionBy("lang").orderBy("short", "pick", "passage")
    chosen = passages.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows)
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen.collect(), key=lambda r: (r.lang, r.nth)):
        samples.setdefault(row.lang, []).append(row.passage)
    texts = {lang: " ".join(parts) for lang, parts in samples.items()}
    texts = {lang: text for lang, text in texts.items() if any(c.isalpha() for c in text)}
    alphabet = Alphabet.of(list(texts.values()))
    symbols = [alphabet.symbols(text) for text in texts.values()]
    return LanguageModel(alphabet, list(texts), [parse_table(s, alphabet.size) for s in symbols],
                         [len(s) for s in symbols])
