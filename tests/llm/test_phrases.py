"""Phrase mining against plain counters over all word sequences."""

import re
from collections import Counter

import pandas as pd
import pytest

from daytally.llm import phrases


def plain_collocations(rows, least, top):
    counts = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        n = sum(a for p, a in found.items() if len(p) == 1)
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= found[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, n, -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


ROWS = [
    ("en", "New York is not York. New  York, new york!\tYork New York"), ("en", "new york new york new york new york"),
    (None, "a b c d e f a b c d e f"), ("und", "A b c d e\na b c d e"), ("de", None), ("de", ""), ("de", " . , "),
    ("fr", "été été été été"), ("fr", "ÉTÉ été x" * 3), ("en", "new york is not york"), ("en", "new york is not york")]


@pytest.mark.parametrize(("least", "top", "budget", "block"), [(2, 2000, 5, 8), (2, 3, 20_000_000, 1 << 18), (4, 2000, 1, 40)])
def test_phrases_equal_plain_counts(spark, monkeypatch, least, top, budget, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    documents = spark.createDataFrame([(*r, 1) for r in ROWS], "lang string, text string, words int")
    found = phrases.collocations(documents, least, top, budget)
    assert sorted(map(tuple, found.collect())) == plain_collocations(ROWS, least, top)


def test_few_rows_wait_to_be_added_up(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 20)
    monkeypatch.setattr(phrases, "WAITING", 10)
    texts = spark.createDataFrame([("en", "one two three. " * 4)] * 50, "lang string, text string").coalesce(1)
    rows = phrases.counted(texts, phrases.single_words, "id long, word string, count long, lang string").toPandas()
    assert len(rows) > 30 and rows["count"].max() < 20
    assert rows.groupby("word")["count"].sum().to_dict() == dict.fromkeys(["one", "two", "three"], 200)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_tree_is_walked_in_batches(size):
    """Nodes that reach over several batches of ordered suffixes are counted whole."""
    suffixes = [(1, 2, 0, 0, 0, 2), (1, 2, 3, 0, 0, 1), (1, 2, 3, 4, 5, 4), (1, 3, 0, 0, 0, 1), (2, 2, 0, 0, 0, 1), (2, 2, 3, 0, 0, 2)]
    rows = pd.DataFrame(suffixes, columns=["w0", "w1", "w2", "w3", "w4", "count"])
    found = pd.concat(phrases.frequent_nodes((rows[i:i + size] for i in range(0, len(rows), size)), 3))
    assert sorted(zip(found["words"], found["a"])) == [
        ([1, 2], 7), ([1, 2, 3], 5), ([1, 2, 3, 4], 4), ([1, 2, 3, 4, 5], 4), ([2, 2], 3)]
