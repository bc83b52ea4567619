"""Repeated passages against a count of every 200-byte string."""

import random
from collections import Counter

import pandas as pd
import pytest

from daytally.llm import repeats


def plain_spans(texts):
    """Covered bytes of each text as ``(start, end)`` pairs."""
    bodies = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + 200] for b in bodies for i in range(len(b) - 199))
    result = []
    for body in bodies:
        spans = []
        for i in range(len(body) - 199):
            if count[body[i:i + 200]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + 200
                else:
                    spans.append([i, i + 200])
        result.append(spans)
    return result


@pytest.fixture(scope="module")
def texts():
    made = random.Random(5)

    def prose(n):
        return "".join(made.choices("abcdé ", k=n))

    passage, long, exact = prose(260), prose(3000), prose(400)
    return [
        None, "", "short", exact, exact, exact[:-1], "x" * 199, "y" * 200, "z" * 450, "ab" * 300,
        *(prose(made.randrange(300)) + passage + prose(made.randrange(300)) for _ in range(12)),
        long, long[:1500] + "!" + long[1501:], long[700:1100], prose(50) + long[2000:2160] + prose(50), prose(5000)]


@pytest.mark.parametrize(("batches", "block", "crowd"), [(1, 1 << 18, 10_000), (2, 1024, 10_000), (5, 1 << 18, 3)])
def test_spans_equal_a_count_of_all_strings(spark, texts, monkeypatch, batches, block, crowd):
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr(repeats, "CROWD", crowd)
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, doc int")
    found = {r["row"].id: [[s.start, s.end] for s in r.repeats] for r in repeats.repeated_passages(documents, batches=batches).collect()}
    assert [found[i] for i in range(len(texts))] == plain_spans(texts)


def test_levels_merge_while_equal(spark):
    levels, texts = [], spark.createDataFrame([(1, b"a" * 300)], "doc long, body binary")
    sizes = []
    for _ in range(7):
        levels = repeats.add_batch(levels, texts)
        sizes.append([size for size, _ in levels])
    assert sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1], [4, 2, 1]]


def test_no_rows(spark):
    assert repeats.repeated_passages(spark.createDataFrame([], "text string")).count() == 0


def test_levels_merge_by_default(spark, monkeypatch):
    """Passages are looked up in merged levels, not only in the arrays of single batches."""
    written, write = [], repeats.stage
    monkeypatch.setattr(repeats, "stage", lambda df, label: written.append(label) or write(df, label))
    documents = spark.createDataFrame([(i, chr(97 + i) * 300) for i in range(8)], "id long, text string")
    assert repeats.repeated_passages(documents).count() == 8
    assert "suffix-level" in written


def test_pieces_are_compared_in_small_shares(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 1000)
    pieces = pd.DataFrame({"gram": [i // 3 for i in range(60)], "piece": [b"a" * 250] * 60})
    shares = list(repeats.small_shares(pieces))
    assert pd.concat(shares).equals(pieces)
    assert max(len(s) for s in shares) <= 6
    assert sum(s["gram"].nunique() for s in shares) == 20
