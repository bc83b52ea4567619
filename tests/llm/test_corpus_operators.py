"""Operators across documents, pages and vectors against brute force, and the pipeline."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daytally.llm import neighbours, simhash, warc


def components(values, distance=4):
    """Smallest position reachable from each value, comparing all pairs."""
    values = np.array(values, np.uint64)
    label = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values) <= distance
    while True:
        lower = np.array([label[row].min() for row in near])
        if (lower == label).all():
            return label.tolist()
        label = lower


def flipped(rng, value, bits):
    for bit in rng.sample(range(64), bits):
        value ^= 1 << bit
    return value


def test_fingerprints_four_bits_apart_share_a_key():
    rng, tables = random.Random(0), simhash.golay_tables()
    for _ in range(1500):
        a = rng.getrandbits(64)
        pair = np.array([a, flipped(rng, a, rng.randint(0, 4))], np.uint64)
        keys, rows = simhash.fuzzy_keys(pair, *tables)
        assert set(keys[rows == 0]) & set(keys[rows == 1])


@pytest.mark.parametrize("group", [simhash.GROUP, 5])
def test_components_equal_all_pairs(spark, monkeypatch, group):
    """Chains, stars and copies; also with groups so small that they're split in blocks."""
    monkeypatch.setattr(simhash, "GROUP", group)
    rng = random.Random(1)
    values = [0, 0, (1 << 64) - 1]
    for _ in range(12):
        values.append(rng.getrandbits(64))
        for _ in range(12):
            values.append(flipped(rng, rng.choice(values[-3:]), rng.randint(0, 5)))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([*enumerate(signed), (None, signed[0])], "id long, fingerprint long")
    found = {r.id: r.component_id for r in simhash.with_components(table).collect()}
    assert [found[i] for i in range(len(values))] == components(values)
    assert found[None] == 0
    assert simhash.with_components(table.limit(0)).count() == 0


def test_fingerprint_by_definition():
    import xxhash
    text = "The  quick\tBROWN fox\njumps É"
    words = "the quick brown fox jumps É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(3)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest("a b", 42) and simhash.fingerprint(" \n") == 0


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    long = " ".join(f"w{rng.randint(0, 999)}" for _ in range(3000))
    rows = [(3, long, "x"), (1, long + " end", "x"), (1, long + " end", "x"), (None, long, "y"), (7, "other text", "z"),
            (8, None, "z"), (9, "", "z"), (None, "alone", "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, number string")
    kept = simhash.drop_near_duplicates(table, "doc_id")
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 7, 8]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[200:300] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (5004, [1.0]),
           (None, [1.0] * 16), (5005, [float("inf")] * 16)]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for i in range(0, 1500, 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((np.arange(1500), -scores)) if j != i][:10]
        assert len(found[i]) == 10 and all(s == pytest.approx(scores[j], abs=1e-9) for j, s in found[i])
        hits += len({j for j, _ in found[i]} & set(order))
        if i == 200:
            assert [j for j, _ in found[i]] == order
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 750
    few = neighbours.nearest(table.where("vec_id in (20, 21, 40)"), F.col("vec_id") % 20 == 0, 10)
    assert few.count() == 4
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_beside_a_large_group_of_near_copies(spark, monkeypatch):
    """All neighbours are found in every block, also when a third of the vectors are almost equal."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 4500)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(9000, 64))
    vectors[::3] = vectors[0] + 0.05 * rng.normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for i in range(0, 9000, 50):
        scores = vectors @ vectors[i]
        scores[i] = -2
        hits += len(found[i] & set(np.argsort(-scores)[:20].tolist()))
    assert hits == 180 * 20


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(3)
    body = ["<p>" + " ".join(rng.choices(["page", "text", "häuser", "\r\n\r\n", "link"], k=400)) for _ in range(300)]
    rows = [(i, f"http://example.com/{i}", b) for i, b in enumerate(body)]
    rows += [(900, None, body[5]), (901, "http://a b/\n", body[5]), (902, "u", None), (903, "u", ""), (904, "u", "short"),
             (905, "u", "short"), (None, "u", body[5])]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(rows) and not any(r.problem for r in found.values())
    for page_id, _, html in rows:
        r, payload = found[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == body[5] and page_id != 901
        assert (r.record_type, r.refers_to) == (("revisit", 901) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload


def test_damaged_archives_are_reported():
    import zstandard
    good = warc.record("1", "u", b"payload", None, "2025-01-01T00:00:00Z")
    assert warc.parse_record(good)["problem"] is None
    for bad in (b"", good[:-1], good.replace(b"WARC-Date", b"X-Date"), good.replace(b"payload\r", b"PAYLOAD\r"),
                good.replace(b"WARC/1.1", b"HTTP/1.1")):
        assert warc.parse_record(bad)["problem"]
    frame = zstandard.compress(good)
    assert list(warc.frames(frame + warc.SEPARATOR.encode() + frame)) == [good, good]
    for bad in (frame[:-2], frame + b"rubbish!"):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc.frames(bad))


def test_pipeline_over_small_tables(spark, tmp_path):
    """Clean documents pass every stage; junk, copies and made-up secrets don't."""
    rng = random.Random(7)
    words = ["".join(rng.choices(["ka", "lo", "mi", "ne", "tu"], k=3)) for _ in range(200)]
    rows = []
    for i in range(200):
        text = " ".join(rng.choices(words, k=120)) + "."
        rows.append((i, text if i % 5 else " ".join(w.upper() + "!!" for w in text.split()), "xa", "s", len(text)))
    rows += [(300, rows[1][1], "xa", "s", 1), (301, rows[2][1] + " token=0123456789abcdef", None, "s", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 5 > 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert {i for i in range(200) if i % 5} <= set(kept) and not {0, 5, 300} & set(kept)
    assert not any("0123456789abcdef" in text for text in kept.values())
    assert corpus_pipeline.run(spark, str(tmp_path)).where("n_tokens > 0").count() == docs.count()
