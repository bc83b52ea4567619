"""Operators on single texts against plain re-implementations, on small and odd rows."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import language, mixing, quality, queries, rules, secret_scan, tokens, toxicity

DOCUMENTS = "doc_id long, text string, lang string, score string, row string"
ODD_TEXTS = [None, "", " \t\n", "a", "été\n\nété\nété", "x" * 5000, "a b c " * 700, "É$|<ŝ>\x0b1 ", "one two\r\nthree\fone two three one two three"]


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def made_up_words(rng, syllables, n=300):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    return {"xa": made_up_words(rng, ["ka", "lo", "mi", "ne"]), "xb": made_up_words(rng, ["sch", "ung", "er", "ät"])}


def documents(spark, rows):
    """Rows with columns whose names the operators use themselves, and one row given twice."""
    rows = [(i, text, lang, "s", "r") for i, (text, lang) in enumerate(rows)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], DOCUMENTS)


def test_quality_classifier_ranks_unseen_documents(spark, words):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        text = sentence(rng, words["xa"], 80) + "."
        rows.append((i, text if i % 4 else " ".join(w.upper() + "!!" for w in text.split()), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "id long, text string, label int")
    table = table.withColumn("statistics", quality.statistics_of(F.col("text")))
    model = quality.fit_quality(table.where("id < 300"))
    scored = table.where("id >= 300").select("label", model.score(F.col("statistics")).alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.label) and 0 <= r.score <= 1 for r in scored)
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(quality.statistics_of(F.col("text")))).collect())
    unlabelled = quality.fit_quality(table.limit(0))
    assert {round(r[0], 1) for r in table.limit(3).select(unlabelled.score(F.col("statistics"))).collect()} == {0.5}


def test_isotonic_fit_pools_violators():
    fitted = quality.isotonic(np.array([0.0, 0.8, 0.2, 1.0]), np.array([1, 1, 3, 1]))
    assert fitted.tolist() == pytest.approx([0, 0.35, 0.35, 1])


def phrases(sample, text):
    """Greedy longest matches by substring search, one block at a time."""
    total = 0
    for start in range(0, len(text), language.BLOCK):
        current, total = "", total + 1
        for c in text[start:start + language.BLOCK]:
            if current + c in sample:
                current += c
            else:
                total, current = total + 1, c if c in sample else ""
    return total


def test_cross_parsing_equals_substring_search():
    rng = random.Random(1)
    samples = ["".join(rng.choices("ab c", k=300)), "".join(rng.choices("bcd ", k=500))]
    alphabet = language.Alphabet.of(samples)
    tables = [language.parse_table(alphabet.symbols(s), alphabet.size) for s in samples]
    model = language.LanguageModel(alphabet, ["x", "y"], tables, [300, 500])
    texts = ["".join(rng.choices("abcd ", k=n)) for n in (1, 7, 511, 512, 513, 2000)]
    plain = [re.sub(" +", " ", t.lstrip()) for t in [*samples, *texts]]
    found = model.phrases([alphabet.symbols(t) for t in texts])
    assert found.tolist() == [[phrases(s, t) for s in plain[:2]] for t in plain[2:]]


def test_language_of_unseen_and_odd_texts(spark, words):
    rng = random.Random(2)
    rows = [(sentence(rng, words[lang], 60), lang) for lang in ("xa", "xb") for _ in range(40)]
    model = language.fit_languages(documents(spark, rows).withColumnRenamed("doc_id", "key"))
    assert model.languages == ["xa", "xb"]
    assert list(model.predict([sentence(rng, words["xa"], 8), sentence(rng, words["xb"], 8).upper(), "", "12 !"])
                ["lang_pred"]) == ["xa", "xb", "und", "und"]
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    assert all(0 <= r.f.score <= 1 for r in odd.select(model.of(F.col("text")).alias("f")).collect())
    nothing = language.fit_languages(documents(spark, rows[:1]).limit(0).withColumnRenamed("doc_id", "key"))
    assert list(nothing.predict(["some text"])["lang_pred"]) == ["und"]


# All credentials below are made up for these tests.
SECRETS = {
    'Password : "abcdefghijkl"': ["assign:0:24"],
    "secret: password = abcdefghijklmnop": [],
    "é AKIAABCDEFGHIJKLMN AKIASHORT": ["access:2:20"],
    "token=0123456789abcdef.": ["assign:0:23", "hex:6:22"],
    "the secret is h7Qz91LmXv03RtYw88Kd now": ["novel:14:34"],
    "the secret is extraordinarily-plain-words": [],
    "api_key=\nabcdefghijklmnop": [],
    "paſſword=abcdefghijklmnop": [],
}


def test_secrets_and_redaction(spark):
    table = spark.createDataFrame([(t,) for t in [*SECRETS, *ODD_TEXTS]], "text string")
    found = table.select("text", secret_scan.find_secrets(F.col("text"))["spans"].alias("spans"),
                         secret_scan.redact_secrets(F.col("text")).alias("clean")).collect()
    assert {r.text: r.spans for r in found[:len(SECRETS)]} == SECRETS
    assert found[0].clean == 'Password : "[secret]"' and found[3].clean == "token=[secret]"
    assert all(r.spans == [] and r.clean == (r.text or "") for r in found[len(SECRETS):])


def test_secrets_that_stand_twice_are_found():
    """Random keys made up for the test, in repeated lines, at any distance and with other marks after them."""
    rng, scanner = random.Random(8), secret_scan.SecretScanner()
    for gap in (0, 5, 60, 330, 370, 385, 395, 500):
        key = "".join(rng.choices(string.ascii_letters, k=23)) + "7"
        line = f"GET /items Authorization: Bearer {key}"
        text = f"{line}.\n{' ' * gap}{line}\n{line} end"
        assert [text[a:b].rstrip(".") for a, kind, b, _ in scanner.spans(text) if kind == 3] == [key] * 3
        assert key not in scanner.redact([text])[0]


def test_tokens_of_long_texts_equal_whole_encoding(monkeypatch):
    codec = queries.default_codec()
    rng = random.Random(9)
    pieces = ["word", "it's", " ", "  ", "\n", "é", "日本", "12", "!?", " ", "🙂", "don't ", "A b"]
    texts = ["".join(rng.choices(pieces, k=400)) for _ in range(30)] + [t or "" for t in ODD_TEXTS]
    whole = [codec.encoding.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(tokens, "STRETCH", 7)
    for text, ids in zip(texts, whole, strict=True):
        assert codec.encode(text).tolist() == ids
        assert codec.decode(codec.encode(text)) == text.encode()


def counts(text):
    """Word, symbol, repeated-line and repeated-window counts, one at a time."""
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    at = {}
    for i in range(len(found) - 2):
        at.setdefault(tuple(found[i:i + 3]), []).append(i)
    repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts_and_verdicts(spark, words):
    rng = random.Random(4)
    texts = ODD_TEXTS + [sentence(rng, ["a", "b", "c\n", "|"], n) for n in (3, 4, 20, 200)] \
        + [sentence(rng, words["xa"], 100) for _ in range(60)] + [sentence(rng, words["xb"], 100) + " #" for _ in range(4)]
    table = documents(spark, [(t, None) for t in texts])
    trusted = spark.createDataFrame([(sentence(rng, words["xa"], 100),) for _ in range(50)], "text string")
    out = {r.doc_id: r for r in rules.apply_rules(table, trusted).collect()}
    for i, text in enumerate(texts):
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(out[i].kept for i in range(13, 73)) and not any(out[i].kept for i in range(73, 77))
    assert rules.apply_rules(table.limit(0), trusted).count() == 0
    assert {r.log_ratio for r in rules.apply_rules(table, trusted.limit(0)).collect()} == {0.0}


def test_repeated_words_whatever_the_number_of_windows(spark, monkeypatch):
    """Texts with more windows than packed positions can number are counted alike."""
    monkeypatch.setattr(rules, "POSITION_BITS", 4)
    rng = random.Random(10)
    texts = [sentence(rng, "abcd", n) for n in (0, 2, 3, 17, 18, 19, 20, 60, 500)] + ["a " * 40]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = table.select(rules.base_counts(F.col("text"))["words"]["hashed"]["n_repeat_words"]).collect()
    assert [r[0] for r in found] == [counts(t)[-1] for t in texts]


def test_toxicity_learns_words_and_grades(spark, words):
    rng = random.Random(6)
    vile = ["vilgrak", "vilgrakor", "brontsnu", "brontsnuda"]  # invented insults
    rows, labels = [], []
    for i in range(300):
        text = words["xa"][i % 50] + " " + sentence(rng, words["xa"], 40)
        rows.append((text + " " + " ".join(rng.sample(vile, 1 + i % 4)) if i % 3 == 0 else text, None))
        labels.append((i, int(i % 3 == 0)))
    model = toxicity.fit_toxicity(documents(spark, rows).select("doc_id", "text"),
                                  spark.createDataFrame(labels, "doc_id long, toxic int"))
    grades = model.grade(["mi ne", "mi VILGRAK! ne", " ".join(vile), ""])["severity"]
    assert grades[0] < toxicity.SEVERE < grades[1] < grades[2] and grades[3] < toxicity.SEVERE
    clean = toxicity.fit_toxicity(documents(spark, rows).select("doc_id", "text"),
                                  spark.createDataFrame([], "doc_id long, toxic int"))
    assert clean.grade([" ".join(vile)])["severity"][0] < 0.01


def test_toxicity_learns_given_grades(spark, words):
    """The invented words differ in how severe people found texts that hold them."""
    rng, vile = random.Random(11), ["vilgrak", "brontsnu", "xoxgrim"]
    rows, labels = [], []
    for i in range(320):
        grade = i % 4
        rows.append((sentence(rng, words["xa"], 30) + (" " + vile[grade - 1] if grade else ""), None))
        labels.append((i, grade))
    texts = documents(spark, [*rows, (None, None), ("ka " * 20_000, None)]).select("doc_id", "text")
    labels = spark.createDataFrame([*labels, (320, 3), (321, 0), (1, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(texts, labels)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert model.grade(["ka lo", *(f"ka {w} lo" for w in vile)])["grade"].tolist() == [0, 1, 2, 3]
    assert texts.limit(0).select(model.of(F.col("text"))).count() == 0
    nothing = toxicity.fit_toxicity(texts.limit(0), labels)
    assert nothing.grade(vile)["severity"].max() < 0.01


def test_ordinal_fit_equals_a_plain_optimiser():
    """Coordinate search finds no likelier weights and thresholds."""
    rng = np.random.default_rng(5)
    present = rng.random((400, 3)) < 0.4
    grades = np.digitize(present @ [1.5, -1.0, 0.5] + rng.logistic(size=400), [0.3, 1.8])
    weights, thresholds = toxicity.fit_ordinal(*np.nonzero(present), grades, 3)

    def loss(p):
        below = np.column_stack([np.zeros(400), 1 / (1 + np.exp(present @ p[:3] - p[3:, None])).T, np.ones(400)])
        chance = below[np.arange(400), grades + 1] - below[np.arange(400), grades]
        return 0.1 * (p[:3] ** 2).sum() - np.log(np.maximum(chance, 1e-300)).sum()

    best, step = np.array([0, 0, 0, 0, 1.0]), 0.5
    while step > 1e-5:
        tried = min((best + sign * step * unit for unit in np.eye(5) for sign in (1, -1)), key=loss)
        best, step = (tried, step) if loss(tried) < loss(best) else (best, step / 2)
    assert np.concatenate([weights, thresholds]) == pytest.approx(best, abs=0.02)


def test_rates_meet_targets(spark, words):
    rng = random.Random(8)
    rows = [(sentence(rng, words["xa" if i % 5 else "xb"], rng.randint(20, 200)), "xa" if i % 5 else "xb") for i in range(400)]
    rows += [(sentence(rng, words["xb"], 50), None), ("", "xa"), (None, None)]
    table = documents(spark, rows)
    mixed, model = mixing.mixed(table, "lang", {"xa": 1, "xb": 1})
    total = mixed.select(*(F.sum(F.col("posterior")[k] * F.col("tokens") * F.col("rate")) for k in (0, 1))).first()
    assert total[0] == pytest.approx(total[1], rel=0.01)
    used = mixed.where("row.lang = 'xb'").agg(F.sum("copies"), F.sum("rate")).first()
    assert used[0] == pytest.approx(used[1], rel=0.15)
    assert mixed.where("row.lang is null and tokens = 50").first()["posterior"] == [0.0, 1.0]
    kept, _ = mixing.mixed(table, "lang", least=1.0)
    assert kept.count() == table.count() and kept.agg(F.min("copies")).first()[0] == 1
    unknown, _ = mixing.mixed(table.withColumn("lang", F.lit(None).cast("string")), "lang")
    assert {r.copies for r in unknown.collect()} == {1}


def test_mixing_counts_encoded_tokens(spark, tmp_path):
    """Targets hold for the ids of the encoded text, also for a language without spaces."""
    rng, codec = random.Random(12), queries.default_codec()
    rows = [(i, " ".join(rng.choices(["some", "plain", "words"], k=60)), "xa") for i in range(90)]
    rows += [(i, "".join(rng.choices("日本語文字", k=rng.randint(20, 80))), "xb") for i in range(90, 120)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    size = {i: len(codec.encode(text)) for i, text, _ in rows}
    found = queries.document_rates(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.tokens for r in found} == size
    natural, mixed = ([sum(size[r.doc_id] * r.memberships[lang] * (r.rate if used else 1) for r in found)
                       for lang in ("xa", "xb")] for used in (False, True))
    assert mixed[1] / mixed[0] == pytest.approx((natural[1] / natural[0]) ** 0.7, rel=0.02)


def test_letters_outside_the_sample_are_symbols_of_their_own():
    alphabet = language.Alphabet.of([string.ascii_lowercase])
    assert alphabet.symbols("Aé1 ,b").tolist()[0] == alphabet.symbols("a")[0]
    assert len(alphabet.symbols("Aé1 ,b")) == 4


def test_many_equally_likely_domains_keep_their_shares():
    names = [f"d{i}" for i in range(300)]
    model = mixing.DomainModel(names, np.zeros(300), np.zeros((mixing.BUCKETS, 300)))
    shares = model.memberships(["some words"])["posterior"][0]
    assert max(shares) < 0.01 and abs(sum(shares) - 1) < 1e-9
