"""The filter audit against filters that are really applied one after the other."""

import re
from itertools import permutations

from daytally.llm.filter_audit import audit_filters


def applied_in_turn(rows, labels):
    """Every part, order and step from running the filters over lists of documents."""
    texts = {i: t or "" for i, t, _ in rows}

    def fails(i):
        text, words = texts[i], re.findall("[^\x20\x09-\x0d]+", texts[i])
        return {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any(j < i and texts[j] == text for j in texts)}

    failed = {i: fails(i) for i in texts}
    found = {}
    for part in {lang or "" for *_, lang in rows}:
        mine = [i for i, _, lang in rows if (lang or "") == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                out = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                removals[f] += len(out)
                found[part, order, step] = [
                    len(left), len(out), sum(failed[i][f] for i in mine) - len(out),
                    sum(failed[i][f] and sum(failed[i].values()) == 1 for i in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in out), sum(labels.get(i, (0, 0))[1] == 1 for i in out)]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return found


def test_every_order_equals_filters_applied_in_turn(spark):
    prose = " ".join(f"word{i}" for i in range(120))
    texts = [prose, prose, prose + " #", "SHOUTED " * 130, "word " * 130, "", None, "few words", "few words",
             prose.upper(), prose.upper() + " $", prose + " é", "\u00a0".join(prose.split()), prose + "\n" + prose]
    rows = [(i * 3 % 14, t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 14, 2)} | {1: (None, 1), 3: (1, None)}
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, good string")
    marks = spark.createDataFrame([(i, q, int(t) if t is not None else None) for i, (q, t) in labels.items()],
                                  "doc_id long, quality int, toxic int")
    result = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit_filters(documents, marks).collect()}
    assert result == applied_in_turn(rows, labels)
    assert len(result) == 3 * 600


def test_tables_without_rows_and_null_ids(spark):
    schema = "doc_id long, text string, lang string"
    labels = spark.createDataFrame([(None, 1, 0)], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], schema), labels).count() == 0
    copies = spark.createDataFrame([(None, "a", None), (None, "a", None), (5, "a", None)], schema)
    last = audit_filters(copies, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed) == (1, 2)
