"""The audit against running all 120 orders one after the other. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from filingpulse.llm.filter_audit import AUDIT, audit_filters, positional_counts

PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    PROSE,
    PROSE + " | end",
    PROSE.upper(),
    "the same " * 40,
    "the same " * 40,
    "short",
    "",
    None,
    PROSE,
    "A #   b",
    PROSE + " " + "ABC " * 200,
]


def brute_force(rows, labels):
    """(part, order, step) -> the counts of the report, document by document."""
    fails, parts = {}, defaultdict(list)
    for i, (doc_id, text, source) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(other < doc_id and (t or "") == text for other, t, _ in rows),
        }
        fails[i] = {f for f, is_failed in failed.items() if is_failed}
        parts[source or ""].append(i)
    report = {}
    for part, members in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = set(members)
            for step, f in enumerate(order, start=1):
                failing = {i for i in members if f in fails[i]}
                removed = failing & left
                left -= removed
                shapley[f] += len(removed)
                lost = [labels.get(rows[i][0], (0, 0)) for i in removed]
                report[part, "".join(order), step] = [
                    len(left),
                    len(removed),
                    len(failing - removed),
                    sum(fails[i] == {f} for i in members),
                    sum(quality == 1 for quality, _ in lost),
                    sum(toxic == 1 for _, toxic in lost),
                ]
        for (where, order, step), counts in report.items():
            if where == part:
                counts.append(shapley[order[step - 1]])
    return report


def test_audit_equals_running_every_order(spark, documents):
    rows = [(i, text, ("a", "b", None)[i % 3]) for i, text in enumerate(TEXTS)]
    marks = {0: (1, 0), 2: (1, 1), 4: (0, 1), 5: (None, 1)}
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()], "doc_id long, quality int, toxic int")
    clashing = documents(rows).selectExpr("*", "1 AS part", "2 AS fails", "3 AS good")
    found = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in audit_filters(clashing, labels).collect()}
    assert found == brute_force(rows, marks)
    assert len(found) == 3 * 600


def test_null_ids_and_repeated_rows(spark, documents):
    rows = [(None, PROSE, "a"), (5, PROSE, "a"), (5, PROSE, "a")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    report = audit_filters(documents(rows), labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (report["kept"], report["removed"]) == (1, 2)


def test_no_documents_give_no_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    report = audit_filters(documents([]), labels)
    assert report.count() == 0 and len(report.columns) == len(AUDIT.split(","))


def test_positional_counts_of_many_words():
    words = np.random.default_rng(1).integers(0, 1 << 32, 10_001, dtype=np.uint32)
    bits = (words[:, None] >> np.arange(32, dtype=np.uint32)) & 1
    for n in (0, 1, 2, 3, 10_001):
        assert positional_counts(words[:n]).tolist() == bits[:n].sum(axis=0).tolist()
