"""The filter audit against a plain loop over documents, orders and steps."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from tests.llm.conftest import sentence
from workpulse.llm import filter_audit


def plain_audit(rows, labels):
    marks, failures = {}, []
    for doc_id, quality, toxic in labels:
        marks[doc_id] = (quality == 1, toxic == 1)
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}
        failures.append((source or "", {name for name, bad in failed.items() if bad}, *marks.get(doc_id, (False, False))))
    found, removals = {}, Counter()
    for part in {part for part, *_ in failures}:
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                counts = Counter()
                for of, failed, good, toxic in failures:
                    if of != part:
                        continue
                    gone = bool(failed & set(order[:step]))
                    removed = name in failed and not gone
                    counts.update({"kept": not gone and not removed, "removed": removed, "redundant": name in failed and gone,
                                   "unique_fails": failed == {name}, "good_lost": removed and good, "toxic_lost": removed and toxic})
                found[part, "".join(order), step + 1] = counts
                removals[part, name] += counts["removed"]
    return {key: (*(counts[name] for name in filter_audit.COUNTS), removals[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def test_audit_counts_as_a_plain_loop_does(spark):
    long = sentence(1, 250)
    rows = [(1, long, "a"), (2, long, "b"), (3, long + " #", "a"), (4, "again " * 250, "a"), (5, None, None), (6, "", ""), (7, "SHOUT " * 300, "b"),
            (8, sentence(2, 199) + " | X", "b"), (9, long, None), (None, long, "a"), (2, long, "b"), (10, "  \n", "a"), (11, "ÄÖ 日本 " * 150, "b")]
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (4, None, 1), (7, 0, None), (2, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], "doc_id long, text string, source string, part int, failures string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(docs, marks).collect()
    expected = plain_audit(rows, labels)
    assert len(found) == len(expected) == 3 * 600
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == expected
    assert filter_audit.audit(docs.where("doc_id < 0"), marks).count() == 0
