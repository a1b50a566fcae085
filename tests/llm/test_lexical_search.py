"""Ranked search against scores worked out one document at a time."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log

import numpy as np

from tests.llm.conftest import ODD_ROWS
from workpulse.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(rows, items, k):
    counts = [(i, Counter(plain_terms(text))) for i, text in rows]
    documents, words = sum(1 for _, held in counts if held), sum(held.total() for _, held in counts)
    holders = Counter(term for _, held in counts for term in held)
    found = []
    for item, text in items:
        scores = []
        for i, held in counts:
            m = 50 + (50 * held.total() * documents) // words
            scores.append((-sum(int(1000 * log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 20 * m))
                                for t in set(plain_terms(text)) if held[t]), i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return found


def word_table(seed, documents):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    return [(i, " ".join(draw.choices(words, [1 / (n + 1) for n in range(400)], k=draw.randint(1, 120)))) for i in range(documents)]


def test_search_ranks_as_a_plain_loop_does(spark, odd_docs, no_docs):
    rows = word_table(1, 1500)
    rows += [(5000 + i, text) for i, text in rows[:40]] + [(None, rows[3][1]), (7, rows[7][1])] + [(i and i + 9000, t) for i, t in ODD_ROWS]
    items = [(i, text) for i, text in word_table(2, 12)] + [(20, "W1 w1, w2-w399"), (21, "nowhere"), (22, ""), (23, None), (24, "日本語 Again")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, score string").repartition(7)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for k in (3, 50):
        found = lexical_search.search(docs, asked, k).collect()
        assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain_search(rows, items, k)
    assert lexical_search.search(no_docs, asked).count() == 0
    assert lexical_search.search(docs, asked.where("item_id < 0")).count() == 0


def test_bounds_of_pairs_skip_documents_without_losing_any():
    draw = np.random.default_rng(3)
    held = [np.sort(draw.choice(5000, size, replace=False)) for size in (4000, 3000, 200, 50)]
    impacts = [draw.integers(1, most, len(docs)) for docs, most in zip(held, (30, 40, 900, 1000))]
    postings = lexical_search.Postings(np.arange(4), np.cumsum([0, *map(len, held)]), np.concatenate(held), np.concatenate(impacts))
    lists = [lexical_search.pair_list(postings, *pair, 10) for pair in ((0, 1), (2, 3))]
    joint = np.array([most for most, _ in lists])
    assert joint[0] < impacts[0].max() + impacts[1].max() + 1
    scores = np.zeros(5000, dtype=np.int64)
    for docs, gains in zip(held, impacts):
        scores[docs] += gains
    looked = []
    gained = postings.gained
    postings.gained = lambda term, docs: looked.append(len(docs)) or gained(term, docs)
    docs, best = lexical_search.search_segment(postings, joint, [docs for _, docs in lists], np.arange(4), np.arange(2), np.arange(5000), 0, 10)
    assert list(docs) == list(np.lexsort((np.arange(5000), -scores))[:10]) and list(best) == list(scores[docs])
    # Only documents with one of the two rare terms are looked at.
    assert max(looked) <= 250
