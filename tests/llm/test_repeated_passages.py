"""Removal of repeated passages against a dictionary of all strings."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.llm.conftest import ODD_ROWS, sentence
from workpulse.llm import repeated_passages

L = repeated_passages.LENGTH


def plain_removal(rows):
    seen, found = set(), []
    for i, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - L + 1):
            if data[at:at + L] in seen:
                removed[at:at + L] = b"\1" * L
            seen.add(data[at:at + L])
        found.append((i, len(data), sum(removed), sum(1 for gone, _ in groupby(removed) if gone), bytes(b for b, gone in zip(data, removed) if not gone)))
    return Counter(found)


def passages():
    shared, line = sentence(50, 40), "Terms and conditions apply to all of this, and this line is a little over a hundred bytes long, as it has to be."
    rows = [(i, f"{sentence(i, 30)} {shared[i % 9:]} {sentence(i + 500, 30)}\n{line}\n{sentence(i + 900, 9)}") for i in range(100, 160)]
    rows += [(200, shared[:L]), (201, shared[:L - 1]), (202, "é" * 300), (203, "ab" * 400 + "\0" * 250), (204, line * 5), (205, "日" + "é" * 60)]
    return rows


@pytest.mark.parametrize("crowded", [16, 2])
def test_removal_keeps_the_first_of_every_passage(spark, odd_docs, no_docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    rows = passages() + ODD_ROWS
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, segment int, hash string").repartition(5)
    found = repeated_passages.remove_repeats(docs).collect()
    assert Counter((*row[:4], bytes(row["kept"])) for row in found) == plain_removal(rows)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_nearest_smaller_places():
    draw = np.random.default_rng(1)
    places, groups = draw.permutation(500), np.sort(draw.integers(0, 40, 500))
    expected = [max((j for j in range(i) if groups[j] == groups[i] and places[j] < places[i]), default=-1) for i in range(500)]
    assert list(repeated_passages.smaller_before(places, groups)) == expected


def test_contexts_of_a_long_text_cover_every_string_once(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 700)
    texts = [sentence(1, 900).encode(), b"short", sentence(2, 300).encode(), b"", b"x" * L]
    data, offsets = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])
    _, _, starts, strings = repeated_passages.joined(repeated_passages.contexts(data, offsets, np.zeros(0, dtype=np.uint64)))
    covered = np.concatenate([np.arange(start, start + count) for start, count in zip(starts, strings)])
    assert list(covered) == [at for i, text in enumerate(texts) for at in range(offsets[i], offsets[i + 1] - L + 1)]
