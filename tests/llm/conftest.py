"""Made-up documents with the oddities that real tables hold."""

from __future__ import annotations

import random

import pytest

from workpulse.llm.workers import ship_package

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(LETTERS, k=draw.randint(2, 8))) for _ in range(words))


# Nulls, empty and odd texts, exact and near copies, repeated rows and ids.
BASE = sentence(1, 400)
ODD_ROWS = [
    (1, BASE), (2, BASE), (3, BASE.replace(" a", " b", 3)), (4, sentence(2, 300)), (5, None), (6, ""), (7, " \n\t "),
    (8, "one"), (8, "one"), (9, "x" * 50_000), (10, sentence(3, 20_000)), (None, BASE), (None, None), (11, "  two   spaces \n\n"),
    (12, "ΑΣ 日本語 ▁ é <|endoftext|>"), (13, "again " * 200)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows with extra columns whose names the operators also use."""
    ship_package(spark)
    rows = [(i, t, "web", "en", len(t or ""), 0, 1) for i, t in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, score int, id int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
