"""The last step of near-duplicate search: rare shingles of sets that signatures leave undecided."""

from __future__ import annotations

import random
import time
from collections import Counter

from pyspark.sql import functions as F

from workpulse.llm import near_duplicates


def test_rarest_shingles_are_the_first_fifth_of_each_set(spark):
    draw = random.Random(5)
    sets = {i: set(draw.sample(range(60), draw.randint(5, 40))) | {1000 + 50 * i + j for j in range(draw.randint(0, 9))} for i in range(12)}
    documents = Counter(key for keys in sets.values() for key in keys)
    listed = spark.createDataFrame([(i, 0, len(keys), list(keys)) for i, keys in sets.items()], near_duplicates.SHINGLES)
    found = {(row["id"], row["key"]) for row in near_duplicates.rarest(near_duplicates.ranked(listed)).collect()}
    ranked = {i: sorted(keys, key=lambda key: (documents[key], key)) for i, keys in sets.items()}
    assert found == {(i, key) for i, keys in ranked.items() for at, key in enumerate(keys) if 5 * at <= len(keys) and documents[key] > 1}


def test_long_texts_are_measured_in_linear_time(spark):
    words = [" ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=100_000)) for seed in (1, 1, 2)]
    docs = spark.createDataFrame(list(enumerate(" ".join(a + b + c for a, b, c in zip(t[::2], t[4::2], t[8::2])) for t in words)), "doc_id long, text string")
    begin = time.monotonic()
    texts = near_duplicates.versions(docs, docs.select(F.col("doc_id").alias("id")))
    sets = near_duplicates.ranked(near_duplicates.listed_shingles(texts, 2))
    left = near_duplicates.rarest(sets).withColumn("main", F.lit(0).cast("long"))
    assert near_duplicates.measured(left, sets, texts, 2).agg(F.max("inside")).first()[0] > 10_000
    assert time.monotonic() - begin < 30


def test_shared_shingles_are_counted_from_each_rare_one_on(spark):
    """Made-up sets of letters; the first document is the pivot of all."""
    letters = {0: "a b c d e f g h i j k l", 1: "a b c d e f g h i j x y", 2: "x y c d e f g h i j k z", 3: "a b x y e f g h i j k l"}
    docs = spark.createDataFrame(list(letters.items()), "doc_id long, text string")
    texts = near_duplicates.versions(docs, docs.select(F.col("doc_id").alias("id")))
    sets = near_duplicates.ranked(near_duplicates.listed_shingles(texts, 1))
    kept = {row["id"]: row["keys"] for row in sets.collect()}
    pivot = set(kept[0])
    found = near_duplicates.measured(near_duplicates.rarest(sets).withColumn("main", F.lit(0).cast("long")), sets, texts, 1).collect()
    assert {row["id"] for row in found} == set(letters)
    for row in found:
        onward = kept[row["id"]][kept[row["id"]].index(row["key"]):]
        assert (row["inside"], row["outside"]) == (len(pivot & set(onward)), len(set(onward) - pivot))
