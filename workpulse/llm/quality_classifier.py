"""Quality of documents by logistic regression over hashed word n-grams.

Words and the punctuation runs between them are the tokens.  Features are
single tokens and pairs of neighbours.  A pair that repeats its own or the preceding token is one shared
feature, since text that stutters does so with any word.  Weights are learned
by follow-the-regularised-leader updates, which leave rare features at zero.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.llm import words

BUCKETS = 1 << 18
# The regression is fitted on at most this many labelled documents, chosen by hash.
TRAINING_DOCUMENTS = 4_000
PASSES = 3

RATE, SMOOTHING, SPARSITY, SHRINKAGE = 0.2, 1.0, 0.05, 0.01
# Feature values are token shares times this, so that a typical text has a norm near one.
SCALE = 8.0

KIND = np.full(256, 1, dtype=np.uint8)
KIND[:128] = 2
KIND[list(words.SPACES)] = 0
KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1

REPEATED, ALTERNATED = np.uint64(1), np.uint64(2)

FEATURES = "quality int, bucket binary, value binary"


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature buckets of all texts in text order, and the number before each text."""
    data, offsets = words.text_bytes(texts)
    starts, ends, before = words.runs(KIND[data], offsets)
    tokens = words.hash_spans(data, starts, ends)
    pairs = words.mix(tokens[:-1] * np.uint64(3) + tokens[1:]) if len(tokens) else tokens
    alternated = np.zeros(len(pairs), dtype=bool)
    alternated[1:] = tokens[2:] == tokens[:-2]
    alternated[before[(before < len(pairs))]] = False
    pairs[alternated] = ALTERNATED
    pairs[tokens[:-1] == tokens[1:]] = REPEATED
    inner = np.ones(len(pairs), dtype=bool)
    borders = before[1:-1] - 1
    inner[borders[(borders >= 0) & (borders < len(pairs))]] = False
    both = np.empty(2 * len(tokens), dtype=np.uint64)
    both[::2] = tokens
    both[1:-1:2] = pairs
    used = np.ones(len(both), dtype=bool)
    used[1:-1:2] = inner
    used[-1:] = False
    counts = np.concatenate([[0], np.cumsum(used)])
    return (both[used] % np.uint64(BUCKETS)).astype(np.int64), counts[2 * before]


def training_rows(labelled: DataFrame) -> DataFrame:
    """Sparse feature rows of ``labelled(text, quality)``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.blocks(batch.column("text")):
                part = batch.slice(first, last - first)
                buckets, before = feature_buckets(part.column("text"))
                rows = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(before[:-1], before[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("quality"), pa.array([of.astype("<i4").tobytes() for of, _ in rows], pa.binary()),
                     pa.array([(SCALE * n / max(n.sum(), 1)).astype("<f4").tobytes() for _, n in rows], pa.binary())],
                    names=["quality", "bucket", "value"])

    return labelled.select(F.col("quality").cast("int").alias("quality"), "text").mapInArrow(extract, FEATURES)


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], passes: int = PASSES) -> np.ndarray:
    """Weights of all buckets, then the bias, from (label, buckets, values) rows.

    Each row updates its own coordinates: an accumulated gradient decides a
    weight's sign and size, and stays silent until it exceeds ``SPARSITY``.
    Without rows every weight is zero.
    """
    leader, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(leader[at]) * SPARSITY - leader[at]
        return np.where(np.abs(leader[at]) <= SPARSITY, 0.0, pull / ((SMOOTHING + np.sqrt(squares[at])) / RATE + SHRINKAGE))

    for _ in range(passes):
        for label, bucket, value in rows:
            at, x = np.append(bucket, BUCKETS), np.append(value, 1.0)
            now = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(now @ x, -30, 30))) - label) * x
            grown = squares[at] + slope * slope
            leader[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / RATE * now
            squares[at] = grown
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, at most ``most`` documents by hash of the id.

    Rows without a label or id are left out; a document with several labels
    counts by its lowest, and one that occurs repeatedly counts once.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id") \
        .agg(F.min("text").alias("text"), F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id")
    return fit([(row["quality"], np.frombuffer(row["bucket"], "<i4"), np.frombuffer(row["value"], "<f4"))
                for row in training_rows(sample).collect()])


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability of good quality to every row; null and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = shared.value
        for texts in batches:
            found = []
            for first, last in words.blocks(texts):
                buckets, before = feature_buckets(texts.slice(first, last - first))
                sums = words.sums_between(held[buckets].astype(np.float64), before)
                found.append(held[-1] + SCALE * sums / np.maximum(np.diff(before), 1))
            margin = np.concatenate(found) if found else np.zeros(0)
            yield pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))), pa.float64())

    return docs.withColumn(into, scores(text))
