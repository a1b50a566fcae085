"""The best documents for each query text by weighted words, skipping those that cannot rank.

Documents are indexed in segments of a few megabytes of text.  A segment holds
postings of the queries' terms and, for terms that a query pairs up, the list
of documents with both: its highest joint impacts and their maximum.  A
document cannot gain more from a pair than that maximum or its best single
impact, which is less than the two terms' own maxima together.  Searches add
these bounds up and leave out whatever stays below the best scores known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.llm.words import LOWER, blocks, hash_spans, runs, text_bytes
from workpulse.session import scratch_path

SEGMENT_BYTES = 16 << 20
QUERIES_AT_ONCE = 10_000
NO_ID = np.iinfo(np.int64).max

IS_TERM = np.zeros(256, dtype=bool)
IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SEGMENT = "documents long, words long, doc_ids binary, lengths binary, terms array<int>, holders array<int>, docs binary, counts binary"
INDEX = "doc_ids binary, terms binary, starts binary, docs binary, impacts binary, joint binary, heads binary, head_starts binary, floors array<long>"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms with A-Z lower-cased, and the number of terms before each text."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, before = runs(IS_TERM[data], offsets)
    return hash_spans(data, starts, ends), before


def segments(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Occurrences of the vocabulary (sorted hashes) in ``docs(doc_id, text)``, by term and document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for start, end in blocks(texts, SEGMENT_BYTES):
                hashes, before = terms_of(texts[start:end])
                lengths = np.diff(before)
                term = np.searchsorted(vocabulary, hashes)
                known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes
                doc = np.repeat(np.arange(end - start), lengths)
                found, counts = np.unique(term[known] * (end - start) + doc[known], return_counts=True)
                terms, holders = np.unique(found // (end - start), return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "documents": pa.array([int((lengths > 0).sum())]), "words": pa.array([len(hashes)]),
                    "doc_ids": pa.array([ids[start:end].astype("<i8").tobytes()]), "lengths": pa.array([lengths.astype("<i8").tobytes()]),
                    "terms": pa.array([terms.astype(np.int32)]), "holders": pa.array([holders.astype(np.int32)]),
                    "docs": pa.array([(found % (end - start)).astype("<i4").tobytes()]), "counts": pa.array([counts.astype("<i4").tobytes()])})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, SEGMENT)


@dataclass(frozen=True)
class Queries:
    """Terms of each query as places in the vocabulary, heaviest first, and the pairs that neighbours make."""

    terms: list[np.ndarray]
    weights: np.ndarray
    pairs: np.ndarray
    pairs_of: list[np.ndarray]

    @classmethod
    def weighted(cls, terms: list[np.ndarray], weights: np.ndarray) -> "Queries":
        terms = [held[weights[held] > 0] for held in terms]
        terms = [held[np.lexsort((held, -weights[held]))] for held in terms]
        # The last term of an odd number is paired with itself.
        made = [np.stack([held[::2], np.append(held, held[-1:])[1::2]], axis=1) if len(held) else np.zeros((0, 2), np.int64) for held in terms]
        pairs, places = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *made]), axis=0, return_inverse=True)
        return cls(terms, weights, pairs, np.split(places.reshape(-1), np.cumsum([len(part) for part in made]))[:-1])


class Postings:
    """Documents and impacts of each term in one segment."""

    def __init__(self, terms: np.ndarray, starts: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self.place = {int(term): at for at, term in enumerate(terms)}
        self.starts, self.docs, self.impacts = starts, docs, impacts

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = self.place.get(int(term))
        held = slice(0, 0) if at is None else slice(self.starts[at], self.starts[at + 1])
        return self.docs[held], self.impacts[held]

    def gained(self, term: int, docs: np.ndarray) -> np.ndarray:
        """What each of the documents gains from a term."""
        held, impacts = self.of(term)
        if not len(held):
            return np.zeros(len(docs), dtype=np.int64)
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[at] == docs, impacts[at], 0)


def pair_list(postings: Postings, first: int, second: int, k: int) -> tuple[int, np.ndarray]:
    """The most a document gains from two terms, and the k documents with both that gain most."""
    docs, impacts = postings.of(first)
    if first == second:
        joint, both = impacts, docs
        most = int(impacts.max(initial=0))
    else:
        others, gains = postings.of(second)
        both, here, there = np.intersect1d(docs, others, assume_unique=True, return_indices=True)
        joint = impacts[here] + gains[there]
        most = int(max(joint.max(initial=0), impacts.max(initial=0), gains.max(initial=0)))
    return most, both[np.argsort(-joint, kind="stable")[:k]]


def index(segmented: DataFrame, queries: Queries, documents: int, words: int, k: int) -> DataFrame:
    """Add impacts and pair lists to each segment, and one score that each query reaches in it."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                held = {name: batch.column(name)[row] for name in batch.schema.names}
                lengths, docs, counts = (np.frombuffer(held[name].as_py(), kind) for name, kind in
                                         (("lengths", "<i8"), ("docs", "<i4"), ("counts", "<i4")))
                terms, holders = (held[name].values.to_numpy() for name in ("terms", "holders"))
                damping = 50 + (50 * lengths * documents) // max(words, 1)
                counts = counts.astype(np.int64)
                impacts = np.repeat(queries.weights[terms], holders) * (1_000_000_000 * counts // (1000 * counts + 20 * damping[docs]))
                starts = np.append(0, np.cumsum(holders, dtype=np.int64))
                postings = Postings(terms, starts, docs, impacts)
                lists = [pair_list(postings, *pair, k) for pair in queries.pairs]
                joint, heads = np.array([most for most, _ in lists], dtype="<i8"), [docs for _, docs in lists]
                floors = []
                for own, pairs in zip(queries.terms, queries.pairs_of):
                    first = heads[pairs[np.argmax(joint[pairs])]][:1] if len(pairs) else docs[:0]
                    floors.append(int(sum(postings.gained(term, first) for term in own)[0]) if len(first) else 0)
                yield pa.RecordBatch.from_pydict({
                    "doc_ids": pa.array([held["doc_ids"].as_py()]), "terms": pa.array([terms.astype("<i4").tobytes()]),
                    "starts": pa.array([starts.astype("<i8").tobytes()]), "docs": pa.array([docs.tobytes()]),
                    "impacts": pa.array([impacts.astype("<i8").tobytes()]), "joint": pa.array([joint.tobytes()]),
                    "heads": pa.array([np.concatenate([docs[:0], *heads]).astype("<i4").tobytes()]),
                    "head_starts": pa.array([np.cumsum([0, *map(len, heads)]).astype("<i8").tobytes()]),
                    "floors": pa.array([floors], pa.list_(pa.int64()))})

    return segmented.mapInArrow(build, INDEX)


def known_floors(indexed: DataFrame, queries: int, k: int) -> np.ndarray:
    """A score that k documents reach for each query: the k-th best of one document from each segment."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("floor")))
    rows = indexed.select(F.posexplode("floors").alias("query", "floor")).withColumn("place", place).where(F.col("place") <= k) \
        .where(F.col("place") == k).collect()
    floors = np.zeros(queries, dtype=np.int64)
    for row in rows:
        floors[row["query"]] = row["floor"]
    return floors


def search_segment(postings: Postings, joint: np.ndarray, heads: list[np.ndarray], terms: np.ndarray, pairs: np.ndarray,
                   order: np.ndarray, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best documents of a segment and their scores, as far as they reach the floor.

    ``terms`` come two by two, as ``pairs`` does; ``order`` ranks documents of equal score.
    """
    seeds = np.unique(np.concatenate([postings.docs[:0], *(heads[pair] for pair in pairs)]))
    if len(seeds) >= k:
        scores = sum(postings.gained(term, seeds) for term in terms)
        floor = max(floor, int(np.partition(scores, len(scores) - k)[-k]))
    rising = np.argsort(joint[pairs], kind="stable")
    reach = np.cumsum(joint[pairs][rising])
    # Documents that hold terms of these pairs only stay below the floor.
    weak = int(np.searchsorted(reach, max(floor, 1), "left"))
    of_pair = [terms[2 * pair:2 * pair + 2] for pair in rising]
    strong = [postings.of(term) for held in of_pair[weak:] for term in held]
    if not strong:
        return seeds[:0], np.zeros(0, dtype=np.int64)
    docs, place = np.unique(np.concatenate([held for held, _ in strong]), return_inverse=True)
    scores = np.zeros(len(docs), dtype=np.int64)
    np.add.at(scores, place, np.concatenate([impacts for _, impacts in strong]))
    for at in range(weak - 1, -1, -1):
        able = scores + reach[at] >= floor
        docs, scores = docs[able], scores[able]
        for term in of_pair[at]:
            scores += postings.gained(term, docs)
    able = scores >= max(floor, 1)
    docs, scores = docs[able], scores[able]
    best = np.lexsort((order[docs], -scores))[:k]
    return docs[best], scores[best]


def search_index(indexed: DataFrame, queries: Queries, floors: np.ndarray, k: int) -> DataFrame:
    """query, doc_id and score of each segment's best documents."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, terms, starts, docs, impacts, joint, heads, head_starts = (
                    np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in
                    (("doc_ids", "<i8"), ("terms", "<i4"), ("starts", "<i8"), ("docs", "<i4"), ("impacts", "<i8"),
                     ("joint", "<i8"), ("heads", "<i4"), ("head_starts", "<i8")))
                postings, heads = Postings(terms, starts, docs, impacts), np.split(heads, head_starts[1:-1])
                found = [search_segment(postings, joint, heads, own, pairs, ids, floor, k)
                         for own, pairs, floor in zip(queries.terms, queries.pairs_of, floors)]
                best = ids[np.concatenate([docs[:0], *(docs for docs, _ in found)])]
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array(np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found]), pa.int32()),
                    "doc_id": pa.array(best, pa.int64(), mask=best == NO_ID),
                    "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(scores for _, scores in found)]), pa.int64())})

    return indexed.select("doc_ids", "terms", "starts", "docs", "impacts", "joint", "heads", "head_starts") \
        .mapInArrow(search, "query int, doc_id long, score long")


def best_documents(docs: DataFrame, items: list, k: int) -> DataFrame:
    """``search`` for one block of ``(item_id, text)`` rows."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "lexical-index")
    hashes, before = terms_of(pa.array([text for _, text in items], pa.string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        vocabulary = np.zeros(1, dtype=np.uint64)
    terms = [np.unique(np.searchsorted(vocabulary, hashes[start:end])) for start, end in zip(before, before[1:])]

    segments(docs, vocabulary).write.parquet(f"{path}/segments")
    stored = spark.read.schema(SEGMENT).parquet(f"{path}/segments")
    documents, words = (held or 0 for held in stored.agg(F.sum("documents"), F.sum("words")).first())
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for row in stored.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders").alias("held")).collect():
        holders[row["terms"]] = row["held"]
    weights = np.array([int(1000 * log((2 * documents + 2) / (2 * int(held) + 1))) for held in holders], dtype=np.int64)

    queries = Queries.weighted(terms, weights)
    index(stored, queries, documents, words, k).write.parquet(f"{path}/index")
    indexed = spark.read.schema(INDEX).parquet(f"{path}/index")
    best = search_index(indexed, queries, known_floors(indexed, len(items), k), k)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = spark.createDataFrame([(at, item) for at, (item, _) in enumerate(items)], "query int, item_id long")
    return best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k highest-scoring rows of ``docs(doc_id, text)`` for each distinct row of ``items(item_id, text)``.

    Returns item_id, rank from 1, doc_id and score; equal scores are ranked by
    doc_id, nulls last.  Texts without terms find nothing and are not found.
    Any number of items is searched for, a block of them at a time.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    turns = -(-items.count() // QUERIES_AT_ONCE)
    found = None
    for turn in range(max(turns, 1)):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(turns, 1))) == turn).orderBy("item_id", "text").collect()
        part = best_documents(docs, [tuple(row) for row in block], k)
        found = part if found is None else found.union(part)
    return found
