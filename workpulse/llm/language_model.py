"""Log-probability of texts under a word-count model and a small causal attention model.

The attention model reads subword ids and predicts every id from the ids before
it.  Attention gathers those into a few hidden numbers, which choose between
distributions over all ids; the mixture of these is the prediction.  One task's
worth of document openings gives the first weights.  From there they learn by
gradient steps in many tasks, on all windows of each task's documents; the
tasks' weights are averaged.
"""

from __future__ import annotations

import copy
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.llm import words
from workpulse.llm.subwords import encoder, forget_words
from workpulse.session import scratch_path

# Hidden numbers of a place, and distributions over all ids that it chooses from.
WIDTH, KINDS = 16, 48
# Windows of this many inputs; the first ones only serve as context.
WINDOW, CONTEXT = 32, 8
NEW = WINDOW - CONTEXT
ROUNDS, RATE, ID_RATE, BATCH = 1, 0.01, 0.1, 64
# All tasks start from weights that one task learns in so many passes over about so many documents' openings.
OPENINGS, OPENING_IDS, PASSES = 1024, 1024, 3
# So many tasks at most learn side by side, so that their weights stay few.
LEARNERS = 64
# Texts are cut into windows in parts of about this many ids.
PART = 1 << 17
# The first kinds weigh as much as so many places.
FIRST_PLACES, GROWTH = 2000, 1.02
# Words this frequent are scored where they stand; the others meet their counts in a join.
FREQUENT_WORDS = 1 << 18

END_MARK = np.uint64(0)

ENCODED = "doc_id long, same long, learn boolean, ids binary"


def encode(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Subword ids of each text with the end id, as unsigned 16-bit integers."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer).encode
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                found = [np.append(np.frombuffer(one, "<u4"), end_id).astype("<u2").tobytes()
                         for one in encode_texts(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in ("doc_id", "same", "learn")), pa.array(found, pa.binary())],
                                                 names=["doc_id", "same", "learn", "ids"])

    return docs.mapInArrow(ids, ENCODED)


def id_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    for value in column:
        yield np.frombuffer(value.as_buffer(), "<u2")


def windows(ids: np.ndarray, borders: np.ndarray | None = None, start: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and targets of the texts between ``borders`` (one text without), ``-1`` where there is no target.

    Every id is a target once.  It stands after its input; before a text's first id
    all inputs are ``start``.
    """
    borders = np.array([0, len(ids)]) if borders is None else borders
    count = -(-np.diff(borders) // NEW)
    first, end = np.repeat(borders[:-1], count), np.repeat(borders[1:], count)
    place = np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
    at = (first + place * NEW)[:, None] + np.arange(-CONTEXT, NEW)
    targets = np.where(at[:, CONTEXT:] < end[:, None], ids.take(at[:, CONTEXT:], mode="clip").astype(np.int32), -1)
    at -= 1
    return np.where((at >= first[:, None]) & (at < end[:, None]), ids.take(at, mode="clip").astype(np.int32), start), targets


def first_weights(counts: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Random tables; each id's places are dealt out unevenly among the kinds."""
    draw, size = np.random.default_rng(seed), len(counts)
    tables = {"ids": draw.normal(0, 0.5, (size + 1, WIDTH)), "query": draw.normal(0, 0.4, (WIDTH, WIDTH)),
              "state": np.concatenate([draw.normal(0, 0.3, (WIDTH, WIDTH)), np.eye(WIDTH)]), "apart": np.zeros(WINDOW),
              "choice": draw.normal(0, 0.5, (WIDTH, KINDS)), "kinds": np.exp(draw.normal(0, 1, (size, KINDS)))}
    return weighed({name: table.astype(np.float32) for name, table in tables.items()}, counts)


def weighed(weights: dict[str, np.ndarray], counts: np.ndarray) -> dict[str, np.ndarray]:
    """The weights with each id's places among the kinds scaled to its count.

    Every kind keeps a small share, as numbers next to zero are very slow to work with.
    """
    shares = weights["kinds"] / weights["kinds"].sum(axis=1, keepdims=True) + np.float32(1e-6)
    scale = (counts + 0.1) * (FIRST_PLACES * KINDS / (counts + 0.1).sum()) / (1 + 1e-6 * KINDS)
    return weights | {"kinds": shares * scale.astype(np.float32)[:, None]}


APART = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
LATER = np.where(APART < 0, np.float32(-1e9), np.float32(0))
APART = np.maximum(APART, 0)
# Scores beyond this count as this, and choices stay within the other, so that exponentials stay finite.
HIGHEST, WIDEST = np.float32(40), np.float32(4)
EACH_INPUT, EACH_KIND = np.ones((WINDOW, 1), dtype=np.float32), np.ones(KINDS, dtype=np.float32)


def attend(weights: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """What the model makes of every input and those before it, and what the gradient needs."""
    x = weights["ids"].take(inputs, axis=0)
    turned = np.ascontiguousarray(x.transpose(0, 2, 1))
    both = np.empty((len(x), NEW, 2 * WIDTH), dtype=np.float32)
    own = np.ascontiguousarray(x[:, CONTEXT:])
    query = own @ weights["query"]
    scores = query @ turned
    scores += weights["apart"][APART] + LATER
    np.minimum(scores, HIGHEST, out=scores)
    np.exp(scores, out=scores)
    shares = 1 / (scores @ EACH_INPUT)
    np.multiply(scores @ x, shares, out=both[:, :, :WIDTH])
    both[:, :, WIDTH:] = own
    hidden = both.reshape(-1, 2 * WIDTH) @ weights["state"]
    return np.tanh(hidden, out=hidden), both, scores, shares, x, turned, own, query


def log_probabilities(weights: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The log-probability of each target, 0 where there is none."""
    choice = attend(weights, inputs)[0] @ weights["choice"]
    np.exp(choice, out=choice)
    total = choice @ EACH_KIND
    choice *= weights["kinds"].take(targets.ravel(), axis=0, mode="clip")
    return np.where(targets >= 0, np.log(choice @ EACH_KIND / total).reshape(targets.shape), 0)


def sums_by_id(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` that are not negative and the sum of each one's rows.

    Two neighbouring columns are added as one complex number, in half the time.
    """
    order = np.argsort((ids + 1).astype(np.uint16), kind="stable")
    ids = ids.take(order)
    starts = np.flatnonzero(np.diff(ids, prepend=-1))
    return ids[starts], np.add.reduceat(values.view(np.complex64).take(order, axis=0), starts, axis=0).view(np.float32)


class Learner:
    """Adaptive gradient steps over windows, from given weights."""

    def __init__(self, weights: dict[str, np.ndarray], counts: np.ndarray):
        self.weights, self.counts = weights, counts
        self.squares = {name: np.full((len(table), 1) if name == "ids" else table.shape, 1e-6, dtype=np.float32)
                        for name, table in weights.items() if name != "kinds"}
        self.seen = 0
        self.settle()

    def settle(self) -> None:
        """Bring the kinds back to the ids' counts; steps after this change them as much as ever."""
        self.weights = weighed(self.weights, self.counts)
        self.places = self.weights["kinds"].sum(axis=0)
        self.growth = 1.0

    def learn(self, texts: Iterator[list[np.ndarray]]) -> None:
        """Take steps over all windows of the texts; the kinds of next ids are counted as they are chosen."""
        for ids in texts:
            inputs, targets = windows(np.concatenate(ids), np.cumsum([0, *map(len, ids)]), len(self.counts))
            for first in range(0, len(inputs), BATCH):
                self.step(inputs[first:first + BATCH], targets[first:first + BATCH])
            self.seen += len(inputs)
        self.settle()

    def step(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        weights, targets = self.weights, targets.ravel()
        hidden, both, scores, shares, x, turned, own, query = attend(weights, inputs)
        choice = hidden @ weights["choice"]
        np.exp(choice, out=choice)
        chosen = weights["kinds"].take(targets, axis=0, mode="clip")
        chosen *= 1 / self.places
        chosen *= choice
        known = targets >= 0
        chosen *= (known / (chosen @ EACH_KIND))[:, None]
        choice *= (known / (choice @ EACH_KIND))[:, None]
        choice -= chosen

        # Later places count more, as better weights dealt them out.
        ids, counts = sums_by_id(targets, chosen)
        counts *= np.float32(self.growth)
        weights["kinds"][ids] += counts
        self.places += counts.sum(axis=0)

        inner = choice @ weights["choice"].T
        inner *= 1 - hidden * hidden
        to_both = (inner @ weights["state"].T).reshape(both.shape)
        to_sums = to_both[:, :, :WIDTH] * shares
        to_scores = to_sums @ turned
        to_scores -= np.einsum("ijk,ijk->ij", to_sums, both[:, :, :WIDTH])[:, :, None]
        to_scores *= scores
        to_query = to_scores @ x
        to_x = to_scores.transpose(0, 2, 1) @ query
        to_x += scores.transpose(0, 2, 1) @ to_sums
        to_own = to_query @ weights["query"].T
        to_own += to_both[:, :, WIDTH:]
        to_x[:, CONTEXT:] += to_own
        slopes = {"choice": (choice.T @ hidden).T, "state": (inner.T @ both.reshape(-1, 2 * WIDTH)).T,
                  "query": (to_query.reshape(-1, WIDTH).T @ own.reshape(-1, WIDTH)).T,
                  "apart": np.bincount(APART.ravel(), to_scores.sum(axis=0).ravel(), minlength=WINDOW).astype(np.float32)}
        for name, slope in slopes.items():
            slope /= np.float32(max(np.count_nonzero(known), 1))
            self.squares[name] = 0.98 * self.squares[name] + 0.02 * slope * slope
            weights[name] -= RATE * slope / np.sqrt(self.squares[name] + 1e-10)
        np.clip(weights["choice"], -WIDEST, WIDEST, out=weights["choice"])
        ids, slope = sums_by_id(inputs.ravel(), to_x.reshape(-1, WIDTH))
        squares = self.squares["ids"][ids] + np.einsum("ij,ij->i", slope, slope)[:, None] / WIDTH
        self.squares["ids"][ids] = squares
        weights["ids"][ids] -= ID_RATE * slope / np.sqrt(squares)
        self.growth *= GROWTH
        if self.growth > 1e4:
            self.settle()


def pack_weights(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in sorted(weights)])


def unpack_weights(values: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    found, at = {}, 0
    for name, table in sorted(like.items()):
        found[name] = values[at:at + table.size].reshape(table.shape).astype(np.float32)
        at += table.size
    return found


def averaged(parts: DataFrame, into: int = 8) -> tuple[np.ndarray | None, int]:
    """The mean of ``parts(weights, seen)`` by windows seen; sums are made in a few tasks, never all vectors in one place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = None, 0
        for batch in batches:
            for values, count in zip(batch.column("weights"), batch.column("seen").to_pylist()):
                scaled = np.frombuffer(values.as_buffer(), "<f4") * np.float64(count)
                total, seen = scaled if total is None else total + scaled, seen + count
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([(total / max(seen, 1)).astype("<f4").tobytes()], pa.binary()), pa.array([seen])], names=["weights", "seen"])

    schema = "weights binary, seen long"
    rows = parts.repartition(into).mapInArrow(add, schema).repartition(1).mapInArrow(add, schema).collect()
    return (np.frombuffer(rows[0]["weights"], "<f4"), rows[0]["seen"]) if rows and rows[0]["seen"] else (None, 0)


def in_parts(texts: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Lists of texts with about ``PART`` ids each; a longer text stands alone."""
    part, size = [], 0
    for ids in texts:
        if part and size + len(ids) > PART:
            yield part
            part, size = [], 0
        part.append(ids)
        size += len(ids)
    if part:
        yield part


class AttentionModel:
    """The learned weights; every id of a text is predicted from those before it."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights | {"kinds": weights["kinds"] / weights["kinds"].sum(axis=0, dtype=np.float64).astype(np.float32)}

    def score(self, ids: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each id sequence."""
        found = []
        for part in in_parts(ids):
            borders = np.cumsum([0, *map(len, part)])
            inputs, targets = windows(np.concatenate(part), borders, len(self.weights["kinds"]))
            logs = np.concatenate([log_probabilities(self.weights, inputs[first:first + BATCH], targets[first:first + BATCH]).sum(axis=1, dtype=np.float64)
                                   for first in range(0, len(inputs), BATCH)])
            found.append(words.sums_between(logs, np.cumsum([0, *-(-np.diff(borders) // NEW)])))
        return np.concatenate(found) / np.log(10) if found else np.zeros(0)


def count_ids(encoded: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """How often each id stands in the training documents, and how many these are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        counts = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for ids in in_parts(id_arrays(batch.column("ids"))):
                counts[:size] += np.bincount(np.concatenate(ids), minlength=size)
            counts[size] += batch.num_rows
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["id", "n"])

    found = encoded.where("learn").select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 1, dtype=np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts[:size], int(counts[size])


def train(encoded: DataFrame, size: int) -> AttentionModel:
    """Fit on the rows of ``encoded(same, learn, ids)`` with ``learn``; without any, the first weights stay."""
    counts, texts = count_ids(encoded, size)
    learner = Learner(first_weights(counts), counts)
    learning = encoded.where("learn").select("ids")

    def fit_openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openings = [ids for batch in batches for ids in id_arrays(batch.column("ids"))]
        for _ in range(PASSES):
            learner.learn(in_parts(openings))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learner)], pa.binary())], names=["learner"])

    # A bounded number of openings, chosen by hash; all tasks then learn from whole texts.
    started = learning.where(F.pmod(F.xxhash64("ids"), F.lit(max(texts // OPENINGS, 1))) == 0) \
        .select(F.substring("ids", 1, 2 * OPENING_IDS).alias("ids")).repartition(1).mapInArrow(fit_openings, "learner binary").first()
    if started:
        learner = pickle.loads(started["learner"])

    for _ in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(learner)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(shared.value)
            own.seen = 0
            own.learn(in_parts(ids for batch in batches for ids in id_arrays(batch.column("ids"))))
            yield pa.RecordBatch.from_arrays([pa.array([pack_weights(own.weights).tobytes()], pa.binary()), pa.array([own.seen])], names=["weights", "seen"])

        mean, seen = averaged(learning.coalesce(LEARNERS).mapInArrow(fit, "weights binary, seen long"))
        if seen:
            learner.weights = weighed(unpack_weights(mean, learner.weights), counts)
    return AttentionModel(learner.weights)


def hashed_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end mark, and the number before each text."""
    found, before = words.hashed_words(texts)
    return np.insert(found, before[1:], END_MARK), before + np.arange(len(before))


def distinct_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of all texts' words and end marks, and how often each stands.

    Texts are hashed in blocks, as that needs many times their size in memory.
    """
    found = [hashed_tokens(texts.slice(first, last - first))[0] for first, last in words.blocks(texts)]
    return np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *found]), return_counts=True)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` over the rows of ``docs(text, learn)`` with ``learn``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            kinds, n = distinct_tokens(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.where("learn").select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_scores(docs: DataFrame) -> DataFrame:
    """same, n_tokens, n_known, train_tokens and base_score for each distinct ``same`` of ``docs(same, text, learn)``.

    Rows with equal ``same`` have equal texts.  Tokens are words with A-Z
    lower-cased and an end mark.  Frequent words are scored where they stand;
    only the hashes of rare ones are shuffled to their counts.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "words")
    count_words(docs).write.parquet(path)
    counts = spark.read.schema("word long, n long").parquet(path)
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    shared = spark.sparkContext.broadcast((top["word"].to_numpy(), np.log10(top["n"].to_numpy() + 1.0)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        for batch in batches:
            for first, last in words.blocks(batch.column("text")):
                part = batch.slice(first, last - first)
                found, before = hashed_tokens(part.column("text"))
                found = found.view(np.int64)
                if len(known):
                    at = np.searchsorted(known, found)
                    at[at == len(known)] = 0
                    frequent = known[at] == found
                    found_logs = np.where(frequent, logs[at], 0)
                else:
                    frequent, found_logs = np.zeros(len(found), dtype=bool), np.zeros(len(found))
                rare_before = np.concatenate([[0], np.cumsum(~frequent)])[before]
                yield pa.RecordBatch.from_arrays(
                    [part.column("same"), pa.array(np.diff(before)), pa.array(words.sums_between(frequent, before)),
                     pa.array(words.sums_between(found_logs, before)),
                     pa.ListArray.from_arrays(pa.array(rare_before.astype(np.int32)), pa.array(found[~frequent]))],
                    names=["same", "n_tokens", "known", "logs", "words"])

    # Each text is hashed once; its rare words are listed beside its sums.
    path = scratch_path(spark, "tokens")
    listed = "same long, n_tokens long, known long, logs double, words array<long>"
    docs.select("same", "text").mapInArrow(look_up, listed).write.parquet(path)
    scored = spark.read.schema(listed).parquet(path)
    rare = scored.select("same", F.explode("words").alias("word")).join(counts, "word") \
        .groupBy("same").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    # Repeated rows have their rare words counted once for each copy.
    once = scored.groupBy("same").agg(F.count("*").alias("copies"), *[F.first(name).alias(name) for name in ("n_tokens", "known", "logs")])
    return once.join(rare, "same", "left").select(
        "same", "n_tokens", (F.col("known") + F.coalesce(F.col("more_known") / F.col("copies"), F.lit(0))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce(F.col("more_logs") / F.col("copies"), F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"))


def score(docs: DataFrame, held_out: Column, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Score every whole text of ``docs(doc_id, text)``, learning from the rows that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score (the attention model's log10 probability of the lower-cased text).
    A null text is an empty one: just the end.  Repeated rows are scored alike.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "encoded")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("same"), "text", (~held_out).alias("learn"))
    encode(rows, tokenizer, end_id).write.parquet(path)
    encoded = spark.read.schema(ENCODED).parquet(path)
    shared = spark.sparkContext.broadcast(train(encoded, size))

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(list(id_arrays(batch.column("ids"))))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", "same", "learn")), pa.array(found, pa.float64())],
                                             names=["doc_id", "same", "learn", "score"])

    return encoded.mapInArrow(score_texts, "doc_id long, same long, learn boolean, score double").join(word_scores(rows), "same").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
