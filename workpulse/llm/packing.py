"""Packing tokenized documents into fixed-length training sequences with little padding.

Documents are cut into full sequences and a shorter rest.  How many rests have
which length is all that the packing plan needs: a cutting-stock problem whose
linear program is solved over patterns (sets of lengths that fill a sequence),
made one at a time by column generation.  The plan then deals sequences to the
pieces of each length by rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse.llm.subwords import encoder
from workpulse.session import scratch_path

SEQUENCE_TOKENS = 2048
# Lengths are planned in steps of this many tokens, rounded up.
STEP = 16
# The linear program ends when a new pattern gains less than this share of a sequence, or after so many steps.
GAIN, STEPS_PER_LENGTH = 1e-3, 20
# Pieces of one length ranked by a single task.
PIECES_PER_RANKING = 1 << 18

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``longest`` tokens of ``docs(doc_id, text)``; null texts hold the end id alone.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part, rows = batch.slice(first, 256), []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist())):
                    ids += end
                    rows += [(doc_id, at // 4, min(longest, (len(ids) - at) // 4), ids[at:at + 4 * longest], len(ids) // 4)
                             for at in range(0, len(ids), 4 * longest)]
                kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_pattern(worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits: an unbounded knapsack over lengths ``1 .. room``.

    ``worth[l - 1]`` is the value of a piece of length ``l``.
    """
    most, chosen = np.zeros(room + 1), np.zeros(room + 1, dtype=np.int64)
    for space in range(1, room + 1):
        values = worth[:space] + most[space - 1::-1][:space]
        length = int(np.argmax(values)) + 1
        if values[length - 1] > most[space - 1] + 1e-12:
            most[space], chosen[space] = values[length - 1], length
        else:
            most[space] = most[space - 1]
    pattern, space = np.zeros(room, dtype=np.int64), room
    while space > 0:
        if chosen[space]:
            pattern[chosen[space] - 1] += 1
            space -= int(chosen[space])
        else:
            space -= 1
    return float(most[room]), pattern


def pattern_uses(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often the linear program uses each, to cover ``demand[l - 1]`` pieces of each length.

    A revised simplex: the basis starts with one pattern for each length that
    occurs, the knapsack prices the next pattern, and the pattern that runs
    out first leaves.  Ends when no pattern is worth more than a sequence.
    Slightly uneven demand keeps the steps from running in circles.
    """
    room, kinds = len(demand), np.flatnonzero(demand)
    if not len(kinds):
        return np.zeros((0, room), dtype=np.int64), np.zeros(0)
    patterns = np.zeros((len(kinds), room), dtype=np.int64)
    patterns[np.arange(len(kinds)), kinds] = room // (kinds + 1)
    inverse = np.diag(1.0 / patterns[np.arange(len(kinds)), kinds])
    asked = demand[kinds] + 1e-3 * (1 + np.sin(np.arange(len(kinds)) + 1.0))
    uses = inverse @ asked
    for _ in range(STEPS_PER_LENGTH * len(kinds)):
        worth = np.zeros(room)
        worth[kinds] = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = best_pattern(worth, room)
        if value <= 1 + GAIN:
            break
        change = inverse @ pattern[kinds]
        leaving = change > 1e-9
        if not leaving.any():
            break
        limits = np.where(leaving, uses / np.where(leaving, change, 1), np.inf)
        out = int(np.argmin(limits))
        uses = np.maximum(uses - limits[out] * change, 0)
        uses[out] = limits[out]
        inverse[out] /= change[out]
        others = np.arange(len(kinds)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
        patterns[out] = pattern
    return patterns, np.maximum(inverse @ demand[kinds], 0)


def fill_rest(rest: np.ndarray) -> list[np.ndarray]:
    """Patterns for the few pieces that whole uses leave over, longest first into the fullest fit."""
    room = len(rest)
    open_by_space: dict[int, list[np.ndarray]] = {}
    done = []
    for length in range(room, 0, -1):
        for _ in range(int(rest[length - 1])):
            space = next((s for s in range(length, room + 1) if open_by_space.get(s)), None)
            pattern = open_by_space[space].pop() if space else np.zeros(room, dtype=np.int64)
            pattern[length - 1] += 1
            open_by_space.setdefault((space or room) - length, []).append(pattern)
    for patterns in open_by_space.values():
        done += patterns
    return done


def plan(demand: np.ndarray) -> pd.DataFrame:
    """Which ranks of each length go to which sequences.

    Row (length, first, sequence, slot): the pieces of ``length`` with ranks
    from ``first`` to the next row's fill that slot of ``sequence`` and those after it.
    """
    patterns, uses = pattern_uses(demand)
    times = np.floor(uses + 1e-6).astype(np.int64)
    left, whole = demand.copy(), []
    for pattern, count in zip(patterns, times):
        used = pattern > 0
        count = min(int(count), int((left[used] // pattern[used]).min())) if used.any() else 0
        if count:
            whole.append((pattern, count))
            left = left - count * pattern
    whole += [(pattern, 1) for pattern in fill_rest(left)]
    given, sequence, rows = np.zeros(len(demand), dtype=np.int64), 0, []
    for pattern, count in whole:
        slot = 0
        for kind in np.flatnonzero(pattern)[::-1]:
            for _ in range(int(pattern[kind])):
                rows.append((kind + 1, given[kind], sequence, slot))
                given[kind] += count
                slot += 1
        sequence += count
    return pd.DataFrame(rows, columns=["kind", "first", "sequence", "slot"], dtype=np.int64).sort_values(["kind", "first"])


def deal(rows: pd.DataFrame) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    """A function from (length kind, rank) to sequence and slot, for a plan's rows."""
    kinds, first, sequence, slot = (rows[name].to_numpy() for name in ("kind", "first", "sequence", "slot"))
    borders = np.searchsorted(kinds, np.arange(int(kinds.max(initial=0)) + 2))

    def place(kind: pd.Series, rank: pd.Series) -> pd.DataFrame:
        kind, rank = kind.to_numpy(), rank.to_numpy()
        row = np.zeros(len(kind), dtype=np.int64)
        for one in np.unique(kind):
            of = kind == one
            low, high = borders[one], borders[one + 1]
            row[of] = low + np.searchsorted(first[low:high], rank[of], "right") - 1
        return pd.DataFrame({"sequence_id": sequence[row] + rank - first[row], "slot": slot[row]})

    return place


def ranked(pieces: DataFrame, largest: int) -> DataFrame:
    """Number the pieces of each kind from 0 without bringing a kind together in one task."""
    shares = largest // PIECES_PER_RANKING + 1
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shares)))
    before = Window.partitionBy("kind").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    held = dealt.groupBy("kind", "share").agg(F.count("*").alias("held")) \
        .select("kind", "share", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("kind", "share").orderBy("doc_id", "start", "ids_crc32")
    return dealt.withColumn("place", F.row_number().over(order) - 1).join(held, ["kind", "share"]) \
        .withColumn("rank", F.col("before") + F.col("place")).drop("share", "place", "before")


def kind_of(length: Column) -> Column:
    return F.ceil(length / F.lit(STEP)).cast("long")


def pack(pieces: DataFrame, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` (as ``cut_documents`` returns them, with a unique ``piece``).

    Each piece lies in exactly one sequence, the pieces of a sequence follow
    each other from offset 0, and none exceeds ``longest`` tokens.  Repeated
    and null ids are packed like any others; no pieces give no rows.  The
    token ids only move once, when all places are known.
    """
    light = pieces.select("piece", "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), kind_of(F.col("length")).alias("kind"))
    counts = {row["kind"]: row["count"] for row in light.groupBy("kind").count().collect()}
    demand = np.array([counts.get(kind + 1, 0) for kind in range(longest // STEP)], dtype=np.int64)
    place = F.pandas_udf(deal(plan(demand)), "sequence_id long, slot long")
    dealt = ranked(light, int(demand.max(initial=0))).withColumn("at", place("kind", "rank"))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = dealt.select("piece", "length", "at.sequence_id", "at.slot") \
        .select("piece", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(places, "piece").drop("piece")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` once and pack all their tokens: the ids of each piece and their place in a sequence."""
    path = scratch_path(docs.sparkSession, "pieces")
    cut_documents(docs, tokenizer, end_id, longest).withColumn("piece", F.monotonically_increasing_id()).write.parquet(path)
    return pack(docs.sparkSession.read.schema(f"{PIECES}, piece long").parquet(path), longest)
