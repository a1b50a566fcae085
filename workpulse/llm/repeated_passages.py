"""Removes passages that stand earlier in the same table, wherever they begin and end.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
earlier.  Such strings are found with suffix order, but never for the whole
table at once:

1. Every string has an anchor, the ``GRAM`` bytes in it with the smallest hash.
   Equal strings have equal anchors.  Neighbouring strings with one anchor
   form a context, about one for every 35 bytes of text.
2. Only contexts whose anchor occurs again are looked at.  Those of one anchor
   meet in one task, equal ones as one text with several places.
3. There the strings are put in suffix order.  The previous and the next
   smaller place beside each give its longest previous factor; if that has
   ``LENGTH`` bytes, the string is a later copy.

Anchors of very common passages have too many contexts for one task.  They are
found in a sample first and give way to the strings themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import feather
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.llm.files import opened, replaced
from workpulse.llm.words import BASE, INVERSE, blocks, mix, powers, runs, text_bytes
from workpulse.session import scratch_path

LENGTH = 100
GRAM = 24
BLOCK = 1 << 20
SEGMENT_BYTES = 16 << 20
GROUP_BYTES = 2 << 20
NO_ID = np.iinfo(np.int64).max

# Sampled documents, and contexts among them that make an anchor too common. Neither changes what is found.
SAMPLED = 8192
CROWDED = 16

PLACED = "hash long, digest long, doc_id long, segment long, start long, strings int"
ORDER = ("hash", "digest", "doc_id", "segment", "start")


def contexts(data: np.ndarray, offsets: np.ndarray, crowded: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, context hash, first string and number of strings of each context of the texts."""
    low = np.uint64((1 << 21) - 1)
    for first in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[first:first + BLOCK + LENGTH - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(part)), out=sums[1:])
        back = powers(INVERSE, len(part))
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * back[:len(part) - GRAM + 1])
        # The low bits hold the place, so that the smallest value tells where it is.
        least, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
        while width < LENGTH - GRAM + 1:
            step = min(width, LENGTH - GRAM + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        anchor = (least & low).astype(np.int64)
        starts = np.arange(len(anchor))
        borders = np.searchsorted(offsets, [first, first + len(anchor)], "right")
        whole = np.ones(len(anchor), dtype=bool)
        for border in offsets[borders[0]:borders[1] + 1] - first:
            whole[max(border - LENGTH + 1, 0):max(border, 0)] = False
        for border in offsets[borders[1] + 1:np.searchsorted(offsets, first + len(part), "right")] - first:
            whole[max(border - LENGTH + 1, 0):] = False
        starts, anchor = starts[whole], anchor[whole]
        if not len(starts):
            continue
        cut = np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1))
        if len(crowded):
            held = np.minimum(np.searchsorted(crowded, grams[anchor]), len(crowded) - 1)
            cut |= crowded[held] == grams[anchor]
        begins = np.flatnonzero(cut)
        strings = np.diff(np.append(begins, len(starts)))
        begins, anchor = starts[begins], anchor[begins]
        digests = mix((sums[begins + strings + LENGTH - 1] - sums[begins]) * back[begins])
        hashes = grams[anchor]
        if len(crowded):
            held = np.minimum(np.searchsorted(crowded, hashes), len(crowded) - 1)
            hashes = np.where(crowded[held] == hashes, digests, hashes)
        yield hashes, digests, begins + first, strings


def joined(parts: Iterator[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The parts of all blocks end to end."""
    parts = list(parts)
    kinds = (np.uint64, np.uint64, np.int64, np.int64)
    return [np.concatenate([np.zeros(0, dtype=kind), *(part[at] for part in parts)]) for at, kind in enumerate(kinds)]


def place_contexts(docs: DataFrame, path: str, crowded: np.ndarray) -> DataFrame:
    """Store ``docs(doc_id, text)`` in segments under ``path`` and place their contexts.

    Of equal contexts in a segment only the first is returned; the segment
    itself records where the others lie.  One row without strings stands for
    the segment.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in blocks(batch.column("text"), SEGMENT_BYTES):
                rows = batch.slice(start, end - start)
                data, offsets = text_bytes(rows.column("text"))
                ids = rows.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                hashes, digests, begins, strings = joined(contexts(data, offsets, crowded))
                owners = ids[np.searchsorted(offsets, begins, "right") - 1]
                order = np.lexsort((begins, owners, digests))
                new = np.append(True, np.diff(digests[order]) != 0)[:len(order)]
                again, order = np.sort(order[~new]), order[new]
                of = np.searchsorted(begins[again], offsets)
                table = pa.table({
                    "doc_id": rows.column("doc_id"), "text": rows.column("text").cast(pa.large_binary()),
                    "again": pa.LargeListArray.from_arrays(of, begins[again]),
                    "until": pa.LargeListArray.from_arrays(of, begins[again] + strings[again] + LENGTH - 1)})
                with replaced(f"{path}/{segment}.segment") as out:
                    feather.write_feather(table, out, compression="zstd")
                columns = (np.append(hashes[order].view(np.int64), segment), np.append(digests[order].view(np.int64), 0), np.append(owners[order], 0),
                           np.full(len(order) + 1, segment), np.append(begins[order], -1), np.append(strings[order], 0).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["hash", "digest", "doc_id", "segment", "start", "strings"])
                segment += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(place, PLACED)


def common_anchors(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of anchors that many sampled documents hold in different contexts."""
    nothing = np.zeros(0, dtype=np.uint64)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, digests, _, _ = joined(contexts(*text_bytes(batch.column("text")), nothing))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(digests.view(np.int64))], names=["hash", "digest"])

    share = docs.count() // SAMPLED + 1
    found = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text").mapInArrow(anchors, "hash long, digest long") \
        .distinct().groupBy("hash").count().where(F.col("count") >= CROWDED).select("hash").collect()
    return np.sort(np.array([row["hash"] for row in found], dtype=np.int64).view(np.uint64))


def smaller_before(places: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each entry the nearest one before it in its group that has a smaller place, or -1."""
    before = np.arange(len(places)) - 1
    before[np.append(True, np.diff(groups) != 0)[:len(places)]] = -1
    waiting = np.flatnonzero((before >= 0) & (places[before] > places))
    while len(waiting):
        before[waiting] = before[before[waiting]]
        waiting = waiting[(before[waiting] >= 0) & (places[before[waiting]] > places[waiting])]
    return before


def later_copies(texts: pa.Array, counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which strings of each context also start earlier.

    Context ``i`` occurs ``counts[i]`` times, at the next of ``places``.  The
    answer holds one value for each string of each occurrence, end to end.
    """
    data, offsets = text_bytes(texts)
    strings = np.diff(offsets) - LENGTH + 1
    of = np.repeat(np.arange(len(strings)), strings)
    within = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[offsets[of] + within].view(f"S{LENGTH}").reshape(-1)
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    same = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
    # Every string stands in suffix order once for each occurrence of its context.
    repeats = counts[of[order]]
    step = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    entry = np.repeat(order, repeats)
    occurrence = (np.cumsum(counts) - counts)[of[entry]] + step
    groups, at = np.repeat(same, repeats), places[occurrence]
    matched = (smaller_before(at, groups) >= 0) | (smaller_before(at[::-1], groups[::-1])[::-1] >= 0)
    held = np.repeat(strings, counts)
    copies = np.zeros(held.sum(), dtype=bool)
    copies[(np.cumsum(held) - held)[occurrence] + within[entry]] = matched
    return copies


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in one of the ranges."""
    if not len(starts):
        return np.zeros(length, dtype=bool)
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    apart = starts[1:] > reach[:-1]
    edges = np.stack([starts[np.append(True, apart)], reach[np.append(apart, True)]], axis=1).reshape(-1)
    return np.repeat(np.arange(len(edges) + 1) % 2 == 1, np.diff(np.concatenate([[0], edges, [length]])))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most_bytes: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, cut between its values once they hold ``most_bytes``."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            if waiting and held >= most_bytes:
                keys = part.column(key).to_numpy()
                last = waiting[-1].column(key)[-1].as_py()
                same = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
                waiting.append(part.slice(0, same))
                if same == len(keys):
                    continue
                yield pa.Table.from_batches(waiting)
                waiting, held, part = [], 0, part.slice(same)
            if part.num_rows:
                waiting.append(part)
                held += part.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting)


def repeats_of(found: DataFrame, path: str) -> DataFrame:
    """Byte ranges (segment, start, until) of the stored segments that stand earlier too, for contexts whose anchors meet."""
    names = [*ORDER, "strings"]

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, data = None, None
        for batch in batches:
            texts = []
            for of, start, strings in zip(*(batch.column(name).to_pylist() for name in ("segment", "start", "strings"))):
                if of != segment:
                    segment, (data, _) = of, text_bytes(feather.read_table(opened(f"{path}/{of}.segment"), columns=["text"])["text"].combine_chunks())
                texts.append(data[start:start + strings + LENGTH - 1].tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(texts, pa.binary())], names=[*names, "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "hash", GROUP_BYTES):
            doc_id, segment, start, strings = (group[name].to_numpy() for name in ("doc_id", "segment", "start", "strings"))
            texts = group["text"].combine_chunks()
            firsts = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
            places = np.empty(len(start), dtype=np.int64)
            places[np.lexsort((start, segment, doc_id))] = np.arange(len(start))
            copies = later_copies(texts.drop_null(), np.diff(np.append(firsts, len(start))), places)
            borders = np.append(0, np.cumsum(strings, dtype=np.int64))
            begins, ends, _ = runs(copies, borders)
            row = np.searchsorted(borders, begins, "right") - 1
            at = start[row] - borders[row]
            yield pa.RecordBatch.from_arrays([pa.array(segment[row]), pa.array(begins + at), pa.array(ends + at + LENGTH - 1)], names=["segment", "start", "until"])

    texts = found.where("first").select(*names).repartition("segment").sortWithinPartitions("segment", "start") \
        .mapInArrow(cut_out, f"{PLACED}, text binary")
    others = found.where("NOT first").select(*names, F.lit(None).cast("binary").alias("text"))
    return texts.unionByName(others).repartition("hash").sortWithinPartitions(*ORDER).mapInArrow(compare, "segment long, start long, until long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` without what an earlier one, or its own earlier text, holds already.

    Earlier means a smaller doc_id; rows that share one count in stored order,
    rows without one come last.  Returns doc_id, n_bytes, n_removed, n_spans
    (runs removed) and kept, the UTF-8 bytes left, which may end inside a
    character.  Null texts are empty.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "passages")
    placed = place_contexts(docs, path, common_anchors(docs))
    number = F.row_number().over(Window.partitionBy("hash", "digest").orderBy("doc_id", "segment", "start"))
    placed.withColumn("together", F.count("*").over(Window.partitionBy("hash"))).withColumn("first", number == 1) \
        .where("together > 1 OR start < 0").drop("together").write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "segment", 0):
            segment, start, until = (group[name].to_numpy() for name in ("segment", "start", "until"))
            for of in np.unique(segment):
                own = (segment == of) & (start >= 0)
                table = feather.read_table(opened(f"{path}/{of}.segment")).combine_chunks()
                data, offsets = text_bytes(table["text"].combine_chunks())
                again, ends = (table[name].combine_chunks().flatten().to_numpy() for name in ("again", "until"))
                removed = covered(np.append(start[own], again), np.append(until[own], ends), len(data))
                begins, ends, spans = runs(removed, offsets)
                gone = np.append(0, np.cumsum(ends - begins))[spans]
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(offsets - gone), pa.py_buffer(data[~removed])])
                for first, last in blocks(kept):
                    counts = [pa.array(np.diff(values[first:last + 1])) for values in (offsets, gone, spans)]
                    yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks()[first:last], *counts, kept[first:last].cast(pa.binary())],
                                                     names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    segments = found.where("start < 0").select("segment", "start", F.lit(0).cast("long").alias("until"))
    return repeats_of(found.where("start >= 0"), path).unionByName(segments).repartition("segment").sortWithinPartitions("segment") \
        .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
