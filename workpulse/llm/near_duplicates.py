"""Groups of near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles.  Its signature keeps 16 bits of
each of 70 minimal hashes, so the number of positions where two signatures
differ estimates how unlike the sets are.  Signatures are split into 14 chunks
of 5 positions.  If two signatures differ in at most 27 positions, one chunk
differs in at most one, so leaving out each position in turn makes a key that
both share: no pair within that distance is missed.  Of sets that are 80 %
alike, one pair in ten thousand lies beyond it.

Links are confirmed on the full sets.  Documents are first compared with one
representative; only members of different groups found that way are then
compared with each other.  Groups of copies thus cost their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.llm import words
from workpulse.llm.components import components
from workpulse.session import scratch_path

CHUNKS, WIDTH = 14, 5
POSITIONS = CHUNKS * WIDTH
# One differing position is allowed in a chunk; two in every chunk would be one too many.
DISTANCE = 2 * CHUNKS - 1
SIMILAR_PERCENT = 80

MULTIPLIERS = words.mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)

SHINGLES = "id long, version long, n long, keys array<long>"
SETS = "doc_id long, n_shingles long, low long, high long, signature binary"


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the number before each text.

    A text with fewer words than ``size`` is a single shingle; one without words has none.
    """
    hashes, before = words.hashed_words(texts)
    count = np.diff(before)
    document = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(hashes)) - before[document]
    starts = np.flatnonzero((place + size <= count[document]) | ((place == 0) & (count[document] < size)))
    rolled = words.mix(hashes[starts])
    for step in range(1, size):
        at = np.minimum(starts + step, len(hashes) - 1)
        inside = starts + step < before[document[starts] + 1]
        rolled = np.where(inside, words.mix(rolled * np.uint64(31) + hashes[at]), rolled)
    owner = document[starts]
    order = np.lexsort((rolled, owner))
    rolled, owner = rolled[order], owner[order]
    new = np.ones(len(rolled), dtype=bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    return rolled[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def minimal_hashes(hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """16 bits of the minimal hash under each of the 70 functions, for every text that has shingles."""
    starts = before[:-1][np.diff(before) > 0]
    found = np.zeros((len(starts), POSITIONS), dtype="<u2")
    for position, multiplier in enumerate(MULTIPLIERS):
        ranked = hashes * multiplier
        ranked ^= ranked >> np.uint64(32)
        lowest = np.minimum.reduceat(ranked, starts) if len(starts) else ranked
        found[:, position] = words.mix(lowest).astype("<u2")
    return found


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Size, a 128-bit digest and the signature of each document's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.blocks(batch.column("text")):
                part = batch.slice(first, last - first)
                hashes, before = shingles(part.column("text"), size)
                count = np.diff(before)
                digests = []
                for salt in (1, 2):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.mix(hashes + np.uint64(salt)))])
                    digests.append((sums[before[1:]] - sums[before[:-1]]).view(np.int64))
                signatures = iter(minimal_hashes(hashes, before))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count, pa.int64()), *map(pa.array, digests),
                     pa.array([next(signatures).tobytes() if n else None for n in count], pa.binary())],
                    names=["doc_id", "n_shingles", "low", "high", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, SETS)


def chunk_keys(classes: DataFrame) -> DataFrame:
    """``key`` and ``id``: every chunk of a signature with each of its positions left out."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                signatures = np.frombuffer(b"".join(part.column("signature").to_pylist()), "<u2").reshape(-1, POSITIONS)
                found = np.empty(signatures.shape, dtype=np.uint64)
                for chunk in range(CHUNKS):
                    values = signatures[:, chunk * WIDTH:(chunk + 1) * WIDTH].astype(np.uint64)
                    for left_out in range(WIDTH):
                        key = np.uint64(0)
                        for position in range(WIDTH):
                            if position != left_out:
                                key = (key << np.uint64(16)) | values[:, position]
                        place = chunk * WIDTH + left_out
                        found[:, place] = words.mix(key ^ MULTIPLIERS[place])
                ids = np.repeat(part.column("id").to_numpy(), POSITIONS)
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().view(np.int64)), pa.array(ids)], names=["key", "id"])

    return classes.select("id", "signature").mapInArrow(keys, "key long, id long")


def within_distance(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose set sizes and signatures allow the similarity."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                one, other = (np.frombuffer(b"".join(part.column(name).to_pylist()), "<u2").reshape(-1, POSITIONS)
                              for name in ("sa", "sb"))
                yield part.select(["a", "b"]).filter(pa.array((one != other).sum(axis=1) <= DISTANCE))

    sides = [classes.select(F.col("id").alias(name), F.col("n").alias(f"n{name}"), F.col("signature").alias(f"s{name}")) for name in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b") \
        .where(100 * F.least("na", "nb") >= SIMILAR_PERCENT * F.greatest("na", "nb")) \
        .select("a", "b", "sa", "sb").mapInArrow(close, "a long, b long").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Pairs whose full sets in ``texts(id, text)`` are similar enough; an id with several texts is linked by any of them."""
    spark = pairs.sparkSession
    path = scratch_path(spark, "pairs")
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{path}/pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts.select("id", "text").join(used, "id").write.parquet(f"{path}/texts")
    texts = spark.read.schema("id long, text string").parquet(f"{path}/texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                (one, ends), (other, others) = (shingles(part.column(name), size) for name in ("ta", "tb"))
                alike = []
                for i in range(part.num_rows):
                    left, right = one[ends[i]:ends[i + 1]], other[others[i]:others[i + 1]]
                    shared = len(np.intersect1d(left, right, assume_unique=True))
                    alike.append(100 * shared >= SIMILAR_PERCENT * (len(left) + len(right) - shared))
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    sides = [texts.select(F.col("id").alias(name), F.col("text").alias(f"t{name}")) for name in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "ta", "tb").mapInArrow(compare, "a long, b long")


def apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of keys that hold several groups: key, id, component, the key's largest group ``main`` and its smallest id there."""
    grouped = members.join(components(found), "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = grouped.groupBy("key", "component").agg(F.count("*").alias("size"), F.min("id").alias("first")) \
        .groupBy("key").agg(F.max(F.struct("size", "component", "first")).alias("largest"), F.count("*").alias("groups"),
             F.sum("size").alias("members"))
    return grouped.join(largest.where("groups > 1"), "key") \
        .select(*members.columns, "component", "members", F.col("largest.component").alias("main"), F.col("largest.first").alias("first"))


def versions(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id``, ``version`` and ``text`` of the rows with one of ``ids(id)``, repeated rows once."""
    return docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"), "text") \
        .join(ids, "id").dropDuplicates(["id", "version"])


def listed_shingles(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``version``, the set's size ``n`` and its shingles ``keys`` for each text of ``docs(id, version, text)``; versions are an id's texts."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in words.blocks(batch.column("text"), words.BLOCK_BYTES):
                part = batch.slice(first, last - first)
                hashes, before = shingles(part.column("text"), size)
                keys = pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("version"), pa.array(np.diff(before), pa.int64()), keys],
                                                 names=["id", "version", "n", "keys"])

    return docs.select("id", "version", "text").mapInArrow(listed, SHINGLES)


def ranked(listed: DataFrame) -> DataFrame:
    """The sets of ``listed(id, version, n, keys)`` with only the shingles that another set has too, rarest first.

    Single shingles travel as two numbers, and each set comes back as one row.
    """
    spark, path = listed.sparkSession, scratch_path(listed.sparkSession, "ranked")
    listed.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    listed = spark.read.schema(f"{SHINGLES}, place long").parquet(path)
    single = listed.select("place", F.explode("keys").alias("key"))
    common = single.groupBy("key").agg(F.count("*").alias("documents")).where("documents > 1")
    # Dealt out by set first, so that lists are made once and not shuffled in parts.
    ordered = single.join(common, "key").repartition("place").groupBy("place") \
        .agg(F.sort_array(F.collect_list(F.struct("documents", "key")))["key"].alias("keys"))
    return listed.drop("keys").join(ordered, "place").drop("place")


def rare_count() -> Column:
    """How many of a ranked set's ``keys`` count as its rarest.

    Shingles that no other set has are rarer than these and take up places.

    Of two sets that are similar enough, each has too few shingles outside the
    other to fill all places, so they share one that is listed, whatever the order.
    Rarity keeps passages that many documents quote out of the lists.
    """
    places = F.floor((100 - SIMILAR_PERCENT) * F.col("n") / 100) + 1
    return F.greatest(places - F.col("n") + F.size("keys"), F.lit(0)).cast("int")


def rarest(sets: DataFrame) -> DataFrame:
    """``key``, ``id`` and ``n`` for the rarest shingles of each of the ranked ``sets(id, n, keys)``."""
    return sets.select(F.explode(F.slice("keys", F.lit(1), rare_count())).alias("key"), "id", "n")


def measured(left: DataFrame, sets: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``left(key, id, n, main)`` with what each of the ranked ``sets`` can share with another from this shingle on.

    A set's pivot is the first document of the group that it meets most often.
    ``inside`` counts the set's shingles that the pivot has too, ``outside``
    the others that any other set has; both leave out those rarer than ``key``.
    Two sets whose rarest common shingle is ``key`` share no rarer one, so with
    one pivot they share at most the smaller ``inside`` and the smaller
    ``outside`` together.
    """
    pivots = left.groupBy("id", "main").count().groupBy("id").agg(F.max(F.struct("count", "main"))["main"].alias("pivot"))
    # Any set can serve as a pivot, as long as all use the same text of an id.
    theirs = listed_shingles(texts.join(pivots.select(F.col("pivot").alias("id")).distinct(), "id"), size) \
        .groupBy(F.col("id").alias("pivot")).agg(F.min_by("keys", "version").alias("theirs"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rare, found = part.column("rare").to_numpy(), []
                for place, count in enumerate(rare):
                    keys, pivot = (part.column(name)[place].values.to_numpy() for name in ("keys", "theirs"))
                    shared = np.isin(keys, pivot, assume_unique=True)
                    # Counted from the most frequent shingle on.
                    found.append((keys[:count], *(np.cumsum(kind[::-1])[::-1][:count] for kind in (shared, ~shared))))
                keys, inside, outside = (pa.array(np.concatenate(values), pa.int64()) for values in zip(*found))
                owner = [pa.array(np.repeat(part.column(name).to_numpy(), rare)) for name in ("id", "n", "pivot")]
                yield pa.RecordBatch.from_arrays([keys, *owner, inside, outside], names=["key", "id", "n", "pivot", "inside", "outside"])

    counted = sets.withColumn("rare", rare_count()).where("rare > 0").join(pivots, "id").join(theirs, "pivot") \
        .select("id", "n", "pivot", "rare", "keys", "theirs").mapInArrow(count, "key long, id long, n long, pivot long, inside long, outside long")
    # An id with several texts of one size can list a shingle twice; the larger counts hold for both.
    return left.join(counted.groupBy("key", "id", "n").agg(*[F.max(name).alias(name) for name in ("pivot", "inside", "outside")]), ["key", "id", "n"])


def links(docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """Links that connect every group of similar ``classes(id, n, signature)``.

    First each document meets the smallest id that it shares a key with, then
    the smallest of each key's largest group.  Members of a key that are still
    apart are last compared with all those that share a rare shingle with them.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "links")

    def stored(pairs: DataFrame, name: str) -> DataFrame:
        pairs.write.parquet(f"{path}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{path}/{name}")

    def pair(one: str, other: str) -> list:
        return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]

    chunk_keys(classes).groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")) \
        .where("least < most").select("key", "least").write.parquet(f"{path}/keys")
    chunk_keys(classes).join(spark.read.parquet(f"{path}/keys"), "key").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    # Only these documents are ever compared, so the other texts are read once and not shuffled for each step.
    versions(docs, members.select("id").distinct()).write.parquet(f"{path}/texts")
    texts = spark.read.schema("id long, version long, text string").parquet(f"{path}/texts")

    tried = stored(members.groupBy("id").agg(F.min("least").alias("least")).where("least < id").select(*pair("least", "id")), "tried-1")
    found = stored(confirmed(within_distance(tried, classes), texts, size), "found-1")

    others = apart(members.select("key", "id"), found).where("component != main")
    more = stored(others.select(*pair("first", "id")).distinct().join(tried, ["a", "b"], "left_anti"), "tried-2")
    tried, found = tried.union(more), found.union(stored(confirmed(within_distance(more, classes), texts, size), "found-2"))

    waiting = apart(members.select("key", "id"), found).where("members > 2").select("id").distinct()
    ranked(listed_shingles(texts.join(waiting, "id"), size)).write.parquet(f"{path}/sets")
    sets = spark.read.schema(SHINGLES).parquet(f"{path}/sets")
    apart(rarest(sets).distinct(), found).write.parquet(f"{path}/left")
    measured(spark.read.parquet(f"{path}/left"), sets, texts, size).write.parquet(f"{path}/measured")
    left = spark.read.parquet(f"{path}/measured")
    others = left.where("component != main").select(
        "key", *[F.col(name).alias(alias) for name, alias in (
            ("id", "x"), ("component", "cx"), ("n", "nx"), ("pivot", "px"), ("inside", "inside_x"), ("outside", "outside_x"))])
    # Sets of these sizes must share this much.
    most = F.when(F.col("pivot") == F.col("px"), F.least("inside", "inside_x") + F.least("outside", "outside_x")) \
        .otherwise(F.least(F.col("inside") + F.col("outside"), F.col("inside_x") + F.col("outside_x")))
    possible = (100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (F.col("n") + F.col("nx"))
    more = left.join(others, "key").where(possible).where("component != cx AND (component = main OR id < x)") \
        .select(*pair("id", "x")).distinct().join(tried, ["a", "b"], "left_anti")
    return found.union(stored(confirmed(within_distance(more, classes), texts, size), "found-3"))


def group(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable over similar documents, and
    the document that bears it is kept.  Texts without words are linked with
    nothing.  A row without an id belongs to the group of its equals and is
    kept only if none of them has an id.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sets")
    shingle_sets(docs, shingle_words).write.parquet(f"{path}/sets")
    sets = spark.read.schema(SETS).parquet(f"{path}/sets")
    same = ["low", "high", "n_shingles"]
    sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")) \
        .withColumnRenamed("n_shingles", "n").write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    found = components(links(docs, classes.where("id IS NOT NULL").select("id", "n", "signature"), shingle_words))
    named = classes.join(found, "id", "left").select("low", "high", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
    return sets.select("doc_id", *same).join(named, same, "left") \
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))) \
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_first(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One row of ``docs`` for each group, its columns unchanged; rows without an id all stay."""
    kept = group(docs, shingle_words).where("kept AND doc_id IS NOT NULL").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns) \
        .unionByName(docs.where("doc_id IS NULL"))
