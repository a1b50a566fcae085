"""Token ids of documents in binary shards, with constant-time access by document key.

Layout of a store:

``shard-<n>.ids``  raw little-endian unsigned ids of whole documents, end to end
``entries``        Parquet: key, copy, shard, position, tokens of every document
``index``          Parquet: one minimal perfect hash table for each bucket of keys
``layout``         Parquet, one row: id width and number of index buckets

A key's bucket follows from its hash.  In the bucket, a minimal perfect hash
sends the key to one slot, which holds a fingerprint and the document's shard,
position and length.  Keys themselves are not in the index: the fingerprint
turns away unknown keys, but for one in 2^32.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workpulse.llm.files import opened, replaced
from workpulse.llm.subwords import encoder
from workpulse.llm.words import mix

KEYS_PER_BUCKET = 1 << 18
ROOM = 1.5

ENTRIES = "key long, shard int, position long, tokens long"
TABLE = "bucket long, sizes binary, bits binary, fingerprint binary, shard binary, position binary, tokens binary"
PLACES = "key long, copy long, shard int, position long, tokens long"
IDS = "key long, copy long, shard int, position long, tokens long, ids binary"


def places_in_levels(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key falls in a level of the hash table."""
    return (mix(first ^ mix(second + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def perfect_hash(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level sizes, level bits and each key's slot in ``0 .. len(keys) - 1``.

    A key takes the first level where no other waiting key falls on its bit;
    its slot is the number of set bits before that one.
    """
    sizes, bits, at = [], [], np.zeros(len(first), dtype=np.int64)
    waiting, base = np.arange(len(first)), 0
    while len(waiting):
        size = max(64, int(len(waiting) * ROOM))
        place = places_in_levels(first[waiting], second[waiting], len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        placed = alone[place]
        at[waiting[placed]] = base + place[placed]
        sizes.append(size)
        bits.append(alone)
        waiting, base = waiting[~placed], base + size
    bits = np.concatenate(bits) if bits else np.zeros(0, dtype=bool)
    return np.array(sizes, dtype=np.int64), bits, np.cumsum(bits)[at] - 1 if len(at) else at


def slots(sizes: np.ndarray, bits: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 where no level has the key's bit set."""
    ranks, found = np.cumsum(bits) - 1, np.full(len(first), -1, dtype=np.int64)
    waiting, base = np.arange(len(first)), 0
    for level, size in enumerate(sizes):
        place = base + places_in_levels(first[waiting], second[waiting], level, int(size))
        hit = bits[place]
        found[waiting[hit]] = ranks[place[hit]]
        waiting, base = waiting[~hit], base + int(size)
    return found


def key_hashes(key: Column, copy: Column) -> list[Column]:
    return [F.xxhash64(key, copy).alias("first"), F.xxhash64(copy, key, F.lit(1)).alias("second")]


def build_table(keys: pd.DataFrame) -> pd.DataFrame:
    """One bucket of the index as a row of packed columns."""
    keys = keys.sort_values(["first", "second"])
    first, second = (keys[name].to_numpy().view(np.uint64) for name in ("first", "second"))
    sizes, bits, slot = perfect_hash(first, second)
    ordered = keys.iloc[np.argsort(slot)]
    packed = {"fingerprint": mix(second[np.argsort(slot)]).astype("<u4"), "shard": ordered["shard"].to_numpy("<i4"),
              "position": ordered["position"].to_numpy("<i8"), "tokens": ordered["tokens"].to_numpy("<i8"),
              "sizes": sizes, "bits": np.packbits(bits)}
    return pd.DataFrame({"bucket": [keys["bucket"].iloc[0]]} | {name: [part.tobytes()] for name, part in packed.items()})


def find_places(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
    """Shard, position and length of the asked keys that the bucket holds."""
    if asked.empty or table.empty:
        return pd.DataFrame({name: [] for name in ("key", "copy", "shard", "position", "tokens")})
    row = table.iloc[0]
    sizes = np.frombuffer(row["sizes"], dtype=np.int64)
    bits = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8))[:int(sizes.sum())].astype(bool)
    first, second = (asked[name].to_numpy().view(np.uint64) for name in ("first", "second"))
    slot = slots(sizes, bits, first, second)
    known = (slot >= 0) & (np.frombuffer(row["fingerprint"], "<u4")[slot] == mix(second).astype("<u4"))
    slot = slot[known]
    return asked.loc[known, ["key", "copy"]].assign(
        shard=np.frombuffer(row["shard"], "<i4")[slot], position=np.frombuffer(row["position"], "<i8")[slot],
        tokens=np.frombuffer(row["tokens"], "<i8")[slot])


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, wide: bool = False) -> None:
    """Encode ``docs(key long, text)`` and write them in ascending key order.

    ``end_id`` is appended to every document.  Null texts are empty documents;
    null keys come first; documents that share a key stand side by side by
    text and are told apart by ``copy``, counted from 0.  Ids take two bytes,
    or four if ``wide``.  No rows give a store without shards.
    """
    spark, kind = docs.sparkSession, "<u4" if wide else "<u2"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, position, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer).encode
        batch = next(batches, None)
        if batch is None:
            return
        with replaced(f"{path}/shard-{shard:06d}.ids") as out:
            while batch is not None:
                tokens = []
                for start in range(0, batch.num_rows, 1024):
                    for ids in encode(batch.column("text")[start:start + 1024].to_pylist()):
                        out.write(np.append(np.frombuffer(ids, "<u4"), end_id).astype(kind).tobytes())
                        tokens.append(len(ids) // 4 + 1)
                ends = position + np.cumsum(tokens, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array([shard] * len(tokens), pa.int32()),
                     pa.array(ends - tokens, pa.int64()), pa.array(tokens, pa.int64())],
                    names=["key", "shard", "position", "tokens"])
                position = int(ends[-1]) if len(ends) else position
                batch = next(batches, None)

    docs.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(write, ENTRIES) \
        .write.parquet(f"{path}/placed")
    placed = spark.read.schema(ENTRIES).parquet(f"{path}/placed")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("shard", "position")).cast("long") - 1
    placed.withColumn("copy", copy).write.parquet(f"{path}/entries")

    entries = spark.read.parquet(f"{path}/entries")
    buckets = entries.count() // KEYS_PER_BUCKET + 1
    hashed = entries.select("*", *key_hashes(F.col("key"), F.col("copy"))) \
        .withColumn("bucket", F.pmod("first", F.lit(buckets)))
    hashed.groupBy("bucket").applyInPandas(build_table, TABLE).write.parquet(f"{path}/index")
    spark.range(1).select(F.lit(buckets).alias("buckets"), F.lit(kind).alias("kind")).write.parquet(f"{path}/layout")


def locate(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Where the documents of ``keys(key, copy)`` lie; unknown keys give no row, repeated ones a single row."""
    buckets = spark.read.parquet(f"{path}/layout").first()["buckets"]
    asked = keys.select("key", "copy").distinct().select("*", *key_hashes(F.col("key"), F.col("copy"))) \
        .withColumn("bucket", F.pmod("first", F.lit(buckets)))
    index = spark.read.schema(TABLE).parquet(f"{path}/index")
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(find_places, PLACES)


def read_ids(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The ids of the documents of ``keys(key, copy)`` as little-endian unsigned 32-bit integers.

    Keys go through the index; each task then reads its shards front to back.
    """
    kind = spark.read.parquet(f"{path}/layout").first()["kind"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, shard, file = np.dtype(kind).itemsize, None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, ids = batch.slice(start, 256), []
                for of, position, tokens in zip(*(part.column(name).to_pylist() for name in ("shard", "position", "tokens"))):
                    if of != shard:
                        shard, file = of, opened(f"{path}/shard-{of:06d}.ids")
                    file.seek(position * width)
                    ids.append(np.frombuffer(file.read(tokens * width), kind).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], names=[*part.schema.names, "ids"])

    return locate(spark, path, keys).repartition("shard").sortWithinPartitions("shard", "position").mapInArrow(read, IDS)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """The number of ids in all shards before each shard."""
    totals = spark.read.parquet(f"{path}/entries").groupBy("shard").agg(F.sum("tokens").alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))


def token_digests(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs(doc_id, text)`` to a new store at ``path`` and describe each document as read back.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    spark = docs.sparkSession
    write_store(docs.select(F.col("doc_id").cast("long").alias("key"), "text"), path, tokenizer, end_id)
    found = read_ids(spark, path, spark.read.parquet(f"{path}/entries"))
    return found.join(shard_starts(spark, path), "shard").select(
        F.col("key").alias("doc_id"), (F.col("before") + F.col("position")).alias("start"),
        F.col("tokens").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
