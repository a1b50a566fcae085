"""Typed records from Avro topic values with a registry header, as the producer sends them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from workpulse.schemas import ACTIVITY_EVENT, ACTIVITY_TOPIC, STAFF, STAFF_TOPIC
from workpulse.session import checkpoint_root
from workpulse.streaming.changelog import BATCH_COLUMN, batch_writer

# The registry's schema id and the record's fields for each topic.
TOPIC_RECORDS = {STAFF_TOPIC: (1, STAFF), ACTIVITY_TOPIC: (2, ACTIVITY_EVENT)}

MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset"]
RECORD_FIELDS = {field.name: field for _, record in TOPIC_RECORDS.values() for field in record.fields}
DECODED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("valid", T.BooleanType()), *RECORD_FIELDS.values(), T.StructField("value", T.BinaryType())])
RECOVERED = T.StructType([*DECODED.fields[:3], T.StructField("outcome", T.StringType()), *RECORD_FIELDS.values()])
QUARANTINE = T.StructType([*DECODED.fields[:3], T.StructField("value", T.BinaryType()), T.StructField("reason", T.StringType())])
# The batch that recovered rows are filed under; streams count theirs from 0.
RECOVERED_BATCH = -1


def _whole_number(value: bytes, at: int) -> tuple[int, int]:
    found = 0
    for place in range(10):
        found |= (value[at + place] & 127) << 7 * place
        if value[at + place] < 128:
            found &= (1 << 64) - 1
            return found >> 1 ^ -(found & 1), at + place + 1
    raise ValueError("a number of more than ten bytes")


def read_record(value: bytes | None, topic: str, header: bool = True) -> dict | None:
    """The fields of a value that is the topic's header, if it has one, and exactly one record; else None.

    Lengths are checked against the value before anything is read, so no value
    can exhaust a task's memory.
    """
    if value is None or topic not in TOPIC_RECORDS:
        return None
    number, fields = TOPIC_RECORDS[topic]
    start = bytes([0]) + number.to_bytes(4, "big") if header else b""
    if not value.startswith(start):
        return None
    found, at = {}, len(start)
    try:
        for field in fields:
            number, at = _whole_number(value, at)
            if field.dataType != T.StringType():
                found[field.name] = number
            elif 0 <= number <= len(value) - at:
                found[field.name], at = value[at:at + number].decode(), at + number
            else:
                return None
    except (IndexError, ValueError):
        return None
    return found if at == len(value) else None


def _field_arrays(found: list[dict | None]) -> dict[str, pa.Array]:
    """The fields of all records as typed columns, null where a record is missing or lacks one."""
    arrays = {}
    for name, field in RECORD_FIELDS.items():
        values = pa.array([one and one.get(name) for one in found], pa.string() if field.dataType == T.StringType() else pa.int64())
        arrays[name] = values.cast(pa.timestamp("us", "UTC")) if field.dataType == T.TimestampType() else values
    return arrays


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: whether its value is one whole record of its topic, and the record's fields.

    Fields that the topic's record lacks are null, and all are for an invalid
    value, which is kept as it came.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_record(value, topic) for topic, value in zip(batch.column("topic").to_pylist(), batch.column("value").to_pylist())]
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in MESSAGE_COLUMNS}
                                             | {"valid": pa.array([one is not None for one in found])} | _field_arrays(found) | {"value": batch.column("value")})

    return messages.select(*MESSAGE_COLUMNS, "value").mapInArrow(decode, DECODED)


def recover_messages(rejected: DataFrame) -> DataFrame:
    """What became of each rejected message, and the fields of the records found after all.

    ``outcome`` is 'other topic' for a whole record of the other topic, header
    included, 'no header' for one of its own topic without it, else 'lost'.
    """
    other = dict(zip(TOPIC_RECORDS, reversed(TOPIC_RECORDS)))

    def recover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes, found = [], []
            for topic, value in zip(batch.column("topic").to_pylist(), batch.column("value").to_pylist()):
                misplaced = read_record(value, other.get(topic))
                found.append(misplaced or read_record(value, topic, header=False))
                outcomes.append("other topic" if misplaced else "no header" if found[-1] else "lost")
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in MESSAGE_COLUMNS} | {"outcome": pa.array(outcomes)} | _field_arrays(found))

    return rejected.select(*MESSAGE_COLUMNS, "value").mapInArrow(recover, RECOVERED)


def start_avro_ingest(messages: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append both topics to ``staff`` and ``activity`` under ``path``; invalid messages go to ``quarantine``.

    Every message is also listed in ``messages``.  A batch that runs again
    after a failure replaces its own folders, so no row is lost or repeated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_writer(f"{path}/messages")(batch, batch_id)
        stored = batch.sparkSession.read.schema(T.StructType([*DECODED, T.StructField(BATCH_COLUMN, T.LongType())])) \
            .parquet(f"{path}/messages").where(F.col(BATCH_COLUMN) == batch_id)
        for name, topic, record in (("staff", STAFF_TOPIC, STAFF), ("activity", ACTIVITY_TOPIC, ACTIVITY_EVENT)):
            batch_writer(f"{path}/{name}")(stored.where(F.col("valid") & (F.col("topic") == topic)).select(*record.names), batch_id)
        invalid = stored.where("NOT valid").select(*MESSAGE_COLUMNS, "value", F.when(F.col("value").isNull(), "no value")
                                                   .otherwise("not one whole record of the topic").alias("reason"))
        batch_writer(f"{path}/quarantine")(invalid, batch_id)

    return decode_messages(messages).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(write).trigger(availableNow=True).start()


def redrive_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Bring quarantined messages that hold a record after all into ``staff`` and ``activity`` under ``path``.

    The quarantine stays as it is.  All recovered rows form one batch of their
    tables, which every run writes anew: a rerun adds nothing, and a later run
    also finds what was rejected since.  Returns the outcome of each message.
    """
    quarantine = spark.read.schema(QUARANTINE).parquet(f"{path}/quarantine")
    checkpoint_root(spark)
    recovered = recover_messages(quarantine).checkpoint(eager=True)
    staff = (F.col("topic") == STAFF_TOPIC) == (F.col("outcome") == "no header")
    for name, chosen, record in (("staff", staff, STAFF), ("activity", ~staff, ACTIVITY_EVENT)):
        batch_writer(f"{path}/{name}")(recovered.where("outcome <> 'lost'").where(chosen).select(*record.names), RECOVERED_BATCH)
    return recovered
