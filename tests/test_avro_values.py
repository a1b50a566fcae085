"""Avro topic values are decoded whole or quarantined; the messages are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from workpulse.schemas import AVRO_MESSAGES
from workpulse.session import scratch_path
from workpulse.streaming import avro_values
from workpulse.sinks.topics import Transport
from workpulse.streaming.changelog import run_to_end
from workpulse.streaming.sources import kafka_messages, stream_avro_messages


def number(value: int) -> bytes:
    left, out = (value << 1) ^ (value >> 63), b""
    while left > 127:
        out, left = out + bytes([left & 127 | 128]), left >> 7
    return out + bytes([left])


def text(value: str) -> bytes:
    return number(len(value.encode())) + value.encode()


STAFF = b"\0\0\0\0\1" + number(7) + text("Ada Ø") + text("Engineer") + text("") + number(-3) + number(-(2**63))
EVENT = b"\0\0\0\0\2" + number(2**63 - 1) + number(17) + text("Coding") + text("Desk") + number(0) + number(1_709_251_200_000_000)
VALUES = [
    ("employees", STAFF, True), ("employees_activity", EVENT, True), ("employees_activity", EVENT, True),
    ("employees", EVENT, False), ("employees_activity", EVENT + b"\0", False), ("employees_activity", EVENT[:-1], False),
    ("employees", None, False), ("employees", b"", False), ("other", STAFF, False), (None, STAFF, False),
    ("employees", STAFF[:5] + number(7) + number(2**62), False), ("employees", STAFF[:5] + b"\xff" * 20, False)]


def test_messages_are_decoded_or_quarantined_once(spark):
    path = scratch_path(spark, "avro-test")
    rows = [("k", topic, 0, at, dt.datetime(2024, 3, 1), value) for at, (topic, value, _) in enumerate(VALUES)]
    spark.createDataFrame(rows, AVRO_MESSAGES).write.parquet(f"{path}/in")
    for _ in range(2):  # the second run resumes and finds nothing new
        stream = spark.readStream.schema(AVRO_MESSAGES).parquet(f"{path}/in")
        run_to_end(avro_values.start_avro_ingest(stream, f"{path}/out", f"{path}/checkpoint"))
    found = spark.read.parquet(f"{path}/out/messages").orderBy("kafka_offset").withColumn("created", F.unix_micros("created_at")).drop("created_at").collect()
    assert [row["valid"] for row in found] == [valid for _, _, valid in VALUES]
    assert (found[0]["full_name"], found[0]["department_id"], found[0]["created"], found[0]["action"]) == ("Ada Ø", -3, -(2**63), None)
    assert (found[1]["id"], found[1]["location"], found[1]["end_date"]) == (2**63 - 1, "Desk", dt.datetime(2024, 3, 1))
    counts = {name: spark.read.parquet(f"{path}/out/{name}").count() for name in ("staff", "activity", "quarantine")}
    assert counts == {"staff": 1, "activity": 2, "quarantine": 9}


def test_rejected_messages_are_recovered_once(spark):
    path = scratch_path(spark, "redrive-test")
    values = [*[(topic, value) for topic, value, _ in VALUES], ("employees", STAFF[5:]), ("employees_activity", STAFF), ("employees_activity", STAFF[5:])]
    rows = [("k", topic, 0, at, dt.datetime(2024, 3, 1), value) for at, (topic, value) in enumerate(values)]
    spark.createDataFrame(rows, AVRO_MESSAGES).write.parquet(f"{path}/in/avro_messages.parquet")
    run_to_end(avro_values.start_avro_ingest(stream_avro_messages(spark, Transport("files", f"{path}/in"), ["employees", "employees_activity"]),
                                             f"{path}/out", f"{path}/checkpoint"))
    for _ in range(2):
        found = {row["kafka_offset"]: row for row in avro_values.redrive_rejected(spark, f"{path}/out").drop("created_at").collect()}
        assert {at: row["outcome"] for at, row in found.items()} == {
            3: "other topic", 4: "lost", 5: "lost", 6: "lost", 7: "lost", 10: "lost", 11: "lost", 12: "no header", 13: "other topic", 14: "lost"}
        assert found[3]["action"] == "Coding" and found[12]["full_name"] == found[13]["full_name"] == "Ada Ø"
        counts = {name: spark.read.parquet(f"{path}/out/{name}").count() for name in ("staff", "activity", "quarantine")}
        assert counts == {"staff": 1 + 2, "activity": 2 + 1, "quarantine": 10}


def test_values_from_kafka_stay_bytes(spark):
    rows = [(b"key", bytearray(value) if value else None, topic, 3, at, dt.datetime(2024, 3, 1), 0) for at, (topic, value, _) in enumerate(VALUES)]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    messages = kafka_messages(raw)
    assert messages.columns == AVRO_MESSAGES.names
    assert [row["valid"] for row in avro_values.decode_messages(messages).orderBy("kafka_offset").select("valid").collect()] == [valid for *_, valid in VALUES]
