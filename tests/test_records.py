"""Validation of topic records."""

from __future__ import annotations

import datetime as dt

from workpulse.functions.records import ACTIVITY_RECORD, STAFF_RECORD, split_valid, validate_messages
from workpulse.schemas import MESSAGES
from workpulse.sources.tables import read_table

# Payloads below are made up for the test, one per way a record can break.
PAYLOADS = [
    ('{"id": 1, "employees_id": 2, "action": "Coding", "location": "OFFICE", '
     '"start_date": 1709280000000, "end_date": 1709281800000, "extra": true}', None),
    ('{"id": 1, "employees_id": 2, "action": "Coding", "location": "OFFICE", "start_date": 170928', "JSON"),
    ('[1, 2, 3]', "object"),
    ('{"id": "n/a", "employees_id": 2, "action": "Coding", "location": "OFFICE", '
     '"start_date": 1709280000000, "end_date": 1709281800000}', "id"),
    ('{"id": 1, "employees_id": 2, "action": null, "location": "OFFICE", '
     '"start_date": 1709280000000, "end_date": 1709281800000}', "action"),
    ('{"id": 1, "employees_id": 2, "action": "Coding", "location": "OFFICE", '
     '"start_date": "soon", "end_date": 1709281800000}', "start_date"),
    ('{"id": 123456789012345678901234, "employees_id": 2, "action": "Coding", "location": "OFFICE", '
     '"start_date": 1709280000000, "end_date": 1709281800000}', "id"),
    ('{"id": 1.5, "employees_id": 2, "action": "Coding", "location": "OFFICE", '
     '"start_date": 1709280000000, "end_date": 1709281800000}', "id"),
    ('{"employees_id": 2, "action": "Coding", "location": "OFFICE", '
     '"start_date": 1709280000000, "end_date": 1709281800000}', "id"),
]


def test_each_broken_record_gets_a_reason(spark):
    at = dt.datetime(2024, 3, 1)
    rows = [(f"k{i}", "employees_activity", 0, i, at, p) for i, (p, _) in enumerate(PAYLOADS)]
    checked = {r["kafka_offset"]: r for r in validate_messages(spark.createDataFrame(rows, MESSAGES),
                                                               ACTIVITY_RECORD).collect()}
    for i, (_, reason) in enumerate(PAYLOADS):
        if reason is None:
            assert checked[i]["valid"] and checked[i]["reason"] is None
            assert checked[i]["start_date"] == dt.datetime(2024, 3, 1, 8, 0)
        else:
            assert not checked[i]["valid"] and reason in checked[i]["reason"]


def test_valid_plus_rejected_is_every_message(spark, odd):
    messages = read_table(spark, odd, "activity_messages")
    for spec in (ACTIVITY_RECORD, STAFF_RECORD):
        valid, rejected = split_valid(messages, spec)
        topic = messages.where(messages.topic == spec.topic)
        assert valid.count() + rejected.count() == topic.count()
        keys = valid.select("kafka_partition", "kafka_offset").union(rejected.select("kafka_partition", "kafka_offset"))
        assert keys.distinct().count() == topic.select("kafka_partition", "kafka_offset").distinct().count()


def test_employee_objects_flatten_to_records(spark):
    from workpulse.functions.records import employee_records
    from workpulse.schemas import STAFF_COLUMNS

    # A made-up employee object with a nested department.
    objects = spark.createDataFrame(
        [(7, "Ada Example", "QA Engineer", "+1-555-0000000", (1, "IT"), dt.datetime(2024, 3, 1))],
        "id int, full_name string, position string, phone_number string, "
        "department struct<id: int, name: string>, created_at timestamp")
    rec = employee_records(objects)
    assert rec.columns == STAFF_COLUMNS
    assert tuple(rec.first()) == (7, "Ada Example", "QA Engineer", "+1-555-0000000", 1, dt.datetime(2024, 3, 1))


def test_text_times_normalize_with_nulls_for_junk(spark):
    from workpulse.functions.time import normalize_times

    df = spark.createDataFrame([("2024-03-01 10:00:00", "soon")], "start_date string, end_date string")
    row = normalize_times(df, "start_date", "end_date").first()
    assert row["start_date"] == dt.datetime(2024, 3, 1, 10, 0) and row["end_date"] is None


def test_registry_header_round_trip(spark):
    from pyspark.sql import functions as F

    from workpulse.sinks.topics import registry_schema_id, strip_registry_header, with_registry_header

    body = spark.createDataFrame([(bytearray(b"\x02\x04abc"),)], "body binary")
    framed = body.select(with_registry_header(F.col("body"), 4242).alias("value"))
    row = framed.select(registry_schema_id(F.col("value")).alias("sid"),
                        strip_registry_header(F.col("value")).alias("body")).first()
    assert row["sid"] == 4242 and bytes(row["body"]) == b"\x02\x04abc"


def test_one_json_value_and_nothing_behind_it(spark):
    # Made-up payloads, broken on purpose.
    payloads = ['{"a": 1}', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}]x[', '{"a": 1}} {', None]
    from workpulse.functions.records import parsed_payload

    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    found = [r[0] for r in rows.select(parsed_payload(rows["payload"]).isNotNull()).collect()]
    assert found == [True, False, False, False, False, False, False]


def test_extreme_times_stop_nothing(spark):
    from workpulse.functions.records import ACTIVITY_RECORD, validate_messages

    # Made-up records at both ends of the 64-bit range.
    payload = '{{"id": 1, "employees_id": 2, "action": "x", "location": "y", "start_date": {0}, "end_date": {0}}}'
    rows = spark.createDataFrame(
        [("k", ACTIVITY_RECORD.topic, 0, 0, None, payload.format(value)) for value in (-2**63, 2**63 - 1, 0)],
        "msg_key string, topic string, kafka_partition int, kafka_offset long, published_at timestamp, payload string")
    found = validate_messages(rows, ACTIVITY_RECORD).select("valid", "start_date").collect()
    assert [r["valid"] for r in found] == [True] * 3
    assert [r["start_date"] is None for r in found] == [True, True, False]
