"""Declared schemas of every table and record the library reads or writes.

Nothing is inferred: each boundary (Parquet tables, topic payloads, Avro
files, indexes) is read or written under one of these types.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

DEPARTMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])

JOB_TITLES = T.StructType([
    T.StructField("department_key", T.StringType()),
    T.StructField("title", T.StringType()),
])

ACTION_CATALOG = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("complexity", T.IntegerType()),
    T.StructField("locations", T.ArrayType(T.StringType())),
])

STAFF = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("employee_position", T.StringType()),
    T.StructField("contact_info", T.StringType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

# The six fields of one activity record, as sent on the activity topic.
ACTIVITY_EVENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("employees_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
])

ACTIVITY_LOG = T.StructType(ACTIVITY_EVENT.fields + [T.StructField("landed_at", T.TimestampType())])

CURATED_ACTIVITY = T.StructType(ACTIVITY_EVENT.fields + [T.StructField("start_date_day", T.DateType())])

DEPARTMENT_TIME_ZONES = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("time_zone", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Topic records as the producer sends them: binary Avro behind a registry header.
AVRO_MESSAGES = T.StructType([*MESSAGES.fields[:-1], T.StructField("value", T.BinaryType())])

EVENT_COLUMNS = [f.name for f in ACTIVITY_EVENT.fields]
CURATED_ACTIVITY_COLUMNS = [f.name for f in CURATED_ACTIVITY.fields]
STAFF_COLUMNS = [f.name for f in STAFF.fields]

# Enriched activity: the event, its current department, taxonomy and duration.
ENRICHED = T.StructType([
    T.StructField("employees_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("activity", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("complexity", T.IntegerType()),
    T.StructField("duration_minutes", T.LongType()),
    T.StructField("department_name", T.StringType()),
])
ENRICHED_COLUMNS = ENRICHED.fieldNames()

TABLE_SCHEMAS = {
    "departments": DEPARTMENTS,
    "job_titles": JOB_TITLES,
    "action_catalog": ACTION_CATALOG,
    "staff": STAFF,
    "curated_staff": STAFF,
    "activity_log": ACTIVITY_LOG,
    "curated_activity": CURATED_ACTIVITY,
    "activity_messages": MESSAGES,
    "avro_messages": AVRO_MESSAGES,
    "department_time_zones": DEPARTMENT_TIME_ZONES,
}

# Topic names.
ACTIVITY_TOPIC = "employees_activity"
STAFF_TOPIC = "employees"

# Avro record schemas of the two topics: every field required, times as
# timestamp-micros.
ACTIVITY_AVRO_SCHEMA = json.dumps({
    "type": "record",
    "name": "EmployeeActivity",
    "namespace": "workpulse",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "employees_id", "type": "long"},
        {"name": "action", "type": "string"},
        {"name": "location", "type": "string"},
        {"name": "start_date", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "end_date", "type": {"type": "long", "logicalType": "timestamp-micros"}},
    ],
})

STAFF_AVRO_SCHEMA = json.dumps({
    "type": "record",
    "name": "Employee",
    "namespace": "workpulse",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "full_name", "type": "string"},
        {"name": "employee_position", "type": "string"},
        {"name": "contact_info", "type": "string"},
        {"name": "department_id", "type": "long"},
        {"name": "created_at", "type": {"type": "long", "logicalType": "timestamp-micros"}},
    ],
})
