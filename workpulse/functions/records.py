"""Decoding and validation of topic records.

Payloads are JSON text.  They are parsed once into a VARIANT, whose value
types tell JSON integers from decimals, floats, strings and out-of-range
numbers, so every check is a built-in expression evaluated in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.schemas import ACTIVITY_TOPIC, STAFF_TOPIC

# Largest epoch-millisecond magnitude whose microsecond value fits in 64 bits.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


@dataclass(frozen=True)
class RecordSpec:
    """Field layout of one topic's JSON records."""

    topic: str
    integer_fields: tuple[str, ...]
    string_fields: tuple[str, ...]
    time_fields: tuple[str, ...]
    columns: tuple[str, ...]


ACTIVITY_RECORD = RecordSpec(
    topic=ACTIVITY_TOPIC,
    integer_fields=("id", "employees_id", "start_date", "end_date"),
    string_fields=("action", "location"),
    time_fields=("start_date", "end_date"),
    columns=("id", "employees_id", "action", "location", "start_date", "end_date"),
)

STAFF_RECORD = RecordSpec(
    topic=STAFF_TOPIC,
    integer_fields=("id", "department_id", "created_at"),
    string_fields=("full_name", "employee_position", "contact_info"),
    time_fields=("created_at",),
    columns=("id", "full_name", "employee_position", "contact_info", "department_id", "created_at"),
)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_integer(v: Column, name: str) -> Column:
    return F.coalesce(_kind(_field(v, name)) == F.lit("BIGINT"), F.lit(False))


def _is_string(v: Column, name: str) -> Column:
    return F.coalesce(_kind(_field(v, name)) == F.lit("STRING"), F.lit(False))


def parsed_payload(payload: Column) -> Column:
    """The payload as a VARIANT, or null when it is not one valid JSON value.

    The parser stops after the first value.  Anything behind it breaks the
    payload inside an array or inside an object, so both must parse.
    """
    alone = (F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"p":'), payload, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(payload))


def _reason_of(v: Column, spec: RecordSpec) -> Column:
    is_object = F.coalesce(F.startswith(_kind(v), F.lit("OBJECT")), F.lit(False))
    problems = [F.when(v.isNull(), F.lit("payload is not valid JSON")),
                F.when(v.isNotNull() & ~is_object, F.lit("payload is not a JSON object"))]
    for name in spec.integer_fields:
        problems.append(F.when(is_object & ~_is_integer(v, name),
                               F.lit(f"{name} is not a 64-bit integer")))
    for name in spec.string_fields:
        problems.append(F.when(is_object & ~_is_string(v, name), F.lit(f"{name} is not a string")))
    joined = F.concat_ws("; ", *problems)
    return F.when(joined != F.lit(""), joined)


def rejection_reason(payload: Column, spec: RecordSpec) -> Column:
    """Null for a valid record, otherwise the failed checks joined by '; '.

    The payload is parsed once and bound to a lambda variable, so the many
    field checks share one parse even where the optimizer copies the whole
    expression (for example into a filter pushed below the projection).
    """
    return F.transform(F.array(parsed_payload(payload)), lambda v: _reason_of(v, spec))[0]


def typed_fields(v: Column, spec: RecordSpec) -> list[Column]:
    """The record's fields as typed columns (epoch milliseconds become timestamps).

    A time beyond what a timestamp holds becomes null; the record stays valid
    and its payload keeps the number.
    """
    out = []
    for name in spec.columns:
        if name in spec.time_fields:
            millis = F.try_variant_get(v, f"$.{name}", "bigint")
            safe = F.when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
            out.append(F.timestamp_millis(safe).alias(name))
        elif name in spec.integer_fields:
            out.append(F.try_variant_get(v, f"$.{name}", "bigint").alias(name))
        else:
            out.append(F.try_variant_get(v, f"$.{name}", "string").alias(name))
    return out


def validate_messages(messages: DataFrame, spec: RecordSpec) -> DataFrame:
    """Records of ``spec.topic`` with ``valid``, ``reason`` and the typed fields.

    Every input record of the topic yields exactly one row; the payload is
    parsed once per record.
    """
    topic = messages.where(F.col("topic") == spec.topic)
    parsed = topic.withColumn("_v", parsed_payload(F.col("payload")))
    reasoned = parsed.withColumn("reason", rejection_reason(F.col("payload"), spec))
    return reasoned.select(
        "msg_key", "topic", "kafka_partition", "kafka_offset", "published_at", "payload",
        F.col("reason").isNull().alias("valid"), "reason",
        *typed_fields(F.col("_v"), spec),
    )


def split_valid(messages: DataFrame, spec: RecordSpec) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: typed valid records and raw rejects with a reason.

    The two outputs are complementary filters of one validated plan, so every
    record lands in exactly one of them.
    """
    checked = validate_messages(messages, spec)
    meta = ["kafka_partition", "kafka_offset", "published_at", "msg_key"]
    valid = checked.where(F.col("valid")).select(*meta, *spec.columns)
    rejected = checked.where(~F.col("valid")).select(*meta, "topic", "payload", "reason")
    return valid, rejected


def employee_records(employees: DataFrame) -> DataFrame:
    """Flat staff records from employee objects.

    The objects carry a nested ``department`` struct and the attribute names
    ``position`` and ``phone_number``; records flatten the department to its
    id and use the record field names.
    """
    return employees.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("full_name"),
        F.col("position").alias("employee_position"),
        F.col("phone_number").alias("contact_info"),
        F.col("department.id").cast("bigint").alias("department_id"),
        F.col("created_at"),
    )


def activity_records(events: DataFrame) -> DataFrame:
    """Activity records: the six record fields of event objects, in record order."""
    return events.select(*ACTIVITY_RECORD.columns)


def with_message_key(df: DataFrame, name: str = "msg_key") -> DataFrame:
    """A random UUID text key per record."""
    return df.withColumn(name, F.expr("uuid()"))
