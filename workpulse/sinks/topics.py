"""Publishing keyed records to a topic.

``Transport`` describes the broker.  ``kind='kafka'`` uses Spark's Kafka sink
(the connector must be on the classpath); values are Avro-encoded under the
topic's record schema with ``to_avro``.  ``kind='files'`` is the offline
stand-in: one folder per topic of Avro files whose records are
``{key, value}`` with ``value`` under the same record schema.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from workpulse.functions.records import with_message_key
from workpulse.sinks.avro import all_non_null, read_avro, write_avro


@dataclass(frozen=True)
class Transport:
    """A broker (``kind='kafka'``, ``options`` such as ``kafka.bootstrap.servers``)
    or a folder standing in for one (``kind='files'``, ``root``)."""

    kind: str = "files"
    root: str = ""
    options: dict = field(default_factory=dict)

    def topic_path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"


# Schema-registry wire format: one zero "magic" byte, then the schema id as a
# 4-byte big-endian integer, then the Avro body.
REGISTRY_MAGIC_BYTE = "00"
REGISTRY_HEADER_BYTES = 5


def with_registry_header(body: Column, schema_id: int) -> Column:
    """Prefix Avro bytes with the registry header for ``schema_id``."""
    header = F.unhex(F.lit(REGISTRY_MAGIC_BYTE + format(int(schema_id), "08x")))
    return F.concat(header, body)


def registry_schema_id(value: Column) -> Column:
    """The schema id in a registry-framed value (null when the magic byte is wrong)."""
    first = F.hex(F.substring(value, 1, 1))
    return F.when(first == F.lit(REGISTRY_MAGIC_BYTE),
                  F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("int"))


def strip_registry_header(value: Column) -> Column:
    """The Avro body of a registry-framed value."""
    return F.substring(value, REGISTRY_HEADER_BYTES + 1, 2_147_483_647)


def _envelope_schema(record_schema_json: str) -> str:
    return json.dumps({
        "type": "record", "name": "KeyedRecord", "namespace": "workpulse",
        "fields": [{"name": "key", "type": "string"}, {"name": "value", "type": json.loads(record_schema_json)}],
    })


def publish_topic(df: DataFrame, topic: str, transport: Transport, record_schema_json: str, columns,
                  schema_id: int | None = None) -> dict:
    """Send each complete row as one keyed record; return sent and rejected counts.

    Rows with a null in any record field cannot be encoded (every field is
    required) and are counted as rejected.  With ``schema_id`` the Kafka
    values carry the schema-registry header.  Each sent record gets a random
    UUID key.  The write is a batch job: when it returns, every record has
    been handed to the sink and committed.
    """
    complete = all_non_null(columns)
    seen = Observation(f"publish_{topic}")
    observed = df.select(*columns).observe(
        seen, F.count_if(complete).alias("sent"), F.count_if(~complete).alias("rejected"))
    records = with_message_key(observed.where(complete))
    if transport.kind == "files":
        envelope = records.select(F.col("msg_key").alias("key"), F.struct(*columns).alias("value"))
        write_avro(envelope, transport.topic_path(topic), _envelope_schema(record_schema_json), mode="append")
    elif transport.kind == "kafka":
        from pyspark.sql.avro.functions import to_avro

        body = to_avro(F.struct(*columns), record_schema_json)
        value = with_registry_header(body, schema_id) if schema_id is not None else body
        (records.select(F.col("msg_key").alias("key"), value.alias("value"))
         .write.format("kafka").options(**transport.options).option("topic", topic).save())
    else:
        raise ValueError(f"unknown transport kind {transport.kind!r}")
    return dict(seen.get)


def read_published(spark: SparkSession, topic: str, transport: Transport, record_schema_json: str,
                   columns) -> DataFrame:
    """Records of ``topic`` as ``msg_key`` plus the record fields (offline transport)."""
    if transport.kind != "files":
        raise ValueError("reading back is supported for the offline transport")
    envelope = read_avro(spark, transport.topic_path(topic), _envelope_schema(record_schema_json))
    return envelope.select(F.col("key").alias("msg_key"), *[F.col(f"value.{c}").alias(c) for c in columns])
