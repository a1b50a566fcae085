"""Avro files under a fixed record schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Short name of the built-in Avro source, and its implementation class for
# deployments where the short name is not registered.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _is_missing_source(err: Exception) -> bool:
    text = str(err)
    return "Failed to find data source" in text or "DATA_SOURCE_NOT_FOUND" in text


def avro_format(spark: SparkSession) -> str:
    """The name under which this session can read and write Avro.

    Resolving a reader with an explicit schema and no path touches no files,
    so the probe is free and never fails a real job half-way.
    """
    for fmt in AVRO_FORMATS:
        try:
            spark.read.format(fmt).schema("probe int").load()
            return fmt
        except AnalysisException as err:
            if not _is_missing_source(err):
                return fmt
    raise RuntimeError("no Avro data source is available in this session")


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro files whose records follow ``schema_json``."""
    (df.write.format(avro_format(df.sparkSession)).mode(mode)
     .option("avroSchema", schema_json).save(path))


def read_avro(spark: SparkSession, path: str, schema_json: str | None = None,
              schema: T.StructType | None = None) -> DataFrame:
    """Read Avro files, optionally under a reader schema."""
    reader = spark.read.format(avro_format(spark))
    if schema_json:
        reader = reader.option("avroSchema", schema_json)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def export_avro(df: DataFrame, path: str, schema_json: str, columns) -> dict:
    """Write rows that the all-required schema can hold; count the rest.

    Counts are taken with an ``Observation`` during the single write pass:
    the input is scanned once.
    """
    flagged = df.select(*columns).withColumn("_complete", all_non_null(columns))
    seen = Observation("avro_export")
    observed = flagged.observe(seen, F.count_if(F.col("_complete")).alias("written"),
                               F.count_if(~F.col("_complete")).alias("rejected"))
    write_avro(observed.where("_complete").drop("_complete"), path, schema_json)
    return dict(seen.get)


def all_non_null(columns):
    """True when every listed column is non-null."""
    cond = None
    for c in columns:
        nn = F.col(c).isNotNull()
        cond = nn if cond is None else cond & nn
    return cond
