"""Search-index sink: append documents to a named index, null fields kept."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.session import checkpoint_root

# Microsecond precision survives the round trip through JSON documents.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class IndexSink:
    """Where documents go.

    ``kind='files'``: one folder of JSON documents per index under ``root``.
    ``kind='opensearch'``: the OpenSearch Spark connector with ``options``
    (``opensearch.nodes``, credentials, ...); needs the connector on the
    classpath.
    """

    kind: str = "files"
    root: str = ""
    options: dict = field(default_factory=dict)

    def index_path(self, index: str) -> str:
        return f"{self.root.rstrip('/')}/{index}"


def with_document_id(df: DataFrame, id_cols, name: str = "_doc_id") -> DataFrame:
    """Add a document id built from ``id_cols`` (a stable hash of their values)."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in id_cols]
    return df.withColumn(name, F.sha2(F.concat_ws("\u0001", *parts), 256))


def _write_files(docs: DataFrame, index: str, sink: IndexSink, batch_id: int | None = None) -> None:
    writer = docs.write.option("ignoreNullFields", "false").option("timestampFormat", TIMESTAMP_FORMAT)
    if batch_id is None:
        writer.mode("append").json(sink.index_path(index))
    else:
        writer.mode("overwrite").json(f"{sink.index_path(index)}/batch_id={int(batch_id)}")


def _write_opensearch(docs: DataFrame, index: str, sink: IndexSink, options: dict, has_id: bool) -> None:
    writer = docs.write.format("org.opensearch.spark.sql").mode("append").options(**sink.options, **options)
    if has_id:
        writer = writer.option("opensearch.mapping.id", "_doc_id").option("opensearch.mapping.exclude", "_doc_id")
    writer.option("opensearch.spark.dataframe.write.null", "true").save(index)


def write_index(df: DataFrame, index: str, sink: IndexSink, id_cols=None, batch_id: int | None = None) -> None:
    """Append ``df`` as documents to ``index``; null fields are written explicitly.

    With ``id_cols`` each document gets a deterministic id, so replaying the
    same rows overwrites documents instead of duplicating them on a search
    cluster.  ``batch_id`` (from ``foreachBatch``) makes an offline write
    idempotent: the batch replaces its own folder when it is retried.
    """
    docs = with_document_id(df, id_cols) if id_cols else df
    if sink.kind == "files":
        _write_files(docs, index, sink, batch_id)
    elif sink.kind == "opensearch":
        _write_opensearch(docs, index, sink, {}, has_id=bool(id_cols))
    else:
        raise ValueError(f"unknown index sink kind {sink.kind!r}")


def _latest_revisions(spark: SparkSession, index: str, sink: IndexSink, schema: T.StructType) -> DataFrame:
    """Each document as last written or retracted, with ``_doc_id``, ``_revision`` and ``_retracted``."""
    if sink.kind == "opensearch":
        found = spark.read.format("org.opensearch.spark.sql").options(**sink.options).option("opensearch.read.metadata", "true").load(index)
        return found.select(*schema.names, F.col("_metadata")["_id"].alias("_doc_id"), F.lit(0).alias("_revision"), F.lit(False).alias("_retracted"))
    written = T.StructType([*schema.fields, T.StructField("_doc_id", T.StringType()), T.StructField("_revision", T.LongType()),
                            T.StructField("_retracted", T.BooleanType())])
    documents = read_index(spark, index, sink, written).fillna({"_revision": 0, "_retracted": False})
    return documents.groupBy("_doc_id").agg(F.max_by(F.struct(*documents.columns), "_revision").alias("latest")).select("latest.*")


def current_documents(spark: SparkSession, index: str, sink: IndexSink, schema: T.StructType) -> DataFrame:
    """The documents that a search of ``index`` sees, with ``_doc_id`` and ``_revision``.

    Files are only ever added.  A document written again has a higher revision
    and hides the ones before it; a retracted one is marked and hides them too.
    """
    return _latest_revisions(spark, index, sink, schema).where("NOT _retracted").drop("_retracted")


def replace_documents(wanted: DataFrame, index: str, sink: IndexSink, id_cols: list[str], scope: list[str]) -> DataFrame:
    """Make ``wanted`` all documents of ``index`` that share its values of the ``scope`` columns.

    Only documents that are new or differ are written, and those no longer
    wanted are retracted, so a second run writes nothing.  Returns what was
    done: ``_doc_id`` and ``_retracted``.
    """
    spark, values = wanted.sparkSession, wanted.columns
    held = _latest_revisions(spark, index, sink, wanted.schema).join(wanted.select(*scope).distinct(), scope, "left_semi")
    new = with_document_id(wanted, id_cols).select("_doc_id", F.struct(*values).alias("new"))
    old = held.select("_doc_id", F.when(~F.col("_retracted"), F.struct(*values)).alias("old"), "_revision")
    changes = new.join(old, "_doc_id", "full").where(~F.col("new").eqNullSafe(F.col("old"))).select(
        F.coalesce("new", "old").alias("document"), "_doc_id", (F.coalesce("_revision", F.lit(-1)) + 1).alias("_revision"),
        F.isnull("new").alias("_retracted"))
    checkpoint_root(spark)
    changes = changes.checkpoint(eager=True)
    if sink.kind == "files":
        _write_files(changes.select("document.*", "_doc_id", "_revision", "_retracted"), index, sink)
    else:
        for retracted, operation in ((False, "index"), (True, "delete")):
            part = changes.where(F.col("_retracted") == retracted).select("document.*", "_doc_id")
            _write_opensearch(part, index, sink, {"opensearch.write.operation": operation}, has_id=True)
    return changes.select("_doc_id", "_retracted")


def read_index(spark: SparkSession, index: str, sink: IndexSink, schema: T.StructType) -> DataFrame:
    """Documents of ``index`` under ``schema``."""
    if sink.kind == "files":
        return (spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
                .json(sink.index_path(index)))
    if sink.kind == "opensearch":
        return spark.read.format("org.opensearch.spark.sql").options(**sink.options).schema(schema).load(index)
    raise ValueError(f"unknown index sink kind {sink.kind!r}")
