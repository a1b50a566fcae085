"""Raw documents to packed training sequences: quality, host rules, near copies, personal data, packing.

Each stage takes the documents that the one before kept, as stored Parquet,
and returns those it keeps with their columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm import host_rules, near_duplicates, packing, personal_data, quality_classifier, queries
from workpulse.llm.workers import ship_package
from workpulse.session import configure, scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones among them, finds good."""
    ship_package(configure(spark))
    labels = queries.read(spark, sf_dir, "labels").where(~queries.held_out(F.col("doc_id"), 4))
    weights = quality_classifier.train(docs, labels)
    return quality_classifier.score(docs, weights, into="_score") \
        .where(F.col("_score") >= queries.GOOD_QUALITY).select(*queries.quoted(docs))


def drop_rule_failures(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules and whose source does."""
    return host_rules.keep(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_duplicates.keep_first(docs, shingle_words=5)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data in their text replaced by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every token of the documents, placed in training sequences."""
    return packing.packed_documents(docs, queries.tokenizer_file(queries.WORD_TOKENIZER), queries.WORD_END)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("host rules", drop_rule_failures),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one keeps."""
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
