"""Ready-to-run jobs over a folder of Parquet tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm import (
    filter_audit, host_rules, language_model, lexical_search, near_duplicates, packing, personal_data, piece_codec, quality_classifier,
    repeated_passages, token_store, vector_search)
from workpulse.llm.workers import ship_package
from workpulse.session import configure, scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END = 1
WORD_IDS = 49_408
PIECE_MODEL = "piece_bpe_32k.model"

GOOD_QUALITY = 0.7


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the folder, with the session set up for the library's jobs."""
    return ship_package(configure(spark)).read.parquet(f"{root}/{table}.parquet")


def quoted(table: DataFrame) -> list[Column]:
    """All columns of a table, whatever their names hold."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in table.columns]


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document as token ids in binary shards, read back through the key index."""
    return token_store.token_digests(read(spark, root, "documents"), scratch_path(spark, "tokens"),
                                     tokenizer_file(BYTE_TOKENIZER), BYTE_END)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of at most 2048 tokens, with the digest of its ids."""
    packed = packing.packed_documents(read(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER), WORD_END)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, learned from three quarters of the labels."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    weights = quality_classifier.train(docs, labels.where(~held_out(F.col("doc_id"), 4)))
    return quality_classifier.score(docs.select("doc_id", "text"), weights).select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def host_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures of every document and whether it and its source pass."""
    return host_rules.judge(read(spark, root, "documents"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_spans(read(spark, root, "documents"))
    counts = [personal_data.number_of("base", kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.written("base"), 256).alias("base_sha256"),
                        personal_data.written("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, on shingles of two words."""
    return near_duplicates.group(read(spark, root, "documents"), shingle_words=2)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under word counts and under the attention model."""
    return language_model.score(read(spark, root, "documents"), held_out(F.col("doc_id"), 7),
                                tokenizer_file(WORD_TOKENIZER), WORD_IDS, WORD_END)


def piece_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every document as subword ids and back: how many ids, their digest, and the text rebuilt from them."""
    return piece_codec.round_trips(read(spark, root, "documents").select("doc_id", "text"), tokenizer_file(PIECE_MODEL))


def filter_effects(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order of application."""
    return filter_audit.audit(read(spark, root, "documents"), read(spark, root, "labels"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by weighted words."""
    return lexical_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"), 50)


def first_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands earlier already, with the digest of what is left."""
    left = repeated_passages.remove_repeats(read(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
