"""Quality rules for documents and for the hosts they come from.

A document fails on its own when it is short or mostly repeats itself.  A host
fails when its documents do: its failure rate is pulled towards the rate of
all hosts, so that few documents cannot condemn a host.  Everything runs as
DataFrame expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.session import scratch_path

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A host's documents all go when more than this share of them is expected to fail.
MOST_FAILURES = 0.5

SPACE = r"[\x20\x09-\x0D]+"


def given(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """Words of a text that lie in a window of three words found twice or more.

    Each window's hash is cut short and its position put in the low bits.
    Sorted, equal windows are neighbours, and the positions come out with them.
    """

    def count(hashes: Column) -> Column:
        windows = F.size(hashes) - 2
        bits = F.length(F.bin(F.size(hashes))).cast("int")

        def neighbours(sorted_: Column) -> Column:
            same = F.zip_with(sorted_, F.slice(sorted_, 2, F.size(sorted_) - 1), lambda a, b: F.when(
                F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits), F.array(a, b)))
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
            return given(F.transform(F.flatten(F.array_compact(same)), lambda x: x.bitwiseAND(mask)), lambda at: F.size(
                F.array_union(F.array_union(at, F.transform(at, lambda p: p + 1)), F.transform(at, lambda p: p + 2))))

        keys = F.zip_with(
            F.zip_with(F.slice(hashes, 1, windows), F.slice(hashes, 2, windows), lambda a, b: F.xxhash64(a, b)),
            F.slice(hashes, 3, windows), lambda ab, c: F.xxhash64(ab, c))
        placed = F.transform(keys, lambda key, at: F.call_function("shiftleft", key, bits).bitwiseOR(at.cast("long")))
        return F.when(windows < 2, F.lit(0)).otherwise(given(F.sort_array(placed), neighbours))

    return given(F.transform(words, lambda word: F.xxhash64(word)), count)


def text_measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; a null text has none of each."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return given(F.array_remove(F.split(text, SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        given(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).cast("long").alias("n_repeat_words")))


def fails(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a document fails on its own."""
    return (n_words < FEWEST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


def host_rates(judged: DataFrame) -> DataFrame:
    """Expected failure rate of each host of ``judged(host, base_failed)``.

    The rates of all hosts give a beta prior by its mean and variance; a
    host's own documents count on top of it.  Null hosts are left out.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host") \
        .agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("documents")).alias("noise"))
    # Part of the spread between hosts is chance and says nothing about them.
    spread = F.greatest(F.col("variance") - F.col("mean") * (1 - F.col("mean")) * F.col("noise"), F.lit(1e-6))
    weight = F.greatest(F.col("mean") * (1 - F.col("mean")) / spread - 1, F.lit(1.0))
    return hosts.crossJoin(F.broadcast(prior.select("mean", weight.alias("weight")))).select(
        "host", "documents", "failures",
        ((F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight"))).alias("rate"))


def with_verdicts(judged: DataFrame) -> DataFrame:
    """Add ``kept`` to stored rows with ``host`` and ``base_failed``; documents without a host stand alone.

    Verdicts are written before they are joined, so that Spark knows their
    size and sends them to every task only if they are few.
    """
    spark = judged.sparkSession
    path = scratch_path(spark, "hosts")
    host_rates(judged).where(F.col("rate") > MOST_FAILURES).select("host", F.lit(True).alias("rejected")).write.parquet(path)
    hosts = spark.read.schema("host string, rejected boolean").parquet(path)
    return judged.join(hosts, "host", "left") \
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected").isNull()).drop("rejected")


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, the text measures, base_failed and kept for each row of ``docs(doc_id, text, <host>)``."""
    path = scratch_path(docs.sparkSession, "measures")
    docs.select("doc_id", F.col(host).cast("string").alias("host"), text_measures(F.col("text")).alias("m")) \
        .select("doc_id", "host", "m.*").withColumn("base_failed", fails(F.col("n_words"), F.col("n_repeat_words"))) \
        .write.parquet(path)
    return with_verdicts(docs.sparkSession.read.parquet(path)).drop("host")


def keep(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    path = scratch_path(docs.sparkSession, "judged")
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    docs.select(row, F.col(host).cast("string").alias("host"), text_measures(F.col("text")).alias("m")) \
        .select("row", "host", fails(F.col("m.n_words"), F.col("m.n_repeat_words")).alias("base_failed")).write.parquet(path)
    return with_verdicts(docs.sparkSession.read.parquet(path)).where("kept").select("row.*")
