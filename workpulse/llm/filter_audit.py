"""What each text filter removes in every order of application, and how filters overlap.

A document's failures are one small mask, so documents shrink to counts per
part and mask before any order is looked at.  Each of these few cells is then
folded through all orders inside one row.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.llm.host_rules import SPACE, given
from workpulse.session import scratch_path

FILTERS = "ABCDE"
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2

ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """Bits 0 to 3: too few words, too few distinct words, too many capitals, a code symbol."""
    def bits(words: Column) -> Column:
        return F.when(F.size(words) < FEWEST_WORDS, 1).otherwise(0) \
            + F.when(100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words), 2).otherwise(0)

    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return given(F.array_remove(F.split(text, SPACE), ""), bits) \
        + F.when(100 * capitals > MOST_CAPITALS_PERCENT * F.length(text), 4).otherwise(0) \
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_cells(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents, good ones and toxic ones for each part and failure mask.

    The fifth bit marks a text that a smaller doc_id has too.  Rows without a
    doc_id neither fail that filter nor make others fail it.
    """
    path = scratch_path(docs.sparkSession, "failures")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failures")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    # Joined on the document too, so that a text with very many copies is no hot key.
    first = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    copied = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left") \
        .groupBy("part", (F.col("failures") + F.when(copied, 16).otherwise(0)).alias("failures")) \
        .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
             F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def fold_cell(orders: Column) -> Column:
    """One struct of counts for each order and step: the cell's documents taken through all filters."""
    def step(passed: Column, bit: Column) -> Column:
        fails, alive = F.col("failures").bitwiseAND(bit) != 0, ~passed["gone"]
        removed = alive & fails

        def counted(when: Column, of: str = "documents") -> Column:
            return F.when(when, F.col(of)).otherwise(F.lit(0).cast("long"))

        found = F.struct(
            counted(alive & ~fails).alias("kept"), counted(removed).alias("removed"), counted(fails & ~alive).alias("redundant"),
            counted(F.col("failures") == bit).alias("unique_fails"), counted(removed, "good").alias("good_lost"),
            counted(removed, "toxic").alias("toxic_lost"))
        return F.struct((passed["gone"] | fails).alias("gone"), F.concat(passed["steps"], F.array(found)).alias("steps"))

    counts = ", ".join(f"{name}: bigint" for name in COUNTS)
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{counts}>>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda passed: passed["steps"])))


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Counts for each part, order of the filters and step of ``docs(doc_id, text, <part>)``.

    ``labels(doc_id, quality, toxic)`` says which documents are a loss or a
    gain.  Null texts are empty, null parts are the empty string, and a part
    has all 600 rows, zeros included; no documents give no rows.  ``shapley``
    sums what the step's filter removes over all orders.
    """
    orders = F.array(*[F.array(*[F.lit(1 << FILTERS.index(name)) for name in order]) for order in ORDERS])
    names = F.array(*[F.lit(order) for order in ORDERS])
    folded = failure_cells(docs, labels, part).select("part", fold_cell(orders).alias("steps"))

    def added(total: Column, cell: Column) -> Column:
        return F.zip_with(total, cell, lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in COUNTS]))

    # A part has at most one cell for each of the 32 masks.
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")) \
        .select("part", F.aggregate(F.slice("cells", 2, 32), F.col("cells")[0], added).alias("steps"))
    rows = merged.select("part", F.posexplode("steps").alias("at", "counts")) \
        .select("part", F.element_at(names, F.expr("at div 5 + 1").cast("int")).alias("filter_order"),
                (F.col("at") % 5 + 1).cast("int").alias("step"), "counts.*") \
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    shares = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return rows.join(shares, ["part", "filter"]).select("part", "filter_order", "step", *COUNTS, "shapley")
