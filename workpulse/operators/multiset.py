"""Multiset difference: how many copies of each row one table has beyond another.

This is the core of replay-safe appends without a table key: a candidate row
occurring ``k`` times, of which the target already holds ``j``, contributes
``max(k - j, 0)`` copies.  Both sides are reduced to (row, count) by hash
aggregates before a single join on the full row, so duplicate-heavy inputs
shrink before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_excess(candidates: DataFrame, target: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct candidate rows with ``count_col`` = copies beyond those in ``target``.

    Rows compare on every column of ``candidates``, nulls equal.  Only rows
    with a positive excess are returned.
    """
    cols = candidates.columns
    k = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    j = target.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_j"))
    cond = None
    for c in cols:
        eq = k[c].eqNullSafe(j[c])
        cond = eq if cond is None else cond & eq
    joined = k.join(j, cond, "left")
    excess = F.col("_k") - F.coalesce(F.col("_j"), F.lit(0))
    return (joined.where(excess > 0)
            .select(*[k[c] for c in cols], excess.cast("bigint").alias(count_col)))


def expand_copies(rows: DataFrame, count_col: str = "copies") -> DataFrame:
    """Repeat each row ``count_col`` times and drop the count column.

    Counts are small (duplicate multiplicities), so the generator emits a
    handful of rows per input row.
    """
    cols = [c for c in rows.columns if c != count_col]
    return (rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))))
            .select(*cols))
