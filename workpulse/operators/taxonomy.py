"""The action taxonomy and classification of events against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Profiles: "default" follows the intended behaviour of the job; "as_written"
# reproduces what the original analysis did, where only these seven actions of
# the catalog were loaded (the others were silently dropped as aliases).
DEFAULT = "default"
AS_WRITTEN = "as_written"
AS_WRITTEN_ACTIONS = ("Cooking", "Coding", "Testing", "Meeting", "Brainstorming", "Parking", "Playing")

UNKNOWN_CATEGORY = "unknown"


def activity_taxonomy(catalog: DataFrame, profile: str = DEFAULT) -> DataFrame:
    """``(activity, category, complexity)``, one row per known action."""
    taxonomy = catalog.select(
        F.col("action").alias("activity"),
        F.col("category"),
        F.col("complexity").cast("int").alias("complexity"),
    )
    if profile == AS_WRITTEN:
        taxonomy = taxonomy.where(F.col("activity").isin(*AS_WRITTEN_ACTIONS))
    elif profile != DEFAULT:
        raise ValueError(f"unknown profile {profile!r}")
    return taxonomy


def classify(df: DataFrame, taxonomy: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``activity``, ``category`` and ``complexity`` by exact action text.

    The taxonomy is a fixed-size vocabulary (one row per known action), so it
    is broadcast.  With a left join unmatched events get category 'unknown'
    and null activity and complexity; an inner join drops them.
    """
    joined = df.join(F.broadcast(taxonomy), F.col("action") == taxonomy["activity"], how)
    if how == "left":
        joined = joined.withColumn("category", F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY)))
    return joined


def in_category(df: DataFrame, category: str) -> DataFrame:
    """Rows of one category."""
    return df.where(F.col("category") == category)
