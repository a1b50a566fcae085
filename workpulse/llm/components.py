"""Connected components of links between documents, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links(a, b)``.

    Each step takes the smallest label among an id's neighbours, then the label
    of that label, so labels travel twice as far each time.  Every step's
    labels are stored: a lost executor costs one step at most.
    """
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "components")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{path}/links")
    links = spark.read.schema("a long, b long").parquet(f"{path}/links")
    links.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).write.parquet(f"{path}/0")
    step, changed = 0, 1
    while changed:
        labels = spark.read.schema("id long, component long").parquet(f"{path}/{step}")
        seen = links.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("seen"))
        lower = labels.join(seen, F.col("id") == F.col("a")) \
            .select("id", F.col("component").alias("was"), F.least("component", "seen").alias("now"))
        above = labels.select(F.col("id").alias("now"), F.col("component").alias("next"))
        lower.join(above, "now").select("id", F.least("now", "next").alias("component"), "was").write.parquet(f"{path}/{step + 1}")
        step += 1
        changed = spark.read.parquet(f"{path}/{step}").where("component < was").limit(1).count()
    return spark.read.schema("id long, component long").parquet(f"{path}/{step}")
