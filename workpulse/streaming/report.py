"""The activity report published continuously, batch by batch."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.operators.taxonomy import in_category
from workpulse.plans.enrich import enrich_events
from workpulse.plans.report import DEPARTMENT_INDEX, DETAIL_INDEX, WORKING_HOURS_INDEX
from workpulse.sinks.index import IndexSink, write_index


def report_batch_writer(dims: DataFrame, catalog: DataFrame, sink: IndexSink):
    """``foreachBatch`` function publishing one micro-batch to the three indexes.

    The detail documents are the batch's enriched events.  The aggregates are
    the batch's partial sums per event hour and key, with a document id of
    (hour, key, batch): a dashboard sums them, and a retried batch replaces
    its own documents instead of adding to them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        detail = enrich_events(batch, dims, catalog).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            hour = F.date_trunc("hour", F.col("start_date")).alias("hour_start")
            dept = (detail.groupBy(hour, "department_name")
                    .agg(F.sum("complexity").cast("bigint").alias("total_complexity"))
                    .withColumn("batch", F.lit(batch_id)))
            work = (in_category(detail, "work").groupBy(hour, "employees_id")
                    .agg(F.sum("duration_minutes").cast("bigint").alias("total_minutes"))
                    .withColumn("batch", F.lit(batch_id)))
            write_index(detail, DETAIL_INDEX, sink, batch_id=batch_id)
            write_index(dept, DEPARTMENT_INDEX, sink, id_cols=["hour_start", "department_name", "batch"],
                        batch_id=batch_id)
            write_index(work, WORKING_HOURS_INDEX, sink, id_cols=["hour_start", "employees_id", "batch"],
                        batch_id=batch_id)
        finally:
            detail.unpersist()

    return write
