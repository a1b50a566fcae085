"""workpulse: workplace-activity analytics on Spark.

Staff records and interval activity events arrive from two topics, land as
raw Parquet, are promoted incrementally into curated tables, and are enriched
and aggregated into department workload, working time and departure reports,
in batch or continuously.  Every job is a DataFrame plan; Catalyst and the
adaptive executor choose the physical strategy.
"""

__version__ = "0.1.0"
