"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings every job relies on.  All event times are UTC instants, so dates,
# hours and partition values must not depend on the machine's time zone.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet timestamps as INT64 micros so row groups carry usable min/max
    # statistics and time filters can skip them.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Topic payloads with a repeated key still parse; the last value wins, as
    # in common JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Streaming state kept in RocksDB spills to local disk instead of the JVM
# heap; applied only where a session has not chosen a provider (an existing
# checkpoint keeps the provider it was written with).
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    return spark


def build_session(app_name: str = "workpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset and size ``spark.sql.shuffle.partitions``
    to the data (AQE coalesces small partitions at runtime).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; it must be visible to every executor.  Only
    a local session without one gets a fresh private folder, so that tests and
    single-machine runs work too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        configured = tempfile.mkdtemp(prefix="workpulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/workpulse/{purpose}-{uuid.uuid4().hex}"
