"""Spark session setup and tuning for these jobs. None of the settings affect results."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# A Python task holds several off-heap copies of an Arrow batch, and with long strings each would hit the default limit.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"}

SETTINGS = {
    **SMALL_ARROW_BATCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE measures skew in compressed bytes, and a hot key's rows compress so well that the default factor misses it.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job has more stages than the default codegen cache has entries, and its tables share many generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without Hadoop's native library, every file written to local disk spawns a chmod process. In local mode,
# use the cheaper vfork launch mechanism and skip the per-file checksum files.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("foliopost").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def tune_for_many_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for tables partitioned by account.

    Even a small table produces many files, so writes need all cores. Listing parallelism is capped because scheduling
    a task per directory would cost more than the listing itself.
    """
    settings = {
        **SMALL_ARROW_BATCH_SETTINGS,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return session_defaults(spark, settings)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings, without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
