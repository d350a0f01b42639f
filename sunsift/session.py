"""SparkSession builder with default settings tuned for sunsift jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid coalescing a small result into one task that writes all date partitions serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Listing up to a year of date partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Streaming state grows with fleet size, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load compiles a few hundred classes; cache them for reuse by later micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. ``settings`` extend and override the defaults."""
    return (
        SparkSession.builder.appName("sunsift")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
