"""Spark session setup and tuning settings for the jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "poiledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving any SQL settings configured by the cluster or the caller."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in get_missing_settings(spark, sql_settings(spark)).items():
        spark.conf.set(key, value)
    return spark


def sql_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default settings that can be applied at runtime."""
    listing_parallelism = max(32, spark.sparkContext.defaultParallelism)
    return {
        # Optimize skewed joins even if that adds a shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Choose broadcast joins from AQE runtime statistics only, not from size estimates.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
        # Feeds arrive as small files. By default a task would read at most 32 of them, and a stream would
        # launch an extra task per file just to list it.
        "spark.sql.files.openCostInBytes": str(256 * 2**10),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }


def get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings on a shared session, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
