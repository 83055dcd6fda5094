"""Spark session settings. The library runs in the caller's session and restores any settings it overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Avoids reshuffling lines already partitioned by block when joining on the block plus additional keys.
BLOCK_COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Performance tuning for this workload. No job depends on these.
RECOMMENDED_SETTINGS = {
    # Split skewed partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Records compress tenfold and are costly to decode, so even a small partition is worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile methods above this size, and decoding a full layout would exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Query plans are long, and Spark renders them again after every stage.
    "spark.sql.ui.explainMode": "simple",
}

# Disables whole-stage codegen for rows as wide as a target table's, so they are decoded in many small methods rather
# than in one that is too large for the JVM to compile.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": 24}

# Enlarge the codegen cache: a load generates a few hundred classes, and a stream reuses them for every increment.
_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``. ``RECOMMENDED_SETTINGS`` apply unless set here or by ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that make Spark list thousands of paths with one task per core instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }


def get_small_file_settings(spark: SparkSession) -> dict[str, object]:
    """Return ``get_listing_settings`` plus a file open cost that packs hundreds of small files per task instead of 32.

    An open cost already set in the session takes precedence.
    """
    return {
        **get_listing_settings(spark),
        _OPEN_COST_SETTING: spark.conf.get(_OPEN_COST_SETTING, None) or "512k",
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
