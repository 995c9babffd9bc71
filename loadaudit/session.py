"""Spark session defaults tuned for these jobs, and library-specific configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Late data is never dropped, so streaming state never expires and must be stored on disk.
STREAM_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows for a hot key are similar and compress well, so a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STREAM_STATE_DEFAULTS,
    # Iterative and streaming jobs repeat the same stages, so let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use smaller partitions than on a cluster, so that small tables still keep all cores busy.
_LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "2m",
}

SORT_ROWS = "spark.loadaudit.sortRows"
PAIR_ROWS = "spark.loadaudit.pairRows"
FAN_OUT_ROWS = "spark.loadaudit.fanOutRows"
BROADCAST_ROWS = "spark.loadaudit.broadcastRows"
FILE_ROWS = "spark.loadaudit.fileRows"

# These thresholds select between equivalent query plans; they never truncate results.
THRESHOLDS = {
    # Maximum rows per key to sort in a single task. Larger groups are split into slices.
    SORT_ROWS: 10_000,
    # Maximum rows per key to compare pairwise in a single task. Larger groups are tiled.
    PAIR_ROWS: 2_000,
    # Maximum matches per row in a regular join. Keys with a higher fan-out are tiled.
    FAN_OUT_ROWS: 16,
    # Maximum entries in a small list, such as the hot keys, to broadcast to executors.
    BROADCAST_ROWS: 100_000,
    # Minimum average rows per file for a partitioned write to skip the shuffle.
    FILE_ROWS: 5_000,
}


def threshold(spark: SparkSession, name: str) -> int:
    """Return the configured value of a threshold, or its default from ``THRESHOLDS``."""
    return int(spark.conf.get(name, str(THRESHOLDS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName("loadaudit").config(map=SESSION_DEFAULTS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=_LOCAL_DEFAULTS)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
