"""Spark session configuration tuned for these jobs. The settings do not affect results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark's own default of 10 MB is meant for compressed files, while lookups are measured uncompressed.
DEFAULT_BROADCAST_LIMIT = "64m"
DEFAULT_HOT_KEY_ROWS = "50000"

# Streaming queries keep one state row per key, so store state on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, each partition of each stateful operator allocates its own buffers.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most jobs begin with the same stages, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    # One sketch per region and administration exceeds the default of 128 keys, triggering sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    **STATE_DEFAULTS,
}
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_session_lock = RLock()


def build_session(
    app_name: str = "seatkeeper", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Runtime defaults apply only to config keys that are not already set."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` to config keys that are not set in the session."""
    with _session_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, since none saturates the cluster alone, and return their results.

    Waits for all steps to finish before returning or re-raising the first failure in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is skewed enough to distribute across multiple tasks."""
    return int(spark.conf.get("spark.seatkeeper.hotKeyRows", DEFAULT_HOT_KEY_ROWS))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookups in bytes, or a negative value if broadcasting is disabled."""
    threshold = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT
    )
    threshold = threshold.strip().lower().removesuffix("b")
    if threshold[-1].isdigit():
        return int(threshold)
    return int(threshold[:-1]) * 1024 ** ("kmgtp".index(threshold[-1]) + 1)
