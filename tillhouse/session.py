"""Spark session configuration and a helper for running independent writes concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if this adds a shuffle for the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing text costs far more than opening a file, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Message ids are retained indefinitely, so keep streaming state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTUP_SETTINGS = {
    # Recording a Python call site for every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs exceed Spark's default codegen cache size of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for any unset session settings. The defaults never affect query results."""
    context = spark.sparkContext
    defaults = dict(DEFAULT_SETTINGS)
    if context.master.partition("[")[0] == "local":
        # A stream opens a state store per shuffle partition, and 200 are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Let Python workers import the package from the driver's path, even if it is not installed.
    context.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[1]))
    return spark


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small jobs use cores left idle by large ones.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
