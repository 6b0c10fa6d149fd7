"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unused folder under ``spark.checkpoint.dir``."""
    path = f"{_get_scratch_root(spark)}/tillhouse-{purpose}-{uuid4().hex}"
    scoped_paths = _scoped_scratch_folders.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    *,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, by default in its own session.

    This truncates the lineage. It also gives Spark accurate size statistics, so a downstream join
    broadcasts the result if it is under the broadcast threshold and shuffles it otherwise.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when a query ends, not at garbage collection.

    Intended for queries that write their result, since their shuffle output is never reused.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Save results elsewhere first."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scoped_paths:
            Folder(spark, path).remove()
