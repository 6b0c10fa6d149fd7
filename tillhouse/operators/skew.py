"""Table size estimation and hot key detection for handling data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

# Approximate number of rows a single task can join in seconds.
TASK_ROWS = 250_000
_SAMPLED_PER_CROWD = 50
# Without size statistics, Spark assumes Long.MaxValue and scales it by the projected columns.
_UNKNOWN_SIZE = 2**56


def estimate_size_bytes(rows: DataFrame) -> int | None:
    """Return the optimizer's size estimate without scanning the data, or None if unavailable."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes if size_bytes < _UNKNOWN_SIZE else None


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = estimate_size_bytes(rows)
    return size_bytes is not None and size_bytes <= threshold


def find_hot_keys(rows: DataFrame, key: str, crowd: int) -> DataFrame | None:
    """Return keys estimated by sampling to have at least ``crowd`` rows, or None if none do.

    The ``crowds`` column is each key's row count as a multiple of that threshold. The estimate is
    approximate: use it only to choose an execution plan. Query results must not depend on it.
    """
    fraction = min(1.0, _SAMPLED_PER_CROWD / crowd)
    counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    skew_factor = F.floor(F.col("count") / (crowd * fraction)).alias("crowds")
    hot_keys_df = counts_df.select(key, skew_factor).where("crowds > 0")
    return None if hot_keys_df.isEmpty() else materialize(hot_keys_df)
