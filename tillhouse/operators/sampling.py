"""Deterministic stratified sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import top_n_per_group


def sample_per_group(
    df: DataFrame, group_by: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows per group uniformly without replacement, keeping smaller groups whole.

    Each row is assigned a random arrival time and the earliest ``n`` are selected. Times derive
    from a hash of the row and the seed, so partitioning, row order and task retries do not affect
    the sample. Duplicate rows need distinct times: the k-th of ``c`` duplicates has an exponential
    interarrival time with rate ``c - k + 1``, and only the first ``n`` can be selected.
    """
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = (*df.columns, *map(F.isnull, df.columns))
    hashed_df = distinct_df.withColumn("_hash", F.xxhash64(F.lit(seed), *hash_inputs))
    exploded_df = hashed_df.selectExpr(
        "*", f"explode(sequence(1, least(_copies, {n:d}))) AS _copy"
    )

    def draw_interarrival_time(copy_index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("_hash", copy_index), 11) + 1
        ) / 2.0**53
        return -F.ln(uniform) / (F.col("_copies") - copy_index + 1)

    arrival_time = F.aggregate(
        F.sequence(F.lit(1), "_copy"),
        F.lit(0.0),
        lambda acc, k: acc + draw_interarrival_time(k),
    )
    arrivals_df = exploded_df.withColumn("_arrival", arrival_time)
    return top_n_per_group(
        arrivals_df, group_by, ["_arrival", "_hash"], n, "_place"
    ).select(*df.columns)
