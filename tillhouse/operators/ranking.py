"""Top-n selection, overall and within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 256


def top_n(df: DataFrame, n: int | None, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order, or all rows if ``n`` is None."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if n is None else sorted_df.limit(n)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Rows are ranked within salt buckets first, then each bucket's top ``n`` are ranked per group. In
    the second stage, no task sees more than a small multiple of ``n`` rows per group, regardless
    of group size. The default salt is derived from the partition ID, which suits a few large
    groups. With many small groups, pass a ``salt_col`` that splits only the large ones.
    """

    def keep_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).where(
            F.col(rank_col) <= n
        )

    salted_df = df.withColumn(
        "_heat", F.col(salt_col) if salt_col else F.spark_partition_id() % _SALT_BUCKETS
    )
    return keep_top_n(
        keep_top_n(salted_df, *group_by, "_heat").drop("_heat", rank_col), *group_by
    )
