"""Exact quantiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.running import with_running_columns


def quantile_of_histogram(
    value_col: str, cumulative_col: str, size_col: str, percent: int
) -> Column:
    """Return the smallest value whose cumulative count is at least ``percent``% of ``size_col``."""
    return F.min(
        F.when(
            F.col(cumulative_col) * 100 >= F.col(size_col) * percent, F.col(value_col)
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_by: str,
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str = "1",
) -> DataFrame:
    """Return each group's ``group_size`` n and the values at positions ``n * percent / 100``.

    Positions are 1-based and rounded up. Group and value must not be null. Spark's exact percentile
    holds a group's values in one task's memory, so this uses a cumulative histogram instead.
    ``weight`` is a SQL expression giving each row's frequency.
    """
    histogram = df.groupBy(group_by, value_col).agg(F.expr(f"sum({weight}) AS _rows"))
    cumulative = with_running_columns(
        histogram, [group_by], [value_col], totals={"_reached": F.col("_rows")}
    )
    group_sizes = cumulative.groupBy(group_by).agg(F.sum("_rows").alias("group_size"))
    return (
        lookup(cumulative, group_sizes, group_by, "inner")
        .groupBy(group_by, "group_size")
        .agg(
            *(
                quantile_of_histogram(
                    value_col, "_reached", "group_size", percent
                ).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
