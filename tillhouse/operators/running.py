"""Skew-resistant running totals and previous-value lookups for groups of any size.

A window function sorts each group in a single task. To avoid that, rows are range-partitioned
evenly on the global sort order, the window is evaluated within each partition, and each group's
state at the end of a partition is carried over to the next.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import materialize


def with_running_columns(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running-total and previous-value columns within each group.

    Args:
        rows: Input DataFrame. Rows with the same group and sort key land in one partition, so
            pre-aggregate large numbers of ties.
        group_by: Grouping columns. If empty, the whole table is one group.
        order_by: Sort order within each group.
        totals: Output column names mapped to non-null expressions. Each column holds the
            cumulative sum up to and including the current row.
        previous: Output column names mapped to expressions. Each column holds the last non-null
            value before the current row.
    """
    totals, previous = totals or {}, previous or {}
    partition_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    cumulative = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    partitioned_df = materialize(
        rows.repartitionByRange(*group_by, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .select(
            "*",
            F.row_number().over(partition_window).alias("_position"),
            *(
                F.sum(value).over(cumulative).alias(name)
                for name, value in totals.items()
            ),
            *(
                F.last(value, True).over(preceding).alias(name)
                for name, value in previous.items()
            ),
        )
    )

    group_key = F.struct(F.lit(0).alias("_all"), *group_by)
    end_state = F.struct(
        group_key.alias("_group"),
        "_position",
        *totals,
        *(
            F.coalesce(value, F.col(name)).alias(name)
            for name, value in previous.items()
        ),
    )
    last_rows_df = partitioned_df.groupBy("_slice").agg(F.max(end_state).alias("last"))
    carry_df = _compute_carry_state(
        last_rows_df.select("_slice", "last.*"), list(totals), list(previous)
    )

    # The carry state has only one row per shuffle partition, so it is safe to broadcast.
    join_condition = (F.col("_slice") == F.col("_next_slice")) & (
        group_key == F.col("_group")
    )
    return partitioned_df.join(F.broadcast(carry_df), join_condition, "left").select(
        *rows.columns,
        *(
            (F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))).alias(name)
            for name in totals
        ),
        *(F.coalesce(name, f"_carried.{name}").alias(name) for name in previous),
    )


def _compute_carry_state(
    last_rows_df: DataFrame, totals: list[str], previous: list[str]
) -> DataFrame:
    """Compute the group state to carry from each partition's last row into the next partition."""
    group_window = Window.partitionBy("_group").orderBy("_slice")
    global_window = Window.partitionBy("_group._all").orderBy("_slice")
    boundaries_df = last_rows_df.coalesce(1).withColumn(
        "_next_slice", F.lead("_slice").over(global_window)
    )
    return boundaries_df.select(
        "_group",
        "_next_slice",
        F.struct(
            *(F.sum(name).over(group_window).alias(name) for name in totals),
            *(F.last(name, True).over(group_window).alias(name) for name in previous),
        ).alias("_carried"),
    )


def join_as_of(
    rows: DataFrame, versions_df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the latest version of each row's key at or before its ``time_col``.

    ``versions_df`` must have at most one row per key and time; a null time means valid from the
    start. Rows and versions are sorted into one timeline to avoid comparing each row with every
    version.
    """
    changes_df = versions_df.select(
        key, time_col, F.struct(value_col).alias("_version"), F.lit(0).alias("_turn")
    )
    timeline_df = union_all([changes_df, rows.withColumn("_turn", F.lit(1))])
    filled_df = with_running_columns(
        timeline_df, [key], [time_col, "_turn"], previous={"_latest": F.col("_version")}
    )
    return filled_df.where("_turn = 1").select(*rows.columns, f"_latest.{value_col}")
