"""Shared report measures. Revenue covers all order statuses, including canceled orders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, ratio


def aggregate_order_measures(
    orders_df: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Return the distinct order count, revenue and average revenue per fact row for each group."""
    return orders_df.groupBy(*group_by).agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("total_revenue").alias("total_revenue"),
        revenue_per_row(2).alias("avg_order_value"),
    )


def aggregate_measures_from_totals(totals_df: DataFrame, *attributes: str) -> DataFrame:
    """Return order count, revenue and average order value from totals by customer attributes.

    Duplicate customer records affect the revenue and the average, but not the order count.
    """
    avg_order_value = ratio(F.col("total_revenue"), F.col("order_rows")).alias(
        "avg_order_value"
    )
    return totals_df.select(
        *attributes, "total_orders", "total_revenue", avg_order_value
    )


def revenue_per_order(scale: int) -> Column:
    """Return revenue per distinct order. Differs from the per-row average only if IDs repeat."""
    return ratio(F.sum("total_revenue"), F.count_distinct("order_id"), scale)


def revenue_per_row(scale: int) -> Column:
    """Return the average revenue per row in a group. Orders without items count as 0."""
    return ratio(F.sum("total_revenue"), F.count("*"), scale)


def grouping_label(dimensions: Mapping[str, str]) -> Column:
    """Build the ``grouped_by`` label for a cube row's grouping set, or 'all' for the grand total."""
    labels_sql = ", ".join(
        f"if(grouping({column}) = 0, '{label}', NULL)"
        for label, column in dimensions.items()
    )
    return F.expr(
        f"coalesce(nullif(concat_ws(',', {labels_sql}), ''), 'all') AS grouped_by"
    )
