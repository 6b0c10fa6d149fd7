"""Plausibility checks on successfully parsed values."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import seconds_between
from tillhouse.functions.money import money_or_zero, money_sum_or_zero, integer_divide
from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.quality.keys import count_rows_by_key
from tillhouse.schemas import ORDER_TIMESTAMP_COLUMNS
from tillhouse.warehouse.modelling import aggregate_items_by_order
from tillhouse.warehouse.star import Star

ORDER_STEPS = dict(
    zip(("purchase", "approval", "carrier", "delivery"), ORDER_TIMESTAMP_COLUMNS)
)


def negative_revenue(star: Star) -> DataFrame:
    """Return the fact rows of orders with negative total revenue."""
    return star.rare_orders("total_revenue < 0")


def reversed_steps(star: Star) -> DataFrame:
    """Return each pair of order steps whose timestamps are out of sequence."""
    step_pairs = (
        F.struct(
            F.lit(first).alias("first_step"),
            F.lit(second).alias("second_step"),
            integer_divide(
                seconds_between(ORDER_STEPS[second], ORDER_STEPS[first]), 60
            ).alias("minutes_reversed"),
        )
        for first, second in combinations(ORDER_STEPS, 2)
    )
    step_pairs_df = star.orders.select("order_id", F.inline(F.array(*step_pairs)))
    return step_pairs_df.where(F.col("minutes_reversed") > 0)


def price_outliers(star: Star, factor: int = 10, min_sales: int = 5) -> DataFrame:
    """Return items priced at least ``factor`` times above or below their product's exact median.

    Excludes refunds, free items and products with fewer than ``min_sales`` priced items.
    """
    price = F.col("price")
    median = F.col("median_price")
    priced_df = star.items.where(is_not_blank("product_id") & (price > 0))
    medians_df = exact_quantiles(priced_df, "product_id", "price", {"median_price": 50})
    return (
        lookup(
            priced_df,
            medians_df.where(F.col("group_size") >= min_sales),
            "product_id",
            "inner",
        )
        .where((price >= median * factor) | (price * factor <= median))
        .select("order_id", "product_id", "price", "median_price")
    )


def revenue_reconciliation(star: Star) -> DataFrame:
    """Return one row reconciling item amounts with the revenue in the customer reports.

    ``item_amounts - incomplete_items - orphan_items + repeated_orders = fact_revenue``, and
    ``fact_revenue + repeated_customers = customer_report_revenue``.
    """
    row_counts_df = (
        lookup(
            star.orders,
            count_rows_by_key(star.dim_customers, "customer_id"),
            "customer_id",
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("in_fact"),
            F.sum(F.coalesce("row_count", F.lit(1))).alias("in_reports"),
        )
    )
    orders_df = aggregate_items_by_order(star.items).join(
        row_counts_df, "order_id", "left"
    )
    item_amounts = money_or_zero("product_revenue") + money_or_zero("freight_revenue")
    revenue = money_or_zero("total_revenue")
    fact_count = F.col("in_fact")
    report_count = F.col("in_reports")
    return orders_df.agg(
        money_sum_or_zero(item_amounts).alias("item_amounts"),
        money_sum_or_zero(item_amounts - revenue).alias("incomplete_items"),
        money_sum_or_zero(F.when(fact_count.isNull(), revenue)).alias("orphan_items"),
        money_sum_or_zero(revenue * (fact_count - 1)).alias("repeated_orders"),
        money_sum_or_zero(revenue * fact_count).alias("fact_revenue"),
        money_sum_or_zero(revenue * (report_count - fact_count)).alias(
            "repeated_customers"
        ),
        money_sum_or_zero(revenue * report_count).alias("customer_report_revenue"),
    )
