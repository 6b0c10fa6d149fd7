"""Revenue reports: overall, by order status and by customer location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, ratio
from tillhouse.functions.text import normalize_text
from tillhouse.reports.measures import (
    aggregate_measures_from_totals,
    revenue_per_order,
    revenue_per_row,
)
from tillhouse.warehouse.attribution import aggregate_by_customer_attributes
from tillhouse.warehouse.modelling import STATUS_DELIVERED
from tillhouse.warehouse.star import Star


def executive_summary(star: Star) -> DataFrame:
    """Return one row with order count, revenue, revenue per order and per row, and date range."""
    return star.fact_orders.agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum("total_revenue").alias("total_revenue"),
        revenue_per_order(2).alias("aov"),
        revenue_per_row(2).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def business_overview(star: Star) -> DataFrame:
    """Return the executive summary with revenue per distinct order as its only average."""
    return executive_summary(star).drop("avg_order_value")


def revenue_totals(star: Star) -> DataFrame:
    """Return product, freight and total revenue. Product plus freight may not equal the total."""
    return star.fact_orders.agg(
        money_sum("product_revenue").alias("total_product_revenue"),
        money_sum("freight_revenue").alias("total_freight_revenue"),
        money_sum("total_revenue").alias("total_revenue"),
    )


def aov_overall(star: Star, places: int = 5) -> DataFrame:
    """Return the average order value (AOV), defined as revenue per distinct order."""
    return star.fact_orders.agg(revenue_per_order(places).alias("aov"))


def aov_delivered(
    star: Star, status: str = STATUS_DELIVERED, places: int = 5
) -> DataFrame:
    """Return the AOV of orders with the given status, or null if there are none."""
    delivered = star.fact_orders.where(F.col("order_status") == status)
    return delivered.agg(revenue_per_order(places).alias("delivered_aov"))


def aov_overall_and_delivered(
    star: Star, status: str = STATUS_DELIVERED, places: int = 5
) -> DataFrame:
    """Compute overall and delivered AOV in a single pass.

    Nearly all orders are delivered, so extra decimal places are needed to distinguish the two.
    """
    revenue = F.col("total_revenue")
    order_totals = star.fact_orders.groupBy("order_id").agg(
        F.sum(revenue).alias("aov"),
        F.sum(F.when(F.col("order_status") == status, revenue)).alias("delivered_aov"),
    )
    has_order_id = F.col("order_id").isNotNull()
    return order_totals.agg(
        *(
            ratio(
                F.sum(name), F.count_if(has_order_id & F.col(name).isNotNull()), places
            ).alias(name)
            for name in ("aov", "delivered_aov")
        )
    )


def _aggregate_status_measures(
    star: Star, group_key: Column | str, places: int
) -> DataFrame:
    return star.fact_orders.groupBy(group_key).agg(
        F.count("*").alias("total_orders"),
        money_sum("total_revenue").alias("total_revenue"),
        revenue_per_row(places).alias("avg_order_value"),
    )


def revenue_by_status(star: Star, places: int = 5) -> DataFrame:
    """Return row count, revenue and average revenue per status, most frequent status first."""
    return _aggregate_status_measures(star, "order_status", places).orderBy(
        F.desc("total_orders"), "order_status"
    )


def aov_by_status(star: Star, places: int = 8) -> DataFrame:
    """Return average revenue per status, with enough precision to distinguish close values."""
    return revenue_by_status(star, places).drop("total_revenue")


def delivered_vs_other(
    star: Star, status: str = STATUS_DELIVERED, places: int = 5
) -> DataFrame:
    """Compare orders in the given status with all others, including those with a null status."""
    status_group = F.when(F.col("order_status") == status, status).otherwise(
        f"not_{status}"
    )
    return _aggregate_status_measures(star, status_group.alias("status_group"), places)


def revenue_by_state(star: Star) -> DataFrame:
    """Rank customer states by revenue. Orders with no matching customer have a null state."""
    totals = aggregate_by_customer_attributes(
        star.fact_orders, star.dim_customers, "customer_state"
    )
    return aggregate_measures_from_totals(totals, "customer_state").orderBy(
        F.desc("total_revenue"), "customer_state"
    )


def revenue_by_city(star: Star) -> DataFrame:
    """Return revenue per city, normalizing case and accents in state and city names."""
    customer_locations = star.dim_customers.select(
        "customer_id",
        normalize_text("customer_state").alias("state_key"),
        normalize_text("customer_city").alias("city_key"),
    )
    totals = aggregate_by_customer_attributes(
        star.fact_orders, customer_locations, "state_key", "city_key"
    )
    return aggregate_measures_from_totals(totals, "state_key", "city_key")
