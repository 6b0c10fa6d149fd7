"""Drill-down queries on individual orders and order distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, percentage
from tillhouse.operators.ranking import top_n
from tillhouse.quality.plausibility import ORDER_STEPS
from tillhouse.reports.customers import HIGH_VALUE_THRESHOLD, value_segment
from tillhouse.reports.delivery import with_delivery_dates
from tillhouse.reports.measures import aggregate_order_measures
from tillhouse.schemas import ORDER_TIMESTAMP_COLUMNS
from tillhouse.warehouse.modelling import STATUS_DELIVERED
from tillhouse.warehouse.star import Star

_ORDER_SUMMARY_COLUMNS = ("order_id", "customer_id", "order_status", "order_date")


def order_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's revenue breakdown and the unbilled amount from incomplete items."""
    return Star.from_folder(spark, data_dir).fact_orders.selectExpr(
        "order_id",
        "product_revenue AS goods",
        "freight_revenue AS freight",
        "total_revenue AS billed",
        "CAST(product_revenue + freight_revenue - total_revenue AS DECIMAL(18, 2)) AS unbilled",
    )


def order_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five parsed timestamps for each order."""
    return Star.from_folder(spark, data_dir).orders.select(
        "order_id", *ORDER_TIMESTAMP_COLUMNS
    )


def order_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's age in days, relative to the latest order date."""
    star = Star.from_folder(spark, data_dir)
    age_days = F.datediff(star.latest_order_date(), "order_date")
    return star.orders.select("order_id", "order_status", age_days.alias("age_days"))


def orders_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders sorted by ascending order date, nulls first."""
    orders_df = Star.from_folder(spark, data_dir).orders
    return orders_df.select(*_ORDER_SUMMARY_COLUMNS).orderBy("order_date", "order_id")


def largest_orders(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` orders by revenue."""
    fact_df = Star.from_folder(spark, data_dir).fact_orders
    order_totals_df = fact_df.select("order_id", "total_items", "total_revenue")
    return top_n(order_totals_df, n, F.desc("total_revenue"), "order_id")


def high_value_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders whose revenue meets the high-value customer threshold."""
    fact_df = Star.from_folder(spark, data_dir).fact_orders
    is_high_value_delivery = (F.col("order_status") == STATUS_DELIVERED) & (
        F.col("total_revenue") >= HIGH_VALUE_THRESHOLD
    )
    return fact_df.where(is_high_value_delivery).select(
        *_ORDER_SUMMARY_COLUMNS, "total_revenue"
    )


def orders_with_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a carrier handoff timestamp but no delivery timestamp."""
    orders_df = Star.from_folder(spark, data_dir).orders
    is_shipped = F.isnotnull("order_delivered_carrier_date")
    return orders_df.where(
        is_shipped & F.isnull("order_delivered_customer_date")
    ).select(*_ORDER_SUMMARY_COLUMNS)


def freight_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight as a percentage of each order's revenue, or null if it has no revenue."""
    freight_pct = percentage(F.col("freight_revenue"), F.col("total_revenue"))
    fact_df = Star.from_folder(spark, data_dir).fact_orders
    return fact_df.select("order_id", freight_pct.alias("freight_pct"))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's promised and actual delivery lead time in days."""
    return with_delivery_dates(Star.from_folder(spark, data_dir).orders).select(
        "order_id",
        F.datediff("promised_on", "order_date").alias("promised_days"),
        F.datediff("delivered_on", "order_date").alias("actual_days"),
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row counting the orders that reached each step from purchase to delivery."""
    step_counts = (
        F.sum(F.isnotnull(timestamp_col).cast("long")).alias(f"reached_{step}")
        for step, timestamp_col in ORDER_STEPS.items()
    )
    return Star.from_folder(spark, data_dir).orders.agg(*step_counts)


def orders_by_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by order value band (high, medium or low)."""
    value_band = value_segment(F.col("total_revenue")).alias("value_band")
    return aggregate_order_measures(
        Star.from_folder(spark, data_dir).fact_orders, value_band
    )


def freight_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum freight revenue by order status."""
    fact_df = Star.from_folder(spark, data_dir).fact_orders
    return fact_df.groupBy("order_status").agg(
        money_sum("freight_revenue").alias("freight_revenue")
    )


def purchase_period_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order date per status, to help identify stalled orders."""
    orders_df = Star.from_folder(spark, data_dir).orders
    return orders_df.groupBy("order_status").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
