"""Customer reports: top customers, repeat buyers and value segments.

Customers are identified by ``customer_unique_id``. Null IDs are grouped as one customer and blank
IDs as another, so that these reports reconcile with total revenue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, percentage
from tillhouse.operators.ranking import top_n
from tillhouse.reports.measures import aggregate_measures_from_totals
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.warehouse.attribution import aggregate_by_customer_attributes
from tillhouse.warehouse.star import Star

# Minimum spend (inclusive) for the high-value and medium-value segments.
HIGH_VALUE_THRESHOLD = 1000
MEDIUM_VALUE_THRESHOLD = 500


def customer_type(order_count: Column) -> Column:
    """Label a customer as one-time or repeat based on their distinct order count."""
    return F.when(order_count == 1, "One-time Customer").otherwise("Repeat Customer")


def value_segment(
    spend: Column,
    high: float = HIGH_VALUE_THRESHOLD,
    medium: float = MEDIUM_VALUE_THRESHOLD,
) -> Column:
    """Return the value segment for a customer's spend."""
    return (
        F.when(spend >= high, "High Value")
        .when(spend >= medium, "Medium Value")
        .otherwise("Low Value")
    )


def rfm(star: Star) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) for each customer."""
    return star.customer_totals.select(
        CUSTOMER_UNIQUE_ID,
        "last_order_date",
        F.datediff(star.latest_order_date(), "last_order_date").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
    )


def top_customers(star: Star, n: int | None = 20) -> DataFrame:
    """Return the top ``n`` customers by revenue."""
    top_customers_df = top_n(
        star.customer_totals, n, F.desc("total_revenue"), CUSTOMER_UNIQUE_ID
    )
    return aggregate_measures_from_totals(top_customers_df, CUSTOMER_UNIQUE_ID)


def repeat_customer_rate(star: Star) -> DataFrame:
    """Return the number of repeat customers and their percentage of all customers with orders."""
    repeat_count = F.sum((F.col("total_orders") > 1).cast("long"))
    return star.customer_order_counts.agg(
        F.count("*").alias("total_customers"),
        repeat_count.alias("repeat_customers"),
        percentage(repeat_count, F.count("*"))
        .cast("decimal(5,2)")
        .alias("repeat_customer_rate_pct"),
    )


def customer_retention(star: Star) -> DataFrame:
    """Count one-time and repeat customers."""
    label = customer_type(F.col("total_orders")).alias("customer_type")
    return star.customer_order_counts.groupBy(label).agg(
        F.count("*").alias("total_customers")
    )


def customer_rfm(star: Star, n: int | None = 20) -> DataFrame:
    """Return RFM measures for the top ``n`` customers by spend."""
    return top_n(rfm(star), n, F.desc("monetary"), CUSTOMER_UNIQUE_ID)


def customer_segments(
    star: Star,
    high: float = HIGH_VALUE_THRESHOLD,
    medium: float = MEDIUM_VALUE_THRESHOLD,
    n: int | None = 50,
) -> DataFrame:
    """Return the top ``n`` customers by spend with their value segments."""
    segment = value_segment(F.col("monetary"), high, medium)
    return (
        customer_rfm(star, n)
        .drop("last_order_date")
        .withColumn("customer_segment", segment)
    )


def customer_segments_by_state(
    star: Star,
    high: float = HIGH_VALUE_THRESHOLD,
    medium: float = MEDIUM_VALUE_THRESHOLD,
) -> DataFrame:
    """Aggregate customers and revenue by state and segment. Segments use spend across all states."""
    customer_state_df = aggregate_by_customer_attributes(
        star.fact_orders, star.dim_customers, CUSTOMER_UNIQUE_ID, "customer_state"
    )
    # Each customer's window partition has one row per state, regardless of their order count.
    total_spend = F.sum("total_revenue").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    return (
        customer_state_df.withColumn(
            "customer_segment", value_segment(total_spend, high, medium)
        )
        .groupBy("customer_state", "customer_segment")
        .agg(
            F.count("*").alias("total_customers"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )
