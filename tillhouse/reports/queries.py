"""Entry points that run each report with default parameters on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    changes,
    customers,
    delivery,
    loyalty,
    products,
    revenue,
    trends,
)
from tillhouse.warehouse.star import Star


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue, average order value and order date range."""
    return revenue.business_overview(Star.from_folder(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business overview with average revenue per distinct order and per row."""
    return revenue.executive_summary(Star.from_folder(spark, data_dir))


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, freight and total revenue."""
    return revenue.revenue_totals(Star.from_folder(spark, data_dir))


def aov_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value of all orders, to five decimal places."""
    return revenue.aov_overall(Star.from_folder(spark, data_dir))


def aov_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value of delivered orders, to five decimal places."""
    return revenue.aov_delivered(Star.from_folder(spark, data_dir))


def aov_overall_and_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value of all orders and of delivered orders in one row."""
    return revenue.aov_overall_and_delivered(Star.from_folder(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue and average order value per status."""
    return revenue.revenue_by_status(Star.from_folder(spark, data_dir))


def aov_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per status, to eight decimal places."""
    return revenue.aov_by_status(Star.from_folder(spark, data_dir))


def delivered_vs_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivered orders with all other orders."""
    return revenue.delivered_vs_other(Star.from_folder(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer states by revenue."""
    return revenue.revenue_by_state(Star.from_folder(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city, ignoring case and accents in city names."""
    return revenue.revenue_by_city(Star.from_folder(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue and average order value per month."""
    return trends.monthly_revenue(Star.from_folder(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by revenue."""
    return trends.revenue_by_weekday(Star.from_folder(spark, data_dir))


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders and revenue by month, quarter and year, with a grand total."""
    return trends.revenue_calendar_rollup(Star.from_folder(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth, and each month's revenue rank."""
    return trends.monthly_revenue_growth(Star.from_folder(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with a moving average and a running total."""
    return trends.daily_revenue_trend(Star.from_folder(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by product revenue."""
    return products.top_categories(Star.from_folder(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue in each category."""
    return products.top_products_per_category(Star.from_folder(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by revenue."""
    return customers.top_customers(Star.from_folder(spark, data_dir))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of customers who ordered more than once."""
    return customers.repeat_customer_rate(Star.from_folder(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-time and repeat customers."""
    return customers.customer_retention(Star.from_folder(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) for the top 20 customers by spend."""
    return customers.customer_rfm(Star.from_folder(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 customers by spend, labelled High, Medium or Low Value."""
    return customers.customer_segments(Star.from_folder(spark, data_dir))


def customer_segments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and revenue per state and value segment."""
    return customers.customer_segments_by_state(Star.from_folder(spark, data_dir))


def rfm_named_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM quintile scores and marketing segment."""
    return loyalty.rfm_named_segments(Star.from_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly cohort's retention rate by months since first purchase."""
    return loyalty.cohort_retention(Star.from_folder(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders, with days since the previous order and cumulative spend."""
    return loyalty.customer_order_sequence(Star.from_folder(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and cumulative revenue share per customer spend decile."""
    return loyalty.customer_concentration(Star.from_folder(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and late delivery counts per state and month."""
    return delivery.delivery_performance(Star.from_folder(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day."""
    return delivery.open_order_backlog(Star.from_folder(spark, data_dir))


def revenue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly revenue change into volume, price and gained/lost products."""
    return changes.revenue_changes(Star.from_folder(spark, data_dir))
