"""Sales and delivery seasonality queries. Sales queries group undated orders under null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_fields
from tillhouse.reports.delivery import with_delivery_dates
from tillhouse.reports.measures import aggregate_order_measures
from tillhouse.reports.trends import aggregate_revenue_by_calendar
from tillhouse.warehouse.star import Star


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by calendar year."""
    return aggregate_revenue_by_calendar(Star.from_folder(spark, data_dir), "year")


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year and quarter."""
    return aggregate_revenue_by_calendar(
        Star.from_folder(spark, data_dir), "year", "quarter"
    )


def revenue_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month across all years to show seasonality."""
    return aggregate_revenue_by_calendar(Star.from_folder(spark, data_dir), "month")


def revenue_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of month to show any payday effect."""
    return aggregate_revenue_by_calendar(Star.from_folder(spark, data_dir), "day")


def revenue_through_the_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year and day of week (1 = Sunday, 7 = Saturday)."""
    return aggregate_revenue_by_calendar(
        Star.from_folder(spark, data_dir), "year", "day_of_week"
    )


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by hour of day."""
    hour = F.hour("order_purchase_timestamp").alias("hour")
    return aggregate_order_measures(
        Star.from_folder(spark, data_dir).fact_orders, hour
    ).orderBy("hour")


def _count_deliveries_by(star: Star, *group_cols: Column | str) -> DataFrame:
    delivered_df = with_delivery_dates(star.orders).dropna(subset="delivered_on")
    return delivered_df.groupBy(*group_cols).agg(
        F.count("*").alias("deliveries"),
        F.count_if("was_late").alias("late_deliveries"),
    )


def deliveries_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late deliveries by delivery date."""
    return _count_deliveries_by(Star.from_folder(spark, data_dir), "delivered_on")


def deliveries_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late deliveries by month of year."""
    month_cols = calendar_fields("delivered_on", "month_name")
    return _count_deliveries_by(Star.from_folder(spark, data_dir), *month_cols)


def deliveries_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late deliveries by day of week."""
    weekday_cols = calendar_fields("delivered_on", "day_name")
    return _count_deliveries_by(Star.from_folder(spark, data_dir), *weekday_cols)
