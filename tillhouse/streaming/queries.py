"""Run each streaming job on a folder's available feed files, storing its output in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.shop import ShopFolder
from tillhouse.streaming import jobs


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated order messages, with invalid ones flagged as quarantined."""
    job = jobs.feed_landing(
        ShopFolder(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.catch_up()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status, handling out-of-order messages."""
    job = jobs.order_status(
        ShopFolder(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.catch_up()


def stream_unapproved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each new order that made no progress within 48 hours."""
    job = jobs.stalled_orders(
        ShopFolder(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.catch_up()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue per hour, including late-arriving items."""
    job = jobs.hourly_revenue(
        ShopFolder(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.catch_up()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 categories by revenue."""
    job = jobs.category_revenue(
        ShopFolder(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.catch_up()


def stream_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order's item count and revenue within six hours of its creation."""
    job = jobs.order_revenue(
        ShopFolder(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.catch_up()


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, last purchase date and repeat status per customer in the order feed."""
    job = jobs.customer_activity(
        ShopFolder(spark, data_dir), new_scratch_path(spark, "stream")
    )
    return job.catch_up()
