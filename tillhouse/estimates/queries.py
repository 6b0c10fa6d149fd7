"""Entry points that run each estimate with default settings on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.estimates import audience, best_sellers, order_values
from tillhouse.sources.database import Database
from tillhouse.warehouse.star import Star


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a buyer sketch per month and state, and estimate all subtotals from the sketches."""
    sketches = audience.buyer_sketches(Star.from_folder(spark, data_dir))
    return audience.estimate_buyer_counts(
        Database.in_scratch(spark).replace("buyer_sketches", sketches)
    )


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over the trailing 30, 90 and 365 days for each date."""
    return audience.estimate_rolling_buyers(Star.from_folder(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value quantiles for each state."""
    return order_values.quantiles_by_state(Star.from_folder(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 0.5% of units sold."""
    return best_sellers.find_best_sellers(Star.from_folder(spark, data_dir).items)


def sampled_aov_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an audit sample of 1,000 orders per status and estimate average order value from it."""
    star = Star.from_folder(spark, data_dir)
    sample = Database.in_scratch(spark).replace(
        "audit_sample", order_values.audit_sample(star)
    )
    return order_values.sampled_aov(star, sample)
