"""Entry points that train and evaluate each model on a directory of raw tables.

Evaluation metrics are logged and written to a table in a new scratch database.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import clusters
from tillhouse.models.backtests import BACKTESTS
from tillhouse.sources.database import Database
from tillhouse.warehouse.star import Star


def _run_backtest(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    return BACKTESTS[model_name](Star.from_folder(spark, data_dir)).reported(
        Database.in_scratch(spark)
    )


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and spend."""
    return clusters.rfm_clusters(Star.from_folder(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers will order again within 180 days."""
    return _run_backtest(spark, data_dir, "repeat_purchase")


def customer_future_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend over the next 180 days."""
    return _run_backtest(spark, data_dir, "future_value")


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which orders will arrive after their promised delivery date."""
    return _run_backtest(spark, data_dir, "late_delivery")


def freight_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing freight values for order items."""
    return _run_backtest(spark, data_dir, "freight")


def category_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product categories."""
    return _run_backtest(spark, data_dir, "categories")


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's daily revenue four weeks ahead."""
    return _run_backtest(spark, data_dir, "daily_revenue")
