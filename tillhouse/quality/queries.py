"""Entry points that run each data quality check with default settings on a folder of raw tables.

Checks that validate the build first write the tables they need to a scratch database.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import keys, plausibility, profiling, validation
from tillhouse.sources.database import Database
from tillhouse.sources.shop import ShopFolder
from tillhouse.warehouse.star import STAR_TABLES, Star
from tillhouse.warehouse.storage import store_tables


def _stored(spark: SparkSession, data_dir: str, *tables: str) -> Star:
    return store_tables(
        Star.from_folder(spark, data_dir), Database.in_scratch(spark), *tables
    )


def raw_layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, padded and distinct values in each raw column."""
    return profiling.raw_layer_profile(ShopFolder(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that cleaning would silently convert to null."""
    return profiling.unreadable_values(ShopFolder(spark, data_dir))


def product_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products with a null category, weight, length, height or width."""
    products_df = Star.from_folder(spark, data_dir).dim_products
    return profiling.null_profile(
        products_df, "total_products", profiling.PRODUCT_NULL_COLUMNS
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer, product and order keys."""
    return keys.find_star_duplicate_keys(Star.from_folder(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return join keys that have no match in the related table."""
    return keys.orphan_keys(Star.from_folder(spark, data_dir))


def enforce_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tables with valid primary keys, quarantine violations and return each key's verdict."""
    return keys.enforce_primary_keys(
        ShopFolder(spark, data_dir), Database.in_scratch(spark)
    )


def negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with negative revenue."""
    return plausibility.negative_revenue(Star.from_folder(spark, data_dir))


def reversed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with out-of-sequence purchase, approval, carrier or delivery timestamps."""
    return plausibility.reversed_steps(Star.from_folder(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items priced at least ten times above or below their product's median."""
    return plausibility.price_outliers(Star.from_folder(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue across the items, the fact table and the customer reports."""
    return plausibility.revenue_reconciliation(Star.from_folder(spark, data_dir))


def dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the customer and date dimensions."""
    return validation.dimension_sizes(Star.from_folder(spark, data_dir))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the raw orders and the fact table."""
    return validation.count_reconciliation(_stored(spark, data_dir, "fact_orders"))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range covered by the date dimension."""
    return validation.date_range(Star.from_folder(spark, data_dir))


def missing_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders with a null order date."""
    return validation.missing_order_dates(Star.from_folder(spark, data_dir))


def missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders with no match in the customer dimension."""
    return validation.missing_customers(Star.from_folder(spark, data_dir))


def missing_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders with no match in the date dimension."""
    return validation.missing_date_keys(
        _stored(spark, data_dir, "fact_orders", "dim_date")
    )


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all row count, grain, revenue, date and join checks, returning one row per check."""
    return validation.validate(_stored(spark, data_dir, *STAR_TABLES))
