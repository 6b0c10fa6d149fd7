"""Entry points that build warehouse tables from a directory of raw tables.

Persisted tables are written to a new database in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.database import Database
from tillhouse.warehouse import modelling
from tillhouse.warehouse.star import Star
from tillhouse.warehouse.storage import store_table


def _build_star_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return store_table(
        Star.from_folder(spark, data_dir), table, Database.in_scratch(spark)
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension: all customer records, with strings trimmed."""
    return _build_star_table(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension: all records, with numbers parsed and blanks set to null."""
    return _build_star_table(spark, data_dir, "dim_products")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension: one row per distinct purchase date."""
    return _build_star_table(spark, data_dir, "dim_date")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact table: cleaned orders with aggregated item measures."""
    return _build_star_table(spark, data_dir, "fact_orders")


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item fact table, so product analysis does not have to parse raw strings."""
    return _build_star_table(spark, data_dir, "fact_order_items")


def order_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and revenue totals for each order ID in the items table."""
    return modelling.aggregate_items_by_order(Star.from_folder(spark, data_dir).items)


def stored_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-order item aggregates to ``item_totals``, overwriting any existing table."""
    return Database.in_scratch(spark).replace(
        "item_totals", order_revenue_rollup(spark, data_dir)
    )


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with the customer's unique ID, city and state."""
    star = Star.from_folder(spark, data_dir)
    return modelling.orders_with_customer(star.fact_orders, star.dim_customers)


def orders_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with the year, month and weekday of purchase."""
    return modelling.orders_with_date(Star.from_folder(spark, data_dir).fact_orders)


def calendar_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return its first 100 rows in date order."""
    database = Database.in_scratch(spark)
    store_table(Star.from_folder(spark, data_dir), "dim_date", database)
    return database.preview("dim_date", order_by="date_key")
