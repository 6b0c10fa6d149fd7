"""Entry points that initialize each load from raw tables and apply its feeds in scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import products
from tillhouse.incremental.dimensions import CustomerLoad
from tillhouse.incremental.orders import FactLoad
from tillhouse.incremental.restatement import MonthlyRevenue
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.shop import ShopFolder
from tillhouse.warehouse.star import Star

# Each batch scans the stored table once, so process a backlog in a small number of batches.
BACKLOG_BATCHES = 2


def _load_orders(spark: SparkSession, data_dir: str) -> FactLoad:
    shop = ShopFolder(spark, data_dir)
    path = new_scratch_path(spark, "orders")
    load = FactLoad(Star(shop), shop["order_feed"], shop["item_feed"], path)
    return load.catch_up(max_batches=BACKLOG_BATCHES)


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after merging updates, deletes and late-arriving items."""
    return _load_orders(spark, data_dir).fact_orders()


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly metrics before and after the incremental loads, flagging restated months."""
    monthly_revenue = MonthlyRevenue(
        _load_orders(spark, data_dir), new_scratch_path(spark, "months")
    )
    monthly_revenue.update()
    return monthly_revenue.restatement()


def dim_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after upserting new, late-arriving and corrected records."""
    shop = ShopFolder(spark, data_dir)
    path = new_scratch_path(spark, "customers")
    load = CustomerLoad(Star(shop), shop["customer_feed"], path)
    return load.catch_up(max_batches=BACKLOG_BATCHES).dim_customers()


def dim_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each product's category versions with their validity intervals."""
    shop = ShopFolder(spark, data_dir)
    path = new_scratch_path(spark, "products")
    load = products.ProductHistoryLoad(Star(shop), shop["product_feed"], path)
    return load.catch_up(max_batches=BACKLOG_BATCHES).history()


def category_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new sales by product category at the time of sale and current category."""
    shop = ShopFolder(spark, data_dir)
    return products.category_revenue_as_sold(
        Star(shop), shop["product_feed"], shop["item_feed"]
    )
