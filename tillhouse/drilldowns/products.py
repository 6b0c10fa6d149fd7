"""Drill-down queries on products and order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY, money_or_zero, money_sum, ratio
from tillhouse.operators.joins import join_left, lookup
from tillhouse.schemas import (
    CATEGORY_COLUMN,
    PRODUCT_COUNT_COLUMNS,
    PRODUCT_SIZE_COLUMNS,
)
from tillhouse.warehouse.modelling import item_revenue, aggregate_items_by_order
from tillhouse.warehouse.star import Star


def _aggregate_product_sales(star: Star) -> DataFrame:
    return star.items.groupBy("product_id").agg(
        F.count("*").alias("units"), money_sum("price").alias("product_revenue")
    )


def listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name length, description length and photo count."""
    return Star.from_folder(spark, data_dir).dim_products.select(
        "product_id", *PRODUCT_COUNT_COLUMNS
    )


def parcel_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's weight and dimensions."""
    return Star.from_folder(spark, data_dir).dim_products.select(
        "product_id", *PRODUCT_SIZE_COLUMNS
    )


def catalogue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product records by category, grouping blank and missing categories under null."""
    products_df = Star.from_folder(spark, data_dir).dim_products
    return products_df.groupBy(CATEGORY_COLUMN).agg(F.count("*").alias("products"))


def products_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product record with its units sold and revenue, both null if unsold."""
    star = Star.from_folder(spark, data_dir)
    products_df = star.dim_products.select("product_id", CATEGORY_COLUMN)
    return lookup(products_df, _aggregate_product_sales(star), "product_id")


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product records with no matching order items."""
    star = Star.from_folder(spark, data_dir)
    products_df = star.dim_products.select("product_id", CATEGORY_COLUMN)
    return lookup(
        products_df,
        star.items.select("product_id").distinct(),
        "product_id",
        "left_anti",
    )


def products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sold products, sorted by units sold in descending order."""
    return _aggregate_product_sales(Star.from_folder(spark, data_dir)).orderBy(
        F.desc("units"), "product_id"
    )


def average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average item price, ignoring null prices."""
    average_price = ratio(F.sum("price"), F.count("price")).alias("average_price")
    return (
        Star.from_folder(spark, data_dir).items.groupBy("product_id").agg(average_price)
    )


def repriced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum price of each product sold at more than one price."""
    return spark.sql(
        """
        WITH price_ranges AS (
            SELECT product_id, min(price) AS lowest_price, max(price) AS highest_price
            FROM {items} GROUP BY product_id)
        SELECT * FROM price_ranges WHERE lowest_price < highest_price
        """,
        items=Star.from_folder(spark, data_dir).items,
    )


def price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units sold by price, with prices rounded to the nearest integer."""
    price_point = F.round("price").cast("long").alias("price_point")
    items_df = Star.from_folder(spark, data_dir).items
    return items_df.groupBy(price_point).agg(F.count("*").alias("units"))


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of unit, price and freight totals, including orphaned items."""
    return Star.from_folder(spark, data_dir).items.agg(
        F.count("*").alias("units"),
        money_sum("price").alias("product_revenue"),
        money_sum("freight_value").alias("freight_revenue"),
    )


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order IDs and sum their revenue by number of items per order."""
    baskets_df = aggregate_items_by_order(Star.from_folder(spark, data_dir).items)
    return baskets_df.groupBy("total_items").agg(
        F.count("*").alias("baskets"), money_sum("total_revenue").alias("total_revenue")
    )


def items_with_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order items enriched with product weight."""
    star = Star.from_folder(spark, data_dir)
    weights_df = star.dim_products.selectExpr(
        "product_id AS catalogue_id", "product_weight_g"
    )
    raw_items_df = star.raw["raw_order_items"].withColumn(
        "catalogue_id", F.trim("product_id")
    )
    return join_left(raw_items_df, weights_df, "catalogue_id").drop("catalogue_id")


def item_charges_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price plus freight in integer cents, as used by payment systems."""
    charge_cents = (item_revenue() * 100).cast("long").alias("charge_cents")
    return Star.from_folder(spark, data_dir).items.select(
        "order_id", "product_id", charge_cents
    )


def known_item_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price plus freight, coalescing nulls to 0 so every item has a charge."""
    known_charge = (money_or_zero("price") + money_or_zero("freight_value")).cast(MONEY)
    items_df = Star.from_folder(spark, data_dir).items
    return items_df.select("order_id", "product_id", known_charge.alias("known_charge"))
