"""Product sales reports. Product revenue excludes freight and includes items with no order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import weight_by_copies, join_dimension, lookup
from tillhouse.operators.ranking import top_n, top_n_per_group
from tillhouse.reports.measures import grouping_label
from tillhouse.schemas import CATEGORY_COLUMN
from tillhouse.warehouse.modelling import (
    resolve_order_month_and_state,
    resolve_product_categories,
)
from tillhouse.warehouse.star import Star

SALES_MEASURES = ("total_items_sold", "total_product_revenue")


def category_sales(
    items_df: DataFrame, products_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate units and revenue by category and any item columns in ``extra_keys``.

    Items are pre-aggregated by product so that best sellers do not skew the join. Unknown
    products and blank categories are grouped under the null category.
    """
    product_totals_df = items_df.groupBy(
        *dict.fromkeys(["product_id", *extra_keys])
    ).agg(F.count("*").alias("units"), money_sum("price").alias("revenue"))
    return (
        join_dimension(product_totals_df, products_df, "product_id", [CATEGORY_COLUMN])
        .groupBy(*extra_keys, CATEGORY_COLUMN)
        .agg(
            F.sum(weight_by_copies("units")).alias("total_items_sold"),
            money_sum(weight_by_copies("revenue")).alias("total_product_revenue"),
        )
    )


def top_categories(star: Star, n: int | None = 20) -> DataFrame:
    """Return the top ``n`` categories by product revenue."""
    sales_df = category_sales(star.items, star.dim_products)
    return top_n(sales_df, n, F.desc("total_product_revenue"), CATEGORY_COLUMN)


def top_products_per_category(star: Star, n: int = 20) -> DataFrame:
    """Return the top ``n`` products by revenue in each category."""
    items_df = star.items.where(is_not_blank("product_id"))
    sales_df = category_sales(items_df, star.dim_products, "product_id")
    sort_order = [F.desc("total_product_revenue"), "product_id"]
    top_products_df = top_n_per_group(
        sales_df, [CATEGORY_COLUMN], sort_order, n, "product_rank"
    )
    return top_products_df.select(
        CATEGORY_COLUMN, "product_rank", "product_id", *SALES_MEASURES
    )


def sales_cube(star: Star) -> DataFrame:
    """Aggregate orders, units and revenue by month, state and category, with all subtotals.

    Each order has one month and one state, so order counts are additive across those dimensions.
    Attributing each order to its first category makes them additive across categories too. The
    cube's eight grouping sets can therefore run on pre-aggregated rows instead of individual items.
    """
    categorized_df = lookup(
        star.items, resolve_product_categories(star.dim_products), "product_id"
    )
    is_first_category = (
        F.row_number().over(Window.partitionBy("order_id").orderBy(CATEGORY_COLUMN))
        == 1
    )
    has_order_id = F.col("order_id").isNotNull()
    dimensions = {
        "month": "month_start",
        "state": "customer_state",
        "category": CATEGORY_COLUMN,
    }
    aggregated_df = (
        categorized_df.groupBy("order_id", CATEGORY_COLUMN)
        .agg(F.count("*").alias("units"), money_sum("price").alias("revenue"))
        .withColumn("is_first", is_first_category)
        .join(
            resolve_order_month_and_state(star.orders, star.dim_customers),
            "order_id",
            "left",
        )
        .groupBy(*dimensions.values())
        .agg(
            F.count_if(has_order_id).alias("orders"),
            F.count_if(has_order_id & F.col("is_first")).alias("credited_orders"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    order_count = F.when(F.grouping(CATEGORY_COLUMN) == 0, F.sum("orders")).otherwise(
        F.sum("credited_orders")
    )
    cube_df = aggregated_df.cube(*dimensions.values()).agg(
        grouping_label(dimensions),
        order_count.alias("total_orders"),
        F.sum("units").alias("total_items_sold"),
        money_sum("revenue").alias("total_product_revenue"),
    )
    return cube_df.select(
        "grouped_by", *dimensions.values(), "total_orders", *SALES_MEASURES
    )
