"""Build the star schema from cleaned tables.

Duplicate rows and keys are preserved; the checks in ``quality`` report them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_fields, month_start
from tillhouse.functions.money import MONEY, money_sum
from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import join_left, lookup
from tillhouse.schemas import (
    CATEGORY_COLUMN,
    ITEM_AMOUNT_COLUMNS,
    ORDER_TIMESTAMP_COLUMNS,
    CUSTOMER_UNIQUE_ID,
)

STATUS_DELIVERED = "delivered"
MEASURES = ("total_items", "product_revenue", "freight_revenue", "total_revenue")
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_status",
    *ORDER_TIMESTAMP_COLUMNS,
)
FACT_COLUMNS = (*ORDER_COLUMNS, *MEASURES)


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``order_date``, the date of purchase."""
    return orders.withColumn("order_date", F.to_date("order_purchase_timestamp"))


def item_revenue() -> Column:
    """Return price plus freight, or null if either is missing."""
    return F.expr("price + freight_value")


def aggregate_items_by_order(items: DataFrame) -> DataFrame:
    """Aggregate the item count and revenue measures by ``order_id``, even if the order is missing.

    An item with one null amount contributes to the other subtotal but not to ``total_revenue``, so
    the total can differ from the sum of the subtotals.
    """
    return items.groupBy("order_id").agg(
        F.count("*").alias("total_items"),
        money_sum("price").alias("product_revenue"),
        money_sum("freight_value").alias("freight_revenue"),
        money_sum(item_revenue()).alias("total_revenue"),
    )


def build_order_fact(orders: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Build the order fact table: one row per input order row, with its aggregated item measures."""
    zero_filled = (f"coalesce({name}, 0) AS {name}" for name in MEASURES)
    return lookup(orders, item_totals, "order_id").selectExpr(
        *ORDER_COLUMNS, *zero_filled
    )


def calendar(orders: DataFrame) -> DataFrame:
    """Build the date dimension: one row per distinct purchase date, with its calendar fields."""
    dates = orders.select(F.col("order_date").alias("date_key")).dropna().distinct()
    return dates.select("date_key", *calendar_fields("date_key"))


def resolve_product_categories(products: DataFrame) -> DataFrame:
    """Return one category per product, taking the minimum if its rows conflict."""
    return products.groupBy("product_id").agg(
        F.min(CATEGORY_COLUMN).alias(CATEGORY_COLUMN)
    )


def resolve_customer_states(customers: DataFrame) -> DataFrame:
    """Return one non-blank state per ``customer_id``, taking the minimum if its rows conflict."""
    customers_with_state = customers.where(is_not_blank("customer_state"))
    return customers_with_state.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state")
    )


def resolve_order_month_and_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the earliest month and the minimum customer state for each order id."""
    return (
        lookup(orders, resolve_customer_states(customers), "customer_id")
        .groupBy("order_id")
        .agg(
            month_start(F.min("order_date")),
            F.min("customer_state").alias("customer_state"),
        )
    )


def build_item_fact(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the item fact table: exactly one row per item, with order attributes and product category.

    Orders are deduplicated to the first row by purchase time, customer and status, with nulls last.
    """
    nulls_last_keys = [
        sort_key
        for name in ("order_purchase_timestamp", "customer_id", "order_status")
        for sort_key in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]
    first_rows = orders.groupBy("order_id").agg(
        F.min(F.struct(*nulls_last_keys)).alias("first")
    )
    order_headers = first_rows.select(
        "order_id",
        F.to_date("first.order_purchase_timestamp").alias("order_date"),
        "first.customer_id",
        "first.order_status",
    )
    items_with_category = lookup(
        items, resolve_product_categories(products), "product_id"
    )
    return lookup(items_with_category, order_headers, "order_id").select(
        "order_id",
        "product_id",
        "order_date",
        "customer_id",
        "order_status",
        CATEGORY_COLUMN,
        *ITEM_AMOUNT_COLUMNS,
        item_revenue().cast(MONEY).alias("total_revenue"),
    )


def orders_with_customer(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join each order to all customer records that match its ``customer_id``."""
    return join_left(fact_orders, customers, "customer_id").select(
        "order_id",
        "order_date",
        "total_revenue",
        CUSTOMER_UNIQUE_ID,
        "customer_city",
        "customer_state",
    )


def orders_with_date(fact_orders: DataFrame) -> DataFrame:
    """Return every order with the calendar fields of its purchase date."""
    date_fields = calendar_fields(
        "order_date", "year", "month", "month_name", "day_name"
    )
    return fact_orders.select("order_id", "order_date", *date_fields, "total_revenue")
