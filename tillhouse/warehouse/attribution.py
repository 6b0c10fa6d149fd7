"""Attribute orders to unique customers and locations through their customer records.

``customer_id`` is issued per order, while ``customer_unique_id`` identifies the actual customer.
An order is counted once for every customer record that matches its ``customer_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import money_sum
from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.joins import (
    COPIES,
    weight_by_copies,
    count_dimension_versions,
    join_dimension,
    salted_left_join,
    lookup,
)
from tillhouse.operators.skew import find_hot_keys
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.sources.scratch import materialize

# Pre-aggregate the orders of any customer id with at least this many records, such as the blank id.
MASS_RECORDS = 2000


def join_customer_attributes(
    orders: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Left join customer attributes and ``copies`` to orders; attributes are null if unmatched."""
    return join_dimension(orders, customers, "customer_id", attributes)


def join_identified_customers(
    orders: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Inner join orders to customers with a unique id, adding it, ``attributes`` and ``copies``."""
    identified_customers = customers.where(is_not_blank(CUSTOMER_UNIQUE_ID))
    return join_dimension(
        orders,
        identified_customers,
        "customer_id",
        [CUSTOMER_UNIQUE_ID, *attributes],
        "inner",
    )


def get_customer_id_mapping(customers: DataFrame, *attributes: str) -> DataFrame:
    """Return ``customer_id``, the unique id and ``attributes`` for records with a non-blank unique id."""
    return customers.where(is_not_blank(CUSTOMER_UNIQUE_ID)).select(
        "customer_id", CUSTOMER_UNIQUE_ID, *attributes
    )


def get_active_months(
    orders: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Explode each ``get_customer_id_mapping`` row into one row per ``month_start`` with an order.

    The set of months per customer id is bounded by the date range, regardless of its order count.
    """
    months = F.collect_set(month_start("order_date")).alias("months")
    months_by_customer = orders.groupBy("customer_id").agg(months)
    joined = lookup(
        get_customer_id_mapping(customers, *attributes),
        months_by_customer,
        "customer_id",
        "inner",
    )
    return joined.select(
        CUSTOMER_UNIQUE_ID, *attributes, F.explode("months").alias("month_start")
    )


def aggregate_by_customer_attributes(
    orders: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Aggregate order rows, distinct orders, revenue and last purchase date by customer attributes.

    Unmatched orders are grouped under null. The totals are exact and avoid a many-to-many join
    explosion, even when many orders and customer records share a customer id.
    """
    skewed_ids = find_skewed_customer_ids(customers)
    preaggregated = preaggregate_skewed_orders(
        orders.selectExpr(
            "customer_id", "order_id", "order_date", "total_revenue", "1L AS order_rows"
        ),
        skewed_ids,
        order_rows=F.sum("order_rows"),
        total_revenue=money_sum("total_revenue"),
        order_date=F.max("order_date"),
    )
    customer_versions = count_dimension_versions(customers, "customer_id", attributes)
    return (
        salted_left_join(preaggregated, customer_versions, "customer_id", skewed_ids)
        .fillna(1, COPIES)
        .groupBy(*attributes)
        .agg(
            F.sum(weight_by_copies("order_rows")).alias("order_rows"),
            F.expr("count(DISTINCT order_id) + sum(merged_orders) AS total_orders"),
            money_sum(weight_by_copies("total_revenue")).alias("total_revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def find_skewed_customer_ids(customers: DataFrame) -> DataFrame | None:
    """Return the customer ids with too many records to join to each of their orders, if any."""
    return find_hot_keys(
        customers.dropna(subset="customer_id"), "customer_id", MASS_RECORDS
    )


def preaggregate_skewed_orders(
    orders: DataFrame,
    skewed_ids: DataFrame | None,
    group_columns: Sequence[str] = (),
    **measures: Column
) -> DataFrame:
    """Aggregate the orders of each of the ``skewed_ids`` into one row per value of ``group_columns``.

    That row has a null ``order_id``, the ``measures`` and a distinct order count in
    ``merged_orders``. Those orders belong to only one customer id, so the count is additive. An
    order id shared by several customer ids keeps its own rows for a later distinct count. Orders
    of non-skewed ids pass through unaggregated.
    """
    if skewed_ids is None:
        return orders.withColumn("merged_orders", F.lit(0))
    flagged = materialize(orders.join(skewed_ids, "customer_id", "left"))
    skewed = flagged.where("crowds IS NOT NULL")
    non_skewed = flagged.where("crowds IS NULL")
    skewed_order_ids = skewed.select("order_id").distinct()
    order_customers = lookup(
        flagged.select("order_id", "customer_id"),
        skewed_order_ids,
        "order_id",
        "left_semi",
    )
    is_shared = F.expr("min(customer_id) < max(customer_id) AS is_shared")
    aggregated = (
        lookup(
            skewed,
            order_customers.groupBy("order_id").agg(is_shared).where("is_shared"),
            "order_id",
        )
        .groupBy(
            "customer_id",
            *group_columns,
            F.expr("if(is_shared, order_id, NULL) AS shared_id"),
        )
        .agg(
            F.expr("count(DISTINCT if(is_shared, NULL, order_id)) AS merged_orders"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .withColumnRenamed("shared_id", "order_id")
    )
    unaggregated = non_skewed.drop("crowds").withColumn("merged_orders", F.lit(0))
    return unaggregated.unionByName(materialize(aggregated))


def count_orders_per_unique_customer(
    signed_orders: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Sum ``sign`` over each unique customer's distinct orders, across all their customer ids.

    Both inputs must be deduplicated: ``signed_orders`` on ``order_id, sign, customer_id``, and
    ``id_mapping`` on ``customer_id, customer_unique_id``. Each order is pre-aggregated under its
    anchor, the one of its customer ids that maps to the most unique customers. It is joined
    individually only to the unique customers of its other ids, excluding those who also map to
    the anchor, to avoid double counting.
    """
    order_keys = ["order_id", "sign"]
    with_customer_counts = lookup(
        signed_orders, id_mapping.groupBy("customer_id").count(), "customer_id", "inner"
    )
    anchor_id = F.max(F.struct("count", "customer_id"))["customer_id"].alias("anchor")
    anchors = materialize(
        with_customer_counts.groupBy(*order_keys).agg(
            anchor_id, F.count("*").alias("ids")
        )
    )

    anchor_totals = anchors.groupBy(F.col("anchor").alias("customer_id")).agg(
        F.sum("sign").alias("sign")
    )
    anchor_matches = lookup(id_mapping, anchor_totals, "customer_id", "inner")
    other_matches = (
        signed_orders.join(anchors.where("ids > 1"), order_keys)
        .where("customer_id <> anchor")
        .join(id_mapping, "customer_id")
        .dropDuplicates([CUSTOMER_UNIQUE_ID, *order_keys])
        .join(
            id_mapping.withColumnRenamed("customer_id", "anchor"),
            [CUSTOMER_UNIQUE_ID, "anchor"],
            "left_anti",
        )
    )
    matches = anchor_matches.select(CUSTOMER_UNIQUE_ID, "sign").union(
        other_matches.select(CUSTOMER_UNIQUE_ID, "sign")
    )
    return matches.groupBy(CUSTOMER_UNIQUE_ID).agg(F.sum("sign").alias("orders"))
