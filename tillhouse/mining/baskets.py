"""Market basket analysis of the products and categories bought in the same order."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_not_blank
from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.joins import join_dimension, lookup
from tillhouse.schemas import CATEGORY_COLUMN
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star


def _filter_items_with_keys(star: Star) -> DataFrame:
    return star.items.where(is_not_blank("order_id") & is_not_blank("product_id"))


def build_order_baskets(star: Star) -> Baskets:
    """Build one basket of distinct products per order id in the items table."""
    return Baskets(
        _filter_items_with_keys(star).selectExpr(
            "order_id AS basket", "product_id AS item"
        )
    )


def products_bought_together(star: Star) -> DataFrame:
    """Return product pairs that co-occur in two or more orders.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = build_order_baskets(star)
    pairs = baskets.repeated_pairs().toDF("product_a", "product_b", "pair_orders")
    for side in "ab":
        order_counts = baskets.item_counts().toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup(pairs, order_counts, f"product_{side}", "inner")
    numerator = F.col("pair_orders").cast("double") * baskets.basket_count().scalar()
    lift = numerator / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def frequent_category_sets(
    star: Star, min_orders: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find frequent category itemsets with FP-growth.

    An itemset must occur in at least ``min_orders`` orders and have a support of at least
    ``1 / support_divisor``. Orders with no known category are excluded. Baskets contain categories
    rather than items, so they stay small even for large orders.
    """
    products = star.dim_products.dropna(subset=CATEGORY_COLUMN)
    baskets = materialize(
        join_dimension(
            _filter_items_with_keys(star),
            products,
            "product_id",
            [CATEGORY_COLUMN],
            "inner",
        )
        .groupBy("order_id")
        .agg(F.collect_set(CATEGORY_COLUMN).alias("items"))
        .select("items")
    )
    num_baskets = baskets.count()
    min_count = max(min_orders, math.ceil(num_baskets / support_divisor))
    # FP-growth uses ceil(min_support * num_baskets); subtract 0.5 so float error cannot add one.
    min_support = min(1.0, (min_count - 0.5) / max(num_baskets, 1))
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(minSupport=min_support, numPartitions=num_partitions).fit(
        baskets if num_baskets >= min_count else baskets.limit(0)
    )
    return model.freqItemsets.select(
        F.array_sort("items").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("total_orders"),
    )
