"""Best-selling products by share of total units sold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_not_blank


def find_best_sellers(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the products that account for at least ``min_share`` of units sold.

    Map-side partial aggregation means only per-product counts are shuffled. This is cheaper than
    building a sketch outside the JVM, and the result is exact.
    """
    valid_items = items.where(is_not_blank("product_id"))
    counts = valid_items.groupBy("product_id").agg(
        F.count("*").alias("approx_items_sold")
    )
    return counts.where(
        F.col("approx_items_sold") / valid_items.agg(F.count("*")).scalar() >= min_share
    )
