"""Entry points that run each mining job with default settings on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mining import baskets, centrality, identity
from tillhouse.warehouse.star import Star


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return baskets.products_bought_together(Star.from_folder(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category itemsets of any size that are frequently bought in the same order."""
    return baskets.frequent_category_sets(Star.from_folder(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank score of each product in the co-purchase graph."""
    return centrality.copurchase_rank(Star.from_folder(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group person ids that resolve to the same buyer through shared customer records."""
    return identity.identity_groups(Star.from_folder(spark, data_dir))
