"""Order value statistics from quantiles or a stratified audit sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio
from tillhouse.operators.joins import COPIES, union_all
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.sampling import sample_per_group
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.attribution import join_customer_attributes
from tillhouse.warehouse.modelling import build_order_fact
from tillhouse.warehouse.star import Star


def quantiles_by_state(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute the given order value percentiles for each state.

    Percentiles come from a histogram of the values. Unlike Spark's sketch, it supports weights, so
    each order needs only one row per state regardless of how many customer records it matches.
    """
    orders = join_customer_attributes(
        star.fact_orders, star.dim_customers, "customer_state"
    )
    percentiles_by_name = {f"p{percentile}": percentile for percentile in percentiles}
    keyed_orders = orders.withColumn("place", F.struct("customer_state"))
    quantiles = exact_quantiles(
        keyed_orders, "place", "total_revenue", percentiles_by_name, weight=COPIES
    )
    percentile_structs = (
        F.struct(
            F.lit(percentile).alias("percentile_no"), F.col(name).alias("order_value")
        )
        for name, percentile in percentiles_by_name.items()
    )
    return quantiles.select(
        "place.customer_state", F.inline(F.array(*percentile_structs))
    )


def audit_sample(star: Star, n: int = 1000, seed: int = 0) -> DataFrame:
    """Sample ``n`` fact rows per status, so rare statuses are audited as well as common ones.

    Orders are sampled first so that only their items need to be aggregated.
    """
    sampled_orders = materialize(
        sample_per_group(star.orders, ["order_status"], n, seed)
    )
    return build_order_fact(
        sampled_orders, star.item_totals.join(sampled_orders, "order_id", "left_semi")
    )


def sampled_aov(star: Star, sample: DataFrame) -> DataFrame:
    """Return the order count, sample size and estimated average order value for each status."""
    combined = union_all(
        [
            star.orders.select("order_status"),
            sample.select("order_status", "total_revenue"),
        ]
    )
    sample_size = F.count("total_revenue")
    return combined.groupBy("order_status").agg(
        (F.count("*") - sample_size).alias("total_orders"),
        sample_size.alias("sampled_orders"),
        ratio(F.sum("total_revenue"), sample_size, 5).alias("estimated_aov"),
    )
