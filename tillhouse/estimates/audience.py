"""Approximate distinct buyer counts using mergeable HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.series import fill_missing_periods
from tillhouse.reports.measures import grouping_label
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.warehouse.attribution import get_active_months, get_customer_id_mapping
from tillhouse.warehouse.star import Star

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def _buyer_sketch() -> Column:
    return F.hll_sketch_agg(CUSTOMER_UNIQUE_ID, SKETCH_PRECISION).alias("buyers")


def buyer_sketches(star: Star) -> DataFrame:
    """Build one HLL sketch of identified buyers per purchase month and state."""
    active_months = get_active_months(star.orders, star.dim_customers, "customer_state")
    return active_months.groupBy("month_start", "customer_state").agg(_buyer_sketch())


def estimate_buyer_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a cube of month and state, without rescanning the orders."""
    dimensions = {"month": "month_start", "state": "customer_state"}
    counts = sketches.cube(*dimensions.values()).agg(
        grouping_label(dimensions),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )
    return counts.select("grouped_by", *dimensions.values(), "approx_customers")


def estimate_rolling_buyers(
    star: Star, window_sizes: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Estimate distinct buyers in trailing windows of ``window_sizes`` days ending on each date.

    Sketches cannot be subtracted, so a sliding window cannot be updated incrementally. Instead,
    days are split into window-sized blocks, and each window is the union of one block's suffix
    and the next block's prefix.
    """
    # Pre-aggregate the buyers of each customer ID into one sketch to avoid join fan-out.
    id_sketches = (
        get_customer_id_mapping(star.dim_customers)
        .groupBy("customer_id")
        .agg(_buyer_sketch())
    )
    activity = star.orders.selectExpr(
        "customer_id", "order_date AS activity_date"
    ).distinct()
    daily_union = F.when(F.count("buyers") > 0, F.hll_union_agg("buyers")).alias(
        "buyers"
    )
    daily_sketches = (
        lookup(activity, id_sketches, "customer_id")
        .groupBy("activity_date")
        .agg(daily_union)
    )
    indexed_days = (
        fill_missing_periods(daily_sketches, "activity_date")
        .withColumn("day_no", F.row_number().over(Window.orderBy("activity_date")) - 1)
        .withColumn("window_days", F.explode(F.lit(list(window_sizes))))
    )
    block_window = Window.partitionBy("window_days", F.expr("day_no div window_days"))
    sketch_union = F.hll_union_agg("buyers")
    suffix_window = block_window.orderBy(F.desc("day_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.expr("day_no % window_days")
    offset_window = Window.partitionBy("window_days", offset).orderBy("day_no")
    partial_sketches = indexed_days.withColumns(
        {
            "head": sketch_union.over(block_window.orderBy("day_no")),
            "rest": sketch_union.over(suffix_window),
        }
    ).withColumn("tail", F.lag("rest").over(offset_window))

    # An empty union has Spark's default precision, so merging it would downsample the other sketch.
    head_count = F.hll_sketch_estimate("head")
    tail_count = F.hll_sketch_estimate("tail")
    union_count = F.hll_sketch_estimate(F.hll_union("head", "tail", True))
    buyer_count = F.when((head_count > 0) & (tail_count > 0), union_count).otherwise(
        F.greatest(head_count, tail_count)
    )
    return partial_sketches.select(
        "activity_date", "window_days", buyer_count.alias("approx_customers")
    )
