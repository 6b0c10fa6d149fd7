"""Delivery performance and open order backlog reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import ratio
from tillhouse.operators.joins import COPIES
from tillhouse.operators.quantiles import quantile_of_histogram
from tillhouse.operators.series import fill_missing_periods
from tillhouse.warehouse.attribution import join_customer_attributes
from tillhouse.warehouse.modelling import STATUS_DELIVERED
from tillhouse.warehouse.star import Star

ABANDONED_STATUSES = ("canceled", "unavailable")


def with_delivery_dates(orders_df: DataFrame) -> DataFrame:
    """Add ``delivered_on``, ``promised_on`` and ``was_late`` (null if either date is null)."""
    return orders_df.withColumns(
        {
            "delivered_on": F.to_date("order_delivered_customer_date"),
            "promised_on": F.to_date("order_estimated_delivery_date"),
        }
    ).withColumn("was_late", F.col("delivered_on") > F.col("promised_on"))


def delivery_performance(star: Star) -> DataFrame:
    """Return delivery times in days and late delivery counts by state and purchase month.

    Includes only delivered orders that have purchase, delivery and estimated delivery timestamps
    and were not delivered before purchase. Exact percentiles are computed from a histogram of
    delivery days.
    """
    is_valid = F.col("was_late").isNotNull() & (
        F.col("order_delivered_customer_date") >= F.col("order_purchase_timestamp")
    )
    deliveries_df = with_delivery_dates(
        star.orders.where(F.col("order_status") == STATUS_DELIVERED)
    ).select(
        "customer_id",
        "was_late",
        month_start("order_date"),
        F.when(is_valid, F.datediff("delivered_on", "order_date")).alias("days"),
    )
    group_keys = ("customer_state", "month_start")
    # Drop invalid orders after aggregating; filtering earlier would parse each timestamp twice.
    histogram_df = (
        join_customer_attributes(deliveries_df, star.dim_customers, "customer_state")
        .groupBy(*group_keys, "days")
        .agg(
            F.sum(F.when(F.col("days").isNotNull(), F.col(COPIES))).alias("orders"),
            F.sum(F.col(COPIES) * F.col("was_late").cast("int")).alias("late"),
        )
        .where(F.col("orders") > 0)
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("orders").over(group_window.orderBy("days")),
            "size": F.sum("orders").over(group_window),
        }
    )
    avg_days = ratio(F.sum(F.col("days") * F.col("orders")), F.sum("orders"))
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("orders").alias("delivered_orders"),
        F.sum("late").alias("late_orders"),
        avg_days.cast("decimal(10,2)").alias("avg_days"),
        quantile_of_histogram("days", "reached", "size", 50).alias("median_days"),
        quantile_of_histogram("days", "reached", "size", 90).alias("p90_days"),
    )


def open_order_backlog(star: Star) -> DataFrame:
    """Return daily counts of open (purchased but undelivered) and overdue orders.

    To avoid exploding orders into one row per open day, each order emits +1 when it opens or
    becomes overdue and -1 when it is delivered. The backlog is the running sum of these deltas.
    """
    status = F.col("order_status")
    order_date = F.col("order_date")
    delivery_date = F.col("delivered_on")
    is_excluded = status.isin(*ABANDONED_STATUSES) | (
        (status == STATUS_DELIVERED) & delivery_date.isNull()
    )
    overdue_date = F.greatest(order_date, F.date_add("promised_on", 1))

    def is_undelivered_on(day: Column) -> Column:
        return delivery_date.isNull() | (delivery_date > day)

    enters_backlog = (
        order_date.isNotNull()
        & ~is_excluded.eqNullSafe(True)
        & is_undelivered_on(order_date)
    )
    becomes_overdue = (
        enters_backlog
        & F.col("promised_on").isNotNull()
        & is_undelivered_on(overdue_date)
    )
    orders_df = with_delivery_dates(star.orders).withColumns(
        {"opens": enters_backlog.cast("int"), "lapses": becomes_overdue.cast("int")}
    )

    def build_event(
        day: Column,
        open_delta: Column,
        overdue_delta: Column,
        is_purchase: bool = False,
    ) -> Column:
        return F.struct(
            day.alias("backlog_date"),
            open_delta.alias("open_orders"),
            overdue_delta.alias("overdue_orders"),
            F.lit(is_purchase).alias("is_purchase"),
        )

    events = F.array(
        build_event(order_date, F.col("opens"), F.lit(0), is_purchase=True),
        build_event(F.when(F.col("lapses") == 1, overdue_date), F.lit(0), F.lit(1)),
        build_event(
            F.when(F.col("opens") == 1, delivery_date), F.lit(-1), -F.col("lapses")
        ),
    )
    count_columns = ("open_orders", "overdue_orders")
    daily_deltas_df = (
        orders_df.select(F.inline(events))
        .groupBy("backlog_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("is_purchase").alias("sold")
        )
    )
    last_order_date = F.max(F.when(F.col("sold"), F.col("backlog_date"))).over(
        Window.partitionBy()
    )
    in_range_df = daily_deltas_df.withColumn("last", last_order_date).where(
        F.col("backlog_date") <= F.col("last")
    )
    running_window = Window.orderBy("backlog_date")
    return fill_missing_periods(in_range_df, "backlog_date").select(
        "backlog_date",
        *(F.sum(name).over(running_window).alias(name) for name in count_columns)
    )
