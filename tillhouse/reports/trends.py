"""Revenue time series reports.

Unpartitioned windows are applied only after orders are aggregated to a daily or monthly grain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_fields, month_start
from tillhouse.functions.money import MONEY, money_or_zero, money_sum, percentage, ratio
from tillhouse.operators.series import fill_missing_periods
from tillhouse.reports.measures import aggregate_order_measures
from tillhouse.warehouse.star import Star


def aggregate_revenue_by_calendar(star: Star, *fields: str) -> DataFrame:
    """Return orders, revenue and average order value, grouped and sorted by calendar fields."""
    return aggregate_order_measures(star.fact_with_calendar(), *fields).orderBy(*fields)


def monthly_revenue(star: Star) -> DataFrame:
    """Return monthly revenue in chronological order. Orders with a null date form the first row."""
    return aggregate_revenue_by_calendar(star, "year", "month", "month_name")


def revenue_by_weekday(star: Star) -> DataFrame:
    """Rank the days of the week by revenue. Orders with a null date form a separate row."""
    return aggregate_revenue_by_calendar(star, "day_name").orderBy(
        F.desc("total_revenue"), "day_name"
    )


def revenue_calendar_rollup(star: Star) -> DataFrame:
    """Roll up orders and revenue by month, quarter and year, with a grand total.

    The grand total includes orders with a null date.

    Distinct counts are not additive, and a plain rollup would shuffle every order once per level.
    Instead, each order is counted in its first month within each period, so counts can be summed.
    """
    order_months = star.fact_orders.groupBy("order_id", month_start("order_date")).agg(
        F.count("*").alias("rows"), F.sum("total_revenue").alias("revenue")
    )
    order_window = Window.partitionBy("order_id").orderBy("month_start")

    def is_first_in_period(period: str) -> Column:
        period_start = F.trunc("month_start", period)
        return ~period_start.eqNullSafe(F.lag(period_start).over(order_window))

    count_flags = {
        "month": F.lit(True),
        "quarter": is_first_in_period("quarter"),
        "year": is_first_in_period("year"),
        "all": F.row_number().over(order_window) == 1,
    }
    has_order_id = F.col("order_id").isNotNull()
    monthly_totals = (
        order_months.withColumns(
            {f"{level}_orders": flag for level, flag in count_flags.items()}
        )
        .groupBy(*calendar_fields("month_start", "year", "quarter", "month"))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("revenue").alias("revenue"),
            *(
                F.count_if(has_order_id & F.col(f"{level}_orders")).alias(
                    f"{level}_orders"
                )
                for level in count_flags
            ),
        )
    )

    # Add an all-null row so that the rollup emits a grand total even when there are no orders.
    placeholder_row = monthly_totals.sparkSession.range(1, numPartitions=1).select()
    level_index = F.bit_count(F.grouping_id())
    order_count = F.get(
        F.array(*(F.sum(f"{level}_orders") for level in count_flags)), level_index
    )
    period_totals = (
        monthly_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("year", "quarter", "month")
        .agg(
            F.get(F.lit(list(count_flags)), level_index).alias("period_level"),
            F.coalesce(order_count, F.lit(0)).alias("total_orders"),
            money_sum("revenue").alias("total_revenue"),
            ratio(F.sum("revenue"), F.sum("rows")).alias("avg_order_value"),
        )
    )
    return period_totals.where(
        F.col("year").isNotNull() | (F.col("period_level") == "all")
    ).select(
        "period_level",
        *(name for name in period_totals.columns if name != "period_level"),
    )


def monthly_revenue_growth(star: Star) -> DataFrame:
    """Return each month's revenue, month-over-month and year-over-year growth, and rank."""
    monthly_totals = star.fact_orders.groupBy(month_start("order_date")).agg(
        F.sum("total_revenue").alias("total_revenue")
    )
    monthly_series = fill_missing_periods(
        monthly_totals, "month_start", "month"
    ).withColumn("total_revenue", money_or_zero("total_revenue"))

    def compute_growth_pct(lag_months: int) -> Column:
        prior_revenue = F.lag("total_revenue", lag_months).over(
            Window.orderBy("month_start")
        )
        return F.when(
            prior_revenue > 0,
            percentage(F.col("total_revenue") - prior_revenue, prior_revenue),
        )

    return monthly_series.select(
        "*",
        compute_growth_pct(1).alias("month_growth_pct"),
        compute_growth_pct(12).alias("year_growth_pct"),
        F.rank().over(Window.orderBy(F.desc("total_revenue"))).alias("revenue_rank"),
    ).orderBy("month_start")


def daily_revenue_trend(star: Star) -> DataFrame:
    """Return daily orders and revenue, with a seven-day moving average and a running total."""
    daily_totals = aggregate_order_measures(star.fact_orders, "order_date").drop(
        "avg_order_value"
    )
    daily_series = fill_missing_periods(daily_totals, "order_date").select(
        "order_date",
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        money_or_zero("total_revenue").alias("total_revenue"),
    )
    cumulative_window = Window.orderBy("order_date")
    window_7d = cumulative_window.rowsBetween(-6, Window.currentRow)
    return daily_series.select(
        "*",
        ratio(
            F.sum("total_revenue").over(window_7d), F.count("*").over(window_7d)
        ).alias("avg_revenue_7d"),
        F.sum("total_revenue")
        .over(cumulative_window)
        .cast(MONEY)
        .alias("running_revenue"),
    ).orderBy("order_date")
