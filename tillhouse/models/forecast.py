"""Forecast daily revenue per state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_or_zero
from tillhouse.functions.parsing import is_not_blank
from tillhouse.models.fitting import Backtest
from tillhouse.operators.joins import weight_by_copies, join_dimension
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star

_STATE_COLUMN = "customer_state"
# Weighted medians need integer weights. The cutoff day gets this one; earlier days get at least 1.
_FULL_WEIGHT = 2**40


def _aggregate_daily_state_revenue(star: Star, horizon: int) -> DataFrame:
    """Return each known state's revenue per ``day`` since its first sale; the cutoff is day 0."""
    cutoff = star.cutoff_day(horizon)
    customers_with_state = star.dim_customers.where(is_not_blank(_STATE_COLUMN))
    # Each state has at most one entry per calendar day, so its series fits in a single map.
    state_series = (
        join_dimension(
            star.fact_orders,
            customers_with_state,
            "customer_id",
            [_STATE_COLUMN],
            "inner",
        )
        .groupBy(_STATE_COLUMN, F.datediff("order_date", cutoff).alias("day"))
        .agg(F.sum(weight_by_copies("total_revenue")).alias("revenue"))
        .groupBy(_STATE_COLUMN)
        .agg(
            F.min("day").alias("first_day"),
            F.expr(
                "collect_list(struct(day, revenue)) FILTER (WHERE day IS NOT NULL) AS sales"
            ),
        )
        .where("first_day <= 0")
    )
    date_spine = state_series.selectExpr(
        _STATE_COLUMN,
        "map_from_entries(sales) AS sales",
        f"explode(sequence(first_day, {horizon})) AS day",
    )
    return date_spine.select(
        _STATE_COLUMN,
        "day",
        F.expr("pmod(day, 7) AS weekday"),
        F.date_add(cutoff, "day").alias("forecast_date"),
        money_or_zero(F.expr("sales[day]")).alias("actual_revenue"),
    )


def forecast_daily_revenue(
    star: Star, horizon: int = 28, half_life: float = 42
) -> Backtest:
    """Forecast revenue for the last ``horizon`` days from all earlier history.

    The forecast is the state's level times a weekday seasonal factor. Factors are pooled across
    states, as most have too little data for their own. Both are weighted medians in which a day's
    weight halves every ``half_life`` days. Medians minimize absolute error and are robust to
    outliers such as sales events or mistyped prices. The forecast is compared with a seasonal naive
    baseline that repeats the last observed week.
    """
    daily_revenue = materialize(_aggregate_daily_state_revenue(star, horizon))

    def recency_weighted_median(value: Column) -> Column:
        weight = F.ceil(F.pow(2.0, F.col("day") / half_life) * _FULL_WEIGHT)
        return F.percentile(value, 0.5, F.when(F.col("day") <= 0, weight).otherwise(0))

    weekday_factors = dict(
        daily_revenue.groupBy("weekday", "day")
        .agg(F.sum("actual_revenue").alias("revenue"))
        .groupBy("weekday")
        .agg(F.greatest(recency_weighted_median(F.col("revenue")), F.lit(0.0)))
        .collect()
    )
    factor = F.get(
        F.lit([weekday_factors.get(weekday, 0.0) for weekday in range(7)]), "weekday"
    )
    actual = F.col("actual_revenue").cast("double")
    state_window = Window.partitionBy(_STATE_COLUMN)
    level = recency_weighted_median(F.try_divide(actual, factor)).over(state_window)
    baseline = F.sum(F.when(F.col("day").between(-6, 0), actual).otherwise(0.0))
    holdout_df = daily_revenue.withColumns(
        {
            "forecast_revenue": F.greatest(level * factor, F.lit(0.0)),
            "last_week": baseline.over(Window.partitionBy(_STATE_COLUMN, "weekday")),
        }
    ).where("day > 0")
    metrics = holdout_df.agg(
        F.sum(F.abs(actual - F.col("forecast_revenue"))).alias("absolute_error"),
        F.sum(F.abs(actual - F.col("last_week"))).alias("error_of_last_week"),
    )
    forecast = holdout_df.select(
        _STATE_COLUMN, "forecast_date", "actual_revenue", "forecast_revenue"
    )
    return Backtest("daily revenue", forecast, metrics.first().asDict())
