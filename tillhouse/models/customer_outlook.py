"""Predict repeat purchases and future spend per customer.

The last ``horizon`` days are held out. The models train on features as of two horizons ago, with
labels from the following horizon, and score features as of one horizon ago. Order statuses and
delivery times are excluded because they would leak post-purchase information.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, money_sum_or_zero
from tillhouse.models.fitting import Backtest, fit_regression, evaluate_ranking
from tillhouse.operators.joins import weight_by_copies
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.attribution import (
    find_skewed_customer_ids,
    preaggregate_skewed_orders,
    join_identified_customers,
)
from tillhouse.warehouse.star import Star

# Half-life of an order's contribution to momentum, the exponentially decayed order count.
HALF_LIFE_DAYS = 120
# Prior weight, in orders, for shrinking a customer's average order value toward the global mean.
PRIOR_ORDERS = 10

_FEATURES = ("ln(momentum + 1e-6)", "past_orders > 1")


def _build_training_and_scoring_sets(
    star: Star, orders: DataFrame, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Build features and next-horizon labels for each identified customer with order history.

    The training set is as of one horizon before the cutoff, and the scoring set as of the cutoff.
    Revenue columns are included only if ``orders`` has ``total_revenue``.
    """
    day_offset = F.datediff("order_date", star.cutoff_day(horizon)) + F.col("days_back")
    is_past = day_offset <= 0
    count_cols = {
        "momentum": F.when(is_past, F.pow(2.0, day_offset / HALF_LIFE_DAYS)),
        "future_orders": (~is_past).cast("long"),
    }
    period_filters = {"past_revenue": is_past, "future_revenue": ~is_past}
    revenue_cols = {
        name: F.when(in_period, F.col("total_revenue"))
        for name, in_period in period_filters.items()
        if "total_revenue" in orders.columns
    }
    snapshot_orders = (
        orders.withColumn("days_back", F.explode(F.lit([horizon, 0])))
        .where(day_offset <= horizon)
        .withColumns(
            {
                "order_id": F.when(is_past, F.col("order_id")),
                **count_cols,
                **revenue_cols,
            }
        )
        .select("customer_id", "days_back", "order_id", *count_cols, *revenue_cols)
    )
    aggs = {name: F.sum(name) for name in count_cols} | {
        name: money_sum(name) for name in revenue_cols
    }
    preaggregated = preaggregate_skewed_orders(
        snapshot_orders,
        find_skewed_customer_ids(star.dim_customers),
        ["days_back"],
        **aggs,
    )
    customer_features = materialize(
        join_identified_customers(preaggregated, star.dim_customers)
        .groupBy(CUSTOMER_UNIQUE_ID, "days_back")
        .agg(
            F.expr("count(DISTINCT order_id) + sum(merged_orders) AS past_orders"),
            *(F.sum(name).alias(name) for name in count_cols),
            *(
                money_sum_or_zero(weight_by_copies(name)).alias(name)
                for name in revenue_cols
            ),
        )
        .dropna(subset="momentum")
    )
    return customer_features.where("days_back > 0"), customer_features.where(
        "days_back = 0"
    )


def repeat_purchase(star: Star, horizon: int = 180) -> Backtest:
    """Predict each customer's repurchase probability within the horizon by logistic regression."""
    train_df, scoring_df = _build_training_and_scoring_sets(star, star.orders, horizon)
    probability = fit_regression(train_df, "future_orders > 0", _FEATURES, "binomial")
    predictions = scoring_df.select(
        CUSTOMER_UNIQUE_ID,
        "past_orders",
        F.expr("future_orders > 0 AS bought_again"),
        probability.alias("repeat_probability"),
    )
    metrics = evaluate_ranking(predictions, "bought_again", "repeat_probability")
    return Backtest("repeat purchase", predictions, metrics)


def future_value(star: Star, horizon: int = 180) -> Backtest:
    """Predict customer spend as expected orders (Poisson regression) times smoothed order value."""
    train_df, scoring_df = _build_training_and_scoring_sets(
        star, star.fact_orders, horizon
    )
    expected_orders = fit_regression(train_df, "future_orders", _FEATURES, "poisson")
    avg_order_value_sql = "double(try_divide(sum(past_revenue), sum(past_orders)))"
    global_mean = scoring_df.selectExpr(avg_order_value_sql).first()[0]
    order_value = (F.col("past_revenue") + PRIOR_ORDERS * (global_mean or 0.0)) / (
        F.col("past_orders") + PRIOR_ORDERS
    )
    predicted_revenue = (expected_orders * F.greatest(order_value, F.lit(0.0))).alias(
        "predicted_revenue"
    )
    predictions = scoring_df.select(
        CUSTOMER_UNIQUE_ID, "past_revenue", "future_revenue", predicted_revenue
    )

    top_decile_threshold = predictions.agg(
        F.percentile_approx("predicted_revenue", 0.9)
    ).scalar()
    metrics = predictions.withColumn(
        "is_top", F.col("predicted_revenue") > top_decile_threshold
    ).selectExpr(
        "try_divide(sum(predicted_revenue), sum(future_revenue)) AS predicted_to_actual",
        "double(try_divide(sum(if(is_top, future_revenue, 0)), sum(future_revenue)))"
        " AS top_tenth_share",
    )
    return Backtest("future value", predictions, metrics.first().asDict())
