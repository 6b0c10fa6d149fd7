"""Predict late deliveries from features available at purchase time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.fitting import (
    Backtest,
    fit_regression,
    fit_group_effects,
    evaluate_ranking,
)
from tillhouse.operators.joins import lookup
from tillhouse.reports.delivery import with_delivery_dates
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.modelling import STATUS_DELIVERED, resolve_customer_states
from tillhouse.warehouse.star import Star

_FEATURES = (
    "coalesce(state_slowness, 0)",
    "log1p(greatest(datediff(promised_on, order_date), 0))",
    "log1p(coalesce(units, 0))",
    "log1p(coalesce(grams, 0) / 1000)",
    "hour(order_purchase_timestamp) / 24",
    "month(order_date) = 11",
    "month(order_date) = 12",
)
_LOG_DAYS = "log1p(greatest(datediff(delivered_on, order_date), 0))"


def _build_parcel_features(star: Star) -> DataFrame:
    """Return the unit count and total known weight of each order."""
    product_weights = (
        star.dim_products.where("product_weight_g > 0")
        .groupBy("product_id")
        .agg(F.expr("double(min(product_weight_g)) AS grams"))
    )
    items_with_weight = lookup(star.items, product_weights, "product_id")
    return items_with_weight.groupBy("order_id").agg(
        F.count("*").alias("units"), F.sum("grams").alias("grams")
    )


def late_delivery(star: Star, days_held_out: int = 180) -> Backtest:
    """Predict the late-delivery probability of delivered orders placed after the cutoff.

    A logistic regression is trained only on orders delivered by the cutoff day. The main signal is
    the promised lead time relative to the typical delivery time for the customer's state.
    """
    cutoff = star.cutoff_day(days_held_out)
    delivered = with_delivery_dates(
        star.orders.where(F.col("order_status") == STATUS_DELIVERED)
    )
    orders_with_state = lookup(
        delivered, resolve_customer_states(star.dim_customers), "customer_id"
    )
    orders = materialize(
        lookup(orders_with_state, _build_parcel_features(star), "order_id").select(
            *("order_id", "order_date", "order_purchase_timestamp", "promised_on"),
            *("customer_state", "units", "grams", "delivered_on", "was_late"),
        )
    ).dropna(subset=["order_date", "was_late"])

    is_train = F.greatest("order_date", "delivered_on") <= cutoff
    mean_log_days = orders.where(is_train).selectExpr(f"avg({_LOG_DAYS})").scalar()
    state_effects = fit_group_effects(
        orders.where(is_train),
        "customer_state",
        F.expr(_LOG_DAYS) - mean_log_days,
        "state_slowness",
    )
    orders = orders.join(state_effects, "customer_state", "left")
    probability = fit_regression(
        orders.where(is_train), "was_late", _FEATURES, "binomial"
    )
    predictions = orders.where(F.col("order_date") > cutoff).select(
        "order_id", "order_date", "was_late", probability.alias("late_probability")
    )
    metrics = evaluate_ranking(predictions, "was_late", "late_probability")
    return Backtest("late delivery", predictions, metrics)
