"""Impute missing freight values, which otherwise exclude entire items from total revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.fitting import (
    Backtest,
    fit_regression,
    fit_group_effects,
    is_held_out,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.modelling import resolve_order_month_and_state
from tillhouse.warehouse.star import Star

_FEATURES = (
    "coalesce(heft, 0)",
    "coalesce(bulk, 0)",
    "coalesce(heft * heft, 0)",
    "coalesce(bulk * bulk, 0)",
    "coalesce(heft * bulk, 0)",
    "heft IS NULL",
    "bulk IS NULL",
    "heft IS NULL AND bulk IS NULL",
)


def _build_shipment_features(star: Star) -> DataFrame:
    """Add each item's destination, log1p of kilograms (``heft``) and log1p of litres (``bulk``)."""
    size_cols = ("product_length_cm", "product_height_cm", "product_width_cm")
    litres_sql = " * ".join(f"double({name})" for name in size_cols) + " / 1000"
    product_sizes = star.dim_products.groupBy("product_id").agg(
        F.expr(
            "min(if(product_weight_g > 0, log1p(product_weight_g / 1000), NULL)) AS heft"
        ),
        F.expr(
            f"min(if(least({', '.join(size_cols)}) > 0, log1p({litres_sql}), NULL)) AS bulk"
        ),
    )
    destinations = resolve_order_month_and_state(star.orders, star.dim_customers).drop(
        "month_start"
    )
    return lookup(
        lookup(star.items.drop("price"), product_sizes, "product_id"),
        destinations,
        "order_id",
    )


def impute_freight(star: Star) -> Backtest:
    """Estimate freight for items with no freight value and for the holdout set.

    Freight is modelled as a product of three factors: a base rate regressed on weight and volume, a
    destination state effect, and a product effect for previously shipped products. Free shipping
    carries no information about the rate, so it is excluded from training.
    """
    items = materialize(_build_shipment_features(star))
    is_train = ~is_held_out("order_id") & (F.col("freight_value") > 0)
    log_freight = fit_regression(
        items.where(is_train), "ln(freight_value)", _FEATURES, "gaussian"
    )
    for key, prior_rows in (("customer_state", 10), ("product_id", 1)):
        residual = F.ln("freight_value") - log_freight
        effect_col = f"{key}_effect"
        effects = fit_group_effects(
            items.where(is_train), key, residual, effect_col, prior_rows
        )
        items = items.join(effects, key, "left")
        log_freight += F.coalesce(effect_col, F.lit(0.0))

    # Cap the estimate, since a mistyped size can fall far outside the training range.
    non_holdout_df = items.where(~is_held_out("order_id"))
    median_freight, max_freight = non_holdout_df.selectExpr(
        "double(percentile_approx(freight_value, 0.5))",
        "double(greatest(max(freight_value), 0))",
    ).first()
    estimate = F.least(F.exp(log_freight), F.lit(max_freight)).alias(
        "estimated_freight"
    )
    predictions = items.where(
        is_held_out("order_id") | F.isnull("freight_value")
    ).select("order_id", "product_id", "freight_value", estimate)
    actual = F.col("freight_value").cast("double")
    metrics = predictions.agg(
        F.avg(F.abs(actual - F.col("estimated_freight"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - median_freight)).alias("error_of_median"),
    )
    return Backtest("freight", predictions, metrics.first().asDict())
