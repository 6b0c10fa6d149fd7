"""Impute missing product categories from product dimensions and listing attributes."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.models.fitting import Backtest, is_held_out
from tillhouse.schemas import (
    CATEGORY_COLUMN,
    PRODUCT_COUNT_COLUMNS,
    PRODUCT_SIZE_COLUMNS,
)
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star

_FEATURES = PRODUCT_COUNT_COLUMNS + PRODUCT_SIZE_COLUMNS
# Prior weight, in products, for shrinking each category's scale toward the pooled scale.
_PRIOR_PRODUCTS = 20
# Use a heavy-tailed Student's t so that one mistyped feature value cannot dominate the score.
_DEGREES_OF_FREEDOM = 4


def _fit_category_profiles(train_df: DataFrame) -> DataFrame:
    """Return each category's product count and the location and scale of each feature."""
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in _FEATURES
    )
    category_stats = materialize(
        train_df.groupBy(CATEGORY_COLUMN).agg(
            F.count("*").alias("products"), *quartiles
        )
    )
    medians = [F.col(name)[1] for name in _FEATURES]
    scales = [(F.col(name)[2] - F.col(name)[0]) / 1.349 for name in _FEATURES]

    def weighted_mean(value: Column) -> Column:
        total_weight = F.sum(F.when(value.isNotNull(), F.col("products")))
        return F.coalesce(F.sum(value * F.col("products")) / total_weight, F.lit(1.0))

    pooled_medians, pooled_scales = category_stats.agg(
        F.array(*map(weighted_mean, medians)), F.array(*map(weighted_mean, scales))
    ).first()
    weight = F.col("products") / (F.col("products") + _PRIOR_PRODUCTS)
    locations = (
        F.coalesce(median, F.lit(pooled))
        for median, pooled in zip(medians, pooled_medians)
    )
    smoothed_scales = (
        F.greatest(
            F.coalesce(weight * scale + (1 - weight) * pooled, F.lit(1.0)), F.lit(0.05)
        )
        for scale, pooled in zip(scales, pooled_scales)
    )
    return category_stats.select(
        CATEGORY_COLUMN, "products", F.array(*locations), F.array(*smoothed_scales)
    )


def _update_best_category(profiles: list[Row]) -> Column:
    """Return the highest-scoring category among a product's current ``best`` and ``profiles``.

    Scores use naive Bayes over the product's available features; missing features are ignored.
    """

    def update_best(best: pd.DataFrame, features: pd.DataFrame) -> pd.DataFrame:
        values = features.to_numpy(float)
        best_scores = best["score"].to_numpy(copy=True)
        best_names = best["name"].to_numpy(object, copy=True)
        for name, product_count, locations, scales in profiles:
            loss = (
                (_DEGREES_OF_FREEDOM + 1)
                / 2
                * np.log1p(((values - locations) / scales) ** 2 / _DEGREES_OF_FREEDOM)
            )
            scores = math.log(product_count) - np.nansum(loss + np.log(scales), axis=1)
            best_names[scores > best_scores] = name
            best_scores = np.maximum(best_scores, scores)
        return pd.DataFrame({"score": best_scores, "name": best_names})

    return F.pandas_udf(update_best, "score double, name string")(
        "best", F.struct(*_FEATURES)
    )


def impute_categories(star: Star, block_size: int = 10_000) -> Backtest:
    """Predict a category for uncategorized products and for the holdout set.

    Every category is a candidate, however rare. Products are scored against about ``block_size``
    categories at a time to bound memory use.
    """
    log_features = (f"if({name} > 0, ln({name}), NULL) AS {name}" for name in _FEATURES)
    products = star.dim_products.selectExpr(
        "product_id", CATEGORY_COLUMN, *log_features
    )
    needs_prediction = is_held_out("product_id") | F.isnull(CATEGORY_COLUMN)
    profiles = _fit_category_profiles(products.where(~needs_prediction))

    initial_best = F.expr("struct(double('-inf') AS score, string(NULL) AS name)")
    scoring_df = products.where(needs_prediction).withColumn("best", initial_best)
    num_blocks = math.ceil(profiles.count() / block_size)
    for block in range(num_blocks):
        block_df = profiles.where(
            F.pmod(F.xxhash64(CATEGORY_COLUMN), num_blocks) == block
        )
        scoring_df = materialize(
            scoring_df.withColumn(
                "best", _update_best_category(sorted(block_df.collect()))
            )
        )

    predictions = scoring_df.selectExpr(
        "product_id", CATEGORY_COLUMN, "best.name AS predicted_category"
    )
    metrics = predictions.selectExpr(
        f"avg(int(predicted_category = {CATEGORY_COLUMN})) AS accuracy"
    )
    return Backtest("categories", predictions, metrics.first().asDict())
