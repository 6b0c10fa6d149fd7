"""Helpers for fitting MLlib regressions and reporting evaluation metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.database import Database
from tillhouse.sources.scratch import materialize

_log = logging.getLogger(__name__)

_INVERSE_LINKS = {
    "gaussian": "{}",
    "binomial": "1 / (1 + exp(-({})))",
    "poisson": "exp({})",
}


@dataclass(frozen=True)
class Backtest:
    """A model's predictions and its evaluation metrics on held-out data."""

    name: str
    predictions: DataFrame
    quality: dict[str, float | None]

    def reported(self, database: Database) -> DataFrame:
        """Log the metrics, write them to the ``<name>_quality`` table, and return predictions."""
        table_name = f"{self.name.replace(' ', '_')}_quality"
        metric_cols = (
            F.lit(value).cast("double").alias(name)
            for name, value in self.quality.items()
        )
        database.replace(
            table_name, database.spark.range(1, numPartitions=1).select(*metric_cols)
        )
        _log.info("%s.%s: %s", database.name, table_name, self.quality)
        return self.predictions


def fit_regression(
    df: DataFrame, label: str, features: Sequence[str], family: str
) -> Column:
    """Fit a generalized linear model, and return its prediction as a plain column expression.

    Label and features are SQL expressions that must not be null. Constant features are dropped. If
    the label or all features are constant, the prediction is the mean label, or 0 for empty input.
    """
    exprs = [f"CAST({expr} AS DOUBLE)" for expr in (label, *features)]
    label_mean, label_varies, *feature_varies = df.selectExpr(
        f"avg({exprs[0]})", *(f"min({expr}) < max({expr})" for expr in exprs)
    ).first()
    feature_exprs = [expr for expr, varies in zip(exprs[1:], feature_varies) if varies]
    if not (label_varies and feature_exprs):
        return F.lit(label_mean or 0.0)

    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    train_df = df.select(F.expr(exprs[0]).alias("label"), vector.alias("features"))
    model = GeneralizedLinearRegression(family=family, regParam=1e-4, tol=1e-2).fit(
        train_df
    )
    terms = (
        f"{float(coef)!r}D * {expr}"
        for coef, expr in zip(model.coefficients, feature_exprs)
    )
    return F.expr(
        _INVERSE_LINKS[family].format(" + ".join([f"{model.intercept!r}D", *terms]))
    )


def fit_group_effects(
    df: DataFrame, key: str, residual: Column, output_col: str, prior_rows: int = 10
) -> DataFrame:
    """Return the mean residual per key as ``output_col``, shrinking small groups more toward 0."""
    effect = F.expr(f"sum(residual) / (count(residual) + {prior_rows}) AS {output_col}")
    return materialize(
        df.select(key, residual.alias("residual")).groupBy(key).agg(effect)
    )


def evaluate_ranking(
    predictions: DataFrame, label_col: str, score_col: str
) -> dict[str, float | None]:
    """Return the row count, positive count and ROC AUC (None unless both classes are present)."""
    row_count, positive_count = predictions.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    auc = None
    if 0 < positive_count < row_count:
        labelled = predictions.selectExpr(
            f"CAST({label_col} AS DOUBLE) AS label", score_col
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            labelled
        )
    return {"rows": row_count, "positives": positive_count, "area_under_roc": auc}


def is_held_out(key: str) -> Column:
    """Check whether an ID is in the holdout set. IDs are hexadecimal, so about 3 in 16 are."""
    return F.expr(f"(right({key}, 1) IN ('0', '1', '2')) IS TRUE")
