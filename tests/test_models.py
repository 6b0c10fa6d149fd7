"""Tests for model output rows, prediction quality and the absence of holdout data leakage."""

import math
import shutil
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

import duckdb
import numpy as np
import pytest

from tests.support import assert_matches_sql, collect_rows, run_sql
from tillhouse import Database, Star
from tillhouse.models import (
    categories,
    clusters,
    customer_outlook,
    forecast,
    freight,
    lateness,
    sql,
)
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.warehouse.sql import with_star_ctes, parse_column_sql

PURCHASE_DAY = f"({parse_column_sql('order_purchase_timestamp')})::DATE"


def recent_purchase_predicate(days):
    return f"{PURCHASE_DAY} > max({PURCHASE_DAY}) OVER () - {days}"


def holdout_predicate(key):
    return f"trim({key}, ' ')[-1] IN ('0', '1', '2')"


def ranking(rows, _):
    labels = rows.iloc[:, -2]
    ranks = rows.iloc[:, -1].rank()
    return {
        "area_under_roc": (ranks[labels].mean() - (labels.sum() + 1) / 2)
        / (~labels).sum()
    }


def spending(rows, _):
    actual = rows.future_revenue.astype(float)
    top_decile = rows.predicted_revenue.nlargest(len(rows) // 10).index
    return {
        "top_tenth_share": actual[top_decile].sum() / actual.sum(),
        "predicted_to_actual": rows.predicted_revenue.sum() / actual.sum(),
    }


def freight_errors(rows, folder):
    median_sql = with_star_ctes(
        f"SELECT median(freight_value) FROM items WHERE NOT {holdout_predicate('order_id')}"
    )
    actual = rows.freight_value.astype(float)
    median = float(run_sql(median_sql, folder)[1][0][0])
    return {
        "mean_absolute_error": (actual - rows.estimated_freight).abs().mean(),
        "error_of_median": (actual - median).abs().mean(),
    }


def accuracy(rows, _):
    labeled = rows.dropna(subset="product_category_name")
    return {
        "accuracy": (labeled.predicted_category == labeled.product_category_name).mean()
    }


def forecast_errors(rows, folder):
    daily_sql = (
        "SELECT (customer_state, order_date), sum(total_revenue) FROM sales GROUP BY 1"
    )
    revenue = dict(run_sql(with_star_ctes(daily_sql), folder)[1])
    start = rows.forecast_date.min()
    seasonal_naive = [
        float(revenue.get((state, start + timedelta((day - start).days % 7 - 7)), 0))
        for state, day in zip(rows.customer_state, rows.forecast_date)
    ]
    actual = rows.actual_revenue.astype(float)
    return {
        "absolute_error": (actual - rows.forecast_revenue).abs().sum(),
        "error_of_last_week": (actual - seasonal_naive).abs().sum(),
    }


@dataclass(frozen=True)
class ModelCase:
    run: Callable
    known_columns: str
    # Computes evaluation metrics from the predictions and the data folder.
    measure: Callable
    is_good: Callable
    # Leakage check: a (table, column, predicate, value) update that must not affect predictions.
    hidden: tuple[str, str, str, str]


MODELS = {
    "repeat purchase": ModelCase(
        customer_outlook.repeat_purchase,
        sql.REPEAT_PURCHASE_OUTCOMES,
        ranking,
        lambda metrics: metrics["area_under_roc"] >= 0.78,
        ("raw_orders", "customer_id", recent_purchase_predicate(180), "nobody"),
    ),
    "future value": ModelCase(
        customer_outlook.future_value,
        sql.FUTURE_VALUE_OUTCOMES,
        spending,
        lambda m: m["top_tenth_share"] >= 0.6
        and 0.7 <= m["predicted_to_actual"] <= 1.5,
        ("raw_orders", "order_id", recent_purchase_predicate(180), "nothing"),
    ),
    "late delivery": ModelCase(
        lateness.late_delivery,
        sql.LATE_DELIVERY_OUTCOMES,
        ranking,
        lambda metrics: metrics["area_under_roc"] >= 0.78,
        (
            "raw_orders",
            "order_delivered_customer_date",
            recent_purchase_predicate(180),
            "1/1/2022 0:0",
        ),
    ),
    "freight": ModelCase(
        freight.impute_freight,
        sql.FREIGHT_TO_ESTIMATE,
        freight_errors,
        lambda metrics: metrics["mean_absolute_error"]
        <= 0.45 * metrics["error_of_median"],
        ("raw_order_items", "freight_value", holdout_predicate("order_id"), "9999"),
    ),
    "categories": ModelCase(
        categories.impute_categories,
        sql.CATEGORIES_TO_SUGGEST,
        accuracy,
        lambda metrics: metrics["accuracy"] >= 0.6,
        (
            "raw_products",
            "product_category_name",
            holdout_predicate("product_id"),
            "other",
        ),
    ),
    "forecast": ModelCase(
        forecast.forecast_daily_revenue,
        sql.REVENUE_TO_FORECAST,
        forecast_errors,
        lambda metrics: metrics["absolute_error"]
        <= 0.9 * metrics["error_of_last_week"],
        ("raw_orders", "order_id", recent_purchase_predicate(28), "nothing"),
    ),
}


def predictions(backtest):
    return sorted(row[-1] for row in backtest.predictions.collect())


def copy_with_altered_column(source, target, table, column, rows, value):
    """Copy the raw tables, overwriting one column's parseable values where `rows` is true."""
    target.mkdir()
    for other_table in RAW_COLUMNS.keys() - {table}:
        shutil.copy(f"{source}/{other_table}.parquet", target)
    expr = f"if({rows} AND {parse_column_sql(column)} IS NOT NULL, '{value}', {column}) AS {column}"
    with duckdb.connect() as connection:
        altered = connection.sql(
            f"SELECT * REPLACE ({expr}) FROM '{source}/{table}.parquet'"
        )
        altered.write_parquet(f"{target}/{table}.parquet")
    return str(target)


@pytest.fixture(scope="module")
def trials(spark, in_background, sample_dir, awkward_dir, empty_dir, tmp_path_factory):
    folders = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    root = tmp_path_factory.mktemp("altered")

    def run_case(case):
        dataset, name = case
        model = MODELS[name]
        backtest = model.run(Star.from_folder(spark, folders[dataset]))
        ground_truth = backtest.predictions.select(backtest.predictions.columns[:-1])
        assert_matches_sql(ground_truth, model.known_columns, folders[dataset])
        predicted = predictions(backtest)
        assert all(
            isinstance(value, str) or 0 <= value < math.inf for value in predicted
        )
        if dataset == "sample":
            database = Database.in_scratch(spark)
            metrics = model.measure(backtest.reported(database).toPandas(), sample_dir)
            assert model.is_good(metrics), metrics
            stored = database[database.tables()[0]].first()
            assert {name: stored[name] for name in metrics} == pytest.approx(
                metrics, rel=0.02
            )
            altered = Star.from_folder(
                spark, copy_with_altered_column(sample_dir, root / name, *model.hidden)
            )
            expected = (
                predicted
                if name == "categories"
                else pytest.approx(predicted, rel=1e-8)
            )
            assert predictions(model.run(altered)) == expected

    return in_background(run_case)


@pytest.mark.parametrize(
    "case",
    [(dataset, name) for dataset in ("sample", "awkward", "empty") for name in MODELS],
    ids="-".join,
)
def test_model(trials, case):
    trials[case].result()


@pytest.mark.concurrent
def test_imputes_rare_category_despite_class_imbalance(spark):
    category_expr = "if(id < 30, 'pianos', 'kind ' || id % 5)"
    feature_expr = "string(if(id < 30, 90000 + id, 10 * (1 + id % 5) + id % 3))"
    products = spark.range(400_030).selectExpr(
        "string(id)", category_expr, *[feature_expr] * 7
    )
    star = Star({"raw_products": products.toDF(*RAW_COLUMNS["raw_products"])})
    scored = categories.impute_categories(star, block_size=2).predictions
    counts = collect_rows(
        scored.groupBy("product_category_name", "predicted_category").count()
    )
    assert ("pianos", "pianos", 9) in counts and all(a == b for a, b, _ in counts)


@pytest.mark.concurrent
def test_history_long_before_cutoff_affects_forecast(star_of):
    def forecast_total(old_price):
        days = [date(2023, 1, 1) + timedelta(n) for n in range(300)]
        prices = [
            old_price if n < 300 - 28 - 100 else 100 + n * 37 % 50 for n in range(300)
        ]
        star = star_of(
            raw_customers=[("c", "u", "AA")],
            raw_orders=[(str(day), "c", "", f"{day:%d/%m/%Y} 9:00") for day in days],
            raw_order_items=[
                (str(day), "p", str(price), "0") for day, price in zip(days, prices)
            ],
        )
        return sum(predictions(forecast.forecast_daily_revenue(star)))

    assert 1.02 < forecast_total(1000) / forecast_total(1) < 1.2


@pytest.mark.concurrent
def test_clusters_are_compact(spark, sample_dir):
    customers = clusters.rfm_clusters(Star.from_folder(spark, sample_dir))
    assert_matches_sql(
        customers.drop("cluster_no"), sql.CUSTOMERS_TO_CLUSTER, sample_dir
    )
    values = np.array([row[1:] for row in customers.collect()], dtype=float)
    points, labels = np.log1p(values[:, :3].clip(0)), values[:, 3].astype(int) - 1
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.concurrent
@pytest.mark.parametrize("people", [0, 1, 3])
def test_too_few_or_identical_customers_share_one_cluster(star_of, people):
    star = star_of(
        raw_orders=[
            (f"o{n}", f"c{n}", "delivered", "1/1/2023 0:0") for n in range(people)
        ],
        raw_customers=[(f"c{n}", f"u{n}") for n in range(people)],
    )
    assert [row.cluster_no for row in clusters.rfm_clusters(star).collect()] == [
        1
    ] * people


@pytest.mark.concurrent
def test_handles_fewer_distinct_feature_vectors_than_clusters(star_of):
    star = star_of(
        raw_orders=[
            (f"o{n}", f"c{n}", "delivered", f"{1 + n % 2}/1/2023 0:0") for n in range(3)
        ],
        raw_customers=[(f"c{n}", f"u{n}") for n in range(3)],
    )
    first, second, third = (
        row.cluster_no for row in sorted(clusters.rfm_clusters(star).collect())
    )
    assert first == third != second
