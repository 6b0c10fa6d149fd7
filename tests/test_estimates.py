"""Tests that approximate queries stay within their error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import to_multiset, collect_rows, run_sql
from tillhouse import Star
from tillhouse.estimates import queries
from tillhouse.estimates.best_sellers import find_best_sellers
from tillhouse.estimates.order_values import audit_sample
from tillhouse.warehouse.sql import with_star_ctes


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def exact(query, folder):
    return run_sql(with_star_ctes(query), folder)[1]


def assert_close(estimates, customers):
    assert estimates.keys() == customers.keys()
    for group, estimate in estimates.items():
        assert estimate == pytest.approx(len(customers[group]), rel=0.03, abs=1), group


def test_approx_customer_counts(spark, folder):
    customers = defaultdict(set)
    for day, state, customer in exact(
        "SELECT order_date, customer_state, customer_unique_id FROM sales", folder
    ):
        if day and customer:
            customers["month,state", day.replace(day=1), state].add(customer)
            customers["month", day.replace(day=1), None].add(customer)
            customers["state", None, state].add(customer)
            customers["all", None, None].add(customer)
    actual = collect_rows(queries.approx_customer_counts(spark, folder))
    assert_close({row[:-1]: row[-1] for row in actual}, customers)


def test_approx_rolling_customers(spark, folder):
    daily_customers = defaultdict(set)
    for day, customer in exact(
        "SELECT order_date, customer_unique_id FROM sales", folder
    ):
        if day:
            daily_customers[day].update([customer] if customer else [])
    num_days = (
        (max(daily_customers) - min(daily_customers)).days + 1 if daily_customers else 0
    )
    days = [min(daily_customers) + timedelta(offset) for offset in range(num_days)]
    customers = {
        (day, window): set().union(
            *(daily_customers[d] for d in days[: index + 1][-window:])
        )
        for index, day in enumerate(days)
        for window in (30, 90, 365)
    }
    actual = collect_rows(queries.approx_rolling_customers(spark, folder))
    assert_close({row[:-1]: row[-1] for row in actual}, customers)


def test_approx_order_value_quantiles(spark, folder):
    values = dict(
        exact(
            "SELECT customer_state, list(total_revenue) FROM sales GROUP BY 1", folder
        )
    )
    actual = collect_rows(queries.approx_order_value_quantiles(spark, folder))
    assert len(actual) == 5 * len(values)
    for state, percentile, value in actual:
        revenues = values[state]
        assert value in revenues
        assert (
            100 * sum(r < value for r in revenues) / len(revenues) <= percentile + 0.25
        )
        assert (
            100 * sum(r <= value for r in revenues) / len(revenues) >= percentile - 0.25
        )


def test_sampled_aov_by_status(spark, folder):
    expected = exact(
        """SELECT order_status, count(*), avg(total_revenue), stddev_pop(total_revenue)
           FROM fact GROUP BY 1""",
        folder,
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(queries.sampled_aov_by_status(spark, folder))
    }
    assert len(actual) == len(expected)
    for status, order_count, mean, stddev in expected:
        assert actual[status][:2] == (order_count, min(order_count, 1000))
        tolerance = 1e-5 if order_count <= 1000 else 4 * stddev / 1000**0.5
        assert float(actual[status][2]) == pytest.approx(mean, abs=tolerance)


def test_audit_sample_is_subset_of_fact_table(spark, awkward_dir):
    star = Star.from_folder(spark, awkward_dir)
    fact = to_multiset(star.fact_orders)
    assert (
        to_multiset(audit_sample(star, n=5))
        < fact
        == to_multiset(audit_sample(star, n=1000))
    )


def test_approx_best_sellers(spark, folder):
    units = dict(
        exact(
            "SELECT product_id, count(*) FROM items WHERE #2 <> '' GROUP BY 1", folder
        )
    )
    total = sum(units.values())
    actual = dict(collect_rows(queries.approx_best_sellers(spark, folder)))
    assert actual.keys() >= {
        product for product, n in units.items() if n >= 0.005 * total
    }
    for product, estimate in actual.items():
        assert 0.0045 * total <= estimate <= units[product] <= estimate + 0.0005 * total


def test_finds_best_seller_that_is_rare_in_most_batches(spark):
    product_expr = "if(id < 430 OR id % 2500 = 0, 'bursty', string(id)) AS product_id"
    actual = dict(
        collect_rows(
            find_best_sellers(
                spark.range(90_000, numPartitions=3).selectExpr(product_expr)
            )
        )
    )
    assert actual.keys() == {"bursty"}
