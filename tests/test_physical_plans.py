"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, get_executed_plan, settings
from tillhouse import Star
from tillhouse.estimates.best_sellers import find_best_sellers
from tillhouse.operators import skew
from tillhouse.reports import customers, products, trends
from tillhouse.sources.layout import Layout
from tillhouse.warehouse.storage import store_table

# Simulate large tables: disable auto-broadcast joins and lower the skew threshold to a few KB.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def star(spark, sample_dir):
    return Star.from_folder(spark, sample_dir)


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \S*\[(.*?)\]", plan)
    return {name for scan in scans for name in re.findall(r"(\w+)#", scan)}


def test_report_prunes_columns_and_avoids_python_udfs(star):
    plan = get_executed_plan(trends.monthly_revenue(star))
    assert get_scanned_columns(plan) == {
        "order_id",
        "order_purchase_timestamp",
        "price",
        "freight_value",
    }
    assert "Python" not in plan


def test_repeat_customer_rate_does_not_scan_order_items(star):
    plan = get_executed_plan(customers.repeat_customer_rate(star))
    assert plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "report", [products.top_categories, customers.customer_segments]
)
def test_top_n_report_avoids_global_sort_and_window(star, report):
    plan = get_executed_plan(report(star))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("rangepartitioning|Window|Cartesian|NestedLoop", plan)


def test_hot_order_id_triggers_aqe_skew_join(spark, star):
    orders = star.raw["raw_orders"].repartition(16)
    hot_id_expr = "if(hash(customer_id) % 3 = 0, 'hot', order_id) AS order_id"
    raw = {
        "raw_orders": orders.selectExpr(hot_id_expr, *orders.columns[1:]),
        "raw_order_items": star.raw["raw_order_items"],
    }
    with settings(spark, LARGE_TABLE_CONF):
        assert "Join(skew=true)" in get_executed_plan(Star(raw).fact_orders)


def test_stored_fact_supports_predicate_pushdown_and_bucket_pruning(star, database):
    fact = store_table(star, "fact_orders", database, buckets=8)
    assert "EqualTo(order_status,canceled)" in get_executed_plan(
        fact.where("order_status = 'canceled'")
    )
    lookup_plan = get_executed_plan(
        fact.where("customer_id = 'c1'").groupBy("customer_id").count().limit(1)
    )
    assert "SelectedBucketsCount: 1 out of 8" in lookup_plan

    path = urlparse(fact.inputFiles()[0]).path
    bloom_sql = f"SELECT path_in_schema FROM parquet_metadata('{path}') WHERE bloom_filter_offset > 0"
    assert duckdb.sql(bloom_sql).fetchall() == [("order_id",), ("customer_id",)]
    keys_sql = f"SELECT order_status, order_date FROM '{path}'"
    assert (
        duckdb.sql(keys_sql).fetchall()
        == duckdb.sql(f"{keys_sql} ORDER BY ALL NULLS FIRST").fetchall()
    )


@pytest.mark.parametrize("hot", ["''", "NULL", "'it\\'s hot'"])
def test_hot_key_is_split_across_tasks_and_bucketing_is_preserved(
    spark, database, monkeypatch, hot
):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    df = spark.range(6000).selectExpr(
        f"if(id % 3 = 0, {hot}, string(id)) AS k", "md5(string(id)) v"
    )
    with settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.files.maxPartitionBytes": "16k"}
    ):
        database.replace("t", df.limit(9), Layout("k", 8))
        stored = database.replace("t", df, Layout("k", 8))
        assert to_multiset(stored) == to_multiset(df)
        hot_key_counts = (
            stored.where(f"k <=> {hot}").groupBy(F.spark_partition_id()).count()
        )
        assert max(row["count"] for row in hot_key_counts.collect()) < 1000
        with settings(
            spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
        ):
            assert "SelectedBucketsCount: 1 out of 8" in get_executed_plan(
                stored.where("k = '7'")
            )

        balanced = database.replace(
            "t", stored.where(f"NOT k <=> {hot}"), Layout("k", 8)
        )
        assert "Exchange" not in get_executed_plan(balanced.groupBy("k").count())
        assert [entry.name for entry in spark.catalog.listTables(database.name)] == [
            "t"
        ]


def test_find_best_sellers_avoids_python_udfs(star):
    assert not re.search(
        "Python|Arrow", get_executed_plan(find_best_sellers(star.items))
    )
