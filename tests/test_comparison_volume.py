"""Check that copying and comparing warehouses avoids shuffling unchanged rows."""

import pytest

from tests.support import (
    to_multiset,
    collect_rows,
    get_shuffle_row_counts,
    create_no_broadcast_session,
)
from tillhouse import Database, Star
from tillhouse.quality.comparison import diff_tables
from tillhouse.sources.layout import Layout
from tillhouse.warehouse.storage import build_table_layouts, store_table


@pytest.mark.concurrent
def test_full_rows_are_shuffled_only_for_changed_keys(spark):
    df = create_no_broadcast_session(spark).range(5000)
    key_expr = "nullif(string(id), '0') AS k"
    before_df = df.selectExpr(key_expr, "id AS v")
    after_df = df.selectExpr(key_expr, "greatest(id, 2) AS v")
    diff_df = diff_tables(before_df, after_df).select("key_value", "changed_columns")
    assert sum(get_shuffle_row_counts(diff_df)) < 100
    assert {k: list(columns) for k, columns in collect_rows(diff_df)} == {
        None: ["v"],
        "1": ["v"],
    }


def test_stored_table_is_repartitioned_only_when_bucket_count_changes(
    spark, database, monkeypatch
):
    products_df = spark.range(100).selectExpr("string(id) AS product_id")
    database.replace(
        "dim_products", products_df, build_table_layouts(2)["dim_products"]
    )
    used_layouts = []
    original_writer = Layout.writer
    target_db = Database.in_scratch(spark)
    monkeypatch.setattr(
        Layout,
        "writer",
        lambda self, df: used_layouts.append(self) or original_writer(self, df),
    )
    for num_buckets in (2, 3):
        stored_df = store_table(
            Star({}).stored_in(database), "dim_products", target_db, num_buckets
        )
        assert (
            to_multiset(stored_df) == to_multiset(products_df)
            and len(stored_df.inputFiles()) == num_buckets
        )
    assert [layout.arrives_bucketed for layout in used_layouts] == [True, False]
