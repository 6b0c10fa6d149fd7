"""Check that basket sizes need one shuffle and each unordered item pair is shuffled only once."""

import pytest

from tests.support import (
    to_multiset,
    get_shuffle_row_counts,
    create_no_broadcast_session,
)
from tillhouse.operators import skew
from tillhouse.operators.cooccurrence import Baskets


@pytest.mark.concurrent
def test_neighbour_counts_shuffle_each_pair_once(spark):
    items_df = (
        create_no_broadcast_session(spark)
        .range(200)
        .selectExpr("id DIV 20 AS basket", "id AS item")
    )
    counts_df = Baskets(items_df).neighbour_counts()
    assert get_shuffle_row_counts(counts_df)[0] == 200 * 19 // 2
    assert to_multiset(counts_df) == to_multiset((item, 19) for item in range(200))


def test_basket_size_is_correct_above_task_row_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 20)
    items_df = spark.range(40).selectExpr("least(id DIV 2, 5) AS basket", "id AS item")
    expected = [(min(item // 2, 5), item, 2 if item < 10 else 30) for item in range(40)]
    assert to_multiset(Baskets(items_df.union(items_df)).members) == to_multiset(
        expected
    )
