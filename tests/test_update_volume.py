"""Tests that a change batch only shuffles rows for affected keys, even on unbucketed tables."""

import pytest

from tests.support import (
    to_multiset,
    get_shuffle_row_counts,
    create_no_broadcast_session,
)
from tillhouse.sources.batch_tables import MergeTable
from tillhouse.sources.scratch import new_scratch_path


@pytest.mark.concurrent
def test_prefiltered_merge_table_avoids_shuffling_snapshot(spark):
    session = create_no_broadcast_session(spark)
    path = new_scratch_path(session, "merged")
    key_expr = "nullif(string(id), '0') AS k"
    merge_table = MergeTable(session, path, "k string, v long", ["k"], sifted=True)
    merge_table.start(session.range(5000).selectExpr(key_expr, "id AS v"))
    merge_table.merge(
        1, session.range(3).selectExpr(key_expr, "-1 AS v"), removed="k = '2'"
    )

    full_df = merge_table.read()
    subset_df = merge_table.read(among=session.range(4).selectExpr(key_expr))
    assert (
        sum(get_shuffle_row_counts(full_df)) < 100
        and sum(get_shuffle_row_counts(subset_df)) < 100
    )
    assert to_multiset(subset_df) == to_multiset([(None, -1), ("1", -1), ("3", 3)])
    assert to_multiset(full_df) == to_multiset(
        [(None, -1), ("1", -1), *((str(n), n) for n in range(3, 5000))]
    )
