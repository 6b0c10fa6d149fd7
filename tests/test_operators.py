"""Tests for skew-resistant operators against brute-force results, with data in many partitions."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import to_multiset, collect_rows, settings, table
from tillhouse.operators import components, joins, skew
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.joins import join_left, match_few_keys
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.running import join_as_of, with_running_columns
from tillhouse.operators.sampling import sample_per_group


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def events(spark):
    """Return events with a hot key (~50%), a null key, many small groups and mostly null notes."""
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 8 + list("abcdefxyz")
    rows = [
        (
            rng.choice(keys),
            time,
            rng.randrange(-5, 20),
            time if time % 97 == 5 else None,
        )
        for time in range(600)
    ]
    return table(spark, "key string, time long, amount long, note long", rows)


@pytest.mark.parametrize("group_by", [["key"], []], ids=["per group", "whole table"])
def test_running_columns_match_window_functions(events, group_by):
    window = Window.partitionBy(*group_by).orderBy(F.desc("time"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = events.select(
        "*", F.sum("amount").over(window), F.last("note", True).over(preceding)
    )
    columns = {
        "totals": {"total": F.col("amount")},
        "previous": {"last_note": F.col("note")},
    }
    assert to_multiset(
        with_running_columns(events, group_by, [F.desc("time")], **columns)
    ) == to_multiset(expected)


def test_as_of_join_uses_latest_version_even_if_value_is_null(spark):
    versions = [
        ("a", None, "first"),
        ("a", 5, None),
        ("a", 8, "last"),
        ("b", 3, "only"),
    ]
    df = table(
        spark, "key string, time long", [(k, t) for k in "abc" for t in (2, 5, 8, 9)]
    )
    history = table(spark, "key string, time long, v string", versions)
    actual = join_as_of(df, history, "key", "time", "v")
    assert [row.v for row in actual.orderBy("key", "time").collect()] == [
        *("first", None, "last", "last"),
        *(None, "only", "only", "only"),
        *(None, None, None, None),
    ]


def test_exact_quantiles(events):
    events = events.dropna(subset="key")
    amounts = collect_rows(
        events.groupBy("key").agg(F.sort_array(F.collect_list("amount")))
    )
    expected = [
        (k, len(a), a[(len(a) - 1) // 2], a[(9 * len(a) - 1) // 10]) for k, a in amounts
    ]
    assert to_multiset(
        exact_quantiles(events, "key", "amount", {"p50": 50, "p90": 90})
    ) == to_multiset(expected)


def test_top_n_per_group(events):
    order_by = [F.desc("amount"), "time"]
    rank = F.row_number().over(Window.partitionBy("key").orderBy(order_by))
    expected = events.withColumn("rank", rank).where("rank <= 7")
    assert to_multiset(
        top_n_per_group(events.repartition(5), ["key"], order_by, 7)
    ) == to_multiset(expected)


def test_sample_depends_on_seed_but_not_partitioning(events):
    sample = to_multiset(sample_per_group(events, ["key"], 30, seed=1))
    assert sample == to_multiset(
        sample_per_group(events.repartition(3), ["key"], 30, seed=1)
    )
    assert sample != to_multiset(sample_per_group(events, ["key"], 30, seed=2))
    assert not sample - to_multiset(events)
    sizes = Counter(row.key for row in events.collect())
    assert Counter(row[0] for row in sample) == {
        key: min(30, n) for key, n in sizes.items()
    }


def test_duplicate_and_distinct_rows_are_sampled_at_same_rate(spark):
    df = spark.range(6000).selectExpr(
        "id % 10 AS stratum", "if(id < 2000, -1, id) AS value"
    )
    sample = sample_per_group(df, ["stratum"], 150, seed=3)
    duplicate_counts = Counter(
        row.stratum for row in sample.where("value = -1").collect()
    )
    assert all(30 <= duplicate_counts[stratum] <= 70 for stratum in range(10))
    assert 450 <= duplicate_counts.total() <= 550


@pytest.mark.parametrize("chunk_rows", [1, 1000])
def test_connected_components_of_chain_star_and_cycle_graphs(spark, chunk_rows):
    chain = [f"n{n}" for n in random.Random(2).sample(range(1000), 40)]
    leaves = ["ｚ", "𝒳", *(f"𝒳{n}" for n in range(30))]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "𝒴") for leaf in leaves),
        *["ab", "bc", "ca", "ab", "dd"],
    ]
    groups = [chain, [*leaves, "𝒴"], "abc"]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = connected_components(
            table(spark, "a string, b string", edges), chunk_rows
        )
    assert to_multiset(actual) == to_multiset(expected)


def test_connected_components_uses_distributed_algorithm_for_small_graph(spark):
    chain = spark.range(40).selectExpr("id + 1", "id")
    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        patch.object(
            components, "_large_star", wraps=components._large_star
        ) as large_star,
    ):
        actual = connected_components(chain)
    assert large_star.called
    assert to_multiset(actual) == to_multiset((node, 0) for node in range(1, 41))


@pytest.mark.parametrize("bulk_size", [1, 5, 1000])
def test_cooccurrence_counts_are_independent_of_bulk_threshold(spark, bulk_size):
    rng = random.Random(3)
    itemsets = [
        rng.sample(range(60), size)
        for size in [45, 25, 25, 12, 6, 6, *[1, 2, 3, 4] * 8]
    ]
    itemsets.append([99])
    pairs = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    rows = [(basket, item) for basket, items in enumerate(itemsets) for item in items]
    baskets = Baskets(
        table(spark, "basket long, item long", rows + rows[:20]), bulk_size
    )
    assert to_multiset(baskets.repeated_pairs()) == to_multiset(
        (*pair, n) for pair, n in pairs.items() if n > 1
    )
    assert dict(collect_rows(baskets.neighbour_counts())) == Counter(
        i for pair in pairs for i in pair
    )


def test_large_basket_avoids_pair_explosion(spark):
    large_basket = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    baskets = Baskets(large_basket.union(spark.range(10).selectExpr("id div 2", "id")))
    assert to_multiset(baskets.repeated_pairs()) == to_multiset(
        (item, item + 1, 2) for item in range(0, 10, 2)
    )
    assert collect_rows(baskets.neighbour_counts().groupBy("neighbours").count()) == [
        (99_999, 100_000)
    ]


def test_overlapping_large_baskets_avoid_pair_explosion(spark):
    df = spark.range(300_000).selectExpr("id % 3 AS basket", "id div 3 AS item")
    baskets = Baskets(
        df.withColumn("item", F.expr("if(basket = 2, item + 60000, item)"))
    )
    counts = baskets.neighbour_counts().groupBy("neighbours").count()
    assert to_multiset(counts) == to_multiset([(99_999, 120_000), (159_999, 40_000)])


def test_left_join_with_skewed_right_side(spark, events, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 50)
    left = table(spark, "n long, key string", enumerate(["hot", "hot", "a", "q", None]))
    assert {row.key for row in skew.find_hot_keys(events, "key", 50).collect()} == {
        "hot",
        None,
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(join_left(left, events, "key")) == to_multiset(
            left.join(events, "key", "left")
        )


@pytest.mark.parametrize("words", [1, 2**19])
def test_match_few_keys_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    matched = [(None,), *((str(n),) for n in range(30))]
    unmatched = [(f"x{n}",) for n in range(300)]
    df = table(spark, "k string", 2 * matched + unmatched)
    keys = table(spark, "k string", matched)
    assert to_multiset(match_few_keys(df, keys, "left_semi")) == to_multiset(
        2 * matched
    )
    assert to_multiset(match_few_keys(df, keys, "left_anti")) == to_multiset(unmatched)
