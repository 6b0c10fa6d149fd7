"""Tests for PageRank and recommendations against brute-force reference results."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest
from tests.support import collect_rows, run_sql
from tillhouse import Star
from tillhouse.mining import queries
from tillhouse.mining.centrality import copurchase_rank
from tillhouse.warehouse.sql import with_star_ctes


@pytest.mark.concurrent
@pytest.mark.parametrize("relay_size", [2, 4])
def test_copurchase_rank_equals_pagerank_over_all_pairs(spark, awkward_dir, relay_size):
    baskets_sql = with_star_ctes("""
        SELECT list(DISTINCT product_id) FROM items
        WHERE order_id <> '' AND product_id <> '' GROUP BY order_id""")
    graph = defaultdict(Counter)
    for (products,) in run_sql(baskets_sql, awkward_dir)[1]:
        for src, dst in permutations(products, 2):
            graph[src][dst] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        contribs = {p: scores[p] / graph[p].total() for p in graph}
        inflow = {
            p: sum(contribs[q] * weight for q, weight in graph[p].items())
            for p in graph
        }
        scores = {p: 0.15 / len(graph) + 0.85 * inflow[p] for p in graph}

    actual = copurchase_rank(
        Star.from_folder(spark, awkward_dir), relay_size=relay_size
    ).collect()
    assert {r.product_id: r.linked_products for r in actual} == {
        p: len(graph[p]) for p in graph
    }
    assert {r.product_id: r.score for r in actual} == pytest.approx(scores, rel=1e-10)


@pytest.mark.concurrent
@pytest.mark.parametrize("query", [queries.product_copurchase_rank])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
