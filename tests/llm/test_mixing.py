"""Tests for token budgets against hand-computed values, and for the documents sampled to fill them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import get_executed_plan, collect_rows, table
from tillhouse.llm import queries, recipe
from tillhouse.llm.mixing import Level, Mixture, compute_leaf_budgets, sample_mixture

LEVELS = [Level("lang", {"en": 3, "xx": 0}), Level("source", {"b": 2, ("de", "b"): 1})]
AVAILABLE_TOKENS = {
    "en a": 1000,
    "en b": 150,
    "en c": 1000,
    "de a": 60,
    "de b": 200,
    "xx a": 9999,
}


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("tokens", "epochs", "expected"),
    [
        (400, 1, (75, 150, 75, 50, 50)),
        # "en b" and "de a" are exhausted. Siblings cover the shortfall, so en:de stays at 3:1.
        (800, 1, (225, 150, 225, 60, 140)),
        # English exceeds its share only after all German tokens are exhausted.
        (1201, 1, (396, 150, 395, 60, 200)),
        (1200, 2, (300, 300, 300, 120, 180)),
        (10**15, 2, (2000, 300, 2000, 120, 400)),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, tokens, epochs, expected
):
    leaves = [(path.split(), n_tokens) for path, n_tokens in AVAILABLE_TOKENS.items()]
    supply_df = table(spark, "path array<string>, supply long", leaves)
    budgets = compute_leaf_budgets(
        supply_df, Mixture(LEVELS, tokens, max_epochs=epochs)
    ).collect()
    assert {" ".join(row.path): row.budget for row in budgets} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


@pytest.mark.concurrent
def test_each_leaf_samples_full_epochs_then_a_prefix_of_the_next(spark):
    rows = [
        (n, "word " * (1 + n % 9), "en", "b" if n % 4 == 0 else "a") for n in range(200)
    ]
    docs = documents(spark, rows)
    mixed_df = sample_mixture(docs, Mixture(LEVELS, tokens=900, seed=7))
    assert "Python" not in get_executed_plan(mixed_df)

    expected = []
    for source, budget in (("a", 300), ("b", 600)):
        epochs_df = docs.where(docs.source == source).withColumn(
            "e", F.explode(F.lit([0, 1, 2]))
        )
        ordered_df = epochs_df.orderBy(
            "e", F.xxhash64(F.lit(7), F.col("e").cast("long"), "doc_id")
        )
        for row in ordered_df.collect():
            n_words = len(row.text.split())
            if n_words > 2 * budget:
                break
            expected.append((row.doc_id, row.e))
            budget -= n_words
    assert sorted(collect_rows(mixed_df.select("doc_id", "epoch"))) == sorted(expected)


@pytest.mark.concurrent
def test_sampling_edge_cases_preserves_columns_and_drops_rows_without_tokens(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (1, "no language or source", None, None)]
    )
    mixed_df = sample_mixture(docs, Mixture(LEVELS, fraction=2, max_epochs=2))
    assert set(mixed_df.columns) == {*docs.columns, "n_tokens", "leaf_budget"}
    non_blank_rows = [
        (row.doc_id, row.text) for row in docs.collect() if (row.text or "").strip()
    ]
    assert Counter(collect_rows(mixed_df.select("doc_id", "text"))) == Counter(
        non_blank_rows * 2
    )
    assert set(collect_rows(mixed_df.select("epoch", "path"))) == {
        (0, "path"),
        (1, "path"),
    }
    assert collect_rows(sample_mixture(documents(spark, []), Mixture(LEVELS))) == []


@pytest.mark.concurrent
def test_query_matches_standard_domain_weights(spark, sample_dir, sample_texts):
    mixed_df = queries.training_mixture(spark, sample_dir)
    total_tokens = sum(len(text.split()) for text in sample_texts.values())
    shares = dict(
        collect_rows(mixed_df.groupBy("domain").agg(F.sum("n_tokens") / total_tokens))
    )
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.015)
