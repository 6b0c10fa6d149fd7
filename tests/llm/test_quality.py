"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import numpy as np
import pytest

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import collect_rows, table
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality import CoTrainingConfig, co_train, score


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


@pytest.mark.concurrent
def test_holdout_accuracy_and_calibration(spark, sample_dir):
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = co_train(
        docs, labels_df.where("doc_id % 2 = 0"), CoTrainingConfig(per_round=60)
    )
    assert min(map(min, model.exchanged)) > 0
    holdout_pdf = (
        score(docs, model).join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    )
    assert (holdout_pdf.keep == holdout_pdf.quality).mean() >= 0.97
    assert np.mean((holdout_pdf.quality_score - holdout_pdf.quality) ** 2) <= 0.025


@pytest.mark.concurrent
def test_content_view_learns_unlabelled_spam_pattern_from_pseudo_labels(spark):
    clean_rows = [(n, generate_text(n, 60), "en", "library") for n in range(200)]
    pipe_spam = [
        (n, generate_text(n, 60).replace(" ", " | "), "en", "farm")
        for n in range(200, 260)
    ]
    tilde_spam = [
        (n, generate_text(n, 60).replace(" ", " ~ "), "en", "farm")
        for n in range(300, 400)
    ]
    docs = documents(spark, clean_rows + pipe_spam + tilde_spam)
    labels_df = labels(
        spark, [*((n, 1) for n in range(100)), *((n, 0) for n in range(200, 260))]
    )

    def score_tilde_spam(rounds):
        scored_df = score(
            docs,
            co_train(docs, labels_df, CoTrainingConfig(rounds=rounds, per_round=40)),
        )
        return scored_df.where("doc_id >= 300").agg({"content_score": "avg"}).first()[0]

    assert score_tilde_spam(2) < 0.1 < 0.3 < score_tilde_spam(0)


@pytest.mark.concurrent
def test_scores_all_edge_case_rows_and_rejects_blank_texts(spark):
    docs = documents(spark, make_edge_case_rows())
    labels_df = labels(
        spark, [(-5, 1), (-5, 1), (9007, 1), (-4, 1), (None, 0), (9001, None), (77, 0)]
    )
    scored_rows = score(
        docs, co_train(docs, labels_df, CoTrainingConfig(rounds=1))
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    for row in scored_rows:
        assert 0.5 < row.quality_score <= 1 and row.size == "size"
        assert row.keep is bool((row.text or "").strip())


@pytest.mark.concurrent
def test_model_without_labels_keeps_documents_with_neutral_score(spark):
    empty_df = documents(spark, [])
    model = co_train(empty_df, labels(spark, []), CoTrainingConfig(rounds=1))
    assert collect_rows(score(empty_df, model)) == []
    scored_row = score(documents(spark, [(1, "text")]), model).first()
    assert scored_row.keep and scored_row.quality_score == pytest.approx(0.5)
