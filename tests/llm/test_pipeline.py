"""Tests for the corpus pipeline stages, both individually and chained end to end."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import collect_rows, table
from tillhouse.llm.corpus import read_table, store

BLANK_DOC_IDS = {-4, -3, -2, 9002}
# IDs of the edge-case rows that each stage drops. Mixing also drops rows over the token budget.
DROPPED_IDS_BY_STAGE = {
    "quality": BLANK_DOC_IDS,
    "near_duplicates": {None, 9001, 9004, 9008, 2**63 - 1},
    "personal_data": set(),
    "mixing": BLANK_DOC_IDS,
    "packing": set(),
}


def write_corpus(spark, tmp_path_factory, rows):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", []).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return corpus_dir


@pytest.mark.concurrent
def test_stages_on_generated_documents(spark, sample_dir):
    outputs = [read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(store(stage(spark, outputs[-1], sample_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    stage_texts = (
        dict(collect_rows(output.select("doc_id", "text"))) for output in outputs[1:-1]
    )
    filtered, deduplicated, redacted, mixed = stage_texts

    labels = collect_rows(
        read_table(spark, sample_dir, "labels").select("doc_id", "quality")
    )
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    groups = brute_force.near_duplicate_groups(filtered, 5)
    assert (
        deduplicated
        == {min_id: filtered[min_id] for _, min_id in groups.values()}
        != filtered
    )
    assert redacted.keys() == deduplicated.keys() and "[EMAIL]" in "".join(
        redacted.values()
    )
    for doc_id, text in redacted.items():
        assert not re.search(r"@|\d{4}", re.sub("[0-9a-f]{40}", "", text))
        assert text == deduplicated[doc_id] or re.search(r"\d", deduplicated[doc_id])
    assert mixed.items() < redacted.items()
    assert {row.doc_id for row in outputs[-1].collect()} == mixed.keys()


@pytest.mark.concurrent
@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_drops_expected_edge_case_rows(spark, tmp_path_factory, name):
    corpus_dir = write_corpus(spark, tmp_path_factory, [])
    output_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, make_edge_case_rows()), corpus_dir
    )
    dropped_ids = {row[0] for row in make_edge_case_rows()} - {
        row.doc_id for row in output_df.collect()
    }
    assert (
        dropped_ids >= DROPPED_IDS_BY_STAGE[name]
        if name == "mixing"
        else dropped_ids == DROPPED_IDS_BY_STAGE[name]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=len)
def test_pipeline_end_to_end(spark, tmp_path_factory, rows):
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path_factory, rows)
    ).collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert bool(token_counts) == bool(rows) and token_counts.keys() <= {
        -5,
        -1,
        9003,
        9005,
        9006,
        9007,
    }
