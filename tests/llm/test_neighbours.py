"""Tests for the approximate nearest neighbour index against brute-force search."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import collect_rows, table
from tillhouse.llm import queries
from tillhouse.llm.cross_polytope import CrossPolytope, hadamard
from tillhouse.llm.neighbours import SearchConfig, nearest_neighbours


def create_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<float>, rank string, buckets string"
    return table(spark, schema, [(*row, "x", "y") for row in rows])


def recall(neighbours_df, ids, matrix):
    """Validate scores, ranks and tie-breaking, then return the mean recall@20."""
    results_by_query = defaultdict(list)
    index_by_id = dict(zip(ids, range(len(ids))))
    recalls = []
    for query_id, rank, vec_id, score in sorted(collect_rows(neighbours_df)):
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id])
    assert results_by_query.keys() == {vec_id for vec_id in ids if vec_id % 20 == 0}
    for query_id, actual in results_by_query.items():
        scores = (matrix.astype(float) * matrix[index_by_id[query_id]]).sum(axis=1)
        expected = sorted(
            (-s, vec_id) for s, vec_id in zip(scores, ids) if vec_id != query_id
        )[:20]
        assert actual == sorted(set(actual)) and len(actual) == 20
        assert [-s for s, _ in actual] == pytest.approx(
            [scores[index_by_id[v]] for _, v in actual], 1e-12
        )
        recalls.append(len({v for _, v in actual} & {v for _, v in expected}) / 20)
    return np.mean(recalls)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_multiprobe_starts_at_primary_bucket_and_covers_all_buckets():
    index = CrossPolytope(8, tables=3, bits=6)
    points = np.random.default_rng(0).normal(size=(9, 8))
    probed_buckets = index.buckets(points, 1000)
    assert (probed_buckets[:, :, :1] == index.buckets(points * 7)).all()
    assert (np.sort(probed_buckets.reshape(9, -1)) == np.arange(3 * 64)).all()


@pytest.mark.concurrent
def test_recall_on_generated_embeddings(spark, sample_dir):
    columns = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    neighbours_df = queries.nearest_embeddings(spark, sample_dir)
    assert (
        recall(neighbours_df, columns["vec_id"], np.array(columns["embedding"])) >= 0.93
    )


@pytest.mark.concurrent
def test_recall_with_varying_norms_many_duplicates_and_split_buckets(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(6000, 24)) * rng.uniform(0.5, 2, (6000, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    config = SearchConfig(tables=8, bucket_rows=16, block_rows=12, sampled_queries=100)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), config
    )
    assert recall(neighbours_df, range(6000), matrix) >= 0.93


@pytest.mark.concurrent
def test_multi_pass_search_matches_single_pass_including_ties(spark):
    matrix = np.random.default_rng(2).integers(-2, 3, (1500, 8)).astype(float)
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))

    def run_search(tables_at_once):
        config = SearchConfig(
            tables=3, tables_at_once=tables_at_once, pass_rows=0, bucket_rows=32
        )
        return sorted(
            collect_rows(
                nearest_neighbours(
                    vectors_df, vectors_df.where("vec_id % 20 = 0"), config
                )
            )
        )

    assert run_search(2) == run_search(3)


@pytest.mark.concurrent
def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, -2.0]),
        (3, [3.0]),
        *[(2, [1.0, 1.0])] * 2,
        (None, [9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_vector_rows, *zip(range(20, 140, 20), invalid_vectors)]
    )
    neighbours_df = nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"))
    assert sorted(collect_rows(neighbours_df)) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -5.0),
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=len)
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        collect_rows(
            nearest_neighbours(
                create_vectors_df(spark, rows), create_vectors_df(spark, rows)
            )
        )
        == []
    )
