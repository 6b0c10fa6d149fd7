"""Tests for MinHash groups and edit fingerprints against brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import to_multiset, collect_rows
from tillhouse.llm import edit_fingerprints, queries, stars
from tillhouse.llm.edit_fingerprints import (
    EditEmbedding,
    group_by_edit_distance,
    is_within_edit_distance,
)
from tillhouse.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups


def make_near_duplicate_clusters():
    """Build near-threshold copies, a chain with dissimilar ends, and pairs far from their centre."""
    base = generate_text("base", 150)
    chain = [generate_text("chain", 150)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    distant_variants = [replace_random_words(base, -n, 6) for n in range(10)]
    texts = [
        base,
        *(replace_random_words(base, n, n % 5) for n in range(60)),
        *chain[::-1],
        *distant_variants,
    ]
    texts += [replace_random_words(text, 0, 1) for text in distant_variants]
    texts += [
        "a b c d e f g h i",
        "A B C D E F G H",
        "a b c d e f",
        "É x",
        "é X",
        "é  x",
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def apply_random_edits(text, seed, n_edits):
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(("", "§", "§" + text[pos])) + text[pos + 1 :]
    return text


@pytest.mark.concurrent
@pytest.mark.parametrize("case", ["whole stars", "split stars", "empty"])
def test_minhash_groups_match_brute_force(spark, case):
    rows = [] if case == "empty" else make_near_duplicate_clusters()
    block_size = 500 if case == "split stars" else 250_000
    groups_df = near_duplicate_groups(documents(spark, rows), block_size=block_size)
    expected = brute_force.near_duplicate_groups(get_texts_by_id(rows), 5)
    assert to_multiset(groups_df) == to_multiset(
        (d, n, group, d == group) for d, (n, group) in expected.items()
    )


@pytest.mark.concurrent
def test_query_on_generated_documents(spark, sample_dir, sample_texts):
    actual = queries.near_duplicates(spark, sample_dir).collect()
    expected = brute_force.near_duplicate_groups(sample_texts, 4)
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in actual
    } == expected


@pytest.mark.concurrent
@pytest.mark.parametrize(("own_words", "groups"), [(3, 1), (7, 39_990)])
def test_templated_pages_avoid_pairwise_comparison(spark, own_words, groups):
    suffix_expr = (
        f"transform(sequence(1, {own_words}), n -> concat(n, '-', id % 39990))"
    )
    text_expr = f"concat_ws(' ', '{generate_text('template', 44)}', {suffix_expr}, if(id < 10, 'again', NULL))"
    pages_df = spark.range(40_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    assert near_duplicate_groups(pages_df).where("kept").count() == groups


@pytest.mark.concurrent
def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    groups = brute_force.near_duplicate_groups(
        get_texts_by_id(make_edge_case_rows()), 5
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {g for _, g in groups.values()}
    )


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    minhash = MinHash()
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(40):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        full_sig, subset_sig = (
            minhash.signature(np.sort(h)) for h in (hashes, hashes[: size * 4 // 5])
        )
        assert np.isin(full_sig, hashes).all()
        estimates.append(np.mean(full_sig == subset_sig))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.02)


def test_bounded_edit_distance_matches_brute_force():
    rng = random.Random(0)
    for _ in range(1500):
        a, b = ("".join(rng.choices("ab字", k=rng.randint(0, 9))) for _ in range(2))
        limit = rng.randint(0, 7)
        assert is_within_edit_distance(a, b, limit) == (
            brute_force.edit_distance(a, b) <= limit
        ), (a, b)


def test_bounded_edit_distance_is_exact_at_the_limit():
    rng = random.Random(0)
    for seed in range(150):
        # Synthetic data: "a" and "š" share the same low byte, as do NUL and "Ā".
        text = "".join(rng.choices(rng.choice(("aš\0Ā", "aaab", "abcdefg ")), k=60))
        edited = apply_random_edits(text, seed, seed % 12).replace("š", "a", seed % 3)
        distance = brute_force.edit_distance(text, edited)
        assert is_within_edit_distance(
            text, edited, distance
        ) and not is_within_edit_distance(text, edited, distance - 1)


def test_fingerprint_is_independent_of_other_texts_in_batch():
    embedding = EditEmbedding()
    texts = [None, "", "x", *(generate_text(n, 3**n) for n in range(9))]
    batched = embedding.embed(pa.array(texts * 3))
    unbatched = [embedding.embed(pa.array([text], pa.string()))[0] for text in texts]
    assert (batched == np.array(unbatched * 3)).all()
    assert len(np.unique(batched, axis=0)) == len(texts) - 1


def test_hamming_distance_increases_with_edit_count():
    embedding = EditEmbedding()
    texts = [generate_text(n, 400) for n in range(30)]
    original_fingerprints = embedding.embed(pa.array(texts))

    def mean_similarity(other_texts):
        return np.mean(embedding.embed(pa.array(other_texts)) == original_fingerprints)

    sim_2, sim_10, sim_100 = (
        mean_similarity([apply_random_edits(t, t, n) for t in texts])
        for n in (2, 10, 100)
    )
    # The alphabet is small, so random walks over unrelated texts match on about 1 in 8 steps.
    assert (
        1
        > sim_2
        > 0.9
        > sim_10
        > sim_100
        > mean_similarity(texts[::-1])
        == pytest.approx(1 / 8, abs=0.03)
    )


@pytest.mark.concurrent
def test_fingerprint_column_similarity(spark):
    embedding = EditEmbedding()
    docs = documents(spark, make_edge_case_rows()).selectExpr(
        "doc_id", "text", "reverse(text) AS other"
    )
    original_col = embedding.fingerprint("text")
    reversed_col = embedding.fingerprint("other")
    fingerprints_df = docs.where("doc_id < 0").select(
        "doc_id", original_col.alias("a"), reversed_col.alias("b")
    )
    scores = dict(
        collect_rows(
            fingerprints_df.select(
                "doc_id", embedding.likeness(fingerprints_df.a, fingerprints_df.b)
            )
        )
    )
    assert scores[-4] == scores[-3] == 1 and scores[-5] < 0.2


@pytest.mark.concurrent
def test_edit_distance_groups_match_pairwise_comparison(spark):
    originals = [generate_text(n, 300) for n in range(8)]
    variants = [
        apply_random_edits(text, n, n) for text in originals for n in (0, 1, 3, 6, 40)
    ]
    rows = [*enumerate(originals + variants), *make_edge_case_rows()]
    texts = get_texts_by_id(rows)
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if is_within_edit_distance(
            texts[a], texts[b], max(len(texts[a]), len(texts[b])) // 20
        )
    ]
    expected = brute_force.connected_components(texts, edges)
    groups_df = group_by_edit_distance(documents(spark, rows), block_bytes=4000)
    assert to_multiset(groups_df.drop("fingerprint")) == to_multiset(expected.items())
    assert collect_rows(group_by_edit_distance(documents(spark, []))) == []


@pytest.mark.concurrent
def test_texts_within_five_percent_edit_distance_are_grouped(spark):
    # The texts and their edits are synthetic.
    texts = [generate_text(n, 100 + 50 * n) for n in range(30)]
    pairs = [(text, replace_random_words(text, 0, len(text) // 300)) for text in texts]
    long_text = generate_text("long", 20_000)
    at_limit = generate_text("a", 400)[:1000]
    over_limit = generate_text("b", 400)[:1000]
    pairs += [
        (long_text, apply_random_edits(long_text, 0, 17)),
        (long_text[::-1], apply_random_edits(long_text[::-1], 0, 3000)),
    ]
    pairs += [
        (at_limit, "§" * 50 + at_limit[50:]),
        (over_limit, "§" * 51 + over_limit[51:]),
    ]
    rows = list(enumerate(text for pair in pairs for text in pair))
    actual = dict(
        collect_rows(group_by_edit_distance(documents(spark, rows)).drop("fingerprint"))
    )
    last_id = len(rows) - 1
    assert actual == {doc_id: doc_id - doc_id % 2 for doc_id in range(last_id)} | {
        last_id: last_id
    }


@pytest.mark.concurrent
def test_groups_near_edit_distance_limit_match_brute_force(spark):
    # The text and its edits are synthetic.
    texts = {
        n: apply_random_edits(generate_text("family", 30), n, 2 + n % 6)
        for n in range(24)
    }
    edges = [
        (a, b)
        for (a, text_a), (b, text_b) in combinations(texts.items(), 2)
        if 20 * brute_force.edit_distance(text_a, text_b)
        <= max(len(text_a), len(text_b))
    ]
    expected = brute_force.connected_components(texts, edges)
    assert 1 < len(set(expected.values())) < len(texts)
    groups_df = group_by_edit_distance(documents(spark, texts.items()))
    assert to_multiset(groups_df.drop("fingerprint")) == to_multiset(expected.items())


def cluster_by_edit_distance(texts, max_edit_ratio=0.05):
    ids = list(range(len(texts)))
    base_row = {"centre": 0, "centres": [0], "text": ""} | dict.fromkeys(
        stars._ROLE_COLUMNS, True
    )
    block = pa.RecordBatch.from_pylist(
        [base_row | {"group_id": doc_id} for doc_id in ids]
    )
    edges = stars._cluster_block(
        block, lambda _: edit_fingerprints._Block(texts, max_edit_ratio).linked
    )
    return brute_force.connected_components(ids, edges.T.tolist())


def test_large_cluster_is_grouped_without_computing_all_pairwise_distances():
    # The text and its variants are synthetic. Many are too far from the first to match it directly.
    base = generate_text("family", 400)
    texts = [replace_random_words(base, n, 9 - n % 9) for n in range(300)] + [base]
    exact_check = edit_fingerprints._each_within_edits
    with patch.object(
        edit_fingerprints, "_each_within_edits", wraps=exact_check
    ) as distance_spy:
        assert set(cluster_by_edit_distance(texts).values()) == {0}
    assert sum(len(call.args[1]) for call in distance_spy.call_args_list) < 2 * len(
        texts
    )


def test_distance_bounds_cause_no_false_positives_or_negatives():
    rng = random.Random(0)
    for seed in range(200):
        # Synthetic data with a small alphabet, so that substrings repeat.
        text = "".join(rng.choices(rng.choice(("a\0", "aaaaab", "abcdefg 字")), k=70))
        edited = apply_random_edits(text, seed, 1 + seed % 7)[seed % 3 :]
        distance = brute_force.edit_distance(text, edited)
        max_length = max(len(text), len(edited))
        assert (
            cluster_by_edit_distance([text, edited], (distance + 0.5) / max_length)[1]
            == 0
        )
        assert cluster_by_edit_distance([text, edited], (distance - 0.5) / max_length)[
            1
        ] == (distance > 0)


@pytest.mark.parametrize("letters", [253, 254, 255, 70_000])
def test_edit_distance_supports_large_alphabets(letters):
    text = "".join(map(chr, range(0x10000, 0x10000 + letters)))
    edited = text[-1] + text[1:100] + text[101:-1] + text[0]
    assert is_within_edit_distance(text, edited, 3) and not is_within_edit_distance(
        text, edited, 2
    )


@pytest.mark.concurrent
def test_avoids_redundant_comparisons_across_stars_and_blocks(spark):
    comparisons = spark.sparkContext.accumulator(0)
    n_docs = 60

    def build_matcher(block):
        ids = np.array(block.to_pylist(), int)

        def match_candidates(centre, candidates, *_):
            comparisons.add(len(candidates))
            return ids[candidates] % 30 == ids[centre] % 30

        return match_candidates

    docs = spark.range(n_docs).selectExpr("id AS doc_id", "string(id) AS text")
    buckets_expr = "transform(sequence(0L, 5L), n -> if(doc_id >= n, n, 0L)) AS buckets"
    sketches_df = docs.selectExpr(
        "doc_id", "1L AS size", "binary(text) AS digest", buckets_expr
    )
    groups_df = stars.find_duplicate_groups(
        docs, sketches_df, build_matcher, block_size=5
    ).drop("size")
    assert dict(collect_rows(groups_df)) == {n: n % 30 for n in range(n_docs)}
    assert comparisons.value < 1.3 * n_docs * (n_docs - 1) / 2
