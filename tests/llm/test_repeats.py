"""Compare word- and byte-level substring deduplication, and their indexes, with brute force."""

import os
import random
from hashlib import sha256

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import to_multiset
from tillhouse.llm import queries
from tillhouse.llm.collection_bwt import build_indexes
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_array_dedup import remove_repeated_bytes
from tillhouse.llm.suffix_automaton import SuffixAutomaton


def make_overlapping_rows():
    """Build rows with near-duplicates, a frequent passage and repeats near the length threshold."""
    rng = random.Random(1)
    common = generate_text("common", 70)
    source = generate_text("source", 400)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {common if n % 3 == 0 else ''} {generate_text(-n, 9)}",
        )
        for n in range(90)
    ]
    rows += [(100 + n, replace_random_words(source, n, 4)) for n in range(12)]
    rows += [(200 + n, f"< {' '.join(common.split()[:n])} >") for n in (49, 50, 51)]
    letters = "".join(rng.choices("abcdefgh", k=99))
    rows += [(300, letters), *((300 + n, f"<{letters[n : 2 * n]}>") for n in (48, 49))]
    rows += [(400, letters[:30]), (401, letters[30:60]), (402, letters[7:57])]
    rows += [(500 + n, " ".join(rng.choices("ab", (30, 1), k=90))) for n in range(25)]
    return [
        *rows,
        (600, " ".join([generate_text("own", 60)] * 2)),
        *make_edge_case_rows(),
    ]


CASES = {
    "words": lambda df: remove_repeated_words(df),
    "words in small shards, some broadcast": lambda df: remove_repeated_words(
        df, shard_bytes=5000, broadcast_bytes=100_000, crowd=3
    ),
    "bytes": lambda df: remove_repeated_bytes(df),
    "bytes in small shards": lambda df: remove_repeated_bytes(
        df, shard_bytes=50_000, crowd=3
    ),
}


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("name", "size"),
    [*((name, "tangled") for name in CASES), ("words", "none"), ("bytes", "none")],
)
def test_deduplication_matches_brute_force(spark, name, size):
    rows = make_overlapping_rows() if size == "tangled" else []
    actual = CASES[name](documents(spark, rows)).collect()
    assert len(actual) == len(get_texts_by_id(rows))
    if name.startswith("words"):
        expected = brute_force.without_repeated_words(get_texts_by_id(rows), 50)
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in actual} == expected
    else:
        expected = brute_force.without_repeated_bytes(get_texts_by_id(rows), 50)
        assert {r.doc_id: (r.n_bytes, len(r.spans), r.kept) for r in actual} == expected


@pytest.mark.concurrent
def test_short_windows_with_skewed_anchors_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abé", (9, 3, 1), k=rng.randrange(60))))
        for n in range(400)
    ]
    docs_df = documents(spark, rows, partitions=7)
    texts = dict(rows)
    word_dedup_df = remove_repeated_words(
        docs_df, 12, shard_bytes=3000, broadcast_bytes=30_000, crowd=2
    )
    actual = {
        r.doc_id: (r.n_words, r.n_removed, r.text) for r in word_dedup_df.collect()
    }
    assert actual == brute_force.without_repeated_words(texts, 12)
    byte_dedup_df = remove_repeated_bytes(docs_df, 21, shard_bytes=9000, crowd=5)
    actual = {
        r.doc_id: (r.n_bytes, len(r.spans), r.kept) for r in byte_dedup_df.collect()
    }
    assert actual == brute_force.without_repeated_bytes(texts, 21)


@pytest.mark.concurrent
def test_word_query_on_generated_documents(spark, sample_dir, sample_texts):
    expected = brute_force.without_repeated_words(sample_texts, 50)
    assert to_multiset(queries.repeated_word_runs(spark, sample_dir)) == to_multiset(
        (doc_id, n_words, n_removed, sha256(deduped_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, deduped_text) in expected.items()
    )


@pytest.mark.concurrent
def test_byte_query_on_generated_documents(spark, sample_dir, sample_texts):
    expected = brute_force.without_repeated_bytes(sample_texts, 50)
    assert to_multiset(queries.repeated_byte_strings(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            n_spans,
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, n_spans, deduped_bytes) in expected.items()
    )


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_count_only_earlier_documents(seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("abc", (5, 3, 1), k=rng.randint(1, 40))) for _ in range(8)
    ]
    automaton = SuffixAutomaton(enumerate(texts))
    for doc_id, text in enumerate([*texts, "abzab" + texts[0]]):
        earlier_text = " ".join(texts[:doc_id])
        expected = [
            max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
            for end in range(1, len(text) + 1)
        ]
        assert automaton.matching_statistics(text, doc_id) == expected


def test_column_wise_bwt_construction_matches_naive_suffix_sort(tmp_path):
    rng = random.Random(0)
    collections = [
        [
            bytes(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        ]
        for alphabet, max_length, count in (
            (b"\0a\xff", 12, 30),
            (b"a", 300, 3),
            (b"xyz", 5, 1),
        )
    ]
    indexes = list(build_indexes(collections, tmp_path.as_uri()))
    assert list(tmp_path.iterdir()) == []
    for strings, index in zip(collections, indexes, strict=True):
        rows = index.rows(301)
        suffixes = {
            rows[string_id, start]: (text[start:], text[start - 1] if start else 0)
            for string_id, text in enumerate(strings)
            for start in range(len(text) + 1)
        }
        ordered, preceding_bytes = zip(
            *(suffixes[row] for row in range(len(index.bwt)))
        )
        assert list(ordered) == sorted(ordered)
        assert index.bwt.tolist() == list(preceding_bytes)
        lcp_lengths = [
            len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
        ]
        assert index.lcp.tolist() == [0, *lcp_lengths, 0]
