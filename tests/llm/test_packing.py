"""Tests that packing preserves all tokens, leaves no gaps and keeps the mixture in every sequence."""

import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, collect_rows, settings
from tillhouse.llm import queries, recipe
from tillhouse.llm.packing import (
    PackingConfig,
    pack_documents,
    plan_pieces,
    assemble_sequences,
)
from tillhouse.llm.round_robin import Schedule
from tillhouse.llm.tokens import Encoder


def encode_texts(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or recipe.get_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(packed_ids, dtype="<u4"):
    return np.frombuffer(packed_ids, dtype).tolist()


def assert_no_gaps(pieces, sequence_length):
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    lengths = [token_counts[sequence_id] for sequence_id in range(len(token_counts))]
    assert set(lengths[:-1]) == {sequence_length} and 0 < lengths[-1] <= sequence_length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.tokens._MOST_WORDS", 50)
    rng = random.Random(0)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *"aZsÉéßÿİΣJ字🙂09'.,!$%-  \t\n\0\x1c\x85\xa0̌́",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)),
    ]
    encoder = Encoder(tokenizer_path)
    assert encoder.by_word == name.startswith("word")
    encoded = encoder.encode([text.encode() for text in texts])
    assert [unpack_token_ids(ids, encoder.id_type) for ids in encoded] == encode_texts(
        texts, tokenizer_path
    )


@pytest.mark.parametrize("seed", range(20))
def test_schedule_can_resume_at_any_window(seed):
    rng = random.Random(seed)
    totals = [
        rng.choice((1, 40, 3000)),
        *(rng.randrange(2000) for _ in range(seed % 7)),
    ]
    schedule = Schedule(totals, [rng.choice((1e-9, 0.3, 1, 7)) for _ in totals], 32)
    _, allocations = schedule.serve(0, schedule.windows)
    assert allocations.min() >= 0 and allocations.sum(axis=0).tolist() == totals
    assert (allocations[:-1].sum(axis=1) == 32).all()
    for window in range(schedule.windows):
        offsets, resumed = schedule.serve(window, window + 1)
        assert (offsets == allocations[:window].sum(axis=0)).all() and (
            resumed == allocations[window]
        ).all()
    for queue, total in enumerate(totals):
        windows = np.repeat(np.arange(schedule.windows), allocations[:, queue])
        assert (abs(schedule.near_window(queue, np.arange(total)) - windows) <= 1).all()


def test_sequences_match_target_mixture_regardless_of_partitioning(spark):
    weights = {"a": 0.55, "b": 0.3, "c": 0.15}
    docs = documents(
        spark, [(n, generate_text(n, 40), "en", "abc"[n % 3]) for n in range(90)]
    )

    def collect_pieces():
        return pack_documents(
            docs, recipe.get_tokenizer_path(), 2, PackingConfig(64, weights)
        ).collect()

    pieces = collect_pieces()
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert to_multiset(collect_pieces()) == to_multiset(pieces)
    assert_no_gaps(pieces, 64)
    first_exhausted_at = max(
        piece.sequence_id for piece in pieces if piece.source == "a"
    )
    assert first_exhausted_at > 50
    for source, weight in weights.items():
        source_pieces = [piece for piece in pieces if piece.source == source]
        token_counts = np.bincount(
            [p.sequence_id for p in source_pieces], [p.length for p in source_pieces]
        )[:first_exhausted_at]
        assert abs(np.cumsum(token_counts - 64 * weight)).max() < 1


def max_deviation_by_source(spark, sources, doc_tokens, sequence_length):
    """Return each source's maximum cumulative deviation from its target share, in tokens.

    Plans one document per entry in ``sources``.
    """
    rows = [(n, n, source, doc_tokens, 0) for n, source in enumerate(sources)]
    schema = "row long, doc_id long, source string, doc_tokens long, digest long"
    pieces = plan_pieces(
        spark.createDataFrame(rows, schema), PackingConfig(sequence_length)
    ).collect()
    assert_no_gaps(pieces, sequence_length)
    allocations = defaultdict(
        lambda: np.zeros(-(-len(rows) * doc_tokens // sequence_length))
    )
    for piece in pieces:
        allocations[sources[piece.row]][piece.sequence_id] += piece.length
    sequence_totals = sum(allocations.values())
    doc_counts = Counter(sources)
    assert {
        source: tokens.sum() / doc_tokens for source, tokens in allocations.items()
    } == doc_counts
    return {
        s: abs(np.cumsum(allocations[s] - sequence_totals * n / len(rows))).max()
        for s, n in doc_counts.items()
    }


@pytest.mark.concurrent
@pytest.mark.parametrize("length", [200, 512])
def test_many_sources_stay_within_one_token_of_target_share(spark, length):
    sources = [None, *map(str, range(199))] * 3
    assert max(max_deviation_by_source(spark, sources, 20, length).values()) < 1


@pytest.mark.concurrent
@pytest.mark.parametrize("large", [0, 1000])
def test_small_sources_stay_within_one_document_of_target_share(spark, large):
    sources = [None, *map(str, range(99))] * 30 + ["large"] * large
    deviations = max_deviation_by_source(spark, sources, 5, 16)
    assert deviations.pop("large", 0) < 1 and max(deviations.values()) <= 5


@pytest.mark.concurrent
def test_edge_case_rows_round_trip_through_packing(spark):
    rows = make_edge_case_rows()
    pieces_df = pack_documents(
        documents(spark, rows),
        recipe.get_tokenizer_path(),
        2,
        PackingConfig(max_queues=1),
    )
    pieces = pieces_df.collect()
    assert_no_gaps(pieces, 4096)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(pieces_df).collect()
    }
    restored = defaultdict(list)
    for p in sorted(pieces, key=lambda piece: piece.start):
        assert p.start == len(restored[p.doc_id, p.copy])
        restored[p.doc_id, p.copy] += sequences[p.sequence_id][
            p.offset : p.offset + p.length
        ]
    expected = (
        (row[0], [*ids, 2])
        for row, ids in zip(rows, encode_texts(row[1] for row in rows))
    )
    assert to_multiset(
        (doc_id, ids) for (doc_id, _), ids in restored.items()
    ) == to_multiset(expected)


@pytest.mark.concurrent
def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(
            pack_documents(documents(spark, []), recipe.get_tokenizer_path(), 2)
        )
        == []
    )


@pytest.mark.concurrent
def test_query_on_generated_documents(spark, sample_dir, sample_texts):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert_no_gaps(pieces, 4096)
    tokens_by_doc = {
        d: np.array([*ids, 2], "<u4")
        for d, ids in zip(sample_texts, encode_texts(sample_texts.values()))
    }
    token_counts = Counter()
    for p in sorted(pieces, key=lambda piece: piece.start):
        assert (p.start, p.doc_tokens) == (
            token_counts[p.doc_id],
            len(tokens_by_doc[p.doc_id]),
        )
        assert p.ids_crc32 == crc32(
            tokens_by_doc[p.doc_id][p.start : p.start + p.length]
        )
        token_counts[p.doc_id] += p.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
