"""Remove long word sequences that occur in an earlier document, using suffix automata.

Candidate passages are partitioned into reference shards, and executors build one suffix automaton
per shard. Each document's passages are streamed through their shards' automata to compute matching
statistics, and every maximal match of at least the threshold length is removed.

Automata for the shards with the most passages are broadcast, up to a fixed size budget, so those
passages are matched in place. The remaining shards are matched through a shuffle.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, passages
from tillhouse.llm.arrays import Texts
from tillhouse.llm.corpus import get_document_texts
from tillhouse.llm.suffix_automaton import SuffixAutomaton


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 50,
    *,
    shard_bytes: int = 1 << 15,
    broadcast_bytes: int = 1 << 22,
    crowd: int = 128,
) -> DataFrame:
    """Remove sequences of at least ``min_words`` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matches are found in the
    original input, and repeats within one document are kept. Null text is treated as empty, rows
    with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated by taking
    the maximum text. Other columns are ignored. Keyword-only arguments do not affect the result.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        min_words: the minimum length of a duplicate sequence.
        shard_bytes: the target bytes of text per automaton.
        broadcast_bytes: the maximum total bytes of text whose automata are broadcast. An automaton
            is about 5 times the size of its text for prose, and under 40 times in the worst case.
        crowd: the soft limit on copies of a passage per shard.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed
        byte ranges) and ``text`` (the remaining words, joined by single spaces). Empty input
        returns no rows.
    """
    texts = get_document_texts(documents)
    router = passages.Router(Texts.words, min_words, -(-min_words // 3), crowd)
    sharded, _ = passages.shard_passages(texts, router, shard_bytes)

    broadcast_shards = _select_broadcast_shards(
        sharded, broadcast_bytes, broadcast_bytes // shard_bytes
    )
    is_broadcast = F.col("shard").isin(broadcast_shards)
    spans = _match_broadcast(sharded.where(is_broadcast), min_words).union(
        _match_shuffled(sharded.where(~is_broadcast), min_words)
    )
    return passages.remove_spans(texts, spans).mapInArrow(
        lambda batches: map(_add_word_counts, batches),
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: int, end: int>>, text string",
    )


def _select_broadcast_shards(
    sharded: DataFrame, max_bytes: int, max_shards: int
) -> list[int]:
    """Select the top shards by passage count, up to ``max_shards`` and ``max_bytes`` in total."""
    shard_stats = sharded.groupBy("shard").agg(
        F.count("*").alias("readers"), F.sum(F.octet_length("content")).alias("size")
    )
    top_shards = shard_stats.orderBy(F.desc("readers"), "shard").take(max_shards)
    cumulative_bytes = np.cumsum([row.size for row in top_shards])
    return [
        row.shard
        for row, size in zip(top_shards, cumulative_bytes)
        if size <= max_bytes
    ]


def _match_broadcast(sharded: DataFrame, min_words: int) -> DataFrame:
    """Build the shards' automata, broadcast them, and stream the passages through them."""

    def build_serialized(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(_build_automaton(shard))],
            }
        )

    serialized = sharded.groupBy("shard").applyInArrow(
        build_serialized, "shard long, automaton binary"
    )
    automata = sharded.sparkSession.sparkContext.broadcast(dict(serialized.collect()))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, size in zip(*arrays.find_runs(shard_ids)):
                automaton = pickle.loads(automata.value[shard_ids[start]])
                yield _find_maximal_matches(
                    automaton, batch.slice(start, size), min_words
                )

    return sharded.sortWithinPartitions("shard").mapInArrow(
        match_partition, passages.SPANS_SCHEMA
    )


def _match_shuffled(sharded: DataFrame, min_words: int) -> DataFrame:
    """Shuffle passages by shard and match them against an automaton built in the same task."""

    def match_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            _find_maximal_matches(_build_automaton(shard), shard, min_words)
        )

    return sharded.groupBy("shard").applyInArrow(match_shard, passages.SPANS_SCHEMA)


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, content in sorted(
        zip(shard["doc_id"].to_pylist(), shard["content"].to_pylist())
    ):
        first_doc_ids.setdefault(content, doc_id)
    return SuffixAutomaton(
        (doc_id, content.split()) for content, doc_id in first_doc_ids.items()
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, batch: pa.Table | pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    """Return byte spans of maximal matches with earlier documents, at least ``min_words`` long."""
    doc_ids = batch["doc_id"].to_numpy()
    statistics: list[int] = []
    for doc_id, content in zip(doc_ids.tolist(), batch["content"].to_pylist()):
        statistics += automaton.matching_statistics(content.split(), before=doc_id)
    lengths = np.array([*statistics, 0])
    match_ends = np.flatnonzero(
        (lengths[:-1] >= min_words) & (lengths[1:] <= lengths[:-1])
    )

    texts = Texts.of(batch["content"])
    words = texts.words()
    passage_idx = np.searchsorted(words.first, match_ends, "right") - 1
    offsets = (batch["start"].to_numpy() - texts.bounds[:-1])[passage_idx]
    starts = words.starts[match_ends - lengths[match_ends] + 1]
    ends = words.ends[match_ends]
    return passages.make_span_batch(
        doc_ids[passage_idx], starts + offsets, ends + offsets
    )


def _add_word_counts(documents: pa.RecordBatch) -> pa.RecordBatch:
    kept_words = [content.split() for content in documents["kept"].to_pylist()]
    removed_counts = [
        sum(len(run.split()) for run in runs)
        for runs in documents["removed"].to_pylist()
    ]
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "n_words": [
                len(words) + n_removed
                for words, n_removed in zip(kept_words, removed_counts)
            ],
            "n_removed": removed_counts,
            "spans": documents["spans"],
            "text": pa.array(map(b" ".join, kept_words), pa.binary()).view(pa.string()),
        }
    )
