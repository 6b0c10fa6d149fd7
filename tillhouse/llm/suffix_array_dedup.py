"""Remove long byte sequences that occur in an earlier document, using suffix arrays.

Candidate passages are partitioned into shards. Each shard is split into short overlapping chunks,
so that every window of the threshold length fits within one chunk. The chunks' Burrows-Wheeler
transform and longest common prefix (LCP) array are built column by column. Adjacent suffixes whose
LCP reaches the threshold form a block, in which only the earliest document keeps the sequence.
"""

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, passages
from tillhouse.llm.arrays import Texts
from tillhouse.llm.collection_bwt import SuffixIndex, build_indexes
from tillhouse.llm.corpus import compute_group_count, map_groups, get_document_texts
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import new_scratch_path

# Shards are indexed in groups of about this many bytes, and each group shares one file per round.
_GROUP_BYTES = 1 << 22
# A chunk starts at each local hash minimum within this radius, or else after the maximum stride.
_CUT_RADIUS, _LONGEST_STRIDE = 24, 96


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    shard_bytes: int = 1 << 17,
    crowd: int = 128
) -> DataFrame:
    """Remove sequences of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Texts are UTF-8 and matches never cross document boundaries. Matches are found in the original
    input, and repeats within one document are kept. Null text is treated as empty, rows with a null
    ``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated by taking the maximum
    text. Other columns are ignored. Keyword-only arguments do not affect the result.

    Tasks write temporary files under ``spark.checkpoint.dir``, which PyArrow must be able to
    open on the executors.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        min_bytes: the minimum length of a duplicate sequence.
        shard_bytes: the target bytes of text per index.
        crowd: the soft limit on copies of a passage per shard.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte
        ranges) and ``kept`` (the remaining bytes). ``kept`` is binary because a span may end inside
        a multi-byte character. Empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = get_document_texts(documents)
    router = passages.Router(
        Texts.single_bytes, min_bytes, -(-min_bytes * 5 // 9), crowd
    )
    sharded, num_shards = passages.shard_passages(texts, router, shard_bytes)
    scratch_uri = quote(
        Folder(spark, new_scratch_path(spark, "transforms")).uri, safe=":/@"
    )

    def find_repeated_spans(group: pa.RecordBatch) -> pa.RecordBatch:
        rows = group.sort_by("shard")
        shard_ranges = zip(*arrays.find_runs(rows["shard"].to_numpy()))
        chunked_shards = [
            _OverlappingChunks(rows.slice(start, size), min_bytes)
            for start, size in shard_ranges
        ]
        indexes = build_indexes(
            [shard.distinct for shard in chunked_shards], scratch_uri
        )
        return pa.concat_batches(
            [
                shard.repeated_spans(index)
                for index, shard in zip(indexes, chunked_shards)
            ]
        )

    num_groups = compute_group_count(spark, num_shards * shard_bytes, _GROUP_BYTES)
    grouped = sharded.withColumn("group", F.col("shard") % num_groups)
    spans = map_groups(grouped, find_repeated_spans, passages.SPANS_SCHEMA)
    return passages.remove_spans(texts, spans).drop("removed")


class _OverlappingChunks:
    """A shard's passages split into overlapping chunks, with ``strides`` windows per chunk.

    Chunking is content-defined, so copies of a passage produce identical chunks, and the index
    stores each ``distinct`` chunk once.
    """

    def __init__(self, shard: pa.RecordBatch, window: int):
        texts = Texts.of(shard["content"])
        cuts = np.union1d(texts.bounds[:-1], _find_local_minima(texts.data))
        passage_idx = np.searchsorted(texts.bounds, cuts, "right") - 1
        next_cuts = np.append(cuts[1:], len(texts.data))
        ends = np.minimum(next_cuts, texts.bounds[passage_idx + 1] - window + 1)
        cut_idx, stride_idx = arrays.expand_groups(
            -(-np.maximum(ends - cuts, 0) // _LONGEST_STRIDE)
        )
        passage_idx = passage_idx[cut_idx]
        starts = cuts[cut_idx] + stride_idx * _LONGEST_STRIDE

        self.window = window
        self.strides = np.minimum(ends[cut_idx] - starts, _LONGEST_STRIDE)
        self.doc_ids = shard["doc_id"].to_numpy()[passage_idx]
        self.starts = (
            starts + (shard["start"].to_numpy() - texts.bounds[:-1])[passage_idx]
        )
        data, chunk_ids = texts.data.tobytes(), {}
        ranges = zip(starts.tolist(), (starts + self.strides + window - 1).tolist())
        self.numbers = np.array(
            [chunk_ids.setdefault(data[a:b], len(chunk_ids)) for a, b in ranges]
        )
        self.distinct = list(chunk_ids)

    def repeated_spans(self, index: SuffixIndex) -> pa.RecordBatch:
        """Return spans of consecutive windows whose LCP block also contains an earlier document."""
        chunk_idx, offsets = arrays.expand_groups(self.strides)
        suffix_blocks = np.cumsum(index.lcp < self.window)
        window_blocks = suffix_blocks[index.rows(_LONGEST_STRIDE)][
            self.numbers[chunk_idx], offsets
        ]
        doc_ids = self.doc_ids[chunk_idx]
        first_doc_ids = np.full(suffix_blocks[-1] + 1, np.iinfo(np.int64).max)
        np.minimum.at(first_doc_ids, window_blocks, doc_ids)

        is_repeated = first_doc_ids[window_blocks] < doc_ids
        doc_ids = doc_ids[is_repeated]
        starts = (self.starts[chunk_idx] + offsets)[is_repeated]
        run_starts, run_lengths = arrays.find_runs(
            doc_ids, starts - np.arange(len(starts))
        )
        ends = starts[run_starts] + run_lengths + self.window - 1
        return passages.make_span_batch(doc_ids[run_starts], starts[run_starts], ends)


def _find_local_minima(data: np.ndarray) -> np.ndarray:
    """Return the offsets where the hash of the next 8 bytes is minimal within ``_CUT_RADIUS``."""
    hashes = arrays.ngram_hashes(data, 8).astype(np.uint32)
    if len(hashes) <= 2 * _CUT_RADIUS:
        return np.empty(0, np.int64)
    minima = arrays.sliding_min(hashes, _CUT_RADIUS)
    interior = hashes[_CUT_RADIUS:-_CUT_RADIUS]
    is_minimum = (interior < minima[: len(interior)]) & (
        interior <= minima[_CUT_RADIUS + 1 :]
    )
    return np.flatnonzero(is_minimum) + _CUT_RADIUS
