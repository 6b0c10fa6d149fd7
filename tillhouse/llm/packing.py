"""Pack documents into training sequences that each match the target source mixture.

Each source's documents are shuffled with a seed into a token queue, and deficit round-robin over
the queues fills one window (sequence) at a time. Each task handles a chunk of consecutive windows,
starting from the previous chunk's final deficits, so the result matches a single sequential pass
regardless of partitioning. The layout is planned from lengths only; token ids are shuffled once.

A source with a quota below one token per window cannot appear in every window. Such sources share
one queue, where their documents are interleaved in proportion to each source's share.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Texts
from tillhouse.llm.corpus import compute_group_count, map_groups, store
from tillhouse.llm.round_robin import Schedule
from tillhouse.llm.tokens import encoder_for
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.running import with_running_columns

_PLACEMENT_SCHEMA = "start long, length long, sequence_id long, offset long"
_PIECES_SCHEMA = f"doc_id long, copy long, source string, doc_tokens long, {_PLACEMENT_SCHEMA}, ids binary"
_TOKENS_PER_CHUNK = 1 << 23


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        length: number of tokens per sequence. Only the last sequence can be shorter.
        weights: each source's target share of every sequence, until its tokens are exhausted.
            Defaults to its share of all tokens, which keeps the mixture constant throughout.
        other_weight: combined weight of all sources missing from ``weights``, including null.
            Only used when ``weights`` is set.
        max_queues: optional limit on dedicated queues, ignored when ``weights`` is set. The largest
            sources get them and the rest use the shared queue, which makes their pieces longer and
            their shares less even.
        seed: random seed for the document order within each queue.
    """

    length: int = 4096
    weights: Mapping[str, float] | None = None
    other_weight: float = 0.01
    max_queues: int | None = None
    seed: int = 0


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents and split them into pieces assigned to training sequences.

    Every row is packed with ``eos_id`` appended, so a null or empty text yields only that token.
    Rows with a duplicate or null ``doc_id`` are distinguished by ``copy``. Columns other than
    ``doc_id``, ``source`` and ``text`` are ignored. Executors must be able to read the tokenizer.

    Returns:
        One row per piece: the document's ``doc_id``, ``copy``, ``source`` and ``doc_tokens``; the
        ``start`` and ``length`` within the document; the target ``sequence_id`` and ``offset``; and
        the token ``ids`` as little-endian unsigned 32-bit integers. Empty if the input is empty.
    """
    tokenized = store(_tokenize(documents, tokenizer_path, eos_id))
    placements = plan_pieces(tokenized.drop("ids"), config)
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset"))
    )
    layouts = store(
        placements.groupBy("row", "copy").agg(sorted_pieces.alias("pieces"))
    )

    def split_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
        id_bytes = Texts.of(batch["ids"]).data
        ids = id_bytes.view(
            f"<u{len(id_bytes) // batch['doc_tokens'].to_numpy().sum()}"
        ).astype("<u4")
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        doc_idx = arrays.expand_groups(batch["pieces"].value_lengths().to_numpy())[0]
        metadata = batch.select(["doc_id", "copy", "source", "doc_tokens"]).take(
            doc_idx
        )
        content = Texts(
            ids.view(np.uint8), arrays.offsets(pieces["length"].to_numpy()) * 4
        )
        return pa.record_batch(
            [*metadata.columns, *pieces.columns, content.to_arrow()],
            [*metadata.column_names, *pieces.column_names, "ids"],
        )

    return tokenized.join(layouts, "row").mapInArrow(
        lambda batches: map(split_documents, arrays.rebatch_by_size(batches, "ids")),
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``pack_documents`` output into ``sequence_id``, ``ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def plan_pieces(doc_lengths: DataFrame, config: PackingConfig) -> DataFrame:
    """Compute each document's piece placements from ``row, doc_id, source, doc_tokens, digest``."""
    spark = doc_lengths.sparkSession
    schema = f"row long, copy long, {_PLACEMENT_SCHEMA}"
    dedicated_sources = _sources_with_queues(doc_lengths, config)
    queued = doc_lengths.withColumn("queue", _assign_queue_id(dedicated_sources))
    queue_totals = dict(queued.groupBy("queue").sum("doc_tokens").collect())
    if not queue_totals:
        return spark.createDataFrame([], schema)
    token_counts = [
        queue_totals.get(queue, 0) for queue in range(max(queue_totals) + 1)
    ]
    weights = (
        [*config.weights.values(), config.other_weight]
        if config.weights
        else token_counts
    )
    schedule = Schedule(token_counts, weights[: len(token_counts)], config.length)

    numbered = with_running_columns(
        queued, ["doc_id"], ["source", "digest", "row"], totals={"copy": F.lit(1)}
    )
    sort_keys = [F.xxhash64(F.lit(config.seed), "doc_id", "copy"), "doc_id", "copy"]
    if len(dedicated_sources) in queue_totals:
        numbered = _with_due_times(numbered, len(dedicated_sources), sort_keys)
        sort_keys = ["due", *sort_keys]
    cumulative = with_running_columns(
        numbered, ["queue"], sort_keys, totals={"end": F.col("doc_tokens")}
    )
    token_ranges = cumulative.selectExpr(
        "row", "copy - 1 AS copy", "queue", "end - doc_tokens AS begin", "end"
    )

    windows_per_chunk = -(
        -schedule.windows
        // compute_group_count(spark, sum(token_counts), _TOKENS_PER_CHUNK)
    )

    def assign_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replicate each document to every chunk that may contain some of its tokens."""
        queues = batch["queue"].to_numpy()
        windows = np.stack(
            [batch["begin"].to_numpy(), batch["end"].to_numpy() - 1], axis=1
        )
        for queue in np.unique(queues):
            windows[queues == queue] = schedule.near_window(
                queue, windows[queues == queue]
            )
        first_chunk, last_chunk = (
            np.clip(windows + [-1, 1], 0, schedule.windows - 1) // windows_per_chunk
        ).T
        doc_idx, chunk_offset = arrays.expand_groups(last_chunk - first_chunk + 1)
        return batch.take(doc_idx).append_column(
            "group", pa.array(first_chunk[doc_idx] + chunk_offset)
        )

    def fill_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _fill_windows(
            batch,
            schedule,
            batch["group"][0].as_py() * windows_per_chunk,
            windows_per_chunk,
        )

    chunked = token_ranges.mapInArrow(
        lambda batches: map(assign_chunks, batches),
        "row long, copy long, queue int, begin long, end long, group long",
    )
    return map_groups(chunked, fill_chunk, schema)


def _tokenize(documents: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = encoder_for(tokenizer_path)
        eos_bytes = np.array([eos_id], encoder.id_type).tobytes()
        ids = [
            ids + eos_bytes
            for ids in encoder.encode(batch["text"].fill_null(b"").to_pylist())
        ]
        counts = [len(id_bytes) // len(eos_bytes) for id_bytes in ids]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "doc_tokens": counts,
                "ids": ids,
            }
        )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(source) AS source", "binary(text) AS text"
    )
    encoded = texts.mapInArrow(
        lambda batches: map(encode_batch, arrays.rebatch_by_size(batches, "text")),
        "doc_id long, source string, doc_tokens long, ids binary",
    )
    return encoded.withColumns(
        {"row": F.monotonically_increasing_id(), "digest": F.xxhash64("ids")}
    )


def _sources_with_queues(
    doc_lengths: DataFrame, config: PackingConfig
) -> list[str | None]:
    """Return the sources that get a dedicated queue.

    These are the sources in ``weights``, if set. Otherwise they are those with a quota of at least
    one token per window, so at most ``length`` rows are collected.
    """
    if config.weights:
        return list(config.weights)
    total_tokens = doc_lengths.agg(F.sum("doc_tokens")).first()[0] or 0
    source_totals = doc_lengths.groupBy("source").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    large_sources = source_totals.where(
        F.col("tokens") >= -(-total_tokens // config.length)
    )
    rows = large_sources.orderBy(F.desc("tokens"), "source").collect()
    return [row.source for row in rows[: config.max_queues]]


def _assign_queue_id(dedicated_sources: list[str | None]) -> Column:
    """Map each dedicated source to its list index, and all other sources to the next queue id."""
    position = F.array_position(
        F.lit(dedicated_sources).cast("array<string>"), F.col("source")
    )
    null_source_queue = F.when(
        F.col("source").isNull(), [*dedicated_sources, None].index(None)
    )
    return F.coalesce(
        null_source_queue,
        F.nullif(position, F.lit(0)) - 1,
        F.lit(len(dedicated_sources)),
    ).cast("int")


def _with_due_times(
    queued: DataFrame, shared_queue: int, sort_keys: list[Column | str]
) -> DataFrame:
    """Add ``due``, a document's fractional position in its source, for ordering the shared queue.

    Each source gets a hash-based offset within its documents so that sources are staggered rather
    than all due at once. ``due`` is null outside the shared queue.
    """
    is_shared = F.col("queue") == shared_queue
    cumulative = with_running_columns(
        queued.where(is_shared),
        ["source"],
        sort_keys,
        totals={"upto": queued.doc_tokens},
    )
    keyed = cumulative.withColumn("key", F.struct("source"))
    source_totals = keyed.groupBy("key").agg(F.max("upto").alias("tokens"))
    due = F.expr(
        "(upto - doc_tokens * (pmod(xxhash64(source), 65536) / 65536)) / tokens"
    )
    with_due = lookup(keyed, source_totals, "key", "inner").select(
        *queued.columns, due.alias("due")
    )
    return union_all([queued.where(~is_shared), with_due])


def _fill_windows(
    batch: pa.RecordBatch, schedule: Schedule, first_window: int, num_windows: int
) -> pa.RecordBatch:
    """Place pieces in a range of windows, splitting at document and round-robin turn boundaries."""
    queue_offsets, allocations = schedule.serve(
        first_window, first_window + num_windows
    )
    turn_offsets = np.cumsum(allocations, axis=1) - allocations
    batch = batch.sort_by([("queue", "ascending"), ("begin", "ascending")])
    queues = batch["queue"].to_numpy()
    starts = batch["begin"].to_numpy()
    pieces = []
    for run_start, run_length in zip(*arrays.find_runs(queues)):
        queue = queues[run_start]
        doc_starts = starts[run_start : run_start + run_length]
        turn_bounds = queue_offsets[queue] + arrays.offsets(allocations[:, queue])
        splits = np.union1d(
            turn_bounds, np.clip(doc_starts, turn_bounds[0], turn_bounds[-1])
        )
        doc_idx = run_start + np.searchsorted(doc_starts, splits[:-1], "right") - 1
        window = np.searchsorted(turn_bounds, splits[:-1], "right") - 1
        offset = turn_offsets[window, queue] + splits[:-1] - turn_bounds[window]
        pieces.append(
            [
                doc_idx,
                splits[:-1] - starts[doc_idx],
                np.diff(splits),
                first_window + window,
                offset,
            ]
        )
    doc_idx, *placement = np.concatenate(pieces, axis=1)
    return pa.record_batch(
        [batch["row"].take(doc_idx), batch["copy"].take(doc_idx), *placement],
        ["row", "copy", "start", "length", "sequence_id", "offset"],
    )
