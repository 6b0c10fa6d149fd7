"""Partition candidate duplicate passages into small shards, and remove spans from texts.

A whole corpus does not fit in one suffix index, and matching every document against every shard is
quadratic. Instead, each text window is routed by its anchor, the minimum hash of the shorter
n-grams it contains (Schleimer et al., "Winnowing", 2003). Identical windows have identical anchors.
Windows whose anchor appears in no other document cannot be duplicates and are dropped. The rest are
sharded by the location of their anchor's first occurrence, which keeps a copied passage together.

A very frequent anchor is a hot key that would skew its shard. Its windows are rerouted by their
full hash and salted across many shards, with each window's first occurrence replicated to them all.

Routing only generates candidates: each shard's index finds the actual duplicates and their bounds.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Symbols, Texts
from tillhouse.llm.corpus import compute_group_count, map_groups, store, total_bytes

SPANS_SCHEMA = "doc_id long, start int, end int"

# A byte range in a document. The key initially holds the anchor hash, and later the shard key.
_RANGE_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_PACKETS_SCHEMA = "group long, ranges binary"
_HOT_KEY_MARKER = 0
_RANGES_PER_GROUP = 500_000
_BYTES_PER_KEY = 8192
# Number of overflow groups that a batch's hot windows are spread across.
_SPARE_GROUPS = 16


@dataclass(frozen=True)
class Router:
    """Finds candidate duplicate byte ranges and assigns the same key to those to be compared.

    Attributes:
        split: function that tokenizes texts into symbols.
        window: minimum duplicate length, in symbols.
        anchor: anchor length, in symbols. Shorter values give fewer anchors but more false matches.
        crowd: occurrence count at which an anchor is a hot key, too frequent for one shard.
    """

    split: Callable[[Texts], Symbols]
    window: int
    anchor: int
    crowd: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "A window needs at least one symbol, and must hold its anchor"
            )

    def route(self, pieces: DataFrame, num_bytes: int) -> DataFrame:
        """Map ``doc_id, start, content`` rows to keyed ranges ``key, doc_id, start, end``.

        There are hundreds of anchors per document, so they are shuffled in binary packets rather
        than as individual rows.
        """
        estimated_anchors = 2 * num_bytes / (self.window - self.anchor + 2)
        num_groups = compute_group_count(
            pieces.sparkSession, estimated_anchors, _RANGES_PER_GROUP
        )

        def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rebatched = arrays.rebatch_by_size(batches, "content", 1 << 16)
            for ranges in _coalesce_ranges(map(self._anchored, rebatched)):
                for subset, group_keys in self._addressed(ranges):
                    yield _packed(subset, group_keys % num_groups)

        def assign_shard_keys(packets: pa.RecordBatch) -> pa.RecordBatch:
            ranges = self._keyed(_unpack_ranges(packets))
            return _packed(ranges, arrays.mix64(ranges["doc_id"]) % num_groups)

        def merge_ranges(packets: pa.RecordBatch) -> pa.RecordBatch:
            ranges = _merged(_unpack_ranges(packets))
            spans = make_span_batch(ranges["doc_id"], ranges["start"], ranges["end"])
            return spans.append_column("key", pa.array(ranges["key"].astype(np.int64)))

        # Sort so that a retried task sees the same batches and produces identical output.
        by_anchor = pieces.sortWithinPartitions("doc_id", "start").mapInArrow(
            emit_anchors, _PACKETS_SCHEMA
        )
        by_document = map_groups(by_anchor, assign_shard_keys, _PACKETS_SCHEMA)
        return store(map_groups(by_document, merge_ranges, f"{SPANS_SCHEMA}, key long"))

    def _anchored(self, pieces: pa.RecordBatch) -> np.ndarray:
        """Return one range per run of consecutive windows with the same anchor."""
        texts = Texts.of(pieces["content"])
        symbols = self.split(texts)
        hashes = arrays.ngram_hashes(symbols.values, self.anchor)
        anchors = arrays.sliding_min(hashes, self.window - self.anchor + 1)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        has_full_window = np.diff(symbols.first) >= self.window
        is_boundary[symbols.first[:-1][has_full_window]] = True
        is_boundary[symbols.first[1:][has_full_window] - self.window + 1] = True
        bounds = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(symbols.first, bounds[:-1], "right") - 1
        in_text = bounds[:-1] + self.window <= symbols.first[text_idx + 1]
        text_idx = text_idx[in_text]
        first = bounds[:-1][in_text]
        last = bounds[1:][in_text] - 1

        doc_offset = (pieces["start"].to_numpy() - texts.bounds[:-1])[text_idx]
        ranges = np.empty(len(text_idx), _RANGE_DTYPE)
        ranges["key"], ranges["doc_id"] = (
            anchors[first],
            pieces["doc_id"].to_numpy()[text_idx],
        )
        ranges["start"] = symbols.starts[first] + doc_offset
        ranges["end"] = symbols.ends[last + self.window - 1] + doc_offset
        return ranges

    def _addressed(self, ranges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ranges with their group key: the anchor, or an overflow group if hot in this batch.

        The anchor's primary group still receives enough ranges to detect the hot key. If the anchor
        spans the whole window, it instead receives those of the batch's earliest document, whose
        first occurrence is also replicated to every overflow group as the original.
        """
        ranges, starts, sizes = _group_by_key(ranges)
        is_hot = np.repeat(sizes >= self.crowd, sizes)
        hot_ranges = ranges.compress(is_hot)
        overflow_base = arrays.mix64(ranges["doc_id"][:1])
        if self.anchor < self.window:
            is_primary = arrays.expand_groups(sizes)[1] < self.crowd
            yield hot_ranges, np.repeat(overflow_base, len(hot_ranges))
        else:
            is_primary = ~is_hot | _is_in_first_document(ranges, starts, sizes)
            yield hot_ranges, overflow_base + (
                arrays.mix64(hot_ranges["doc_id"]) >> 32
            ) % _SPARE_GROUPS
            originals = ranges.take(
                _argmin_per_group(ranges, starts, sizes)[sizes >= self.crowd]
            )
            overflow_groups = overflow_base + np.arange(_SPARE_GROUPS, dtype=np.uint64)
            yield np.repeat(originals, _SPARE_GROUPS), np.tile(
                overflow_groups, len(originals)
            )
        yield ranges.compress(is_primary), ranges["key"][is_primary]

    def _keyed(self, ranges: np.ndarray) -> np.ndarray:
        """Keep ranges whose anchor is shared across documents, keyed by its first occurrence."""
        ranges, starts, sizes = _group_by_key(ranges)
        earliest = ranges.take(_argmin_per_group(ranges, starts, sizes))
        is_shared = np.maximum.reduceat(ranges["doc_id"], starts) > earliest["doc_id"]
        block = (earliest["start"] // _BYTES_PER_KEY).astype(np.uint64)
        keys = arrays.mix64(arrays.mix64(earliest["doc_id"]) + block)
        if self.anchor < self.window:
            is_hot = sizes >= self.crowd
            ranges["key"] = np.repeat(
                np.where(is_hot, np.uint64(_HOT_KEY_MARKER), keys), sizes
            )
            return ranges.compress(np.repeat(is_shared | is_hot, sizes))

        # Round up to a power of two so a document's salt is stable across a passage as counts vary.
        num_salts = 2 ** np.ceil(np.log2(np.ceil(sizes / self.crowd))).astype(np.uint64)
        salt = arrays.mix64(ranges["doc_id"]) % np.repeat(num_salts, sizes)
        ranges["key"] = np.repeat(keys, sizes) + salt
        group_idx, salt = arrays.expand_groups(num_salts.astype(np.int64) * is_shared)
        originals = earliest.take(group_idx)
        originals["key"] = keys[group_idx] + salt.astype(np.uint64)
        in_later_doc = ranges["doc_id"] > np.repeat(earliest["doc_id"], sizes)
        return np.concatenate([originals, ranges.compress(in_later_doc)])


def shard_passages(
    texts: DataFrame, router: Router, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Partition candidate duplicate passages into shards of about ``shard_bytes``.

    Any window that also occurs in a document with a smaller id is covered by a passage in the same
    shard as one of those earlier occurrences.

    Returns:
        The passages as ``shard, doc_id, start, content``, and the number of shards. ``start`` is
        the byte offset of ``content`` in its document.
    """
    full_texts = texts.select("doc_id", F.lit(0).alias("start"), _text_as_binary())
    piece = F.struct("start", "content")
    documents = full_texts.select("doc_id", F.array(piece).alias("pieces"))
    passages = store(
        _extract_range_content(
            documents, router.route(full_texts, total_bytes(texts, "text"))
        )
    )

    hot_passages = passages.where(F.col("key") == _HOT_KEY_MARKER).drop("key")
    if hot_bytes := total_bytes(hot_passages, "content"):
        ranges = replace(router, anchor=router.window).route(hot_passages, hot_bytes)
        documents = hot_passages.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(piece)).alias("pieces")
        )
        passages = passages.where(F.col("key") != _HOT_KEY_MARKER).union(
            store(_extract_range_content(documents, ranges))
        )

    num_shards = total_bytes(passages, "content") // shard_bytes + 1
    shard = F.pmod(F.xxhash64("key"), F.lit(num_shards)).alias("shard")
    return passages.select(shard, "doc_id", "start", "content"), num_shards


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans, returning ``doc_id, n_bytes, spans, kept, removed`` for every document.

    Input spans may overlap, and are returned sorted and merged into maximal intervals. ``kept``
    holds the bytes outside those intervals and ``removed`` holds the bytes of each interval.
    """
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def remove_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        merged_bounds = [
            _merge_spans(spans or ()) for spans in batch["spans"].to_pylist()
        ]
        kept, removed = [], []
        for content, bounds in zip(batch["content"].to_pylist(), merged_bounds):
            parts = [
                content[start:end] for start, end in zip([0, *bounds], [*bounds, None])
            ]
            kept.append(b"".join(parts[::2]))
            removed.append(parts[1::2])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(Texts.of(batch["content"]).bounds),
                "spans": pa.array(
                    [list(zip(b[::2], b[1::2])) for b in merged_bounds], span_type
                ),
                "kept": pa.array(kept, pa.binary()),
                "removed": pa.array(removed, pa.list_(pa.binary())),
            }
        )

    span_pairs = F.collect_list(F.array("start", "end")).alias("spans")
    spans_by_doc = store(spans.groupBy("doc_id").agg(span_pairs))
    with_spans = texts.select("doc_id", _text_as_binary()).join(
        spans_by_doc, "doc_id", "left"
    )
    return with_spans.mapInArrow(
        lambda batches: map(
            remove_from_batch, arrays.rebatch_by_size(batches, "content")
        ),
        "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, "
        "kept binary, removed array<binary>",
    )


def make_span_batch(
    doc_id: Iterable[int], start: Iterable[int], end: Iterable[int]
) -> pa.RecordBatch:
    """Build a record batch of byte spans matching ``SPANS_SCHEMA``."""
    columns = [
        pa.array(doc_id, pa.int64()),
        pa.array(start, pa.int32()),
        pa.array(end, pa.int32()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "end"])


def _text_as_binary() -> Column:
    return F.col("text").cast("binary").alias("content")


def _merge_spans(spans: Iterable[list[int]]) -> list[int]:
    """Merge overlapping or adjacent spans into a flat list of alternating starts and ends."""
    bounds: list[int] = []
    for start, end in sorted(spans):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += start, end
    return bounds


def _extract_range_content(documents: DataFrame, ranges: DataFrame) -> DataFrame:
    """Extract each keyed range's content from the element of ``pieces`` that contains it."""
    schema = pa.schema(
        {"key": "int64", "doc_id": "int64", "start": "int32", "content": "binary"}
    )

    def iter_passages(document: dict) -> Iterator[dict]:
        starts = [piece["start"] for piece in document["pieces"]]
        for key, start, end in document["ranges"]:
            piece = document["pieces"][bisect_right(starts, start) - 1]
            content = piece["content"][start - piece["start"] : end - piece["start"]]
            yield {
                "key": key,
                "doc_id": document["doc_id"],
                "start": start,
                "content": content,
            }

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                passage
                for document in batch.to_pylist()
                for passage in iter_passages(document)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    range_list = F.collect_list(F.array("key", "start", "end")).alias("ranges")
    joined = documents.join(ranges.groupBy("doc_id").agg(range_list), "doc_id")
    return joined.mapInArrow(
        extract_passages, "key long, doc_id long, start int, content binary"
    )


def _coalesce_ranges(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small range arrays into batches of about ``_RANGES_PER_GROUP`` ranges."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size >= _RANGES_PER_GROUP:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _packed(ranges: np.ndarray, group_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(group_ids)
    starts, sizes = arrays.find_runs(group_ids[order])
    packets = Texts(
        ranges.take(order).view(np.uint8), arrays.offsets(sizes) * _RANGE_DTYPE.itemsize
    )
    unique_groups = group_ids[order[starts]].astype(np.int64)
    return pa.record_batch({"group": unique_groups, "ranges": packets.to_arrow()})


def _unpack_ranges(packets: pa.RecordBatch) -> np.ndarray:
    return Texts.of(packets["ranges"]).data.view(_RANGE_DTYPE)


def _group_by_key(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ranges sorted by key, with the start index and size of each key's group."""
    ranges = ranges.take(np.argsort(ranges["key"]))
    return ranges, *arrays.find_runs(ranges["key"])


def _is_in_first_document(
    ranges: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the ranges that have the minimum ``doc_id`` in their group."""
    return ranges["doc_id"] == np.repeat(
        np.minimum.reduceat(ranges["doc_id"], starts), sizes
    )


def _argmin_per_group(
    ranges: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the index of the row with the minimum ``(doc_id, start)`` in each group."""
    in_first_doc = _is_in_first_document(ranges, starts, sizes)
    start_and_row = (ranges["start"].astype(np.int64) << 32) | np.arange(len(ranges))
    group_min = np.minimum.reduceat(
        np.where(in_first_doc, start_and_row, np.iinfo(np.int64).max), starts
    )
    return group_min & 0xFFFFFFFF


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping ranges with the same document and key."""
    ranges = ranges.take(np.lexsort((ranges["start"], ranges["key"], ranges["doc_id"])))
    group_idx = arrays.expand_groups(
        arrays.find_runs(ranges["doc_id"], ranges["key"])[1]
    )[0]
    gaps = np.cumsum(ranges["start"] > np.roll(ranges["end"], 1))
    starts, sizes = arrays.find_runs(group_idx, gaps)
    merged = ranges.take(starts)
    merged["end"] = ranges["end"][starts + sizes - 1]
    return merged
