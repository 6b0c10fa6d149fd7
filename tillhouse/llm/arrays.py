"""Vectorized NumPy helpers for processing batches of texts within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to well-distributed unsigned 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group ID and position within its group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - offsets(sizes)[group_ids]


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def ngram_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window of ``window_size`` values, in order."""
    if len(values) < window_size:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, span = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = hashes[:-span] * np.uint64(pow(_GOLDEN, span, 2**64)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + values[span:]
            span += 1
    return mix64(hashes)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values, in order."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range ``data[start:end]``, reading 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_ranges = np.flatnonzero(sizes > 8)
    group_ids, block_positions = expand_groups((sizes[long_ranges] - 1) // 8)
    range_ids = long_ranges[group_ids]
    byte_offsets = 8 * (block_positions + 1)
    tail_blocks = (
        blocks[starts[range_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[range_ids] - byte_offsets, 8)]
    )
    np.add.at(hashes, range_ids, mix64(tail_blocks + mix64(byte_offsets)))
    return mix64(hashes)


class Symbols(NamedTuple):
    """Texts tokenized into bytes or words. The symbols of text ``t`` start at ``first[t]``."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class Texts(NamedTuple):
    """Texts in a contiguous UTF-8 buffer. Text ``t`` is ``data[bounds[t]:bounds[t + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        column = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return column.cast(pa.binary())

    def lowered(self) -> Self:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return self._replace(data=self.data | (is_upper.view(np.uint8) * np.uint8(32)))

    def single_bytes(self) -> Symbols:
        """Tokenize the texts into one symbol per byte."""
        positions = np.arange(len(self.data) + 1)
        return Symbols(self.data, positions[:-1], positions[1:], self.bounds)

    def words(self) -> Symbols:
        """Split the texts on ASCII whitespace, using each word's hash as its symbol value."""
        is_word_byte = (self.data != ord(" ")) & ((self.data - np.uint8(ord("\t"))) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        first_word_indices = np.searchsorted(starts, self.bounds)
        return Symbols(
            range_hashes(self.data, starts, ends), starts, ends, first_word_indices
        )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    return Texts(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def iter_chunk_slices(
    column: pa.Array | pa.ChunkedArray, target_bytes: int = 1 << 19
) -> Iterator[slice]:
    """Split a text column into slices of about ``target_bytes`` to bound working memory."""
    row_offsets = offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    for start, length in zip(*find_runs(row_offsets // target_bytes)):
        yield slice(int(start), int(start + length))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], text_col: str, target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of data in ``text_col``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch[text_col], target_bytes)
    )


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[list[pa.RecordBatch]]:
    """Yield lists of complete groups. The input must be sorted by the integer ``key_cols``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        runs = zip(*find_runs(*(combined[key_col].to_numpy() for key_col in key_cols)))
        *complete_groups, last_group = (
            combined.slice(start, size) for start, size in runs
        )
        pending = [last_group]
        if complete_groups:
            yield complete_groups
    if pending:
        yield pending
