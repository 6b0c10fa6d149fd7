"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) arrays for string collections.

Implements the Bauer-Cox-Rosone (BCR) algorithm with the LCP extension from Cox et al.,
"Lightweight LCP construction for very large collections of strings" (2016). The strings form the
rows of a matrix whose columns are processed right to left. Each pass inserts one more symbol, and
therefore one more suffix, per string. The partial BWT and LCP arrays are spilled to a file between
passes, and each pass reads the previous file once, sequentially, while writing its own.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem


class SuffixIndex(NamedTuple):
    """Index of a collection's sorted suffixes. The empty suffixes, one per string, sort first.

    Attributes:
        bwt: the byte preceding each suffix, or a placeholder 0 if the suffix is a full string.
        lcp: the length in bytes of each suffix's longest common prefix with the previous suffix.
        whole: the row of each string's full-length suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    whole: np.ndarray

    def rows(self, width: int) -> np.ndarray:
        """Return the inverse suffix array: ``[s, b]`` is the row of suffix ``strings[s][b:]``."""
        has_preceding_byte = np.ones(len(self.bwt), bool)
        has_preceding_byte[self.whole] = False
        sort_order = np.argsort(self.bwt, kind="stable")
        next_suffix_rows = np.concatenate(
            [np.arange(len(self.whole)), sort_order[has_preceding_byte[sort_order]]]
        )
        columns = [self.whole]
        while len(columns) < width:
            columns.append(next_suffix_rows[columns[-1]])
        return np.stack(columns, axis=1)


class _IndexBuildState:
    """In-memory state for one collection: its byte columns and each string's latest suffix row."""

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.array([len(string) for string in strings])
        self.width = int(self.lengths.max())
        matrix = (
            np.array(strings, f"S{self.width + 1}")
            .view(np.uint8)
            .reshape(len(strings), -1)
        )
        self.columns = np.ascontiguousarray(matrix.T)
        self.lcp_type = np.min_scalar_type(self.width)
        self.size = 0
        self.cursors = self.strings = np.empty(0, np.int64)

    def read(self, source: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
        """Read this collection's BWT and LCP from a spill file. The LCP ends in a zero sentinel."""
        bwt = np.frombuffer(source.read(self.size), np.uint8)
        lcp_bytes = (self.size + 1) * self.lcp_type.itemsize if self.size else 0
        return bwt, np.frombuffer(source.read(lcp_bytes), self.lcp_type)

    def insert(
        self, column: int, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert the suffixes starting at ``column``. Strings ending there add an empty suffix."""
        new_string_ids = np.flatnonzero(self.lengths == column)
        n_empty = len(self.strings) + len(new_string_ids)
        sort_order, ranks, prev_lcp, next_lcp = self._extensions(bwt, lcp)
        insert_rows = n_empty + ranks
        self.cursors = np.concatenate(
            [np.arange(len(self.strings), n_empty), insert_rows]
        )
        self.strings = np.concatenate([new_string_ids, self.strings[sort_order]])
        self.size += n_empty

        is_existing = np.ones(self.size, bool)
        is_existing[self.cursors] = False
        new_bwt = np.empty(self.size, np.uint8)
        new_lcp = np.zeros(self.size + 1, self.lcp_type)
        new_bwt[is_existing], new_lcp[:-1][is_existing] = bwt, lcp[:-1]
        new_bwt[self.cursors] = self.columns[column - 1][self.strings]
        new_lcp[insert_rows], new_lcp[insert_rows + 1] = prev_lcp, next_lcp
        return new_bwt, new_lcp

    def _extensions(self, bwt: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the order and ranks of the latest suffixes after extending each one byte left.

        Also return their LCPs with the previous and next suffixes. Those neighbours come from the
        nearest rows with the same BWT byte, and each LCP is one plus the minimum LCP in between.
        """
        bwt_order = np.argsort(bwt, kind="stable")
        is_latest = np.zeros(len(bwt), bool)
        is_latest[self.cursors] = True
        ranks = np.flatnonzero(is_latest.take(bwt_order))
        preceding_bytes = bwt[self.cursors]
        sort_order = np.argsort(preceding_bytes, kind="stable")

        bounds = np.empty((len(ranks), 3), np.int64)
        bounds[sort_order, 0] = bwt_order.take(ranks - 1, mode="clip")
        bounds[:, 1] = self.cursors
        bounds[sort_order, 2] = bwt_order.take(ranks + 1, mode="clip")
        has_same_byte = (bwt[bounds] == preceding_bytes[:, None]) & (
            bounds != self.cursors[:, None]
        )
        bounds = np.where(has_same_byte, bounds, self.cursors[:, None]) + 1
        extended_lcp = np.minimum.reduceat(lcp, bounds.ravel()).reshape(-1, 3) + 1
        prev_lcp = extended_lcp[:, 0] * has_same_byte[:, 0]
        next_lcp = extended_lcp[:, 1] * has_same_byte[:, 2]
        return sort_order, ranks, prev_lcp[sort_order], next_lcp[sort_order]


def build_indexes(
    collections: Sequence[Sequence[bytes]], scratch_uri: str
) -> Iterator[SuffixIndex]:
    """Build suffix indexes for non-empty collections in lockstep and yield them one at a time.

    Spill files go in a temporary directory under ``scratch_uri`` that is deleted afterwards. The
    cost of a pass grows with the size of the partial index, so this suits many short strings.
    """
    states = [_IndexBuildState(strings) for strings in collections]
    if not states:
        return
    fs, root = FileSystem.from_uri(scratch_uri)
    spill_dir = f"{root}/{uuid4().hex}"
    fs.create_dir(spill_dir)
    try:
        max_width = max(state.width for state in states)
        fs.open_output_stream(f"{spill_dir}/{max_width + 1}").close()
        for column in range(max_width, -1, -1):
            with (
                fs.open_input_stream(f"{spill_dir}/{column + 1}") as source,
                fs.open_output_stream(f"{spill_dir}/{column}") as sink,
            ):
                for state in states:
                    if column <= state.width:
                        sink.writelines(state.insert(column, *state.read(source)))
            fs.delete_file(f"{spill_dir}/{column + 1}")
        with fs.open_input_stream(f"{spill_dir}/0") as source:
            for state in states:
                yield SuffixIndex(
                    *state.read(source), state.cursors[np.argsort(state.strings)]
                )
    finally:
        fs.delete_dir(spill_dir)
