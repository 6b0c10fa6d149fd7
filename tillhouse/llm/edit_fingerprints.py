"""Text fingerprints that embed edit distance into Hamming distance.

A random walk scans a text's characters. At each step it either stays or advances, based on a random
bit for that step and character. All texts share the random bits, so walks over texts ``k`` edits
apart resynchronize and read different characters at only about ``k**2`` steps (Chakraborty,
Goldenberg and Koucky, 2016). A fingerprint samples the output of several such walks. As in Zhang
and Zhang's EmbedJoin (2017), LSH bands of samples generate candidate pairs, which are then verified
by edit distance.

Once ``k**2`` approaches the text length, e.g. with a new word every few lines, walks no longer
resynchronize. Additional bands therefore hold MinHash values of character n-grams. The fraction of
those that two texts share depends on their edit rate, regardless of length.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, stars
from tillhouse.llm.arrays import Texts
from tillhouse.llm.corpus import store, store_result, get_document_texts
from tillhouse.llm.minhash import MinHash

# End-of-text sentinel. Code points are reduced modulo this value, so they never collide with it.
_END = 255
_COIN_STEPS = 4096
_STEPS_BETWEEN_CHECKS = 64
# Below this many active walks, plain Python is faster than a NumPy call per step.
_FEWEST_IN_STEP = 24
# N-grams this long rarely match in unrelated texts, yet half survive edits to 5% of a text.
_RUN, _RUNS_IN_BAND = 12, 2
# Width of a text length bucket, on a log scale.
_LENGTH_CLASS = 0.5
_FILTER_RUN = 6
_FILTER_BITS_PER_RUN = 6
_PAIR_BINS = 1024
_LOOK_AHEAD = 512
# Number of matching characters needed to realign two texts after a mismatch.
_ANCHOR = 12
# After this many consecutive greedy alignment failures, batched exact edit distance is faster.
_MOST_MISSES = 4
_CHARACTERS_AT_ONCE = 1 << 19
_LIKELIEST = 4


@dataclass(frozen=True)
class EditEmbedding:
    """Edit distance embedding defined by shared random walks and a sampling schedule.

    Attributes:
        walks: number of independent walks over each text.
        samples: number of steps sampled per walk. Each gives one byte of the fingerprint.
        bands: number of LSH bands drawn from each walk's samples.
        band_samples: number of samples per band.
        seed: random seed. Fingerprints are only comparable if built with identical settings.
        run_bands: number of character n-gram bands, used only for candidate generation.
    """

    walks: int = 4
    samples: int = 32
    bands: int = 6
    band_samples: int = 8
    seed: int = 0
    run_bands: int = 32

    def fingerprint(self, text: Column | str) -> Column:
        """Return the binary fingerprint of a full text of any length. Null is treated as empty."""

        @F.arrow_udf("binary")
        def fingerprints(texts: pa.Array) -> pa.Array:
            return arrays.to_binary_array(self.embed(texts))

        return fingerprints(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of samples, from 0 to 1, that match between two fingerprints."""
        size, one = self.walks * self.samples, F.lit(1)
        positions = F.sequence(one, F.lit(size))
        matches = F.filter(
            positions, lambda pos: left.substr(pos, one) == right.substr(pos, one)
        )
        return F.size(matches) / size

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Compute fingerprints as a byte matrix with one row per text."""
        embedded = np.empty((len(texts), self.walks * self.samples), np.uint8)
        for rows in arrays.iter_chunk_slices(texts, 1 << 25):
            symbols = [
                (_code_points(text.as_py()) % _END).astype(np.uint8)
                for text in texts[rows]
            ]
            embedded[rows] = arrays.mix64(self._walk(symbols)).reshape(len(symbols), -1)
        return embedded

    def sketch(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each document's size in bytes, text digest, LSH buckets and fingerprint."""
        contents = documents["text"].cast(pa.large_binary())
        digests = [
            blake2b(content.as_buffer(), digest_size=16).digest()
            for content in contents
        ]
        sizes = np.diff(Texts.of(contents).bounds)
        embedded = self.embed(documents["text"])
        bands = [
            _band_hashes(embedded[:, self._bands]),
            self._hash_runs(documents["text"]),
        ]
        bands = np.hstack(bands)[:, :, None]
        sketches = stars.build_sketch_batch(documents["doc_id"], sizes, digests, bands)
        return sketches.append_column("fingerprint", arrays.to_binary_array(embedded))

    def _hash_runs(self, texts: pa.Array) -> np.ndarray:
        """Hash the n-gram MinHash values and the length bucket for each text and band."""
        minhash = MinHash(bands=self.run_bands, rows=_RUNS_IN_BAND, seed=self.seed)
        bands = np.empty((len(texts), self.run_bands, _RUNS_IN_BAND + 1), np.uint64)
        # Stagger the bucket boundaries so that similar lengths are separated in only a few bands.
        shifts = np.arange(self.run_bands) / self.run_bands
        for row, scalar in enumerate(texts):
            text = scalar.as_py() or ""
            signature = minhash.signature(np.sort(_char_ngram_hashes(text, _RUN)))
            bands[row, :, :-1] = signature.reshape(self.run_bands, -1)
            bands[row, :, -1] = np.log1p(len(text)) / _LENGTH_CLASS + shifts
        return _band_hashes(bands)

    def _walk(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Run all walks over all texts in lockstep. Each sample packs a step and its symbol."""
        buffer = np.concatenate([np.append(text, np.uint8(_END)) for text in texts])
        starts = arrays.offsets([len(text) + 1 for text in texts])[:-1]
        walkers = np.arange(len(texts) * self.walks)
        positions = starts[walkers // self.walks]
        bit_offsets = walkers % self.walks * (_END + 1)
        samples = np.full((len(walkers), self.samples), _END)
        advance_bits = self._coins
        schedule = self._resampled
        step = 0

        while len(walkers) >= _FEWEST_IN_STEP:
            symbols = buffer.take(positions)
            for walk, slots in schedule.get(step, {}).items():
                mask = (walkers % self.walks == walk) & (symbols != _END)
                samples[walkers[mask, None], slots] = (
                    np.int64(step << 8) | symbols[mask, None]
                )
            positions += advance_bits[step % _COIN_STEPS].take(bit_offsets + symbols)
            step += 1
            if step % _STEPS_BETWEEN_CHECKS == 0:
                active = symbols != _END
                walkers = walkers[active]
                positions = positions[active]
                bit_offsets = bit_offsets[active]

        for walker, pos in zip(walkers.tolist(), positions.tolist()):
            self._walk_alone(
                memoryview(buffer[pos:]), walker % self.walks, step, samples[walker]
            )
        return samples

    def _walk_alone(
        self, buffer: memoryview, walk: int, step: int, samples: np.ndarray
    ) -> None:
        advance_bits = memoryview(self._coins)
        schedule = self._resampled
        offset = walk * (_END + 1)
        pos = 0
        while (symbol := buffer[pos]) != _END:
            if step in schedule and walk in schedule[step]:
                samples[schedule[step][walk]] = step << 8 | symbol
            pos += advance_bits[step % _COIN_STEPS, offset + symbol]
            step += 1

    def _random(self, stream_id: int, *shape: int) -> np.ndarray:
        start = arrays.mix64(arrays.mix64(np.array([self.seed])) + np.uint64(stream_id))
        return arrays.mix64(start + np.arange(np.prod(shape), dtype=np.uint64)).reshape(
            shape
        )

    @cached_property
    def _coins(self) -> np.ndarray:
        """Random advance bits, indexed by step, then by walk and symbol. Always 0 for ``_END``."""
        bits = (
            self._random(0, _COIN_STEPS, self.walks, (_END + 1) // 8).view(np.uint8)
        ) & 1
        bits[:, :, _END] = 0
        return bits.reshape(_COIN_STEPS, -1)

    @cached_property
    def _resampled(self) -> dict[int, dict[int, list[int]]]:
        """Reservoir sampling schedule: the sample slots to overwrite, keyed by step and walk.

        Each slot is a reservoir of size 1, replaced at step ``s`` with probability ``1 / (s + 1)``.
        The sampled step is therefore uniform over the walk, and walks of similar length sample the
        same step.
        """
        draws = ((self._random(1, self.walks, self.samples, 128) >> 11) + 1) / 2**53
        schedule: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for walk, slot in np.ndindex(self.walks, self.samples):
            step = 0
            for draw in draws[walk, slot].tolist():
                schedule[step].setdefault(walk, []).append(slot)
                if (step := int((step + 1) / draw)) >= 2**33:
                    break
        return dict(schedule)

    @cached_property
    def _bands(self) -> np.ndarray:
        """Fingerprint byte indices per band. A band uses one walk, so one aligned walk suffices."""
        shuffled = np.argsort(self._random(2, self.walks, self.bands, self.samples))
        walk_offsets = np.arange(self.walks)[:, None, None] * self.samples
        indices = walk_offsets + shuffled[:, :, : self.band_samples]
        return indices.reshape(self.walks * self.bands, -1)


def group_by_edit_distance(
    documents: DataFrame,
    max_edit_ratio: float = 0.05,
    embedding: EditEmbedding = EditEmbedding(),
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Fingerprint documents and group them into connected components of near-duplicates.

    Candidate pairs are verified exactly. A match is missed only if its texts share no band, which
    is most likely near the threshold. Null text is treated as empty, and identical texts always
    match. Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id`` are
    deduplicated by keeping the maximum text. Other columns are ignored.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        max_edit_ratio: maximum Levenshtein distance between matching texts, as a fraction of the
            longer text's character count. A higher ratio needs more ``run_bands``.
        embedding: embedding used to generate candidate pairs.
        block_bytes: approximate maximum bytes a task compares at once. Does not affect results.

    Returns:
        One row per document with ``doc_id``, ``group_id`` (the smallest id in its group) and
        ``fingerprint``. Empty if the input is empty.
    """

    def build_matcher(block: pa.Array) -> stars.PairMatcher:
        return _Block(block.to_pylist(), max_edit_ratio).linked

    def compute_groups() -> DataFrame:
        texts = get_document_texts(documents)
        schema = f"{stars.SKETCH_SCHEMA}, fingerprint binary"
        sketches = store(
            texts.mapInArrow(lambda batches: map(embedding.sketch, batches), schema)
        )
        groups = stars.find_duplicate_groups(
            texts, sketches, build_matcher, block_bytes
        ).drop("size")
        return groups.join(sketches.select("doc_id", "fingerprint"), "doc_id")

    return store_result(documents.sparkSession, compute_groups)


class _Block:
    """A block of texts compared using cheap bounds, falling back to exact edit distance."""

    def __init__(self, texts: Sequence[str], max_edit_ratio: float):
        self._texts = texts
        self._max_share = max_edit_ratio
        self._lengths = np.array([len(text) for text in texts])
        bitset_words = (
            int(self._lengths.sum()) * _FILTER_BITS_PER_RUN // (64 * len(texts)) + 1
        )
        self._runs = np.empty((len(texts), bitset_words), np.uint64)
        self._run_counts = np.full(len(texts), -1)
        self._pairs = np.empty((len(texts), _PAIR_BINS), np.int16)

    def linked(self, centre: int, others: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return a mask of ``others`` matching ``centre``, with at least one per matching group."""
        text = self._texts[centre]
        is_match = np.zeros(len(others), bool)
        matched_groups = set()
        limits = (
            self._max_share * np.maximum(self._lengths[others], len(text))
        ).astype(int)
        rows = self._possible(centre, others, limits)
        misses = 0
        for row, group in zip(rows.tolist(), groups[rows].tolist()):
            if group in matched_groups:
                continue
            if _aligns_within(text, self._texts[others[row]], int(limits[row])):
                is_match[row], misses = True, 0
                matched_groups.add(group)
            elif (misses := misses + 1) == _MOST_MISSES:
                break
        max_batch_size = _CHARACTERS_AT_ONCE // (len(text) + 1) + 1
        # One match is enough for a large group, so check its most likely members first.
        is_large_group = (
            len(rows) > _LIKELIEST**2 and (groups[rows] == groups[rows[0]]).all()
        )
        batch_size = _LIKELIEST if is_large_group else max_batch_size
        while len(rows):
            rows = rows[~np.isin(groups[rows], groups[is_match])]
            batch, rows, batch_size = (
                rows[:batch_size],
                rows[batch_size:],
                max_batch_size,
            )
            if len(batch):
                candidates = [self._texts[other] for other in others[batch].tolist()]
                is_match[batch] = _each_within_edits(text, candidates, limits[batch])
        return is_match

    def _possible(
        self, centre: int, others: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return indices into ``others`` that pass all lower-bound filters, most similar first."""
        length_diffs = np.abs(self._lengths[others] - self._lengths[centre])
        rows = np.flatnonzero(length_diffs <= limits)
        if not len(rows):
            return rows
        self._profile(np.append(others[rows], centre))
        # A single edit adds at most n and removes at most n character n-grams.
        common = np.bitwise_count(self._runs[others[rows]] & self._runs[centre]).sum(
            1, np.int64
        )
        added = self._run_counts[others[rows]] - common
        removed = self._run_counts[centre] - common
        within_bound = np.maximum(added, removed) <= _FILTER_RUN * limits[rows]
        rows = rows[within_bound][
            np.argsort((added + removed)[within_bound], kind="stable")
        ]
        # A single edit removes at most two bigrams and adds at most two.
        bigram_distances = np.abs(self._pairs[others[rows]] - self._pairs[centre]).sum(
            1, np.int32
        )
        return rows[bigram_distances <= 4 * limits[rows]]

    def _profile(self, rows: np.ndarray) -> None:
        """Compute n-gram bitsets and bigram counts for the given rows, unless already cached."""
        for row in rows[self._run_counts[rows] < 0].tolist():
            text = self._texts[row]
            bits = np.zeros(64 * self._runs.shape[1], bool)
            hashes = _char_ngram_hashes(text, _FILTER_RUN) >> 32
            bits[(hashes * np.uint64(len(bits)) >> 32).view(np.int64)] = True
            self._runs[row] = np.packbits(bits).view(np.uint64)
            self._run_counts[row] = np.count_nonzero(bits)
            self._pairs[row] = np.minimum(_count_bigrams(text), 2**15 - 1)


def _aligns_within(left: str, right: str, limit: int) -> bool:
    """Check whether a greedy alignment needs at most ``limit`` edits.

    This is an upper bound computed one segment at a time: True proves a match, but False is
    inconclusive.
    """
    left_codes = _code_points(left)
    right_codes = _code_points(right)
    i = j = 0
    while max(len(left) - i, len(right) - j) > limit:
        width = min(len(left) - i, len(right) - j, _LOOK_AHEAD)
        if limit < 0 or not width:
            return False
        mismatches = left_codes[i : i + width] != right_codes[j : j + width]
        if not mismatches[0]:
            match_length = int(mismatches.argmax()) or width
            i, j = i + match_length, j + match_length
            continue
        for left_end in range(i, min(i + limit + _ANCHOR, len(left)), _ANCHOR // 3):
            search_end = j + 2 * (left_end - i) + 4 * _ANCHOR
            if (
                right_end := right.find(
                    left[left_end : left_end + _ANCHOR], j, search_end
                )
            ) >= 0:
                break
        else:
            return False
        while (
            left_end > i
            and right_end > j
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
        limit -= max(left_end - i, right_end - j)
        i, j = left_end, right_end
    return True


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Check whether the edit distance between two strings is at most ``limit``."""
    length_ok = abs(len(right) - len(left)) <= limit
    return length_ok and bool(_each_within_edits(left, [right], np.array([limit]))[0])


def _each_within_edits(
    text: str, others: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``others`` that are within their edit distance limit of ``text``.

    Uses a vectorized form of Ukkonen's furthest-reaching diagonal algorithm. Length differences
    must already be within ``limits``.
    """
    lengths = np.array([len(other) for other in others])
    length_diffs = lengths - len(text)
    starts = arrays.offsets(lengths + 1)
    query, targets = _symbols(text, others, starts[1:] - 1)
    query_words = _words(query)
    target_words = _words(targets)
    symbol_shift = query.itemsize.bit_length() + 2
    query_windows, target_windows = (
        sliding_window_view(s, _LOOK_AHEAD) for s in (query, targets)
    )

    middle = int(limits.max()) + 1
    diagonals = np.arange(-middle, middle + 1)
    ends = np.minimum(len(text), lengths - diagonals[:, None]).astype(np.int32)
    shifts = starts[:-1] + diagonals[:, None]
    min_diag = int((length_diffs - limits).min())
    max_diag = int((length_diffs + limits).max())
    goal_cells = (middle + length_diffs) * len(others) + np.arange(len(others))
    furthest = np.full_like(ends, -1)
    is_match = np.zeros(len(others), bool)
    for edits in range(middle):
        low = middle + max(-edits, min_diag + edits, -len(text))
        high = middle + min(edits, max_diag - edits) + 1
        next_rows = np.maximum(furthest[low:high], furthest[low + 1 : high + 1])
        next_rows += 1
        np.maximum(next_rows, furthest[low - 1 : high - 1], out=next_rows)
        rows = np.minimum(next_rows, ends[low:high], out=furthest[low:high]).ravel()
        positions = rows.astype(np.intp)
        diff_bits = query_words.take(positions, mode="clip")
        positions += shifts[low:high].ravel()
        diff_bits ^= target_words.take(positions, mode="clip")
        cells = (diff_bits == 0).nonzero()[0]
        i, j = rows[cells], positions[cells]
        # Trailing zero bits of the XOR correspond to matching symbols.
        rows += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> symbol_shift
        while len(cells):
            width = min(16 + 64 * _LOOK_AHEAD // len(cells), _LOOK_AHEAD)
            mismatches = query_windows[i, :width] != target_windows[j, :width]
            mismatches[:, -1] = True
            match_lengths = mismatches.argmax(axis=1)
            rows[cells] = i = i + match_lengths
            active = (match_lengths == width - 1).nonzero()[0]
            cells = cells[active]
            i = i[active]
            j = j[active] + (width - 1)
        is_match |= (furthest.take(goal_cells) == len(text)) & (edits <= limits)
        if is_match.all():
            break
    return is_match


def _symbols(
    text: str, others: Sequence[str], ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``text`` and the concatenated ``others`` in the smallest dtype for ``text``'s alphabet.

    Each string ends with a sentinel that matches nothing on the other side, so matches stop there.
    """
    padding = "\0" * (_LOOK_AHEAD + 1)
    query, targets = (
        _code_points(joined + padding) for joined in (text, "\0".join(others))
    )
    alphabet = np.flatnonzero(np.bincount(query))
    symbol_ids = np.zeros(alphabet[-1] + 2, np.min_scalar_type(len(alphabet) + 1))
    symbol_ids[alphabet] = np.arange(len(alphabet)) + 2
    query = symbol_ids.take(query)
    targets = symbol_ids.take(targets, mode="clip")
    query[len(text)], targets[ends] = 1, 0
    return query, targets


def _words(symbols: np.ndarray) -> np.ndarray:
    """Return the packed 32-bit word that starts at each symbol."""
    return np.ndarray(len(symbols) - 3, "<u4", symbols, strides=symbols.strides).copy()


def _code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le"), "<u4")


def _char_ngram_hashes(text: str, width: int) -> np.ndarray:
    """Hash each character n-gram. Padding puts every character in the same number of n-grams."""
    padding = "\0" * width
    return arrays.ngram_hashes(_code_points(padding + text + padding), width)[1:-1]


def _band_hashes(bands: np.ndarray) -> np.ndarray:
    hashes = np.zeros(bands.shape[:2], np.uint64)
    for values in np.moveaxis(bands, 2, 0):
        hashes = arrays.mix64(hashes + values)
    return hashes


def _count_bigrams(text: str) -> np.ndarray:
    codes = _code_points(text)
    return np.bincount((codes[:-1] * 37 + codes[1:]) % _PAIR_BINS, minlength=_PAIR_BINS)
