"""Deficit round-robin scheduling over token queues, resumable at any window.

In each window a queue is credited its quantum (its target share of the window) and is served whole
tokens. The difference is its deficit, which carries over to the next window (Shreedhar and
Varghese, 1996). Quanta change only when a queue is exhausted, so the cumulative credit and deficits
at any window can be computed from a small lookup table. Each task can therefore resume the schedule
without waiting for the previous task.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

# Credit uses fixed-point arithmetic so that all tasks compute identical values.
_CREDITS_PER_TOKEN = 1 << 14


class Schedule:
    """Token allocation per queue and window. Every window except the last is full.

    Until a queue is exhausted, each queue is within one token of its target share after any window.
    An exhausted queue's share is redistributed by weight. The minimum quantum is one token.
    """

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], window_size: int
    ):
        if len(totals) > window_size:
            raise ValueError("A window must have room for a token from every queue")
        if min(weights) <= 0:
            raise ValueError(
                "Every queue needs a positive weight, since all tokens are packed"
            )
        remaining = np.array(totals, np.int64) * _CREDITS_PER_TOKEN
        phase_starts = [0]
        credits = [remaining * 0]
        quanta = []
        while remaining.any():
            quantum = _quanta(
                remaining.tolist(), weights, window_size * _CREDITS_PER_TOKEN
            )
            n_windows = int((remaining[quantum > 0] // quantum[quantum > 0]).min())
            remaining = remaining - n_windows * quantum
            phase_starts.append(phase_starts[-1] + n_windows)
            credits.append(credits[-1] + n_windows * quantum)
            quanta.append(quantum)
        self.windows = phase_starts[-1]
        self._firsts = np.array(phase_starts)
        self._credits = np.array(credits)
        self._quanta = np.array([*quanta, remaining])

    def serve(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-queue token offsets at ``start`` and counts for windows ``[start, end)``."""
        phases = np.searchsorted(self._firsts, np.arange(start, end), "right") - 1
        phase = phases[0]
        credit = (
            self._credits[phase] + (start - self._firsts[phase]) * self._quanta[phase]
        )
        offsets = _allocate_tokens(credit)
        deficits = credit - offsets * _CREDITS_PER_TOKEN
        served = np.empty((len(phases), len(credit)), np.int64)
        for window, quantum in enumerate(self._quanta[phases]):
            deficits += quantum
            served[window] = _allocate_tokens(deficits)
            deficits -= served[window] * _CREDITS_PER_TOKEN
        return offsets, served

    def near_window(self, queue: int, offsets: np.ndarray) -> np.ndarray:
        """Estimate which window serves each token offset in a queue, to within one window."""
        phase = (
            np.searchsorted(
                self._credits[:, queue], offsets * _CREDITS_PER_TOKEN, "right"
            )
            - 1
        )
        credit_in_phase = offsets * _CREDITS_PER_TOKEN - self._credits[phase, queue]
        return self._firsts[phase] + credit_in_phase // self._quanta[phase, queue]


def _allocate_tokens(credit: np.ndarray) -> np.ndarray:
    """Convert credit to whole tokens using the largest remainder method."""
    tokens, deficits = np.divmod(credit, _CREDITS_PER_TOKEN)
    tokens[
        np.argsort(-deficits, kind="stable")[: deficits.sum() // _CREDITS_PER_TOKEN]
    ] += 1
    return tokens


def _quanta(
    remaining: list[int], weights: Sequence[float], capacity: int
) -> np.ndarray:
    """Split a window by weight: at least one token per queue, capped at its remaining credit."""
    min_quanta = [min(credit, _CREDITS_PER_TOKEN) for credit in remaining]
    max_weight = Fraction(max(weights))
    int_weights = [int(Fraction(weight) / max_weight * 2**40) + 1 for weight in weights]

    def allocate(rate: int) -> list[int]:
        return [
            min(cap, max(low, rate * w >> 41))
            for low, cap, w in zip(min_quanta, remaining, int_weights)
        ]

    low, high = 0, (capacity + 1) << 41
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if sum(allocate(mid)) <= capacity else (low, mid)
    quanta = np.array(allocate(low), np.int64)
    quanta[
        np.flatnonzero(np.array(allocate(high)) > quanta)[: capacity - quanta.sum()]
    ] += 1
    return quanta
