"""Generalized suffix automaton over a shard of word sequences (Blumer et al., 1985)."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np

from tillhouse.llm import arrays


class SuffixAutomaton:
    """An index of every contiguous word sequence in the passages and the first document with it.

    For ``n`` words it has fewer than ``2n`` states and ``3n`` transitions, stored in flat
    arrays so that it is cheap to serialize.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]):
        """Build the automaton from ``(doc_id, words)`` pairs sorted by ascending ``doc_id``."""
        vocabulary: dict[bytes, int] = {}
        transitions: list[dict[int, int]] = [{}]
        suffix_links = [-1]
        lengths = [0]
        first_doc_ids = [0]

        def add_state(
            outgoing: dict[int, int], suffix_link: int, length: int, doc_id: int
        ) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            lengths.append(length)
            first_doc_ids.append(doc_id)
            return len(transitions) - 1

        def get_or_clone_target(state: int, symbol: int) -> int:
            """Return a transition's target, cloning it if it also represents longer strings."""
            target = transitions[state][symbol]
            if lengths[target] == lengths[state] + 1:
                return target
            clone = add_state(
                dict(transitions[target]),
                suffix_links[target],
                lengths[state] + 1,
                first_doc_ids[target],
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
            suffix_links[target] = clone
            return clone

        for doc_id, words in passages:
            last = 0
            for word in words:
                symbol = vocabulary.setdefault(word, len(vocabulary))
                if symbol in transitions[last]:
                    last = get_or_clone_target(last, symbol)
                    continue
                state, last = last, add_state({}, 0, lengths[last] + 1, doc_id)
                while state >= 0 and symbol not in transitions[state]:
                    transitions[state][symbol] = last
                    state = suffix_links[state]
                if state >= 0:
                    suffix_links[last] = get_or_clone_target(state, symbol)

        degrees = np.fromiter(map(len, transitions), np.int64)
        symbols = np.fromiter(chain.from_iterable(transitions), np.int32)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(arrays.expand_groups(degrees)[0] * len(vocabulary) + symbols)
        self._vocabulary = vocabulary
        self._first_move = array(
            "i", arrays.offsets(degrees).astype(np.int32).tobytes()
        )
        self._symbols = array("i", symbols[order].tobytes())
        self._targets = array("i", targets[order].tobytes())
        self._links = array("i", suffix_links)
        self._lengths = array("i", lengths)
        self._holders = array("q", first_doc_ids)

    def matching_statistics(self, words: Iterable[bytes], before: int) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only documents with an id less than ``before`` are matched.
        """
        offsets = self._first_move
        symbols = self._symbols
        targets = self._targets
        statistics, state, length = [], 0, 0
        for word in words:
            symbol = self._vocabulary.get(word, -1)
            while True:
                end = offsets[state + 1]
                idx = bisect_left(symbols, symbol, offsets[state], end)
                if (
                    idx < end
                    and symbols[idx] == symbol
                    and self._holders[targets[idx]] < before
                ):
                    state, length = targets[idx], length + 1
                    break
                if state == 0:
                    break
                state = self._links[state]
                length = self._lengths[state]
            statistics.append(length)
        return statistics
