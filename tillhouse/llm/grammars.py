"""Infer string formats as probabilistic automata using state merging.

Examples are loaded into a prefix tree with counts. Following Carrasco and Oncina's ALERGIA (1994),
a state is merged into an earlier one when their suffix distributions agree within the Hoeffding
bound. Frequent prefixes are kept as literals; the rest is generalized to character classes.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Self

# Letters are split at f to distinguish hexadecimal from other alphabets.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
_CLASS_BY_CHAR = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
# Minimum count and fraction of examples with the same prefix needed to keep a character literal.
_LITERAL_EXAMPLES, _LITERAL_SHARE = 20, 0.3


@dataclass(eq=False)
class _State:
    """An automaton state with visit, termination and outgoing transition counts."""

    visits: int = 0
    stops: int = 0
    counts: Counter[str] = field(default_factory=Counter)
    children: dict[str, Self] = field(default_factory=dict)

    def log_chance(self, symbol: str) -> float:
        """Return the log2 transition probability per character, uniform within ``symbol``."""
        return math.log2(self.counts[symbol] / self.visits / len(symbol))


@dataclass(frozen=True)
class Automaton:
    """A deterministic finite automaton with transition and termination probabilities.

    Attributes:
        moves: transition table mapping state and character to the next state and log2 probability.
        stops: log2 probability of terminating in each state.
    """

    moves: Sequence[dict[str, tuple[int, float]]]
    stops: Sequence[float]

    @classmethod
    def infer(cls, examples: Sequence[str], significance: float = 1e-4) -> Self:
        """Infer an automaton from examples. A lower ``significance`` merges more states."""
        states = _merge_states(_build_prefix_tree(examples), significance)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions = [
            {
                char: (state_ids[state.children[symbol]], state.log_chance(symbol))
                for symbol in sorted(state.children, key=len, reverse=True)
                for char in symbol
            }
            for state in states
        ]
        return cls(
            transitions,
            [math.log2(s.stops / s.visits) if s.stops else -math.inf for s in states],
        )

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability of generating exactly ``text``."""
        state, log_prob = 0, 0.0
        for char in text:
            transition = self.moves[state].get(char)
            if transition is None:
                return -math.inf
            state = transition[0]
            log_prob = log_prob + transition[1]
        return log_prob + self.stops[state]


def _generalize_examples(examples: Sequence[str]) -> Iterator[list[str]]:
    """Yield each example as a list of symbols, each a string of the characters it matches."""
    stack = [(0, sorted(examples))]
    while stack:
        depth, group = stack.pop()
        char_counts = Counter(example[depth : depth + 1] for example in group)
        min_count = max(_LITERAL_EXAMPLES, _LITERAL_SHARE * len(group))
        literal_groups = {
            char: [] for char, n in char_counts.items() if char and n >= min_count
        }
        for example in group:
            if example[depth : depth + 1] in literal_groups:
                literal_groups[example[depth]].append(example)
            else:
                yield [
                    *example[:depth],
                    *(_CLASS_BY_CHAR.get(c, c) for c in example[depth:]),
                ]
        stack += [(depth + 1, members) for members in literal_groups.values()]


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for symbols in _generalize_examples(examples):
        state = root
        for symbol in symbols:
            state.visits += 1
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.visits += 1
        state.stops += 1
    return root


def _merge_states(root: _State, significance: float) -> list[_State]:
    """Run red-blue state merging, processing the most visited frontier state first.

    Each frontier state is merged into a compatible red (retained) state, or else promoted to red.
    """
    red_states = {root: None}
    margin = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].visits)
        candidates = sorted(red_states, key=lambda other: _state_distance(other, state))
        target = next(
            (other for other in candidates if _are_compatible(other, state, margin)),
            None,
        )
        if target is None:
            red_states[state] = None
        else:
            parent.children[symbol] = target
            _fold_subtree(target, state)
    return list(red_states)


def _state_distance(left: _State, right: _State) -> float:
    """Return the largest difference in transition or termination probability between two states."""
    pairs = [(left.counts[s], right.counts[s]) for s in {*left.counts, *right.counts}]
    pairs.append((left.stops, right.stops))
    return max(abs(a / left.visits - b / right.visits) for a, b in pairs)


def _are_compatible(red_state: _State, subtree: _State, margin: float) -> bool:
    stack = [(red_state, subtree)]
    while stack:
        left, right = stack.pop()
        bound = margin * (left.visits**-0.5 + right.visits**-0.5)
        if _state_distance(left, right) > bound:
            return False
        if margin**2 < right.visits:
            shared = left.children.keys() & right.children.keys()
            stack += [
                (left.children[symbol], right.children[symbol]) for symbol in shared
            ]
    return True


def _fold_subtree(red_state: _State, subtree: _State) -> None:
    """Merge a subtree's counts into the corresponding states reachable from ``red_state``."""
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.stops += source.stops
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child
