"""A linear-chain conditional random field (CRF) that tags each line's words using shape features.

Training and decoding are vectorized across lines in time-major order: the first words of all lines
form one NumPy batch, then the second words, and so on.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Symbols, Texts
from tillhouse.llm.optimize import minimize

# Context window: relative positions of the words whose attributes are used to tag a word.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_CONTEXT_RADIUS = max(_CONTEXT_OFFSETS)
_MIN_FEATURE_COUNT = 4
_TRAILING_PUNCTUATION = list(b",.;:!?")
# Lookup table from byte to character class. Non-ASCII bytes count as lowercase letters.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPES[[*string.ascii_uppercase.encode()]] = ord("A")
_SHAPES[[*string.digits.encode()]] = ord("9")


class TokenizedLines:
    """Texts split into lines and words, with four attributes per word.

    The attributes are the short shape (``Aa-9`` for ``Flat-12``), the shape that preserves the
    digit count (``Aa-99``), the trailing punctuation mark, which both shapes exclude, and the full
    lowercased word with every digit normalized to 9.
    """

    def __init__(self, texts: Texts):
        char_classes = _SHAPES.take(texts.data)
        is_digit = char_classes == ord("9")
        normalized = texts._replace(
            data=np.where(is_digit, char_classes, texts.data)
        ).lowered()
        self.words: Symbols = normalized.words()
        last_bytes = texts.data[self.words.ends - 1]
        trailing_punct = last_bytes * np.isin(last_bytes, _TRAILING_PUNCTUATION)
        starts = self.words.starts
        ends = self.words.ends - (trailing_punct > 0)

        is_run_start = np.ones(len(char_classes), bool)
        is_run_start[1:] = char_classes[1:] != char_classes[:-1]
        is_run_start[starts] = True
        short_shape = _hash_masked_ranges(char_classes, is_run_start, starts, ends)
        shape = _hash_masked_ranges(char_classes, is_run_start | is_digit, starts, ends)
        self.attributes = [short_shape, shape, trailing_punct, self.words.values]

        line_breaks = np.searchsorted(starts, np.flatnonzero(texts.data == ord("\n")))
        self.first = np.union1d(line_breaks, self.words.first)
        self.line = arrays.expand_groups(np.diff(self.first))[0]

    def in_step(self) -> tuple[np.ndarray, list[slice]]:
        """Return word indices in time-major order, longest line first, and a slice per step."""
        lengths = np.diff(self.first)
        sorted_line_starts = self.first[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        positions, line_ranks = arrays.expand_groups(batch_sizes)
        steps = [
            slice(start, end)
            for start, end in pairwise(arrays.offsets(batch_sizes).tolist())
        ]
        return sorted_line_starts[line_ranks] + positions, steps

    def features(
        self, vocabs: Sequence[np.ndarray], order: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the feature IDs of the words in ``order`` for each attribute and context offset.

        Each attribute has two IDs beyond its vocabulary: out-of-vocabulary and padding.
        """
        padded_positions = np.arange(len(self.line)) + _CONTEXT_RADIUS * (self.line + 1)
        centres, base_id = padded_positions[order], 0
        for vocab, hashes in zip(vocabs, self.attributes):
            value_ids = np.zeros(
                len(padded_positions) + _CONTEXT_RADIUS * len(self.first), np.int32
            )
            value_ids[padded_positions] = pd.Index(vocab).get_indexer(hashes) + 2
            for offset in _CONTEXT_OFFSETS:
                yield value_ids.take(centres + offset) + base_id
                base_id += len(vocab) + 2


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger.

    Attributes:
        known: each attribute's vocabulary, i.e. the values that have their own weights.
        weights: emission weights, indexed by ``[feature, tag]``.
        transitions: transition scores, indexed by ``[previous tag, next tag]``.
    """

    known: Sequence[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        lines: TokenizedLines,
        tags: np.ndarray,
        penalty: float = 0.05,
        iterations: int = 60,
    ) -> Self:
        """Train by maximizing the log-likelihood of ``tags`` with an L2 ``penalty`` on all weights.

        Rare values are excluded from the vocabulary, so they train the out-of-vocabulary weights.
        Short shapes of tagged words are always included, so unseen ones don't score as entities.
        """
        value_counts = (
            np.unique(hashes, return_counts=True) for hashes in lines.attributes
        )
        vocabs = [
            values[counts >= _MIN_FEATURE_COUNT] for values, counts in value_counts
        ]
        vocabs[0] = np.union1d(vocabs[0], lines.attributes[0][tags > 0])
        order, steps = lines.in_step()
        features = np.stack(list(lines.features(vocabs, order)))
        gold_tags = tags[order]
        contexts, context_ids = np.unique(features, axis=1, return_inverse=True)
        n_tags = int(tags.max(initial=0)) + 1
        n_features = sum(len(vocab) + 2 for vocab in vocabs) * len(_CONTEXT_OFFSETS)
        observed_counts = np.zeros((n_tags, n_tags))
        np.add.at(
            observed_counts, (tags[:-1], tags[1:]), lines.line[:-1] == lines.line[1:]
        )

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = np.split(params.reshape(-1, n_tags), [n_features])
            emissions = sum(
                weights.take(feature_ids, axis=0) for feature_ids in contexts
            )[context_ids]
            log_partition, emission_grads, expected_counts = _forward_backward(
                emissions, transitions, steps
            )
            word_indices = np.arange(len(gold_tags))
            loss = (
                log_partition
                - emissions[word_indices, gold_tags].sum()
                - (observed_counts * transitions).sum()
            )
            emission_grads[word_indices, gold_tags] -= 1
            context_grads = (
                np.tile(np.bincount(context_ids, grad), len(contexts))
                for grad in emission_grads.T
            )
            feature_grads = [
                np.bincount(contexts.ravel(), grad, n_features)
                for grad in context_grads
            ]
            gradient = np.concatenate(
                [np.stack(feature_grads, axis=1), expected_counts - observed_counts]
            ).ravel()
            return loss + penalty / 2 * (params @ params), gradient + penalty * params

        params = minimize(
            compute_loss_and_gradient,
            np.zeros((n_features + n_tags) * n_tags),
            iterations,
        )
        return cls(
            vocabs,
            *np.split(params.reshape(-1, n_tags).astype(np.float32), [n_features])
        )

    def decode(self, lines: TokenizedLines) -> np.ndarray:
        """Predict each word's tag by Viterbi decoding its line."""
        order, steps = lines.in_step()
        emissions = np.zeros((len(order), len(self.transitions)), np.float32)
        for feature_ids in lines.features(self.known, order):
            emissions += self.weights.take(feature_ids, axis=0)
        tags = np.empty(len(order), np.int64)
        tags[order] = viterbi(emissions, self.transitions, steps)
        return tags


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, steps: Sequence[slice]
) -> np.ndarray:
    """Return the best-path tags for words ordered and sliced by ``TokenizedLines.in_step``."""
    path_scores = [emissions[step].T.copy() for step in steps]
    transition_scores = transitions[:, :, None]
    for prev_scores, scores in pairwise(path_scores):
        scores += (prev_scores[:, None, : scores.shape[1]] + transition_scores).max(
            axis=0
        )
    tags = np.empty(len(emissions), np.int64)
    next_tags = np.empty(0, np.int64)
    for step, scores in zip(reversed(steps), reversed(path_scores)):
        scores[:, : len(next_tags)] += transitions.take(next_tags, axis=1)
        tags[step] = next_tags = scores.argmax(axis=0)
    return tags


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, steps: Sequence[slice]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, tag marginals and expected transition counts."""
    max_emissions = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions)
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    scales = np.ones_like(max_emissions)
    for prev_step, step in pairwise([None, *steps]):
        if prev_step:
            forward[step] *= (
                forward[prev_step][: step.stop - step.start] @ exp_transitions
            )
        scales[step] = forward[step].sum(axis=1, keepdims=True)
        forward[step] /= scales[step]
    backward = np.ones_like(forward)
    expected_counts = np.zeros_like(exp_transitions)
    for step, prev_step in pairwise(reversed(steps)):
        weighted_backward = exp_emissions[step] * backward[step] / scales[step]
        backward[prev_step][: len(weighted_backward)] = (
            weighted_backward @ exp_transitions.T
        )
        expected_counts += (
            forward[prev_step][: len(weighted_backward)].T @ weighted_backward
        )
    return (
        np.log(scales).sum() + max_emissions.sum(),
        forward * backward,
        expected_counts * exp_transitions,
    )


def _hash_masked_ranges(
    data: np.ndarray, keep_mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    filtered_offsets = np.zeros(len(data) + 1, np.int32)
    np.cumsum(keep_mask, out=filtered_offsets[1:])
    return arrays.range_hashes(
        data.compress(keep_mask), filtered_offsets[starts], filtered_offsets[ends]
    )
