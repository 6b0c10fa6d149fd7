"""Detect PII in text using regex rules and a conditional random field (CRF).

The rules match PII with a fixed format. The CRF tags every word of every text and adds entities
that depend on word shape and context: local phone numbers, obfuscated addresses, and names after
a title.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import pii_primer, spans
from tillhouse.llm.arrays import Texts
from tillhouse.llm.crf import TokenizedLines, Tagger
from tillhouse.llm.spans import RegexRule, Span


def _extract_digits(match: re.Match[str]) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_ipv4(match: re.Match[str]) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_valid_card_number(match: re.Match[str]) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The email and IP patterns also match a bare prefix, which their validators then reject.
# Failing the match instead would retry from each character of the prefix, in quadratic time.
RULES = (
    RegexRule(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: "@" in match[0],
        hints="@",
    ),
    RegexRule(
        "ip",
        re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"),
        _is_valid_ipv4,
        string.digits,
    ),
    RegexRule(
        "card",
        re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
        _is_valid_card_number,
        string.digits,
    ),
    RegexRule(
        "phone",
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
        hints="+",
    ),
)
_OPENING, _CLOSING = "\"'<[{", "\"'>]}).,;:!?"


@dataclass(frozen=True)
class PiiRecognizer:
    """A BIO tagger: 0 is outside, ``2k + 1`` begins a ``kinds[k]``, and ``2k + 2`` continues it."""

    kinds: Sequence[str]
    tagger: Tagger

    @classmethod
    def fit(cls, labelled: Iterable[tuple[str, Sequence[Span]]]) -> Self:
        """Train on ``(text, spans)`` pairs, labelling each word by the span it overlaps."""
        examples = list(labelled)
        seen_kinds = sorted(
            {span.kind for _, annotations in examples for span in annotations}
        )
        kinds = list(dict.fromkeys([*(rule.kind for rule in RULES), *seen_kinds]))
        texts = Texts.of(pa.array([text for text, _ in examples], pa.string()))
        lines = TokenizedLines(texts)
        tags = np.zeros(len(lines.line), np.int64)
        for offset, (text, annotations) in zip(texts.bounds, examples):
            for span in annotations:
                start, end = (
                    offset + len(text[:pos].encode()) for pos in (span.start, span.end)
                )
                first_word = np.searchsorted(lines.words.ends, start, "right")
                word_idx = np.arange(
                    first_word, np.searchsorted(lines.words.starts, end)
                )
                tags[word_idx] = (
                    2 * kinds.index(span.kind) + 1 + (word_idx > first_word)
                )
        return cls(kinds, Tagger.fit(lines, tags))

    def find(self, column: pa.Array) -> list[list[Span]]:
        """Return the entity spans in each text, with surrounding punctuation stripped."""
        texts = Texts.of(column)
        lines = TokenizedLines(texts)
        tags = self.tagger.decode(lines)
        kinds = (tags - 1) // 2
        is_continuation = np.append(
            (tags > 0) & (tags % 2 == 0) & (kinds == np.roll(kinds, 1)), False
        )
        is_continuation[lines.first] = False
        first_word = np.flatnonzero((tags > 0) & ~is_continuation[:-1])
        last_word = np.flatnonzero((tags > 0) & ~is_continuation[1:])
        has_begin_tag = tags[first_word] % 2 == 1
        first_word = first_word[has_begin_tag]
        last_word = last_word[has_begin_tag]

        rows = np.searchsorted(lines.words.first, first_word, "right") - 1
        starts = lines.words.starts[first_word]
        ends = lines.words.ends[last_word]
        utf8_continuations = np.flatnonzero((texts.data & 0xC0) == 0x80)
        byte_offsets = np.stack([texts.bounds[rows], starts])
        char_offsets = np.diff(
            byte_offsets - np.searchsorted(utf8_continuations, byte_offsets), axis=0
        )[0]
        entities: list[list[Span]] = [[] for _ in range(len(column))]
        for row, kind, offset, start, end in zip(
            rows, kinds[first_word], char_offsets.tolist(), starts, ends
        ):
            text = texts.data[start:end].tobytes().decode()
            trim_start = len(text) - len(text.lstrip(_OPENING))
            trim_end = len(text.rstrip(_CLOSING))
            if trim_start < trim_end:
                entities[row].append(
                    Span(
                        self.kinds[kind],
                        offset + trim_start,
                        offset + trim_end,
                        learned=True,
                    )
                )
        return entities


def train_recognizer(
    labelled: DataFrame | None = None, max_rows: int = 2000, max_length: int = 2000
) -> PiiRecognizer:
    """Train on the built-in examples and an optional DataFrame of ``text`` and ``spans``.

    Each span has a ``kind``, and ``start`` and ``end`` offsets in code points. Null ``spans`` is
    treated as empty. Up to ``max_rows`` rows are sampled by hash from those with at most
    ``max_length`` characters.
    """
    examples = list(pii_primer.generate_labelled_lines())
    if labelled is not None:
        eligible = labelled.select("text", "spans").where(
            F.length("text") <= max_length
        )
        for text, span_rows in eligible.orderBy(F.xxhash64("text", "spans")).take(
            max_rows
        ):
            annotations = (
                Span(span.kind, span.start, span.end)
                for span in span_rows or ()
                if span
            )
            examples.append((text, [span for span in annotations if None not in span]))
    return PiiRecognizer.fit(examples)


def find_pii(documents: DataFrame, recognizer: PiiRecognizer) -> DataFrame:
    """Add a ``spans`` column with the PII in each full ``text``, sorted by kind and then start.

    Includes all ``RULES`` matches, plus recognizer spans that no rule match covers. Null or empty
    text has no spans. All rows, including duplicates, pass through unchanged, except that an
    existing ``spans`` column is replaced.
    """
    return spans.scan(documents, partial(_detect_spans, recognizer))


def redact_pii(documents: DataFrame, recognizer: PiiRecognizer) -> DataFrame:
    """Replace each span that ``find_pii`` finds in ``text`` with a placeholder, keeping all rows."""
    return spans.redact(documents, partial(_detect_spans, recognizer))


def _detect_spans(recognizer: PiiRecognizer, texts: pa.Array) -> Iterator[list[Span]]:
    kind_order = {kind: idx for idx, kind in enumerate(recognizer.kinds)}
    for text, learned_spans in zip(texts.to_pylist(), recognizer.find(texts)):
        merged = _merge_learned_spans(
            [span for rule in RULES for span in rule.find(text)], learned_spans
        )
        yield sorted(merged, key=lambda span: (kind_order[span.kind], span.start))


def _merge_learned_spans(
    rule_spans: Sequence[Span], learned_spans: Iterable[Span]
) -> list[Span]:
    """Return all rule spans, plus the learned spans not contained in any rule span."""
    sorted_spans = sorted(rule_spans, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    max_ends = [-1, *accumulate((span.end for span in sorted_spans), max)]
    return [
        *rule_spans,
        *(
            s
            for s in learned_spans
            if max_ends[bisect_left(starts, s.start + 1)] < s.end
        ),
    ]
