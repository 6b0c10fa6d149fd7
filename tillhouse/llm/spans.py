"""Utilities for detecting, redacting and reporting text spans."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays

SPAN_LIST_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
_ARROW_SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A code point range ``[start, end)``, detected by a model if ``learned``, else by a rule."""

    kind: str
    start: int
    end: int
    learned: bool = False


# Takes a batch of non-null texts and returns a list of spans for each.
SpanFinder = Callable[[pa.Array], Iterable[list[Span]]]


@dataclass(frozen=True)
class RegexRule:
    """A rule that finds a pattern's leftmost non-overlapping matches, filtered by ``valid``.

    Every match must contain one of the ``hints``, a cheap substring check that skips most texts.
    """

    kind: str
    pattern: re.Pattern[str]
    valid: Callable[[re.Match[str]], bool] = bool
    hints: Sequence[str] = ("",)

    def find(self, text: str) -> list[Span]:
        """Return the matching spans in ``text``, in order."""
        if not any(hint in text for hint in self.hints):
            return []
        return [
            Span(self.kind, *m.span())
            for m in self.pattern.finditer(text)
            if self.valid(m)
        ]


def scan(documents: DataFrame, finder: SpanFinder) -> DataFrame:
    """Add a ``spans`` column with the spans detected in each ``text``."""

    @F.arrow_udf(SPAN_LIST_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans_in_batches(texts, finder), _ARROW_SPAN_LIST_TYPE)

    return documents.withColumn("spans", find_spans(F.col("text").cast("string")))


def redact(documents: DataFrame, finder: SpanFinder) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the earliest. Null text stays null.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, _find_spans_in_batches(texts, finder))
        return pa.array(
            [_redact_text(t.as_py(), spans) if spans else None for t, spans in pairs],
            "str",
        )

    return documents.withColumn(
        "text", F.coalesce(redact_batch(F.col("text").cast("string")), "text")
    )


def report(scanned: DataFrame, rules: Sequence[RegexRule]) -> DataFrame:
    """Return each document's span count per rule, a hash of those spans, and all spans as text."""
    rule_spans = F.filter("spans", lambda span: ~span["learned"])

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return scanned.select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in rules),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _find_spans_in_batches(texts: pa.Array, finder: SpanFinder) -> Iterator[list[Span]]:
    for rows in arrays.iter_chunk_slices(texts):
        yield from finder(texts[rows].fill_null(""))


def _redact_text(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
