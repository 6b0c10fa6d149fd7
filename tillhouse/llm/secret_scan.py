"""Secret scanning with regex rules and formats learned from labelled credentials.

Each label's credentials are merged into a probabilistic automaton. Every token is a candidate, and
is reported when it is far more likely under some format than under a null model.
"""

import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import spans
from tillhouse.llm.grammars import Automaton
from tillhouse.llm.spans import RegexRule, Span

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
RULES = (
    RegexRule(
        "assign", _ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 6, hints=":="
    ),
    RegexRule("access", re.compile("AKIA[A-Z0-9]{16,}")),
    RegexRule("hex", re.compile("[0-9a-f][0-9a-f]{23,}")),
)

_ALPHANUMERIC = string.ascii_letters + string.digits
# Token formats documented by their issuers, as (prefix, suffix alphabet, suffix length).
PUBLISHED_FORMATS = {
    "aws_key": ("ASIA", string.ascii_uppercase + string.digits, 16),
    "github_token": ("ghp_", _ALPHANUMERIC, 36),
    "gitlab_token": ("glpat-", _ALPHANUMERIC + "-_", 20),
    "google_key": ("AIza", _ALPHANUMERIC + "-_", 35),
    "npm_token": ("npm_", _ALPHANUMERIC, 36),
    "stripe_key": ("sk_live_", _ALPHANUMERIC, 24),
}

_TOKEN_END = "[A-Za-z0-9+/_-]"
_IN_TOKEN = "[A-Za-z0-9+/_.-]"
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/_.-")
_ALPHABET_BY_CHAR = {
    character: alphabet for alphabet in _ALPHABETS for character in alphabet
}
_BITS_PER_RUN = 4
# Tokens of at least this length always pass the length prefilter and are scored.
_ALWAYS_SCORED = 14


@dataclass(frozen=True)
class CredentialFormats:
    """One probabilistic automaton per credential format.

    Attributes:
        automata: the automata, keyed by format name.
        min_bits: the minimum log2 likelihood ratio against the null model to report a token.
    """

    automata: Mapping[str, Automaton]
    min_bits: float = 16.0

    @classmethod
    def infer(cls, labelled: Iterable[tuple[str, str]]) -> Self:
        """Learn formats from (format name, credential) pairs."""
        examples = defaultdict(list)
        for name, credential in labelled:
            examples[name].append(credential)
        return cls({name: Automaton.infer(examples[name]) for name in sorted(examples)})

    def score(self, token: str) -> tuple[float, str | None]:
        """Return the best format's log2 likelihood ratio against the null model, and its name."""
        likelihoods = (
            (a.log_likelihood(token), name) for name, a in self.automata.items()
        )
        best, name = max(likelihoods, default=(-math.inf, None))
        return (
            (best + _null_model_bits(token), name) if best > -math.inf else (best, None)
        )

    def find(self, text: str) -> Iterator[Span]:
        """Yield a span for each candidate token that scores at least ``min_bits``."""
        for candidate in self._candidate.finditer(text):
            bits, name = self.score(candidate[0])
            if bits >= self.min_bits:
                yield Span(name, *candidate.span(), learned=True)

    @cached_property
    def _candidate(self) -> re.Pattern[str]:
        """Regex matching all tokens except those too short to reach ``min_bits`` in any format."""
        lengths = (
            _min_token_length(automaton, self.min_bits)
            for automaton in self.automata.values()
        )
        min_length = min(lengths, default=_ALWAYS_SCORED)
        if min_length == 1:
            return re.compile(f"{_TOKEN_END}(?:{_IN_TOKEN}*{_TOKEN_END})?")
        return re.compile(f"{_TOKEN_END}{_IN_TOKEN}{{{min_length - 2},}}{_TOKEN_END}")


def generate_synthetic_credentials(count: int = 200) -> list[tuple[str, str]]:
    """Generate ``count`` random fake credentials for each of the ``PUBLISHED_FORMATS``."""
    rng = random.Random(0)
    return [
        (name, prefix + "".join(rng.choices(alphabet, k=length)))
        for name, (prefix, alphabet, length) in PUBLISHED_FORMATS.items()
        for _ in range(count)
    ]


def extract_credentials_by_rule(documents: DataFrame) -> DataFrame:
    """Extract ``format`` (the key) and ``credential`` (the value) from text like ``token=...``.

    Formats learned from these rows detect the same kinds of credential outside assignments.
    """
    pattern = F.lit(f"(?i){_ASSIGNMENT_PATTERN.pattern}")
    candidates = documents.where(
        F.col("text").contains("=") | F.col("text").contains(":")
    )
    matches = candidates.select(
        F.explode(F.regexp_extract_all("text", pattern, 0)).alias("match")
    )
    name, value = (F.regexp_extract_all("match", pattern, group)[0] for group in (1, 2))
    return matches.select(F.lower(name).alias("format"), value.alias("credential"))


def learn_formats(
    labelled: DataFrame,
    max_formats: int = 64,
    max_examples: int = 500,
    max_length: int = 512,
) -> CredentialFormats:
    """Learn the published formats plus those in a DataFrame of ``format`` and ``credential``.

    The sample is capped at the ``max_formats`` most common formats, with up to ``max_examples``
    distinct credentials each, sampled by hash from those of at most ``max_length`` characters. Rows
    with a null are ignored.
    """
    valid_df = labelled.select("format", "credential").dropna()
    valid_df = valid_df.where(F.length("credential").between(1, max_length)).distinct()
    rank = F.row_number().over(
        Window.partitionBy("format").orderBy(F.xxhash64("credential"))
    )
    sample = valid_df.withColumn("place", rank).where(F.col("place") <= max_examples)
    formats = sample.groupBy("format").agg(
        F.collect_list("credential").alias("examples")
    )
    rows = formats.orderBy(F.size("examples").desc(), "format").take(max_formats)
    return CredentialFormats.infer(
        [
            *generate_synthetic_credentials(),
            *((row.format, e) for row in rows for e in row.examples),
        ]
    )


def find_secrets(documents: DataFrame, formats: CredentialFormats) -> DataFrame:
    """Add ``spans``: the credentials in each full ``text``, sorted by start, then rule order.

    All ``RULES`` matches are kept. Learned formats add credentials that no rule matches exactly,
    such as a bare token or the value in an assignment. Null or empty text has no spans. All rows,
    including duplicates, are preserved, but an existing ``spans`` column is overwritten.
    """
    return spans.scan(documents, partial(_detect_spans, formats))


def redact_secrets(documents: DataFrame, formats: CredentialFormats) -> DataFrame:
    """Replace each span that ``find_secrets`` detects in ``text`` with a placeholder."""
    return spans.redact(documents, partial(_detect_spans, formats))


def _detect_spans(formats: CredentialFormats, texts: pa.Array) -> Iterator[list[Span]]:
    for text in texts.to_pylist():
        rule_spans = [span for rule in RULES for span in rule.find(text)]
        rule_ranges = {(span.start, span.end) for span in rule_spans}
        learned_spans = (
            span
            for span in formats.find(text)
            if (span.start, span.end) not in rule_ranges
        )
        yield sorted([*rule_spans, *learned_spans], key=lambda span: span.start)


def _min_token_length(automaton: Automaton, min_bits: float) -> int:
    """Return a lower bound on the token length needed to score ``min_bits``.

    The bound assumes the most likely token of each length and the maximum null model cost.
    """
    best_by_state = {0: 0.0}
    for length in range(1, _ALWAYS_SCORED):
        previous, best_by_state = best_by_state, {}
        for state, bits in previous.items():
            for target, log_prob in automaton.moves[state].values():
                best_by_state[target] = max(
                    bits + log_prob, best_by_state.get(target, -math.inf)
                )
        null_bits = length * math.log2(len(_ALPHABET_BY_CHAR)) + math.log2(
            math.e * length
        )
        if any(
            bits + automaton.stops[s] + null_bits >= min_bits
            for s, bits in best_by_state.items()
        ):
            return length
    return _ALWAYS_SCORED


def _null_model_bits(token: str) -> float:
    """Return a token's encoding cost in bits under the null model.

    Uses the cheaper of two encodings: uniform over the token's combined alphabets, or as word-like
    runs that each use a single alphabet.
    """
    alphabets = [_ALPHABET_BY_CHAR.get(character, character) for character in token]
    uniform_bits = len(token) * math.log2(sum(map(len, set(alphabets))))
    run_bits = sum(
        _BITS_PER_RUN + len(list(run)) * math.log2(len(a))
        for a, run in groupby(alphabets)
    )
    return min(uniform_bits, run_bits) + math.log2(math.e * len(token))
