"""Tests for secret and PII scanning. All credentials, names and numbers here are synthetic."""

import math
import random
import re
import string
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, collect_rows, table
from tillhouse.llm import pii, queries, secret_scan, spans
from tillhouse.llm.arrays import Texts
from tillhouse.llm.crf import TokenizedLines, viterbi
from tillhouse.llm.grammars import Automaton
from tillhouse.llm.secret_scan import CredentialFormats


def extract_digits(match):
    return re.sub(r"\D", "", match[0])


def passes_luhn(number):
    doubled = "".join(
        str(int(d) * (1 + position % 2)) for position, d in enumerate(number[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def find_reference_spans(rules, text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def build_reference_report(rules, rows):
    for doc_id, text, *_ in rows:
        doc_spans = find_reference_spans(rules, text)
        if rules is REFERENCE_SECRET_RULES:
            doc_spans.sort(key=lambda span: span[1])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in doc_spans)
        counts = (sum(span[0] == kind for span in doc_spans) for kind in rules)
        yield doc_id, *counts, sha256(serialized.encode()).hexdigest()


def make_fuzz_rows():
    rng = random.Random(0)
    parts = [
        *"..--@@  +(=:'é字\n",
        "a",
        "1",
        "255",
        "0256",
        "1.1.",
        "4111 1111 1111 1111",
        "x.org",
    ]
    parts += [
        "ToKen",
        "toKen",
        "api_key = ",
        "AKIA",
        "Q7" * 8,
        "c0ffee" * 2,
        "+4420794609",
    ]
    return [(n, "".join(rng.choices(parts, k=40))) for n in range(400)]


@pytest.fixture(scope="module")
def recognizer():
    return pii.train_recognizer()


@pytest.fixture(scope="module")
def formats():
    return CredentialFormats.infer(secret_scan.generate_synthetic_credentials())


def extract_entities(recognizer, text):
    return [
        (span.kind, text[span.start : span.end])
        for span in recognizer.find(pa.array([text]))[0]
    ]


@pytest.mark.parametrize(
    "rows", [[*make_fuzz_rows(), *make_edge_case_rows()], [(1, None)], []], ids=len
)
def test_rules_match_reference_regexes(spark, recognizer, formats, rows):
    docs_df = documents(spark, rows)
    secrets_df = spans.report(
        secret_scan.find_secrets(docs_df, formats), secret_scan.RULES
    )
    assert to_multiset(secrets_df.drop("spans")) == to_multiset(
        build_reference_report(REFERENCE_SECRET_RULES, rows)
    )
    pii_df = spans.report(pii.find_pii(docs_df, recognizer), pii.RULES)
    assert to_multiset(pii_df.drop("spans")) == to_multiset(
        build_reference_report(REFERENCE_PII_RULES, rows)
    )


@pytest.mark.parametrize("run", ["a", "7", "7 ", "a@b", "+1"])
def test_rules_scan_long_repetitive_input_in_linear_time(run):
    for rule in (*pii.RULES, *secret_scan.RULES):
        assert len(rule.find(f"{run * 200_000} @ =")) <= 1


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("query", "rules"),
    [
        (queries.leaked_secrets, REFERENCE_SECRET_RULES),
        (queries.personal_data, REFERENCE_PII_RULES),
    ],
)
def test_queries_report_all_rule_spans_and_ignore_plain_prose(
    spark, sample_dir, sample_texts, query, rules
):
    actual = query(spark, sample_dir).collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        build_reference_report(rules, sample_texts.items())
    )
    for row in actual:
        text = sample_texts[row.doc_id]
        reported = {
            (k, int(a), int(b))
            for k, a, b in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        }
        assert reported >= set(find_reference_spans(rules, text))
        assert all(re.search(r"\d", text[start:end]) for _, start, end in reported)


@pytest.mark.parametrize("length", [5, 6, 9, 13])
def test_detects_short_credentials_in_learned_format_without_context(length):
    rng = random.Random(length)
    # These keys are synthetic test data.
    *train_keys, holdout_key = (
        "pK_" + "".join(rng.choices(string.digits, k=length - 3)) for _ in range(300)
    )
    model = CredentialFormats.infer(
        [
            *secret_scan.generate_synthetic_credentials(),
            *(("pin", key) for key in train_keys),
        ]
    )
    text = f"{generate_text(0, 300)} 20240131 well-known {holdout_key}. {generate_text(1, 20)}"
    assert [(s.kind, text[s.start : s.end]) for s in model.find(text)] == [
        ("pin", holdout_key)
    ]


@pytest.mark.parametrize("min_bits", [0, 8, 16, 24])
def test_detects_every_token_meeting_score_threshold(min_bits):
    model = CredentialFormats(
        {"k": Automaton.infer(["k", "k_", "k_7", "k_7Z", "k_7Z_"] * 200)}, min_bits
    )
    tokens = [
        "".join(token) for size in range(1, 7) for token in product("k_7Z", repeat=size)
    ]
    text = ". ".join(tokens)
    expected = [token for token in tokens if model.score(token)[0] >= min_bits]
    assert expected and [text[s.start : s.end] for s in model.find(text)] == expected


def test_state_merging_recovers_small_grammar():
    rng = random.Random(0)

    def generate_example():
        return "k_" + "".join(
            rng.choices(string.digits, k=1 + int(rng.expovariate(math.log(2))))
        )

    automaton = Automaton.infer([generate_example() for _ in range(2000)])
    assert len(automaton.moves) == 4
    assert automaton.log_likelihood("k_123") == pytest.approx(
        3 * math.log2(0.05), abs=0.2
    )
    assert automaton.log_likelihood("k_" + "5" * 50) > -math.inf
    assert [automaton.log_likelihood(text) for text in ("k_", "k_1a", "j_1")] == [
        -math.inf
    ] * 3


@pytest.mark.concurrent
def test_detects_unseen_credentials_in_labelled_format(spark):
    rng = random.Random(1)

    def generate_token(prefix, alphabet, length):
        return prefix + "".join(rng.choices(alphabet, k=length))

    specs = {**secret_scan.PUBLISHED_FORMATS, "till": ("till-key-", string.digits, 12)}
    rows = [
        *(("till", generate_token(*specs["till"])) for _ in range(150)),
        (None, "x"),
        ("till", None),
    ]
    model = secret_scan.learn_formats(
        table(spark, "format string, credential string", rows)
    )
    for name, spec in specs.items():
        holdout_tokens = [generate_token(*spec) for _ in range(100)]
        hits = [
            list(model.find(f"Sé {t}.")) == [(name, 3, 3 + len(t), True)]
            for t in holdout_tokens
        ]
        assert sum(hits) >= 97, name
    benign_text = (
        "Internationalization till-key-holders 4111111111111111 src/main/java/App.java"
    )
    assert (
        list(model.find(benign_text + " ASIAPACIFICREGION npm_package_version")) == []
    )


@pytest.mark.concurrent
def test_format_learned_from_assignments_detects_standalone_passwords(spark):
    values = [random.Random(n).randbytes(10).hex() for n in range(60)]
    rows = [
        *((n, f"Password: {value}") for n, value in enumerate(values[1:], 1)),
        (0, values[0]),
    ]
    docs_df = documents(spark, [*rows, *make_edge_case_rows()])
    model = secret_scan.learn_formats(secret_scan.extract_credentials_by_rule(docs_df))
    report_df = spans.report(
        secret_scan.find_secrets(docs_df.where("doc_id = 1"), model), []
    )
    assert report_df.first().spans == "assign:0:30,password:10:30"
    redacted_df = secret_scan.redact_secrets(docs_df, model).where(
        "doc_id IN (-4, 0, 1)"
    )
    assert dict(collect_rows(redacted_df.select("doc_id", "text"))) == {
        -4: None,
        0: "[PASSWORD]",
        1: "[ASSIGN]",
    }


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    lines = TokenizedLines(Texts.of(pa.array(["a b\nc d e f g", None, "h\n\ni j k"])))
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    order, steps = lines.in_step()
    tags = viterbi(emissions[order], transitions, steps)[np.argsort(order)]
    assert lines.first.tolist() == [0, 2, 7, 8, 11]
    for start, end in pairwise(lines.first):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = emissions[range(start, end), paths].sum(axis=1)
        scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        assert tags[start:end].tolist() == paths[scores.argmax()].tolist()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ring (415) 555-0199 tonight.", [("phone", "(415) 555-0199")]),
        ("Grüße an Dr. Zoë Walker, bitte.", [("name", "Zoë Walker")]),
        ("She moved to 12 Baker Street, London.", [("address", "12 Baker Street")]),
        ("Number 000-12-3456; thanks.", [("ssn", "000-12-3456")]),
        ("Write jane[at]example[dot]com", [("email", "jane[at]example[dot]com")]),
        ("New York City had 8,336 trees on 2019-04-01, says Version 2.0.", []),
    ],
)
def test_recognizer_extracts_entities_from_unseen_sentences(recognizer, text, expected):
    assert extract_entities(recognizer, text) == expected


@pytest.mark.concurrent
def test_recognizer_learns_new_entity_type_from_labelled_data(spark):
    def make_labelled_row(n):
        prefix = f"{generate_text(n, n % 7)} "
        badge = f"Q{chr(ord('A') + n % 26)}{n:05}/{n % 10}"
        text = f"{prefix}{badge}{' ,.'[n % 3]} {generate_text(-n, 4)}"
        return text, [("badge", len(prefix), len(prefix + badge))]

    rows = [
        *map(make_labelled_row, range(40)),
        (None, None),
        ("nothing here", None),
        ("", [None]),
    ]
    labelled_df = table(
        spark, "text string, spans array<struct<kind:string,start:int,end:int>>", rows
    )
    assert extract_entities(
        pii.train_recognizer(labelled_df), "Lost: AB77123/4, at noon"
    ) == [("badge", "AB77123/4")]
