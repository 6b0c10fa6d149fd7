"""Tests for parsing text into amounts, counts and timestamps. Malformed values are synthetic."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tests.shops import CORNER_SHOP
from tests.support import collect_rows, settings, table
from tillhouse import ReadingRules, Star
from tillhouse.quality.profiling import unreadable_values
from tillhouse.reports import revenue

AMOUNTS = {
    "12": "12.00",
    " \t1.005\r\n": "1.01",
    "-1.005": "-1.01",
    "1.": "1.00",
    "+.5": "0.50",
    "4.60E+01": "46.00",
    "5e-3": "0.01",
    "99999999.994": "99999999.99",
    "0" * 60 + "7": "7.00",
    "0e50": "0.00",
    "1e-999999999": "0.00",
    "1e-99999999999999999999": "0.00",
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "-",
    "1e",
    "1.2.3",
    "12,5",
    "NaN",
    "1d",
    "١٢",
    "1\xa0",
    "\x011",
]
COUNTS = {"40.0": 40, "2.5": 3, "-0.4": 0, "1e2": 100, "9" * 18: 10**18 - 1}
TIMESTAMPS = {
    "09/03/2023 14:05": datetime(2023, 3, 9, 14, 5),
    " 9/3/2023 14:5 ": datetime(2023, 3, 9, 14, 5),
    "29/02/2024 00:00": datetime(2024, 2, 29),
    "1/1/1900 0:0": datetime(1900, 1, 1),
    # This local time falls in a daylight saving gap in São Paulo.
    "15/10/2017 00:30": datetime(2017, 10, 15, 0, 30),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "########",
    "29/02/2023 10:00",
    "01/13/2023 10:00",
    "01/01/2023 24:00",
    "01/01/2023 10:60",
    "01/01/0000 10:00",
    "01/01/23 10:00",
    "001/01/2023 10:00",
    "01/01/2023",
    "01/01/2023 10:00:00",
    "01/01/2023 10:00\n",
    "\t01/01/2023 10:00",
    "2023-01-01 10:00",
]


def read(spark, parser, texts):
    df = table(spark, "text string", [(text,) for text in texts])
    return dict(collect_rows(df.selectExpr("text", parser("text"))))


@pytest.fixture(params=[("true", "UTC"), ("false", "America/Sao_Paulo")], ids="-".join)
def any_session(spark, request):
    ansi, timezone = request.param
    with settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": timezone}
    ):
        yield spark


def test_parses_amounts(any_session):
    expected = {text: Decimal(amount) for text, amount in AMOUNTS.items()}
    expected |= dict.fromkeys([*INVALID_NUMBERS, "99999999.995", "1e8", "1e999999999"])
    assert read(any_session, ReadingRules().amount, expected) == expected


def test_parses_counts(any_session):
    expected = COUNTS | dict.fromkeys([*INVALID_NUMBERS, "-0.5", "-3", "1e18"])
    assert read(any_session, ReadingRules().count, expected) == expected


def test_parses_timestamps(any_session):
    expected = TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    assert read(any_session, ReadingRules().time, expected) == expected


def test_amount_parsing_matches_python_decimal_on_random_input(spark):
    rng = random.Random(5)

    def parse_amount(text):
        if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text):
            return None
        if Decimal(text).copy_abs() >= Decimal("99999999.995"):
            return None
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    texts = {
        "".join(rng.choices("00145599..eE+- \t", k=rng.randrange(12)))
        for _ in range(30_000)
    }
    assert read(spark, ReadingRules().amount, texts) == {
        text: parse_amount(text) for text in texts
    }


def test_parses_timestamps_with_custom_format(any_session):
    expected = {
        "2017-10-15 00:30:07": datetime(2017, 10, 15, 0, 30, 7),
        "9/3/2023 14:5": None,
    }
    assert (
        read(any_session, ReadingRules("yyyy-MM-dd HH:mm:ss").time, expected)
        == expected
    )


def test_trims_only_spaces_and_converts_only_blank_labels_to_null(spark):
    texts = [" a ", "\ta\u00a0", " "]
    assert list(read(spark, ReadingRules().text, texts).values()) == [
        "a",
        "\ta\u00a0",
        "",
    ]
    assert list(read(spark, ReadingRules().label, texts).values()) == [
        "a",
        "\ta\u00a0",
        None,
    ]


def test_strict_mode_rejects_malformed_values_but_allows_blanks(spark):
    strict_rules = ReadingRules(strict=True)
    assert read(spark, strict_rules.amount, ["1", " ", None]) == {
        "1": 1,
        " ": None,
        None: None,
    }
    with pytest.raises(SparkRuntimeException, match="Unreadable text: 12,5"):
        read(spark, strict_rules.amount, ["12,5"])


def test_reports_unparseable_values_in_strict_mode(star_of):
    raw = star_of(raw_order_items=[("o", "p", " 12,5", "")]).raw
    actual = unreadable_values(raw, ReadingRules(strict=True))
    assert collect_rows(actual) == [("raw_order_items", "price", "12,5", 1)]


def test_collation_makes_joins_and_grouping_case_and_accent_insensitive(star_of):
    customers = [("C1", "u1", "sp"), ("c2", "u1", "SP"), ("ç3", "u2", "Sp")]
    raw = star_of(**{**CORNER_SHOP, "raw_customers": customers}).raw
    top_state = revenue.revenue_by_state(
        Star(raw, ReadingRules(collation="UNICODE_CI_AI"))
    ).first()
    assert (
        top_state.customer_state.upper(),
        top_state.total_orders,
        top_state.total_revenue,
    ) == ("SP", 3, 1500)
