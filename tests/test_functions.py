import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, settings, table
from tillhouse.functions.calendar import hour_start, seconds_between
from tillhouse.functions.money import ratio
from tillhouse.functions.text import normalize_text


@pytest.mark.parametrize("places", [2, 5, 8])
def test_ratio_avoids_double_rounding(spark, places):
    rng = random.Random(places)
    pairs = [
        (rng.randrange(-(10**17), 10**17), rng.randrange(1, 10**n))
        for n in range(1, 14)
    ]
    # Cover exact ties, and near-ties where double rounding would give the wrong result.
    pairs += [
        (1, 2),
        (-1, 2),
        (1, -2),
        (10**10 - 1, 2 * 10 ** (8 + places)),
        (10**18 - 1, 1),
    ]
    df = table(
        spark, "a decimal(18,2), b long", [(Decimal(a) / 100, b) for a, b in pairs]
    )
    for a, b, quotient in df.select(
        "*", ratio(F.col("a"), F.col("b"), places)
    ).collect():
        scaled = Fraction(a) / b * 10**places
        expected = math.floor(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1)
        assert Fraction(quotient) * 10**places == expected


def test_ratio_returns_null_for_zero_denominator(spark):
    assert spark.range(1).select(ratio(F.lit(1), F.col("id"))).first()[0] is None


def test_normalize_text_changes_only_case_accents_and_unicode_form(spark):
    expected = {
        "São Luís": "sao luis",
        "SA\u0303O LUI\u0301S": "sao luis",
        "İZMİR": "izmir",
        "Łódź, ½": "łodz, ½",
        "": "",
        None: None,
    }
    names = table(spark, "name string", [(name,) for name in expected])
    assert dict(collect_rows(names.select("name", normalize_text("name")))) == expected


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    in_dst_gap = datetime(2017, 10, 15, 0, 30)
    later = datetime(2017, 10, 15, 2, 29, 59, 900_000)
    df = table(spark, "a timestamp_ntz, b timestamp_ntz", [(in_dst_gap, later)])
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        actual = df.select(
            hour_start("a"), seconds_between("a", "b"), seconds_between("b", "a")
        )
        assert collect_rows(actual) == [(datetime(2017, 10, 15), 7199, -7199)]
