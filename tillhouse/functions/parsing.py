"""Parse raw CSV strings into amounts, counts and timestamps.

The parsers return Spark SQL expressions, so they work in both ``selectExpr`` and SQL statements
and can clean a whole table in one call. They do not depend on the session time zone or ANSI mode,
and malformed input only fails a job in strict mode.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER_PATTERN = r"\A\s*+[+-]?[0-9.]++\s*+\z"
_SCIENTIFIC_NUMBER_PATTERN = r"\A\s*+[+-]?[0-9.]++[eE][+-]?[0-9]++\s*+\z"

# day/month/year hour:minute. The second branch matches any other text, leaving the groups empty.
_DAY_FIRST_TIMESTAMP_PATTERN = (
    r"(?s)\A(?: *+(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?) *+\z|.*)"
)


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_not_blank(column: str) -> Column:
    """Check that an already trimmed column is neither null nor empty. Never evaluates to null."""
    return F.expr(f"{column} IS NOT NULL AND {column} <> ''")


def _parse_decimal_sql(column: str, decimal_type: str) -> str:
    # A plain cast would accept non-ASCII digits and try to expand 1e-999999999 in full.
    decimal_expr = f"try_cast({column} AS {decimal_type})"
    magnitude = f"abs(try_cast({column} AS DOUBLE))"
    return f"""CASE
        WHEN {column} RLIKE {to_sql_literal(_PLAIN_NUMBER_PATTERN)} THEN {decimal_expr}
        WHEN {column} NOT RLIKE {to_sql_literal(_SCIENTIFIC_NUMBER_PATTERN)} THEN NULL
        WHEN {magnitude} < 1e-3 THEN CAST(0 AS {decimal_type})
        WHEN {magnitude} < 1e19 THEN {decimal_expr}
    END"""


@dataclass(frozen=True)
class ReadingRules:
    """Parsing rules for a shop's raw string columns.

    Attributes:
        time_format: Spark datetime pattern for timestamp columns. Defaults to day-first, as
            in ``09/03/2023 14:05`` or ``9/3/2023 14:5``.
        strict: Raise an error on a malformed, non-blank value instead of returning null.
        collation: Spark collation used to join and group strings, such as ``UNICODE_CI_AI``
            to ignore case and accents. By default strings are compared exactly. Intended for
            the star schema and its reports, not for loads or streams.
    """

    time_format: str | None = None
    strict: bool = False
    collation: str | None = None

    def text(self, column: str) -> str:
        """Trim an ID, status or address, preserving empty strings."""
        return self._collated(f"trim({column})")

    def label(self, column: str) -> str:
        """Trim an optional name, converting empty strings to null."""
        return self._collated(f"nullif(trim({column}), '')")

    def amount(self, column: str) -> str:
        """Parse to two decimal places, rounding half away from zero; null over 8 integer digits."""
        return self._checked(column, _parse_decimal_sql(column, "DECIMAL(10, 2)"))

    def count(self, column: str) -> str:
        """Parse a number as an integer; null if the result is negative or exceeds 18 digits."""
        integer_expr = f"CAST({_parse_decimal_sql(column, 'DECIMAL(18, 0)')} AS BIGINT)"
        return self._checked(column, f"if({integer_expr} >= 0, {integer_expr}, NULL)")

    def time(self, column: str) -> str:
        """Parse a timestamp in the shop's local time; null for other formats or invalid values."""
        if self.time_format is None:
            year_first = f"regexp_replace({column}, {to_sql_literal(_DAY_FIRST_TIMESTAMP_PATTERN)}, '$3-$2-$1 $4')"
            return self._checked(column, f"try_cast({year_first} AS TIMESTAMP_NTZ)")
        trimmed = f"trim({column})"
        pattern = to_sql_literal(self.time_format)
        validated = (
            f"if(try_to_timestamp({trimmed}, {pattern}) IS NULL, NULL, {trimmed})"
        )
        return self._checked(column, f"to_timestamp_ntz({validated}, {pattern})")

    def _collated(self, text_expr: str) -> str:
        return (
            f"collate({text_expr}, {to_sql_literal(self.collation)})"
            if self.collation
            else text_expr
        )

    def _checked(self, column: str, parsed_expr: str) -> str:
        if not self.strict:
            return parsed_expr
        error_expr = f"raise_error('Unreadable {column}: ' || {column})"
        return f"coalesce({parsed_expr}, if(trim({column}) <> '', {error_expr}, NULL))"


DEFAULT_RULES = ReadingRules()
