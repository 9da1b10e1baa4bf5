"""Guarded casts from raw strings to typed values.

Spark's built-in casts are lenient: they accept ``1e3``, ``+5``, padded strings and a bare year. The
source never emits those, so they indicate corrupt data and are cast to null instead of a plausible
value. Each rule is a SQL template, which lets DataFrames and catalog views share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.sql_text import quoted

# The value formats that the source emits.
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"

# Accepted boolean strings, in lower case.
TRUE_VALUES = ("true", "t", "1", "yes", "y")
FALSE_VALUES = ("false", "f", "0", "no", "n")


@dataclass(frozen=True)
class CastRule:
    """A cast from string to a Spark type. ``rule`` is SQL with a ``$text`` column placeholder."""

    data_type: str
    rule: str

    def sql(self, column: str, strict: bool = False) -> str:
        """Return the cast as SQL. Invalid non-empty strings become null, or raise if ``strict``."""
        rule = self.rule
        if strict:
            error_sql = f"raise_error('not readable as {self.data_type}: ' || $text)"
            rule = f"coalesce({rule}, CASE WHEN $text <> '' THEN {error_sql} END)"
        return rule.replace("$text", quoted(column))

    def __call__(self, column: str, strict: bool = False) -> Column:
        """Return the cast as a column expression."""
        return F.expr(self.sql(column, strict))

    def rejects(self, column: str) -> Column:
        """Return whether the value is non-empty but casts to null."""
        return is_non_empty(column) & self(column).isNull()


def _full_match_sql(pattern: str) -> str:
    # Unlike "$", the "\z" anchor does not match before a trailing newline.
    return rf"$text RLIKE r'\A{pattern}\z'"


def _build_guarded_cast(data_type: str, pattern: str) -> CastRule:
    return CastRule(
        data_type,
        f"CASE WHEN {_full_match_sql(pattern)} THEN try_cast($text AS {data_type}) END",
    )


def decimal(precision: int = 38, scale: int = 9) -> CastRule:
    """Build a cast for plain decimals that rounds half away from zero and is null on overflow."""
    return _build_guarded_cast(f"decimal({precision},{scale})", DECIMAL_PATTERN)


TEXT = CastRule("string", "$text")
MONEY = decimal(18, 2)
PERCENT = decimal(5, 2)
INTEGER = _build_guarded_cast("int", INTEGER_PATTERN)
DATE = _build_guarded_cast("date", DATE_PATTERN)
BOOLEAN = CastRule(
    "boolean",
    f"CASE WHEN lower($text) IN {FALSE_VALUES} THEN false"
    f" WHEN lower($text) IN {TRUE_VALUES} THEN true END",
)
# Nearly all timestamps are UTC, including those without an offset. Converting them to epoch
# microseconds via timestamp_ntz ignores the session time zone and avoids Spark's slow zone lookup.
_UTC_OFFSET_PATTERN = r"(?:\+0000)?"
TIMESTAMP = CastRule(
    "timestamp",
    f"CASE WHEN {_full_match_sql(TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN)} THEN timestamp_micros("
    "(try_cast(substring_index($text, '+', 1) AS timestamp_ntz) - TIMESTAMP_NTZ'1970-01-01')"
    " DIV INTERVAL '0.000001' SECOND)"
    f" WHEN {_full_match_sql(TIMESTAMP_PATTERN + OFFSET_PATTERN)} THEN try_cast($text AS timestamp) END",
)


def is_non_empty(column: str) -> Column:
    """Return whether a string is neither null nor empty. Whitespace counts as non-empty."""
    return F.expr(f"coalesce({quoted(column)} <> '', false)")


def cast_columns(
    df: DataFrame, rules: Mapping[str, CastRule], strict: bool = False
) -> DataFrame:
    """Cast the given string columns using their rules, keeping column names and order."""
    return df.withColumns({name: rule(name, strict) for name, rule in rules.items()})
