"""Formatting of source values as strings for the raw tables.

Spark formats doubles as ``12.0`` and ``3.5E8``, which the guarded casts would reject. Numbers are
therefore stored in plain notation without trailing fractional zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from dealhouse.functions.instants import format_utc_timestamp
from dealhouse.functions.sql_text import quoted

# Enough decimal places to format the smallest double.
_DECIMAL_PLACES = 340


def _format_without_exponent(number_sql: str) -> str:
    return f"format_number({number_sql}, '0.' || repeat('#', {_DECIMAL_PLACES}))"


def _format_plain_number(number_sql: str) -> str:
    # format_number is slow, and most numbers only need their trailing zeros trimmed.
    string_sql = f"CAST({number_sql} AS string)"
    return (
        f"CASE WHEN contains({string_sql}, 'E') THEN {_format_without_exponent(number_sql)}"
        f" WHEN contains({string_sql}, '.') THEN trim(TRAILING '.' FROM trim(TRAILING '0' FROM {string_sql}))"
        f" ELSE {string_sql} END"
    )


def json_as_text(variant_sql: str) -> str:
    """Return SQL that formats a variant: strings unchanged, objects and arrays as compact JSON."""
    return (
        f"CASE WHEN schema_of_variant({variant_sql}) = 'DOUBLE'"
        f" THEN {_format_without_exponent(f'CAST({variant_sql} AS double)')}"
        f" ELSE CAST({variant_sql} AS string) END"
    )


def column_as_text(field: StructField) -> Column:
    """Format a column of any type as a string that round-trips through the guarded casts."""
    name = quoted(field.name)
    match field.dataType:
        case StructType() | MapType() | ArrayType():
            return F.to_json(name, {"ignoreNullFields": "false", "timeZone": "UTC"})
        case VariantType():
            return F.expr(json_as_text(name))
        case DoubleType() | DecimalType():
            return F.expr(_format_plain_number(name))
        case FloatType():
            return F.expr(
                _format_plain_number(f"CAST(CAST({name} AS string) AS double)")
            )
        case TimestampType():
            return format_utc_timestamp(name, fraction=True)
        case BinaryType():
            return F.hex(name)
        case _:
            return F.col(name).cast("string")
