"""Definitions of the open, won and weighted deal measures shared by all reports.

Sums skip nulls, include negative amounts, never convert currencies and return 0 for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.entities import CLOSED_LOST, CLOSED_WON

MONEY_TOTAL_TYPE = "decimal(38,2)"
WEIGHTED_TOTAL_TYPE = "decimal(38,6)"
OPEN_MEASURES = ("open_count", "open_amount", "weighted_amount")


def is_closed() -> Column:
    """Return whether a deal is flagged as closed, regardless of its stage."""
    return F.expr("is_closed IS TRUE")


def is_open() -> Column:
    """Return whether a deal is open. A null ``is_closed`` flag counts as open."""
    return F.expr("is_closed IS NOT TRUE")


def is_won() -> Column:
    """Return whether a deal is both closed and won."""
    return F.expr("is_closed IS TRUE AND is_won IS TRUE")


def in_open_stage() -> Column:
    """Return whether a history row is open based on its stage, since history has no flags."""
    return F.expr(
        f"stage_name IS NULL OR stage_name NOT IN ('{CLOSED_WON}', '{CLOSED_LOST}')"
    )


def weighted_amount() -> Column:
    """Return the amount weighted by its probability (a percentage), without rounding."""
    return F.expr("amount * probability * 0.01")


def total(
    column: Column | str,
    condition: Column | None = None,
    data_type: str = MONEY_TOTAL_TYPE,
) -> Column:
    """Return the exact sum of a decimal column, optionally filtered by ``condition``."""
    column = F.col(column) if isinstance(column, str) else column
    filtered = column if condition is None else F.when(condition, column)
    return F.coalesce(F.sum(filtered), F.lit(0)).cast(data_type)


def open_measures(condition: Column | None = None) -> list[Column]:
    """Return aggregates for the count, amount and weighted amount of deals."""
    count = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return [
        count.alias("open_count"),
        total("amount", condition).alias("open_amount"),
        total(weighted_amount(), condition, WEIGHTED_TOTAL_TYPE).alias(
            "weighted_amount"
        ),
    ]


def sum_open_measures() -> list[Column]:
    """Return aggregates that roll up rows already aggregated with ``open_measures``."""
    return [
        total("open_count", data_type="bigint").alias("open_count"),
        total("open_amount").alias("open_amount"),
        total("weighted_amount", data_type=WEIGHTED_TOTAL_TYPE).alias(
            "weighted_amount"
        ),
    ]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    numerator, denominator = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
