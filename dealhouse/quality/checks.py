"""Generic data quality checks. Unless stated otherwise, an empty result means the check passes.

A check that takes ``not_null_columns`` counts nulls in those columns in the same scan, each as
``<column>_nulls``. It then also returns groups containing such nulls, even if they otherwise pass.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.casts import CastRule, is_non_empty
from dealhouse.functions.instants import subtract_duration
from dealhouse.operators.sizes import fits_broadcast
from dealhouse.operators.skew import lookup_join

MAX_CAST_FAILURE_RATIO = Decimal("0.05")
MAX_DATA_AGE = timedelta(days=7)


def _or_null(condition: Column, columns: Sequence[str]) -> Column:
    return reduce(or_, map(F.isnull, columns), condition)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], not_null_columns: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys with their ``record_count``. Null keys are grouped too.

    ``not_null_columns`` must be a subset of ``keys``, to avoid extra aggregation state per key.
    """
    counts_df = df.groupBy(*keys).agg(F.expr("count(*) AS record_count"))
    null_counts = (
        f"if({name} IS NULL, record_count, 0) AS {name}_nulls"
        for name in not_null_columns
    )
    return counts_df.filter(
        _or_null(F.col("record_count") > 1, not_null_columns)
    ).selectExpr("*", *null_counts)


def find_duplicate_values(
    df: DataFrame,
    column: str,
    batch_column: str | None = None,
    not_null_columns: Sequence[str] = (),
) -> DataFrame:
    """Return duplicate non-null values with their ``record_count``.

    For a table that retains several batches, pass ``batch_column`` to count only the rows in each
    value's latest batch. Otherwise, ``not_null_columns`` may contain ``column`` itself.
    """
    has_value = F.col(column).isNotNull()
    if batch_column is None:
        return find_duplicate_keys(
            df.filter(_or_null(has_value, not_null_columns)), [column], not_null_columns
        )
    batch_counts_df = df.filter(has_value).groupBy(column, batch_column).count()
    latest_counts_df = batch_counts_df.groupBy(column).agg(
        F.max_by("count", batch_column).alias("record_count")
    )
    return latest_counts_df.filter("record_count > 1")


def is_unexpected(column: str, accepted_values: Collection[str]) -> Column:
    """Return a predicate for values with no exact match in ``accepted_values``. Nulls pass."""
    return ~F.col(column).isin(list(accepted_values))


def find_unexpected_values(
    df: DataFrame,
    column: str,
    accepted_values: Collection[str],
    not_null_columns: Sequence[str] = (),
) -> DataFrame:
    """Return distinct unexpected values with their ``record_count`` (0 for any other group)."""
    is_invalid = is_unexpected(column, accepted_values)
    null_counts = (
        F.count_if(F.isnull(name)).alias(f"{name}_nulls") for name in not_null_columns
    )
    violations_df = df.filter(_or_null(is_invalid, not_null_columns))
    return violations_df.groupBy(column).agg(
        F.count_if(is_invalid).alias("record_count"), *null_counts
    )


def find_orphans(
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    *,
    row_key: str | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Return rows whose non-null foreign key matches no unique parent key; see ``lookup_join``."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias(foreign_key))
    child_df = df.filter(F.col(foreign_key).isNotNull())
    return lookup_join(
        child_df,
        parent_keys_df,
        [foreign_key],
        "left_anti",
        row_key=row_key,
        skewed_like=skewed_like,
    )


def count_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> int:
    """Count the rows that ``find_orphans`` would return, scanning each side once.

    Unless the parent keys can be broadcast, rows are pre-aggregated by foreign key before the join.
    That leaves one row per key regardless of skew, so hot key detection can be skipped.
    """
    if fits_broadcast(parent_df.select(parent_key)):
        return find_orphans(df, foreign_key, parent_df, parent_key).count()
    key_counts_df = df.groupBy(foreign_key).count()
    orphans_df = find_orphans(
        key_counts_df,
        foreign_key,
        parent_df,
        parent_key,
        skewed_like=key_counts_df.limit(0),
    )
    return orphans_df.agg(F.sum("count")).first()[0] or 0


def cast_failure_ratio(
    raw_df: DataFrame,
    column: str,
    cast_rule: CastRule,
    max_ratio: Decimal = MAX_CAST_FAILURE_RATIO,
) -> DataFrame:
    """Return the cast failure ratio of non-empty values as one row; ``fires`` above ``max_ratio``.

    The comparison uses decimals, since with doubles exactly 5 in 100 would exceed 0.05.
    """
    counts_df = raw_df.agg(
        F.count_if(is_non_empty(column)).alias("raw_populated"),
        F.count(cast_rule(column)).alias("typed_populated"),
    )
    populated_count = F.col("raw_populated")
    failed_count = populated_count - F.col("typed_populated")
    return counts_df.select(
        "*",
        F.coalesce(F.try_divide(failed_count, populated_count), F.lit(0.0)).alias(
            "failure_ratio"
        ),
        (failed_count > populated_count * F.lit(max_ratio)).alias("fires"),
    )


def evaluate_freshness(
    raw_df: DataFrame, check_times: Sequence[Column], max_age: timedelta = MAX_DATA_AGE
) -> DataFrame:
    """Return the latest load time per check time; ``fires`` if null or older than ``max_age``."""
    latest_load_df = raw_df.agg(F.max("extracted_at").alias("max_extracted_at"))
    freshness_df = latest_load_df.select(
        F.explode(F.array(*check_times)).alias("checked_at"), "max_extracted_at"
    )
    is_stale = F.col("max_extracted_at") < subtract_duration("checked_at", max_age)
    return freshness_df.withColumn("fires", F.coalesce(is_stale, F.lit(True)))


def count_by_day(
    df: DataFrame, date_column: str, today: date, count_column: str
) -> DataFrame:
    """Count rows per ``business_day`` into ``count_column``. Null dates default to ``today``."""
    business_day = F.coalesce(date_column, F.lit(today)).alias("business_day")
    return df.groupBy(business_day).agg(F.count(F.lit(1)).alias(count_column))


def find_missing_days(daily_counts_df: DataFrame, count_column: str) -> DataFrame:
    """Return the days missing from the date range of ``count_by_day`` output, with a count of 0."""
    # The unpartitioned window is safe because there is only one row per day.
    next_day = F.lead("business_day").over(Window.orderBy("business_day"))
    gaps_df = daily_counts_df.withColumn("following", next_day).filter(
        "datediff(following, business_day) > 1"
    )
    return gaps_df.selectExpr(
        "explode(sequence(unix_date(business_day) + 1, unix_date(following) - 1)) AS day"
    ).selectExpr("date_from_unix_date(day) AS business_day", f"0L AS {count_column}")
