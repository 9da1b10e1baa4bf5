"""Profiling of raw string columns: fill rates and cast failures."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.entities import Entity
from dealhouse.functions.casts import TEXT
from dealhouse.operators.sizes import repartition_if_small
from dealhouse.session import union_all

FILL_RATE_DRIFT_THRESHOLD = Decimal("0.5")


def profile_cast_failures(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the non-empty values that cast to null in each typed column, and report the most common.

    Only distinct invalid values and their counts are shuffled.
    """
    count_dfs = []
    for entity, df in raw_dfs.items():
        cast_rules = {
            a.raw_column: a.text_type
            for a in entity.attributes
            if a.text_type is not TEXT
        }
        populated_df = df.selectExpr(
            *(f"count_if({name} <> '') AS {name}" for name in cast_rules)
        )
        invalid_df = repartition_if_small(df).select(
            *(
                F.when(rule.rejects(name), F.col(name)).alias(name)
                for name, rule in cast_rules.items()
            )
        )
        failures_df = (
            invalid_df.select(
                F.explode(
                    F.map_from_arrays(F.lit(list(cast_rules)), F.array(*cast_rules))
                )
            )
            .toDF("column_name", "bad_value")
            .filter("bad_value IS NOT NULL")
            .groupBy("column_name", "bad_value")
            .agg(F.expr("count(*) AS failed"))
        )
        combined_df = populated_df.unpivot(
            [], None, "column_name", "populated"
        ).unionByName(failures_df, True)
        count_dfs.append(
            combined_df.withColumn("sf_object", F.lit(entity.source_object))
        )
    return (
        union_all(count_dfs)
        .groupBy("sf_object", "column_name")
        .agg(
            F.expr("sum(populated) AS populated"),
            F.expr("coalesce(sum(failed), 0) AS failed"),
            F.expr("min((-failed, bad_value)) FILTER (WHERE failed > 0) AS worst"),
        )
        .selectExpr(
            "sf_object",
            "column_name",
            "populated",
            "failed",
            "coalesce(try_divide(failed, populated), 0D) AS failure_ratio",
            "worst.bad_value AS top_bad_value",
        )
    )


def count_filled_rows(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count total (``row_count``) and non-empty (``filled_rows``) rows per extract and column."""
    return union_all(
        df.groupBy("extracted_at")
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"count_if({name} <> '') AS {name}")
                for name in entity.raw_columns
            ),
        )
        .unpivot(["extracted_at", "row_count"], None, "column_name", "filled_rows")
        .selectExpr(
            f"'{entity.source_object}' AS sf_object",
            "extracted_at",
            "column_name",
            "row_count",
            "filled_rows",
        )
        for entity, df in raw_dfs.items()
    )


def detect_fill_rate_drift(
    raw_dfs: Mapping[Entity, DataFrame], threshold: Decimal = FILL_RATE_DRIFT_THRESHOLD
) -> DataFrame:
    """Return fill rates per extract; ``drifted`` if one changed by more than ``threshold``.

    This catches fields that the source stops providing, which otherwise silently load as null.
    """
    extract_window = Window.partitionBy("sf_object", "column_name").orderBy(
        "extracted_at"
    )
    numerator, denominator = threshold.as_integer_ratio()
    # Cross-multiply to avoid rounding errors when the change is exactly the threshold.
    drifted_sql = f"""
        abs(CAST(filled_rows AS decimal(38,0)) * previous.row_count
            - CAST(previous.filled_rows AS decimal(38,0)) * row_count) * {denominator}
        > CAST(row_count AS decimal(38,0)) * previous.row_count * {numerator}
    """
    counts_df = count_filled_rows(raw_dfs)
    previous_counts = F.lag(F.struct("row_count", "filled_rows")).over(extract_window)
    return counts_df.withColumn("previous", previous_counts).selectExpr(
        *counts_df.columns,
        "filled_rows / row_count AS fill_rate",
        "previous.filled_rows / previous.row_count AS previous_rate",
        f"coalesce({drifted_sql}, false) AS drifted",
    )
