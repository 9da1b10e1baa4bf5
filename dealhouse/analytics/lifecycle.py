"""Reports on landed deal versions, which capture intraday changes that daily snapshots miss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealhouse.entities import OPPORTUNITY
from dealhouse.functions.instants import MICROS_PER_DAY
from dealhouse.models.current import get_record_versions
from dealhouse.operators.ordering import summarize_with_median
from dealhouse.operators.skew import apply_with_hot_key_isolation
from dealhouse.operators.versions import with_previous_row

_VERSION_KEY = ("opportunity_id", "systemmodstamp")


def compute_stage_durations(landed: DataFrame) -> DataFrame:
    """Compute the time in stage, as ``micros``, between each deal's consecutive stage changes.

    The interval before a deal's first change is excluded because its start time is unknown.
    """

    def with_previous_stage_change(df: DataFrame, is_hot: bool) -> DataFrame:
        versions = with_previous_row(
            get_record_versions(df, OPPORTUNITY), *_VERSION_KEY, ["stage_name"], is_hot
        )
        changes = versions.filter(
            "previous IS NOT NULL AND NOT stage_name <=> previous.stage_name"
        )
        lag_cols = ["stage_name", "systemmodstamp"]
        return with_previous_row(
            changes.drop("previous"), *_VERSION_KEY, lag_cols, is_hot
        )

    return (
        apply_with_hot_key_isolation(landed, "id", with_previous_stage_change)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "opportunity_id",
            "previous.stage_name",
            "unix_micros(systemmodstamp) - unix_micros(previous.systemmodstamp) AS micros",
        )
    )


def summarize_dwell_times(landed: DataFrame) -> DataFrame:
    """Return each stage's completed interval count and mean, median and max dwell time in days."""
    return summarize_with_median(
        compute_stage_durations(landed), "stage_name", "micros"
    ).selectExpr(
        "stage_name",
        "count AS stay_count",
        *(
            f"{name} / {MICROS_PER_DAY} AS {name}_days"
            for name in ("mean", "median", "max")
        ),
    )


def find_post_close_edits(landed: DataFrame) -> DataFrame:
    """Find versions that changed the stage, amount or close date of an already closed deal."""
    tracked_cols = {
        "stage_name": "stage",
        "amount": "amount",
        "close_date": "close_date",
    }
    is_unchanged = " AND ".join(
        f"{column} <=> previous.{column}" for column in tracked_cols
    )

    def with_previous_version(df: DataFrame, is_hot: bool) -> DataFrame:
        return with_previous_row(
            get_record_versions(df, OPPORTUNITY),
            *_VERSION_KEY,
            ["is_closed", *tracked_cols],
            is_hot,
        )

    return (
        apply_with_hot_key_isolation(landed, "id", with_previous_version)
        .filter(f"previous.is_closed AND NOT ({is_unchanged})")
        .selectExpr(
            "opportunity_id",
            "systemmodstamp AS changed_at",
            *(
                expr
                for column, name in tracked_cols.items()
                for expr in (
                    f"previous.{column} AS old_{name}",
                    f"{column} AS new_{name}",
                )
            ),
            "is_closed IS NOT TRUE AS reopened",
        )
    )
