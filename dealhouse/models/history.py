"""Snapshot history: one row per opportunity per snapshot date."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.entities import OPPORTUNITY
from dealhouse.functions.instants import utc_day
from dealhouse.models.current import stage_with_tie_breaker, latest_first_ordering
from dealhouse.models.staging import filter_not_deleted
from dealhouse.operators.versions import window_by_key, latest_per_key

GRAIN = ("opportunity_id", "snapshot_date")
TRACKED_COLUMNS = ("stage_name", "amount", "probability", "close_date")

# A task that writes several dates first sorts its rows by date. This many rows need about 200 MB.
_ROWS_PER_TASK = 1_000_000


def build_snapshot(fact_df: DataFrame, snapshot_date: date) -> DataFrame:
    """Build the history rows for a single snapshot date."""
    snapshot_df = fact_df.withColumn("snapshot_date", F.lit(snapshot_date))
    return snapshot_df.select(*GRAIN, *TRACKED_COLUMNS, "source_last_modified_at")


def reconstruct_history(
    landed_df: DataFrame, rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Backfill a point-in-time snapshot of the opportunities for every extract date.

    An opportunity's state is computed once for each date it was extracted on, then forward-filled
    until its next extract. Rows are exploded only after the final shuffle, so that shuffle is sized
    for the output: at most about ``rows_per_task`` history rows per partition.
    """
    staged_df = filter_not_deleted(
        stage_with_tie_breaker(landed_df, OPPORTUNITY)
    ).filter("opportunity_id IS NOT NULL")
    daily_df = latest_per_key(
        staged_df.withColumn("day", utc_day("extracted_at")),
        ["opportunity_id", "day"],
        latest_first_ordering(),
    )
    day_count = F.size(F.collect_set(utc_day("extracted_at")))
    max_output_rows = landed_df.agg(F.approx_count_distinct("id") * day_count).first()[
        0
    ]
    if (num_tasks := math.ceil(max_output_rows / rows_per_task)) > 1:
        parallelism = landed_df.sparkSession.sparkContext.defaultParallelism
        daily_df = daily_df.repartition(max(num_tasks, parallelism), "opportunity_id")
    running_window = window_by_key("opportunity_id").orderBy("day")
    # Structs compare field by field with nulls lowest, which matches latest_first_ordering.
    version_struct = F.struct(
        "systemmodstamp", "extracted_at", "tie_breaker", *TRACKED_COLUMNS
    )
    # This array has at most one element per calendar day, regardless of table size.
    extract_dates = landed_df.agg(
        F.sort_array(F.collect_set(utc_day("extracted_at")))
    ).scalar()
    intervals_df = daily_df.select(
        "opportunity_id",
        "day",
        F.lead("day").over(running_window).alias("next_day"),
        F.max(version_struct).over(running_window).alias("known"),
    )
    start_pos = F.array_position(extract_dates, F.col("day"))
    end_pos = F.coalesce(
        F.array_position(extract_dates, F.col("next_day")),
        F.array_size(extract_dates) + 1,
    )
    snapshot_dates = F.slice(
        extract_dates, start_pos.cast("int"), (end_pos - start_pos).cast("int")
    )
    return (
        intervals_df.withColumn("days", snapshot_dates)
        .withColumn("snapshot_date", F.explode_outer("days"))
        .selectExpr(
            *GRAIN,
            *(f"known.{name}" for name in TRACKED_COLUMNS),
            "known.systemmodstamp AS source_last_modified_at",
        )
    )


def get_expired_days(
    days: Collection[date], daily_retention: timedelta = timedelta(days=7)
) -> list[date]:
    """Return the snapshot dates that are at least ``daily_retention`` older than the latest one.

    The last snapshot of each ISO week never expires.
    """
    last_day_by_week = {day.isocalendar()[:2]: day for day in sorted(days)}
    latest_day = max(days, default=date.min)
    return sorted(
        d
        for d in set(days) - set(last_day_by_week.values())
        if latest_day - d >= daily_retention
    )
