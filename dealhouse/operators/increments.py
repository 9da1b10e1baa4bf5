"""The rules that decide which rows a run takes, and where the next run starts.

Two clocks are involved. Change time is the source's and drives increments; load time is the
loader's and tells whether there is anything new to transform.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.casts import TIMESTAMP
from dealhouse.functions.instants import to_utc_date, from_micros, instant
from dealhouse.session import union_all

# A pull starts this long before its watermark, to catch changes that were committed late.
WATERMARK_OVERLAP = timedelta(minutes=10)
# Where a table without any change time resumes.
MIN_CHANGE_TIME = datetime(1900, 1, 1, tzinfo=UTC)


def get_extract_lower_bound(
    watermark: datetime | None, overlap: timedelta = WATERMARK_OVERLAP
) -> datetime | None:
    """The change time after which a pull starts. The source compares whole seconds only."""
    if watermark is None:
        return None
    return (watermark.astimezone(UTC) - overlap).replace(microsecond=0)


def is_after(changed_at: Column, bound: datetime | None) -> Column:
    """Whether a row changed strictly after the bound. Without one, even undated rows pass."""
    return F.lit(True) if bound is None else changed_at > instant(bound)


def timestamp_pushdown_filter(text_column: str, bound: datetime) -> Column:
    """A cheap test that all text of a time from ``bound`` on passes, whatever its offset.

    A filter on a cast cannot be pushed into a scan. This one compares the text itself, so files of
    old rows are skipped and the other old rows are not parsed.
    """
    return F.col(text_column) >= to_utc_date(bound - timedelta(days=1)).isoformat()


def is_text_after(text_column: str, bound: datetime | None) -> Column:
    """``is_after`` for a change time that is still text."""
    if bound is None:
        return F.lit(True)
    return timestamp_pushdown_filter(text_column, bound) & is_after(
        TIMESTAMP(text_column), bound
    )


def compute_next_watermark(
    newest_change: datetime | None,
    watermark: datetime | None,
    run_time: datetime,
    monotonic: bool = False,
) -> datetime:
    """The watermark after a pull: its newest change, else the old watermark, else the run time.

    A pull that holds only overlap moves the watermark back, unless it is to be ``monotonic``.
    """
    candidates = [moment for moment in (newest_change, watermark) if moment is not None]
    if not candidates:
        return run_time
    return max(candidates) if monotonic else candidates[0]


def get_max_change_time(rows: DataFrame, changed_at: str) -> datetime | None:
    """The greatest change time of the rows, if they have any."""
    return from_micros(rows.agg(F.unix_micros(F.max(changed_at))).first()[0])


def get_merge_lower_bound(
    target: DataFrame, changed_at: str, lookback: timedelta = timedelta(0)
) -> datetime:
    """The first change time that a merge takes: the target's newest, less ``lookback``."""
    newest = get_max_change_time(target, changed_at)
    return MIN_CHANGE_TIME if newest is None else newest - lookback


def get_latest_load_time(
    tables: Iterable[DataFrame], loaded_at: str = "extracted_at"
) -> DataFrame:
    """One row with ``latest_raw_marker``: the last load time of any table, null if none has one."""
    loads = union_all(table.select(loaded_at) for table in tables)
    return loads.agg(F.max(loaded_at).alias("latest_raw_marker"))


def has_unprocessed_load(latest_load: Column, processed_load: Column) -> Column:
    """Whether something was loaded that a job has not processed. Never null."""
    return latest_load.isNotNull() & (
        processed_load.isNull() | (latest_load > processed_load)
    )
