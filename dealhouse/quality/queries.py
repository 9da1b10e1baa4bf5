"""Predefined checks and audits, each run over all rows of the archive at ``archive_path``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dealhouse.entities import ACCOUNT, ENTITIES, OPPORTUNITY, Entity
from dealhouse.functions.casts import MONEY
from dealhouse.functions.instants import to_utc_date, instant
from dealhouse.models.catalog import (
    FACT,
    Models,
    derive_models,
    derive_projected_models,
)
from dealhouse.models.staging import union_raw_records
from dealhouse.quality import audits, checks, profiles
from dealhouse.quality.links import find_optional_key_orphans
from dealhouse.quality.suite import CHECKED_COLUMNS, Check, run_checks, select_checks
from dealhouse.session import union_all
from dealhouse.sources.archive import AS_OF, Archive

log = logging.getLogger(__name__)


def _with_check_labels(check: Check, df: DataFrame, *columns: str) -> DataFrame:
    labels = [f"'{check.model}' AS model", f"'{check.column}' AS column_name"]
    return df.selectExpr(*labels, *columns)


def _get_violations(
    models: Models, check_name: str, as_of: datetime = AS_OF
) -> dict[Check, DataFrame]:
    return {
        check: check.violations(models, as_of) for check in select_checks(check_name)
    }


def _get_models(spark: SparkSession, archive_path: str) -> Models:
    return derive_models(Archive(spark, archive_path))


def _get_opportunity_violations(
    spark: SparkSession, archive_path: str, check_name: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return violations of a fact table check that needs no account columns, skipping the join."""
    (check,) = select_checks(check_name)
    return check.violations(
        {FACT: _get_models(spark, archive_path)(OPPORTUNITY.current_model)}.get, as_of
    )


def _read_landed_tables(
    spark: SparkSession, archive_path: str
) -> dict[Entity, DataFrame]:
    return {entity: Archive(spark, archive_path).landed(entity) for entity in ENTITIES}


def quality_report(
    spark: SparkSession,
    archive_path: str,
    tags: Sequence[str] = (),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the results of all checks, or those with any of ``tags``, and log the overall status."""
    models = derive_projected_models(Archive(spark, archive_path), CHECKED_COLUMNS)
    report = run_checks(spark, models, as_of, select_checks(*tags))
    log.info("the error checks %s", "pass" if report.passed else "fail")
    return report.to_frame(spark)


def check_not_null(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the rows of any model that have a null in a required column."""
    timestamp_columns = {"systemmodstamp", "source_last_modified_at"}
    models = derive_projected_models(Archive(spark, archive_path), ["systemmodstamp"])
    return union_all(
        _with_check_labels(
            check,
            df,
            f"{df.columns[0]} AS record_id",
            f"{timestamp_columns.intersection(df.columns).pop()} AS changed_at",
        )
        for check, df in _get_violations(models, "not_null").items()
    )


def check_unique(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the duplicate keys in each model."""
    models = derive_projected_models(Archive(spark, archive_path), [])
    return union_all(
        _with_check_labels(check, df, f"{check.column} AS key_value", "record_count")
        for check, df in _get_violations(models, "unique").items()
    )


def check_accepted_values(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the account types and opportunity stages that are not accepted values."""
    return union_all(
        _with_check_labels(check, df, f"{check.column} AS bad_value", "record_count")
        for check, df in _get_violations(
            _get_models(spark, archive_path), "accepted_values"
        ).items()
    )


def check_relationships(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return opportunities in current state and the fact table that reference a missing account."""
    models = derive_projected_models(
        Archive(spark, archive_path), ["account_id"], [ACCOUNT, OPPORTUNITY]
    )
    return union_all(
        _with_check_labels(check, df, "opportunity_id", "account_id")
        for check, df in _get_violations(models, "relationships").items()
    )


def check_non_negative(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the current opportunities with a negative amount."""
    return _get_opportunity_violations(spark, archive_path, "non_negative").select(
        "opportunity_id", "amount"
    )


def check_stage_drift(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the current opportunities with an unknown stage."""
    return _get_opportunity_violations(spark, archive_path, "stage_drift").select(
        "opportunity_id", "stage_name"
    )


def check_zero_volume_days(
    spark: SparkSession, archive_path: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the days between the first and last close dates on which no opportunity closes."""
    return _get_opportunity_violations(spark, archive_path, "zero_volume_days", as_of)


def daily_volume(
    spark: SparkSession, archive_path: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count current opportunities per close date. Null dates default to the ``as_of`` date."""
    opportunities_df = _get_models(spark, archive_path)(OPPORTUNITY.current_model)
    return checks.count_by_day(
        opportunities_df, "close_date", to_utc_date(as_of), "opportunities"
    )


def check_snapshot_grain(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the opportunities that appear more than once in a daily snapshot."""
    return union_all(
        _get_violations(_get_models(spark, archive_path), "snapshot_grain").values()
    )


def check_cast_failure_ratio(spark: SparkSession, archive_path: str) -> DataFrame:
    """Check whether too many non-empty account revenue values fail the ``MONEY`` cast."""
    return checks.cast_failure_ratio(
        Archive(spark, archive_path).landed(ACCOUNT), "annualrevenue", MONEY
    )


def check_freshness(
    spark: SparkSession,
    archive_path: str,
    times: Sequence[datetime] = (AS_OF, AS_OF + timedelta(days=8)),
) -> DataFrame:
    """Check whether the latest opportunity load is missing or stale at each of ``times``."""
    return checks.evaluate_freshness(
        Archive(spark, archive_path).landed(OPPORTUNITY), list(map(instant, times))
    )


def check_optional_links(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the contacts and accounts that reference a deleted or unknown account."""
    return find_optional_key_orphans(_get_models(spark, archive_path))


def pull_audit(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count the new, changed, redelivered and stale records, and the late rows, in each extract."""
    return audits.audit_extracts(
        union_raw_records(_read_landed_tables(spark, archive_path))
    )


def lookback_coverage(
    spark: SparkSession,
    archive_path: str,
    minutes: Sequence[int] = (0, 10, 60, 1_440, 4_320, 10_080),
) -> DataFrame:
    """Count the late-arriving versions a merge would miss with each lookback duration."""
    return audits.audit_lookback_coverage(
        union_raw_records(_read_landed_tables(spark, archive_path)), minutes
    )


def row_reconciliation(spark: SparkSession, archive_path: str) -> DataFrame:
    """Break down extracted row counts into deleted, duplicate, superseded and current rows."""
    return audits.reconcile_rows(
        union_raw_records(_read_landed_tables(spark, archive_path))
    )


def incremental_rebuild_drift(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the records that differ between incrementally merged state and a full rebuild."""
    return audits.find_incremental_drift(
        union_raw_records(_read_landed_tables(spark, archive_path))
    )


def cast_failure_profile(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the cast failure count and most common invalid value for each typed column."""
    return profiles.profile_cast_failures(_read_landed_tables(spark, archive_path))


def field_fill_drift(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the fill rate of each raw column per extract, flagging sudden changes."""
    return profiles.detect_fill_rate_drift(_read_landed_tables(spark, archive_path))
