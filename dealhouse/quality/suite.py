"""Data quality check definitions for the warehouse and the runner that executes them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.entities import (
    ACCOUNT,
    ACCOUNT_TYPES,
    ENTITIES,
    OPPORTUNITY,
    STAGES,
    Entity,
)
from dealhouse.functions.casts import MONEY
from dealhouse.functions.instants import to_utc_date, instant
from dealhouse.models.catalog import DIMENSION, FACT, HISTORY, LAYERS, Models
from dealhouse.models.history import GRAIN
from dealhouse.quality import checks
from dealhouse.session import run_concurrently, create_small_df

log = logging.getLogger(__name__)


class Severity(StrEnum):
    """Check severity: ERROR fails a refresh, WARN signals drift, and INFO is for monitoring."""

    ERROR = "error"
    WARN = "warn"
    INFO = "info"


_LOG_LEVELS = {
    Severity.ERROR: logging.ERROR,
    Severity.WARN: logging.WARNING,
    Severity.INFO: logging.INFO,
}


@dataclass(frozen=True)
class Check:
    """A data quality rule for one model.

    Row-level checks define ``condition``, which is true for invalid rows, and are counted in a
    single scan per model. Other checks define ``find``, which takes the models and the evaluation
    time and returns the violations. They may also define ``count`` if counting violations is
    cheaper than returning them.

    ``nulls_of`` lists the columns whose null counts ``find`` can compute in the same pass, avoiding
    a separate scan. ``is_violation`` is a SQL predicate that distinguishes violations from the
    extra rows that carry those null counts.
    """

    model: str
    name: str
    column: str = "*"
    severity: Severity = Severity.ERROR
    topic: str = "critical"
    condition: Callable[[], Column] | None = None
    find: Callable[..., DataFrame] | None = None
    count: Callable[[Models], int] | None = None
    nulls_of: tuple[str, ...] = ()
    is_violation: str = "true"

    @property
    def tags(self) -> set[str]:
        """Tags used to select this check: its name, topic, severity, model and layer."""
        return {self.name, self.topic, self.severity, self.model, LAYERS[self.model]}

    def violations(self, models: Models, as_of: datetime) -> DataFrame:
        """Return the rows that violate the rule."""
        if self.condition:
            return models(self.model).filter(self.condition())
        return self.find(models, as_of)

    def covers(self, other: Check) -> bool:
        """Return whether this check's scan can also count the violations of ``other``."""
        is_covered_null_check = (
            other.name == "not_null" and other.column in self.nulls_of
        )
        return is_covered_null_check and other.model == self.model


def _not_null(model: str, column: str) -> Check:
    return Check(model, "not_null", column, condition=lambda: F.col(column).isNull())


def _unique(model: str, column: str, within_last: str | None = None) -> Check:
    def find_violations(
        models: Models, _: datetime, nulls_of: Sequence[str] = ()
    ) -> DataFrame:
        return checks.find_duplicate_values(
            models(model), column, within_last, nulls_of
        )

    return Check(
        model,
        "unique",
        column,
        find=find_violations,
        nulls_of=() if within_last else (column,),
        is_violation=f"record_count > 1 AND {column} IS NOT NULL",
    )


def _accepted_values(entity: Entity, column: str, accepted: Collection[str]) -> Check:
    def find_violations(
        models: Models, _: datetime, nulls_of: Sequence[str] = ()
    ) -> DataFrame:
        return checks.find_unexpected_values(
            models(entity.staging_model), column, accepted, nulls_of
        )

    return Check(
        entity.staging_model,
        "accepted_values",
        column,
        Severity.WARN,
        "drift",
        find=find_violations,
        nulls_of=(entity.key,),
        is_violation="record_count > 0",
    )


def _account_relationship(model: str, parent_model: str) -> Check:
    def find_violations(models: Models, _: datetime) -> DataFrame:
        return checks.find_orphans(
            models(model),
            "account_id",
            models(parent_model),
            "account_id",
            row_key="opportunity_id",
            skewed_like=models("stage_opportunities"),
        )

    def count_violations(models: Models) -> int:
        return checks.count_orphans(
            models(model), "account_id", models(parent_model), "account_id"
        )

    return Check(
        model,
        "relationships",
        "account_id",
        find=find_violations,
        count=count_violations,
    )


def _find_duplicate_snapshots(
    models: Models, _: datetime, nulls_of: Sequence[str] = ()
) -> DataFrame:
    return checks.find_duplicate_keys(models(HISTORY), GRAIN, nulls_of)


def _find_revenue_cast_failures(models: Models, _: datetime) -> DataFrame:
    return checks.cast_failure_ratio(
        models(ACCOUNT.table), "annualrevenue", MONEY
    ).filter("fires")


def _find_freshness_violations(models: Models, as_of: datetime) -> DataFrame:
    return checks.evaluate_freshness(
        models("stage_opportunities"), [instant(as_of)]
    ).filter("fires")


def _find_zero_volume_days(models: Models, as_of: datetime) -> DataFrame:
    daily_counts_df = checks.count_by_day(
        models(FACT), "close_date", to_utc_date(as_of), "opportunities"
    )
    return checks.find_missing_days(daily_counts_df, "opportunities")


def _is_unknown_stage() -> Column:
    return checks.is_unexpected("stage_name", STAGES)


SUITE = (
    *(_not_null(entity.staging_model, entity.key) for entity in ENTITIES),
    _unique("stage_accounts", "account_id", within_last="extracted_at"),
    _accepted_values(ACCOUNT, "account_type", ACCOUNT_TYPES),
    _accepted_values(OPPORTUNITY, "stage_name", STAGES),
    Check(
        "stage_accounts",
        "cast_failure_ratio",
        severity=Severity.WARN,
        topic="cast-failure",
        find=_find_revenue_cast_failures,
    ),
    Check(
        "stage_opportunities",
        "freshness",
        severity=Severity.WARN,
        topic="freshness",
        find=_find_freshness_violations,
    ),
    *(_not_null(entity.current_model, entity.key) for entity in ENTITIES),
    *(_unique(entity.current_model, entity.key) for entity in ENTITIES),
    _not_null("current_accounts", "systemmodstamp"),
    _account_relationship("current_opportunities", "current_accounts"),
    _not_null(DIMENSION, "account_id"),
    _unique(DIMENSION, "account_id"),
    _not_null(FACT, "opportunity_id"),
    _unique(FACT, "opportunity_id"),
    _account_relationship(FACT, DIMENSION),
    Check(FACT, "non_negative", condition=lambda: F.col("amount") < 0),
    Check(
        FACT,
        "stage_drift",
        severity=Severity.WARN,
        topic="drift",
        condition=_is_unknown_stage,
    ),
    Check(
        FACT,
        "zero_volume_days",
        severity=Severity.INFO,
        topic="monitor-only",
        find=_find_zero_volume_days,
    ),
    *(_not_null(HISTORY, column) for column in GRAIN),
    Check(
        HISTORY,
        "snapshot_grain",
        find=_find_duplicate_snapshots,
        nulls_of=GRAIN,
        is_violation="record_count > 1",
    ),
)
# Columns the suite reads from the current-state, dimension and fact models, besides their keys.
CHECKED_COLUMNS = ("account_id", "stage_name", "amount", "close_date", "systemmodstamp")


def select_checks(*tags: str) -> list[Check]:
    """Return the checks matching any of the tags, or all checks if no tags are given."""
    if unknown_tags := set(tags).difference(*(check.tags for check in SUITE)):
        raise ValueError(f"no check is tagged {', '.join(sorted(unknown_tags))}")
    return [check for check in SUITE if not tags or check.tags.intersection(tags)]


@dataclass(frozen=True)
class QualityReport:
    """Violation counts per check."""

    failures: dict[Check, int]

    def __or__(self, other: QualityReport) -> QualityReport:
        return QualityReport(self.failures | other.failures)

    @property
    def passed(self) -> bool:
        """Whether all checks with ERROR severity passed."""
        return not any(
            n for check, n in self.failures.items() if check.severity is Severity.ERROR
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check. ``status`` is ``pass``, or the severity if the check failed."""
        return create_small_df(
            spark,
            (
                (
                    c.model,
                    c.name,
                    c.column,
                    c.severity.value,
                    n,
                    c.severity.value if n else "pass",
                )
                for c, n in self.failures.items()
            ),
            "model string, check_name string, column_name string, severity string,"
            " failures bigint, status string",
        )


def run_checks(
    spark: SparkSession,
    models: Models,
    as_of: datetime,
    selected_checks: Iterable[Check] = SUITE,
) -> QualityReport:
    """Run checks concurrently without stopping on violations, and log the checks that fail."""
    failures = dict.fromkeys(selected_checks, 0)
    checks_by_scan: dict[str | Check, list[Check]] = {}
    for check in failures:
        default_scan = check.model if check.condition else check
        scan = next((other for other in failures if other.covers(check)), default_scan)
        checks_by_scan.setdefault(scan, []).append(check)

    def count_violations(scan: str | Check) -> dict[Check, int]:
        scan_checks = checks_by_scan[scan]
        if isinstance(scan, str):
            counts_df = models(scan).agg(
                *(F.count_if(check.condition()) for check in scan_checks)
            )
        elif scan.count:
            return {scan: scan.count(models)}
        elif scan_checks == [scan]:
            return {scan: scan.violations(models, as_of).count()}
        else:
            agg_exprs = {
                check: f"coalesce(sum({check.column}_nulls), 0)"
                for check in scan_checks
            }
            agg_exprs[scan] = f"count_if({scan.is_violation})"
            counts_df = scan.find(models, as_of, scan.nulls_of).selectExpr(
                *agg_exprs.values()
            )
        return dict(zip(scan_checks, counts_df.first(), strict=True))

    for scan_counts in run_concurrently(spark, count_violations, checks_by_scan):
        failures.update(scan_counts)
    for check, count in failures.items():
        if count:
            level = _LOG_LEVELS[check.severity]
            log.log(
                level,
                "%s(%s.%s): %d found",
                check.name,
                check.model,
                check.column,
                count,
            )
    return QualityReport(failures)
