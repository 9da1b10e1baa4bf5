"""The refresh job: build staging, current state and marts from raw tables, checking each layer.

The marker is read before the build and updated only after it succeeds. Every step is idempotent,
so a failed or interrupted run is recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum
from functools import cache

from pyspark.sql import functions as F

from dealhouse.entities import ACCOUNT, ENTITIES, OPPORTUNITY, Entity
from dealhouse.functions.instants import to_utc_date, from_micros, instant
from dealhouse.models.catalog import (
    DIMENSION,
    FACT,
    LAYERS,
    publish_staging,
    load_stored_models,
)
from dealhouse.models.current import current_state
from dealhouse.models.marts import build_account_dimension, build_opportunity_fact
from dealhouse.operators.increments import get_latest_load_time
from dealhouse.plans.extraction import Extraction, LoadResult
from dealhouse.plans.history import add_snapshot
from dealhouse.plans.merges import merge_current_state, upsert_day
from dealhouse.plans.screening import quarantine_invalid_rows
from dealhouse.quality.suite import QualityReport, run_checks, select_checks
from dealhouse.session import run_concurrently, union_all
from dealhouse.sources.fields import Source
from dealhouse.storage.progress import markers_table, object_markers_table
from dealhouse.storage.tables import DailyTable
from dealhouse.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

MAIN_JOB = "crm_models"


class Outcome(StrEnum):
    """The final status of a refresh. ``STOPPED`` means later layers were skipped on request."""

    SKIPPED = "skipped"
    FAILED = "failed"
    STOPPED = "stopped"
    SUCCEEDED = "succeeded"


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh, the stored marker after the run, and the quality report."""

    outcome: Outcome
    marker: datetime | None
    report: QualityReport
    failed_layer: Layer | None = None


def ensure_raw_tables(warehouse: Warehouse) -> dict[Entity, str]:
    """Create any missing raw tables and return the catalog name of each entity's table."""
    tables = {entity: warehouse.table(Layer.RAW, entity.table) for entity in ENTITIES}
    for entity, table in tables.items():
        table.create_if_missing(entity.raw_schema)
    return {entity: table.name for entity, table in tables.items()}


def check_results_table(warehouse: Warehouse) -> DailyTable:
    """Return the table of check results for every refresh, partitioned by run date."""
    return warehouse.daily_table(Layer.AUDIT, "check_results", "run_date")


@dataclass(frozen=True)
class Refresh:
    """A single run of the refresh job.

    ``full`` rebuilds current state from the raw tables instead of merging incrementally;
    ``lookback`` and ``apply_deletes`` are passed to that merge. ``quarantine`` first quarantines
    rows that would fail error checks, and always rebuilds, since an earlier run may have merged
    such rows. If ``enforce`` is false, failed error checks are reported but do not fail the run.
    """

    warehouse: Warehouse
    run_time: datetime
    job: str = MAIN_JOB
    full: bool = False
    quarantine: bool = False
    enforce: bool = True
    lookback: timedelta = timedelta(0)
    apply_deletes: bool = False

    def run(
        self, force: bool = False, last_layer: Layer = Layer.MARTS
    ) -> RefreshResult:
        """Build and check the layers in order, unless nothing has been loaded since the marker.

        ``force`` runs even without new loads. A layer that fails an error check is not rolled back,
        and downstream layers are left unchanged. Results are written to ``audit.check_results``.
        """
        relations = ensure_raw_tables(self.warehouse)
        self.warehouse.create_namespaces(*LAYERS.values())
        markers = markers_table(self.warehouse)
        markers.create_if_missing()
        marker = markers.get(self.job)
        load_times = self._newest_loads(relations)
        latest_load_time = max(filter(None, load_times.values()), default=None)
        report = QualityReport({})
        if not (force or self._has_news(load_times, marker)):
            log.info("%s: nothing loaded since %s", self.job, marker)
            return RefreshResult(Outcome.SKIPPED, marker, report)

        for layer in self._build_layers(relations):
            models = cache(load_stored_models(self.warehouse))
            report |= run_checks(
                self.warehouse.spark, models, self.run_time, select_checks(layer)
            )
            failed = self.enforce and not report.passed
            if failed or layer is last_layer:
                break
        self._record(report)
        if failed:
            return RefreshResult(Outcome.FAILED, marker, report, layer)
        if layer is not Layer.MARTS:
            return RefreshResult(Outcome.STOPPED, marker, report)
        if latest_load_time is not None:
            object_markers_table(self.warehouse).put_all(load_times, self.run_time)
            markers.put(self.job, latest_load_time, self.run_time)
        return RefreshResult(Outcome.SUCCEEDED, latest_load_time or marker, report)

    def build(self) -> None:
        """Build all layers unconditionally, without running checks or updating the marker."""
        for layer in self._build_layers(ensure_raw_tables(self.warehouse)):
            log.info("%s: built the %s layer unchecked", self.job, layer)

    def _build_layers(self, relations: Mapping[Entity, str]) -> Iterator[Layer]:
        """Lazily build the layers in order, yielding each one once it is built."""
        if self.quarantine:
            relations = quarantine_invalid_rows(self.warehouse)
        self.build_staging(relations)
        yield Layer.STAGING
        self.build_current_state(relations)
        yield Layer.INTERMEDIATE
        self.build_marts()
        yield Layer.MARTS

    def build_staging(self, relations: Mapping[Entity, str]) -> None:
        """Publish the staging views over the given raw relations."""
        for entity, relation in relations.items():
            publish_staging(self.warehouse, entity, relation)

    def build_current_state(self, relations: Mapping[Entity, str]) -> None:
        """Rebuild or incrementally merge the current-state tables concurrently."""

        def build_entity(entity: Entity) -> None:
            raw_df = self.warehouse.spark.table(relations[entity])
            table = self.warehouse.table(Layer.INTERMEDIATE, entity.current_model)
            if self.full or self.quarantine:
                table.replace(current_state(raw_df, entity), entity.key, unique=True)
            else:
                merge_current_state(
                    table, raw_df, entity, self.lookback, self.apply_deletes
                )

        run_concurrently(self.warehouse.spark, build_entity, relations)

    def build_marts(self) -> None:
        """Rebuild the dimension and fact tables from current state, and add the daily snapshot."""
        models = load_stored_models(self.warehouse)
        dimension_df = self.warehouse.table(Layer.MARTS, DIMENSION).replace(
            build_account_dimension(models(ACCOUNT.current_model))
        )
        fact_df = self.warehouse.table(Layer.MARTS, FACT).replace(
            build_opportunity_fact(models(OPPORTUNITY.current_model), dimension_df)
        )
        add_snapshot(self.warehouse, fact_df, to_utc_date(self.run_time))

    def _newest_loads(
        self, relations: Mapping[Entity, str]
    ) -> dict[str, datetime | None]:
        """Return the latest load time of each object, keyed by its ``object_markers`` name."""
        load_times_df = union_all(
            get_latest_load_time([self.warehouse.spark.table(relation)]).select(
                F.lit(f"{self.job}/{entity.source_object}").alias("name"),
                F.unix_micros("latest_raw_marker"),
            )
            for entity, relation in relations.items()
        )
        return {name: from_micros(micros) for name, micros in load_times_df.collect()}

    def _has_news(
        self, load_times: Mapping[str, datetime | None], marker: datetime | None
    ) -> bool:
        """Return whether any object has a load that the job has not processed.

        The job-level marker alone is not enough: an object that finishes loading after a refresh
        may have a load time at or before that of an object that finished before the refresh.
        """
        object_markers = (
            object_markers_table(self.warehouse).get_all(load_times) if marker else {}
        )
        return any(
            loaded_at and (last_processed is None or loaded_at > last_processed)
            for name, loaded_at in load_times.items()
            for last_processed in (marker, object_markers.get(name, marker))
        )

    def _record(self, report: QualityReport) -> None:
        run_date = to_utc_date(self.run_time)
        run_columns = {"job_name": F.lit(self.job), "run_time": instant(self.run_time)}
        results_df = report.to_frame(self.warehouse.spark).withColumns(
            run_columns | {"run_date": F.lit(run_date)}
        )
        merge_keys = [*run_columns, "model", "check_name", "column_name"]
        upsert_day(
            check_results_table(self.warehouse),
            run_date,
            results_df.coalesce(1),
            merge_keys,
        )


def load_and_rebuild(
    source: Source,
    warehouse: Warehouse,
    run_time: datetime,
    run_id: str,
    enforce: bool = True,
) -> tuple[list[LoadResult], RefreshResult]:
    """Run the full pipeline: extract all objects, then rebuild and check every model."""
    load_results = Extraction(source, warehouse, run_time, run_id).run()
    return load_results, Refresh(warehouse, run_time, full=True, enforce=enforce).run(
        force=True
    )
