"""The common source interface, field selection and audit columns."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.entities import REQUIRED_FIELDS, Entity
from dealhouse.functions.instants import to_utc_date, instant

log = logging.getLogger(__name__)

UNREADABLE_PAGE_TYPE = "struct<page_id: bigint, fetched_at: timestamp, body: string>"


class MissingFieldError(ValueError):
    """Raised when the source is missing a field required to load an entity."""


class Source(Protocol):
    """The interface a source must implement to support extraction."""

    def offered_fields(self, entity: Entity) -> Collection[str]:
        """Return the entity's available field names. Non-curated fields may be omitted."""

    def pull(
        self, entity: Entity, fields: Sequence[str], after: datetime | None
    ) -> DataFrame:
        """Extract records modified after ``after`` (all if None) as strings in the raw columns.

        Columns not in ``fields`` are null. Each malformed input produces an extra row with the
        additional ``unreadable_page`` column populated; that column is null for regular records.
        """


class FieldSelection(NamedTuple):
    """The curated fields split into selected and skipped, each in curated order."""

    selected: tuple[str, ...]
    skipped: tuple[str, ...]


def select_fields(entity: Entity, available_fields: Collection[str]) -> FieldSelection:
    """Select the curated fields available in the source (case-sensitive) and log skipped ones.

    A missing optional field must not fail the load. A missing id or modification timestamp raises
    ``MissingFieldError``, because merges and incremental loads depend on them.
    """
    selection = FieldSelection(
        selected=tuple(name for name in entity.fields if name in available_fields),
        skipped=tuple(name for name in entity.fields if name not in available_fields),
    )
    if missing := sorted(set(REQUIRED_FIELDS).intersection(selection.skipped)):
        raise MissingFieldError(
            f"{entity.source_object} does not offer {' or '.join(missing)}"
        )
    log.info("%s: loading %s", entity.source_object, ", ".join(selection.selected))
    if selection.skipped:
        log.warning(
            "%s: not on offer: %s", entity.source_object, ", ".join(selection.skipped)
        )
    return selection


def make_run_id(run_time: datetime) -> str:
    """Build a default run id from the UTC run date, for callers that do not supply one."""
    return f"run_{to_utc_date(run_time)}"


def with_audit_columns(df: DataFrame, run_time: datetime, run_id: str) -> DataFrame:
    """Add the same extraction timestamp and run id to every row in a batch."""
    return df.withColumns(
        {"extracted_at": instant(run_time), "dag_run_id": F.lit(run_id)}
    )
