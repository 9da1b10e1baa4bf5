"""Staging: rename raw string columns to business names and cast them, preserving every row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dealhouse.entities import Entity
from dealhouse.functions.casts import BOOLEAN, TIMESTAMP
from dealhouse.session import union_all


def build_staging_exprs(entity: Entity, strict: bool = False) -> list[str]:
    """Build the SQL expressions that select a staging model from its raw table."""
    cast_exprs = [
        f"{a.text_type.sql(a.raw_column, strict)} AS {a.name}"
        for a in entity.attributes
    ]
    return [*cast_exprs, "extracted_at", "dag_run_id"]


def stage_raw(raw: DataFrame, entity: Entity, strict: bool = False) -> DataFrame:
    """Rename and cast raw columns. Unparseable values become null, or raise if ``strict``."""
    return raw.selectExpr(*build_staging_exprs(entity, strict))


def filter_not_deleted(staged_df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows. Rows with a null or unparseable flag are kept."""
    return staged_df.filter("is_deleted IS NOT TRUE")


def union_raw_records(raw_by_entity: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the raw rows of several entities into a common schema.

    The columns are ``sf_object``, ``id``, the change time as ``source_text`` (raw) and
    ``changed_at`` (parsed), ``is_live``, ``extracted_at`` and ``dag_run_id``.
    """
    return union_all(
        df.selectExpr(
            f"'{entity.source_object}' AS sf_object",
            "id",
            "systemmodstamp AS source_text",
            f"{TIMESTAMP.sql('systemmodstamp')} AS changed_at",
            f"{BOOLEAN.sql('isdeleted')} IS NOT TRUE AS is_live",
            "extracted_at",
            "dag_run_id",
        )
        for entity, df in raw_by_entity.items()
    )
