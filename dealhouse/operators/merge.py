"""Upsert and schema evolution helpers for merging a batch into a table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from dealhouse.functions.sql_text import quoted
from dealhouse.operators.skew import lookup_join


def upsert(target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete the target rows whose key appears in the batch, then insert the whole batch.

    Timestamps are not compared and the batch is not deduplicated. Null keys never match. Either
    side may have multiple rows per key.
    """
    unmatched_df = lookup_join(
        target_df, batch_df.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched_df.select(batch_df.columns).unionByName(batch_df)


class SchemaDiff(NamedTuple):
    """Column differences between a model and its stored table."""

    added: list[str]
    removed: list[str]
    retyped: list[str]


def diff_schemas(stored_df: DataFrame, model_df: DataFrame) -> SchemaDiff:
    """Compare two schemas by column name and type."""
    old_types = dict(stored_df.dtypes)
    new_types = dict(model_df.dtypes)
    return SchemaDiff(
        added=[name for name in new_types if name not in old_types],
        removed=[name for name in old_types if name not in new_types],
        retyped=[
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ],
    )


def align_columns(stored_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Cast stored rows to the model's schema, null-filling new columns and dropping extra ones."""
    return stored_df.selectExpr(
        *(
            f"CAST({quoted(name) if name in stored_df.columns else 'NULL'} AS {data_type})"
            f" AS {quoted(name)}"
            for name, data_type in model_df.dtypes
        )
    )
