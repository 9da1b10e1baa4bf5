"""Tabular sources, such as a database replica or a bulk export in any format Spark can read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from dealhouse.entities import CHANGE_TIME_FIELD, Entity
from dealhouse.functions.text import column_as_text
from dealhouse.operators.increments import is_after, is_text_after
from dealhouse.sources.fields import UNREADABLE_PAGE_TYPE


def conform_to_raw_schema(df: DataFrame, entity: Entity) -> DataFrame:
    """Convert ``df`` to raw string columns, setting missing fields to null and dropping extras."""
    string_cols = {field.name: column_as_text(field) for field in df.schema}
    null_col = F.lit(None).cast("string")
    return df.select(
        *(string_cols.get(name, null_col).alias(name.lower()) for name in entity.fields)
    )


@dataclass(frozen=True)
class TableSource:
    """A ``Source`` backed by one DataFrame per object, with source field names as column names."""

    tables: Mapping[str, DataFrame]

    def offered_fields(self, entity: Entity) -> list[str]:
        """Return the columns of the entity's table, or an empty list if it has no table."""
        df = self.tables.get(entity.source_object)
        return [] if df is None else df.columns

    def pull(
        self, entity: Entity, fields: Sequence[str], after: datetime | None
    ) -> DataFrame:
        """Extract changed rows, pushing the filter down if the modification time is a timestamp."""
        df = self.tables[entity.source_object].select(*fields)
        if df.schema[CHANGE_TIME_FIELD].dataType == TimestampType():
            changes_df = conform_to_raw_schema(
                df.filter(is_after(F.col(CHANGE_TIME_FIELD), after)), entity
            )
        else:
            changes_df = conform_to_raw_schema(df, entity).filter(
                is_text_after(CHANGE_TIME_FIELD.lower(), after)
            )
        return changes_df.withColumn(
            "unreadable_page", F.lit(None).cast(UNREADABLE_PAGE_TYPE)
        )
