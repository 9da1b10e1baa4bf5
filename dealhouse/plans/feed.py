"""Change data feed of the inserts and updates from each daily current-state merge."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.entities import Entity
from dealhouse.models.current import to_current_state, changed_since, get_rows_to_merge
from dealhouse.operators.merge import align_columns
from dealhouse.plans.merges import merge_by_key, upsert_day, get_merge_start_time
from dealhouse.session import create_small_df
from dealhouse.storage.scratch import held
from dealhouse.storage.tables import DailyTable
from dealhouse.storage.warehouse import Layer, Warehouse

_SCHEMA = (
    "run_date date, sf_object string, id string, change_type string, changed_columns string,"
    " old_stamp timestamp, new_stamp timestamp"
)


def _feed_table(warehouse: Warehouse, entity: Entity) -> DailyTable:
    return warehouse.daily_table(Layer.AUDIT, f"changes_of_{entity.table}", "run_date")


def read_change_feed(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read an entity's change feed. Filter on ``run_date`` for partition pruning."""
    table = _feed_table(warehouse, entity)
    empty_df = create_small_df(warehouse.spark, [], _SCHEMA)
    return table.read().select(empty_df.columns) if table.exists() else empty_df


def detect_row_changes(
    existing_df: DataFrame, batch_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return a change record for each new or modified batch row, ignoring ``extracted_at``."""
    old, new = F.col("old"), F.col("new")
    compared_cols = sorted(set(batch_df.columns) - {"extracted_at"})
    changed_cols = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in compared_cols)
    )
    before_df = align_columns(existing_df, batch_df).selectExpr(
        f"{entity.key} AS id", "struct(*) AS old"
    )
    return (
        batch_df.selectExpr(f"{entity.key} AS id", "struct(*) AS new")
        .join(before_df, "id", "left")
        .filter(old.isNull() | (changed_cols != ""))
        .select(
            F.lit(entity.source_object).alias("sf_object"),
            "id",
            F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            F.when(old.isNotNull(), changed_cols).alias("changed_columns"),
            old["systemmodstamp"].alias("old_stamp"),
            new["systemmodstamp"].alias("new_stamp"),
        )
    )


def merge_with_feed(warehouse: Warehouse, entity: Entity, run_date: date) -> None:
    """Merge the raw table's changes into current state, and publish them under ``run_date``.

    The initial build writes no feed. Later runs upsert the feed by id before merging, so a retry
    either detects the same changes again or, if the merge committed, has none to add.
    """
    raw_df = warehouse.table(Layer.RAW, entity.table).read()
    table = warehouse.table(Layer.INTERMEDIATE, entity.current_model)
    updates_df = to_current_state(
        get_rows_to_merge(changed_since(raw_df, get_merge_start_time(table)), entity),
        entity,
    )
    if not table.exists():
        table.replace(updates_df, entity.key, unique=True)
        return
    with held(updates_df) as (batch_df, _):
        changes_df = detect_row_changes(
            table.matching(batch_df, entity.key), batch_df, entity
        )
        feed_df = changes_df.withColumn("run_date", F.lit(run_date))
        upsert_day(_feed_table(warehouse, entity), run_date, feed_df, ["id"])
        merge_by_key(table, batch_df, entity.key, unique=True)
