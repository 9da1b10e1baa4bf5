"""Quarantine invalid raw rows so that a refresh can proceed without them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.entities import ACCOUNT, CONTACT, ENTITIES, OPPORTUNITY, Entity
from dealhouse.quality.quarantine import (
    REASON_COLUMN,
    screen_accounts,
    screen_contacts,
    screen_deals,
    select_survivors,
)
from dealhouse.session import run_concurrently
from dealhouse.storage.scratch import held
from dealhouse.storage.warehouse import Layer, Warehouse


def quarantine_invalid_rows(warehouse: Warehouse) -> dict[Entity, str]:
    """Split raw rows by validity and return the accepted view names. Raw tables are not modified.

    The quarantine layer gets ``screened_<table>`` with every row and its reason, if any, the table
    ``rejected_<table>`` with the invalid rows, and the view ``accepted_<table>`` with the rest.
    """

    def screen_entity(
        entity: Entity, apply_rules: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        raw_df = warehouse.table(Layer.RAW, entity.table).placed()
        screened_table = warehouse.table(Layer.QUARANTINE, f"screened_{entity.table}")
        with held(select_survivors(raw_df)) as (survivors_df, _):
            # Bucket like the raw table so that current state can be built without a shuffle.
            screened_df = screened_table.replace(
                apply_rules(raw_df, survivors_df), "id"
            )
        rejected_table = warehouse.table(Layer.QUARANTINE, f"rejected_{entity.table}")
        rejected_table.replace(screened_df.filter(F.col(REASON_COLUMN).isNotNull()))
        warehouse.publish_view(
            Layer.QUARANTINE,
            f"accepted_{entity.table}",
            f"SELECT * EXCEPT ({REASON_COLUMN}) FROM {screened_table.name} WHERE {REASON_COLUMN} IS NULL",
        )
        return screened_df

    def screen_accounts_then_opportunities() -> None:
        screen_entity(
            OPPORTUNITY,
            partial(
                screen_deals, screened_accounts=screen_entity(ACCOUNT, screen_accounts)
            ),
        )

    tasks = [
        screen_accounts_then_opportunities,
        partial(screen_entity, CONTACT, screen_contacts),
    ]
    run_concurrently(warehouse.spark, lambda task: task(), tasks)
    return {
        e: warehouse.name_of(Layer.QUARANTINE, f"accepted_{e.table}") for e in ENTITIES
    }
