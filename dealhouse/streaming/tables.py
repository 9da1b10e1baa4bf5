"""Tables that maintain the latest row per key by upserting micro-batches.

Every row is stored with its full rank, so merges are idempotent and the result does not depend on
batch order or size. A small batch is compared only with the stored rows that share its keys, and
only new or higher-ranked rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.analytics.sales import compute_open_totals
from dealhouse.entities import ACCOUNT, Entity
from dealhouse.functions.deals import OPEN_MEASURES, sum_open_measures
from dealhouse.models.catalog import FACT
from dealhouse.models.current import stage_with_tie_breaker
from dealhouse.models.marts import (
    OPPORTUNITY_FACT_COLUMNS,
    MART_TIMESTAMP_COLUMNS,
    with_account_columns,
)
from dealhouse.models.staging import filter_not_deleted
from dealhouse.operators.sizes import estimate_size_bytes, estimate_sort_partitions
from dealhouse.operators.skew import (
    find_hot_keys,
    key_hash,
    lookup_join,
    repartition_by_key,
    apply_bloom_filter,
)
from dealhouse.operators.versions import latest_per_key, prefilter_latest
from dealhouse.session import union_all
from dealhouse.storage.scratch import held
from dealhouse.storage.warehouse import Layer, Warehouse

_KEY, _RANK = "row_key", "row_rank"


def competing_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return non-deleted rows in the current-state schema, plus a non-null key and a rank.

    The rank uses the same ordering as the batch build, with a row hash as the final tie-breaker.
    """
    columns = entity.state_columns
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    time_fields = "systemmodstamp, extracted_at IS NULL AS unloaded, extracted_at"
    return filter_not_deleted(stage_with_tie_breaker(raw_df, entity)).selectExpr(
        *columns,
        f"coalesce({entity.key} || '.', '') AS {_KEY}",
        f"struct({time_fields}, tie_breaker, xxhash64({hash_inputs}) AS content) AS {_RANK}",
    )


def _get_top_ranked(df: DataFrame) -> DataFrame:
    return latest_per_key(df, [_KEY], [F.desc(_RANK)])


def _prefilter_candidates(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep each key's top-ranked row and few others, removing skew. Only hot keys are shuffled.

    ``df`` holds the batch and the stored rows. Stored rows are unique by key, so they add no skew.
    """
    candidates = prefilter_latest(df, _KEY, F.col(_RANK)["systemmodstamp"])
    if not (hot_keys := find_hot_keys(batch, [_KEY])):
        return candidates
    is_hot = key_hash([_KEY]).isin(list(hot_keys))
    return candidates.filter(~is_hot).unionByName(_get_top_ranked(df.filter(is_hot)))


class StreamedTable:
    """The top-ranked ``competing_rows`` per key, exposed as view ``name`` without key and rank."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.name = name
        self.ranked = warehouse.table(Layer.STREAMED, f"{name}_ranked")

    def read(self) -> DataFrame:
        """Return the rows as of the last batch."""
        return self.ranked.read().drop(_KEY, _RANK)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch into the table by rank, tolerating late and duplicate rows."""
        if self.dwarfs(batch):
            return self.override(self.winners(batch))
        return self.replace(_get_top_ranked(self.with_stored(batch)))

    def dwarfs(self, batch: DataFrame) -> bool:
        """Return whether the batch is too small to justify a rewrite. Affects only the plan."""
        if not self.ranked.exists():
            return False
        return (
            estimate_size_bytes(batch)
            <= self.warehouse.fold_share * self.ranked.stored_bytes()
        )

    def with_stored(self, batch: DataFrame) -> DataFrame:
        """Union the batch with all stored rows, using the batch's columns."""
        if not self.ranked.exists():
            return batch
        return batch.union(self.ranked.read().select(batch.columns))

    def displaced_by(self, batch: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in the batch."""
        return (
            self.ranked.matching(batch, _KEY)
            if self.ranked.exists()
            else batch.limit(0)
        )

    def winners(self, batch: DataFrame) -> DataFrame:
        """Return the batch's top-ranked row per key if it is new or outranks the stored row."""
        existing = self.displaced_by(batch).selectExpr(
            f"{_KEY} AS _key", f"{_RANK} AS _rank"
        )
        is_stale = F.expr(f"{_KEY} = _key AND {_RANK} <= _rank")
        return _get_top_ranked(batch).join(existing, is_stale, "left_anti")

    def override(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have one row per key."""
        self.ranked.merge(df, _KEY, unique=True)
        return self._publish()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which must have one row per key."""
        self.ranked.replace(df, _KEY, unique=True)
        return self._publish()

    def _publish(self) -> DataFrame:
        view = self.warehouse.name_of(Layer.STREAMED, self.name)
        if not self.warehouse.spark.catalog.tableExists(view):
            view_sql = f"SELECT * EXCEPT ({_KEY}, {_RANK}) FROM {self.ranked.name}"
            self.warehouse.publish_view(Layer.STREAMED, self.name, view_sql)
        return self.read()


def streamed_fact_table(warehouse: Warehouse) -> StreamedTable:
    """Return the opportunity fact table maintained by ``merge_into_fact``."""
    return StreamedTable(warehouse, FACT)


def merge_into_fact(
    warehouse: Warehouse, deals: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Merge ``competing_rows`` of deals and accounts, in any order, into the fact table.

    Changed deals are enriched with their account name, and name changes propagate to stored deals.
    """
    fact = streamed_fact_table(warehouse)
    join_keys = [ACCOUNT.key]
    account_names = (
        StreamedTable(warehouse, "account_names")
        .merge(accounts)
        .select(*join_keys, "account_name")
    )
    deals = deals.withColumnsRenamed(MART_TIMESTAMP_COLUMNS)
    columns = [
        "opportunity_id",
        *account_names.columns,
        *OPPORTUNITY_FACT_COLUMNS,
        *MART_TIMESTAMP_COLUMNS.values(),
        _KEY,
        _RANK,
    ]

    def with_account_name(
        df: DataFrame, lookup_df: DataFrame, skew_reference: DataFrame | None = None
    ) -> DataFrame:
        return with_account_columns(
            df, _KEY, lookup_df, ["account_name"], skew_reference
        ).select(columns)

    if not fact.dwarfs(deals):
        # Rank last so that the same shuffle also partitions the rows into the table's buckets.
        all_deals = fact.with_stored(deals)
        candidates = with_account_name(
            _prefilter_candidates(all_deals, deals), account_names, all_deals
        )
        return fact.replace(
            _get_top_ranked(
                repartition_by_key(
                    candidates, _KEY, estimate_sort_partitions(candidates)
                )
            )
        )
    affected_keys = accounts.select(join_keys).union(deals.select(join_keys))
    with held(apply_bloom_filter(account_names, affected_keys, join_keys)) as (
        account_names,
        _,
    ):
        existing = apply_bloom_filter(fact.ranked.read(), accounts, join_keys)
        existing = existing.withColumnRenamed("account_name", "old_name")
        joined = lookup_join(existing, account_names, join_keys, "inner", row_key=_KEY)
        name_updates = joined.filter("NOT account_name <=> old_name").select(columns)
        return fact.override(
            _get_top_ranked(
                with_account_name(fact.winners(deals), account_names).union(
                    name_updates
                )
            )
        )


def merge_into_totals(warehouse: Warehouse, deals: DataFrame) -> DataFrame:
    """Apply ``competing_rows`` of deals to the open totals per stage and return the new totals.

    For each changed deal, the old values are subtracted and the new values are added. This delta
    is written first, tagged with the next version of the deals table. If the batch is retried
    before that version is committed, the delta is discarded and recomputed.
    """
    positions = StreamedTable(warehouse, "deal_positions")
    ledger = warehouse.table(Layer.STREAMED, "stage_ledger")
    version = positions.ranked.version()

    def sum_by_stage(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("stage_name").agg(*sum_open_measures()).filter("open_count > 0")
        )

    with held(positions.winners(deals)) as (updates, _):
        retractions = compute_open_totals(positions.displaced_by(updates), "stage_name")
        retractions = retractions.withColumns(
            {name: -F.col(name) for name in OPEN_MEASURES}
        )
        entries = {
            version + 1: compute_open_totals(updates, "stage_name").union(retractions)
        }
        if ledger.exists():
            entries[version] = sum_by_stage(
                ledger.read().filter(F.col("version") <= version)
            )
        versioned = (
            df.withColumn("version", F.lit(number)) for number, df in entries.items()
        )
        updated_ledger = ledger.replace(union_all(versioned))
        positions.override(updates)
    return sum_by_stage(updated_ledger)
