"""Streaming jobs never lose or duplicate rows, however batches are ordered, split or retried."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from dealhouse.entities import ACCOUNT, OPPORTUNITY
from dealhouse.expected import build_expected_sql
from dealhouse.models.current import current_state
from dealhouse.models.staging import stage_raw
from dealhouse.session import settings
from dealhouse.sources.archive import Archive
from dealhouse.storage.tables import Table
from dealhouse.storage.warehouse import Layer
from dealhouse.streaming import jobs, queries, tables
from dealhouse.streaming.replay import run_available_now, replay
from tests.helpers import (
    assert_rows,
    january,
    generate_raw_rows,
    get_physical_plan,
    create_raw_df,
    raw_row,
    count_rows_shuffled_and_written,
    count_rows_read,
    run_sql,
    collect_tuples,
)


class StreamingSourceDir:
    """A directory used as a streaming file source for an entity's raw rows."""

    def __init__(self, spark, entity, folder):
        folder.mkdir()
        self._spark = spark
        self._entity = entity
        self._folder = str(folder)
        self.stream = spark.readStream.schema(entity.raw_schema).parquet(self._folder)

    def deliver(self, *rows):
        df = create_raw_df(self._spark, self._entity, *rows)
        df.coalesce(1).write.mode("append").parquet(self._folder)


@pytest.fixture
def deals(spark, tmp_path):
    return StreamingSourceDir(spark, OPPORTUNITY, tmp_path / "deals")


@pytest.fixture(params=[0, 10**6], ids=["folded", "overridden"])
def fold_share(request, warehouse):
    """Run the test twice: once treating every batch as large, and once as small."""
    warehouse.fold_share = request.param


def test_small_batches_accumulate_until_compaction_threshold(spark, warehouse, deals):
    table = tables.StreamedTable(warehouse, OPPORTUNITY.current_model)
    expected = {}

    def process_batch(ids: range, day: int) -> int:
        rows = [raw_row(f"{n}", day, day, name=uuid4().hex) for n in ids]
        expected.update({row["id"]: row["name"] for row in rows})
        deals.deliver(*rows, raw_row("0", None, day, name="undated"))
        run_available_now(
            jobs.keep_current_state(deals.stream, warehouse.reopened(), OPPORTUNITY)
        )
        view_df = spark.table(warehouse.name_of(Layer.STREAMED, table.name))
        assert_rows(
            view_df.select("opportunity_id", "opportunity_name"), list(expected.items())
        )
        recent_df = table.ranked.recent()
        return recent_df.count() if recent_df else 0

    batches = [
        range(20_000),
        range(5),
        range(3, 9),
        range(8_000),
        range(19_999, 20_002),
    ]
    assert [process_batch(ids, day) for day, ids in enumerate(batches, 1)] == [
        0,
        5,
        9,
        0,
        3,
    ]


@pytest.mark.usefixtures("fold_share")
def test_tie_breaking_matches_batch_build_in_either_arrival_order(spark, warehouse):
    version_a = {"systemmodstamp": "2024-01-01T10:00:00Z", "amount": "1"}
    version_b = {"systemmodstamp": "2024-01-01T11:00:00+01:00", "amount": "2"}
    batches = [
        [raw_row("o", **first), raw_row("p", **second), raw_row(None, **first)]
        for first, second in ((version_a, version_b), (version_b, version_a))
    ]
    empty_accounts_df = tables.competing_rows(
        create_raw_df(spark, ACCOUNT), jobs.FACT_ACCOUNT_ENTITY
    )
    for batch in batches:
        get_candidates = partial(
            tables.competing_rows, create_raw_df(spark, OPPORTUNITY, *batch)
        )
        state_df = tables.StreamedTable(warehouse, "deals").merge(
            get_candidates(OPPORTUNITY)
        )
        fact_df = tables.merge_into_fact(
            warehouse, get_candidates(jobs.FACT_OPPORTUNITY_ENTITY), empty_accounts_df
        )
        totals_df = tables.merge_into_totals(
            warehouse, get_candidates(jobs.STAGE_TOTALS_ENTITY)
        )

    batch_state_df = current_state(
        create_raw_df(spark, OPPORTUNITY, *batches[0], *batches[1]), OPPORTUNITY
    )
    expected = collect_tuples(batch_state_df.select("opportunity_id", "amount"))
    assert_rows(state_df.select("opportunity_id", "amount"), expected)
    assert_rows(fact_df.select("opportunity_id", "amount"), expected)
    assert_rows(
        totals_df.select("open_amount"), [(sum(amount for _, amount in expected),)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_small_batch_does_not_shuffle_stored_rows(spark, warehouse):
    def merge(deals_df, accounts_df):
        get_candidates = partial(tables.competing_rows, deals_df)
        tables.StreamedTable(warehouse, "deals").merge(get_candidates(OPPORTUNITY))
        account_names_df = tables.competing_rows(accounts_df, jobs.FACT_ACCOUNT_ENTITY)
        tables.merge_into_fact(
            warehouse, get_candidates(jobs.FACT_OPPORTUNITY_ENTITY), account_names_df
        )
        tables.merge_into_totals(warehouse, get_candidates(jobs.STAGE_TOTALS_ENTITY))

    merge(
        *(
            generate_raw_rows(spark, entity, 30_000, day=1)
            for entity in (OPPORTUNITY, ACCOUNT)
        )
    )
    batch = [
        generate_raw_rows(spark, entity, 3, day=2) for entity in (OPPORTUNITY, ACCOUNT)
    ]
    shuffled, written = count_rows_shuffled_and_written(spark, lambda: merge(*batch))
    assert 0 < written < 100 and shuffled < 1_000


def test_large_batch_is_ranked_and_joined_to_accounts_only_once(spark, warehouse):
    def merge(day):
        deals_df = generate_raw_rows(spark, OPPORTUNITY, 5_000, day)
        accounts_df = create_raw_df(spark, ACCOUNT, raw_row("a", day))
        input_dfs = map(
            tables.competing_rows,
            (deals_df, accounts_df),
            (jobs.FACT_OPPORTUNITY_ENTITY, jobs.FACT_ACCOUNT_ENTITY),
        )
        return count_rows_shuffled_and_written(
            spark, lambda: tables.merge_into_fact(warehouse, *input_dfs)
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge(day=1)
        shuffled, _ = merge(day=2)
    extraction_counts_df = (
        tables.streamed_fact_table(warehouse).read().groupBy("raw_extracted_at").count()
    )
    assert_rows(extraction_counts_df, [(january(2), 5_000)])
    assert shuffled < 30_000


def _merge_deals(warehouse, deals_df):
    accounts_df = create_raw_df(warehouse.spark, ACCOUNT, raw_row("a", name="Alpha"))
    input_dfs = map(
        tables.competing_rows,
        (deals_df, accounts_df),
        (jobs.FACT_OPPORTUNITY_ENTITY, jobs.FACT_ACCOUNT_ENTITY),
    )
    return tables.merge_into_fact(warehouse, *input_dfs)


def test_stored_fact_is_not_scanned_for_hot_keys(spark, warehouse):
    warehouse.fold_share = 0
    _merge_deals(warehouse, generate_raw_rows(spark, OPPORTUNITY, 1_000, day=1))
    batch_df = create_raw_df(spark, OPPORTUNITY, raw_row("new"))
    # Expect two scans: one to find each deal's latest version and one to copy its row.
    assert count_rows_read(spark, lambda: _merge_deals(warehouse, batch_df)) < 2_100


@pytest.mark.usefixtures("as_if_large", "fold_share")
def test_hot_and_null_keys_are_deduplicated_against_stored_rows(spark, warehouse):
    stored_rows = [
        raw_row("hot", 5, accountid="a"),
        raw_row(None, 1),
        raw_row("", None),
    ]
    duplicate_rows = [raw_row("hot", 2), raw_row(None, 2, accountid="a")] * 20
    for batch in (stored_rows, duplicate_rows, []):
        fact_df = _merge_deals(warehouse, create_raw_df(spark, OPPORTUNITY, *batch))
    assert_rows(
        fact_df.select("opportunity_id", "account_name", "source_last_modified_at"),
        [("hot", "Alpha", january(5)), (None, "Alpha", january(2)), ("", None, None)],
    )


def test_small_batch_updates_are_computed_once(spark, warehouse):
    def get_candidates(day):
        return tables.competing_rows(
            generate_raw_rows(spark, ACCOUNT, 100, day), jobs.FACT_ACCOUNT_ENTITY
        )

    warehouse.buckets, warehouse.fold_share = 2, 10**6
    table = tables.StreamedTable(warehouse, "names")
    updates_df = get_candidates(day=2)
    table.replace(get_candidates(day=1))
    assert count_rows_read(spark, lambda: table.override(updates_df)) == 100
    assert_rows(table.read().select("extracted_at"), [(january(2),)] * 100)


def test_cached_batch_scans_prune_unused_columns(
    spark, warehouse, deals, tmp_path, monkeypatch
):
    accounts = StreamingSourceDir(spark, ACCOUNT, tmp_path / "accounts")
    plans = []
    account_ids = []

    def capture_plans_and_ids(_, *input_dfs):
        plans.extend(get_physical_plan(df.select("account_id")) for df in input_dfs)
        account_ids.extend(collect_tuples(df.select("account_id")) for df in input_dfs)

    monkeypatch.setattr(jobs, "merge_into_fact", capture_plans_and_ids)
    deals.deliver(raw_row(None, None), raw_row(None, None))
    accounts.deliver(raw_row("a"))
    run_available_now(jobs.keep_fact(deals.stream, accounts.stream, warehouse))
    assert account_ids == [[(None,), (None,)], [("a",)]]
    assert all("InMemoryTableScan\nOutput [2]: [account_id#" in plan for plan in plans)


@pytest.mark.usefixtures("fold_share")
def test_late_and_renamed_accounts_update_existing_fact_rows(
    spark, warehouse, deals, tmp_path
):
    accounts = StreamingSourceDir(spark, ACCOUNT, tmp_path / "accounts")

    def refresh_fact():
        run_available_now(
            jobs.keep_fact(deals.stream, accounts.stream, warehouse.reopened())
        )
        stored_df = tables.streamed_fact_table(warehouse).read()
        return stored_df.select("opportunity_id", "account_name")

    deals.deliver(
        raw_row("o", 5, accountid="a"), raw_row("p", accountid="b"), raw_row(None)
    )
    accounts.deliver(raw_row("b", name="Beta"))
    assert_rows(refresh_fact(), [("o", None), ("p", "Beta"), (None, None)])

    accounts.deliver(raw_row("a", 5, name="Alpha"))
    deals.deliver(raw_row(None, 2, accountid="b"))
    assert_rows(refresh_fact(), [("o", "Alpha"), ("p", "Beta"), (None, "Beta")])

    accounts.deliver(
        raw_row("a", 1, 9, name="Stale"), raw_row("b", 6), raw_row(None, name="?")
    )
    deals.deliver(
        raw_row("o", 1, 9, accountid="b"), raw_row("p", 9, 9, isdeleted="true")
    )
    assert_rows(refresh_fact(), [("o", "Alpha"), ("p", None), (None, None)])


@pytest.mark.usefixtures("fold_share")
def test_totals_reflect_stage_changes_after_batch_retry(warehouse, deals, monkeypatch):
    original_replace = Table.replace

    def fail_on_totals_write(table, rows, bucket_by=None):
        if table.name.endswith(jobs.STAGE_TOTALS):
            raise OSError("executor lost")
        return original_replace(table, rows, bucket_by)

    def refresh_totals():
        run_available_now(jobs.keep_stage_totals(deals.stream, warehouse))
        stored_df = warehouse.table(Layer.STREAMED, jobs.STAGE_TOTALS).read()
        return stored_df.select("stage_name", "open_count", "open_amount")

    deals.deliver(
        *(raw_row(deal_id, stagename="Early", amount="5") for deal_id in "op"),
        raw_row("q"),
    )
    assert_rows(refresh_totals(), [("Early", 2, 10), (None, 1, 0)])

    deals.deliver(
        raw_row("o", 2, stagename="Late", amount="7"), raw_row("p", 2, isclosed="true")
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", fail_on_totals_write)
        refresh_totals()
    assert_rows(refresh_totals(), [("Late", 1, 7), (None, 1, 0)])


def test_deduplication_appends_one_source_row_per_version(spark, awkward):
    result_df = queries.stream_dedup_overlap(spark, awkward)
    staged_df = run_sql(awkward, build_expected_sql("stage_opportunities")).select(
        result_df.columns
    )
    source_rows = set(collect_tuples(staged_df))
    assert set(collect_tuples(result_df)) <= source_rows
    assert_rows(
        result_df.select(result_df.columns[:2]), list({row[:2] for row in source_rows})
    )


def test_watermark_drops_duplicates_but_keeps_rows_with_old_modified_times(
    warehouse, deals
):
    staged_df = stage_raw(deals.stream, OPPORTUNITY)
    for batch in (
        [raw_row("o", 19, 20)],
        [raw_row("o", 19, 21), raw_row("old", 1, 21)],
    ):
        deals.deliver(*batch)
        run_available_now(
            jobs.append_new_versions(
                staged_df, warehouse, OPPORTUNITY, timedelta(days=2)
            )
        )
    appended_df = jobs.read_appended_versions(warehouse, OPPORTUNITY, staged_df.schema)
    assert_rows(appended_df.select("opportunity_id"), [("o",), ("old",)])


def test_ingestion_quarantines_each_malformed_page_once(spark, warehouse, awkward):
    replay(
        [Archive(spark, awkward).table("api_pages")],
        "fetched_at",
        lambda pages_df: jobs.ingest_pages(
            pages_df, warehouse, ACCOUNT, ACCOUNT.fields, "run"
        ),
    )
    malformed_pages_sql = (
        "SELECT page_id FROM ({}) WHERE records IS NULL AND sf_object = 'Account'"
    )
    assert_rows(
        jobs.read_quarantined_pages(warehouse, ACCOUNT).select("page_id"),
        collect_tuples(
            run_sql(
                awkward, malformed_pages_sql.format(build_expected_sql("parsed_pages"))
            )
        ),
    )
