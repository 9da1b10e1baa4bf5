"""Check that updates to bucketed tables avoid redundant work. All records are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dealhouse.entities import ACCOUNT
from dealhouse.operators.sizes import estimate_sort_partitions
from dealhouse.operators.skew import HOT_KEY_ROWS_SETTING
from dealhouse.plans import feed, merges, restore
from dealhouse.plans.refresh import Refresh
from dealhouse.session import settings, shuffle_partitions
from dealhouse.sources.archive import Archive
from dealhouse.storage.warehouse import Layer
from tests.awkward import write_archive
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    january,
    generate_raw_rows,
    get_physical_plan,
    raw_row,
    count_rows_shuffled_and_written,
    count_rows_read,
)

RECORD_COUNT = 4_000


@pytest.fixture(autouse=True)
def sampling_for_hot_keys(spark):
    """Force the large-input code paths, including sample-based hot key detection."""
    with settings(spark, LARGE_DATA_SETTINGS | {HOT_KEY_ROWS_SETTING: "400"}):
        yield


@pytest.fixture
def unbucketed(spark, warehouse):
    """Create an unbucketed raw table that requires one shuffle to rank."""
    table = warehouse.table(Layer.RAW, ACCOUNT.table)
    table.replace(generate_raw_rows(spark, ACCOUNT, RECORD_COUNT, day=1))
    return table


@pytest.fixture
def little_memory(monkeypatch):
    """Limit each sort task to a few kilobytes of stored data and disable the small-input path."""
    monkeypatch.setattr("dealhouse.operators.sizes._SMALL_BYTES", 0)
    monkeypatch.setattr("dealhouse.operators.sizes._BYTES_PER_SORT", 30_000)


@pytest.fixture
def backlog(spark, tmp_path):
    """Create an archive with four daily extracts of every account."""
    archive = Archive(spark, str(tmp_path))
    for day in (1, 2, 3, 4):
        extract_df = generate_raw_rows(spark, ACCOUNT, RECORD_COUNT, day)
        extract_df.write.mode("append").parquet(archive.landed_path(ACCOUNT))
    return archive


def _max_rows_per_file(table) -> int:
    return table.placed().groupBy("place.file").count().agg(F.max("count")).first()[0]


def _assert_ranks_once(warehouse, build_state) -> None:
    rows_shuffled, _ = count_rows_shuffled_and_written(warehouse.spark, build_state)
    state_df = warehouse.table(Layer.INTERMEDIATE, ACCOUNT.current_model).read()
    assert_rows(state_df.select(ACCOUNT.key), [(str(n),) for n in range(RECORD_COUNT)])
    # Each row is shuffled once for ranking and once for bucketing.
    assert rows_shuffled == 2 * RECORD_COUNT


def test_each_backlog_is_deduplicated_only_once(spark, warehouse, tmp_path):
    landed_rows = [
        raw_row(str(n), pulled=day) for n in range(RECORD_COUNT) for day in (1, 2, 3, 4)
    ]
    archive = Archive(spark, write_archive(tmp_path, landed_accounts=landed_rows))
    warehouse.fold_share = math.inf

    def upsert_backlogs() -> None:
        restore.upsert_extracts(archive, warehouse, [ACCOUNT], end=january(3))
        restore.upsert_extracts(archive, warehouse, [ACCOUNT], start=january(3))

    rows_shuffled, _ = count_rows_shuffled_and_written(spark, upsert_backlogs)
    raw_df = warehouse.table(Layer.RAW, ACCOUNT.table).read()
    assert_rows(
        raw_df.select("id", "extracted_at"),
        [(str(n), january(4)) for n in range(RECORD_COUNT)],
    )
    # A backlog shuffles each record's id, its prefilter entry and its latest row.
    assert rows_shuffled < 2 * 3.5 * RECORD_COUNT


def test_restored_table_with_hot_key_is_not_bucketed(spark, warehouse, tmp_path):
    landed_rows = [
        raw_row(str(n), pulled=day) for n in range(RECORD_COUNT) for day in (1, 2, 3, 4)
    ]
    archive_dir = write_archive(
        tmp_path, landed_accounts=landed_rows + [raw_row("hot")] * 1_500
    )
    restore.upsert_extracts(Archive(spark, archive_dir), warehouse, [ACCOUNT])
    raw_df = warehouse.table(Layer.RAW, ACCOUNT.table).read()
    assert raw_df.count() == RECORD_COUNT + 1_500
    assert "Exchange" in get_physical_plan(raw_df.groupBy("id").count())


def test_full_refresh_ranks_raw_rows_once(warehouse, unbucketed):
    job = Refresh(warehouse, january(2), full=True)
    _assert_ranks_once(
        warehouse, lambda: job.build_current_state({ACCOUNT: unbucketed.name})
    )


def test_merge_ranks_raw_rows_once(warehouse, unbucketed):
    table = warehouse.table(Layer.INTERMEDIATE, ACCOUNT.current_model)
    raw_df = unbucketed.read()
    _assert_ranks_once(
        warehouse, lambda: merges.merge_current_state(table, raw_df, ACCOUNT)
    )


@pytest.mark.usefixtures("unbucketed")
def test_merge_with_feed_ranks_raw_rows_once(warehouse):
    run_date = january(2).date()
    _assert_ranks_once(
        warehouse, lambda: feed.merge_with_feed(warehouse, ACCOUNT, run_date)
    )


def test_table_with_unique_key_is_compacted_in_one_pass(spark, warehouse):
    table = warehouse.table(Layer.RAW, ACCOUNT.table)
    table.replace(
        generate_raw_rows(spark, ACCOUNT, RECORD_COUNT, day=1), "id", unique=True
    )
    batch_df = generate_raw_rows(spark, ACCOUNT, RECORD_COUNT, day=2)
    rows_read = count_rows_read(spark, lambda: table.merge(batch_df, "id", unique=True))
    assert table.recent() is None
    assert_rows(table.read().select("extracted_at"), [(january(2),)] * RECORD_COUNT)
    # Writing the batch reads it once. Compaction then reads base rows, batch keys and batch rows.
    assert rows_read == 4 * RECORD_COUNT


@pytest.mark.usefixtures("little_memory")
def test_large_backlog_is_split_into_more_buckets_in_one_shuffle(
    spark, warehouse, backlog
):
    rows_shuffled, _ = count_rows_shuffled_and_written(
        spark, lambda: restore.upsert_extracts(backlog, warehouse, [ACCOUNT])
    )
    table = warehouse.table(Layer.RAW, ACCOUNT.table)
    expected = [(str(n), january(4)) for n in range(RECORD_COUNT)]
    assert_rows(table.read().select("id", "extracted_at"), expected)
    assert _max_rows_per_file(table) < RECORD_COUNT / shuffle_partitions(spark) / 2
    # A record's id is shuffled once per extract; its prefilter entry and latest row only once.
    assert rows_shuffled < 6.5 * RECORD_COUNT


@pytest.mark.usefixtures("little_memory")
def test_bucket_count_respects_spark_max_buckets(spark, backlog):
    with settings(spark, {"spark.sql.sources.bucketing.maxBuckets": "20"}):
        assert estimate_sort_partitions(backlog.landed(ACCOUNT)) == 16


def test_unknown_input_size_falls_back_to_session_shuffle_partitions(spark, warehouse):
    dated_df = spark.range(3).withColumn("day", F.lit(january(1).date()))
    partitioned_df = warehouse.daily_table(Layer.MARTS, "numbers", "day").replace_days(
        dated_df
    )
    for df in (partitioned_df, spark.createDataFrame(dated_df.rdd, dated_df.schema)):
        assert estimate_sort_partitions(df) == shuffle_partitions(spark)


@pytest.mark.usefixtures("little_memory")
@pytest.mark.parametrize("full", [False, True])
def test_current_state_inherits_raw_table_bucket_count(spark, warehouse, backlog, full):
    restore.upsert_extracts(backlog, warehouse, [ACCOUNT])
    relations = {ACCOUNT: warehouse.name_of(Layer.RAW, ACCOUNT.table)}
    job = Refresh(warehouse.reopened(), january(5), full=full)
    rows_shuffled, _ = count_rows_shuffled_and_written(
        spark, lambda: job.build_current_state(relations)
    )
    table = warehouse.table(Layer.INTERMEDIATE, ACCOUNT.current_model)
    assert_rows(
        table.read().select(ACCOUNT.key), [(str(n),) for n in range(RECORD_COUNT)]
    )
    assert _max_rows_per_file(table) < RECORD_COUNT / shuffle_partitions(spark) / 2
    assert rows_shuffled == 0


def test_filtering_null_ids_adds_no_extra_shuffle(spark, warehouse, tmp_path):
    landed_rows = [
        raw_row(record_id) for n in range(RECORD_COUNT) for record_id in (str(n), None)
    ]
    archive = Archive(spark, write_archive(tmp_path, landed_accounts=landed_rows))
    rows_shuffled, _ = count_rows_shuffled_and_written(
        spark,
        lambda: restore.upsert_extracts(
            archive, warehouse, [ACCOUNT], with_null_ids=False
        ),
    )
    raw_df = warehouse.table(Layer.RAW, ACCOUNT.table).read()
    assert_rows(raw_df.select("id"), [(str(n),) for n in range(RECORD_COUNT)])
    assert rows_shuffled < 3.5 * RECORD_COUNT
