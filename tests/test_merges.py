"""Tests for which rows each merge strategy retains, overwrites and skips."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from hashlib import sha256
from itertools import permutations

import pytest

from dealhouse.entities import ACCOUNT, CONTACT, ENTITIES
from dealhouse.expected import build_expected_sql
from dealhouse.operators.merge import diff_schemas
from dealhouse.plans import feed, merges, queries
from dealhouse.session import create_small_df
from dealhouse.storage.warehouse import Layer
from tests.awkward import write_archive
from tests.helpers import (
    assert_rows,
    january,
    generate_raw_rows,
    get_physical_plan,
    create_raw_df,
    raw_row,
    count_rows_shuffled_and_written,
    run_sql,
    utc,
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(Layer.INTERMEDIATE, "merged")


@pytest.fixture
def merge(spark, table):
    """Provide a helper that merges raw account rows into current state and returns ids and names."""

    def merge_accounts(*rows, **options):
        raw_df = create_raw_df(spark, ACCOUNT, *rows)
        state_df = merges.merge_current_state(table, raw_df, ACCOUNT, **options)
        return state_df.select("account_id", "account_name")

    return merge_accounts


def test_raw_upsert_always_overwrites_matching_ids_and_appends_null_ids(spark, table):
    def upsert(*rows):
        return merges.upsert_raw(table, create_raw_df(spark, ACCOUNT, *rows)).select(
            "id", "name"
        )

    upsert(
        raw_row("a", 9, name="newer"),
        raw_row("A", name="other"),
        raw_row(None, name="1st"),
    )
    batch = [raw_row("a", 1, name="older")] * 2 + [raw_row(None, name="2nd")]
    expected = [
        ("a", "older"),
        ("a", "older"),
        ("A", "other"),
        (None, "1st"),
        (None, "2nd"),
    ]
    assert_rows(upsert(*batch), expected)
    assert_rows(upsert(*batch), [*expected, (None, "2nd")])


def test_raw_schema_evolution_requires_sync_columns(spark, table):
    merges.upsert_raw(
        table, create_small_df(spark, [("1", "x")], "id string, old string")
    )
    batch_df = create_small_df(spark, [("2", "y")], "id string, new string")
    with pytest.raises(ValueError, match=r"added=\['new'\], removed=\['old'\]"):
        merges.upsert_raw(table, batch_df)
    assert_rows(
        merges.upsert_raw(table, batch_df, sync_columns=True), [("1", None), ("2", "y")]
    )


def test_merge_by_key_evolves_table_schema_to_match_model(spark, table):
    old_df = create_small_df(
        spark, [(1, "x", 5), (2, "y", 6)], "k int, gone string, size int"
    )
    new_df = create_small_df(
        spark, [(2, 2**40, "z")], "k int, size bigint, came string"
    )
    assert diff_schemas(old_df, new_df) == (["came"], ["gone"], ["size"])
    merges.merge_by_key(table, old_df, "k")
    merges.merge_by_key(table, new_df, "k")
    assert spark.table(table.name).dtypes == new_df.dtypes
    assert_rows(spark.table(table.name), [(1, 5, None), (2, 2**40, "z")])


def test_merge_skips_late_arriving_rows_unless_lookback_is_set(merge):
    merge(raw_row("a", 10, name="first"))
    rows = [raw_row("a", 10, 11, name="again"), raw_row("late", 9), raw_row("new", 10)]
    assert_rows(merge(*rows), [("a", "again"), ("new", None)])
    assert_rows(
        merge(*rows, lookback=timedelta(days=1)),
        [("a", "again"), ("new", None), ("late", None)],
    )


def test_null_modstamp_row_is_included_only_in_initial_load(merge):
    assert_rows(merge(raw_row("a", None), raw_row(None)), [("a", None)])
    assert_rows(merge(raw_row("b", None), raw_row("c", 1)), [("a", None), ("c", None)])


def test_soft_delete_keeps_existing_row_unless_apply_deletes_is_set(merge):
    merge(raw_row("a", 1, name="live"), raw_row("b", 1))
    tombstone = raw_row("a", 2, isdeleted="true")
    assert_rows(merge(tombstone), [("a", "live"), ("b", None)])
    assert_rows(merge(tombstone, apply_deletes=True), [("b", None)])


def test_merge_with_tombstones_is_independent_of_batch_order(spark, warehouse):
    # Each contact receives its scenario's three versions in a different order.
    scenarios = {"gone": ["false", "false", "true"], "back": ["false", "true", "false"]}
    arrival_orders = list(permutations(range(3)))
    for batch_index in range(3):
        rows = [
            raw_row(
                f"{scenario} {order}",
                order[batch_index] + 1,
                isdeleted=delete_flags[order[batch_index]],
            )
            for scenario, delete_flags in scenarios.items()
            for order in arrival_orders
        ]
        active_df = merges.merge_with_deletes(
            warehouse, create_raw_df(spark, CONTACT, *rows), CONTACT
        )
    assert_rows(
        active_df.select("contact_id"), [(f"back {order}",) for order in arrival_orders]
    )


def test_rerun_upserts_daily_partition_by_key(spark, warehouse):
    table = warehouse.daily_table(Layer.MARTS, "days", "day")
    day = date(2024, 1, 1)
    for rows in ([("a", 1), ("b", 1), (None, 1)], [("a", 2), (None, 2)]):
        batch_df = create_small_df(
            spark, [(*row, day) for row in rows], "k string, run int, day date"
        )
        result_df = merges.upsert_day(table, day, batch_df, ["k"])
    assert_rows(result_df.drop("day"), [("a", 2), ("b", 1), (None, 2)])


@pytest.mark.usefixtures("as_if_large")
def test_small_batch_does_not_rewrite_or_shuffle_large_table(spark, warehouse, table):
    raw_table = warehouse.table(Layer.RAW, ACCOUNT.table)

    def load_batch(batch_df):
        merges.merge_current_state(
            table, merges.upsert_raw(raw_table, batch_df), ACCOUNT
        )
        merges.merge_with_deletes(warehouse, batch_df, ACCOUNT)

    load_batch(generate_raw_rows(spark, ACCOUNT, 30_000, day=1))
    batch_df = generate_raw_rows(spark, ACCOUNT, 300, day=2)
    rows_shuffled, rows_written = count_rows_shuffled_and_written(
        spark, lambda: load_batch(batch_df)
    )
    assert 900 <= rows_written < 910 and rows_shuffled < 10_000
    assert "Exchange" not in get_physical_plan(table.read())
    counts_by_extract_df = table.read().groupBy("extracted_at").count()
    assert_rows(counts_by_extract_df, [(january(1), 29_700), (january(2), 300)])


@pytest.mark.parametrize(("fold_share", "buckets"), [(0, 0), (1.5, 2), (math.inf, 0)])
def test_merge_result_is_independent_of_compaction_timing(
    spark, warehouse, fold_share, buckets
):
    warehouse.fold_share, warehouse.buckets = fold_share, buckets
    rng, expected = random.Random(7), [(key, 0) for key in range(2_000)]
    warehouse.table(Layer.RAW, "runs").replace(
        create_small_df(spark, expected, "k int, run int"), "k"
    )
    for run in range(1, 6):
        batch = [(rng.choice([None, *range(8)]), run) for _ in range(4)]
        deleted_key = rng.randrange(8)
        affected_keys = {deleted_key, *(key for key, _ in batch)} - {None}
        expected = [row for row in expected if row[0] not in affected_keys] + batch
        table = warehouse.reopened().table(Layer.RAW, "runs")
        deletes_df = create_small_df(spark, [(deleted_key,)], "k int")
        table.merge(create_small_df(spark, batch, "k int, run int"), "k", deletes_df)
        assert_rows(spark.table(table.name), expected)
    assert_rows(table.fold(), expected)
    assert table.recent() is None


def test_failed_merge_preserves_existing_rows(spark, table):
    table.replace(spark.range(3), "id")
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), id) id"),
            "id",
        )
    assert_rows(spark.table(table.name), [(0,), (1,), (2,)])


def test_change_feed_is_idempotent_on_retry(spark, warehouse, monkeypatch):
    def merge_and_read_feed(day, *rows):
        merges.upsert_raw(
            warehouse.table(Layer.RAW, "accounts"), create_raw_df(spark, ACCOUNT, *rows)
        )
        feed.merge_with_feed(warehouse.reopened(), ACCOUNT, january(day).date())
        return feed.read_change_feed(warehouse, ACCOUNT).drop("run_date", "sf_object")

    merge_and_read_feed(
        3, raw_row("same", 2), raw_row("edited", 1, phone="1"), raw_row("deleted", 1)
    )
    rows = [
        raw_row("same", 2, 4),
        raw_row("edited", 3, 4, name="A"),
        raw_row("new", 3, 4),
    ]
    rows += [
        raw_row("deleted", 3, 4, isdeleted="y"),
        raw_row("late", 1, 4),
        raw_row(None, 3, 4),
    ]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(feed, "merge_by_key", None)
        merge_and_read_feed(5, *rows)
    expected = [
        (
            "edited",
            "update",
            "account_name,phone,systemmodstamp",
            january(1),
            january(3),
        ),
        ("new", "insert", None, None, january(3)),
    ]
    assert_rows(merge_and_read_feed(5), expected)
    assert_rows(merge_and_read_feed(5), expected)


def test_change_feed_matches_row_by_row_replay(spark, sample):
    expected = []
    for entity in ENTITIES:
        staged_rows = run_sql(
            sample, build_expected_sql(entity.staging_model)
        ).to_pylist()
        staged_rows = [row for row in staged_rows if row[entity.key] is not None]
        staged_rows.sort(key=lambda row: row["systemmodstamp"] or utc("1900-01-01"))
        state = {}
        for day in (28, 29, 30, 31):
            extracted_rows = [
                row for row in staged_rows if row["extracted_at"] < january(day)
            ]
            sorted_rows = sorted(extracted_rows, key=lambda row: row["extracted_at"])
            latest_extracted_at = {
                row[entity.key]: row["extracted_at"] for row in sorted_rows
            }
            watermark = max(
                filter(None, (r["systemmodstamp"] for r in state.values())),
                default=None,
            )
            upserts = {
                row[entity.key]: row
                for row in extracted_rows
                if row["extracted_at"] == latest_extracted_at[row[entity.key]]
                and not row["is_deleted"]
                if watermark is None
                or row["systemmodstamp"]
                and row["systemmodstamp"] >= watermark
            }
            for key, row in upserts.items() if state else ():
                feed_key = (january(day).date(), entity.source_object, key)
                modstamp = row["systemmodstamp"]
                if (old_row := state.get(key)) is None:
                    expected.append((*feed_key, "insert", None, None, modstamp))
                elif changed_columns := sorted(
                    c for c in entity.state_columns[:-1] if old_row[c] != row[c]
                ):
                    modstamps = old_row["systemmodstamp"], modstamp
                    expected.append(
                        (*feed_key, "update", ",".join(changed_columns), *modstamps)
                    )
            state |= upserts
    assert {row[3] for row in expected} == {"insert", "update"}
    assert_rows(queries.merge_change_feed(spark, sample), expected)


@pytest.mark.usefixtures("as_if_large")
def test_raw_table_stays_bucketed_until_hot_key_appears(spark, warehouse, table):
    def upsert_and_check_bucketed(ids: list[str | None], run: int) -> bool:
        batch_df = create_small_df(
            spark, [(record_id, run) for record_id in ids], "id string, run int"
        )
        result_df = merges.upsert_raw(table, batch_df)
        return "Exchange" not in get_physical_plan(result_df.groupBy("id").count())

    warehouse.buckets = 4
    assert upsert_and_check_bucketed([*map(str, range(100)), None], run=1)
    assert upsert_and_check_bucketed(["1", "1", None], run=2)
    assert not upsert_and_check_bucketed(["2"] * 100, run=3)
    assert_rows(table.read().groupBy("run").count(), [(1, 99), (2, 3), (3, 100)])


@pytest.mark.usefixtures("as_if_large")
def test_backlog_upserts_into_initial_extract_without_reshuffling_it(spark, tmp_path):
    initial_rows = [
        raw_row(str(n), name=sha256(b"%d" % n).hexdigest()) for n in range(5_000)
    ]
    archive_dir = write_archive(
        tmp_path, landed_opportunities=[*initial_rows, raw_row("1", pulled=3)]
    )
    raw_df = queries.raw_upsert(spark, archive_dir)
    assert_rows(
        raw_df.groupBy("extracted_at").count(), [(january(2), 4_999), (january(3), 1)]
    )
    assert "Exchange" not in get_physical_plan(raw_df)
