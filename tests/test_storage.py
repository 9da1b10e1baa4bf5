"""Tests that tables publish atomically, persist across runs and never delete files they don't own."""

from __future__ import annotations

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from dealhouse.session import run_concurrently, create_small_df
from dealhouse.storage.files import Files
from dealhouse.storage.progress import watermarks_table
from dealhouse.storage.scratch import held, materialize, get_checkpoint_dir
from dealhouse.storage.warehouse import Layer, Warehouse
from tests.helpers import assert_rows, january, local_path, get_physical_plan

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def _get_input_dirs(df) -> set:
    return {local_path(file).parent for file in df.inputFiles()}


def _get_daily_table(warehouse):
    return warehouse.daily_table(Layer.MARTS, "days", "day")


def _make_daily_df(spark, *rows):
    return create_small_df(spark, rows, "value string, day date")


def test_table_can_be_replaced_by_rows_derived_from_it(spark, warehouse):
    table = warehouse.table(Layer.MARTS, "numbers")
    original_df = table.replace(spark.range(2))
    table.replace(original_df.selectExpr("id + 10 AS id"))
    assert_rows(spark.table(table.name), [(10,), (11,)])
    assert_rows(original_df, [(0,), (1,)])


def test_partial_write_is_not_visible_to_readers(spark, warehouse):
    table = warehouse.table(Layer.MARTS, "numbers")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(99).selectExpr(
                "if(id = 98, raise_error('disk full'), id) AS id"
            )
        )
    assert_rows(spark.table(table.name), [(0,)])
    assert_rows(warehouse.reopened().table(Layer.MARTS, "numbers").read(), [(0,)])


def test_warehouse_can_be_opened_from_copied_root_dir(spark, warehouse, tmp_path):
    warehouse.table(Layer.RAW, "numbers").replace(spark.range(1))
    _get_daily_table(warehouse).replace_days(
        _make_daily_df(spark, ("old", MONDAY), ("old", TUESDAY))
    )
    _get_daily_table(warehouse).replace_days(_make_daily_df(spark, ("new", TUESDAY)))
    copied_root = shutil.copytree(local_path(warehouse.root), tmp_path / "it's a copy")

    copied_warehouse = Warehouse(
        spark, str(copied_root), prefix=f"copy_{warehouse.prefix}"
    )
    assert_rows(
        _get_daily_table(copied_warehouse).read(), [("old", MONDAY), ("new", TUESDAY)]
    )
    assert all(
        "copy" in file
        for file in copied_warehouse.table(Layer.RAW, "numbers").read().inputFiles()
    )


def test_daily_table_supports_partition_overwrite_and_pruning(spark, warehouse):
    table = _get_daily_table(warehouse)
    files_before = table.replace_days(
        _make_daily_df(spark, ("old", MONDAY), ("old", TUESDAY))
    ).inputFiles()
    files_after = table.replace_days(
        _make_daily_df(spark, ("new", TUESDAY))
    ).inputFiles()
    assert set(files_before) & set(files_after) == {
        file for file in files_before if str(MONDAY) in file
    }
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        table.read().filter(F.col("day") == MONDAY)
    )


def test_run_deletes_own_dirs_and_lists_unused_dirs_from_earlier_runs(spark, warehouse):
    written_df = _get_daily_table(warehouse).replace_days(
        _make_daily_df(spark, ("a", MONDAY), ("b", TUESDAY))
    )
    monday_dir, tuesday_dir = sorted(_get_input_dirs(written_df))

    _get_daily_table(warehouse.reopened()).drop_days([MONDAY])
    assert monday_dir.exists()
    assert [local_path(path) for path in warehouse.unused_folders()] == [monday_dir]
    assert_rows(_get_daily_table(warehouse).read(), [("b", TUESDAY)])

    _get_daily_table(warehouse).drop_days([TUESDAY])
    assert not tuesday_dir.exists()


def test_run_retains_last_two_table_versions_and_external_data(
    spark, warehouse, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    table = warehouse.table(Layer.RAW, "numbers")
    assert table.adopt(str(tmp_path / "theirs"), "id bigint").count() == 3
    version_dirs = [
        _get_input_dirs(table.replace(spark.range(n + 1))).pop() for n in range(4)
    ]
    assert [path.exists() for path in version_dirs] == [False, False, True, True]
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 3


def test_discard_does_not_delete_unowned_dirs(spark, tmp_path):
    assert not Files(spark).discard(str(tmp_path))
    assert tmp_path.exists()


def test_catalog_name_conflict_raises_and_preserves_existing_table(
    spark, warehouse, tmp_path
):
    existing_table = warehouse.table(Layer.MARTS, "numbers")
    existing_table.replace(spark.range(1))
    other_warehouse = Warehouse(spark, str(tmp_path), warehouse.prefix)
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        other_warehouse.table(Layer.MARTS, "numbers").replace(spark.range(5))
    assert spark.table(existing_table.name).count() == 1


def test_watermarks_are_tracked_per_name_under_concurrent_loads(spark, warehouse):
    def put_watermark(day: int) -> None:
        watermarks_table(warehouse).put(str(day), january(day), january(9))

    watermarks = watermarks_table(warehouse)
    assert watermarks.get("1") is None
    run_concurrently(spark, put_watermark, [1, 2, 3])
    watermarks.put("2", january(20), january(21))
    watermarks.clear("3")
    assert watermarks.get("2") == january(20)
    assert_rows(
        watermarks.table.read(),
        [("1", january(1), january(9)), ("2", january(20), january(21))],
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (output_dir,) = _get_input_dirs(materialize(spark.range(3)))
    assert output_dir.parent == local_path(get_checkpoint_dir(spark))
    with held(spark.range(3), top=F.max("id")) as (df, metrics):
        (output_dir,) = _get_input_dirs(df)
        assert metrics == {"top": 2}
    assert not output_dir.exists()


def test_interleaved_writers_do_not_lose_watermark_updates(warehouse, monkeypatch):
    writer, other_writer = (watermarks_table(warehouse.reopened()) for _ in range(2))
    other_writer.put("Account", january(1), january(1))
    original_write = writer.table._write
    pending = [january(9)]

    def write_with_concurrent_update(df):
        if pending:
            other_writer.put("Account", pending.pop(), january(9))
        return original_write(df)

    monkeypatch.setattr(writer.table, "_write", write_with_concurrent_update)
    writer.put("Contact", january(5), january(9))
    assert writer.get_all(["Account", "Contact"]) == {
        "Account": january(9),
        "Contact": january(5),
    }
