"""Tests for extraction bounds, watermarks, empty loads and failures, using synthetic records."""

from __future__ import annotations

import json

import pytest

from dealhouse.entities import ACCOUNT, CONTACT, ENTITIES
from dealhouse.operators.increments import (
    get_extract_lower_bound,
    compute_next_watermark,
)
from dealhouse.plans import extraction
from dealhouse.plans.extraction import (
    Extraction,
    ExtractionError,
    unreadable_pages_table,
)
from dealhouse.session import create_small_df
from dealhouse.sources.archive import SCHEMAS
from dealhouse.sources.pages import PAGE_SCHEMA, PageSource
from dealhouse.storage.progress import watermarks_table
from dealhouse.storage.warehouse import Layer
from tests.helpers import assert_rows, january, utc

NOW = january(31)


def _make_page(**modstamps_by_id: str | None) -> str:
    return json.dumps(
        {
            "records": [
                {"Id": k, "SystemModstamp": v} for k, v in modstamps_by_id.items()
            ]
        }
    )


def _make_source(spark, *bodies: str, described=ENTITIES) -> PageSource:
    """Build a source that returns the same pages for every object."""
    pages = [
        (entity.source_object, NOW, body) for entity in ENTITIES for body in bodies
    ]
    describe_rows = [
        (e.source_object, [{"name": name} for name in e.fields]) for e in described
    ]
    return PageSource(
        create_small_df(
            spark, [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA
        ),
        create_small_df(spark, describe_rows, SCHEMAS["object_describes"]),
    )


def _raw_table(warehouse, entity=ACCOUNT):
    return warehouse.table(Layer.RAW, entity.table)


def test_lower_bound_is_watermark_minus_overlap_truncated_to_seconds():
    assert get_extract_lower_bound(utc("2024-01-05 12:00:00.9")) == utc(
        "2024-01-05 11:50"
    )
    assert get_extract_lower_bound(None) is None


@pytest.mark.parametrize(
    ("newest", "old", "monotonic", "expected"),
    [
        (None, None, False, NOW),
        (None, january(5), False, january(5)),
        (january(6), january(5), False, january(6)),
        (january(4), january(5), False, january(4)),
        (january(4), january(5), True, january(5)),
    ],
)
def test_compute_next_watermark(newest, old, monotonic, expected):
    assert compute_next_watermark(newest, old, NOW, monotonic) == expected


def test_load_extracts_records_modified_strictly_after_lower_bound(spark, warehouse):
    watermarks_table(warehouse).put("Account", utc("2024-01-05 00:10:00.9"), january(6))
    page = _make_page(
        on="2024-01-05T00:00:00Z",
        after="2024-01-05T00:00:00.5Z",
        western="2024-01-04T13:00:00-1200",
        undated=None,
    )
    (load,) = Extraction(_make_source(spark, page), warehouse, NOW, "nightly").run(
        [ACCOUNT]
    )
    assert_rows(
        _raw_table(warehouse).read().select("id", "extracted_at", "dag_run_id"),
        [("after", NOW, "nightly"), ("western", NOW, "nightly")],
    )
    assert load.new_watermark == utc("2024-01-05 01:00")
    assert_rows(
        watermarks_table(warehouse).table.read(), [("Account", load.new_watermark, NOW)]
    )


def test_empty_load_creates_missing_table_and_leaves_existing_table_unchanged(
    spark, warehouse
):
    def load_and_list_files(body: str) -> list[str]:
        Extraction(_make_source(spark, body), warehouse, NOW, "run").run([ACCOUNT])
        return _raw_table(warehouse).read().inputFiles()

    load_and_list_files(_make_page())
    assert _raw_table(warehouse).read().columns == [
        *ACCOUNT.raw_columns,
        "extracted_at",
        "dag_run_id",
    ]
    assert watermarks_table(warehouse).get("Account") == NOW
    assert load_and_list_files(
        _make_page(a="2024-02-01T00:00:00Z")
    ) == load_and_list_files(_make_page())
    assert watermarks_table(warehouse).get("Account") == utc("2024-02-01")


def test_malformed_pages_are_quarantined_once_across_reruns(spark, warehouse):
    truncated_page = _make_page(a="2024-01-05T00:00:00Z")[:-2]
    for _ in range(2):
        (load,) = Extraction(
            _make_source(spark, truncated_page), warehouse, NOW, "run"
        ).run([ACCOUNT])
    assert (load.unreadable_pages, load.batch_rows) == (1, 0)
    assert_rows(
        unreadable_pages_table(warehouse, ACCOUNT).read().select("body"),
        [(truncated_page,)],
    )


def test_failed_object_writes_nothing_and_does_not_block_other_objects(
    spark, warehouse
):
    source = _make_source(
        spark, _make_page(a="2024-01-05T00:00:00Z"), described=[CONTACT]
    )
    with pytest.raises(ExtractionError, match="Account does not offer Id") as exc_info:
        Extraction(source, warehouse, NOW, "run").run([ACCOUNT, CONTACT])
    assert [load.entity for load in exc_info.value.loads] == [CONTACT]
    assert not _raw_table(warehouse).exists()
    assert_rows(
        watermarks_table(warehouse).table.read(), [("Contact", january(5), NOW)]
    )


def test_watermark_does_not_advance_when_write_fails(spark, warehouse, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    watermarks_table(warehouse).put("Account", january(1), january(1))
    monkeypatch.setattr(extraction, "upsert_raw", raise_disk_full)
    job = Extraction(
        _make_source(spark, _make_page(a="2024-01-05T00:00:00Z")), warehouse, NOW, "run"
    )
    with pytest.raises(ExtractionError, match="disk full"):
        job.run([ACCOUNT])
    assert watermarks_table(warehouse).get("Account") == january(1)
