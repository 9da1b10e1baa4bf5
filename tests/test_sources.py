"""Tests for API page, table and database sources. The records and malformed pages are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from dealhouse.entities import ACCOUNT, OPPORTUNITY
from dealhouse.session import settings, create_small_df
from dealhouse.sources import pages, queries
from dealhouse.sources.archive import Archive
from dealhouse.sources.database import URL_SETTING, Database
from dealhouse.sources.fields import MissingFieldError, select_fields
from dealhouse.sources.tables import TableSource
from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_rows, january, get_physical_plan, collect_tuples, utc


def _parse_records(body: str | None) -> list[dict] | None:
    try:
        records = json.loads(body)["records"]
    except (TypeError, ValueError, KeyError):
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return records if is_valid else None


def test_select_fields_keeps_configured_order_and_is_case_sensitive(caplog):
    fields = select_fields(
        OPPORTUNITY, {"SystemModstamp", "amount", "Name", "Id", "Extra__c"}
    )
    assert fields.selected == ("Id", "Name", "SystemModstamp")
    assert fields.skipped[:3] == ("AccountId", "StageName", "Amount")
    assert "Opportunity: not on offer: AccountId, StageName, Amount" in caplog.text


def test_entity_requires_id_and_systemmodstamp():
    with pytest.raises(
        MissingFieldError, match="Opportunity does not offer SystemModstamp"
    ):
        select_fields(OPPORTUNITY, {"Id", "Name"})
    with pytest.raises(ValueError, match="Account must curate Id"):
        replace(ACCOUNT, fields=ACCOUNT.fields[1:])


def test_page_readable_flag_matches_strict_json_parser(spark, awkward):
    index_df = pages.build_record_index(Archive(spark, awkward).table("api_pages"))
    source_pages = generate_edge_case_tables()["api_pages"]
    assert_rows(
        index_df.filter("NOT readable").select("page_id", "unreadable_page.body"),
        [
            (page["page_id"], page["body"])
            for page in source_pages
            if _parse_records(page["body"]) is None
        ],
    )


def test_nested_values_round_trip_through_json(spark, awkward):
    actual = {
        (page_id, position, name): (sf_object, record_id, size, json.loads(json_text))
        for page_id, position, name, sf_object, record_id, size, json_text in collect_tuples(
            queries.nested_to_json(spark, awkward)
        )
    }
    assert actual == {
        (page["page_id"], position, name): (
            page["sf_object"],
            record.get("Id"),
            len(value),
            value,
        )
        for page in generate_edge_case_tables()["api_pages"]
        for position, record in enumerate(_parse_records(page["body"]) or [], start=1)
        for name, value in record.items()
        if isinstance(value, dict | list) and name != "attributes"
    }


def test_pages_round_trip_through_files(spark, awkward, tmp_path):
    source_df = Archive(spark, awkward).table("api_pages")
    pages.write_page_files(source_df, str(tmp_path / "pages"))
    reloaded_df = pages.read_page_files(spark, str(tmp_path / "pages"))
    assert_rows(reloaded_df.select(source_df.columns), collect_tuples(source_df))


def test_filtered_extract_parses_each_page_once(spark, sample):
    extracted_df = (
        Archive(spark, sample).source().pull(ACCOUNT, ACCOUNT.fields, january(5))
    )
    plan = get_physical_plan(extracted_df.filter("unreadable_page IS NULL"))
    assert plan.count("from_json(") == 1
    assert "EqualTo(sf_object,Account)" in plan


def test_database_source_pushes_down_watermark_filter(spark):
    database = Database.of_session(spark)
    rows = [("old", january(1), 1.0), ("new", utc("2024-01-03 00:00:00.000001"), 3.5e8)]
    schema = "Id string, SystemModstamp timestamp, AnnualRevenue double"
    database.replace("replica", create_small_df(spark, rows, schema))
    source = TableSource({"Account": database.read(spark, "replica")})

    fields = select_fields(ACCOUNT, source.offered_fields(ACCOUNT)).selected
    extracted_df = source.pull(ACCOUNT, fields, january(1))
    assert "*GreaterThan(SystemModstamp" in get_physical_plan(extracted_df)
    assert_rows(
        extracted_df.select("id", "systemmodstamp", "annualrevenue", "name"),
        [("new", "2024-01-03T00:00:00.000001Z", "350000000", None)],
    )


def test_task_retry_leaves_no_duplicates_in_database(spark, monkeypatch):
    original_save = DataFrameWriter.save
    save_calls = []

    def save_twice_on_first_call(writer):
        save_calls.append(original_save(writer))
        if len(save_calls) == 1:
            original_save(writer.mode("append"))

    database = Database.of_session(spark)
    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    database.replace("numbers", spark.range(3))
    assert_rows(database.read(spark, "numbers"), [(0,), (1,), (2,)])


def test_database_uses_session_url_and_omits_password_from_repr(spark):
    # The host and password are dummy values.
    url = "jdbc:postgresql://db.example/crm?password=made-up"
    with settings(spark, {URL_SETTING: url}):
        database = Database.of_session(spark)
    assert database.url == url
    assert "made-up" not in repr(database)


def test_failed_export_preserves_existing_rows_and_columns(spark):
    database = Database.of_session(spark)
    database.replace("numbers", spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        database.replace("numbers", failing_df)
    stored_df = spark.read.jdbc(database.url, "numbers")
    assert stored_df.columns == ["id"]
    assert_rows(stored_df, [(0,), (1,)])


def test_upsert_compares_keys_exactly_and_drops_staging_table(spark):
    database = Database.of_session(spark)
    schema = "id string, run int"
    database.replace(
        "runs",
        create_small_df(spark, [("a", 1), ("a ", 1), ("A", 1), (None, 1)], schema),
    )
    batch = [("a", 2), ("a", 2), (None, 2)]
    database.upsert("runs", create_small_df(spark, batch, schema), "id")
    assert_rows(database.read(spark, "runs"), [("a ", 1), ("A", 1), (None, 1), *batch])
    with pytest.raises(Exception, match="does not exist"):
        database.count(spark, "runs_staging")
