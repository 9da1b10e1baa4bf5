"""Test the warehouse CLI, running each command as a separate invocation."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

import pytest

from dealhouse.analytics.dashboard import REPORTS
from dealhouse.cli import main
from dealhouse.entities import ACCOUNT, OPPORTUNITY
from dealhouse.models.catalog import FACT, load_stored_models
from dealhouse.session import settings
from dealhouse.sources.archive import Archive
from dealhouse.sources.database import URL_SETTING, Database
from dealhouse.storage.warehouse import Layer, Warehouse
from dealhouse.streaming import jobs
from dealhouse.streaming.jobs import LOAD_MONITOR
from tests.helpers import create_raw_df, raw_row


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def run(spark, folder, data_dir):
    """Return a command runner for a warehouse that has been restored, loaded and refreshed."""

    def run_command(name: str, *args: str) -> int:
        # A unique prefix simulates a new process, with no catalog entries from earlier commands.
        common_args = ["--prefix", f"run_{uuid4().hex}_", "--at", "2024-01-31"]
        return main([name, folder, *args, *common_args], spark)

    archive = str(data_dir / "sf0.001")
    assert run_command("restore", archive) == 0
    assert run_command("extract", archive) == 0
    assert run_command("refresh") == 1
    assert run_command("refresh", "--quarantine") == 0
    return run_command


def _get_stored_models(spark, folder):
    return load_stored_models(Warehouse(spark, folder, f"run_{uuid4().hex}_"))


def test_refresh_is_skipped_until_marker_is_cleared(run, capsys):
    assert run("refresh") == run("clear-marker") == run("refresh", "--quarantine") == 0
    assert [line.split(";")[0] for line in capsys.readouterr().out.splitlines()] == [
        "skipped",
        "succeeded",
    ]


def test_restore_rejects_non_empty_warehouse(run, sample):
    assert run("restore", sample) == 1


def test_check_fails_only_on_error_severity(run):
    assert run("check", "warn", "info", "marts") == 0
    assert run("check", "staging") == 1


def test_writes_report_and_exports_model(spark, run, folder, tmp_path):
    database = Database.of_session(spark)
    with settings(spark, {URL_SETTING: database.url}):
        assert run("export", FACT) == 0
    assert run("report", "headline", "--output", str(tmp_path / "out")) == 0
    reported_count = spark.read.parquet(str(tmp_path / "out")).first().opportunity_count
    assert (
        reported_count
        == database.read(spark, FACT).count()
        == _get_stored_models(spark, folder)(FACT).count()
    )


@pytest.mark.usefixtures("run")
@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_the_published_models(spark, folder, name):
    assert REPORTS[name](_get_stored_models(spark, folder), date(2024, 1, 31)).collect()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("fact", FACT),
        ("current-accounts", "current_accounts"),
        ("load-monitor", LOAD_MONITOR),
    ],
)
def test_stream_processes_available_data_exactly_once(
    spark, warehouse, tmp_path, name, table
):
    for entity in (ACCOUNT, OPPORTUNITY):
        create_raw_df(spark, entity, raw_row("x")).write.parquet(
            str(tmp_path / entity.table)
        )
    command = [
        "stream",
        warehouse.root,
        name,
        str(tmp_path),
        "--prefix",
        warehouse.prefix,
    ]
    assert main(command, spark) == 0
    (row,) = spark.table(warehouse.name_of(Layer.STREAMED, table)).collect()
    assert main(command, spark) == 0
    assert spark.table(warehouse.name_of(Layer.STREAMED, table)).collect() == [row]


def test_pruned_snapshot_partitions_are_listed_as_unused(run, capsys):
    assert run("thin-history") == 0
    dropped_date = capsys.readouterr().out.split()[1]
    assert run("unused-folders") == 0
    assert f"snapshot_date={dropped_date}" in capsys.readouterr().out


def test_ingests_pages_and_deduplicates_versions_within_horizon(
    spark, warehouse, tmp_path, data_dir
):
    Archive(spark, str(data_dir / "sf0.001")).table("api_pages").write.parquet(
        f"{tmp_path}/pages"
    )
    create_raw_df(spark, ACCOUNT, raw_row("x"), raw_row("x")).write.parquet(
        f"{tmp_path}/accounts"
    )
    for name in ("ingest-accounts", "versions-of-accounts"):
        command = ["stream", warehouse.root, name, str(tmp_path), "--horizon-days", "7"]
        assert main(command, spark) == 0
    assert jobs.read_ingested_records(warehouse, ACCOUNT).count() > 0
    assert (
        jobs.read_appended_versions(warehouse, ACCOUNT, "account_id string").count()
        == 1
    )


def test_merge_and_compaction_keep_one_row_per_account(spark, run, folder):
    assert run("merge", "--fold-share", "inf") == run("fold") == 0
    accounts_df = _get_stored_models(spark, folder)(ACCOUNT.current_model)
    assert accounts_df.count() == accounts_df.select(ACCOUNT.key).distinct().count() > 0
