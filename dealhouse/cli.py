"""The commands that a scheduler or an operator runs. Each exits with 1 if its job failed."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from dealhouse.analytics.dashboard import REPORTS
from dealhouse.entities import ENTITIES, OPPORTUNITY
from dealhouse.functions.instants import to_utc_date
from dealhouse.models.catalog import LAYERS, load_stored_models
from dealhouse.plans import feed, history, restore
from dealhouse.plans.extraction import Extraction, ExtractionError
from dealhouse.plans.refresh import MAIN_JOB, Outcome, Refresh
from dealhouse.quality.suite import run_checks, select_checks
from dealhouse.session import build_session, run_concurrently
from dealhouse.sources.archive import Archive
from dealhouse.sources.database import URL_SETTING, Database
from dealhouse.sources.fields import make_run_id
from dealhouse.sources.pages import PageSource, read_page_files
from dealhouse.storage.progress import markers_table, watermarks_table
from dealhouse.storage.tables import COMPACTION_THRESHOLD
from dealhouse.storage.warehouse import Layer, Warehouse
from dealhouse.streaming.inbox import STREAMS, Inbox
from dealhouse.streaming.replay import run_available_now


def _restore(warehouse: Warehouse, args: Namespace) -> bool:
    """Start a warehouse from an archive's pulls, history, watermarks and markers."""
    # The watermarks come last, so a restore that died can be repeated and a finished one cannot.
    if watermarks_table(warehouse).table.exists():
        print("failed: the warehouse is already in use")
        return False
    archive = Archive(warehouse.spark, args.archive)
    restore.upsert_extracts(archive, warehouse, end=args.at)
    restore.restore_history(archive, warehouse)
    history.deduplicate_snapshots(warehouse)
    restore.restore_markers(archive, warehouse)
    restore.restore_watermarks(archive, warehouse)
    return True


def _extract(warehouse: Warehouse, args: Namespace) -> bool:
    """Load the changed records into the raw tables and advance the watermarks."""
    source = Archive(warehouse.spark, args.archive).source()
    if args.page_files:
        source = PageSource(
            read_page_files(warehouse.spark, args.page_files), source.describes
        )
    entities = [
        e for e in ENTITIES if not args.object or e.source_object in args.object
    ]
    job = Extraction(source, warehouse, args.at, args.run_id or make_run_id(args.at))
    try:
        loads = job.run(entities)
    except ExtractionError as error:
        print(f"failed: {error}")
        loads = error.loads
    for load in loads:
        print(
            f"{load.entity.source_object}: {load.batch_rows} rows loaded,"
            f" {load.unreadable_pages} pages set aside, watermark {load.new_watermark}"
        )
    return len(loads) == len(entities)


def _refresh(warehouse: Warehouse, args: Namespace) -> bool:
    """Build and check the models, if anything was loaded since the last refresh."""
    result = Refresh(
        warehouse,
        args.at,
        job=args.job,
        full=args.full,
        quarantine=args.quarantine,
        enforce=not args.report_only,
        lookback=timedelta(minutes=args.lookback_minutes),
        apply_deletes=args.apply_deletes,
    ).run(force=args.force)
    where = f" in the {result.failed_layer} layer" if result.failed_layer else ""
    print(f"{result.outcome}{where}; marker {result.marker}")
    return result.outcome is not Outcome.FAILED


def _merge(warehouse: Warehouse, args: Namespace) -> bool:
    """Merge raw changes into current state, and publish what was inserted or updated."""
    merge = partial(feed.merge_with_feed, warehouse, run_date=to_utc_date(args.at))
    run_concurrently(warehouse.spark, merge, ENTITIES)
    return True


def _fold(warehouse: Warehouse, _: Namespace) -> bool:
    """Rewrite the raw and current-state tables with their recent rows worked in."""
    for entity in ENTITIES:
        for layer, name in (
            (Layer.RAW, entity.table),
            (Layer.INTERMEDIATE, entity.current_model),
        ):
            if (table := warehouse.table(layer, name)).exists():
                table.fold()
    return True


def _check(warehouse: Warehouse, args: Namespace) -> bool:
    """Run checks on the published models."""
    report = run_checks(
        warehouse.spark,
        load_stored_models(warehouse),
        args.at,
        select_checks(*args.tags),
    )
    report.to_frame(warehouse.spark).show(len(report.failures), truncate=False)
    return report.passed


def _report(warehouse: Warehouse, args: Namespace) -> bool:
    """Show the first rows of a sales report, or write all of it."""
    rows = REPORTS[args.name](load_stored_models(warehouse), to_utc_date(args.at))
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)
    return True


def _stream(warehouse: Warehouse, args: Namespace) -> bool:
    """Run a streaming job on the files that arrive in an inbox."""
    horizon = timedelta(days=args.horizon_days) if args.horizon_days else None
    job = STREAMS[args.name](Inbox(warehouse.spark, args.inbox, horizon), warehouse)
    if args.every:
        job.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(job)
    return True


def _export(warehouse: Warehouse, args: Namespace) -> bool:
    """Replace a table of a relational database with a model or a raw table."""
    database = Database(
        warehouse.spark.conf.get(URL_SETTING), connections=args.connections
    )
    database.replace(
        args.table or args.model, load_stored_models(warehouse)(args.model)
    )
    return True


def _backfill(warehouse: Warehouse, args: Namespace) -> bool:
    """Rebuild the deal history from an archive's pulls."""
    history.backfill(
        warehouse, Archive(warehouse.spark, args.archive).landed(OPPORTUNITY)
    )
    return True


def _thin_history(warehouse: Warehouse, args: Namespace) -> bool:
    """Keep the recent days of the history and one day of each earlier week."""
    for day in history.apply_retention(warehouse, timedelta(days=args.keep_days)):
        print(f"dropped {day}")
    return True


def _clear_marker(warehouse: Warehouse, args: Namespace) -> bool:
    """Make the next refresh run even if nothing has been loaded."""
    markers_table(warehouse).clear(args.job)
    return True


def _unused_folders(warehouse: Warehouse, _: Namespace) -> bool:
    """List the data folders that no table uses any more."""
    for folder in warehouse.unused_folders():
        print(folder)
    return True


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dealhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[Warehouse, Namespace], bool]) -> Callable[..., object]:
        name = run.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        own.add_argument("warehouse", help="the folder of the warehouse")
        own.add_argument(
            "--prefix", default="", help="the start of its namespaces' names"
        )
        own.add_argument(
            "--buckets", type=int, default=0, help="buckets of merged tables"
        )
        own.add_argument(
            "--fold-share",
            type=float,
            default=COMPACTION_THRESHOLD,
            help="inf leaves rewriting to fold",
        )
        own.add_argument(
            "--at", type=_moment, default=datetime.now(UTC), help="the run time"
        )
        return own.add_argument

    archive = "the folder of the archive"
    command(_restore)("archive", help=archive)

    option = command(_extract)
    option("archive", help="the folder with api_pages and object_describes")
    option("--page-files", help="a folder of JSON files to read the pages from instead")
    option("--object", action="append", choices=[e.source_object for e in ENTITIES])
    option("--run-id", help="the id to stamp on the rows")

    option = command(_refresh)
    option("--job", default=MAIN_JOB, help="whose marker to use")
    option("--force", action="store_true", help="run even if nothing has been loaded")
    option(
        "--full", action="store_true", help="rebuild current state instead of merging"
    )
    option(
        "--quarantine",
        action="store_true",
        help="set rows aside that would fail a check",
    )
    option(
        "--report-only", action="store_true", help="carry on when an error check fails"
    )
    option(
        "--apply-deletes",
        action="store_true",
        help="remove deleted records when merging",
    )
    option(
        "--lookback-minutes",
        type=int,
        default=0,
        help="also merge rows that are this late",
    )

    command(_merge)
    command(_fold)
    command(_check)(
        "tags", nargs="*", help="severities, layers, models or names of checks"
    )

    option = command(_report)
    option("name", choices=REPORTS)
    option("--output", help="a new folder to write the report to")

    option = command(_stream)
    option("name", choices=STREAMS)
    option(
        "inbox",
        help="a folder with a subfolder of Parquet files for each object, and pages",
    )
    option(
        "--horizon-days",
        type=float,
        help="forget versions that were delivered so long ago",
    )
    option(
        "--every",
        help="keep running at an interval such as '5 minutes', instead of once",
    )

    option = command(_export)
    option("model", choices=[*LAYERS, *(entity.table for entity in ENTITIES)])
    option("--table", help=f"its name in the database of {URL_SETTING}")
    option("--connections", type=int, default=8)

    command(_backfill)("archive", help=archive)
    command(_thin_history)("--keep-days", type=int, default=7)
    command(_clear_marker)("--job", default=MAIN_JOB)
    command(_unused_folders)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealhouse").setLevel(logging.INFO)
    spark = spark or build_session()
    warehouse = Warehouse(
        spark, args.warehouse, args.prefix, args.buckets, args.fold_share
    )
    return 0 if args.run(warehouse, args) else 1
