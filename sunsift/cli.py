"""The command line. Each command runs one job or query on a store."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from sunsift.dashboard import screens
from sunsift.dashboard.pages import filter_issues
from sunsift.functions.channels import CURRENT, VOLTAGE
from sunsift.operators.checks import CHECKS, ERROR, WARNING
from sunsift.operators.date_layouts import DateRules
from sunsift.plans import (
    aliases,
    daily_load,
    derived_tables,
    design_load,
    processing,
    removal,
    replay,
    settings,
    setup,
)
from sunsift.plans.uploads import (
    AUTOMATION,
    DAILY_FILE,
    DESIGN_FILE,
    FAILED,
    Delivery,
    register_files,
)
from sunsift.queries.catalog import QUERIES
from sunsift.schemas import DATE_DETECTION_TYPES, ISSUES, STAGING, UPLOADS
from sunsift.session import build_session
from sunsift.sources import issue_export
from sunsift.sources.csv_files import read_csv_files
from sunsift.sources.store import ConcurrentChangeError, MissingTableError, Store
from sunsift.sources.workbooks import DESIGN_SHEET, read_workbooks
from sunsift.streaming import aggregates, alerts, validation
from sunsift.streaming.drop_folder import watch_drop_folder
from sunsift.streaming.runner import read_parquet_stream
from sunsift.workspace import temporary_scratch

MAX_DISPLAY_ROWS = 50

_Command = Callable[[Store, Namespace], int | None]

_STREAMS = {
    "issues": (STAGING, validation.append_issues),
    "validated": (STAGING, validation.keep_validated_current),
    "monitoring": (STAGING, aggregates.keep_monitoring_current),
    "alerts": (STAGING, alerts.keep_alerts_current),
    "inverter-status": (STAGING, aggregates.keep_inverter_status),
    "issue-counts": (ISSUES, aggregates.keep_issue_counts),
}
_REBUILDS = {
    "monitoring": derived_tables.rebuild_monitoring,
    "site-health": derived_tables.rebuild_site_health,
}
_ALIAS_SETTERS = {
    "site": settings.set_site_aliases,
    "inverter": settings.set_inverter_aliases,
}
_USER_FACING_ERRORS = (
    AnalysisException,
    ConcurrentChangeError,
    FileNotFoundError,
    MissingTableError,
    ValueError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if it, or any file that it loads, has failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sunsift").setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            return args.command(Store(spark, args.store), args) or 0
    except _USER_FACING_ERRORS as error:
        print(f"sunsift: {error}", file=sys.stderr)
        return 1


def set_up(store: Store, args: Namespace) -> None:
    """Create the missing tables and default rules."""
    print(f"Default rules added: {', '.join(setup.initialize_store(store)) or 'none'}")


def load_design(store: Store, args: Namespace) -> int:
    """Load plant design files into the site master and the rulebook."""
    delivery = _register_uploads(store, args, DESIGN_FILE, DESIGN_SHEET)
    design_load.load_design(store, delivery)
    return _report_files(store, delivery, args)


def load_daily(store: Store, args: Namespace) -> int:
    """Load daily files into staging, history and string monitoring."""
    dates = DateRules(args.date_layouts, args.date_formats)
    delivery = _register_uploads(store, args, DAILY_FILE)
    load = daily_load.load_and_process if args.validate else daily_load.load_daily
    load(store, delivery, dates)
    return _report_files(store, delivery, args)


def watch(store: Store, args: Namespace) -> None:
    """Load each daily workbook that arrives in a folder, once."""
    dates = DateRules(args.date_layouts, args.date_formats)
    watch_drop_folder(
        store, args.folder, args.uploaded_by, args.every, dates
    ).awaitTermination()


def stream(store: Store, args: Namespace) -> None:
    """Keep a table current from Parquet files of staged rows, or of issues, as they arrive."""
    source, start = _STREAMS[args.job]
    start(
        store, read_parquet_stream(store.spark, args.folder, source), args.every
    ).awaitTermination()


def process(store: Store, args: Namespace) -> None:
    """Check staged uploads and merge their accepted rows into the validated table."""
    _report_uploads(processing.process_uploads(store, args.upload_ids or None), args)


def resume(store: Store, args: Namespace) -> None:
    """Process the staged uploads that a stopped run has left unfinished."""
    _report_uploads(processing.resume_uploads(store), args)


def revalidate(store: Store, args: Namespace) -> None:
    """Replace the issues of staged uploads, after master data has changed."""
    print(
        f"Uploads checked: {processing.revalidate_uploads(store, args.upload_ids or None).count()}"
    )


def replay_history(store: Store, args: Namespace) -> None:
    """Check purged uploads again from the raw history, and recover the readings that now pass."""
    outcomes = replay.replay_uploads(store, args.upload_ids or None)
    outcomes.groupBy("outcome").count().orderBy("outcome").show()
    if args.output:
        _save_or_show(outcomes, args)


def check_sites(store: Store, args: Namespace) -> None:
    """Run only the quick site check, on all of staging."""
    result = processing.validate_sites(store)
    print(f"Rows: {result.total}, passed: {result.passed}, failed: {result.failed}")


def rebuild(store: Store, args: Namespace) -> None:
    """Rebuild the string monitoring table or the site-by-day table."""
    _REBUILDS[args.table](store)


def purge(store: Store, args: Namespace) -> None:
    """Clear staging of the processed uploads that the history holds in full."""
    report = removal.purge_staging(store, args.through_upload_id)
    _save_or_show(report.orderBy(col("rows_left") == 0, "upload_id"), args)


def retract(store: Store, args: Namespace) -> None:
    """Delete uploads with their staged rows, issues and monitoring."""
    _save_or_show(
        removal.retract_uploads(store, col("upload_id").isin(args.upload_ids)), args
    )


def retire(store: Store, args: Namespace) -> None:
    """Delete sites with their rules and aliases."""
    _save_or_show(removal.retire_sites(store, col("site_id").isin(args.site_ids)), args)


def set_aliases(store: Store, args: Namespace) -> None:
    """Add or change site or inverter aliases from a CSV file with the table's column names."""
    _ALIAS_SETTERS[args.kind](store, _read_csv(store, args.path))


def adopt_aliases(store: Store, args: Namespace) -> None:
    """Store the aliases suggested for unknown names, and show the rows that each one wins back."""
    reviewed = _read_csv(store, args.reviewed) if args.reviewed else None
    report = aliases.adopt_suggestions(store, reviewed)
    _save_or_show(
        report.orderBy(col("action") == "added", desc("rows_gained"), "raw_name"), args
    )


def set_rule(store: Store, args: Namespace) -> None:
    """Set the severity of a check."""
    settings.set_rule(store, args.check, args.severity)


def export_issues(store: Store, args: Namespace) -> None:
    """Write the stored issues that pass the filters as CSV files."""
    issues = filter_issues(
        store.read(ISSUES), args.upload_id, args.severity, args.issue_type
    )
    issue_export.export_issues(issues, args.output)


def query(store: Store, args: Namespace) -> None:
    """Show or save a report, an analysis or the trial run of a job. The store is only read."""
    _save_or_show(QUERIES[args.name](store.spark, store.uri), args)


def show_uploads(store: Store, args: Namespace) -> None:
    """Show the newest uploads, and count them by status."""
    _report_screen(screens.build_uploads_screen(store), args)


def show_monitoring(store: Store, args: Namespace) -> None:
    """Show and count those of the newest stored monitoring rows that pass the filters."""
    screen = screens.build_monitoring_screen(
        store, args.site, args.type, args.anomalies_only
    )
    _report_screen(screen, args)


def show_sites(store: Store, args: Namespace) -> None:
    """Show the sites that the monitoring page can be narrowed to."""
    _save_or_show(screens.list_monitored_sites(store), args)


def show_issues(store: Store, args: Namespace) -> None:
    """Show and count those of the newest issues that pass the filters."""
    screen = screens.build_issues_screen(
        store, args.upload_id, args.severity, args.issue_type
    )
    _report_screen(screen, args)


def show_validated(store: Store, args: Namespace) -> None:
    """Show the validated rows of the latest dates."""
    _report_screen(screens.build_validated_screen(store), args)


def unused(store: Store, args: Namespace) -> None:
    """List the paths that the latest versions don't need, for a retention job to delete."""
    for path in store.unused_paths(args.keep_versions):
        print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="sunsift", description="Load, validate and monitor inverter readings."
    )
    parser.add_argument(
        "--store", required=True, help="the folder or URI that holds the tables"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: _Command) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        return options

    def add_reporting(command: _Command) -> ArgumentParser:
        options = add(command)
        options.add_argument(
            "--output", help="write all rows as Parquet to this new folder"
        )
        return options

    add(set_up)
    design = add_reporting(load_design)
    daily = add_reporting(load_daily)
    watcher = add(watch)
    for loader in (design, daily):
        loader.add_argument("paths", nargs="+", help="files, folders or patterns")
        loader.add_argument(
            "--csv", action="store_true", help="read CSV files, not workbooks"
        )
    for loader in (design, daily, watcher):
        loader.add_argument("--uploaded-by", default=AUTOMATION)
    for loader in (daily, watcher):
        loader.add_argument(
            "--date-format",
            action="append",
            default=[],
            dest="date_formats",
            help="also read dates written in this way, such as M/d/yyyy; may be repeated",
        )
        loader.add_argument(
            "--date-layout",
            action="append",
            default=[],
            dest="date_layouts",
            help="read each file in the first of these layouts to fit its first date; repeat it",
        )
    daily.add_argument(
        "--validate",
        action="store_true",
        help="check and validate the rows instead of monitoring them",
    )
    streamer = add(stream)
    streamer.add_argument("job", choices=_STREAMS)
    for poller in (watcher, streamer):
        poller.add_argument("folder")
        poller.add_argument(
            "--every", help="keep polling at an interval such as '5 minutes'"
        )
    for job in (add_reporting(process), add(revalidate)):
        job.add_argument("upload_ids", nargs="*", type=int, help="default: all staged")
    replayer = add_reporting(replay_history)
    adopter = add_reporting(adopt_aliases)
    replayer.add_argument(
        "upload_ids", nargs="*", type=int, help="default: all that left staging"
    )
    adopter.add_argument(
        "--reviewed",
        help="adopt only what this CSV file lists by alias_type, site_id, raw_name and target_name",
    )
    add_reporting(resume)
    add(check_sites)
    add(rebuild).add_argument("table", choices=_REBUILDS)
    add_reporting(purge).add_argument(
        "through_upload_id", type=int, help="the last one to clear"
    )
    add_reporting(retract).add_argument("upload_ids", nargs="+", type=int)
    add_reporting(retire).add_argument("site_ids", nargs="+", type=int)

    edits = add(set_aliases)
    rule = add(set_rule)
    export = add(export_issues)
    edits.add_argument("kind", choices=_ALIAS_SETTERS)
    edits.add_argument("path")
    rule.add_argument("check", choices=[check.issue_type for check in CHECKS])
    rule.add_argument("severity", choices=[ERROR, WARNING, "info"])
    export.add_argument("output", help="a folder that doesn't exist yet")

    add_reporting(show_uploads)
    add_reporting(show_sites)
    add_reporting(show_validated)
    for issues in (export, add_reporting(show_issues)):
        issues.add_argument("--upload-id", type=int)
        issues.add_argument("--severity")
        issues.add_argument("--issue-type")
    monitoring = add_reporting(show_monitoring)
    report = add_reporting(query)
    monitoring.add_argument("--site")
    monitoring.add_argument("--type", choices=[CURRENT, VOLTAGE])
    monitoring.add_argument("--anomalies-only", action="store_true")
    report.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    add(unused).add_argument("--keep-versions", type=int, default=10)
    return parser


def _register_uploads(
    store: Store, args: Namespace, file_type: str, sheet_name: str | None = None
) -> Delivery:
    if args.csv:
        file_rows = read_csv_files(store.spark, *args.paths)
    else:
        file_rows = read_workbooks(store.spark, *args.paths, sheet_name=sheet_name)
    return register_files(store, file_rows, file_type, args.uploaded_by)


def _read_csv(store: Store, path: str) -> DataFrame:
    return store.spark.read.csv(path, header=True, escape='"', multiLine=True)


def _report_files(store: Store, delivery: Delivery, args: Namespace) -> int:
    """Name every file that failed or has doubtful dates, however many, and then report on all."""
    files = store.read(UPLOADS).join(delivery.upload_ids, "upload_id", "left_semi")
    files = files.select(
        "upload_id", "file_name", "status", "remarks", *DATE_DETECTION_TYPES
    )
    has_failed = col("status") == FAILED
    exit_status = 0
    for file in files.filter(has_failed).orderBy("upload_id").toLocalIterator():
        print(f"sunsift: {file.file_name} failed: {file.remarks}", file=sys.stderr)
        exit_status = 1
    for file in files.filter("dates_doubtful").orderBy("upload_id").toLocalIterator():
        doubt = (
            f"was read as {file.date_layout}, but another layout fits its dates as well"
        )
        print(f"sunsift: {file.file_name} {doubt}.", file=sys.stderr)
    _save_or_show(files.orderBy(has_failed.desc(), "upload_id"), args)
    return exit_status


def _report_uploads(summary: DataFrame, args: Namespace) -> None:
    _save_or_show(summary.orderBy(desc("error_count"), "upload_id"), args)


def _report_screen(screen: screens.Screen, args: Namespace) -> None:
    screens.with_display_names(screen.counters).show()
    _save_or_show(
        (
            screen.rows
            if args.output
            else screens.with_display_names(screen.rows.drop("position"))
        ),
        args,
    )


def _save_or_show(rows: DataFrame, args: Namespace) -> None:
    """Save all rows, or show the first ones; Spark then says if there are more."""
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)
