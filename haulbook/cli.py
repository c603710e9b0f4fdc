"""Road-freight billing and audit jobs. Dates are written day first, as 31/01/2025 or 31-01-2025."""

from __future__ import annotations

import argparse
import importlib
import inspect
import itertools
import json
import logging
import pkgutil
import re
import time
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from haulbook import learning, plans
from haulbook.operators.reconcile import SystemNames
from haulbook.period import Period, parse_day
from haulbook.plans.audit import run_report_audit
from haulbook.plans.audit_record import AuditRecord, publish_record
from haulbook.plans.closing import close_months
from haulbook.plans.extract import extract_report_sources, extract_shipments
from haulbook.plans.folder_audit import FolderAudit
from haulbook.plans.history import WaybillHistory
from haulbook.plans.report import ReportRequest, export_quarters, run_report
from haulbook.plans.requests import TypedRequest, serve_requests
from haulbook.plans.restatement import Restatement
from haulbook.plans.search import search_customers
from haulbook.plans.transfers import RevenueTransfers
from haulbook.plans.worklist import write_worklists
from haulbook.session import build_session, materialize
from haulbook.sources.buckets import BucketedTables, bucket_sources
from haulbook.sources.exports import current_exports, export_csv, write_csv
from haulbook.sources.files import resolve_folder_paths, read_folders
from haulbook.sources.jdbc import Database, database_tables
from haulbook.sources.storage import job_scope, scratch_folder
from haulbook.sources.tables import SCHEMAS, Tables, open_tables, read_rules
from haulbook.streaming.billing import (
    ChargeTotals,
    DailyBilling,
    StreamingBillingReport,
)
from haulbook.streaming.folders import LiveFolderAudit, LiveWorkbooks
from haulbook.streaming.job import read_table_stream
from haulbook.streaming.tracker import StreamingPlateCheck, TripPlates, WorkSpells

# Streaming jobs whose only input is a single table stream: name -> (job class, source table).
_TABLE_STREAMS = {
    "daily-billing": (DailyBilling, "processo"),
    "charge-totals": (ChargeTotals, "processo_comp_valor_c"),
    "trip-plates": (TripPlates, "grid_viagem"),
    "work-spells": (WorkSpells, "grid_viagem"),
}

# Streaming jobs that watch folders of workbooks.
_FOLDER_STREAMS = {"audit": LiveFolderAudit, "workbooks": LiveWorkbooks}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Arguments, including dates, are validated before Spark starts."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("haulbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with job_scope(spark):
        args.run(spark, args)


def get_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``(spark, source)``, keyed by name."""
    analyses = {}
    for package in (plans, learning):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and inspect.getfullargspec(function).args[:2] == [
                    "spark",
                    "source",
                ]:
                    analyses[name] = function
    return analyses


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one customer's billing report for a period as a workbook."""
    tables = _tables(spark, args, args.customer)
    request = _request(args)
    result = run_report(
        tables, request, args.output, chronological=args.by_date, strict=args.strict
    )
    print(json.dumps(result.counts | {"workbooks": result.paths}))


def _quarters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the billing report as one workbook per quarter."""
    export_quarters(_tables(spark, args, args.customer), _request(args), args.output)
    print(json.dumps(current_exports(spark, args.output)))


def _requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write reports for a batch of requests; an invalid date fails only that request."""
    serve_requests(_tables(spark, args), args.requests, args.output)
    print(json.dumps(current_exports(spark, args.output)))


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the customers in the database that match each search term, with billed amounts."""
    result = search_customers(
        spark, _load_database_config(args), args.texts, _period(args)
    )
    export_paths = export_csv(args.output, customers=result.customers)
    print(
        json.dumps(
            {"delivered": result.delivered, "lists": export_paths}, ensure_ascii=False
        )
    )


def _transfers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transfer leg revenue to the trucks recorded by the tracker, for each month of the period."""
    transfers = RevenueTransfers(spark, f"{args.output}/journal")
    transfers.post(_tables(spark, args), _period(args))
    exports = {"balances": transfers.balances(), "set_aside": transfers.set_aside()}
    print(json.dumps(export_csv(args.output, **exports)))


def _bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write shipments and legs bucketed by shipment id, for later jobs to read with --buckets."""
    options = {"for_reports": args.for_reports, "if_changed": args.if_changed}
    bucket_sources(_tables(spark, args), args.output, args.count, **options)


def _worklists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each branch's ranked list of shipments with findings."""
    print(json.dumps(write_worklists(_tables(spark, args), args.output).counts))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the report workbooks in the given folders, each against its folder's tracker export."""
    rules_df = materialize(read_rules(spark, args.rules))
    audit = FolderAudit(spark, args.output, rules_df, _names(args))
    files_df = _snapshot_files(spark, args)
    audit.withdraw_missing(resolve_folder_paths(spark, args.folders), files_df)
    for _ in audit.steps(files_df, resume=args.resume):
        logging.getLogger(__name__).info("finished a step")
    _print_run_summary(publish_record(audit, files_df))


def _report_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and audit the report in one run, writing a row-level table and a summary."""
    tracker_df = args.tracker and spark.read.schema(SCHEMAS["grid_viagem"]).parquet(
        args.tracker
    )
    tables = _tables(spark, args, args.customer)
    rules_df = read_rules(spark, args.rules)
    _, summary_df = run_report_audit(
        tables, _request(args), rules_df, tracker_df, args.output, _names(args)
    )
    print(json.dumps(summary_df.first().asDict()))


def _close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all customers' report rows, fully overwriting each month that overlaps the period."""
    close_months(_tables(spark, args), args.output, _period(args))


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply corrections to closed months and list the reports that must be resent."""
    restatement = Restatement(spark, _tables(spark, args), args.close, args.output)
    paths = args.shipments, args.legs, args.links
    restatement.apply(*[path and spark.read.parquet(path) for path in paths])
    print(json.dumps(export_csv(args.output, resend=restatement.reports_to_resend())))


def _sources(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot only the source rows that one report depends on, so it can be verified later."""
    source = args.tables or _load_database_config(args)
    print(extract_report_sources(spark, source, _request(args), args.output))


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract a period's billable shipments from the database into a table."""
    extract_shipments(spark, _load_database_config(args), _period(args), args.output)


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the report workbooks in the given folders into the history of billed waybills."""
    WaybillHistory(spark, args.output).merge(_snapshot_files(spark, args))


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one analysis and write its result as a new table."""
    analysis = get_analyses()[args.name]
    param_builders = {"request": _request, "period": _period}
    kwargs = {
        name: (
            param_builders[name](args)
            if name in param_builders
            else getattr(args, name)
        )
        for name in _get_analysis_params(analysis)
    }
    result_df = analysis(spark, _tables(spark, args), **kwargs)
    if args.format == "csv":
        write_csv(result_df, args.output)
    else:
        result_df.write.save(args.output, args.format)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over Parquet files landing in FEEDS/<table>, or workbooks under FEEDS."""

    def read_stream(table: str) -> DataFrame:
        return read_table_stream(
            spark, table, f"{args.feeds}/{table}", args.files_per_batch
        )

    if args.job == "report":
        job = StreamingBillingReport(
            spark, args.output, _tables(spark, args), _request(args)
        )
        stream = read_stream("processo")
    elif args.job == "plate-check":
        job = StreamingPlateCheck(spark, args.output, _tables(spark, args))
        stream = job.feed(read_stream("processo"), read_stream("grid_viagem"))
    else:
        job_class, table = _TABLE_STREAMS[args.job]
        job = job_class(spark, args.output)
        stream = read_stream(table)
    job.start(
        stream, args.every and f"{args.every.total_seconds():.0f} seconds"
    ).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the workbooks under FEEDS, reloading the rules on each poll to pick up edits."""
    for iteration in itertools.count():
        with scratch_folder(spark, "rules") as scratch_dir:
            rules_df = materialize(read_rules(spark, args.rules), scratch_dir)
            job = _FOLDER_STREAMS[args.job](spark, args.output, rules_df, _names(args))
            should_publish = (
                job.watch(args.feeds, args.files_per_batch) or iteration == 0
            )
            if should_publish and isinstance(job, LiveWorkbooks):
                _print_run_summary(job.publish())
        if not args.every:
            return
        time.sleep(args.every.total_seconds())


def _build_parser() -> argparse.ArgumentParser:
    output, source, database, period, customer, rules, folders, feeds = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    database_help = (
        'JSON file with the JDBC "url" and maybe "options", "connections", "dialect"'
    )
    output.add_argument("--output", required=True, help="folder for the results")
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="folder that holds <table>.parquet for each source table"
    )
    source_group.add_argument("--database", type=Path, help=database_help)
    source.add_argument(
        "--buckets", help="take shipments and legs from the output of bucket"
    )
    database.add_argument("--database", type=Path, required=True, help=database_help)
    period.add_argument("--start", type=_day, required=True, help="first day")
    period.add_argument("--end", type=_day, required=True, help="last day")
    customer.add_argument(
        "--customer", required=True, help="part of the trade name, in any case"
    )
    rules.add_argument(
        "--rules", required=True, help="JSON file with the list of audit rules"
    )
    rules.add_argument(
        "--source-name", default=SystemNames.source, help="used in the messages"
    )
    rules.add_argument(
        "--tracker-name", default=SystemNames.tracker, help="used in the messages"
    )
    folders.add_argument(
        "folders", nargs="+", help="folders of workbooks; subfolders are not read"
    )
    feeds.add_argument(
        "--feeds", required=True, help="folder under which the files arrive"
    )
    feeds.add_argument(
        "--every", type=_duration, help='keep running, say every "5 minutes"'
    )
    feeds.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )

    parser = argparse.ArgumentParser(prog="haulbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _report, source, customer, period, output)
    report.add_argument(
        "--by-date", action="store_true", help="sort by date, not by its text"
    )
    report.add_argument(
        "--strict", action="store_true", help="fail on a receivable of zero"
    )
    add_command("quarters", _quarters, source, customer, period, output)
    add_command("requests", _requests, source, output).add_argument(
        "requests",
        type=_typed_requests,
        help='JSON list of {"customer", "start", "end"}',
    )
    add_command("search", _search, database, period, output).add_argument(
        "texts", nargs="+", help="parts of trade names, in any case"
    )
    add_command("worklists", _worklists, source, output)
    add_command("transfers", _transfers, source, period, output)
    bucket = add_command("bucket", _bucket, source, output)
    bucket.add_argument(
        "--count", type=int, help="number of buckets; default: by table size"
    )
    bucket.add_argument(
        "--for-reports",
        action="store_true",
        help="also charges, waybills and the invoice tables",
    )
    bucket.add_argument(
        "--if-changed",
        action="store_true",
        help="keep the last copy while it equals the source",
    )
    add_command("audit", _audit, folders, rules, output).add_argument(
        "--resume",
        action="store_true",
        help="skip the files whose results are still current",
    )
    add_command(
        "report-audit", _report_audit, source, customer, period, rules, output
    ).add_argument(
        "--tracker",
        help="the tracker's export as Parquet; without it plates are not checked",
    )
    add_command("close", _close, source, period, output)
    restate = add_command("restate", _restate, source, output)
    restate.add_argument(
        "--close", required=True, help="the output of the command close"
    )
    restate.add_argument("--shipments", help="Parquet table of changed shipments")
    restate.add_argument(
        "--legs", help="Parquet table with all legs of the corrected shipments"
    )
    restate.add_argument(
        "--links", help="Parquet table of new links from invoices to instalments"
    )
    add_command("sources", _sources, source, customer, period, output)
    add_command("extract", _extract, database, period, output)
    add_command("history", _history, folders, output)

    analyse = add_command("analyse", _analyse)
    analysis_parsers = analyse.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, analysis in sorted(get_analyses().items()):
        params = _get_analysis_params(analysis)
        extra_parents = (
            [customer, period]
            if "request" in params
            else [period] * ("period" in params)
        )
        summary = inspect.getdoc(analysis).splitlines()[0].replace("%", "%%")
        subparser = analysis_parsers.add_parser(
            name, parents=[source, *extra_parents, output], help=summary
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        for param in sorted(params.keys() - {"request", "period"}):
            _add_param_argument(subparser, param, params[param])

    stream_parsers = add_command("stream", _stream).add_subparsers(
        dest="job", required=True
    )
    parents_by_job = {"report": [source, customer, period], "plate-check": [source]}
    for name in (*parents_by_job, *_TABLE_STREAMS):
        stream_parsers.add_parser(
            name, parents=[feeds, *parents_by_job.get(name, []), output]
        )
    for name in _FOLDER_STREAMS:
        stream_parsers.add_parser(name, parents=[feeds, rules, output]).set_defaults(
            run=_watch
        )
    return parser


def _get_analysis_params(analysis: Callable) -> dict[str, object]:
    """Map an analysis's parameters after ``spark`` and ``source`` to their default values."""
    parameters = list(inspect.signature(analysis).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _add_param_argument(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    """Add a CLI option for an analysis parameter. Only dates and request lists are required."""
    converters = {date: _day, timedelta: _duration, tuple: _typed_requests}
    required = isinstance(default, date | tuple)
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=converters.get(type(default), type(default)),
        required=required,
        default=default,
        help=None if required else "default: %(default)s",
    )


def _duration(text: str) -> timedelta:
    if not (match := re.fullmatch(r"([0-9]+) ?(second|minute|hour|day)s?", text)):
        raise argparse.ArgumentTypeError(f'{text!r} is not written like "5 minutes"')
    return timedelta(**{f"{match[2]}s": int(match[1])})


def _typed_requests(path: str) -> list[TypedRequest]:
    records = json.loads(Path(path).read_text(encoding="utf-8"))
    return [TypedRequest(*map(record.get, TypedRequest._fields)) for record in records]


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _load_database_config(args: argparse.Namespace) -> Database:
    return Database(**json.loads(args.database.read_text(encoding="utf-8")))


def _tables(
    spark: SparkSession, args: argparse.Namespace, customer: str | None = None
) -> Tables:
    """Open the source tables. For a database source, the ``customer`` filter is pushed down."""
    if args.tables:
        tables = open_tables(spark, args.tables)
    else:
        period = _period(args) if "start" in args else None
        tables = database_tables(spark, _load_database_config(args), period, customer)
    return BucketedTables(spark, args.buckets, tables) if args.buckets else tables


def _snapshot_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Snapshot the folders so each file is read once and later edits don't affect the run."""
    return materialize(read_folders(spark, args.folders))


def _print_run_summary(record: AuditRecord) -> None:
    print(
        json.dumps(
            {"totals": record.overall, "lists": record.paths}, ensure_ascii=False
        )
    )


def _request(args: argparse.Namespace) -> ReportRequest:
    return ReportRequest(args.customer, _period(args))


def _period(args: argparse.Namespace) -> Period:
    return Period(args.start, args.end)


def _names(args: argparse.Namespace) -> SystemNames:
    return SystemNames(args.source_name, args.tracker_name)
