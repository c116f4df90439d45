"""Run a job from a scheduler or a shell.

Exit status: 0 done and clean, 1 an audit has findings, 2 a bad argument, 3 any other failure.
"""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from meterworks.errors import InvalidArgument, MeterworksError, log
from meterworks.functions.export_format import NULL_TEXT
from meterworks.installation import Installation
from meterworks.operators.job_logs import MAX_LOG_AGE, get_active_jobs
from meterworks.periods import (
    CURRENT_HOUR,
    HOUR_MODES,
    PREVIOUS_MONTH,
    DayRange,
    Period,
    parse_day,
    resolve_requested_days,
)
from meterworks.plans import (
    audits,
    billing_export,
    billing_tables,
    collection,
    follow_up,
    ingest,
    inputs,
    splitting,
)
from meterworks.plans.audits import BAD_ARGUMENT, CLEAN, FINDINGS, AuditResult, AuditRun
from meterworks.plans.hour_list import write_hour_list
from meterworks.plans.month_end_close import close_month
from meterworks.plans.provisional_charges import charge_deliveries
from meterworks.plans.stored_query import export_stored_query
from meterworks.queries import catalog
from meterworks.session import build_session
from meterworks.sinks.tables import replace_table
from meterworks.sources import Combined, Database, RawFiles, Source, TableFolder
from meterworks.streaming import charges, deliveries, jobs, usage

EXIT_FAILED = 3

STREAM_INPUTS = {
    "collect-files": "upload_files",
    "route-records": "usage_lines",
    "record-quality": "usage_lines",
    "first-arrivals": "usage_lines",
    "missing-hours": "usage_lines",
    "job-errors": "job_logs",
    "stale-jobs": "job_logs",
    "month-to-date": "bill_summary",
}
ORDERED_STREAMS = ("first-arrivals", "missing-hours", "stale-jobs")


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    sources: list[Source] = []
    if args.database:
        sources.append(
            Database(
                spark, **json.loads(Path(args.database).read_text(encoding="utf-8"))
            )
        )
    if args.tables or args.files:
        sources.append(
            TableFolder(spark, args.tables)
            if args.tables
            else RawFiles(spark, args.files)
        )
    if not sources:
        raise InvalidArgument("name a source with --tables, --files or --database")
    return Combined(*sources) if len(sources) > 1 else sources[0]


def _build_table_folder(spark: SparkSession, args: Namespace) -> TableFolder:
    if args.database or not args.tables:
        raise InvalidArgument("this job reads only --tables")
    return TableFolder(spark, args.tables)


def _installation(args: Namespace) -> Installation:
    return Installation(
        args.job_namespace, args.required_metadata, args.delivery_processes
    )


def _build_audit_run(args: Namespace) -> AuditRun:
    return AuditRun(
        args.output,
        args.run_id or f"{args.now:%Y%m%dT%H%M%S}",
        args.now,
        args.server,
        _installation(args),
    )


def _run_and_publish_audit(
    spark: SparkSession, args: Namespace, audit: Callable[..., AuditResult], *arguments
) -> int:
    source = _build_source(spark, args)
    run = _build_audit_run(args)
    groups = inputs.load_mail_groups_or_empty(source)
    result = audit(source, run, *arguments)
    run.post(result.audit, result.alerts, groups)
    return result.status


def export(spark: SparkSession, args: Namespace) -> None:
    """Write last month's billing text."""
    billing_export.export_month_end(
        _build_source(spark, args), args.now, args.pattern, args.output, args.half_up
    )


def close(spark: SparkSession, args: Namespace) -> None:
    """Collect, audit and export last month, skipping the stages that are done."""
    stages = close_month(
        _build_source(spark, args),
        args.now,
        args.pattern,
        args.output,
        args.server,
        _installation(args),
    )
    stages.orderBy("stage_no").show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the month-end report of past periods."""
    billing_export.backfill_reports(
        _build_source(spark, args),
        args.output,
        _build_audit_run(args).run_id,
        args.first,
        args.last,
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy the billing tables into a table folder."""
    billing_tables.extract_billing_tables(_build_source(spark, args), args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Export the rows of a Spark SQL file."""
    export_stored_query(
        _build_source(spark, args),
        args.query_file,
        args.parameters,
        args.output,
        args.null_text,
    )


def usage_audit(spark: SparkSession, args: Namespace) -> int:
    """Find missing hours, absent files and faulty records."""
    days = DayRange.of(args.day or args.now, args.last_day)
    return _run_and_publish_audit(spark, args, audits.run_usage_audit, days, args.hours)


def delivery_audit(spark: SparkSession, args: Namespace) -> int:
    """Find daily files that were never delivered."""
    return _run_and_publish_audit(
        spark, args, audits.run_delivery_audit, args.month, args.year, args.day
    )


def triage(spark: SparkSession, args: Namespace) -> int:
    """Find active jobs whose newest log is not in order."""
    return _run_and_publish_audit(
        spark, args, audits.run_job_triage, args.job_file, args.max_age
    )


def audit_all(spark: SparkSession, args: Namespace) -> int:
    """Run the usage, delivery and job audits."""
    return (
        CLEAN
        if audits.run_all_audits(_build_source(spark, args), _build_audit_run(args))
        .filter("failed")
        .isEmpty()
        else FINDINGS
    )


def report(spark: SparkSession, args: Namespace) -> int:
    """Run all audits and write each one's findings, with their evidence, as text."""
    return (
        CLEAN
        if audits.report_installation(
            _build_source(spark, args), _build_audit_run(args)
        ).isEmpty()
        else FINDINGS
    )


def incidents(spark: SparkSession, args: Namespace) -> int:
    """Group the findings of all audits by their likely cause."""
    return (
        CLEAN
        if follow_up.group_incidents(
            _build_source(spark, args), _build_audit_run(args)
        ).isEmpty()
        else FINDINGS
    )


def collect(spark: SparkSession, args: Namespace) -> None:
    """Copy delivered daily files into the collected table."""
    days = resolve_requested_days(args.now.date(), args.month, args.year, args.day)
    uploads = _build_source(spark, args).read("upload_files")
    collection.collect_daily_files(uploads, days, args.output, args.delivery_processes)


def charge(spark: SparkSession, args: Namespace) -> None:
    """Collect, split and meter delivered files, and charge them at list price."""
    days = resolve_requested_days(args.now.date(), args.month, args.year, args.day)
    charge_deliveries(
        _build_source(spark, args),
        days,
        args.rate_table,
        args.output,
        args.delivery_processes,
    )


def split(spark: SparkSession, args: Namespace) -> None:
    """Split usage lines into production and non-production."""
    outputs = args.output, args.non_prod_output or args.output
    job = splitting.split_collected if args.collected else splitting.split_usage
    job(
        _build_source(spark, args),
        args.log_date or args.now,
        *outputs,
        args.collected or args.input,
    )


def load_usage(spark: SparkSession, args: Namespace) -> None:
    """Load a tree of daily usage files into a table of records."""
    ingest.ingest_usage_tree(
        spark,
        args.root,
        args.output,
        DayRange.of(args.day, args.last_day) if args.day else None,
    )


def load_logs(spark: SparkSession, args: Namespace) -> None:
    """Load a tree of XML job logs into a table of messages."""
    ingest.ingest_log_tree(spark, args.root, args.output)


def hours(spark: SparkSession, args: Namespace) -> None:
    """List the hourly instants between two times."""
    write_hour_list(spark, args.start, args.end, args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Work off what has arrived since the stream last ran, or keep it running."""
    tables = _build_table_folder(spark, args)
    output = args.output
    every = args.every
    rows = tables.stream(
        STREAM_INPUTS[args.name],
        args.files_per_batch,
        any_order=args.name not in ORDERED_STREAMS,
    )
    match args.name:
        case "collect-files":
            deliveries.collect_files(rows, output, every, args.delivery_processes)
        case "route-records":
            usage.route_records(rows, inputs.load_region_rules(tables), output, every)
        case "record-quality":
            usage.count_record_quality(rows, output, every, args.required_metadata)
        case "first-arrivals":
            usage.deduplicate_lines(rows, output, every)
        case "job-errors":
            jobs.report_job_errors(
                rows,
                get_active_jobs(inputs.load_job_documents(tables, args.job_namespace)),
                output,
                every,
            )
        case "month-to-date":
            charges.track_month_to_date(rows, output, every)
        case _ if every is not None:
            raise InvalidArgument(
                f"{args.name} reads the clock once per run; schedule it instead of using --every"
            )
        case "missing-hours":
            usage.watch_missing_hours(
                rows,
                inputs.load_feeds(tables),
                args.since or args.now,
                args.now,
                output,
            )
        case "stale-jobs":
            jobs.watch_stale_jobs(rows, args.now, output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Store the result of a ready-made query."""
    replace_table(
        catalog()[args.name](spark, _build_table_folder(spark, args).folder),
        f"{args.output}/{args.name}",
    )


def utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def names(text: str) -> list[str]:
    return [name for name in text.split(",") if name]


def period(text: str) -> Period:
    return Period.containing(parse_day(f"{text}-01"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Callable, reads_source: bool = True) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--output", required=True, help="the folder to write under"
        )
        if reads_source:
            source = command.add_mutually_exclusive_group()
            source.add_argument("--tables", help="a folder of <table>.parquet")
            source.add_argument(
                "--files", help="the root of an installation's raw files"
            )
            command.add_argument(
                "--database",
                help="for the billing tables: a JSON file of url, options, relations",
            )
            now = datetime.now(timezone.utc).isoformat(timespec="seconds")
            command.add_argument(
                "--now",
                type=utc_time,
                default=now,
                help="the clock, in UTC unless it names a zone",
            )
            command.add_argument(
                "--run-id",
                help="reuse an id to replace or resume that run; by default the clock",
            )
            command.add_argument(
                "--server",
                default="localhost",
                help="the name that alerts give the installation",
            )
            usual = Installation()
            command.add_argument(
                "--job-namespace",
                default=usual.job_namespace,
                help="the XML namespace of job files",
            )
            command.add_argument(
                "--required-metadata",
                type=names,
                default=usual.required_metadata,
                metavar="A,B",
            )
            command.add_argument(
                "--delivery-processes",
                type=names,
                default=usual.delivery_processes,
                metavar="A,B",
            )
        return command

    exporting, closing = add(export), add(close)
    exporting.add_argument(
        "--half-up",
        action="store_true",
        help="take amounts to the nearest instead of cutting them",
    )
    for command in (exporting, closing):
        command.add_argument(
            "--pattern",
            default="%",
            help="a LIKE pattern that the packed identifiers must fit",
        )
    for job in (extract, audit_all, report, incidents):
        add(job)
    charging = add(charge)
    charging.add_argument(
        "--rate-table", required=True, help="the price list to charge by"
    )
    for command in (add(delivery_audit), add(collect), charging):
        command.add_argument(
            "--month", default=PREVIOUS_MONTH, help="01 to 12, PREMON or CURMON"
        )
        command.add_argument("--year", type=int)
        command.add_argument("--day", type=int)

    audit = add(usage_audit)
    load = add(load_usage, reads_source=False)
    audit.add_argument("--hours", choices=HOUR_MODES, default=CURRENT_HOUR)
    load.add_argument(
        "root", help="the folder that holds <process>/<feed>/<yyyyMMdd>.txt"
    )
    for command in (audit, load):
        command.add_argument("--day", help="yyyy-MM-dd or yyyyMMdd")
        command.add_argument("--last-day", help="to cover several days")

    add(load_logs, reads_source=False).add_argument(
        "root", help="the folder that holds <job_id>/*.xml at any depth"
    )

    command = add(backfill)
    command.add_argument("--first", type=period, help="yyyy-MM")
    command.add_argument("--last", type=period, help="yyyy-MM")

    command = add(sql)
    command.add_argument("query_file")
    command.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="values of its :markers, as a JSON object",
    )
    command.add_argument("--null-text", default=NULL_TEXT)

    command = add(triage)
    command.add_argument(
        "--job-file",
        action="append",
        help="a path such as jobfiles/a.xml; by default all",
    )
    command.add_argument(
        "--max-age", type=seconds, default=MAX_LOG_AGE, help="in seconds"
    )

    command = add(split)
    command.add_argument("--log-date", help="by default today")
    instead = command.add_mutually_exclusive_group()
    instead.add_argument(
        "--input",
        help="a text file or folder to split instead of the source's usage lines",
    )
    instead.add_argument(
        "--collected",
        help="the --output of collect, to split the log date's collected files",
    )
    command.add_argument("--non-prod-output", help="by default the same as --output")

    command = add(hours, reads_source=False)
    command.add_argument("start", help="yyyyMMddHHmm")
    command.add_argument("end", help="yyyyMMddHHmm")

    command = add(stream)
    command.add_argument("name", choices=STREAM_INPUTS)
    command.add_argument(
        "--every",
        type=seconds,
        help="stay up and look for new input at this interval, in seconds",
    )
    command.add_argument(
        "--since", type=utc_time, help="the first hour that missing-hours watches"
    )
    command.add_argument("--files-per-batch", type=int)

    add(query).add_argument("name", choices=catalog(), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.job(build_session(), args) or CLEAN
    except MeterworksError as error:
        log.error("%s", error)
        return BAD_ARGUMENT if isinstance(error, InvalidArgument) else EXIT_FAILED
    except Exception:
        log.exception("the job failed")
        return EXIT_FAILED
