"""Plain Python reference implementations of the queries that parse XML and so cannot be expressed in SQL."""

import csv
import itertools
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from meterworks.queries import sql
from tests.support import NOW, read_rows, run_sql

SECOND = timedelta(seconds=1)
TIME_LIMIT = 600 * SECOND
NAMESPACE = "urn:example:jobs"


def parse_csv_fields(line: str) -> list[str] | None:
    """Parse a line with Python's CSV reader and return its fields, or None if it has an unclosed quote."""
    placeholders = {"\n": "\ue000", "\r": "\ue001"}
    *fields, sentinel = next(
        csv.reader([line.translate(str.maketrans(placeholders)) + ",end"])
    )
    reverse_mapping = str.maketrans({new: old for old, new in placeholders.items()})
    return (
        [field.translate(reverse_mapping) for field in fields]
        if sentinel == "end"
        else None
    )


def _parse_xml_root(xml: str) -> minidom.Element | None:
    try:
        return minidom.parseString(xml).documentElement
    except ExpatError:
        return None


def get_xml_error(xml: str) -> str | None:
    try:
        minidom.parseString(xml)
    except ExpatError as error:
        return str(error)
    return None


def _get_attribute(element: minidom.Element, name: str) -> str | None:
    return element.getAttribute(name) if element.hasAttribute(name) else None


def _find_children(
    root: minidom.Element, namespace: str | None, name: str
) -> list[minidom.Element]:
    elements = (node for node in root.childNodes if node.nodeType == node.ELEMENT_NODE)
    return [
        node
        for node in elements
        if (node.namespaceURI, node.localName) == (namespace, name)
    ]


def _parse_message(position: int, element: minidom.Element) -> SimpleNamespace:
    leading_nodes = itertools.takewhile(
        lambda node: node.nodeType != node.ELEMENT_NODE, element.childNodes
    )
    text = (
        "".join(
            node.data
            for node in leading_nodes
            if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        )
        or None
    )
    time = _get_attribute(element, "time")
    report = f"Timestamp: {time} Message: {text}"
    return SimpleNamespace(
        position=position,
        type=_get_attribute(element, "type"),
        time=time,
        text=text,
        report=report,
    )


def logs(data_dir: str) -> list[SimpleNamespace]:
    """Return all logs sorted by job, time and path, with `name`, `messages`, `errors`, `malformed` and `failed` set."""
    rows = sorted(
        read_rows(data_dir, "job_logs"),
        key=lambda log: (log.job_id, log.modified_at, log.path),
    )
    for log in rows:
        root = _parse_xml_root(log.xml)
        log.malformed = root is None
        message_nodes = [] if log.malformed else root.getElementsByTagName("message")
        elements = [node for node in message_nodes if not node.namespaceURI]
        jobs = [] if log.malformed else _find_children(root, None, "Job")
        log.name = _get_attribute(jobs[0], "name") if jobs else None
        log.messages = [
            _parse_message(*indexed_element)
            for indexed_element in enumerate(elements, 1)
        ]
        log.errors = [
            message
            for message in log.messages
            if (message.type or "").strip() == "ERROR"
        ]
        log.failed = log.malformed or bool(log.errors)
    return rows


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def group_logs_by_job(data_dir: str) -> dict[str, list]:
    return group_by(logs(data_dir), lambda log: log.job_id)


def _read_job_definitions(
    data_dir: str, namespace: str = NAMESPACE
) -> list[tuple[str, bool]]:
    roots = filter(
        None,
        (
            _parse_xml_root(document.xml)
            for document in read_rows(data_dir, "job_files")
        ),
    )
    jobs = [
        job
        for root in roots
        for job in _find_children(root, namespace, "Job")
        if job.hasAttribute("id")
    ]
    return [
        (job.getAttribute("id"), job.getAttribute("active") == "true") for job in jobs
    ]


def _get_active_jobs(data_dir: str, namespace: str = NAMESPACE) -> set[str]:
    return {
        job_id
        for job_id, is_active in _read_job_definitions(data_dir, namespace)
        if is_active
    }


def _query_shared_tables(data_dir: str, text: str) -> list[tuple]:
    return run_sql(data_dir, sql.prepend_shared_ctes(text))[1]


def _get_recipients(data_dir: str, group: str) -> list[str]:
    return sorted(
        member
        for name, member in _query_shared_tables(data_dir, "SELECT * FROM mail_members")
        if name == group
    )


def job_log_messages(data_dir: str):
    for log in logs(data_dir):
        for message in log.messages:
            yield log.path, message.position, log.job_id, log.name, message.type, message.time, message.text


def job_log_triage(data_dir: str, namespace: str = NAMESPACE):
    for document in read_rows(data_dir, "job_files"):
        if _parse_xml_root(document.xml) is None:
            yield "malformed_input", None, document.path, None, None
    logs_by_job = group_logs_by_job(data_dir)
    paths = {entry.path for entry in read_rows(data_dir, "file_listing")}
    for job_id in _get_active_jobs(data_dir, namespace):
        log = logs_by_job.get(job_id, [None])[-1]
        if log is None:
            yield (
                "missing_log" if f"logs/{job_id}" in paths else "missing_directory"
            ), job_id, None, None, None
        elif NOW - log.modified_at > TIME_LIMIT:
            yield "stale_log", job_id, log.path, None, None
        elif log.malformed:
            yield "malformed_input", job_id, log.path, None, None
        else:
            yield from (
                ("job_error", job_id, log.path, error.position, error.report)
                for error in log.errors
            )


def installation_audit_report(data_dir: str):
    required_fields = ["ACCOUNT_CODE", "NetworkZone", "SERVER"]
    processes = ["consolidation_nova_compute", "consolidation_trial"]

    def run_with_overrides(query_name: str) -> list[tuple]:
        statement = re.sub(
            r"\['ActionInProgress'.*?]",
            str(required_fields),
            sql.build_statement(query_name),
        )
        return run_sql(
            data_dir,
            re.sub(r"\['consolidation_backups'.*?]", str(processes), statement),
        )[1]

    usage_rows = read_rows(data_dir, "usage_lines")
    lines_by_key = {
        (row.process, row.feed, row.file_date, row.line_no): row.line
        for row in usage_rows
    }
    lines_by_key |= {
        (None, None, None, row.line_no): row.line
        for row in read_rows(data_dir, "provider_lines")
    }
    for kind, process, feed, day, start_time, line_no in run_with_overrides(
        "hourly_usage_audit"
    ):
        path_suffix = (
            "" if kind == "missing_directory" or not day else f"/{day:%Y%m%d}.txt"
        )
        path = f"collectors/{process}/{feed}{path_suffix}" if day else "providers"
        line = lines_by_key.get((process, feed, day, line_no))
        missing_fields = (
            [name for name in required_fields if name not in parse_csv_fields(line)]
            if kind == "missing_metadata"
            else None
        )
        reason = (
            _classify_parse_error(line, is_usage=bool(day))
            if kind == "malformed_input"
            else None
        )
        yield "usage", kind, process, feed, day, start_time, line_no, None, path, None, None, line, missing_fields, reason
    for process, feed, day, _, kind, path in run_with_overrides("daily_delivery_audit"):
        yield "delivery", kind, process, feed, day, None, None, None, path, *[None] * 5
    xml_by_path = {
        row.path: row.xml
        for table in ("job_files", "job_logs")
        for row in read_rows(data_dir, table)
    }
    for kind, job_id, path, position, message in job_log_triage(
        data_dir, "urn:example:other"
    ):
        reason = get_xml_error(xml_by_path[path]) if kind == "malformed_input" else None
        yield "jobs", kind, *[
            None
        ] * 5, job_id, path, position, message, None, None, reason


def _classify_parse_error(line: str, is_usage: bool) -> str:
    if is_usage:
        return "unclosed_quote" if parse_csv_fields(line) is None else "too_few_fields"
    try:
        return "no_name" if isinstance(json.loads(line), dict) else "bad_json"
    except ValueError:
        return "bad_json"


def job_failure_alerts(data_dir: str):
    logs_by_job = group_logs_by_job(data_dir)
    recipients = _get_recipients(data_dir, "Job_failures") or [None]
    for job_id in {
        finding[1] for finding in job_log_triage(data_dir) if finding[0] == "job_error"
    }:
        log = logs_by_job[job_id][-1]
        subject = f"The {log.name} job failed in the server meter01.example at 10:40:00"
        body = "\n\r".join(error.report for error in log.errors)
        yield from (
            (
                job_id,
                recipient,
                "meterworks@meter01.example",
                subject,
                body,
                len(log.errors),
            )
            for recipient in recipients
        )


def get_finding_kinds(data_dir: str) -> dict[str, list[str]]:
    return {
        "usage": [
            kind
            for (kind,) in _query_shared_tables(
                data_dir, "SELECT kind FROM hourly_usage_audit"
            )
        ],
        "delivery": [
            kind
            for (kind,) in _query_shared_tables(
                data_dir, "SELECT kind FROM daily_delivery_audit"
            )
        ],
        "jobs": [finding[0] for finding in job_log_triage(data_dir)],
    }


def scheduled_audit_run(data_dir: str):
    for (audit, kinds), group in zip(
        get_finding_kinds(data_dir).items(),
        ("MCS_checker", "CSR_checker", "Job_failures"),
    ):
        yield audit, len(kinds), sorted(set(kinds)), bool(kinds), (
            _get_recipients(data_dir, group) if kinds else []
        )


def job_log_freshness(data_dir: str):
    logs_by_job = group_logs_by_job(data_dir)
    active_jobs = _get_active_jobs(data_dir)
    definition_counts = Counter(job_id for job_id, _ in _read_job_definitions(data_dir))
    for job_id in definition_counts.keys() | logs_by_job.keys():
        job_logs = logs_by_job.get(job_id, [])
        latest_fields = (
            (
                job_logs[-1].path,
                job_logs[-1].modified_at,
                NOW - job_logs[-1].modified_at > TIME_LIMIT,
            )
            if job_logs
            else (None, None, None)
        )
        yield job_id, definition_counts[job_id], job_id in active_jobs, len(
            job_logs
        ), *latest_fields


def job_daily_reliability(data_dir: str):
    for key, runs in group_by(
        logs(data_dir), lambda log: (log.job_id, log.modified_at.date())
    ).items():
        malformed_count = sum(log.malformed for log in runs)
        failed_count = sum(bool(log.errors) for log in runs)
        error_count = sum(len(log.errors) for log in runs)
        yield *key, len(runs), malformed_count, failed_count, error_count, 1 - (
            malformed_count + failed_count
        ) / len(runs)


def job_failure_episodes(data_dir: str):
    for job_id, job_logs in group_logs_by_job(data_dir).items():
        failed_logs = []
        for log in [*job_logs, None]:
            if log and log.failed:
                failed_logs.append(log)
            elif failed_logs:
                started_at = failed_logs[0].modified_at
                recovery = (
                    (log.modified_at, (log.modified_at - started_at) // SECOND)
                    if log
                    else (None, None)
                )
                yield job_id, failed_logs[0].path, started_at, failed_logs[
                    -1
                ].modified_at, len(failed_logs), *recovery
                failed_logs = []


def error_signatures(data_dir: str):
    def get_signature(occurrence) -> str:
        return re.sub(
            "[ \t\r\n]+", " ", re.sub("[0-9]+", "#", occurrence[1].text or "")
        ).strip(" ")

    for signature, occurrences in group_by(
        ((log, error) for log in logs(data_dir) for error in log.errors), get_signature
    ).items():
        timestamps = [log.modified_at for log, _ in occurrences]
        paths = {log.path for log, _ in occurrences}
        job_ids = {log.job_id for log, _ in occurrences}
        yield signature, len(occurrences), len(paths), len(job_ids), min(
            timestamps
        ), max(timestamps)


def missing_hour_causes(data_dir: str):
    logs_by_job = group_logs_by_job(data_dir)
    for process, feed, hour in _query_shared_tables(
        data_dir, "SELECT process, feed, hour_start FROM feed_hours WHERE NOT covered"
    ):
        if hour < datetime(2024, 3, 2):
            continue
        hour_logs = [
            log
            for log in logs_by_job.get(f"collect_{feed}", [])
            if hour <= log.modified_at < hour + timedelta(hours=1)
        ]
        causes = {
            "no_log": not hour_logs,
            "job_error": any(log.errors for log in hour_logs),
            "malformed_log": any(log.malformed for log in hour_logs),
            "job_ok": True,
        }
        yield process, feed, hour, len(hour_logs), next(
            cause for cause, applies in causes.items() if applies
        )


def get_provider_error(line: str) -> str | None:
    def reject_constant(name: str):
        raise ValueError(name)

    try:
        entry = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "bad_json"
    if not isinstance(entry, dict):
        return "bad_json"
    return None if isinstance(entry.get("provider_name"), str) else "no_name"


def malformed_input_quarantine(data_dir: str):
    def validate_inputs():
        for row in read_rows(data_dir, "usage_lines"):
            fields = parse_csv_fields(row.line)
            reason = (
                "unclosed_quote"
                if fields is None
                else len(fields) < 4 and "too_few_fields"
            )
            yield "usage_lines", f"{row.process}/{row.feed}/{row.file_date:%Y%m%d}.txt", row.line_no, reason, row.line
        for row in read_rows(data_dir, "provider_lines"):
            yield "provider_lines", "providers", row.line_no, get_provider_error(
                row.line
            ), row.line
        for table in ("job_files", "job_logs"):
            for row in read_rows(data_dir, table):
                yield table, row.path, None, _parse_xml_root(
                    row.xml
                ) is None and "bad_xml", row.xml

    return [
        (*location, reason if raw.strip(" \t\r\n") else "blank", raw)
        for *location, reason, raw in validate_inputs()
        if reason
    ]


def stream_job_errors(data_dir: str):
    active_jobs = _get_active_jobs(data_dir)
    for log in (log for log in logs(data_dir) if log.job_id in active_jobs):
        if log.malformed:
            yield log.path, None, log.job_id, "malformed_input", None
        yield from (
            (log.path, error.position, log.job_id, "job_error", error.report)
            for error in log.errors
        )


def stream_stale_jobs(data_dir: str):
    for job_id, job_logs in group_logs_by_job(data_dir).items():
        timestamps = [log.modified_at for log in job_logs if log.modified_at <= NOW]
        yield from (
            (job_id, gap_start, gap_start + TIME_LIMIT)
            for gap_start, gap_end in itertools.pairwise([*timestamps, NOW])
            if gap_end - gap_start > TIME_LIMIT
        )
