"""Each injected fault produces one incident, and every finding belongs to exactly one incident."""

from datetime import date, timedelta

from meterworks.installation import Installation
from meterworks.operators import incidents
from meterworks.operators.alerts import build_incident_alerts
from meterworks.plans import follow_up
from meterworks.plans.audits import AuditRun
from meterworks.queries import sql
from meterworks.sources import TableFolder
from tests.brute_force import get_finding_kinds
from tests.support import (
    NOW,
    assert_same_rows,
    job_file,
    make_job_log,
    provider_lines,
    run_sql,
)

COLUMNS = """
    audit string, kind string, process string, feed string, file_date date, start_time string, line_no bigint,
    job_id string, position int, message string"""


def make_missing_hour_findings(feed: str, day: date, hours) -> list[dict]:
    base_finding = {
        "audit": "usage",
        "kind": "missing_hour",
        "process": "p",
        "feed": feed,
        "file_date": day,
    }
    return [base_finding | {"start_time": f"{hour:02d}:00:00"} for hour in hours]


def job_error(job_id: str, position: int, text: str) -> dict:
    message = f"Timestamp: 10:3{position} Message: {text}"
    return {
        "audit": "jobs",
        "kind": "job_error",
        "job_id": job_id,
        "position": position,
        "message": message,
    }


def test_groups_findings_into_one_incident_per_fault(spark):
    feb_1 = date(2024, 2, 1)
    feb_2 = date(2024, 2, 2)
    feb_10 = date(2024, 2, 10)
    findings = [
        *make_missing_hour_findings("a_NORTH", feb_1, [23]),
        *make_missing_hour_findings("b_NORTH", feb_1, [23]),
        *make_missing_hour_findings("a_NORTH", feb_2, [0, 12]),
        *make_missing_hour_findings("b_NORTH", feb_2, [0]),
        *make_missing_hour_findings("c_NORTH", feb_10, range(24)),
        {
            "audit": "usage",
            "kind": "missing_file",
            "process": "p",
            "feed": "c_NORTH",
            "file_date": feb_10,
        },
        {
            "audit": "delivery",
            "kind": "missing_file",
            "process": "up",
            "feed": "c_NORTH",
            "file_date": feb_10,
        },
        *make_missing_hour_findings("d_SOUTH", NOW.date(), [9, 10]),
        {"audit": "jobs", "kind": "stale_log", "job_id": "collect_d_SOUTH"},
        job_error("load", 1, "Node 7 refused"),
        job_error("load", 2, "Giving up"),
        job_error("purge", 4, "Node 12 refused"),
        {"audit": "usage", "kind": "invalid_provider", "feed": "odd"},
        {"audit": "usage", "kind": "malformed_input", "line_no": 3},
    ]
    feeds_df = spark.createDataFrame(
        [("p", feed) for feed in ("a_NORTH", "b_NORTH", "c_NORTH", "d_SOUTH")],
        ["process", "feed"],
    )
    attributed_df = incidents.attribute_findings(
        spark.createDataFrame(findings, COLUMNS), feeds_df, NOW
    )
    summary_df = incidents.summarize_incidents(
        incidents.assign_incidents(attributed_df)
    )
    assert_same_rows(
        summary_df.select(
            "cause", "subject", "finding_count", "audits", "feed_count", "job_count"
        ),
        [
            ("site_outage", "NORTH", 4, ["usage"], 2, 0),
            ("feed_outage", "a_NORTH", 1, ["usage"], 1, 0),
            ("feed_outage", "c_NORTH", 26, ["delivery", "usage"], 1, 0),
            ("feed_outage", "d_SOUTH", 3, ["jobs", "usage"], 1, 1),
            ("job_fault", "Node # refused", 3, ["jobs"], 0, 2),
            ("bad_configuration", "provider list", 2, ["usage"], 1, 0),
        ],
    )
    mail_groups = {
        alert.subject: alert.mail_group
        for alert in build_incident_alerts(summary_df).collect()
    }
    assert len(mail_groups) == 6
    assert (
        mail_groups["feed outage: c_NORTH"],
        mail_groups["feed outage: d_SOUTH"],
    ) == ("MCS_checker", "Job_failures")


def test_every_finding_belongs_to_exactly_one_incident(spark, data_dir, output):
    rows = follow_up.group_incidents(
        TableFolder(spark, data_dir), AuditRun(output, "run", NOW)
    ).collect()
    kinds = get_finding_kinds(data_dir)
    kinds["usage"] = [
        kind
        for (kind,) in run_sql(
            data_dir, sql.prepend_shared_ctes("SELECT kind FROM usage_findings")
        )[1]
    ]
    findings_df = spark.read.parquet(f"{output}/incident_findings")
    assert_same_rows(
        findings_df.select("audit", "kind"),
        [(audit, kind) for audit in kinds for kind in kinds[audit]],
    )
    assert_same_rows(
        findings_df.groupBy("incident_id").count(),
        [(row.incident_id, row.finding_count) for row in rows],
    )
    assert (
        spark.read.parquet(f"{output}/incident_alerts").count()
        == len(rows)
        < findings_df.count() / 5
    )


def test_ongoing_incident_keeps_its_id_and_alerts_once_until_resolved(
    spark, source_of, output
):
    def get_incident_ids_after(hours: int, healthy: bool = False) -> list[str]:
        now = NOW + timedelta(hours=hours)
        source = source_of(
            provider_lines=provider_lines("VMWARE_cinder"),
            job_files=[job_file("jobfiles/a.xml", night="true")],
            job_logs=[make_job_log("night", "a", now)] * healthy,
        )
        run = AuditRun(
            output, f"run{hours}", now, installation=Installation(delivery_processes=())
        )
        return [
            row.incident_id for row in follow_up.group_incidents(source, run).collect()
        ]

    (first_id,) = get_incident_ids_after(0)
    assert get_incident_ids_after(0) == get_incident_ids_after(1) == [first_id]
    assert get_incident_ids_after(2, healthy=True) == []
    (second_id,) = get_incident_ids_after(3)
    emails = "desk@corp.example", "ops@corp.example"
    assert_same_rows(
        spark.read.parquet(f"{output}/outbox").select(
            "run_id", "incident_id", "recipient"
        ),
        [
            (run, incident, email)
            for run, incident in (("run0", first_id), ("run3", second_id))
            for email in emails
        ],
    )
