"""Tests that each CLI command dispatches to its job and returns the exit code a scheduler expects."""

from pathlib import Path

import pytest

from meterworks.cli import STREAM_INPUTS, main
from meterworks.plans.stored_query import PERIOD_SUMMARIES
from tests.support import make_listing_rows, read_text, write_files, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("command", "status", "written"),
    [
        (["export", "--pattern", "%srv-prd%"], 0, "export"),
        (["close"], 0, "2024-02/export"),
        (["backfill", "--first", "2024-01", "--last", "2024-01"], 0, None),
        (["extract"], 0, "control_totals"),
        (
            [
                "sql",
                str(PERIOD_SUMMARIES),
                "--parameters",
                '{"year": 2024, "period": 2}',
            ],
            0,
            "stored_queries",
        ),
        (["sql", str(PERIOD_SUMMARIES)], 3, None),
        (
            ["usage-audit", "--hours", "up_to_now"],
            1,
            "outbox/run_id=20240304T104000/audit=usage",
        ),
        (["usage-audit", "--day", "20240230"], 2, None),
        (
            ["delivery-audit", "--month", "CURMON", "--run-id", "a"],
            1,
            "findings/run_id=a/audit=delivery",
        ),
        (["delivery-audit", "--month", "02", "--year", "2023", "--day", "29"], 2, None),
        (["triage"], 0, "findings"),
        (["triage", "--job-file", "jobfiles/absent.xml"], 3, None),
        (["audit-all"], 1, "outbox"),
        (["incidents"], 1, "incidents"),
        (["report", "--delivery-processes", "a,b"], 1, "reports"),
        (["delivery-audit", "--delivery-processes", ""], 0, "findings"),
        (["collect"], 0, None),
        (["charge", "--rate-table", "STD"], 0, "split/route=prod"),
        (["split", "--collected", "absent"], 3, None),
        (["split", "--log-date", "20240229"], 0, "route=non_prod"),
        *((["stream", name], 0, "checkpoints") for name in STREAM_INPUTS),
        (["stream", "stale-jobs", "--every", "5"], 2, None),
        (["query", "revenue_rollup"], 0, "revenue_rollup"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_command_exit_code_and_output(data_dirs, output, command, status, written):
    common_args = [
        "--tables",
        data_dirs["empty"],
        "--output",
        output,
        "--now",
        "2024-03-04T11:40+01:00",
    ]
    assert main([*command, *common_args]) == status
    assert Path(output, written).exists() if written else not Path(output).exists()


def test_hours_command_preserves_start_minutes(output):
    assert main(["hours", "201803110030", "201803110300", "--output", output]) == 0
    assert read_text(f"{output}/hours") == [
        f"2018-03-11 0{hour}:30:00" for hour in range(3)
    ]
    assert main(["hours", "201803110030", "201803110030", "--output", output]) == 2


def test_load_usage_ingests_directory_tree(spark, tmp_path, output):
    root = write_files(tmp_path / "tree", {"p/f/20240201.txt": "a,b,c,d\n"})
    assert main(["load-usage", root, "--output", output]) == 0
    assert spark.read.parquet(f"{output}/usage_records").first().start_time == "d"


def test_load_logs_ingests_directory_tree(spark, tmp_path, output):
    root = write_files(
        tmp_path / "tree", {"job/1.xml": "<Log><message>hello</message></Log>"}
    )
    assert main(["load-logs", root, "--output", output]) == 0
    assert spark.read.parquet(f"{output}/log_messages").first().message_text == "hello"


def test_delivery_audit_requires_only_file_listing(spark, tmp_path, output):
    write_parquet(
        tmp_path / "file_listing.parquet", "file_listing", make_listing_rows("upload/")
    )
    assert main(["delivery-audit", "--tables", str(tmp_path), "--output", output]) == 1
    assert [
        row.recipient for row in spark.read.parquet(f"{output}/outbox").collect()
    ] == [None]
