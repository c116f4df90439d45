"""Test helpers for building small tables and comparing results regardless of row order."""

import json
import re
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from meterworks.sources.schemas import SCHEMAS

NOW = datetime(2024, 3, 4, 10, 40)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{f"decimal(18,{scale})": pa.decimal128(18, scale) for scale in (4, 5, 8)},
}


def config_docs(**documents) -> list[dict]:
    return [
        {
            "doc_name": name,
            "body": body if isinstance(body, str) else json.dumps(body, indent=2),
        }
        for name, body in documents.items()
    ]


def make_region_block(block_type: str, **go_live_dates: str | None) -> dict:
    return {
        "type": block_type,
        "regions": [{"name": name, "date": day} for name, day in go_live_dates.items()],
    }


# The email addresses are synthetic test data.
CONFIG_DOCS = config_docs(
    region_rules={
        "regions": [
            make_region_block("prod", NORTH="2024-01-01", SOUTH="2024-02-20"),
            make_region_block("lab", WEST=None),
        ]
    },
    mail_groups={
        "groups": [
            {"name": "MCS_checker", "members": ["metering@corp.example"]},
            {
                "name": "Job_failures",
                "members": [
                    "ops@corp.example",
                    "desk@corp.example",
                    "ops@corp.example",
                ],
            },
        ]
    },
)


def write_parquet(path: Path, table: str, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in re.findall(r"(\w+) (\w+(?:\(.*?\))?)", SCHEMAS[table])
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    for table in SCHEMAS:
        write_parquet(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def write_files(root: Path, files: dict[str, str | bytes | None]) -> str:
    """Write the given files under `root`, creating a directory for each entry whose content is None."""
    for name, content in files.items():
        path = root / name
        (path if content is None else path.parent).mkdir(parents=True, exist_ok=True)
        if content is not None:
            path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
    return str(root)


def read_rows(data_dir: str, table: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def read_text(output_dir: str) -> list[str]:
    """Return the lines of a text output directory in part-file order."""
    assert (Path(output_dir) / "_SUCCESS").exists()
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    ).split("\n")[:-1]


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all input columns to a shuffle or sort in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) (?:Exchange|Sort)\nInput .*", plan))
        )
    )


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Run the query and return each shuffle's row count to three significant digits, last shuffle first."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan)
    ]


def collect_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = result.collect() if isinstance(result, DataFrame) else result
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates. Only doubles are compared with a tolerance."""

    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    def extract_floats(rows: list[tuple]) -> list[float]:
        sorted_rows = sorted(rows, key=lambda row: (repr(mask_floats(row)), repr(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual = collect_rows(actual)
    expected = collect_rows(expected)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"extra rows such as {extra[:3]}, missing rows such as {missing[:3]}"
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-7
    )


def make_usage_line(
    line: str,
    line_no: int = 1,
    feed: str = "s1_NORTH_nova",
    day: date = date(2024, 2, 1),
    **overrides,
) -> dict:
    arrived_at = datetime(day.year, day.month, day.day, 0, 30)
    row = {
        "process": "nova_compute",
        "feed": feed,
        "file_date": day,
        "line_no": line_no,
        "arrived_at": arrived_at,
    }
    return row | {"line": line} | overrides


def make_usage_record(
    start_time: str = "00:00:00",
    server: str = "srv-1",
    units: str = "1",
    region: str = "NORTH",
) -> str:
    tags = f'ACCOUNT_CODE,"A1",SERVER,"{server}",ActionInProgress,"none",NetworkZone,"zone,1",TemplateName,"t"'
    return f"s1_{region}_nova,20240201,20240201,{start_time},00:59:59,5,{tags},1,CPU,{units}"


def provider_lines(*names: str) -> list[dict]:
    return [
        {"line_no": line_no, "line": json.dumps({"provider_name": name})}
        for line_no, name in enumerate(names, 1)
    ]


def make_listing_rows(*paths: str) -> list[dict]:
    """Build file listing rows, treating paths with a trailing slash as directories."""
    return [
        {
            "path": path.rstrip("/"),
            "is_dir": path.endswith("/"),
            "size_bytes": 0,
            "modified_at": NOW,
        }
        for path in paths
    ]


def make_upload_row(
    file_name: str, content: str, delivered_at: datetime, feed: str = "f1", **overrides
) -> dict:
    row = {
        "process": "consolidation_nova_compute",
        "feed": feed,
        "file_name": file_name,
    }
    return row | {"delivered_at": delivered_at, "content": content} | overrides


def job_file(path: str, **active: str) -> dict:
    jobs_xml = "".join(
        f'<Job id="{job_id}" active="{flag}"/>' for job_id, flag in active.items()
    )
    return {"path": path, "xml": f'<Jobs xmlns="urn:example:jobs">{jobs_xml}</Jobs>'}


def make_job_log(
    job_id: str,
    log_name: str,
    modified_at: datetime,
    body: str = "",
    xml: str | None = None,
) -> dict:
    document = (
        f'<Log><Job name="{job_id.title()}">{body}</Job></Log>' if xml is None else xml
    )
    return {
        "path": f"logs/{job_id}/{log_name}.xml",
        "job_id": job_id,
        "modified_at": modified_at,
        "xml": document,
    }


def make_summary_row(
    account: str,
    rate_code: str,
    day: date,
    units: str,
    rate: str,
    amount: str,
    **overrides,
) -> dict:
    usage_timestamp = datetime(day.year, day.month, day.day)
    return {
        "load_tracking_uid": 7,
        "year": day.year,
        "period": day.month,
        "account_code": account,
        "usage_start_date": usage_timestamp,
        "usage_end_date": usage_timestamp,
        "rate_code": rate_code,
        "resource_units": Decimal(units),
        "rate_value": Decimal(rate),
        "money_value": Decimal(amount),
        "start_date": day.replace(day=1),
        "end_date": day.replace(day=28),
        "rate_table": "STD",
    } | overrides


def make_detail_row(
    uid: int, line: int, account: str, rate_code: str, day: date, **overrides
) -> dict:
    return {
        "load_tracking_uid": 7,
        "detail_uid": uid,
        "detail_line": line,
        "account_code": account,
        "start_date": datetime(day.year, day.month, day.day, 1),
        "end_date": datetime(day.year, day.month, day.day, 23),
        "rate_code": rate_code,
        "accounting_start_date": day.replace(day=1),
        "accounting_end_date": day.replace(day=28),
    } | overrides


def make_ident_row(
    uid: int, line: int, ident_number: int, value: str | None, load_uid: int = 7
) -> dict:
    return {
        "load_tracking_uid": load_uid,
        "detail_uid": uid,
        "detail_line": line,
        "ident_number": ident_number,
        "ident_value": value,
    }
