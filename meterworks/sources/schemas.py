"""Input table schemas. Schemas are always declared explicitly, never inferred."""

from pyspark.sql.types import StructType

from meterworks.errors import SchemaMismatch

SCHEMAS = {
    # Charges per load, account, rate and usage day.
    "bill_summary": """
        load_tracking_uid bigint, year int, period int, account_code string,
        usage_start_date timestamp_ntz, usage_end_date timestamp_ntz, rate_code string,
        resource_units decimal(18,5), rate_value decimal(18,8), money_value decimal(18,4),
        start_date date, end_date date, rate_table string""",
    # Charges per detail line and rate. A detail line covers one server for one day.
    "bill_detail": """
        load_tracking_uid bigint, detail_uid bigint, detail_line int, account_code string,
        start_date timestamp_ntz, end_date timestamp_ntz, rate_code string,
        resource_units decimal(18,5), money_value decimal(18,4),
        accounting_start_date date, accounting_end_date date""",
    # Name/value tags for detail lines, and the lookup table of tag names.
    "detail_idents": """
        load_tracking_uid bigint, detail_uid bigint, detail_line int, ident_number bigint, ident_value string""",
    "ident_names": "ident_number bigint, ident_name string",
    # Raw lines from the collectors' daily files.
    "usage_lines": """
        feed string, process string, file_date date, line_no bigint, line string, arrived_at timestamp_ntz""",
    # One row per delivery of a daily file for consolidation.
    "upload_files": "feed string, process string, file_name string, delivered_at timestamp_ntz, content string",
    "file_listing": "path string, is_dir boolean, size_bytes bigint, modified_at timestamp_ntz",
    "provider_lines": "line_no bigint, line string",
    "config_docs": "doc_name string, body string",
    "job_files": "path string, xml string",
    "job_logs": "path string, job_id string, modified_at timestamp_ntz, xml string",
    # Archived logs, stored separately from the logs that the audits read.
    "job_log_archive": "path string, job_id string, modified_at timestamp_ntz, xml string",
    # Invocations of the audit and hour range tools, with their raw arguments.
    "run_requests": """
        request_id bigint, tool string, requested_at timestamp_ntz, year_arg int, month_arg string, day_arg int,
        hours_arg string, feed string, start_text string, end_text string""",
}

BILLING_TABLES = ("bill_summary", "bill_detail", "detail_idents", "ident_names")

# The top-level directories of an installation, as they appear in file_listing.
COLLECTOR_TREE = "collectors"
UPLOAD_TREE = "upload"
JOB_FILE_TREE = "jobfiles"
LOG_TREE = "logs"


def get_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise SchemaMismatch if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in get_schema(table)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
