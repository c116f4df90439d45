"""Quarantine malformed input, preserving its raw text for repair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from meterworks.functions.text import is_blank
from meterworks.functions.xml_documents import is_well_formed
from meterworks.operators.frames import union_all
from meterworks.operators.providers import classify_providers
from meterworks.operators.records import build_daily_file_path, filter_rejected_lines

# When accepted and quarantined rows are written in one pass, the `status` partition column separates them.
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def with_status(df: DataFrame, is_valid: Column) -> DataFrame:
    return df.withColumn("status", when(is_valid, ACCEPTED).otherwise(QUARANTINED))


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(col("status") == ACCEPTED).drop("status")


def _to_quarantine_rows(
    df: DataFrame,
    source: str,
    location: Column,
    line_no: Column,
    reason: Column,
    raw_column: str,
) -> DataFrame:
    return df.select(
        lit(source).alias("source"),
        location.alias("location"),
        line_no.cast("bigint").alias("line_no"),
        when(is_blank(col(raw_column)), "blank").otherwise(reason).alias("reason"),
        col(raw_column).alias("raw"),
    )


def _find_malformed_documents(documents: DataFrame, source: str) -> DataFrame:
    malformed = documents.filter(~is_well_formed(col("xml")))
    return _to_quarantine_rows(
        malformed, source, col("path"), lit(None), lit("bad_xml"), "xml"
    )


def find_malformed_inputs(
    lines: DataFrame, provider_lines: DataFrame, job_files: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return malformed usage lines, provider lines, job files and job logs, each with its location and rejection reason."""
    line_no = col("line_no")
    malformed_providers = classify_providers(provider_lines).dropna(
        subset="parse_error"
    )
    return union_all(
        [
            _to_quarantine_rows(
                filter_rejected_lines(lines),
                "usage_lines",
                build_daily_file_path(),
                line_no,
                col("reason"),
                "line",
            ),
            _to_quarantine_rows(
                malformed_providers,
                "provider_lines",
                lit("providers"),
                line_no,
                col("parse_error"),
                "line",
            ),
            _find_malformed_documents(job_files, "job_files"),
            _find_malformed_documents(logs, "job_logs"),
        ]
    )
