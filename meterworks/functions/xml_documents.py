"""Parse XML job definitions and job logs in Arrow batches.

Spark's built-in XML functions are unsuitable: `xpath` fails the task on a malformed document, and `from_xml`
accepts trailing content after the root and requires elements at a fixed depth. For a malformed document,
`content` is null and `reason` holds the parse error. External entities are never fetched.
"""

import sys
from collections.abc import Callable
from typing import Any
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ERROR, WARNING = "ERROR", "WARNING"

_MESSAGE_SCHEMA = "struct<position int, message_type string, message_time string, message_text string, is_error boolean>"


def _parse_xml_column(
    xml: Column, extract_content: Callable[[Element], Any], content_ddl: str
) -> Column:
    spark_type = DataType.fromDDL(f"struct<content {content_ddl}, reason string>")
    arrow_type = to_arrow_type(spark_type)

    def parse_document(text: str | None) -> tuple:
        try:
            return extract_content(ElementTree.fromstring(text or "")), None
        except ElementTree.ParseError as error:
            return None, str(error)

    @arrow_udf(spark_type)
    def read_xml(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(document.as_py()) for document in documents], arrow_type
        )

    return read_xml(xml)


def _find_messages(root: Element) -> list[Element]:
    return [element for element in root.iter("message") if element is not root]


def _message_level(message: Element) -> str:
    return message.get("type", "").strip()


def is_well_formed(xml: Column) -> Column:
    return _parse_xml_column(xml, lambda root: True, "boolean")["reason"].isNull()


def parse_job_entries(xml: Column, namespace: str) -> Column:
    """Extract the `id` and `active` attributes of the root's Job children in `namespace`."""

    def extract_jobs(root: Element) -> list[tuple]:
        return [
            (job.get("id"), job.get("active"))
            for job in root
            if job.tag == f"{{{namespace}}}Job"
        ]

    return _parse_xml_column(
        xml, extract_jobs, "array<struct<id string, active string>>"
    )


def parse_log_content(xml: Column, level: str | None = None) -> Column:
    """Extract the job name and the log messages at any depth, optionally filtered by `level`.

    Positions are assigned in document order before filtering. A message's text ends at its first child element.
    """

    def extract_log(root: Element) -> tuple:
        job = root.find("Job")
        messages = [
            (
                position,
                message.get("type"),
                message.get("time"),
                message.text or None,
                _message_level(message) == ERROR,
            )
            for position, message in enumerate(_find_messages(root), start=1)
            if level is None or _message_level(message) == level
        ]
        return None if job is None else job.get("name"), messages

    return _parse_xml_column(
        xml, extract_log, f"struct<job_name string, messages array<{_MESSAGE_SCHEMA}>>"
    )


def count_errors_and_warnings(xml: Column) -> Column:
    """Count a log's errors and warnings, for jobs that need no message text. Return null if the log is malformed."""

    def count_levels(root: Element) -> tuple[int, int]:
        levels = [_message_level(message) for message in _find_messages(root)]
        return levels.count(ERROR), levels.count(WARNING)

    return _parse_xml_column(
        xml, count_levels, "struct<errors bigint, warnings bigint>"
    )["content"]
