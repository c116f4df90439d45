"""Run a user-supplied Spark SQL file and export the result, so new reports need no code changes."""

import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from meterworks.errors import stage
from meterworks.functions.export_format import NULL_TEXT, format_export_line
from meterworks.session import materialize
from meterworks.sinks.tables import replace_text
from meterworks.sources import Source
from meterworks.sources.schemas import SCHEMAS

PERIOD_SUMMARIES = Path(__file__).with_name("period_summaries.sql")


def run_sql(
    source: Source, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run `sql` with its source tables registered as temp views. `:name` parameters are bound, never interpolated."""
    for table in SCHEMAS:
        if re.search(rf"\b{table}\b", sql, re.IGNORECASE):
            source.read(table).createOrReplaceTempView(table)
    return source.spark.sql(sql, args=dict(parameters or {}))


def to_export_lines(df: DataFrame, null_text: str = NULL_TEXT) -> DataFrame:
    """Serialize each row to a `line` column in the plain export format, formatting values by data type."""
    # Rename columns by position, since a query may return duplicate column names.
    renamed_df = df.toDF(*(f"value_{index}" for index in range(len(df.columns))))
    typed_columns = [(col(field.name), field.dataType) for field in renamed_df.schema]
    return renamed_df.select(format_export_line(typed_columns, null_text).alias("line"))


def export_stored_query(
    source: Source,
    query_file: Path | str,
    parameters: Mapping[str, Any],
    output: str,
    null_text: str = NULL_TEXT,
) -> DataFrame:
    """Overwrite `<output>/stored_queries/<file name>` with the query result as text, and return the exported lines.

    The query runs once and is materialized before the export is overwritten, so a failing query leaves the previous
    export intact. Errors are raised as `StageFailed`.
    """
    with stage("read the query file"):
        sql = Path(query_file).read_text(encoding="utf-8")
    with stage("prepare the query"):
        lines = to_export_lines(run_sql(source, sql, parameters), null_text)
    with stage("run the query"):
        materialized_df = materialize(
            lines.withColumn("place", monotonically_increasing_id())
        )
    with stage("write the export"):
        replace_text(
            materialized_df.orderBy("place"),
            f"{output}/stored_queries/{Path(query_file).name}",
        )
    return materialized_df.drop("place")
