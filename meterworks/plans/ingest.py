"""Ingest raw input into tables: usage records, metered totals, log messages, listings, and quarantined input."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when

from meterworks import storage
from meterworks.errors import MissingInput
from meterworks.operators import metering
from meterworks.operators.job_logs import summarize_logs, explode_messages, parse_logs
from meterworks.operators.listing import describe_entries
from meterworks.operators.quarantine import (
    ACCEPTED,
    QUARANTINED,
    filter_accepted,
    find_malformed_inputs,
    with_status,
)
from meterworks.operators.records import FEED_DAY_KEY, parse_lines
from meterworks.periods import DayRange
from meterworks.plans import inputs
from meterworks.session import configure, materialize
from meterworks.sinks.tables import (
    rebalance_by,
    truncate_partitions,
    read_table,
    overwrite_partitions,
    replace_table,
)
from meterworks.sources import Source
from meterworks.sources.crawl import list_directory_trees
from meterworks.sources.raw_files import read_log_tree, read_usage_tree


def replace_days(df: DataFrame, path: str, days: DayRange | None) -> DataFrame:
    """Overwrite the partitions for `days` (default: the dates in `df`) and return the stored rows for those days.

    The table is partitioned by status and file date. Both statuses of a day are replaced, even if one is now empty.
    """
    partition_cols = ["status", "file_date"]
    written_partitions = overwrite_partitions(df, path, partition_cols)
    target_days = set(days) if days else {day for _, day in written_partitions}
    truncate_partitions(
        df,
        path,
        partition_cols,
        set(product((ACCEPTED, QUARANTINED), target_days)) - written_partitions,
    )
    return read_table(df.sparkSession, path, df.schema).filter(
        col("file_date").isin(target_days)
    )


def ingest_usage_tree(
    spark: SparkSession, root: str, output: str, days: DayRange | None = None
) -> DataFrame:
    """Load the daily files under `root`, optionally limited to `days`, and return each file's line counts.

    `<output>/usage_records` is partitioned by status and file date. Parsed records are accepted; all other lines are
    quarantined with their path and `parse_error`. Only the loaded days are overwritten, for both statuses.
    """
    lines = read_usage_tree(configure(spark), root, days).select(
        *FEED_DAY_KEY, "path", "line"
    )
    is_valid = isnull("parse_error")
    parsed_df = with_status(parse_lines(rebalance_by(lines, ["file_date"])), is_valid)
    parsed_df = parsed_df.withColumn("line", when(~is_valid, col("line")))
    stored_df = replace_days(parsed_df, f"{output}/usage_records", days)
    return stored_df.groupBy(*FEED_DAY_KEY).agg(
        count("*").alias("line_count"),
        count_if(is_valid).alias("record_count"),
        count("parse_error").alias("rejected_count"),
    )


def list_tree(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Overwrite `<output>/listing` with a recursive listing of `root`; paths are relative to its parent directory."""
    if not storage.exists(spark, root):
        raise MissingInput(f"{root} does not exist")
    parent, _, name = storage.qualify_path(spark, root).rpartition("/")
    return replace_table(
        describe_entries(list_directory_trees(spark, f"{parent}/", [name])),
        f"{output}/listing",
    )


def aggregate_metered_usage(
    source: Source, output: str, days: DayRange | None = None
) -> DataFrame:
    """Aggregate the metered units for `days` (default: all) and return the stored totals.

    `<output>/metered_usage` is partitioned by status and file date. Totals are accepted; incomplete lines are
    quarantined in the `incomplete` column. Only the processed days are overwritten.
    """
    usage_totals = with_status(
        metering.aggregate_usage(inputs.usage_lines(source, days)), isnull("incomplete")
    )
    stored_df = replace_days(
        rebalance_by(usage_totals, ["file_date"]), f"{output}/metered_usage", days
    )
    return metering.filter_metered_totals(filter_accepted(stored_df))


def _store_messages(logs: DataFrame, output: str) -> DataFrame:
    messages = with_status(explode_messages(logs), ~col("malformed")).drop("malformed")
    return filter_accepted(
        replace_table(messages, f"{output}/log_messages", ["status"])
    )


def flatten_job_logs(source: Source, output: str) -> DataFrame:
    """Replace `<output>/log_messages` with one accepted row per message and one quarantined row per malformed log."""
    return _store_messages(parse_logs(inputs.job_logs(source)), output)


def ingest_log_tree(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Load the XML logs under `root`, each in its own encoding, and return each file's errors or rejection `reason`.

    `<output>/log_messages` is overwritten as in `flatten_job_logs`. Each file is read and parsed once.
    """
    logs = materialize(parse_logs(read_log_tree(configure(spark), root)))
    _store_messages(logs, output)
    return summarize_logs(logs)


def quarantine_malformed(source: Source, output: str) -> DataFrame:
    """Overwrite `<output>/quarantine` with every malformed usage line, provider line, job file and job log."""
    tables = map(
        source.read, ["usage_lines", "provider_lines", "job_files", "job_logs"]
    )
    return replace_table(find_malformed_inputs(*tables), f"{output}/quarantine")
