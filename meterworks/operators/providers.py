"""The provider list, which decides the feeds that the hourly audit checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from meterworks.functions.json_objects import parse_object, string_value
from meterworks.operators.frames import with_columns_computed_once
from meterworks.operators.joins import lookup_join
from meterworks.operators.records import FEED

# A provider name's suffix identifies the type of usage it meters. VMware offers no extra volumes, so its volume
# providers are not expected to produce records.
PROCESS_BY_SUFFIX = {"_nova": "nova_compute", "_cinder": "cinder_volume"}
SILENT_SUFFIX = "_cinder"
SILENT_PLATFORM = "VMWARE"

CHECKED = "checked"
IGNORED = "ignored"
INVALID = "invalid"
MALFORMED = "malformed"


def _infer_process_from_name(name: Column) -> Column:
    return coalesce(
        *(
            when(name.endswith(suffix), process)
            for suffix, process in PROCESS_BY_SUFFIX.items()
        )
    )


def classify_providers(provider_lines: DataFrame) -> DataFrame:
    """Add `provider_name`, its `status`, the `process` to audit, and a `parse_error` if no name can be parsed."""
    parsed = with_columns_computed_once(
        provider_lines, _entry=parse_object(col("line"), "provider_name variant")
    )
    name = col("provider_name")
    status = (
        when(name.isNull(), MALFORMED)
        .when(name.endswith(SILENT_SUFFIX) & name.contains(SILENT_PLATFORM), IGNORED)
        .when(_infer_process_from_name(name).isNull(), INVALID)
        .otherwise(CHECKED)
    )
    return with_columns_computed_once(
        parsed, provider_name=string_value(col("_entry.provider_name"))
    ).select(
        *provider_lines.columns,
        name,
        status.alias("status"),
        when(status == CHECKED, _infer_process_from_name(name)).alias("process"),
        when(col("_entry").isNull(), "bad_json")
        .when(name.isNull(), "no_name")
        .alias("parse_error"),
    )


def get_audited_feeds(providers: DataFrame) -> DataFrame:
    """Return the distinct process and feed pairs that are expected to write a record every hour."""
    checked_providers = providers.filter(col("status") == CHECKED)
    return checked_providers.select(
        "process", col("provider_name").alias("feed")
    ).distinct()


def provider_roster(providers: DataFrame) -> DataFrame:
    """Return one row per line of the provider list, flagging names that duplicate an earlier line."""
    named_providers = providers.dropna(subset="provider_name")
    first_lines = named_providers.groupBy("provider_name").agg(
        F.min("line_no").alias("first_line")
    )
    is_duplicate = coalesce(col("line_no") > col("first_line"), lit(False))
    return lookup_join(providers, first_lines, ["provider_name"], "left").select(
        "line_no", "provider_name", "status", "process", is_duplicate.alias("is_repeat")
    )


def unaudited_feeds(providers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the feeds that write usage but are not covered by the hourly audit, with the reason."""
    feed_stats = lines.groupBy(*FEED).agg(
        count("*").alias("line_count"),
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
    )
    listed_feeds = providers.select(
        col("provider_name").alias("feed"), "status", col("process").alias("audited")
    )
    reason = (
        when(col("status").isNull(), "not_listed")
        .when(col("status") == INVALID, "invalid_name")
        .when(col("status") == IGNORED, "ignored")
        .when(col("audited") != col("process"), "wrong_process")
    )
    return (
        feed_stats.join(listed_feeds.distinct(), "feed", "left")
        .select(*FEED, reason.alias("reason"), "line_count", "first_date", "last_date")
        .dropna(subset="reason")
    )
