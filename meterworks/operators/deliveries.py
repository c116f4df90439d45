"""Detect missing, late, truncated and resent daily files that feeds deliver for consolidation.

A file may be delivered many times; each delivery replaces the previous one.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    explode,
    expr,
    isnull,
    least,
    left,
    length,
    lit,
    posexplode_outer,
    replace,
    sha2,
    split,
    stack,
    struct,
    trunc,
    unhex,
    when,
)

from meterworks.functions.text import path_name, path_parent
from meterworks.functions.times import daily_file_date, explode_days, seconds_between
from meterworks.operators.findings import (
    MISSING_DIRECTORY,
    MISSING_FILE,
    union_findings,
)
from meterworks.operators.frames import (
    create_single_column_df,
    with_columns_computed_once,
)
from meterworks.operators.joins import lookup_join
from meterworks.operators.listing import (
    filter_entries_under,
    filter_files_under,
    flag_listed,
)
from meterworks.operators.records import FEED, FEED_DAY_KEY, build_daily_file_path
from meterworks.operators.sequences import with_previous_row
from meterworks.periods import DayRange
from meterworks.session import materialize
from meterworks.sources.schemas import UPLOAD_TREE

# Processes for which every feed must deliver one file per day.
DELIVERY_PROCESSES = (
    "consolidation_backups",
    "consolidation_cinder_volume",
    "consolidation_nova_compute",
)
UPLOAD_PREFIX = "consolidation_"

DELIVERY = [*FEED_DAY_KEY, "delivered_at"]

LATE_AFTER = timedelta(hours=6)


def to_upload_process(collector_process: Column) -> Column:
    """Return the name of the process under which a collector's files are delivered."""
    return concat(lit(UPLOAD_PREFIX), collector_process)


def _with_upload_process(lines: DataFrame) -> DataFrame:
    return lines.withColumn("process", to_upload_process(col("process")))


def split_content_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, ignoring one trailing newline. An empty file yields an empty array."""
    text = when(
        content.contains("\r"), replace(content, lit("\r\n"), lit("\n"))
    ).otherwise(content)
    trimmed_text = when(content.endswith("\n"), left(text, length(text) - 1)).otherwise(
        text
    )
    return when(content == "", array()).otherwise(split(trimmed_text, "\n"))


def with_file_date(uploads: DataFrame) -> DataFrame:
    """Add `file_date`, which is null unless the file name is exactly yyyyMMdd.txt with a valid date."""
    return with_columns_computed_once(
        uploads, file_date=daily_file_date(col("file_name"))
    )


def filter_daily_deliveries(uploads: DataFrame) -> DataFrame:
    return with_file_date(uploads).dropna(subset="file_date")


def filter_collectable_deliveries(
    uploads: DataFrame, processes: Sequence[str] = DELIVERY_PROCESSES
) -> DataFrame:
    """Return the deliveries of daily files for known processes."""
    return filter_daily_deliveries(uploads.filter(col("process").isin(*processes)))


def find_uncollectable_deliveries(
    uploads: DataFrame, processes: Sequence[str] = DELIVERY_PROCESSES
) -> DataFrame:
    """Return the deliveries that have an unknown process or an invalid file name, with the `reason`."""
    reason = when(~col("process").isin(*processes), "unknown_process").when(
        isnull("file_date"), "bad_file_name"
    )
    return (
        with_file_date(uploads)
        .select(*uploads.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the time and row count (`copies`) of each daily file's latest delivery, without reading its content."""
    delivery_counts = deliveries.groupBy(*DELIVERY).agg(count("*").alias("copies"))
    latest = F.max(struct("delivered_at", "copies")).alias("latest")
    return (
        delivery_counts.groupBy(*FEED_DAY_KEY)
        .agg(latest)
        .select(*FEED_DAY_KEY, "latest.*")
    )


def explode_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery into lines numbered from 1. An empty file yields one row with a null line."""
    lines = deliveries.select(
        *DELIVERY,
        posexplode_outer(split_content_lines(col("content"))).alias("index", "line"),
    )
    return lines.select(
        *DELIVERY, (col("index").cast("bigint") + 1).alias("line_no"), "line"
    )


def audit_deliveries(
    listing: DataFrame, days: DayRange, processes: Sequence[str] = DELIVERY_PROCESSES
) -> DataFrame:
    """Return one finding per day for each missing process directory, and one for each undelivered daily file.

    Feeds are discovered from the listing: every direct subdirectory of a process is a feed, even if it is empty.
    """
    expected_dirs = create_single_column_df(
        listing.sparkSession, "process", sorted(set(processes))
    )
    expected_dirs = expected_dirs.withColumn(
        "directory", concat_ws("/", lit(UPLOAD_TREE), "process")
    )
    process_entries = listing.filter(
        col("path").isin([f"{UPLOAD_TREE}/{process}" for process in processes])
    )
    directories = flag_listed(
        expected_dirs, col("directory"), process_entries, "listed"
    )

    missing_dirs = directories.filter(~col("listed")).select(
        lit(MISSING_DIRECTORY).alias("kind"),
        "process",
        col("directory").alias("path"),
        explode_days(days).alias("file_date"),
    )
    subdirectories = (
        filter_entries_under(listing, UPLOAD_TREE)
        .filter("is_dir")
        .select(
            path_parent(col("path")).alias("directory"),
            path_name(col("path")).alias("feed"),
        )
    )
    missing_files = (
        subdirectories.join(directories.filter("listed"), "directory")
        .select(
            lit(MISSING_FILE).alias("kind"),
            *FEED,
            explode_days(days).alias("file_date"),
        )
        .withColumn("path", build_daily_file_path(UPLOAD_TREE))
        .join(filter_files_under(listing, UPLOAD_TREE), "path", "left_anti")
    )
    return union_findings(missing_dirs, missing_files)


def reconcile_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each daily file's latest delivery with the collector's lines, comparing them as multisets.

    To reduce shuffle size, lines are hashed with SHA-256 and those of undelivered files are dropped first.
    """
    deliveries = filter_daily_deliveries(
        uploads.filter(col("process").startswith(UPLOAD_PREFIX))
    )
    latest = materialize(get_latest_deliveries(deliveries))
    digest = unhex(sha2("line", 256)).alias("digest")
    delivered = (
        explode_delivery_lines(deliveries)
        .select(*DELIVERY, digest)
        .join(latest, DELIVERY)
    )
    collected = (
        _with_upload_process(lines)
        .select(*FEED_DAY_KEY, digest)
        .join(latest, FEED_DAY_KEY, "left_semi")
    )
    # Divide by `copies`, since duplicate delivery rows repeat every line. Exclude the null row of an empty file.
    deduplicated_count = expr(
        "count_if(copies > 0 AND digest IS NOT NULL) DIV coalesce(max(copies), 1)"
    )
    delivered_count = col("sent")
    collected_count = col("held")
    return (
        delivered.unionByName(collected, allowMissingColumns=True)
        .groupBy(*FEED_DAY_KEY, "digest")
        .agg(deduplicated_count.alias("sent"), count_if(isnull("copies")).alias("held"))
        .groupBy(*FEED_DAY_KEY)
        .agg(
            F.sum(delivered_count).alias("delivered_lines"),
            F.sum(collected_count).alias("collector_lines"),
            F.sum(collected_count - least(delivered_count, collected_count)).alias(
                "missing_lines"
            ),
            F.sum(delivered_count - least(delivered_count, collected_count)).alias(
                "extra_lines"
            ),
        )
    )


def files_to_resend(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Find files with lines appended after their latest delivery. Those lines never reach billing unless resent."""
    latest = (
        filter_daily_deliveries(uploads)
        .groupBy(*FEED_DAY_KEY)
        .agg(F.max("delivered_at").alias("delivered_at"))
    )
    appends = _with_upload_process(lines).groupBy(*FEED_DAY_KEY, "arrived_at").count()
    return (
        lookup_join(appends, latest, FEED_DAY_KEY)
        .filter(col("arrived_at") > col("delivered_at"))
        .groupBy(*FEED_DAY_KEY, "delivered_at")
        .agg(
            F.sum("count").alias("unsent_lines"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def delivery_lateness(
    uploads: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Summarize delays from end of day to first delivery, with late and resent file counts, per feed and month."""
    day_end = date_add("file_date", 1).cast("timestamp_ntz")
    file_stats = (
        filter_daily_deliveries(uploads)
        .groupBy(*FEED_DAY_KEY)
        .agg(
            seconds_between(day_end, F.min("delivered_at")).alias("delay"),
            (F.min("delivered_at") < F.max("delivered_at")).alias("resent"),
        )
    )
    return file_stats.groupBy(
        *FEED, trunc("file_date", "month").alias("file_month")
    ).agg(
        count("*").alias("file_count"),
        count_if(col("delay") > late_after.total_seconds()).alias("late_files"),
        count_if("resent").alias("resent_files"),
        avg("delay").alias("mean_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )


def redelivery_changes(uploads: DataFrame) -> DataFrame:
    """Return the change in each line's occurrence count between consecutive deliveries of a file.

    Deliveries are paired by timestamp only. Each line counts +1 in its own delivery's diff and -1 in the next, which
    avoids joining file contents to each other or splitting files that were delivered only once.
    """
    file_key = [*FEED, "file_name"]
    delivery_key = [*file_key, "delivered_at"]
    redeliveries = with_previous_row(
        uploads.select(*delivery_key).distinct(), file_key, "delivered_at"
    ).dropna(subset="previous")
    diff_sides = stack(lit(2), "delivered_at", lit(1), "previous.delivered_at", lit(-1))
    signed_deliveries = redeliveries.select(
        *file_key,
        col("delivered_at").alias("resent_at"),
        diff_sides.alias("delivered_at", "sign"),
    )
    return (
        uploads.join(materialize(signed_deliveries), delivery_key)
        .dropDuplicates([*delivery_key, "sign"])
        .select(
            *file_key,
            "resent_at",
            "sign",
            explode(split_content_lines(col("content"))).alias("line"),
        )
        .groupBy(*file_key, col("resent_at").alias("delivered_at"), "line")
        .agg(F.sum("sign").alias("change"))
        .filter(col("change") != 0)
    )
