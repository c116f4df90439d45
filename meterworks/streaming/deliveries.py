"""Streaming ingestion of daily file deliveries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from meterworks.operators.deliveries import (
    DELIVERY_PROCESSES,
    filter_collectable_deliveries,
    find_uncollectable_deliveries,
)
from meterworks.operators.frames import collect_distinct_values, is_one_of
from meterworks.plans.collection import CollectedFiles
from meterworks.sinks.versioned import AppendTable
from meterworks.streaming.runner import for_each_batch

_DELIVERY_KEYS = ["process", "feed", "file_name", "delivered_at"]


def collect_files(
    uploads_df: DataFrame,
    output: str,
    every: timedelta | None = None,
    processes: Sequence[str] = DELIVERY_PROCESSES,
) -> DataFrame:
    """Update the collected files table under `output` and return its files. Deliveries may arrive out of order.

    The batch collection job writes to the same table. Deliveries with an unexpected file name or process are
    appended to `<output>/stray_deliveries`.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        rejected_df = find_uncollectable_deliveries(batch_df, processes).withColumn(
            "month", trunc("delivered_at", "month")
        )
        if months := collect_distinct_values(rejected_df, ["month"]):
            table = AppendTable(
                batch_df.sparkSession,
                f"{output}/stray_deliveries",
                rejected_df.schema,
                ["month"],
            )
            table.append_missing(
                rejected_df.dropDuplicates(_DELIVERY_KEYS),
                _DELIVERY_KEYS,
                among=is_one_of(["month"], months),
            )
        CollectedFiles(batch_df.sparkSession, output).collect(
            filter_collectable_deliveries(batch_df, processes)
        )

    for_each_batch(uploads_df, output, "collected_files", process_batch, every)
    return CollectedFiles(uploads_df.sparkSession, output).files()
