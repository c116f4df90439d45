"""Month-to-date charges, updated incrementally as loads are posted."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterworks.functions.amounts import MONEY_TOTAL_TYPE, sum_or_zero
from meterworks.operators.charges import ACCOUNT_PERIOD_KEY, PERIOD_KEY, rtrim_strings
from meterworks.sinks.versioned import MergeTable
from meterworks.streaming.runner import for_each_batch

_ACCOUNT_DAY_KEYS = [*ACCOUNT_PERIOD_KEY, "usage_date"]
_MONTH_TO_DATE_SCHEMA = f"""
    year int, period int, account_code string, usage_date date, money {MONEY_TOTAL_TYPE}, money_to_date decimal(38,4)"""


def _merge_charges(stored: DataFrame, posted: DataFrame) -> DataFrame:
    daily_df = (
        stored.drop("money_to_date")
        .unionByName(posted)
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(sum_or_zero("money").alias("money"))
    )
    cumulative_window = Window.partitionBy(*ACCOUNT_PERIOD_KEY).orderBy("usage_date")
    return daily_df.withColumn("money_to_date", F.sum("money").over(cumulative_window))


def track_month_to_date(
    summary_df: DataFrame, output: str, every: timedelta | None = None
) -> DataFrame:
    """Maintain daily and cumulative charges per account in `<output>/month_to_date`, with no cutoff for late data.

    Each micro-batch rewrites the affected periods and uses its batch ID as the table version. A batch whose version
    already exists has been applied and is skipped.
    """

    def get_table(df: DataFrame) -> MergeTable:
        return MergeTable(
            df.sparkSession,
            f"{output}/month_to_date",
            _MONTH_TO_DATE_SCHEMA,
            PERIOD_KEY,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        charges_table = get_table(batch_df)
        if batch_id >= charges_table.next_version():
            dated_df = rtrim_strings(batch_df).withColumn(
                "usage_date", col("usage_start_date").cast("date")
            )
            posted = (
                dated_df.dropna(subset="usage_date")
                .groupBy(*_ACCOUNT_DAY_KEYS)
                .agg(sum_or_zero("money_value").alias("money"))
            )
            charges_table.merge(posted, _merge_charges, batch_id)

    for_each_batch(summary_df, output, "month_to_date", process_batch, every)
    return get_table(summary_df).read()
