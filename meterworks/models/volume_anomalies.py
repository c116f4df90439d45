"""Detect hours with abnormally low or high volume for their feed. These pass the audit because they have records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, median, when

from meterworks.functions.times import to_epoch_hour, hour_start
from meterworks.operators.records import FEED, FEED_HOUR_KEY, filter_hourly_records

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed data.
_MAD_TO_SIGMA = 1.4826


def detect_volume_anomalies(
    lines: DataFrame, score_from: date, threshold: float = 3.5, min_hours: int = 24
) -> DataFrame:
    """Return the hours from `score_from` onward whose record count has an absolute robust z-score above `threshold`.

    Each feed's median and MAD are computed from earlier hours and are robust to outages and resends. Feeds with fewer
    than `min_hours` training hours are skipped. The medians are exact: a feed has only one count per calendar hour.
    """
    window = Window.partitionBy(*FEED)
    is_training = col("hour") < to_epoch_hour(lit(score_from), lit(0))
    training_count = when(is_training, col("record_count"))
    mad = median(F.abs(training_count - col("baseline"))).over(window)
    score = (col("record_count") - col("baseline")) / greatest(
        _MAD_TO_SIGMA * mad, lit(1.0)
    )
    return (
        filter_hourly_records(lines)
        .groupBy(*FEED_HOUR_KEY)
        .agg(count("*").alias("record_count"))
        .withColumns(
            {
                "baseline": median(training_count).over(window),
                "known": count(training_count).over(window),
            }
        )
        .withColumn("score", score)
        .filter(
            ~is_training & (col("known") >= min_hours) & (F.abs("score") > threshold)
        )
        .select(
            *FEED,
            hour_start(col("hour")).alias("hour_start"),
            "record_count",
            "baseline",
            "score"
        )
    )
