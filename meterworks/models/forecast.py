"""Forecast each account's charges from the linear trend of its daily charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, greatest, lit

from meterworks.errors import InvalidArgument
from meterworks.functions.times import in_date_range
from meterworks.periods import DayRange


def forecast_charges(
    summary: DataFrame, history: DayRange, horizon: DayRange
) -> DataFrame:
    """Fit a least-squares line to each account's daily charges in `history` and sum it over `horizon`, floored at 0.

    Days without charges count as zero. They contribute nothing to either regression sum, so the series needs no
    gap filling. Both sums remain exact decimals until the final division.
    """
    num_days = len(history)
    if num_days < 2:
        raise InvalidArgument("a trend needs at least two days of history")
    history_midpoint = (num_days - 1) / 2
    day_sum_of_squares = num_days * (num_days**2 - 1) / 12
    horizon_midpoint = (horizon.first - history.first).days + (len(horizon) - 1) / 2

    usage_date = col("usage_start_date").cast("date")
    daily_charges = (
        summary.dropna(subset=["account_code", "money_value"])
        .filter(in_date_range(usage_date, history))
        .groupBy("account_code", date_diff(usage_date, lit(history.first)).alias("day"))
        .agg(F.sum("money_value").alias("money"))
    )
    twice_centered_day = (2 * col("day") - (num_days - 1)).cast("decimal(8,0)")
    slope = F.sum(twice_centered_day * col("money")).cast("double") / (
        2 * day_sum_of_squares
    )
    mean = F.sum("money").cast("double") / num_days
    forecast = len(horizon) * (mean + slope * (horizon_midpoint - history_midpoint))
    return daily_charges.groupBy("account_code").agg(
        count("*").alias("active_days"),
        slope.alias("slope"),
        (mean - slope * history_midpoint).alias("intercept"),
        greatest(forecast, lit(0.0)).alias("forecast"),
    )
