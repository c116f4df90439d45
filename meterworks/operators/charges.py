"""Clean and join summary and detail charges, and aggregate them by account and rate.

Billing operators in this and related modules expect tables already cleaned with `rtrim_strings`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    nullif,
    rtrim,
    sort_array,
    struct,
    when,
)

from meterworks.functions.amounts import (
    RATE_SCALE,
    mean_rate,
    round_to_scale,
    safe_divide,
)
from meterworks.functions.export_format import format_decimal
from meterworks.operators.frames import is_one_of
from meterworks.operators.joins import salted_join
from meterworks.periods import Period

PERIOD_KEY = ["year", "period"]
ACCOUNT_PERIOD_KEY = [*PERIOD_KEY, "account_code"]
ACCOUNT_RATE_KEY = [*ACCOUNT_PERIOD_KEY, "rate_code", "rate_table"]

# Join keys between details and summaries. Matching rows may differ in load and time of day.
MATCH_KEYS = [
    "account_code",
    "rate_code",
    "accounting_start",
    "accounting_end",
    "usage_start",
    "usage_end",
]

# Decimal places of the amounts in an exported rate list.
_UNITS_PLACES, _MONEY_PLACES = 5, 2


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def rtrim_strings(df: DataFrame) -> DataFrame:
    """Strip the billing database's trailing-space padding from string columns, preserving other whitespace."""
    return df.withColumns({name: rtrim(name) for name in get_string_columns(df)})


def filter_by_periods(summary: DataFrame, periods: Sequence[Period]) -> DataFrame:
    return summary.filter(
        is_one_of(PERIOD_KEY, [(period.year, period.month) for period in periods])
    )


def filter_charges(
    charges: DataFrame, account_like: str | None = None, rate_code: str | None = None
) -> DataFrame:
    """Filter summaries or details by an optional account LIKE pattern and an optional rate code."""
    if account_like is not None:
        charges = charges.filter(col("account_code").like(account_like))
    if rate_code is not None:
        charges = charges.filter(col("rate_code") == rate_code)
    return charges


def _with_match_keys(charges: DataFrame, *date_columns: str) -> DataFrame:
    return charges.withColumns(
        {key: col(name).cast("date") for key, name in zip(MATCH_KEYS[2:], date_columns)}
    )


def with_summary_match_keys(summary: DataFrame) -> DataFrame:
    return _with_match_keys(
        summary, "start_date", "end_date", "usage_start_date", "usage_end_date"
    )


def with_detail_match_keys(detail: DataFrame) -> DataFrame:
    return _with_match_keys(
        detail, "accounting_start_date", "accounting_end_date", "start_date", "end_date"
    )


def join_summary_detail(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Left join summary rows to their matching detail rows.

    The join is many-to-many and duplicates amounts, so use the result for inspection only and never sum it.
    """
    summary_columns = [
        "load_tracking_uid",
        "rate_table",
        "usage_start_date",
        "usage_end_date",
        "money_value",
    ]
    detail_aliases = {
        "detail_load_uid": "load_tracking_uid",
        "detail_uid": "detail_uid",
        "detail_line": "detail_line",
        "detail_money": "money_value",
    }
    summaries = with_summary_match_keys(summary).select(*MATCH_KEYS, *summary_columns)
    details = with_detail_match_keys(detail).select(
        *MATCH_KEYS,
        *(col(source).alias(name) for name, source in detail_aliases.items()),
    )
    joined = salted_join(summaries, details, MATCH_KEYS, "left")
    return joined.select(
        summary_columns[0], "account_code", *summary_columns[1:], *detail_aliases
    )


def aggregate_by_rate(summary: DataFrame, half_up: bool = False) -> DataFrame:
    """Aggregate row count, units, money, mean listed rate and usage date range per period, account and rate."""
    return summary.groupBy(*ACCOUNT_RATE_KEY).agg(
        count("*").alias("row_count"),
        F.sum("resource_units").alias("units"),
        F.sum("money_value").alias("money"),
        mean_rate(col("rate_value"), half_up).alias("mean_rate"),
        F.min("usage_start_date").alias("first_start"),
        F.max("usage_end_date").alias("last_end"),
    )


def rate_totals(summary: DataFrame) -> DataFrame:
    """Sum units and money per period, account and rate, including the mean listed rate and the effective rate."""
    totals = aggregate_by_rate(summary).drop("first_start", "last_end")
    return totals.withColumn("effective_rate", safe_divide(col("money"), col("units")))


def concat_ordered_items(item: Column, *order_by: Column | str) -> Column:
    """Aggregate a group's non-null items into an ordered, comma-separated string, or null if there are none."""
    entries = collect_list(
        when(item.isNotNull(), struct(*order_by, item.alias("item")))
    )
    return nullif(array_join(sort_array(entries)["item"], ","), lit(""))


def build_account_statements(summary: DataFrame, half_up: bool = False) -> DataFrame:
    """Return the usage date range, rate count and list of `code,units,rate,money` per period and account.

    Mean rates and money are truncated to their exported scale, or rounded half up if `half_up` is set. A rate with
    a null field is counted but not listed. The list is built from aggregates, so its length depends on the price
    list rather than the account's row count.
    """
    comma = lit(",")
    item = concat(
        *(col("rate_code"), comma),
        *(format_decimal(col("units"), _UNITS_PLACES), comma),
        *(format_decimal(col("mean_rate"), RATE_SCALE), comma),
        format_decimal(
            round_to_scale(col("money"), _MONEY_PLACES, half_up), _MONEY_PLACES
        ),
    )
    rates = aggregate_by_rate(summary, half_up).withColumn("rate", item)
    return rates.groupBy(*ACCOUNT_PERIOD_KEY).agg(
        F.min("first_start").cast("date").alias("usage_start_date"),
        F.max("last_end").cast("date").alias("usage_end_date"),
        count("*").alias("num_rus"),
        concat_ordered_items(
            col("rate"), "rate_code", isnull("rate_table"), "rate_table"
        ).alias("rus"),
    )
