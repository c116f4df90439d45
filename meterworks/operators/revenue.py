"""Revenue reports by month, rate, account and cost center."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    inline,
    lag,
    lit,
    min_by,
    month,
    row_number,
    struct,
    trunc,
    when,
)

from meterworks.functions.amounts import MONEY_TOTAL_TYPE, safe_divide, sum_or_zero
from meterworks.operators.charges import ACCOUNT_PERIOD_KEY, PERIOD_KEY
from meterworks.operators.identifiers import (
    COST_CENTER,
    DETAIL_LINE_KEY,
    get_identifier_values,
)
from meterworks.operators.joins import lookup_join

ROLLUP_LEVELS = {
    "rate_code": [*PERIOD_KEY, "rate_table", "rate_code"],
    "rate_table": [*PERIOD_KEY, "rate_table"],
    "period": PERIOD_KEY,
    "total": [],
}


def _get_comparison_months(charges: DataFrame) -> DataFrame:
    """Map each month in `charges` to the two months being compared: itself and the previous month."""
    year, period = col("year"), col("period")

    def build_month(year: Column, period: Column, is_current: bool) -> Column:
        return struct(
            year.alias("year"), period.alias("period"), lit(is_current).alias("current")
        )

    previous_month = when(period == 1, build_month(year - 1, lit(12), False)).otherwise(
        build_month(year, period - 1, False)
    )
    comparison_months = inline(array(build_month(year, period, True), previous_month))
    return (
        charges.select(*PERIOD_KEY)
        .distinct()
        .select(struct(*PERIOD_KEY).alias("reported"), comparison_months)
    )


def compute_month_over_month(summary: DataFrame) -> DataFrame:
    """Compare each account's revenue with the previous month, flagging new and churned accounts."""
    charges = summary.dropna(subset="account_code")
    monthly_totals = charges.groupBy(*ACCOUNT_PERIOD_KEY).agg(
        F.sum("money_value").alias("amount")
    )
    is_current = col("current")
    status = (
        when(bool_and(is_current), "new")
        .when(bool_or(is_current), "kept")
        .otherwise("gone")
    )
    comparison = (
        lookup_join(monthly_totals, _get_comparison_months(charges), PERIOD_KEY)
        .groupBy("reported.year", "reported.period", "account_code")
        .agg(
            sum_or_zero(when(is_current, col("amount"))).alias("money"),
            sum_or_zero(when(~is_current, col("amount"))).alias("previous_money"),
            status.alias("status"),
        )
    )
    change = col("money") - col("previous_money")
    return comparison.select(
        *ACCOUNT_PERIOD_KEY, "money", "previous_money", change.alias("change"), "status"
    )


def revenue_rollup(summary: DataFrame) -> DataFrame:
    """Roll up row counts, revenue and distinct account counts from monthly rate code to grand total."""
    rollup_keys = ROLLUP_LEVELS["rate_code"]
    level = coalesce(
        *(
            when(bit_count(grouping_id()) == len(rollup_keys) - len(columns), name)
            for name, columns in ROLLUP_LEVELS.items()
        )
    )
    # Pre-aggregate by account so the grouping sets expand the totals rather than every summary row.
    account_totals = summary.groupBy(*rollup_keys, "account_code").agg(
        count("*").alias("rows"), F.sum("money_value").alias("amount")
    )
    rolled_up = account_totals.groupingSets(
        list(ROLLUP_LEVELS.values()), *rollup_keys
    ).agg(
        level.alias("level"),
        F.sum("rows").alias("row_count"),
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("money"),
        count_distinct("account_code").alias("account_count"),
    )
    return rolled_up.select(
        "level", *rollup_keys, "row_count", "money", "account_count"
    )


def get_top_accounts(summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by revenue per rate code and month, with their share of that code's revenue.

    Spark applies the limit on `place` in each task before the shuffle, avoiding a full sort of a skewed rate code.
    """
    rate_keys = [*PERIOD_KEY, "rate_code"]
    charges = summary.dropna(subset=["account_code", "rate_code", "money_value"])
    account_totals = charges.groupBy(*rate_keys, "account_code").agg(
        F.sum("money_value").alias("money")
    )
    rank_window = Window.partitionBy(*rate_keys).orderBy(desc("money"), "account_code")
    top_accounts = account_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    rate_totals = account_totals.groupBy(*rate_keys).agg(
        F.sum("money").alias("overall")
    )
    return lookup_join(top_accounts, rate_totals, rate_keys).select(
        *rate_keys,
        "place",
        "account_code",
        "money",
        safe_divide(col("money"), col("overall")).alias("share")
    )


def compute_chargeback(detail: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Sum monthly detail charges by account and cost center. Lines with multiple cost centers use the minimum."""
    cost_center_tags = get_identifier_values(identifiers, COST_CENTER, "cost_center")
    cost_centers = cost_center_tags.groupBy(*DETAIL_LINE_KEY).agg(
        F.min("cost_center").alias("cost_center")
    )
    return (
        lookup_join(detail, cost_centers, DETAIL_LINE_KEY, "left")
        .groupBy("accounting_start_date", "account_code", "cost_center")
        .agg(count("*").alias("row_count"), F.sum("money_value").alias("money"))
    )


def find_price_changes(summary: DataFrame) -> DataFrame:
    """Return the dates on which a rate's price changed. The daily price is the mode, using the lowest on ties."""
    rate_keys = ["rate_code", "rate_table"]
    day = col("usage_start_date").cast("date").alias("effective_date")
    price_counts = (
        summary.select(*rate_keys, day, "rate_value")
        .dropna()
        .groupBy(*rate_keys, "effective_date", "rate_value")
        .count()
    )
    most_frequent_price = min_by("rate_value", struct(-col("count"), "rate_value"))
    return (
        price_counts.groupBy(*rate_keys, "effective_date")
        .agg(most_frequent_price.alias("price"))
        .withColumn(
            "previous_price",
            lag("price").over(Window.partitionBy(*rate_keys).orderBy("effective_date")),
        )
        .filter(~col("price").eqNullSafe(col("previous_price")))
    )


def late_billed_usage(summary: DataFrame) -> DataFrame:
    """Return the late amount and restated total per account and usage month with charges billed in a later month."""
    usage_date = col("usage_start_date").cast("date")
    lag_months = (
        (col("year").cast("bigint") - F.year(usage_date)) * 12
        + col("period")
        - month(usage_date)
    )
    return (
        summary.dropna(subset="usage_start_date")
        .groupBy("account_code", trunc(usage_date, "month").alias("usage_month"))
        .agg(
            count_if(lag_months > 0).alias("late_rows"),
            F.max(lag_months).alias("max_lag"),
            sum_or_zero(when(lag_months > 0, col("money_value"))).alias("late_money"),
            sum_or_zero("money_value").alias("restated_money"),
        )
        .filter(col("late_rows") > 0)
    )
