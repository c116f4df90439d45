"""Aggregate the usage metered by the feeds and reconcile it with billed usage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    get,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from meterworks.functions.amounts import UNITS_TOTAL_TYPE, safe_divide, sum_or_zero
from meterworks.functions.csv_fields import split_fields
from meterworks.functions.times import in_date_range
from meterworks.operators.frames import (
    estimate_num_partitions,
    estimate_row_bytes,
    union_all,
    with_columns_computed_once,
)
from meterworks.operators.identifiers import ACCOUNT_CODE, SERVER
from meterworks.operators.joins import lookup_join
from meterworks.operators.records import (
    FEED,
    FEED_DAY_KEY,
    TAG_COUNT_FIELD,
    filter_hourly_records,
    filter_valid_records,
    tag,
)
from meterworks.periods import DayRange
from meterworks.session import get_bytes_per_task, cached

DAILY_RATE_KEY = ["file_date", "account_code", "rate_code"]

_COUNT_PATTERN = r"^[0-9]{1,4}\z"
_UNITS_PATTERN = r"^-?[0-9]{1,12}(\.[0-9]{1,5})?\z"

# Group sizes are estimated in this many hash buckets, so that neither the scan nor the driver holds one entry per group.
_NUM_BUCKETS = 65_536
# A group stays in one task only if this many groups of its size would fit, which keeps the tasks roughly balanced.
_GROUPS_PER_TASK = 256


def _get_field(index: Column) -> Column:
    return get("fields", index)


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def _get_pair_start_indexes(first: Column, pairs: Column) -> Column:
    """Return the start indexes of `pairs` consecutive field pairs, beginning at index `first`."""
    return when(pairs > 0, sequence(first, first + 2 * (pairs - 1), lit(2))).otherwise(
        array()
    )


def read_measures(lines: DataFrame) -> DataFrame:
    """Add `account_code` and `measures`, an array of rate codes and units that is null for incomplete lines.

    A line is complete if its tag and measure counts match its number of fields and all its units are plain decimals.
    """
    first_tag_index = lit(TAG_COUNT_FIELD)
    first_measure_index = first_tag_index + 2 * col("tag_count") + 1

    def parse_measure(index: Column) -> Column:
        return struct(
            _get_field(index).alias("rate_code"),
            _parse_number(_get_field(index + 1), _UNITS_PATTERN, "decimal(18,5)").alias(
                "units"
            ),
        )

    account_tag_indexes = F.filter(
        _get_pair_start_indexes(first_tag_index, col("tag_count")),
        lambda index: _get_field(index) == ACCOUNT_CODE,
    )
    counts_match = array_size("fields") == first_measure_index + 2 * col(
        "measure_count"
    )

    parsed = with_columns_computed_once(lines, fields=split_fields(col("line")))
    parsed = with_columns_computed_once(
        parsed,
        tag_count=_parse_number(_get_field(first_tag_index - 1), _COUNT_PATTERN, "int"),
    )
    parsed = with_columns_computed_once(
        parsed,
        measure_count=_parse_number(
            _get_field(first_measure_index - 1), _COUNT_PATTERN, "int"
        ),
    )
    parsed = with_columns_computed_once(
        parsed,
        account_code=when(counts_match, _get_field(get(account_tag_indexes, 0) + 1)),
        pairs=when(
            counts_match,
            transform(
                _get_pair_start_indexes(first_measure_index, col("measure_count")),
                parse_measure,
            ),
        ),
    )
    measures = when(forall("pairs.units", isnotnull), col("pairs"))
    return parsed.select(*lines.columns, "account_code", measures.alias("measures"))


def _repartition_by_server(lines: DataFrame) -> DataFrame:
    """Repartition lines by file and an added hash column, `part_of_line`, scaling the partition count to the data size.

    The server is hashed by default: its lines for a day are similar and contribute to the same few totals, so they
    compress well and are pre-aggregated before the next shuffle. For skewed groups, including those with no server,
    the whole line is hashed instead. Duplicates are co-located either way. Detecting the skew costs one scan.
    """
    # A substring search is enough, since a misparsed tag only moves a line and its duplicates to another partition.
    server = substring_index(substring_index("line", f",{SERVER},", -1), ",", 1)
    keyed_lines = lines.withColumn("part_of_line", F.hash(server))
    partition_keys = [*FEED_DAY_KEY, "part_of_line"]
    bucket = pmod(xxhash64(*partition_keys), _NUM_BUCKETS)
    row_bytes = estimate_row_bytes(keyed_lines.select(*partition_keys, "line"))
    with cached(
        keyed_lines.groupBy(bucket.alias("bucket")).agg(F.sum(row_bytes).alias("bytes"))
    ) as bucket_sizes:
        num_partitions = estimate_num_partitions(bucket_sizes, size=col("bytes"))
        # On large inputs small groups fill every bucket, so a skewed bucket must also exceed twice the average size.
        skew_threshold = get_bytes_per_task(lines.sparkSession) * max(
            1 / _GROUPS_PER_TASK, 2 * num_partitions / _NUM_BUCKETS
        )
        skewed_buckets = [
            row.bucket
            for row in bucket_sizes.filter(col("bytes") > skew_threshold).collect()
        ]
    partition_hash = when(bucket.isin(skewed_buckets), F.hash("line")).otherwise(
        col("part_of_line")
    )
    return keyed_lines.withColumn("part_of_line", partition_hash).repartition(
        num_partitions, *partition_keys
    )


def aggregate_usage(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum units per day, account, rate code and the `by` columns, emitting one row per `incomplete` line in the same pass.

    Identical lines within a file are resends and are deduplicated. The input size is estimated first to choose the
    number of partitions for deduplication.
    """
    parsed = read_measures(
        _repartition_by_server(lines.select(*by, *FEED_DAY_KEY, "line")).distinct()
    )
    incomplete_line = when(isnull("measures"), struct(*FEED, "line"))
    return (
        parsed.select(
            *by,
            "file_date",
            "account_code",
            incomplete_line.alias("incomplete"),
            inline_outer("measures"),
        )
        .groupBy(*by, *DAILY_RATE_KEY, "incomplete")
        .agg(F.sum("units").alias("units"), count("units").alias("measure_count"))
    )


def filter_metered_totals(usage_totals: DataFrame) -> DataFrame:
    """Drop the rows that represent incomplete lines or lines with no measures."""
    return usage_totals.filter(col("measure_count") > 0).drop("incomplete")


def apply_list_prices(
    usage_totals: DataFrame, price_changes: DataFrame, days: DayRange
) -> DataFrame:
    """Add each day's effective `price` from one rate table, and the `money`; both are null before a rate code's first price."""
    next_effective_date = lead("effective_date").over(
        Window.partitionBy("rate_code").orderBy("effective_date")
    )
    price_periods = price_changes.withColumns(
        {
            "first": greatest("effective_date", lit(days.first)),
            "last": least(next_effective_date - 1, lit(days.last)),
        }
    )
    daily_prices = price_periods.filter(col("first") <= col("last")).select(
        "rate_code", "price", explode(sequence("first", "last")).alias("file_date")
    )
    # Multiplying directly would lose decimal precision, so split the units. The product for the multiple of 10,000
    # needs no rounding at four decimal places, and the product for the remainder fits within the precision limit.
    units, price = col("units"), col("price")
    remainder = (units % 10_000).cast("decimal(9,5)")
    amount = ((units - remainder) * price).cast("decimal(37,4)") + (
        remainder * price
    ).cast("decimal(37,4)")
    return lookup_join(
        usage_totals, daily_prices, ["rate_code", "file_date"], "left"
    ).withColumn("money", amount)


def metered_vs_billed(
    lines: DataFrame, summary: DataFrame, days: DayRange
) -> DataFrame:
    """Return the days, accounts and rate codes whose billed units differ from their metered units."""
    keys = ["usage_date", "account_code", "rate_code"]
    metered = filter_metered_totals(
        aggregate_usage(lines.filter(in_date_range(col("file_date"), days)))
    ).select(
        col("file_date").alias("usage_date"), *keys[1:], col("units").alias("metered")
    )
    billed = summary.select(
        col("usage_start_date").cast("date").alias("usage_date"),
        *keys[1:],
        coalesce("resource_units", lit(0)).alias("billed"),
    ).filter(in_date_range(col("usage_date"), days))
    status = when(count("billed") == 0, "not_billed").when(
        count("metered") == 0, "not_metered"
    )
    metered_units = sum_or_zero("metered", UNITS_TOTAL_TYPE)
    billed_units = sum_or_zero("billed", UNITS_TOTAL_TYPE)
    return (
        union_all([metered, billed])
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            metered_units.alias("metered_units"),
            billed_units.alias("billed_units"),
            (billed_units - metered_units).alias("difference"),
            status.otherwise("differs").alias("status"),
        )
        .filter(col("difference") != 0)
    )


def estimate_unmetered_usage(
    lines: DataFrame, summary: DataFrame, days: DayRange
) -> DataFrame:
    """Estimate the units and revenue lost to unmetered server hours, per account and rate code.

    An hour between a server's first and last records is unmetered if no feed has a record of the server for it. Usage
    is forward-filled from the last record before the gap; if that record is incomplete or has no measures, the hours
    are reported under a null rate code. Units are valued at their rate code's average unit price in `summary`.
    The lines are scanned once, and only their measures are shuffled.
    """
    records = filter_hourly_records(lines.filter(in_date_range(col("file_date"), days)))
    server_records = with_columns_computed_once(
        records, server=tag(SERVER), account=tag(ACCOUNT_CODE)
    ).filter(col("server") != "")
    last_record = F.max(struct(*FEED, "line_no", "account", "measures")).alias("last")
    next_hour = lead("hour").over(Window.partitionBy("server").orderBy("hour"))
    lost_usage = (
        read_measures(server_records)
        .groupBy("server", "hour")
        .agg(last_record)
        .withColumn("hours_missed", next_hour - col("hour") - 1)
        .filter(col("hours_missed") > 0)
        .select(
            col("last.account").alias("account_code"),
            "hours_missed",
            inline_outer("last.measures"),
        )
        .groupBy("account_code", "rate_code")
        .agg(
            F.sum("hours_missed").alias("server_hours"),
            F.sum(col("units") * col("hours_missed"))
            .cast(UNITS_TOTAL_TYPE)
            .alias("lost_units"),
        )
    )
    unit_prices = summary.groupBy("rate_code").agg(
        safe_divide(F.sum("money_value"), F.sum("resource_units")).alias("unit_price")
    )
    return lookup_join(
        lost_usage, unit_prices.dropna(subset="rate_code"), ["rate_code"], "left"
    ).withColumn("lost_money", col("lost_units").cast("double") * col("unit_price"))


def server_billing_gaps(
    lines: DataFrame, billed_days: DataFrame, days: DayRange
) -> DataFrame:
    """Return the servers with days that were metered but not billed, or billed but not metered.

    `billed_days` holds the `server` and `day` of the charges. This check catches errors that cancel out in
    account-level totals.
    """
    records = with_columns_computed_once(
        filter_valid_records(lines), server=tag(SERVER)
    ).filter(col("server") != "")
    is_metered = col("metered")
    is_billed = col("billed")
    return (
        records.select(
            "server", col("file_date").alias("day"), lit(True).alias("is_record")
        )
        .unionByName(billed_days.withColumn("is_record", lit(False)))
        .filter(in_date_range(col("day"), days))
        .groupBy("server", "day")
        .agg(
            bool_or("is_record").alias("metered"),
            bool_or(~col("is_record")).alias("billed"),
        )
        .groupBy("server")
        .agg(
            count_if(is_metered & is_billed).alias("matched_days"),
            count_if(~is_billed).alias("unbilled_days"),
            count_if(~is_metered).alias("unmetered_days"),
            F.min(when(is_metered != is_billed, col("day"))).alias("first_gap_date"),
        )
        .dropna(subset="first_gap_date")
    )
