"""Reconciliation and integrity checks for the billing tables."""

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from meterworks.functions.amounts import MONEY_TOTAL_TYPE, UNITS_TOTAL_TYPE, sum_or_zero
from meterworks.operators.charges import (
    MATCH_KEYS,
    PERIOD_KEY,
    with_detail_match_keys,
    with_summary_match_keys,
    get_string_columns,
)
from meterworks.operators.frames import column_or_null, get_matching_labels, union_all
from meterworks.operators.identifiers import DETAIL_LINE_KEY
from meterworks.operators.joins import lookup_join


def control_totals(df: DataFrame, table: str) -> DataFrame:
    """Return the row count, count of rows with trailing spaces and total amount per load of an untrimmed table."""
    has_trailing_space = reduce(
        operator.or_, (col(name).endswith(" ") for name in get_string_columns(df))
    )
    load_uid = column_or_null(df, "load_tracking_uid", "bigint")
    return df.groupBy(lit(table).alias("table_name"), load_uid).agg(
        count("*").alias("row_count"),
        count_if(has_trailing_space).alias("trimmed_rows"),
        F.sum(column_or_null(df, "money_value", "decimal(18,4)")).alias("money"),
    )


def _union_summary_detail(summary: DataFrame, detail: DataFrame) -> DataFrame:
    return union_all(
        [
            with_summary_match_keys(summary)
            .drop("start_date", "end_date")
            .withColumn("side", lit("summary")),
            with_detail_match_keys(detail).withColumn("side", lit("detail")),
        ]
    )


def find_null_key_charges(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Return rows from either table that cannot be matched because a match key is null."""
    return _union_summary_detail(summary, detail).filter(
        reduce(operator.or_, map(isnull, MATCH_KEYS))
    )


def reconcile(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Return the match keys where summary and detail differ in units or amount, or only one side has rows.

    The tables are unioned and aggregated rather than joined, which avoids double counting.
    """
    sides = {side: col("side") == side for side in ("summary", "detail")}
    measures = {
        "rows": count_if,
        "units": lambda is_side: sum_or_zero(
            when(is_side, col("resource_units")), UNITS_TOTAL_TYPE
        ),
        "money": lambda is_side: sum_or_zero(when(is_side, col("money_value"))),
    }
    totals = {
        f"{side}_{name}": agg_fn(is_side)
        for name, agg_fn in measures.items()
        for side, is_side in sides.items()
    }
    is_mismatch = (col("summary_units") != col("detail_units")) | (
        col("summary_money") != col("detail_money")
    )
    status = (
        when(col("detail_rows") == 0, "summary_only")
        .when(col("summary_rows") == 0, "detail_only")
        .when(is_mismatch, "amounts_differ")
    )
    return (
        _union_summary_detail(summary, detail)
        .dropna(subset=MATCH_KEYS)
        .groupBy(*MATCH_KEYS)
        .agg(*(value.alias(name) for name, value in totals.items()))
        .select(*MATCH_KEYS, status.alias("status"), *totals)
        .filter(col("status").isNotNull())
    )


def find_integrity_violations(detail: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return one row per detail line and identifier violation: missing, orphaned, unknown, duplicated or reused."""
    is_identifier = col("ident_number").isNotNull()
    identifier_rows = identifiers.select(
        *DETAIL_LINE_KEY, "ident_number", isnull("ident_name").alias("nameless")
    )
    line_flags = (
        union_all([identifier_rows, detail.select(*DETAIL_LINE_KEY)])
        .groupBy(*DETAIL_LINE_KEY, "ident_number", "nameless")
        .count()
        .groupBy(*DETAIL_LINE_KEY)
        .agg(
            bool_or(is_identifier).alias("tagged"),
            bool_or(~is_identifier).alias("charged"),
            bool_or("nameless").alias("nameless"),
            bool_or(is_identifier & (col("count") > 1)).alias("repeated"),
        )
    )
    reused_lines = (
        identifiers.groupBy("detail_uid", "detail_line")
        .agg((F.min("load_tracking_uid") < F.max("load_tracking_uid")).alias("shared"))
        .filter("shared")
    )
    violations = get_matching_labels(
        no_identifiers=~col("tagged"),
        no_detail=~col("charged"),
        unknown_identifier=col("nameless"),
        repeated_identifier=col("repeated"),
        reused_line=col("tagged") & col("shared"),
    )
    flagged = lookup_join(
        line_flags, reused_lines, ["detail_uid", "detail_line"], "left"
    )
    return flagged.select(*DETAIL_LINE_KEY, explode(violations).alias("problem"))


def reposted_loads(detail: DataFrame) -> DataFrame:
    """Return loads that duplicate a charge (detail uid, line and rate code) from an earlier load."""
    charge_key = ["detail_uid", "detail_line", "rate_code"]
    load_uid = col("load_tracking_uid")
    duplicate_charges = (
        detail.groupBy(*charge_key)
        .agg(F.min(load_uid).alias("first_load"), F.max(load_uid).alias("last_load"))
        .filter(col("first_load") < col("last_load"))
    )
    is_repost = load_uid > col("first_load")
    return (
        lookup_join(detail, duplicate_charges, charge_key, "left")
        .groupBy(load_uid)
        .agg(
            count("*").alias("row_count"),
            count_if(is_repost).alias("reposted_rows"),
            sum_or_zero(when(is_repost, col("money_value"))).alias("reposted_money"),
            F.min(when(is_repost, col("first_load"))).alias("original_load_uid"),
        )
        .filter(col("reposted_rows") > 0)
    )


def mispriced_summaries(
    summary: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return summary rows whose amount differs from units times rate by more than `tolerance`."""
    expected = (col("resource_units") * col("rate_value")).cast(MONEY_TOTAL_TYPE)
    return summary.select(
        "load_tracking_uid",
        *PERIOD_KEY,
        "account_code",
        "rate_code",
        "usage_start_date",
        "money_value",
        expected.alias("expected_money"),
        (col("money_value") - expected).alias("difference"),
    ).filter(F.abs("difference") > lit(tolerance))
