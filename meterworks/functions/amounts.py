"""Exact arithmetic on units, rates and money. Amounts stay decimals; only ratios become doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    try_divide,
    when,
)

UNITS_TOTAL_TYPE = "decimal(28,5)"
MONEY_TOTAL_TYPE = "decimal(28,4)"
RATE_SCALE = 8


def _decimal_quantum(scale: int) -> Column:
    return lit(Decimal(1).scaleb(-scale))


def sum_or_zero(amount: Column | str, result_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Return the exact sum of a group, or zero if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(result_type)


def round_to_scale(amount: Column, scale: int, half_up: bool = False) -> Column:
    """Truncate toward zero to `scale` decimal places, or round to nearest (ties away from zero) if `half_up` is set."""
    adjusted = amount if half_up else amount - amount % _decimal_quantum(scale)
    return adjusted.cast(f"decimal(38,{scale})")


def mean_rate(rate: Column, half_up: bool = False) -> Column:
    """Return the unweighted mean rate of a group to 8 decimal places, using integer division to stay exact."""
    scaled_sum = F.sum(rate) * 10**RATE_SCALE
    count = greatest(F.count(rate), lit(1))
    if half_up:
        scaled_sum = scaled_sum + when(scaled_sum < 0, -count).otherwise(count) * lit(
            Decimal("0.5")
        )
    mean = call_function("div", scaled_sum, count).cast(
        "decimal(18,0)"
    ) * _decimal_quantum(RATE_SCALE)
    return mean.cast(f"decimal(18,{RATE_SCALE})")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
