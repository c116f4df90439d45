"""Segment accounts with k-means on each account's vector of spending shares by rate code.

Lloyd's algorithm is initialized by grouping accounts by their top rate code. This needs no random seed, and the
result is never worse than the initial grouping. A segment still empty after the others converge is seeded with the
account farthest from its centroid. Vectors are stored as sparse rows and centroids as a table, so there is no limit
on the number of accounts or rate codes. Sums use fixed-point arithmetic, so summation order cannot affect results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    first,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    when,
)

from meterworks.errors import ConvergenceError
from meterworks.functions.amounts import MONEY_TOTAL_TYPE
from meterworks.functions.text import text_array
from meterworks.session import materialize

_MONEY_STEPS, _SHARE_STEPS = 10**4, 10**17
# Distances to a centroid within this tolerance are treated as rounding error.
_NEGLIGIBLE_DISTANCE = 1e-6


@dataclass(frozen=True)
class SegmentationResult:
    """Holds `accounts` (total spend, segment, distance to centroid) and centroid `means` (segment, rate code, share)."""

    accounts: DataFrame
    means: DataFrame


def _exact_sum(value: Column) -> Column:
    return F.sum((value * _SHARE_STEPS).cast("bigint").cast("decimal(20,0)"))


def _as_double(fixed_point: Column) -> Column:
    return fixed_point.cast("double") / _SHARE_STEPS


def spending_shares(summary: DataFrame) -> DataFrame:
    """Return each account's total positive charges (`money`) and each rate code's `share` of that total."""
    charges = summary.dropna(subset=["account_code", "rate_code"]).filter(
        col("money_value") > 0
    )
    spend = charges.groupBy("account_code", "rate_code").agg(
        F.sum("money_value").alias("spent")
    )
    account_total = (
        F.sum("spent").over(Window.partitionBy("account_code")).cast(MONEY_TOTAL_TYPE)
    )
    # Scale to integers before dividing so that accounts with equal proportions get exactly equal shares.
    share = (col("spent") * _MONEY_STEPS).cast("double") / (
        col("money") * _MONEY_STEPS
    ).cast("double")
    return spend.withColumn("money", account_total).select(
        "account_code", "money", "rate_code", share.alias("share")
    )


def _initialize_segments(shares: DataFrame, k: int) -> DataFrame:
    """Create one segment for each of the `k - 1` most common top rate codes, and one for all other accounts."""
    top_code = min_by("rate_code", struct(-col("share"), "rate_code")).alias(
        "rate_code"
    )
    accounts = materialize(shares.groupBy("account_code").agg(top_code))
    most_common = (
        accounts.groupBy("rate_code")
        .count()
        .orderBy(desc("count"), "rate_code")
        .take(k - 1)
    )
    rank = array_position(
        text_array(row.rate_code for row in most_common), col("rate_code")
    ).cast("int")
    return accounts.select(
        "account_code",
        when(rank > 0, rank - 1).otherwise(len(most_common)).alias("segment"),
    )


def _compute_centroids(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    segment_sizes = broadcast(assignments.groupBy("segment").count())
    return (
        shares.join(assignments, "account_code")
        .groupBy("segment", "rate_code")
        .agg(_exact_sum(col("share")).alias("sum"))
        .join(segment_sizes, "segment")
        .select(
            "segment",
            "rate_code",
            (_as_double(col("sum")) / col("count")).alias("mean_share"),
        )
    )


def _compute_distances(
    shares: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return each account's `distance` to its assigned centroid and the segment with the `nearest` centroid."""
    mean = col("mean_share")
    squared_norms = dict(
        centroids.groupBy("segment").agg(_exact_sum(mean * mean)).collect()
    )
    centroids_by_code = (
        centroids.groupBy("rate_code")
        .pivot("segment", list(squared_norms))
        .agg(first(mean))
    )

    def compute_distance(segment: int) -> Column:
        # Start from the centroid's squared norm and adjust only for the few rate codes the account uses.
        centroid = coalesce(col(str(segment)), lit(0.0))
        diff = col("share") - centroid
        squared_distance = (
            lit(squared_norms[segment])
            - _exact_sum(centroid * centroid)
            + _exact_sum(diff * diff)
        )
        return struct(sqrt(_as_double(squared_distance)), lit(segment))

    distances = array(*map(compute_distance, squared_norms)).cast(
        "array<struct<distance double, segment int>>"
    )
    assigned_entry = F.filter(
        "distances", lambda entry: entry["segment"] == col("segment")
    )[0]
    return (
        shares.join(centroids_by_code, "rate_code")
        .groupBy("account_code", "money")
        .agg(distances.alias("distances"))
        .join(assignments, "account_code")
        .withColumns(
            {
                "distance": assigned_entry["distance"],
                "nearest": array_min("distances")["segment"],
            }
        )
        .drop("distances")
    )


def _renumber_segments(
    accounts: DataFrame, centroids: DataFrame, used_ids: list[int]
) -> SegmentationResult:
    new_id = (
        array_position(lit(used_ids).cast("array<int>"), col("segment")).cast("int") - 1
    )
    return SegmentationResult(
        accounts.withColumn("segment", new_id), centroids.withColumn("segment", new_id)
    )


def segment_accounts(
    summary: DataFrame,
    k: int = 6,
    min_stable_fraction: float = 0.99,
    max_passes: int = 1_000,
) -> SegmentationResult:
    """Cluster accounts into up to `k` segments, until `min_stable_fraction` are assigned to their nearest centroid.

    Raises `ConvergenceError`, with no partial result, if this takes more than `max_passes` iterations.
    """
    shares = materialize(spending_shares(summary))
    assignments = _initialize_segments(shares, k)
    convergence_metrics = (
        coalesce(avg((col("segment") == col("nearest")).cast("int")), lit(1.0)).alias(
            "settled"
        ),
        sort_array(collect_set("segment")).alias("used"),
        F.max(struct("distance", "account_code")).alias("farthest"),
    )
    for _ in range(max_passes):
        centroids = materialize(_compute_centroids(shares, assignments))
        distances = materialize(_compute_distances(shares, assignments, centroids))
        stable_fraction, used_ids, farthest = distances.agg(
            *convergence_metrics
        ).first()
        if stable_fraction >= min_stable_fraction:
            if len(used_ids) in (0, k) or farthest.distance <= _NEGLIGIBLE_DISTANCE:
                return _renumber_segments(
                    distances.drop("nearest"), centroids, used_ids
                )
            unused_id = min(set(range(k)) - set(used_ids))
            segment = when(
                col("account_code") == farthest.account_code, unused_id
            ).otherwise(col("segment"))
            seeded = distances.select("account_code", segment.alias("segment"))
            distances = materialize(
                _compute_distances(
                    shares, seeded, materialize(_compute_centroids(shares, seeded))
                )
            )
        assignments = distances.select("account_code", col("nearest").alias("segment"))
    raise ConvergenceError(
        f"the segments were still changing after {max_passes} passes"
    )
