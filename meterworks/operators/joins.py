"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

ROWS_PER_SALT = 1_000
MAX_SALTS = 1_024
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_KEYS = 2_000_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup table with few rows per key. The join is null-safe.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle, which
    a lookup just aggregated by the same keys would not. Packing the join keys into a struct forces a shuffle on both
    sides. Spark then broadcasts the lookup if it is small at runtime, and splits the skewed partitions otherwise.
    """
    join_key = struct(*keys).alias("_key")
    value_columns = [name for name in lookup.columns if name not in keys]
    return (
        rows.select("*", join_key)
        .join(lookup.select(join_key, *value_columns), "_key", how)
        .drop("_key")
    )


def without_keys(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in `known`, equivalent to a null-safe anti join.

    Spark would push an anti join into each branch of a union, and where a branch's keys are constants it would
    broadcast all of `known` for a nested loop join. An outer join is not pushed down.
    """
    joined = lookup_join(
        rows, known.select(*keys, lit(True).alias("_known")), keys, "left"
    )
    return joined.filter(isnull("_known")).drop("_known")


def filter_by_keys(
    rows: DataFrame,
    key_table: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi join `rows` to the materialized `key_table` on numeric keys, shuffling as few unmatched rows as possible.

    The range of the first key is always pushed down as a scan filter. The keys are broadcast if `key_table` has at
    most `max_broadcast_rows` rows; otherwise a shuffle join is used.
    """
    key_count, min_key, max_key = key_table.agg(
        count("*"), F.min(keys[0]), F.max(keys[0])
    ).first()
    rows_in_range = rows.filter(col(keys[0]).between(lit(min_key), lit(max_key)))
    target_keys = key_table.select(*keys)
    return rows_in_range.join(
        broadcast(target_keys) if key_count <= max_broadcast_rows else target_keys,
        list(keys),
        "left_semi",
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left many-to-many join, salting hot keys to spread them across tasks. Null keys never match.

    The skew in such a join is in its output, which AQE cannot detect. A hot key's left rows are distributed across
    salts, and its right rows are replicated once per salt. Only the hottest keys are salted, which bounds the
    broadcast size; all other keys are joined unsalted, so the result is exact.
    """
    keys = list(keys)
    key_counts = left.groupBy(keys).count().filter(col("count") > rows_per_salt)
    required_salts = least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS)).alias(
        "_salts"
    )
    hot_keys = broadcast(
        key_counts.orderBy(desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, required_salts)
    )
    num_salts = coalesce("_salts", lit(1))

    # The salt is a hash of the row's values, so task retries are deterministic. Duplicate rows would all get the
    # same salt, so they are collapsed into numbered batches and expanded again after the join.
    salted_left = (
        left.groupBy(left.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_skipped",
            explode(sequence(lit(0), col("_copies") - 1, lit(rows_per_salt))),
        )
        .join(hot_keys, keys, "left")
        .withColumn("_salt", pmod(xxhash64(*left.columns, "_skipped"), num_salts))
    )
    replicated_right = right.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    batch_size = least(col("_copies") - col("_skipped"), lit(rows_per_salt))
    matched = (
        salted_left.join(replicated_right, [*keys, "_salt"])
        .withColumn("_copy", explode(sequence(lit(1), batch_size)))
        .drop("_salts", "_salt", "_copies", "_skipped", "_copy")
    )
    if how == "inner":
        return matched
    # Spark can split a hot key's right rows only in an inner join, so unmatched rows are computed separately.
    unmatched = without_keys(left, right.select(keys).dropna().distinct(), keys)
    return matched.unionByName(unmatched, allowMissingColumns=True)
