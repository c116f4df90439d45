"""Skew-resistant ordered operations that spread a hot key across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from meterworks.operators.frames import repartition_for_explode

NUMBERS_PER_CHUNK = 10_000


def with_range_buckets(
    df: DataFrame, order_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Range-partition `df` by `order_cols` into roughly equal buckets and add the partition ID as `bucket_col`.

    Boundaries follow the data distribution rather than fixed time intervals, so bursts are split too. They are
    sampled once per evaluation: task retries get the same IDs, but separate evaluations may not, so never self-join
    the result. Sampling scans `df` an extra time; materialize it first if it is expensive and not a shuffle output.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        bucket_col, spark_partition_id()
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `previous`: a struct of `time_col` and `value_cols` from the key's preceding row, or null for its first row.

    Rows must be unique by key and time. The lag is computed within each bucket from `with_range_buckets`; only a
    key's first and last rows in each bucket are sorted across the whole key.
    """
    row_struct = struct(time_col, *value_cols)
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(time_col)
    is_interior_row = isnotnull("previous") & col("_followed")
    return (
        with_range_buckets(df, [*keys, time_col], "_stretch")
        .withColumns(
            {
                "previous": lag(row_struct).over(bucket_window),
                "_followed": lead(lit(True)).over(bucket_window),
            }
        )
        .withColumn("_stretch", when(is_interior_row, col("_stretch")))
        .withColumn(
            "previous", coalesce("previous", lag(row_struct).over(bucket_window))
        )
        .drop("_stretch", "_followed")
    )


def replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times (at least once), with a zero-based index in `index_col`.

    The index range is split into chunks that are shuffled before being exploded, so a row with millions of copies
    is spread across tasks and never materialized as a single array.
    """
    with_last_index = df.withColumn("_last", count.cast("bigint") - 1)
    chunks = with_last_index.withColumn(
        "_first", explode(sequence(lit(0), "_last", lit(NUMBERS_PER_CHUNK)))
    )
    indices = sequence("_first", least(col("_first") + NUMBERS_PER_CHUNK - 1, "_last"))
    return repartition_for_explode(chunks).select(
        *df.columns, explode(indices).alias(index_col)
    )
