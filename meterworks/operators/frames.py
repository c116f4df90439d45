"""DataFrame utilities shared by the other operators."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from meterworks.functions.text import text_array
from meterworks.session import get_fixed_partition_count, get_partition_count_for_size

# Memory overhead of a row in a hash table or sort, excluding its string data.
_BYTES_PER_ROW, _BYTES_PER_COLUMN = 48, 16


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however often they are referenced downstream.

    Catalyst inlines a projected expression into every filter that references it, which would parse a line once per
    reference. A generator blocks this inlining but still allows predicate pushdown on other columns.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_computed", computed)
        .select("*", inline(array("_computed")))
        .drop("_computed")
    )


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Distribute small rows across all tasks before exploding them.

    The partition count is explicit so that Spark does not coalesce the small partitions. The columns are wrapped in
    one struct key; otherwise, after a groupBy on the same columns, Spark would drop this shuffle and coalesce that one.
    """
    return df.repartition(
        get_fixed_partition_count(df.sparkSession), struct(*df.columns)
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a hash table or sort."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    overhead = lit(_BYTES_PER_ROW + _BYTES_PER_COLUMN * len(df.columns)).cast("bigint")
    return sum(
        (coalesce(octet_length(name), lit(0)) for name in string_columns), overhead
    )


def estimate_num_partitions(
    df: DataFrame, extra_bytes: int = 0, size: Column | None = None
) -> int:
    """Estimate the partition count needed to aggregate or sort `df` without spilling. Scans `df` once.

    Spark sizes tasks by compressed bytes, which greatly understates repetitive text, and never exceeds the configured
    shuffle partition count. Repartitioning to this count before a groupBy also avoids map-side aggregation in the scan.
    `extra_bytes` reserves space for other, previously measured rows. `size` overrides the per-row byte estimate, for
    cases where one row represents many.
    """
    (total_bytes,) = df.agg(
        F.sum(estimate_row_bytes(df) if size is None else size)
    ).first()
    return get_partition_count_for_size(
        df.sparkSession, (total_bytes or 0) + extra_bytes
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row DataFrame for selecting literals, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select()


def create_single_column_df(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    return create_single_row_df(spark).select(explode(text_array(values)).alias(name))


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return create_single_row_df(spark).select(columns).limit(0)


def column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    """Return the named column cast to `data_type`, or a typed null column of that name if `df` lacks it."""
    return (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)


def collect_distinct_values(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Collect distinct values to the driver. Use only for low-cardinality columns, such as days or periods."""
    return [tuple(row) for row in df.select(*columns).distinct().collect()]


def is_one_of(columns: Sequence[str], values: Sequence[tuple]) -> Column:
    """Build a multi-column IN predicate that supports partition pruning and predicate pushdown."""
    column, tails_by_head = col(columns[0]), {}
    for head, *tail in values:
        tails_by_head.setdefault(head, []).append(tuple(tail))
    heads_by_tails: dict = {}
    for head, tail in tails_by_head.items():
        heads_by_tails.setdefault(frozenset(tail), []).append(head)

    def build_predicate(heads: list, tails: frozenset) -> Column:
        in_list = column.isin([head for head in heads if head is not None])
        matches = in_list | column.isNull() if None in heads else in_list
        return matches & is_one_of(columns[1:], list(tails)) if columns[1:] else matches

    return reduce(
        operator.or_,
        (build_predicate(heads, tails) for tails, heads in heads_by_tails.items()),
        lit(False),
    )


def get_matching_labels(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
