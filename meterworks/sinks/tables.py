"""Overwrite sinks for whole Parquet tables, individual partitions, and text files."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, struct
from pyspark.sql.types import StructType

from meterworks import storage
from meterworks.operators.frames import to_struct_type, create_empty_df

# Overwrite all partitions and write the _SUCCESS marker, regardless of the cluster's defaults.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with columns in schema order. Return an empty DataFrame if it does not exist."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(storage.escape_glob(path))
        .select(to_struct_type(schema).names)
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path`, even if `rows` is empty, and read it back."""
    rows.write.mode("overwrite").options(**_STATIC_OVERWRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def rebalance_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by `columns` before a write to avoid small files. Oversized partitions are split."""
    return rows.hint("rebalance", *columns)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> set[tuple]:
    """Dynamically overwrite only the partitions present in `rows` and return their partition values."""
    observation = Observation()
    observed_df = rows.observe(
        observation, collect_set(struct(*partition_by)).alias("partitions")
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition_by).format(file_format).save(path)
    return {tuple(partition) for partition in observation.get.get("partitions", [])}


def truncate_partitions(
    template_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partitions: Iterable[tuple],
) -> None:
    """Truncate the given partitions if they exist, so a run with no rows for a partition leaves no stale data."""
    for partition in partitions:
        partition_path = "/".join(
            [path, *(f"{name}={value}" for name, value in zip(partition_by, partition))]
        )
        if storage.exists(template_df.sparkSession, partition_path):
            replace_table(template_df.drop(*partition_by).limit(0), partition_path)


def replace_text(lines: DataFrame, path: str) -> None:
    """Overwrite the directory at `path` with the `line` column as headerless text, preserving row order."""
    lines.select("line").write.mode("overwrite").options(
        **_STATIC_OVERWRITE_OPTIONS
    ).text(path)


def overwrite_text_partitions(
    lines: DataFrame, path: str, partition_column: str, values: Sequence[str]
) -> None:
    """Overwrite `<path>/<partition_column>=<value>` for each value like `replace_text`, in one pass over `lines`."""
    written_partitions = overwrite_partitions(
        lines.select("line", partition_column), path, [partition_column], "text"
    )
    # An empty write adds the _SUCCESS marker to each partition and truncates those that received no rows.
    empty_df = create_empty_df(lines.sparkSession, "line string")
    for value in values:
        mode = "append" if (value,) in written_partitions else "overwrite"
        empty_df.write.mode(mode).options(**_STATIC_OVERWRITE_OPTIONS).text(
            f"{path}/{partition_column}={value}"
        )
