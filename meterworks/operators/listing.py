"""Queries on the file listing, a table of every file and directory in the installation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from meterworks.functions.text import path_depth, path_name, path_parent, path_prefix

# Feed directories are laid out as <tree>/<process>/<feed>.
FEED_DEPTH = 2


def filter_entries_under(listing: DataFrame, root_dir: str) -> DataFrame:
    return listing.filter(col("path").startswith(f"{root_dir}/"))


def filter_files_under(listing: DataFrame, root_dir: str) -> DataFrame:
    return filter_entries_under(listing, root_dir).filter(~col("is_dir"))


def flag_listed(
    df: DataFrame, path: Column, entries: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the row's `path` exists in `entries`."""
    listed_paths = entries.select(col("path").alias("_listed"))
    return (
        df.join(listed_paths, path == col("_listed"), "left")
        .withColumn(flag_column, isnotnull("_listed"))
        .drop("_listed")
    )


def describe_entries(listing: DataFrame) -> DataFrame:
    """Return each entry with its parent, name and depth, and whether it is a feed directory."""
    path, is_dir = col("path"), col("is_dir")
    return listing.select(
        path,
        path_parent(path).alias("parent"),
        path_name(path).alias("name"),
        path_depth(path).alias("depth"),
        is_dir,
        when(~is_dir, col("size_bytes")).alias("size_bytes"),
        (is_dir & (path_depth(path) == FEED_DEPTH)).alias("is_feed"),
    )


def compute_directory_sizes(listing: DataFrame) -> DataFrame:
    """Return each listed directory's recursive file count, empty file count, total bytes and latest file timestamp.

    Files are pre-aggregated by parent directory, so only those totals are replicated for each ancestor.
    """
    path, is_file = col("path"), ~col("is_dir")
    direct_totals = listing.groupBy(
        when(is_file, path_parent(path)).otherwise(path).alias("path")
    ).agg(
        bool_or("is_dir").alias("listed"),
        count_if(is_file).alias("file_count"),
        count_if(is_file & (col("size_bytes") == 0)).alias("empty_files"),
        F.sum(when(is_file, col("size_bytes")).otherwise(0)).alias("total_bytes"),
        F.max(when(is_file, col("modified_at"))).alias("newest_file_at"),
    )
    num_segments = path_depth(path) + 1
    return (
        direct_totals.withColumn("kept", explode(sequence(lit(1), num_segments)))
        .groupBy(path_prefix(path, col("kept")).alias("path"))
        .agg(
            bool_or(col("listed") & (col("kept") == num_segments)).alias("listed"),
            *(
                F.sum(name).alias(name)
                for name in ("file_count", "empty_files", "total_bytes")
            ),
            F.max("newest_file_at").alias("newest_file_at"),
        )
        .filter("listed")
        .drop("listed")
    )
