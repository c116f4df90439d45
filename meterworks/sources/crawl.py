"""Distributed listing of directory trees into DataFrames.

Spark's file scans omit directories and empty files, but audits need both: an empty directory indicates a feed
that never delivered, and an empty file still counts as a delivery.
"""

import itertools
import re
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from meterworks import storage
from meterworks.operators.frames import create_single_column_df, union_all
from meterworks.session import make_work_path
from meterworks.sinks.tables import replace_table
from meterworks.sources.schemas import SCHEMAS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum subdirectories a task lists per start directory. The rest are redistributed in the next pass.
_DIRECTORIES_PER_START = 32
_LISTING_BATCH_SIZE = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_dir": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "unvisited": pa.bool_(),
    }
)


def open_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `storage.qualify_path` to a PyArrow file system and a path within it, for use in a task."""
    uri_prefix, path = re.fullmatch(
        r"([^:]+:(?://[^/]*)?)(.*)", root, re.DOTALL
    ).groups()
    return fs.FileSystem.from_uri(uri_prefix.replace("s3a:", "s3:") + quote(path))


def _walk_directory(
    file_system: fs.FileSystem, base_path: str, start_dir: str
) -> Iterator[dict]:
    queue = deque([start_dir])
    remaining_dirs = _DIRECTORIES_PER_START
    while queue:
        directory = queue.popleft()
        for entry in file_system.get_file_info(
            fs.FileSelector(f"{base_path}/{directory}", allow_not_found=True)
        ):
            path = f"{directory}/{entry.base_name}"
            is_dir = entry.type == fs.FileType.Directory
            should_descend = is_dir and remaining_dirs > 0
            if should_descend:
                queue.append(path)
                remaining_dirs -= 1
            yield {
                "path": path,
                "is_dir": is_dir,
                "size_bytes": entry.size or 0,
                "modified_at": (entry.mtime_ns or 0) // 1000,
                "unvisited": is_dir and not should_descend,
            }


def _list_directories(
    root: str, starts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = open_file_system(root)
    entries = (
        entry
        for batch in starts
        for start_dir in batch["path"].to_pylist()
        for entry in _walk_directory(file_system, base_path, start_dir)
    )
    while chunk := list(itertools.islice(entries, _LISTING_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def list_directory_trees(
    spark: SparkSession, root: str, trees: Sequence[str]
) -> DataFrame:
    """List all files and directories under the `trees` subdirectories of `root`, with paths relative to `root`.

    Each pass distributes the unvisited directories across executors and materializes the results, so losing an
    executor only repeats part of one pass and later passes never list a directory again.
    """
    work_dir = make_work_path(spark, "crawl")
    list_directories = partial(_list_directories, storage.qualify_path(spark, root))
    starts = create_single_column_df(spark, "path", trees)
    listing_dfs = []
    while True:
        listing_df = starts.mapInArrow(
            list_directories, f"{SCHEMAS['file_listing']}, unvisited boolean"
        )
        listing_dfs.append(replace_table(listing_df, f"{work_dir}/{len(listing_dfs)}"))
        unvisited_df = listing_dfs[-1].filter(col("unvisited")).select("path")
        if unvisited_df.isEmpty():
            return union_all(listing_dfs).drop("unvisited")
        starts = unvisited_df.repartition(spark.sparkContext.defaultParallelism, "path")


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list all files under `root`, with paths relative to `root`."""
    parent_dir, _, name = storage.qualify_path(spark, root).rpartition("/")
    files_df = (
        list_directory_trees(spark, f"{parent_dir}/", [name])
        .filter(~col("is_dir"))
        .drop("is_dir")
    )
    return files_df.withColumn("path", substr("path", lit(len(name) + 2)))


def list_single_file(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return a one-row listing for the file at `path`, and the parent directory it is relative to."""
    parent_dir, _, name = storage.qualify_path(spark, path).rpartition("/")
    size_bytes = lit(storage.get_file_size(spark, path)).cast("bigint")
    return (
        create_single_column_df(spark, "path", [name]).withColumn(
            "size_bytes", size_bytes
        ),
        f"{parent_dir}/",
    )
