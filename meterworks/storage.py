"""Read-only path utilities backed by the Hadoop file systems that Spark is configured with."""

import re

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern, relative to `folder`."""
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = fs.globStatus(hadoop_path) or []
    return [
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including the scheme of the file system that Spark resolves it to."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )


def escape_glob(path: str) -> str:
    """Escape `path` so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
