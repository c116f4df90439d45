"""Read an installation's raw files into the same tables that `TableFolder` provides."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_extract,
    split,
    try_element_at,
)

from meterworks import storage
from meterworks.errors import MissingInput
from meterworks.functions.text import path_depth
from meterworks.functions.times import daily_file_date, timestamp_literal, in_date_range
from meterworks.operators.frames import (
    create_single_column_df,
    union_all,
    with_columns_computed_once,
)
from meterworks.periods import EPOCH, DayRange
from meterworks.sources.base import Source
from meterworks.sources.crawl import (
    list_directory_trees,
    list_files_recursive,
    list_single_file,
)
from meterworks.sources.file_contents import decode_xml, read_lines, with_content
from meterworks.sources.schemas import (
    COLLECTOR_TREE,
    JOB_FILE_TREE,
    LOG_TREE,
    UPLOAD_TREE,
    get_schema,
)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not storage.exists(spark, path):
        raise MissingInput(f"{path} does not exist")
    return path


def _path_segment_from_end(offset: int) -> Column:
    """Return the path segment at `offset` from the end: 0 is the file name, 1 its parent directory, and so on."""
    return try_element_at(split("path", "/"), lit(-1 - offset))


def _with_feed_columns(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        {"process": _path_segment_from_end(2), "feed": _path_segment_from_end(1)}
    )


def _filter_daily_files(files_df: DataFrame, date_range: DayRange | None) -> DataFrame:
    dated_df = with_columns_computed_once(
        _with_feed_columns(files_df),
        file_date=daily_file_date(_path_segment_from_end(0)),
    )
    return dated_df.filter(
        in_date_range(col("file_date"), date_range)
        if date_range
        else isnotnull("file_date")
    )


def _read_xml_documents(files_df: DataFrame, root: str) -> DataFrame:
    """Read files matching the glob `*.xml` into an `xml` column, skipping dotfiles such as editor backups."""
    file_name = _path_segment_from_end(0)
    documents_df = with_content(
        files_df.filter(file_name.endswith(".xml") & ~file_name.startswith(".")),
        root,
        decode_xml,
    )
    return documents_df.withColumnRenamed("content", "xml")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, or all non-checksum files under a directory, stripping the trailing line feed."""
    if storage.is_directory(spark, _require_existing_path(spark, path)):
        files_df = list_files_recursive(spark, path).filter(
            ~_path_segment_from_end(0).like(".%.crc")
        )
        root = path
    else:
        files_df, root = list_single_file(spark, path)
    return read_lines(files_df, root, keep_returns=True).select("line")


def read_usage_tree(
    spark: SparkSession, root: str, date_range: DayRange | None = None
) -> DataFrame:
    """Read lines from `<root>/<process>/<feed>/<yyyyMMdd>.txt`, optionally limited to `date_range`.

    Files with any other name, or at another depth, are skipped.
    """
    files_df = list_files_recursive(spark, _require_existing_path(spark, root)).filter(
        path_depth(col("path")) == 2
    )
    return read_lines(_filter_daily_files(files_df, date_range), root)


def read_log_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read XML logs under `root`, detecting each file's encoding. `job_id` is the parent directory name."""
    logs_df = _read_xml_documents(
        list_files_recursive(spark, _require_existing_path(spark, root)), root
    )
    job_id = coalesce(
        _path_segment_from_end(1),
        lit(storage.qualify_path(spark, root).rpartition("/")[2]),
    )
    return logs_df.withColumn("job_id", job_id).select(get_schema("job_logs").names)


class RawFiles(Source):
    """A source that maps the files under an installation's root to tables:

        collectors/<process>/<feed>/<yyyyMMdd>.txt    usage_lines
        upload/<process>/<feed>/<file>                upload_files (current delivery only)
        jobfiles/*.xml, logs/<job_id>/*.xml           job_files, job_logs
        config/<doc_name>.json                        config_docs
        providers.jsonl, or `provider_file`           provider_lines

    A file's modification time is used as the arrival time of its lines. Each tree is listed on first use and
    cached, so every run should create its own instance.
    """

    def __init__(
        self, spark: SparkSession, root: str, provider_file: str | None = None
    ):
        super().__init__(spark)
        self.root = _require_existing_path(spark, str(root).rstrip("/"))
        self.provider_file = provider_file or f"{self.root}/providers.jsonl"
        self._listings: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        readers = {
            "file_listing": self._file_listing,
            "usage_lines": self._usage_lines,
            "provider_lines": self._provider_lines,
            "upload_files": self._upload_files,
            "job_files": lambda: _read_xml_documents(
                self._files(JOB_FILE_TREE, depth=1), self.root
            ),
            "job_logs": self._job_logs,
            "config_docs": self._config_docs,
        }
        if table not in readers:
            raise MissingInput(f"an installation's files hold no table {table}")
        return readers[table]().select(get_schema(table).names)

    def read_usage(self, date_range: DayRange) -> DataFrame:
        return self._usage_lines(date_range).select(get_schema("usage_lines").names)

    def read_listing(self, tree: str) -> DataFrame:
        if tree not in self._listings:
            self._listings[tree] = list_directory_trees(self.spark, self.root, [tree])
        return self._listings[tree]

    def _file_listing(self) -> DataFrame:
        trees = [
            tree
            for tree in (COLLECTOR_TREE, UPLOAD_TREE, JOB_FILE_TREE, LOG_TREE)
            if self._has(tree)
        ]
        top_level_dirs_df = create_single_column_df(
            self.spark, "path", trees
        ).withColumns(
            {
                "is_dir": lit(True),
                "size_bytes": lit(0).cast("bigint"),
                "modified_at": timestamp_literal(EPOCH),
            }
        )
        return union_all([top_level_dirs_df, *map(self.read_listing, trees)])

    def _has(self, tree: str) -> bool:
        return storage.exists(self.spark, f"{self.root}/{tree}")

    def _files(self, tree: str, depth: int) -> DataFrame:
        return (
            self.read_listing(tree)
            .filter(~col("is_dir") & (path_depth(col("path")) == depth))
            .drop("is_dir")
        )

    def _usage_lines(self, date_range: DayRange | None = None) -> DataFrame:
        files_df = _filter_daily_files(self._files(COLLECTOR_TREE, depth=3), date_range)
        return read_lines(files_df, self.root, numbered=True).withColumnRenamed(
            "modified_at", "arrived_at"
        )

    def _provider_lines(self) -> DataFrame:
        return read_lines(
            *list_single_file(
                self.spark, _require_existing_path(self.spark, self.provider_file)
            ),
            numbered=True,
        )

    def _upload_files(self) -> DataFrame:
        files_df = _with_feed_columns(self._files(UPLOAD_TREE, depth=3)).withColumn(
            "file_name", _path_segment_from_end(0)
        )
        return with_content(files_df, self.root).withColumnRenamed(
            "modified_at", "delivered_at"
        )

    def _job_logs(self) -> DataFrame:
        return _read_xml_documents(
            self._files(LOG_TREE, depth=2), self.root
        ).withColumn("job_id", _path_segment_from_end(1))

    def _config_docs(self) -> DataFrame:
        files_df = with_content(
            self._files("config", depth=1).filter(col("path").endswith(".json")),
            self.root,
        )
        documents_df = files_df.withColumn(
            "doc_name", regexp_extract("path", r"^config/(.*)\.json\z", 1)
        )
        return documents_df.withColumnRenamed("content", "body")
