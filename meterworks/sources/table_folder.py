"""Source for Parquet tables stored under a single folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterworks import storage
from meterworks.errors import MissingInput
from meterworks.sources.base import Source
from meterworks.sources.schemas import SCHEMAS, get_schema

# Maximum input size per micro-batch for streams that do not depend on row order.
BYTES_PER_BATCH = 64 * 2**30


class TableFolder(Source):
    """A folder that stores each table as `<table>.parquet`, either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, table: str) -> DataFrame:
        schema = get_schema(table)
        return (
            self.spark.read.schema(schema)
            .parquet(storage.escape_glob(self._path(table)))
            .selectExpr(*schema.names)
        )

    def stored_schema(self, table: str) -> StructType:
        return self.spark.read.parquet(storage.escape_glob(self._path(table))).schema

    def stream(
        self, table: str, files_per_batch: int | None = None, any_order: bool = False
    ) -> DataFrame:
        """Read the table as a file stream, oldest file first. New files are picked up as they arrive.

        With `any_order`, a backlog is split into bounded micro-batches, so a failure only reprocesses one batch.
        By default the backlog is read in a single batch, because file order may differ from row order.
        """
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif any_order:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        path = self._path(table)
        if storage.is_directory(self.spark, path):
            return reader.parquet(storage.escape_glob(path))
        # File streams require a directory or a glob, so match a single file with a one-alternative glob.
        return reader.parquet(f"{storage.escape_glob(self.folder)}/{{{table}.parquet}}")

    def _path(self, table: str) -> str:
        path = f"{self.folder}/{table}.parquet"
        if not storage.exists(self.spark, path):
            raise MissingInput(f"the table {table} was not found at {path}")
        return path
