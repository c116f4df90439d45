"""The common interface for input table sources."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from meterworks.functions.times import in_date_range
from meterworks.operators.charges import filter_by_periods
from meterworks.operators.listing import filter_entries_under
from meterworks.periods import DayRange, Period
from meterworks.session import configure
from meterworks.sources.schemas import BILLING_TABLES


class Source(ABC):
    """Base class for reading the tables declared in `schemas.SCHEMAS` by name."""

    def __init__(self, spark: SparkSession):
        self.spark = configure(spark)

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""

    def read_summary(self, periods: Sequence[Period]) -> DataFrame:
        """Read the bill summaries for `periods`, balancing the read across tasks where the source allows."""
        return filter_by_periods(self.read("bill_summary"), periods)

    def read_usage(self, date_range: DayRange) -> DataFrame:
        """Read the usage lines with a file date in `date_range`, pruning other dates where the source allows."""
        return self.read("usage_lines").filter(
            in_date_range(col("file_date"), date_range)
        )

    def read_listing(self, tree: str) -> DataFrame:
        """Read the file listing under one top-level directory, without listing the others."""
        return filter_entries_under(self.read("file_listing"), tree)

    def stored_schema(self, table: str) -> StructType:
        """Return the table's actual schema in the source."""
        return self.read(table).schema


class Combined(Source):
    """Reads billing tables from one source, usually a database, and all other tables from another."""

    def __init__(self, billing_source: Source, default_source: Source):
        super().__init__(default_source.spark)
        self._billing = billing_source
        self._others = default_source

    def read(self, table: str) -> DataFrame:
        return self._holder(table).read(table)

    def read_summary(self, periods: Sequence[Period]) -> DataFrame:
        return self._billing.read_summary(periods)

    def read_usage(self, date_range: DayRange) -> DataFrame:
        return self._others.read_usage(date_range)

    def read_listing(self, tree: str) -> DataFrame:
        return self._others.read_listing(tree)

    def stored_schema(self, table: str) -> StructType:
        return self._holder(table).stored_schema(table)

    def _holder(self, table: str) -> Source:
        return self._billing if table in BILLING_TABLES else self._others
