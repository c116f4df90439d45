"""Parallel JDBC reads of the billing tables in a SQL database."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from meterworks.errors import MissingInput
from meterworks.operators.charges import filter_by_periods
from meterworks.periods import Period
from meterworks.session import materialize
from meterworks.sources.base import Source
from meterworks.sources.schemas import BILLING_TABLES, get_schema

# The JDBC partition column used to split each large table into ranges across connections.
_PARTITION_COLUMNS = {
    "bill_summary": "load_tracking_uid",
    "bill_detail": "detail_uid",
    "detail_idents": "detail_uid",
}


class Database(Source):
    """A JDBC source for the four billing tables.

    `options` (user, password, etc.) are passed through to Spark's JDBC reader. `relations` overrides the relation
    a table is read from: another table, a view, or `(SELECT ...) alias` to rename and cast columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        relations: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        super().__init__(spark)
        self._options = {
            "url": url,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **(options or {}),
        }
        self._relations = {table: table for table in BILLING_TABLES} | dict(
            relations or {}
        )
        self._connections = connections

    def read(self, table: str) -> DataFrame:
        return self._read(table)

    def read_summary(self, periods: Sequence[Period]) -> DataFrame:
        """Read summaries with partition bounds limited to `periods` to avoid skew, as load IDs cluster by month."""
        predicate = " OR ".join(
            f"(year = {period.year:d} AND period = {period.month:d})"
            for period in periods
        )
        return filter_by_periods(
            self._read("bill_summary", predicate or "1 = 0"), periods
        )

    def _read(self, table: str, bounds_predicate: str = "1 = 1") -> DataFrame:
        raw_df = self._reader(
            dbtable=self._relation(table), **self._ranges(table, bounds_predicate)
        ).load()
        typed_df = raw_df.select(
            [
                col(field.name).cast(field.dataType).alias(field.name)
                for field in get_schema(table)
            ]
        )
        # JDBC tables have no size statistics. Materialize the dictionary table so Spark knows it can be broadcast.
        return typed_df if table in _PARTITION_COLUMNS else materialize(typed_df)

    def stored_schema(self, table: str) -> StructType:
        return self._reader(dbtable=self._relation(table)).load().schema

    def _relation(self, table: str) -> str:
        if table not in self._relations:
            raise MissingInput(f"the database holds no table {table}")
        return self._relations[table]

    def _reader(self, **options) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options | options)

    def _ranges(self, table: str, bounds_predicate: str) -> dict:
        column = _PARTITION_COLUMNS.get(table)
        if column is None:
            return {}
        bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self._relation(table)}"
        lower_bound, upper_bound = (
            self._reader(query=f"{bounds_query} WHERE {bounds_predicate}")
            .load()
            .first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": self._connections,
        }
