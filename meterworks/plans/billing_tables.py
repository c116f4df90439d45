"""Tables derived from the billing database: trimmed copies, pivoted identifiers, and incremental totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterworks import storage
from meterworks.errors import ControlTotalMismatch, InvalidArgument
from meterworks.functions.amounts import MONEY_TOTAL_TYPE, UNITS_TOTAL_TYPE
from meterworks.operators import billing_checks
from meterworks.operators.charges import (
    ACCOUNT_RATE_KEY,
    PERIOD_KEY,
    filter_charges,
    join_summary_detail,
    rtrim_strings,
)
from meterworks.operators.frames import union_all
from meterworks.operators.identifiers import pivot_identifiers
from meterworks.periods import Period
from meterworks.plans import inputs
from meterworks.session import run_concurrently
from meterworks.sinks.tables import replace_table
from meterworks.sinks.versioned import MergeTable, VersionedTable
from meterworks.sources import Source, TableFolder
from meterworks.sources.schemas import BILLING_TABLES, check_schema


def _compute_all_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        billing_checks.control_totals(df, table) for table, df in tables.items()
    )


def check_copies(source_totals: DataFrame, copies: dict[str, DataFrame]) -> None:
    """Raise `ControlTotalMismatch` if a copy's row count or money total differs from the source for any load."""
    totals_dfs = source_totals.drop("trimmed_rows"), _compute_all_control_totals(
        copies
    ).drop("trimmed_rows")
    mismatch = (
        union_all(totals_dfs)
        .groupBy(totals_dfs[0].columns)
        .count()
        .filter(col("count") != 2)
        .first()
    )
    if mismatch:
        raise ControlTotalMismatch(
            f"the copy of {mismatch.table_name} differs from its source in load {mismatch.load_tracking_uid}"
        )


def extract_billing_tables(source: Source, output: str) -> DataFrame:
    """Copy the four billing tables with strings right-trimmed, and return their control totals per load.

    All schemas are validated before anything is written. Summaries are partitioned by year and period, and `output`
    can be read as a `TableFolder` afterwards.
    """
    if isinstance(source, TableFolder) and storage.is_within(
        source.spark, source.folder, output
    ):
        raise InvalidArgument(
            f"the output {output} holds the source, which the copies could overwrite"
        )
    for table in BILLING_TABLES:
        check_schema(table, source.stored_schema(table))
    tables = {table: source.read(table) for table in BILLING_TABLES}

    def copy_table(table: str) -> DataFrame:
        partition_cols = PERIOD_KEY if table == "bill_summary" else ()
        return replace_table(
            rtrim_strings(tables[table]), f"{output}/{table}.parquet", partition_cols
        )

    write_source_totals = partial(
        replace_table, _compute_all_control_totals(tables), f"{output}/control_totals"
    )
    totals, *copies = run_concurrently(
        source.spark,
        write_source_totals,
        *(partial(copy_table, table) for table in tables),
    )
    check_copies(totals, dict(zip(tables, copies)))
    return totals


def store_identifier_columns(source: Source, output: str) -> DataFrame:
    """Overwrite `<output>/line_identifiers` with the identifiers pivoted to one row per detail line."""
    return replace_table(
        pivot_identifiers(inputs.load_identifiers(source)), f"{output}/line_identifiers"
    )


def drill_down(
    source: Source,
    period: Period,
    account_like: str | None = None,
    rate_code: str | None = None,
) -> DataFrame:
    """Join a period's summaries to their details, optionally filtered by account LIKE pattern and rate code."""
    tables = inputs.load_summary(source, period), inputs.load_detail(source)
    return join_summary_detail(
        *(filter_charges(df, account_like, rate_code) for df in tables)
    )


def reconcile_charges(source: Source, output: str) -> DataFrame:
    """Where summaries and details disagree. Rows that a null key keeps out go to `<output>/unmatchable_charges`."""
    summary = inputs.load_summary(source)
    detail = inputs.load_detail(source)
    replace_table(
        billing_checks.find_null_key_charges(summary, detail),
        f"{output}/unmatchable_charges",
    )
    return billing_checks.reconcile(summary, detail)


class RateTotals:
    """Incremental totals per period, account and rate, with each load merged exactly once.

    A batch's load uids are recorded first, under the next version of the totals table, and count as applied only
    once that version is committed. Each batch is therefore atomic, even if the run is interrupted.
    """

    SCHEMA = f"""
        year int, period int, account_code string, rate_code string, rate_table string,
        row_count bigint, units {UNITS_TOTAL_TYPE}, money {MONEY_TOTAL_TYPE}, load_count bigint, last_load_uid bigint"""

    def __init__(self, spark: SparkSession, output: str):
        self._totals = MergeTable(
            spark, f"{output}/rate_totals", self.SCHEMA, PERIOD_KEY
        )
        self._loads = VersionedTable(
            spark, f"{output}/applied_loads", "load_tracking_uid bigint"
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def applied_loads(self) -> DataFrame:
        return self._loads.read_versions(self._totals.versions())

    def merge(self, summary: DataFrame) -> None:
        """Merge trimmed summaries of complete loads, skipping applied loads and rewriting only affected periods."""
        version = self._totals.next_version()
        incoming_loads = summary.select("load_tracking_uid").distinct()
        self._loads.commit(
            incoming_loads.join(self.applied_loads(), "load_tracking_uid", "left_anti"),
            version,
        )
        # Filter by the recorded load uids to exclude loads that arrive in a live source between the two reads.
        new_summary = summary.join(
            self._loads.read_versions([version]), "load_tracking_uid", "left_semi"
        )
        load_totals = new_summary.groupBy(
            *ACCOUNT_RATE_KEY, col("load_tracking_uid").alias("last_load_uid")
        ).agg(
            count("*").alias("row_count"),
            F.sum("resource_units").alias("units"),
            F.sum("money_value").alias("money"),
            lit(1).alias("load_count"),
        )
        self._totals.merge(load_totals, self._add, version)

    @staticmethod
    def _add(existing_totals: DataFrame, load_totals: DataFrame) -> DataFrame:
        return (
            existing_totals.unionByName(load_totals)
            .groupBy(*ACCOUNT_RATE_KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("units").cast(UNITS_TOTAL_TYPE).alias("units"),
                F.sum("money").cast(MONEY_TOTAL_TYPE).alias("money"),
                F.sum("load_count").alias("load_count"),
                F.max("last_load_uid").alias("last_load_uid"),
            )
        )
