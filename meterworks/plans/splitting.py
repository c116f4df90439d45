"""Split usage lines between the production and non-production billing systems."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterworks import storage
from meterworks.errors import InvalidArgument, MissingInput
from meterworks.operators.routing import (
    NON_PROD,
    PROD,
    get_production_region,
    route_lines,
)
from meterworks.periods import DayRange, format_compact_day, parse_day
from meterworks.plans import inputs
from meterworks.plans.collection import CollectedFiles
from meterworks.session import run_concurrently
from meterworks.sinks.tables import replace_text, overwrite_text_partitions
from meterworks.sinks.versioned import VersionedTable
from meterworks.sources import Source
from meterworks.sources.configuration import RegionRules
from meterworks.sources.raw_files import read_text_lines


def get_route_paths(prod_output: str, non_prod_output: str) -> dict[str, str]:
    return {
        PROD: f"{prod_output}/route={PROD}",
        NON_PROD: f"{non_prod_output}/route={NON_PROD}",
    }


def write_routes(
    routed_df: DataFrame, prod_output: str, non_prod_output: str
) -> DataFrame:
    """Overwrite each route's directory with its lines as text, even if it has none, and return `routed_df`.

    Routes that share an output path are written in a single pass. Separate paths require one pass each.
    """
    if prod_output == non_prod_output:
        overwrite_text_partitions(routed_df, prod_output, "route", [PROD, NON_PROD])
        return routed_df
    route_paths = get_route_paths(prod_output, non_prod_output)
    dfs_by_path = {
        path: routed_df.filter(col("route") == route)
        for route, path in route_paths.items()
    }
    run_concurrently(
        routed_df.sparkSession,
        *(partial(replace_text, df, path) for path, df in dfs_by_path.items()),
    )
    return routed_df


def split_usage(
    source: Source,
    log_date: date | str,
    prod_output: str,
    non_prod_output: str,
    text_input: str | None = None,
) -> DataFrame:
    """Write each line unchanged to `<prod_output>/route=prod` or `<non_prod_output>/route=non_prod`.

    The lines are the source's usage lines, or those of the text file or folder `text_input`. The date, the rules
    and the input are checked first; then both outputs are replaced, even with nothing. Returns the routed lines.
    """
    spark = source.spark
    day = parse_day(log_date)
    rules = inputs.load_region_rules(source)
    lines = (
        inputs.usage_lines(source)
        if text_input is None
        else read_text_lines(spark, text_input)
    )
    for route_path in (
        get_route_paths(prod_output, non_prod_output).values() if text_input else ()
    ):
        if storage.is_within(spark, text_input, route_path) or storage.is_within(
            spark, route_path, text_input
        ):
            raise InvalidArgument(
                f"the input {text_input} and the output {route_path} overlap"
            )
    return write_routes(route_lines(lines, rules, day), prod_output, non_prod_output)


def split_collected(
    source: Source,
    log_date: date | str,
    prod_output: str,
    non_prod_output: str,
    collected: str,
) -> DataFrame:
    """Like `split_usage`, but read the lines for `log_date` from the collected table under `collected`."""
    day = parse_day(log_date)
    rules = inputs.load_region_rules(source)
    table = CollectedFiles(source.spark, collected)
    if not table.exists():
        raise MissingInput(f"nothing has been collected into {collected}")
    routed_df = route_lines(table.lines(DayRange.of(day)), rules, day)
    return write_routes(routed_df, prod_output, non_prod_output)


class StoredSplit:
    """A versioned split of usage lines that can be advanced to later log dates as regions go live.

    Each log date is one version, holding the lines newly routed to production and all remaining non-production lines.
    Production data is therefore append-only, and a line changes route atomically in a single commit.
    """

    SCHEMA = "process string, feed string, file_date date, line_no bigint, line string, route string"

    def __init__(self, spark: SparkSession, output: str):
        self._table = VersionedTable(
            spark, f"{output}/split_lines", self.SCHEMA, ["route"]
        )

    def read(self) -> DataFrame:
        versions = self._table.versions()
        return self._side(PROD, versions).unionByName(
            self._side(NON_PROD, versions[-1:])
        )

    def create(self, lines: DataFrame, rules: RegionRules, log_date: date) -> None:
        """Commit the initial split of `lines` as of `log_date`. No-op if it was already created for that date."""
        versions = self._table.versions()
        if not versions:
            self._table.commit(
                route_lines(lines, rules, log_date), self._version(log_date)
            )
        elif versions[0] != self._version(log_date):
            raise InvalidArgument(
                f"{self._table.path} already holds a split made as of {versions[0]}"
            )

    def advance(self, rules: RegionRules, log_date: date) -> DataFrame:
        """Reroute lines to production if their region is live by `log_date`, and return them with a `region` column."""
        versions = self._table.versions()
        version = self._version(log_date)
        if not versions:
            raise MissingInput(f"{self._table.path} holds no split")
        if version > versions[-1]:
            self._table.commit(
                route_lines(self._side(NON_PROD, versions[-1:]), rules, log_date),
                version,
            )
        elif version not in versions[1:]:
            raise InvalidArgument(
                f"the split is already as of {versions[-1]} and only moves forward"
            )
        return (
            self._side(PROD, [version])
            .drop("route")
            .withColumn("region", get_production_region(rules, log_date))
        )

    def _side(self, route: str, versions: list[int]) -> DataFrame:
        return self._table.read_versions(versions).filter(col("route") == route)

    @staticmethod
    def _version(log_date: date) -> int:
        return int(format_compact_day(log_date))
