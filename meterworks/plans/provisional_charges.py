"""Compute provisional list-price charges from delivered files, ahead of any billing run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from meterworks.operators import metering
from meterworks.operators.deliveries import DELIVERY_PROCESSES
from meterworks.operators.quarantine import filter_accepted, with_status
from meterworks.operators.revenue import find_price_changes
from meterworks.operators.routing import route_by_file_date
from meterworks.periods import DayRange
from meterworks.plans import inputs
from meterworks.plans.collection import collect_daily_files
from meterworks.plans.ingest import replace_days
from meterworks.plans.splitting import write_routes
from meterworks.sinks.tables import rebalance_by
from meterworks.sources import Source


def charge_deliveries(
    source: Source,
    days: DayRange,
    rate_table: str,
    output: str,
    processes: Sequence[str] = DELIVERY_PROCESSES,
) -> DataFrame:
    """Collect, split and meter the files for `days`, and return charges per route, day, account and rate code.

    Invalid region rules fail the job before any write. Under `output`, the job updates the collected table, overwrites
    both text outputs in `split` with the lines for `days`, and overwrites those days in `charges`, where incomplete
    lines are quarantined. All outputs derive from the collected table, so a resent file fully replaces the original.
    """
    rules = inputs.load_region_rules(source)
    prices = find_price_changes(
        inputs.load_summary(source).filter(col("rate_table") == rate_table)
    )
    routed_df = route_by_file_date(
        collect_daily_files(source.read("upload_files"), days, output, processes), rules
    )
    write_routes(routed_df, f"{output}/split", f"{output}/split")
    charges = metering.apply_list_prices(
        metering.aggregate_usage(routed_df, by=["route"]), prices, days
    )
    charges_with_status = rebalance_by(
        with_status(charges, isnull("incomplete")), ["file_date"]
    )
    totals = metering.filter_metered_totals(
        filter_accepted(replace_days(charges_with_status, f"{output}/charges", days))
    )
    return totals.select("route", *metering.DAILY_RATE_KEY, "units", "price", "money")
