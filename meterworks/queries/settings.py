"""Arguments for the built-in queries, describing an installation at a fixed point in time in March 2024."""

from datetime import date, datetime, time

from pyspark.sql import SparkSession

from meterworks.installation import Installation
from meterworks.periods import ONE_DAY, DayRange, HourRange, Period
from meterworks.plans.audits import AuditRun
from meterworks.session import make_work_path

NOW = datetime(2024, 3, 4, 10, 40)
TODAY = NOW.date()
THIS_MONTH = Period.containing(TODAY)
LAST_MONTH = Period.before(TODAY)
SERVER = "meter01.example"

# Billing: production server identifier pattern, list-price rate table, spot-check filters and forecast trend window.
PRODUCTION_SERVER_PATTERN = "%srv-prd%"
LIST_PRICE_RATE_TABLE = "STANDARD"
SPOT_CHECK_ACCOUNTS = "%_web%"
SPOT_CHECK_RATE = "VCPUHR"
TREND_DAYS = DayRange(date(2023, 12, 1), LAST_MONTH.days.last)

# Usage: the monitoring window, and the log retention window of the collection jobs.
MONITORING_START = datetime.combine(LAST_MONTH.days.first, time())
MONITORED_HOURS = HourRange.of(MONITORING_START, NOW)
LOGGED_HOURS = HourRange.of(datetime.combine(TODAY - 2 * ONE_DAY, time()), NOW)

# Routing: the log date of a split, and the initial and target dates for advancing a stored split.
LOG_DATE = LAST_MONTH.days.last
FIRST_SPLIT_DATE = date(2024, 2, 15)
LATER_SPLIT_DATE = THIS_MONTH.days.first

# Past audit runs used to build the history tables. The last usage run is repeated to represent a rerun.
USAGE_AUDIT_RUNS = [
    DayRange.of("2024-02-01", "2024-02-27"),
    DayRange.of("2024-02-20", "2024-02-29"),
    DayRange.of("2024-02-20", "2024-02-29"),
]
DELIVERY_AUDIT_RUNS = [
    datetime(2024, 2, 29, 2),
    datetime(2024, 3, 1, 2),
    datetime(2024, 3, 4, 2),
]

# An installation audited with a custom job namespace, required metadata and delivery processes.
OTHER_INSTALLATION = Installation(
    job_namespace="urn:example:other",
    required_metadata=("ACCOUNT_CODE", "SERVER", "NetworkZone"),
    delivery_processes=("consolidation_nova_compute", "consolidation_trial"),
)

RISK_TRAINED_AT = datetime(2024, 3, 4, 9)


def create_audit_run(
    spark: SparkSession, run_id: str, installation: Installation = Installation()
) -> AuditRun:
    return AuditRun(make_work_path(spark, "audits"), run_id, NOW, SERVER, installation)
