"""Load source tables and prepare them for the operators."""

from pyspark.sql import DataFrame

from meterworks.errors import ConfigurationNotFound, MissingInput
from meterworks.operators.charges import rtrim_strings
from meterworks.operators.identifiers import with_identifier_names
from meterworks.operators.job_logs import JOB_NAMESPACE, parse_job_files
from meterworks.operators.providers import get_audited_feeds, classify_providers
from meterworks.periods import DayRange, Period
from meterworks.sources import Source
from meterworks.sources.configuration import (
    MailGroups,
    RegionRules,
    read_mail_groups,
    read_region_rules,
)


def load_summary(source: Source, *periods: Period) -> DataFrame:
    """Load the billing summaries for the given periods (default: all), with strings right-trimmed."""
    return rtrim_strings(
        source.read_summary(periods) if periods else source.read("bill_summary")
    )


def load_detail(source: Source) -> DataFrame:
    return rtrim_strings(source.read("bill_detail"))


def load_identifiers(source: Source) -> DataFrame:
    return with_identifier_names(
        rtrim_strings(source.read("detail_idents")),
        rtrim_strings(source.read("ident_names")),
    )


def usage_lines(source: Source, days: DayRange | None = None) -> DataFrame:
    """Load the usage lines for the given file dates (default: all)."""
    return source.read_usage(days) if days else source.read("usage_lines")


def load_providers(source: Source) -> DataFrame:
    return classify_providers(source.read("provider_lines"))


def load_feeds(source: Source) -> DataFrame:
    """Load the feeds checked by the hourly audit."""
    return get_audited_feeds(load_providers(source))


def load_job_documents(source: Source, namespace: str = JOB_NAMESPACE) -> DataFrame:
    return parse_job_files(source.read("job_files"), namespace)


def job_logs(source: Source) -> DataFrame:
    return source.read("job_logs")


def load_region_rules(source: Source) -> RegionRules:
    return read_region_rules(source.read("config_docs"))


def load_mail_groups(source: Source) -> MailGroups:
    return read_mail_groups(source.read("config_docs"))


def load_mail_groups_or_empty(source: Source) -> MailGroups:
    """Load the mail groups, or return empty groups if the config is missing; alerts then get a null recipient."""
    try:
        return load_mail_groups(source)
    except (MissingInput, ConfigurationNotFound):
        return MailGroups({})
