"""Readers for the region rules and mail groups configuration documents.

Both are maintained by hand and do not grow with the data. They are validated and resolved before a job writes
anything, and are embedded in its query plan as literals. A document over `max_bytes` is rejected, never truncated.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, octet_length, when

from meterworks.errors import ConfigurationNotFound, InvalidConfiguration
from meterworks.functions.json_objects import parse_object

MAX_DOCUMENT_BYTES = 4 * 2**20

REGION_RULES_FIELDS = """
    regions array<struct<type string, consolidation string, regions array<struct<name string, date string>>>>"""
MAIL_GROUPS_FIELDS = (
    "groups array<struct<name string, description string, members array<string>>>"
)

PRODUCTION_BLOCK = "prod"


@dataclass(frozen=True)
class RegionRules:
    """Maps each listed region name to its production go-live date, or None if it has none."""

    go_live: dict[str, date | None]

    def in_production(self, day: date) -> list[str]:
        return sorted(
            name
            for name, start in self.go_live.items()
            if start is not None and start <= day
        )


@dataclass(frozen=True)
class MailGroups:
    """Maps each mail group to its sorted, deduplicated members."""

    members: dict[str, list[str]]

    def recipients(self, group: str) -> list[str]:
        return self.members.get(group, [])


def _read_entries(
    documents_df: DataFrame, name: str, schema: str, max_bytes: int
) -> list[Row]:
    """Parse and validate the named document, and return the entries of its only field, an array."""
    within_limit = octet_length("body") <= max_bytes
    parsed = when(within_limit, parse_object(col("body"), schema))
    row = (
        documents_df.filter(col("doc_name") == name)
        .select(within_limit.alias("fits"), parsed.alias("parsed"))
        .first()
    )
    if row is None:
        raise ConfigurationNotFound(f"the document {name} is absent")
    if not row.fits:
        raise InvalidConfiguration(
            f"the document {name} is larger than {max_bytes} bytes"
        )
    if row.parsed is None or row.parsed[0] is None or None in row.parsed[0]:
        raise InvalidConfiguration(f"the document {name} is unreadable")
    return row.parsed[0]


def _parse_production_date(region: Row) -> date:
    try:
        return datetime.strptime(region.date or "", "%Y-%m-%d").date()
    except ValueError as error:
        raise InvalidConfiguration(
            f"the production region {region.name} lacks a valid date"
        ) from error


def read_region_rules(
    documents_df: DataFrame, max_bytes: int = MAX_DOCUMENT_BYTES
) -> RegionRules:
    """Read and flatten the region rules. A region listed more than once goes live on its earliest production date."""
    dates_by_region: dict[str, list[date]] = {}
    for block in _read_entries(
        documents_df, "region_rules", REGION_RULES_FIELDS, max_bytes
    ):
        if block.regions is None or any(
            region is None or region.name is None for region in block.regions
        ):
            raise InvalidConfiguration(
                f"a block of type {block.type} in region_rules lacks its regions' names"
            )
        for region in block.regions:
            dates = dates_by_region.setdefault(region.name, [])
            if block.type == PRODUCTION_BLOCK:
                dates.append(_parse_production_date(region))
    return RegionRules(
        {name: min(dates, default=None) for name, dates in dates_by_region.items()}
    )


def read_mail_groups(
    documents_df: DataFrame, max_bytes: int = MAX_DOCUMENT_BYTES
) -> MailGroups:
    """Read the mail groups. If a group name is duplicated, the last definition is used."""
    groups = _read_entries(documents_df, "mail_groups", MAIL_GROUPS_FIELDS, max_bytes)
    return MailGroups(
        {group.name: sorted(set(group.members or []) - {None}) for group in groups}
    )
