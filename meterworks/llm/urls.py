"""Lenient URL parsing. Every part is an empty string if the URL is null or has no `://`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

from meterworks.llm.expressions import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _extract_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def host(url: Column) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?`, `#` or the end, with A to Z lowercased."""
    return ascii_lower(_extract_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?`, `#` or the end."""
    return _extract_part(url, 2)


def query(url: Column) -> Column:
    """Extract the query string: the text between the `?` after the path and `#` or the end."""
    return _extract_part(url, 3)
