"""Parse CSV lines with any number of fields entirely in the JVM.

Fields are comma-delimited. A double quote starts a quoted section only as a field's first character. Inside it, commas
are literal and a doubled quote is an escaped quote. Text between the closing quote and the next comma is kept.
Nothing is trimmed.

Each function has a general regex that scans the line from the start in linear time and constant stack space, and a
fast path for typical lines that is several times faster. The fast paths rely on one invariant: a quote that follows
neither a comma nor a quote, and is not doubled, leaves the parser outside quotes regardless of the preceding text.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from meterworks.errors import InvalidArgument
from meterworks.functions.text import regex_literal

_QUOTED_PATTERN = r'(?:"[^"]*+")++(?!")'
_FIELD_PATTERN = rf'(?:(?!")|{_QUOTED_PATTERN})[^,]*+'
# Matches from the end of a field to the end of the line, skipping from quote to quote. Fails on an unclosed quote.
_BALANCED_TAIL_PATTERN = rf'[^"]*+(?:(?:(?<=,){_QUOTED_PATTERN}|(?<!,)")[^"]*+)*+\z'


def _unquote(field: Column) -> Column:
    return regexp_replace(field, r'\G"([^"]*+)"(?=("?))', "$1$2")


def _first_match(line: Column, pattern: str) -> Column:
    return get(regexp_extract_all(line, lit(pattern), 1), 0)


def _pattern_through_field(value: str) -> str:
    """Build a regex matching from the line start through the first field equal to `value`, however it is quoted."""
    if not value or '"' in value or "," in value:
        raise InvalidArgument(
            f"a tag name must be non-empty and hold no comma or quote, unlike {value!r}"
        )
    quoted_pattern = '"'
    for start in reversed(range(len(value))):
        quoted_pattern = f'(?:{regex_literal(value[start])}{quoted_pattern}|"{regex_literal(value[start:])})'
    value_pattern = f'(?:{regex_literal(value)}|"{quoted_pattern})'
    return f"^(?:(?!{value_pattern},){_FIELD_PATTERN},)*+{value_pattern}"


def _last_quote_closes(line: Column) -> Column:
    last_quote_suffix = concat(lit('"'), substring_index(line, '"', -1))
    after_comma, after_quote = (
        line.endswith(concat(lit(char), last_quote_suffix)) for char in ',"'
    )
    return ~(after_comma | after_quote | line.startswith('"'))


def quotes_closed(line: Column) -> Column:
    """Return false if the line ends inside a quoted field."""
    return _last_quote_closes(line) | line.rlike(
        f"^{_FIELD_PATTERN}{_BALANCED_TAIL_PATTERN}"
    )


def split_fields(line: Column) -> Column:
    """Split the line into an array of field values, or return null if it has an unclosed quote."""
    comma = lit(",")

    def split_segment(segment: Column, index: Column) -> Column:
        # Split on quotes, a typical line alternates between comma-enclosed unquoted fields and one quoted value.
        # Any other segment yields null, so the whole line falls back to the general regex.
        unquoted_fields = split(substring(segment, 2, length(segment) - 2), ",")
        return (
            when(index % 2 == 1, array(segment))
            .when(segment == comma, array())
            .when(segment.startswith(comma) & segment.endswith(comma), unquoted_fields)
        )

    fast_path = flatten(
        transform(split(concat(comma, line, comma), '"'), split_segment)
    )
    fallback = transform(
        regexp_extract_all(concat(comma, line), lit(f",({_FIELD_PATTERN})"), 1),
        _unquote,
    )
    return when(quotes_closed(line), coalesce(fast_path, fallback))


def field_at(line: Column, position: int) -> Column:
    """Return the field at the 1-based `position`, or null if the line has too few fields or an unclosed quote."""
    prefix = substring_index(line, ",", position)
    use_fast_path = ~prefix.contains('"') & (prefix != line) & _last_quote_closes(line)
    fallback = _unquote(
        _first_match(
            line,
            f"^(?:{_FIELD_PATTERN},){{{position - 1}}}+({_FIELD_PATTERN}){_BALANCED_TAIL_PATTERN}",
        )
    )
    return when(use_fast_path, substring_index(prefix, ",", -1)).otherwise(fallback)


def field_after(line: Column, name: str) -> Column:
    """Return the value after the first field equal to `name`, or null. Assumes the line has no unclosed quote."""
    fallback = _first_match(line, f"{_pattern_through_field(name)},({_FIELD_PATTERN})")
    marker = f'",{name},'
    prefix = substring_index(line, marker, 1)
    is_first = ~replace(prefix, lit('"')).contains(name)
    is_field = (prefix != line) & ~(
        prefix.endswith(",") | prefix.endswith('"') | (prefix == "")
    )
    fast_path = regexp_extract(line, f"{regex_literal(marker)}({_FIELD_PATTERN})", 1)
    return _unquote(when(is_first & is_field, fast_path).otherwise(fallback))


def has_fields(line: Column, names: Sequence[str]) -> Column:
    """Check that each of `names` appears as a whole field. Assumes the line has no unclosed quote."""

    def has_field(name: str) -> Column:
        # A literal prefix lets the regex engine skip ahead instead of trying a match at every character.
        marker = regex_literal(f'",{name},')
        return line.rlike(f'{marker}(?<=[^,"]{marker})') | line.rlike(
            rf"{_pattern_through_field(name)}(?:,|\z)"
        )

    return reduce(operator.and_, map(has_field, names), lit(True))
