"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    translate,
)

# Matches a run of digits and alphabetic letters, or a single character from a script written without spaces.
_WORD_PATTERN = r"[0-9a-z\x{C0}-\x{1FFF}]+|[^\x00-\x{303F}]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, passing it to Spark in a single call regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: Column) -> Column:
    """Split `text` into lowercase words, dropping punctuation. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)


def drop_first(items: Column, n: int) -> Column:
    """Return `items` without its first `n` elements."""
    return F.slice(items, n + 1, size(items))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
