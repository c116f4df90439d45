"""Literal text matching and path manipulation."""

import itertools
import operator
from collections.abc import Callable, Collection, Iterable
from functools import reduce
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    concat,
    exists,
    lit,
    regexp_extract_all,
    size,
    split,
    substring_index,
    transform,
    when,
)

# Lists up to this size are searched directly, skipping each group of names whose common prefix is absent. For larger
# lists, one pass first reduces the text to candidate substrings, at a cost independent of the number of names.
_SMALL_NAME_LIST_SIZE = 64


def regex_literal(text: str) -> str:
    """Escape `text` for use in a Java regex, including inside a character class."""
    return "".join(
        char if char.isascii() and char.isalnum() else rf"\x{{{ord(char):x}}}"
        for char in text
    )


def text_array(values: Iterable[str]) -> Column:
    """Build a string array literal that keeps its type when empty."""
    return lit(list(values)).cast("array<string>")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces, tabs and line breaks."""
    return text.rlike(r"^[ \t\r\n]*+\z")


def _extract_candidate_substrings(text: Column, names: Collection[str]) -> Column:
    """Reduce the text to the substrings that could contain one of `names`, without changing which names match.

    A name can only occur in a run of characters used by the names that is at least as long as the shortest name.
    """
    alphabet = set("".join(names))
    min_length = min(len(name) for name in names if name)
    separator = next(
        char for char in map(chr, itertools.count(1)) if char not in alphabet
    )
    run_pattern = f"[{regex_literal(''.join(sorted(alphabet)))}]{{{min_length},}}"
    return array_join(regexp_extract_all(text, lit(run_pattern), 0), separator)


def _group_by_prefix(names: Collection[str]) -> dict[str, list[str]]:
    """Group names, such as those of one site, by their common prefix. Keys and groups are sorted ascending."""
    groups = (
        list(group)
        for _, group in itertools.groupby(sorted(names), key=lambda name: name[:3])
    )
    return {commonprefix(group): group for group in groups}


def contains_any(
    text: Column,
    names: Collection[str],
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Check whether the text contains any of `names` (literal, case-sensitive) that satisfies `predicate`, if given."""
    if len(names) > _SMALL_NAME_LIST_SIZE:
        if predicate:
            return exists(find_contained_names(text, names), predicate)
        return _extract_candidate_substrings(text, names).rlike(
            "|".join(map(regex_literal, sorted(names)))
        )

    def any_of(conditions: Iterable[Column]) -> Column:
        return reduce(operator.or_, conditions, lit(False))

    def matches_name(name: str) -> Column:
        return (
            text.contains(name) & predicate(lit(name))
            if predicate
            else text.contains(name)
        )

    return any_of(
        text.contains(prefix) & any_of(map(matches_name, group))
        for prefix, group in _group_by_prefix(names).items()
    )


def find_contained_names(text: Column, names: Collection[str]) -> Column:
    """Return the `names` found in the text, sorted ascending. A name inside a longer name also matches."""
    if len(names) > _SMALL_NAME_LIST_SIZE:
        # The transform evaluates the candidates once per row; inlining them would recompute them for each name.
        candidates = array(_extract_candidate_substrings(text, names))
        return transform(
            candidates,
            lambda candidate: F.filter(text_array(sorted(names)), candidate.contains),
        )[0]

    empty_array = text_array([])

    def if_contained(substring: str, result: Column) -> Column:
        return when(text.contains(substring), result).otherwise(empty_array)

    def find_group_matches(group: list[str]) -> Column:
        return concat(*(if_contained(name, array(lit(name))) for name in group))

    return concat(
        empty_array,
        *(
            if_contained(prefix, find_group_matches(group))
            for prefix, group in _group_by_prefix(names).items()
        ),
    )


def path_depth(path: Column) -> Column:
    """Return the number of slashes in a path."""
    return size(split(path, "/")) - 1


def path_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def path_prefix(path: Column, num_components: Column) -> Column:
    """Return the first `num_components` components of a path."""
    return call_function("substring_index", path, lit("/"), num_components)


def path_parent(path: Column) -> Column:
    """Return the parent path, or an empty string for a top-level entry."""
    return path_prefix(path, path_depth(path))
