"""Document fingerprinting by winnowing, implemented as column expressions that run in the JVM.

Follows Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD 2003).
Each k-gram of words is hashed, and the minimum of each sliding window of `window` hashes is selected, the rightmost
on a tie. A selected hash and its position form a *mark*. Two texts that share a run of `window + k - 1` words
therefore share a selected hash within that run, while shared runs of fewer than `k` words never cause a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from meterworks.errors import InvalidArgument
from meterworks.llm.expressions import let, tokenize_words, drop_first
from meterworks.llm.frames import select_doc_texts

GRAM_WORDS = 5
WINDOW = 8


def _window_starts(items: Column, width: int) -> Column:
    """Return the items that start a full window of `width`, or just the first item if the array is shorter."""
    return F.slice(items, 1, greatest(size(items) - width + 1, lit(1)))


def _rolling_hashes(words: Column, k: int) -> Column:
    """Compute the shift-and-xor rolling hash of each k-gram: `next = (hash ^ outgoing << k - 1) << 1 ^ incoming`.

    An array function cannot carry state from one element to the next, so the recurrence is unrolled.
    """

    def hash_kgrams(word_hashes: Column) -> Column:
        def hash_kgram(first_hash: Column, index: Column) -> Column:
            next_hashes = (
                coalesce(get(word_hashes, index + offset), lit(0))
                for offset in range(1, k)
            )
            return reduce(
                lambda acc, word_hash: shiftleft(acc, 1).bitwiseXOR(word_hash),
                next_hashes,
                first_hash,
            )

        return transform(_window_starts(word_hashes, k), hash_kgram)

    return let(transform(words, lambda word: xxhash64(word)), hash_kgrams)


def _window_minima(items: Column, window: int) -> Column:
    """Compute the minimum of each sliding window of `window` items by repeatedly doubling the width."""

    def widen_window(minima: Column, step: int) -> Column:
        return let(
            minima,
            lambda values: zip_with(
                values, drop_first(values, step), lambda a, b: least(a, b)
            ),
        )

    width = 1
    while width < window:
        step = min(width, window - width)
        items = widen_window(items, step)
        width = width + step
    return let(items, lambda minima: _window_starts(minima, window))


def winnow(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Return the fingerprint of `text`: an ordered array with the word `position` and `hash` of each selected k-gram.

    Case, punctuation and whitespace are ignored. Text shorter than a window, or even a k-gram, yields one mark;
    null or text without words yields none.
    """
    if k < 1 or window < 1:
        raise InvalidArgument(
            "a k-gram has at least one word and a window at least one k-gram"
        )

    def select_marks(minima: Column) -> Column:
        deduplicated = F.filter(
            minima, lambda x, i: ~x["back"].eqNullSafe(get(minima, i - 1)["back"])
        )
        return transform(
            deduplicated,
            lambda x: struct((-x["back"]).alias("position"), x["hash"].alias("hash")),
        )

    # Negate positions so that ties between equal hashes resolve to the rightmost.
    hashes = _rolling_hashes(tokenize_words(text), k)
    candidates = transform(
        hashes, lambda value, i: struct(value.alias("hash"), (-i).alias("back"))
    )
    return let(_window_minima(candidates, window), select_marks)


def fingerprint_documents(
    docs: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Return `doc_id` and the full-text fingerprint (`marks`) for each row, including duplicates, without a shuffle."""
    return select_doc_texts(docs).select(
        "doc_id", winnow(col("text"), k, window).alias("marks")
    )


def jaccard_similarity(marks: Column, other_marks: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    left, right = marks["hash"], other_marks["hash"]
    intersection_size = size(array_intersect(left, right))
    union_size = size(array_union(left, right))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_shared_hashes(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find the matching positions for the given document pairs (`doc_id`, `other_id`).

    Returns one row per pair and shared `hash`, with its word offsets in `positions` and `other_positions`.
    """
    marks = fingerprints.select("doc_id", inline("marks"))
    left = marks.groupBy("doc_id", "hash").agg(
        sort_array(collect_set("position")).alias("positions")
    )
    right = left.withColumnsRenamed(
        {"doc_id": "other_id", "positions": "other_positions"}
    )
    matched = (
        pairs.select("doc_id", "other_id")
        .distinct()
        .join(left, "doc_id")
        .join(right, ["other_id", "hash"])
    )
    return matched.select("doc_id", "other_id", "hash", "positions", "other_positions")


def format_fingerprint(marks: Column) -> Column:
    """Format a fingerprint as space-separated `position:HASH` items, with hashes in hexadecimal."""
    items = transform(
        marks,
        lambda mark: concat(
            mark["position"].cast("string"), lit(":"), F.hex(mark["hash"])
        ),
    )
    return array_join(items, " ")
