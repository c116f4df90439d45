"""Detect benchmark contamination in a corpus using a set-similarity join with prefix filtering.

Each benchmark item is split into sliding word windows, and each window is represented as a set of (shingle, offset)
pairs. A passage that contains `needed` of a window's `n` shingles must contain at least one of any `n - needed + 1`
of them (Chaudhuri, Ganti and Kaushik, ICDE 2006), so only that many are joined, choosing the rarest in the corpus.
Length and position filters then prune the candidates, and the rest are verified against the actual words.

The corpus is scanned twice, once to count shingles and once to probe, and full texts are never shuffled: a size-capped
bitmap filter selects the few shingles that may join. A larger benchmark raises the filter's false positive rate, but
the result remains exact.
"""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from meterworks.errors import InvalidArgument
from meterworks.llm import arrays
from meterworks.llm.expressions import ascii_lower
from meterworks.llm.frames import select_doc_texts, map_batches, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A word is a run of digits, letters and non-ASCII characters. The regex and the byte table encode the same rule.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else arrays.SPACE for byte in range(256)
).lower()

# The filter uses 2**10 bits per shingle, capped at 32 MiB.
_FILTER_SPARE_BITS = 10
_FILTER_MAX_BITS = 28
_PROBES_SCHEMA = "doc_id long, n_words long, probes array<struct<shingle long, position long, lead long, context string>>"


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, arrays.WordBatch]:
    data, offsets = arrays.to_byte_buffer(texts)
    data = arrays.translate_bytes(data, _WORD_TRANSLATION_TABLE)
    return data, arrays.split_at_spaces(data, offsets)


def _shingle_hashes(window: Column, shingle_words: int) -> Column:
    @arrow_udf("array<long>")
    def hash_shingles(windows: pa.Array) -> pa.Array:
        words = _tokenize_words(windows)[1]
        hashes_by_window = np.split(words.hashes, words.offsets[1:-1])
        return pa.array(
            [
                arrays.rolling_hashes(hashes, min(shingle_words, len(hashes))).view(
                    np.int64
                )
                for hashes in hashes_by_window
            ]
        )

    return hash_shingles(window)


def _broadcast_shingle_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast the shingle widths and a bitmap indexed by the leading bits of each shingle hash."""
    num_shingles, widths = shingles.agg(count("*"), collect_set("width")).first()
    unused_bits = 64 - min(
        num_shingles.bit_length() + _FILTER_SPARE_BITS, _FILTER_MAX_BITS
    )
    slots = shingles.select(shiftrightunsigned("shingle", unused_bits).alias("slot"))
    blocks = (
        slots.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(2 ** (64 - unused_bits - 6), "<i8")
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(
        (widths, unused_bits, bitmap.view(np.uint8))
    )


def _filter_shingles(
    words: arrays.WordBatch, shingle_filter: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word indices and hashes of the shingles that pass the filter, in text order."""
    widths, unused_bits, bitmap = shingle_filter.value
    starts = [np.empty(0, np.int64)]
    shingles = [np.empty(0, np.int64)]
    for width in widths:
        hashes = arrays.rolling_hashes(words.hashes, width)
        slots = (hashes >> unused_bits).view(np.int64)
        hits = np.flatnonzero(bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
        hits = hits[
            hits + width <= words.offsets[np.searchsorted(words.offsets, hits, "right")]
        ]
        starts.append(hits)
        shingles.append(hashes[hits].view(np.int64))
    sort_indices = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[sort_indices], np.concatenate(shingles)[sort_indices]


def _count_shingles(
    shingle_filter: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = _filter_shingles(_tokenize_words(batch["text"])[1], shingle_filter)[
            1
        ]
        yield pa.record_batch(
            list(np.unique(shingles, return_counts=True)), ["shingle", "occurrences"]
        )


def _build_probes(
    shingle_filter: Broadcast, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingles that pass the filter, with the context words a matching window could span."""
    for batch in batches:
        data, words = _tokenize_words(batch["text"])
        starts, shingles = _filter_shingles(words, shingle_filter)
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        positions = starts - words.offsets[row_indices]
        words_before = np.minimum(positions, reach)
        context_ends = np.minimum(starts + reach, words.offsets[row_indices + 1] - 1)
        contexts = arrays.substrings(
            data, words.starts[starts - words_before], words.ends[context_ends]
        ).view(pa.string())
        probes = pa.StructArray.from_arrays(
            [shingles, positions, words_before, contexts],
            ["shingle", "position", "lead", "context"],
        )
        probes_by_doc = arrays.to_list_array(
            probes, np.searchsorted(starts, words.offsets)
        )
        yield pa.record_batch(
            [batch["doc_id"], np.diff(words.offsets), probes_by_doc],
            ["doc_id", "n_words", "probes"],
        )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words = regexp_extract_all(ascii_lower(col("text")), lit(_WORD_PATTERN), 0).alias(
        "words"
    )
    items = benchmark.select("item_id", words).filter(size("words") > 0)
    window_starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = items.withColumn("first", explode(window_starts)).select(
        "item_id",
        array_join(F.slice("words", col("first"), window_words), " ").alias("window"),
        least(size("words"), lit(window_words)).alias("length"),
    )
    return windows.distinct()


def _select_prefix_shingles(
    texts: DataFrame, windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Select each window's prefix: enough of its rarest shingles that any match must contain at least one."""
    width = least("length", lit(shingle_words))
    min_overlap = ceil(
        (col("length") - width + 1) * Decimal(str(min_containment))
    ).cast("int")
    hashes = posexplode(_shingle_hashes(col("window"), shingle_words)).alias(
        "offset", "shingle"
    )
    distinct_windows = windows.select("window", "length").distinct()
    shingles = stored(
        distinct_windows.select(
            "*", width.alias("width"), min_overlap.alias("needed"), hashes
        )
    )

    count_func = partial(_count_shingles, _broadcast_shingle_filter(shingles))
    partial_counts = map_batches(
        texts.select("text"), count_func, "shingle long, occurrences long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("occurrences"), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    in_prefix = col("rank") <= col("length") - col("width") + 2 - col("needed")
    return stored(
        ranked.filter(in_prefix & isnotnull("occurrences")).drop("rank", "occurrences")
    )


def _count_contained_shingles(shingle_words: int) -> Column:
    """Count the shingles whose words all match, according to the boolean array column `agree`."""

    def is_shingle_match(_: Column, start: Column) -> Column:
        offsets = array(*map(lit, range(shingle_words)))
        return forall(
            offsets,
            lambda offset: (offset >= col("width"))
            | get("agree", start + offset).eqNullSafe(True),
        )

    return size(F.filter("agree", is_shingle_match))


def _verify_candidates(
    doc_probes: DataFrame, prefixes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the span (`row`, `start`, `length`) of each verified match of a `window`."""
    candidates = doc_probes.select("row", "n_words", inline("probes")).join(
        prefixes, "shingle"
    )
    start = col("position") - col("offset")
    length_filter = col("n_words") >= col("length")
    position_filter = start.between(0, col("n_words") - col("length"))
    passage = F.slice(
        split("context", " +"),
        (col("lead") - col("offset") + 1).cast("int"),
        col("length"),
    )
    word_matches = zip_with(
        passage, split("window", " "), lambda actual, expected: actual == expected
    )
    compared = candidates.withColumn(
        "agree", explode(when(length_filter & position_filter, array(word_matches)))
    )
    verified = compared.filter(
        _count_contained_shingles(shingle_words) >= col("needed")
    )
    return verified.select("row", start.alias("start"), "length", "window")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, matched word positions (`hit_words`) and matching `item_ids` per row of `docs`.

    `benchmark` must have `item_id` and `text` columns. A window is `window_words` consecutive words of an item, or the
    whole item if it is shorter. It matches a passage of equal length that contains at least a `min_containment`
    fraction of its shingles at the same offsets; 1 requires an exact match. ASCII letters are lowercased, and ASCII
    punctuation is treated as a word separator.

    Null or empty text in either table has no words. Duplicate items count once, and items with a null ID contribute to
    `hit_words` but not `item_ids`. Duplicate documents are preserved, and rows sharing an ID are checked independently.
    """
    if not (0 < min_containment <= 1 and window_words >= 1 and shingle_words >= 1):
        raise InvalidArgument(
            "the containment must be over 0 and at most 1, and windows and shingles need a word"
        )
    texts = select_doc_texts(docs)
    windows = stored(_benchmark_windows(benchmark, window_words))
    prefixes = _select_prefix_shingles(texts, windows, shingle_words, min_containment)
    probes = map_batches(
        texts,
        partial(_build_probes, _broadcast_shingle_filter(prefixes), window_words - 1),
        _PROBES_SCHEMA,
    )
    doc_probes = stored(probes.withColumn("row", monotonically_increasing_id()))

    matches = _verify_candidates(doc_probes, prefixes, shingle_words).join(
        windows.select("window", "item_id"), "window"
    )
    spans = collect_set(struct("start", "length"))
    hit_positions = transform(
        spans, lambda span: sequence(span["start"], span["start"] + span["length"] - 1)
    )
    hits = matches.groupBy("row").agg(
        sort_array(array_distinct(flatten(hit_positions))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_columns = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return (
        doc_probes.drop("probes")
        .join(hits, "row", "left")
        .select("doc_id", "n_words", *hit_columns)
    )
