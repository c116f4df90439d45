"""Remove passages that duplicate an earlier document, using suffix sorting with prefix-free parsing.

An *n-gram* here is `length` consecutive bytes of a document, and its *anchor* (minimizer) is the smallest rolling
hash of a shorter window inside it. Equal n-grams have equal anchors, and adjacent n-grams usually share an anchor.

1. Prefilter. Prefix-free parsing only pays off on repetitive text, so text that cannot be a duplicate is dropped
   first: an n-gram whose anchor is unique in the corpus is itself unique. This step shuffles hashes, not text.
2. Partition. The remaining text is split into *segments*, runs of n-grams that share an anchor, and partitioned into
   blocks by anchor. All occurrences of an n-gram land in the same block, which is small and highly repetitive.
3. Sort. Each block's suffixes are sorted using its dictionary and parse. Equal n-grams are then adjacent and are
   compared byte by byte, so hash collisions cannot affect the result.

Identical segments are deduplicated within each batch, and an anchor with too many distinct segments is re-split with
longer anchors. A single n-gram that would still overflow a block is resolved with a pre-aggregated minimum. Neither
a heavily duplicated document nor a very common passage can therefore overload a task, regardless of corpus size.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
)

from meterworks.errors import InvalidArgument
from meterworks.llm import arrays
from meterworks.llm.frames import apply_by_key, select_doc_texts, map_batches, stored
from meterworks.llm.prefix_free_parsing import argsort_suffixes
from meterworks.operators.joins import lookup_join
from meterworks.session import get_fixed_partition_count

MIN_LENGTH = 50
BLOCK_BYTES = 2**18

# Each anchor represents about ten bytes of text, so one bucket of anchors can cover this many blocks of text.
_BLOCKS_PER_BUCKET = 16
_TARGET_BATCH_BYTES = 8 * 2**20
_KEY_COMPARISON_MASK = 2**40 - 1
_SPANS_TYPE = "array<struct<start int, end int>>"
_SEGMENTS_SCHEMA = "doc_id long, start int, size int, anchor long, text binary"
_PACKED_RANGES_SCHEMA = (
    "bucket long, doc_id array<long>, start array<int>, size array<int>"
)


class _AnchorRuns(NamedTuple):
    """Runs of n-grams that share an anchor, with each run's source row and byte range within the batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> _AnchorRuns:
    anchors = arrays.rolling_hashes(data, anchor_bytes)
    num_covered = 1
    num_windows = length - anchor_bytes + 1
    while num_covered < num_windows:
        step = min(num_covered, num_windows - num_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        num_covered = num_covered + step
    is_run_start = arrays.run_start_mask(anchors)
    is_run_start[offsets[offsets < len(anchors)]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    ends = np.minimum(
        np.append(starts, len(anchors))[1:] + length - 1, offsets[rows + 1]
    )
    valid = ends - starts >= length
    return _AnchorRuns(
        rows[valid],
        starts[valid],
        ends[valid],
        arrays.mix64(anchors[starts[valid]]).view(np.int64),
    )


def _extract_segments(
    passages: pa.RecordBatch, length: int, anchor_bytes: int, with_text: bool
) -> pa.RecordBatch:
    data, offsets = arrays.to_byte_buffer(passages["text"])
    rows, starts, ends, anchors = _find_anchor_runs(data, offsets, length, anchor_bytes)
    columns = {
        "doc_id": passages["doc_id"].to_numpy()[rows],
        "start": ((passages["start"].to_numpy() - offsets[:-1])[rows] + starts).astype(
            np.int32
        ),
        "size": (ends - starts).astype(np.int32),
        "anchor": anchors,
    }
    return pa.record_batch(
        columns | ({"text": arrays.substrings(data, starts, ends)} if with_text else {})
    )


def _pack_by_bucket(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.Table:
    """Pack entries into one row of arrays per bucket, since per-row shuffle overhead would double their size."""
    hashes = (arrays.mix64(keys.view(np.uint64)) >> 32).view(np.int64)
    bucket, order = arrays.sorted_with_order(hashes * buckets >> 32)
    offsets = arrays.run_offsets(bucket)
    list_columns = {
        name: arrays.to_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.table({"bucket": bucket[offsets[:-1]]} | list_columns)


def _unpack_columns(bundles: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(bundles[name]).to_numpy() for name in names]


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicate keys, compared by their low bits: all occurrences, and all but one per key."""
    sorted_keys, order = arrays.sorted_with_order(
        keys.astype(np.int64) & _KEY_COMPARISON_MASK
    )
    equals_previous = ~arrays.run_start_mask(sorted_keys)
    is_duplicate = np.empty_like(equals_previous)
    is_redundant = np.empty_like(equals_previous)
    is_duplicate[order], is_redundant[order] = (
        equals_previous | np.roll(equals_previous, -1),
        equals_previous,
    )
    return is_duplicate, is_redundant


def _bucket_anchors(
    length: int, buckets: int, passages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each anchor to its bucket once per batch. Other occurrences are known duplicates and can use any bucket.

    Anchors that compare equal here share a bucket, so a collision can cause a false positive but no false negative.
    """
    runs = (
        _extract_segments(batch, length, 2 * (length // 3), with_text=False)
        for batch in passages
    )
    for batch in arrays.coalesce_batches(runs, _TARGET_BATCH_BYTES):
        doc_id, start, size, anchor = (column.to_numpy() for column in batch.columns)
        is_dup, is_redundant = _find_duplicate_keys(anchor)
        bucket_keys = np.where(
            is_redundant, doc_id + (start >> 12), anchor & _KEY_COMPARISON_MASK
        )
        entries = {
            "doc_id": doc_id,
            "start": start,
            "size": size,
            "anchor": anchor.astype(np.int32),
            "known": is_dup,
        }
        yield from _pack_by_bucket(bucket_keys, buckets, **entries).to_batches()


def _find_duplicate_anchors(buckets: int, bundles: pa.Table) -> pa.Table:
    doc_id, start, size, anchor, is_known_dup = _unpack_columns(
        bundles, "doc_id", "start", "size", "anchor", "known"
    )
    is_dup = is_known_dup | _find_duplicate_keys(anchor)[0]
    return _pack_by_bucket(
        doc_id[is_dup],
        buckets,
        doc_id=doc_id[is_dup],
        start=start[is_dup],
        size=size[is_dup],
    )


def _pack_ranges(
    buckets: int, ranges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.coalesce_batches(ranges, _TARGET_BATCH_BYTES):
        doc_id, start, size = (column.to_numpy() for column in batch.columns)
        yield from _pack_by_bucket(
            doc_id, buckets, doc_id=doc_id, start=start, size=size
        ).to_batches()


def _merge_ranges(bundles: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent ranges within each document."""
    doc_id, start, size = _unpack_columns(bundles, "doc_id", "start", "size")
    doc_ids, doc_index = np.unique(doc_id, return_inverse=True)
    packed_starts = doc_index << 32 | start
    starts = np.sort(packed_starts)
    ends = np.sort(packed_starts + size)
    is_span_start = np.append(True, starts[1:] > ends[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "spans": arrays.to_list_array(spans, arrays.run_offsets(starts >> 32)),
        }
    )


def _split_into_segments(
    length: int, anchor_bytes: int, passages: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split passages into segments. Null text marks a known duplicate of an earlier document in the same batch."""
    segments = (
        _extract_segments(batch, length, anchor_bytes, with_text=True)
        for batch in passages
    )
    for batch in arrays.coalesce_batches(segments, _TARGET_BATCH_BYTES):
        doc_id = batch["doc_id"].to_numpy()
        text_index = batch["text"].dictionary_encode().indices.to_numpy()
        min_doc_id = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, text_index, doc_id)
        unresolved_text = pc.if_else(
            doc_id == min_doc_id[text_index], batch["text"], None
        )
        yield batch.drop_columns("text").append_column("text", unresolved_text)


def _repeats_in_block(length: int, segments: pa.RecordBatch) -> pa.RecordBatch:
    """Return the byte ranges in a block covered by n-grams that also occur in an earlier document."""
    data, offsets = arrays.to_byte_buffer(segments["text"])
    doc_id = segments["doc_id"].to_numpy()
    ngram_counts = np.diff(offsets) - length + 1
    positions = arrays.concat_ranges(offsets[:-1], ngram_counts)
    order = argsort_suffixes(data, offsets, positions, length)

    ngrams = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    groups = arrays.run_offsets(ngrams[positions[order]])
    ngram_doc_id = np.repeat(doc_id, ngram_counts)[order]
    is_duplicate = np.empty(len(positions), bool)
    is_duplicate[order] = ngram_doc_id > np.repeat(
        np.minimum.reduceat(ngram_doc_id, groups[:-1]), np.diff(groups)
    )

    duplicate_positions = positions[is_duplicate]
    runs = arrays.run_offsets(duplicate_positions - np.arange(len(duplicate_positions)))
    run_starts = duplicate_positions[runs[:-1]]
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    start = (segments["start"].to_numpy()[rows] + run_starts - offsets[rows]).astype(
        np.int32
    )
    size = (np.diff(runs) + length - 1).astype(np.int32)
    return pa.record_batch({"doc_id": doc_id[rows], "start": start, "size": size})


def _find_duplicates_in_blocks(
    length: int, buckets: int, by_block: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch.slice(start, end - start)
        for batch in arrays.rebatch_by_key(by_block, "block")
        for start, end in itertools.pairwise(
            arrays.run_offsets(batch["block"].to_numpy())
        )
    )
    return _pack_ranges(buckets, (_repeats_in_block(length, block) for block in blocks))


def _merge_into_spans(packed_ranges: DataFrame) -> DataFrame:
    return stored(
        apply_by_key(
            packed_ranges, "bucket", _merge_ranges, f"doc_id long, spans {_SPANS_TYPE}"
        )
    )


def _split_into_passages(ranges: DataFrame, length: int, stride: int) -> DataFrame:
    """Split the bytes of `text` from `start` to `end` into overlapping chunks, with each n-gram in exactly one."""
    starts = explode(sequence("start", col("end") - length, lit(stride))).alias("start")
    chunks = ranges.filter(col("end") - col("start") >= length).select(
        "doc_id", "text", "end", starts
    )
    size = least(col("end") - col("start"), lit(stride + length - 1))
    return chunks.select(
        "doc_id", "start", substring("text", col("start") + 1, size).alias("text")
    )


def _find_later_occurrences(passages: DataFrame, length: int) -> DataFrame:
    """Return `doc_id`, `start` and `size` for each n-gram that also occurs in `passages` under a smaller id."""
    shift = col("shift")
    ngrams = passages.withColumn(
        "shift", explode(sequence(lit(0), F.length("text") - length))
    ).select(
        "doc_id",
        (col("start") + shift).alias("start"),
        substring("text", shift + 1, length).alias("text"),
    )
    min_doc_ids = stored(ngrams.groupBy("text").agg(F.min("doc_id").alias("earliest")))
    duplicates = lookup_join(ngrams, min_doc_ids, ["text"]).filter(
        col("doc_id") > col("earliest")
    )
    return duplicates.select("doc_id", "start", lit(length).alias("size"))


def _split_skewed_anchors(
    segments: DataFrame, length: int, block_bytes: int, anchor_sizes: list[int]
) -> DataFrame:
    """Re-split the segments of anchors that would overflow a block, trying each of `anchor_sizes` in order.

    A longer anchor separates a skewed key's n-grams better, but produces more and shorter segments. The last size is
    the full n-gram: a key that is still skewed then has nothing left to sort, and is resolved by aggregation.
    """
    unresolved = segments.filter(isnotnull("text"))
    bytes_per_anchor = unresolved.groupBy("anchor").agg(F.sum("size").alias("bytes"))
    skewed = stored(
        bytes_per_anchor.filter(col("bytes") > block_bytes).select("anchor")
    )
    if skewed.isEmpty():
        return segments
    passages = unresolved.join(skewed, "anchor", "left_semi").select(
        "doc_id", "start", "text"
    )
    unchanged = segments.filter(isnull("text")).unionByName(
        unresolved.join(skewed, "anchor", "left_anti")
    )
    if not anchor_sizes:
        return unchanged.unionByName(
            _find_later_occurrences(passages, length), allowMissingColumns=True
        )
    resplit = stored(
        map_batches(
            passages,
            partial(_split_into_segments, length, anchor_sizes[0]),
            _SEGMENTS_SCHEMA,
        )
    )
    return unchanged.unionByName(
        _split_skewed_anchors(resplit, length, block_bytes, anchor_sizes[1:])
    )


def find_duplicate_spans(
    docs: DataFrame, length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id` and `spans`, the maximal byte ranges covered by n-grams that also occur under a smaller id.

    Offsets are UTF-8 bytes, `end` is exclusive, and documents without duplicate spans are omitted. Duplicates within
    one document, or across rows with the same id, are ignored. `block_bytes` bounds a task's working memory and does
    not affect the result; longer texts are processed in chunks.
    """
    if length < 3:
        raise InvalidArgument(
            f"a repeated string must be at least 3 bytes long, not {length}"
        )
    texts = select_doc_texts(docs).withColumn("text", col("text").cast("binary"))
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = get_fixed_partition_count(docs.sparkSession) + corpus_bytes // (
        _BLOCKS_PER_BUCKET * block_bytes
    )

    passages = _split_into_passages(
        texts.withColumns({"start": lit(0), "end": F.length("text")}),
        length,
        block_bytes,
    )
    bucket_fn = partial(_bucket_anchors, length, buckets)
    anchors = map_batches(
        passages,
        bucket_fn,
        f"{_PACKED_RANGES_SCHEMA}, anchor array<int>, known array<boolean>",
    )
    candidates = _merge_into_spans(
        apply_by_key(
            anchors,
            "bucket",
            partial(_find_duplicate_anchors, buckets),
            _PACKED_RANGES_SCHEMA,
        )
    )

    exploded_spans = texts.join(candidates, "doc_id").select(
        "doc_id", "text", inline("spans")
    )
    candidate_ranges = exploded_spans.withColumn("end", least("end", F.length("text")))
    split_fn = partial(_split_into_segments, length, length // 3)
    segments = stored(
        map_batches(
            _split_into_passages(candidate_ranges, length, block_bytes),
            split_fn,
            _SEGMENTS_SCHEMA,
        )
    )
    segments = _split_skewed_anchors(
        segments, length, block_bytes, [4 * length // 5, length]
    )

    num_blocks = math.ceil((segments.agg(F.sum("size")).first()[0] or 1) / block_bytes)
    unresolved = segments.filter(isnotnull("text")).select(
        pmod("anchor", lit(num_blocks)).alias("block"), "doc_id", "start", "text"
    )
    by_block = unresolved.repartition(
        get_fixed_partition_count(docs.sparkSession), "block"
    ).sortWithinPartitions("block")
    block_dups = map_batches(
        by_block,
        partial(_find_duplicates_in_blocks, length, buckets),
        _PACKED_RANGES_SCHEMA,
    )
    known_dups = segments.filter(isnull("text")).select("doc_id", "start", "size")
    return _merge_into_spans(
        block_dups.unionByName(
            map_batches(
                known_dups, partial(_pack_ranges, buckets), _PACKED_RANGES_SCHEMA
            )
        )
    )


def _slices_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes outside `spans`. Texts without spans are not serialized to the Python worker."""

    def strip_spans(data: bytes, row_spans: list[dict]) -> bytes:
        chunks = _slices_outside_spans(data, row_spans)
        return b"".join(
            [chunk.decode(errors="ignore").encode() for chunk in chunks]
            if whole_characters
            else chunks
        )

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), batch_spans.to_pylist())
        return pa.array(
            [data and strip_spans(data, row_spans) for data, row_spans in pairs],
            pa.binary(),
        )

    return coalesce(
        strip_spans_udf(when(spans.isNotNull(), text.cast("binary")), spans),
        text.cast("binary"),
    )


def remove_duplicate_spans(
    docs: DataFrame, length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` (see `find_duplicate_spans`) and `kept` bytes.

    A span may end inside a character, so `kept` is binary. Null, empty and short texts are unchanged. Spans are keyed
    by id, so a byte range found in one text is removed from every text with that id.
    """
    with_spans = select_doc_texts(docs).join(
        find_duplicate_spans(docs, length, block_bytes), "doc_id", "left"
    )
    return with_spans.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
        _remove_spans(col("text"), col("spans"), whole_characters=False).alias("kept"),
    )


def deduplicate_passages(docs: DataFrame, length: int = MIN_LENGTH) -> DataFrame:
    """Return `docs` with duplicate passages removed from `text` and `n_chars` recomputed, if present.

    A character partly covered by a span is removed entirely. Documents whose text is all removed are dropped;
    documents without duplicate spans, including those with null text, are returned unchanged.
    """
    duplicate_spans = find_duplicate_spans(docs, length)
    rows = docs.filter(isnotnull("doc_id")).select("doc_id", struct("*").alias("row"))
    with_spans = rows.join(duplicate_spans, "doc_id", "left")
    remaining_text = _remove_spans(
        col("row.text"), col("spans"), whole_characters=True
    ).cast("string")
    is_unchanged = isnull("spans")
    updated_row = col("row").withField("text", col("rest"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(docs.schema["n_chars"].dataType)
        )
    output_rows = when(is_unchanged, array("row")).when(
        col("rest") != "", array(updated_row)
    )
    return with_spans.withColumn("rest", remaining_text).select(inline(output_rows))
