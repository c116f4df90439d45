"""Build a global index of archived captures, ordered by URL key and time, using an external merge sort.

Each task sorts its input into runs and range-partitions them on shared splitters. All slices of a key range are
shuffled to one task, which k-way merges them with a loser tree (Knuth, TAOCP 5.4.1). The sort key ends with the
record's archive and offset, so even a single hot URL can span multiple ranges and no task holds more than one range.
"""

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from meterworks.llm import arrays, urls
from meterworks.llm.frames import apply_by_key, configure_session, stored
from meterworks.operators.joins import lookup_join
from meterworks.session import get_fixed_partition_count

CAPTURES_PER_RANGE = 100_000
# Caps the number of splitters collected and broadcast. Past this limit, each range gets larger instead.
MAX_RANGES = 200_000

_SORT_KEY_COLUMNS = ["url_key", "micros", "page_id", "archive", "offset"]
_PASSTHROUGH_COLUMNS = [
    "url",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
    "length",
]
_NULL_SENTINEL = -(2**63)
_RUN_BYTES = 16 * 2**20


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, using one comparison per level per item. Runs must not contain None.

    Leaf `k + i` represents run `i`. Each internal node stores the run that lost the comparison there, and node 0
    stores the winner. When the winning run advances, only the comparisons on its path to the root are replayed.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)
    tree: list[int | None] = [None] * k

    def replay(run: int) -> None:
        node = (k + run) // 2
        while node and (other_run := tree[node]) is not None:
            if heads[run] is None or (
                heads[other_run] is not None and heads[other_run] < heads[run]
            ):
                tree[node], run = run, other_run
            node //= 2
        tree[node] = run

    for run in range(k):
        replay(run)
    while k and heads[winner := tree[0]] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        replay(winner)


def url_key(url: Column) -> Column:
    """Return a SURT-style sort key: `http://www.Example.com/a?z=1&b=2#top` becomes `com,example)/a?b=2&z=1`.

    Drops the scheme, user info, a leading `www`, ports 80 and 443, and the fragment. Non-URL strings are returned
    unchanged, and null maps to the empty string.
    """
    host = regexp_replace(
        substring_index(urls.host(url), "@", -1), r"^www\d*\.|:(80|443)$", ""
    )
    reversed_host = array_join(
        reverse(split(regexp_replace(host, r":\d+$", ""), r"\.")), ","
    )
    sorted_query = array_join(sort_array(split(urls.query(url), "&")), "&")
    path = coalesce(nullif(urls.path(url), lit("")), lit("/"))
    base_key = concat(reversed_host, regexp_extract(host, r":\d+$", 0), lit(")"), path)
    key = concat_ws("?", base_key, nullif(sorted_query, lit("")))
    return when(url.contains("://"), key).otherwise(coalesce(url, lit("")))


def _keys(rows: pa.RecordBatch | pa.Table) -> list[tuple]:
    return list(zip(*(rows[name].to_pylist() for name in _SORT_KEY_COLUMNS)))


def _partition_runs(
    splitters: Broadcast, sorted_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for run in arrays.coalesce_batches(sorted_batches, _RUN_BYTES):
        range_ids = np.array(
            [bisect.bisect_right(splitters.value, key) - 1 for key in _keys(run)]
        )
        offsets = arrays.run_offsets(range_ids)
        yield pa.record_batch(
            {
                "key_range": range_ids[offsets[:-1]],
                "run": arrays.to_list_array(run.to_struct_array(), offsets),
            }
        )


def _merge_range(first_positions: Broadcast, slices: pa.Table) -> pa.Table:
    captures = pa.Table.from_struct_array(pc.list_flatten(slices["run"]))
    indexed_keys = list(zip(_keys(captures), itertools.count()))
    offsets = arrays.lengths_to_offsets(pc.list_value_length(slices["run"]).to_numpy())
    sort_indices = [
        row_index
        for _, row_index in merge_runs(
            [indexed_keys[start:end] for start, end in itertools.pairwise(offsets)]
        )
    ]
    first_position = first_positions.value[slices["key_range"][0].as_py()]
    return captures.take(sort_indices).append_column(
        "position",
        pa.array(np.arange(first_position, first_position + len(sort_indices))),
    )


def build_merged_index(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Return the rows of `warc.read_archives` without payloads, adding `url_key` and a zero-based `position`.

    Positions are globally ordered by URL key and capture time. Ties are broken by page ID, then archive and offset.
    Null timestamps and IDs sort first.
    """
    spark = configure_session(captures.sparkSession)
    keyed = captures.select(
        url_key(col("url")).alias("url_key"),
        unix_micros("captured_at").alias("micros"),
        *_SORT_KEY_COLUMNS[2:],
        *_PASSTHROUGH_COLUMNS,
    )
    entries = stored(
        keyed.withColumns(
            {
                name: coalesce(name, lit(_NULL_SENTINEL))
                for name in ("micros", "page_id")
            }
        )
    )

    num_ranges = min(
        max(
            math.ceil(entries.count() / captures_per_range),
            get_fixed_partition_count(spark),
        ),
        MAX_RANGES,
    )
    partitioned_keys = (
        entries.select(_SORT_KEY_COLUMNS)
        .repartitionByRange(num_ranges, *_SORT_KEY_COLUMNS)
        .withColumn("key_range", spark_partition_id())
    )
    key_ranges = sorted(
        partitioned_keys.groupBy("key_range")
        .agg(F.min(struct(*_SORT_KEY_COLUMNS)), count("*"))
        .collect()
    )
    splitters = spark.sparkContext.broadcast(
        [tuple(min_key) for _, min_key, _ in key_ranges]
    )
    first_positions = spark.sparkContext.broadcast(
        [0, *itertools.accumulate(size for _, _, size in key_ranges)]
    )

    slice_schema = (
        StructType().add("key_range", "long").add("run", ArrayType(entries.schema))
    )
    slices = entries.sortWithinPartitions(_SORT_KEY_COLUMNS).mapInArrow(
        partial(_partition_runs, splitters), slice_schema
    )
    index_schema = f"{entries.schema.toDDL()}, position long"
    merged = apply_by_key(
        slices, "key_range", partial(_merge_range, first_positions), index_schema
    )
    return merged.select(
        "position",
        "url_key",
        timestamp_micros(nullif(col("micros"), lit(_NULL_SENTINEL))).alias(
            "captured_at"
        ),
        nullif(col("page_id"), lit(_NULL_SENTINEL)).alias("page_id"),
        "archive",
        "offset",
        *_PASSTHROUGH_COLUMNS,
    )


def build_capture_histories(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Extend `build_merged_index` with a one-based `capture_number` and a `url_captures` count per URL key."""
    index = stored(build_merged_index(captures, captures_per_range))
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("url_captures")
    )
    joined = lookup_join(index, url_stats, ["url_key"])
    return joined.withColumn("capture_number", col("position") - col("first") + 1).drop(
        "first"
    )
