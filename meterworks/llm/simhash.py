"""Near-duplicate detection using SimHash fingerprints, joined on the anchor points of a covering code.

The join uses the anchor-points method of Afrati et al., "Fuzzy Joins Using MapReduce" (ICDE 2012). Every bit string
is within the covering radius of one anchor, its *home* anchor. Any match within the distance threshold is within
radius plus threshold of that anchor. Each point is therefore assigned to its home anchor on the *build* side (flagged
`resident`) and replicated to the anchors within that larger radius on the *probe* side.

Over all 64 bits, a code with enough anchors to keep buckets small would replicate each fingerprint thousands of times.
However, two fingerprints that differ in at most four bits differ in at most two bits of the lower half or one of the
upper. Each half therefore has its own threshold and its own anchors: the 2**26 codewords of the perfect Hamming code
of length 31 and radius 1.
"""

import itertools
import operator
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from meterworks.errors import InvalidArgument
from meterworks.llm import arrays
from meterworks.llm.expressions import nested_literal
from meterworks.llm.frames import select_doc_texts, map_batches, stored
from meterworks.operators.components import connected_components
from meterworks.operators.frames import union_all
from meterworks.operators.joins import lookup_join
from meterworks.session import get_fixed_partition_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_ROWS = 8_192

CODE_LENGTH = 31
COVERING_RADIUS = 1

_MAX_SUPPORTED_DISTANCE = 7
_ROWS_SAMPLED_PER_TILE = 64
# Among near duplicates every pair is an edge, and each takes over 100 bytes until the edges are reduced.
_PAIRS_PER_BATCH = 2**17
_SHINGLES_PER_BATCH = 2**16


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words is a single shingle. Null and blank texts have a fingerprint of zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(data or b"", shingle_words) for data in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text.cast("binary"))


def flips_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of at most `radius` set bits that map its bit strings to codewords."""
    masks = [[] for _ in range(CODE_LENGTH + 1)]
    for n_bits in range(radius + 1):
        for bits in itertools.combinations(range(CODE_LENGTH), n_bits):
            masks[reduce(operator.xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _syndrome(word: Column) -> Column:
    parity_masks = (
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> position & 1)
        for position in range(5)
    )
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**position
        for position, mask in enumerate(parity_masks)
    )


def _assign_anchors_for_half(points: DataFrame, half: int, threshold: int) -> DataFrame:
    """Emit a build row for each point's home anchor and probe rows for the anchors within range."""
    bits = shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(2**CODE_LENGTH - 1)
    words = points.select(
        "*",
        (bits + (half << CODE_LENGTH)).alias("word"),
        _syndrome(bits).alias("syndrome"),
    )

    def get_flip_masks(radius: int) -> Column:
        return nested_literal(flips_by_syndrome(radius), "array<array<long>>")[
            col("syndrome")
        ]

    with_home_anchor = words.withColumn(
        "home", col("word").bitwiseXOR(get_flip_masks(COVERING_RADIUS)[0])
    )
    replicated = with_home_anchor.withColumn(
        "flip", explode(get_flip_masks(COVERING_RADIUS + threshold))
    )
    anchor = col("word").bitwiseXOR(col("flip"))
    # A pair would otherwise be compared at both home anchors. Comparing it once halves the probe rows.
    probe_side = replicated.filter(anchor >= col("home")).select(
        "doc_id", "fingerprint", anchor.alias("anchor")
    )
    build_side = with_home_anchor.select(
        "doc_id", "fingerprint", col("home").alias("anchor")
    )
    return build_side.withColumn("resident", lit(True)).union(
        probe_side.withColumn("resident", lit(False))
    )


def _assign_anchors(points: DataFrame, max_distance: int) -> DataFrame:
    thresholds = [max_distance // 2, max(max_distance - 1, 0) // 2]
    return union_all(
        _assign_anchors_for_half(points, half, threshold)
        for half, threshold in enumerate(thresholds)
    )


def _assign_tiles(points: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Assign points to tiles: one `tile` per anchor, or a build-by-probe grid of tiles for a skewed anchor.

    Skew is estimated from a sample. A bad estimate affects load balancing but never drops an edge.
    """
    interval = max(tile_rows // _ROWS_SAMPLED_PER_TILE, 1)
    sample = _assign_anchors(
        points.filter(pmod(xxhash64("fingerprint"), lit(interval)) == 0), max_distance
    )
    is_build = col("resident")
    n_splits = [
        greatest(ceil(count_if(side) * interval / tile_rows), lit(1))
        for side in (is_build, ~is_build)
    ]
    grids = sample.groupBy("anchor").agg(
        n_splits[0].alias("rows"), n_splits[1].alias("columns")
    )
    skewed = stored(grids.filter(col("rows") * col("columns") > 1))

    repartitioned = points.repartition(
        get_fixed_partition_count(points.sparkSession), "fingerprint"
    )
    anchored = (
        _assign_anchors(repartitioned, max_distance)
        .join(skewed, "anchor", "left")
        .fillna(1, ["rows", "columns"])
    )
    salt = pmod(
        xxhash64("doc_id"), when(is_build, col("rows")).otherwise(col("columns"))
    )
    other_salts = sequence(
        lit(0), when(is_build, col("columns")).otherwise(col("rows")) - 1
    )
    other_salt = col("other")
    cell = when(is_build, salt * col("columns") + other_salt).otherwise(
        other_salt * col("columns") + salt
    )
    tile = (shiftleft(cell, 32) + col("anchor")).alias("tile")
    return anchored.withColumn("other", explode(other_salts)).select(
        tile, "resident", "doc_id", "fingerprint"
    )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce `edges` to a minimal set with the same connectivity, linking each node to its component's smallest."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _compare_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "tile"):
        tile, is_build, doc_id, fingerprint = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        build_rows = np.flatnonzero(is_build)
        probe_rows = np.flatnonzero(~is_build)
        probe_starts = np.searchsorted(tile[probe_rows], tile[build_rows])
        probe_counts = (
            np.searchsorted(tile[probe_rows], tile[build_rows], "right") - probe_starts
        )
        edges = np.empty((2, 0), np.int64)
        for start, end in itertools.pairwise(
            arrays.run_offsets(np.cumsum(probe_counts) // _PAIRS_PER_BATCH)
        ):
            build_idx = np.repeat(build_rows[start:end], probe_counts[start:end])
            probe_idx = probe_rows[
                arrays.concat_ranges(probe_starts[start:end], probe_counts[start:end])
            ]
            is_match = (
                np.bitwise_count(
                    (fingerprint[build_idx] ^ fingerprint[probe_idx]).view(np.uint64)
                )
                <= max_distance
            )
            edges = _to_star_edges(
                np.hstack(
                    [edges, [doc_id[build_idx[is_match]], doc_id[probe_idx[is_match]]]]
                )
            )
        yield pa.record_batch(list(edges), ["doc_id", "linked_id"])


def find_spanning_edges(
    points: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (`doc_id`, `linked_id`) with the same connected components as all pairs within `max_distance` bits.

    `points` is a materialized table of distinct `fingerprint`s, each with a `doc_id`. A task compares about `tile_rows`
    build rows against as many probe rows at a time, and reduces the matching pairs to one edge per point.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise InvalidArgument(
            f"the distance must be between 0 and {_MAX_SUPPORTED_DISTANCE} bits, not {max_distance}"
        )
    tiles = _assign_tiles(
        points.select("doc_id", "fingerprint"), max_distance, tile_rows
    )
    partitioned = tiles.repartition(
        get_fixed_partition_count(points.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return map_batches(
        partitioned,
        partial(_compare_in_tiles, max_distance),
        "doc_id long, linked_id long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are deduplicated before the join, so each is processed once however many documents share it. All null
    and blank texts form one group. Duplicate rows are preserved and assigned to the same group.
    """
    if shingle_words < 1:
        raise InvalidArgument("a shingle has at least one word")
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = stored(select_doc_texts(docs).select("doc_id", fingerprint))
    points = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges = stored(find_spanning_edges(points, max_distance, tile_rows))
    components = connected_components(edges, "doc_id", "linked_id").withColumnRenamed(
        "node", "doc_id"
    )
    groups = points.join(components, "doc_id", "left").select(
        "fingerprint", coalesce("component", "doc_id").alias("component_id")
    )
    return lookup_join(fingerprints, groups, ["fingerprint"])
