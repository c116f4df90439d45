import math
import random

import pyarrow as pa
import pytest

from meterworks.llm import queries
from meterworks.llm.simhash import (
    CODE_LENGTH,
    flips_by_syndrome,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm import support
from tests.llm.support import (
    make_corpus_df,
    hamming_components,
    filter_rows_with_id,
    generate_text,
    read_parquet_rows,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: support.simhash(text) for doc_id, text in rows}
    component_ids = hamming_components(fingerprints, 4)
    return [(doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in rows]


def test_hamming_code_covers_every_bit_pattern_exactly_once():
    assert [len(flips) for flips in flips_by_syndrome(1)] == [1] * (CODE_LENGTH + 1)
    assert sum(map(len, flips_by_syndrome(3))) == sum(
        math.comb(CODE_LENGTH, num_bits) for num_bits in range(4)
    )


@pytest.mark.parametrize(("distance", "tile_rows"), [(4, 8), (3, 8192)])
def test_spanning_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(
        value: int, num_bits: int, bit_positions: range = range(64)
    ) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    boundary_cases = [
        flip_random_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(3, 9), range(32, 64))
        for _ in range(150)
    ]
    fingerprints = dict(enumerate({*centres, *boundary_cases, *dense_cluster}))
    rows = [
        (doc_id, to_signed_int64(fingerprint))
        for doc_id, fingerprint in fingerprints.items()
    ]
    edges_df = find_spanning_edges(
        table(spark, rows, doc_id=pa.int64(), fingerprint=pa.int64()),
        distance,
        tile_rows,
    )
    assert support.connected_components(
        fingerprints, edges_df.collect()
    ) == hamming_components(fingerprints, distance)


def test_groups_match_brute_force_on_edge_cases(spark):
    text = generate_text(1, 600)
    rows = with_edge_case_rows(
        [
            text,
            f"  {text.title()} ",
            f"{text} more",
            generate_text(2, 70_000),
            "a b c d e",
            "A\x0bB c\rd e",
        ]
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected_groups(filter_rows_with_id(rows))
    ]
    assert_same_rows(find_near_duplicate_groups(make_corpus_df(spark, rows)), expected)


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus_df(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, data_dirs):
    rows = filter_rows_with_id(
        read_parquet_rows(data_dirs["tiny"], "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dirs["tiny"]), expected)
