import re

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from meterworks.llm.winnowing import (
    fingerprint_documents,
    jaccard_similarity,
    find_shared_hashes,
    winnow,
)
from tests.llm.support import (
    make_corpus_df,
    filter_rows_with_id,
    generate_text,
    uses_python_udf,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def rolling_hash_fingerprints(text: str, k: int, window: int) -> list[tuple[int, int]]:
    words = re.findall("[0-9a-z\u00c0-\u1fff]+|[^\x00-\u303f]", text.lower())
    word_hashes = [xxhash.xxh64(word, seed=42).intdigest() for word in words]
    word_hashes += [0] * (k - len(word_hashes)) if word_hashes else []
    hashes, rolling_hash = [], 0
    for pos, incoming in enumerate(word_hashes):
        outgoing = word_hashes[pos - k] if pos >= k else 0
        rolling_hash = ((rolling_hash ^ outgoing << k - 1) << 1 ^ incoming) % 2**64
        if pos >= k - 1:
            hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, 1))
    )
    min_positions = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if positions
    }
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (2, 5), (1, 1)])
def test_fingerprints_are_rightmost_minima_of_rolling_hash(spark, k, window):
    rows = with_edge_case_rows(
        [
            *(generate_text(size, size) for size in range(1, 15)),
            generate_text(0, 30_000),
        ]
    )
    fingerprints_df = fingerprint_documents(make_corpus_df(spark, rows), k, window)
    assert not uses_python_udf(fingerprints_df)
    assert_same_rows(
        fingerprints_df,
        [
            (doc_id, rolling_hash_fingerprints(text, k, window))
            for doc_id, text in filter_rows_with_id(rows)
        ],
    )


def test_shared_twelve_word_sequence_is_always_found_at_correct_offset(spark):
    rows = [
        (
            seed,
            f"{generate_text(1000 + seed, 20)} {generate_text(seed, 12)} {generate_text(2000 + seed, 9)}",
        )
        for seed in range(1, 60)
    ]
    rows += [
        (
            -seed,
            f"{generate_text(3000 + seed, 7)} {generate_text(seed, 12)} {generate_text(4000 + seed, 30)}",
        )
        for seed in range(1, 60)
    ]
    pairs_df = table(
        spark,
        [(seed, -seed) for seed in range(1, 60)] + [(1, 2)],
        doc_id=pa.int64(),
        other_id=pa.int64(),
    )
    matches = find_shared_hashes(
        fingerprint_documents(make_corpus_df(spark, rows)), pairs_df
    ).collect()
    assert {(match.doc_id, match.other_id) for match in matches} == {
        (seed, -seed) for seed in range(1, 60)
    }
    assert {match.positions[0] - match.other_positions[0] for match in matches} == {13}


def test_jaccard_similarity_ranges_from_zero_for_unrelated_to_one_for_identical(spark):
    text_a = generate_text(1, 500)
    text_b = generate_text(2, 500)
    pairs = [
        (text_a, text_a.replace(" ", " -- ")),
        (None, ""),
        (text_a, text_b),
        (text_a, None),
        (f"{text_a} {text_b}", text_a),
    ]
    pairs_df = table(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        at=pa.int64(),
        a=pa.string(),
        b=pa.string(),
    )
    similarities = dict(
        pairs_df.select(
            "at", jaccard_similarity(winnow(col("a")), winnow(col("b")))
        ).collect()
    )
    assert similarities == {0: 1, 1: 1, 2: 0, 3: 0, 4: pytest.approx(0.5, abs=0.08)}


def test_empty_corpus_has_no_fingerprints(spark):
    assert fingerprint_documents(make_corpus_df(spark, [])).collect() == []
