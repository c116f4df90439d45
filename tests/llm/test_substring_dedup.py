import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from meterworks.errors import InvalidArgument
from meterworks.llm import arrays, queries, substring_dedup
from meterworks.llm.prefix_free_parsing import parse_texts, argsort_suffixes
from meterworks.llm.substring_dedup import (
    remove_duplicate_spans,
    find_duplicate_spans,
    deduplicate_passages,
)
from tests.llm.support import (
    make_corpus_df,
    filter_rows_with_id,
    generate_text,
    sha256,
    read_parquet_rows,
    with_edge_case_rows,
    remove_duplicate_substrings,
)
from tests.support import assert_same_rows

SHORT_BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab", b"aaaaaaa"]), max_size=30
).map(b"".join)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(SHORT_BYTE_STRINGS, max_size=5),
    st.integers(1, 4),
    st.integers(1, 6),
    st.sampled_from([1, 3, 12, 500]),
)
def test_argsort_suffixes_matches_naive_sort(texts, trigger_bytes, spacing, depth):
    data, offsets = arrays.to_byte_buffer(pa.array(texts, pa.binary()))
    suffixes = [
        text[start : start + depth] for text in texts for start in range(len(text))
    ]
    order = argsort_suffixes(
        data, offsets, np.arange(len(data)), depth, trigger_bytes, spacing
    )
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_prefix_free_parsing_compresses_repetitive_text():
    data, offsets = arrays.to_byte_buffer(
        pa.array([f"{i} {generate_text(1, 300)}" for i in range(100)])
    )
    dictionary, parse, _ = parse_texts(data, offsets, trigger_bytes=4, spacing=16)
    assert len(arrays.to_byte_buffer(dictionary)[0]) + len(parse) < len(data) / 8


def test_deduplication_matches_brute_force_with_skewed_anchors_and_oversized_texts(
    spark,
):
    passage = generate_text(0, 12)
    long_text = generate_text(1, 3000)
    rng = random.Random(2)
    shared_passage_texts = [
        f"{generate_text(seed, 3)} {passage} {generate_text(-seed - 500, 3)}"
        for seed in range(10, 160)
    ]
    boundary_cases = [
        f"<{'q7' * 24}z>",
        f"[{'q7' * 24}z]",
        f"<{'w8' * 25}>",
        f"[{'w8' * 25}]",
        "x" * 70,
        "Ab " * 20,
    ]
    low_entropy_texts = [
        "".join(rng.choices(["heads and ", "tails and "], k=12)) for _ in range(12)
    ]
    partial_matches = [passage[:30] + "#", "#" + long_text[:30], long_text[30:60] + "#"]
    rows = with_edge_case_rows(
        [
            long_text,
            long_text[5000:9000],
            long_text,
            *shared_passage_texts,
            *boundary_cases,
            *low_entropy_texts,
            *partial_matches,
        ]
    )
    expected = remove_duplicate_substrings(filter_rows_with_id(rows), 50)
    assert_same_rows(
        remove_duplicate_spans(make_corpus_df(spark, rows), block_bytes=1500),
        [
            (doc_id, len(text.encode()), *expected[doc_id])
            for doc_id, text in filter_rows_with_id(rows)
        ],
    )


def test_block_size_stays_bounded_when_substring_repeats_within_many_documents(
    spark, monkeypatch
):
    block_bytes = 2000
    original_find_repeats = substring_dedup._repeats_in_block

    def find_repeats_with_size_check(
        length: int, segments: pa.RecordBatch
    ) -> pa.RecordBatch:
        if segments["text"].nbytes > 4 * block_bytes:
            raise MemoryError(f"a block of {segments['text'].nbytes} bytes")
        return original_find_repeats(length, segments)

    monkeypatch.setattr(
        substring_dedup, "_repeats_in_block", find_repeats_with_size_check
    )
    rows = [
        (
            seed,
            f"{generate_text(seed, 5)} {'Of ' * (900 + seed)}{'-' * (150 - seed)} {seed}",
        )
        for seed in range(40)
    ]
    expected = remove_duplicate_substrings(rows, 50)
    assert_same_rows(
        remove_duplicate_spans(make_corpus_df(spark, rows), block_bytes=block_bytes),
        [(doc_id, len(text.encode()), *expected[doc_id]) for doc_id, text in rows],
    )


def test_finds_duplicates_across_batches_despite_anchor_hash_collision(spark):
    # Synthetic random strings whose anchor hashes differ but collide in the low 40 bits.
    text_a = "wnekorhjtzbcxbuypysndgtojsehtnjfidavsohvcicwdnzxtc"
    text_b = "mpcahlmnpetqehdqruuiuuupcrotgaufsybpwjuqcznhghgnam"
    anchors = substring_dedup._find_anchor_runs(
        *arrays.to_byte_buffer(pa.array([text_a, text_b])), 50, 32
    ).anchors
    assert len(set(anchors)) == 2 and len(set(anchors % 2**40)) == 1

    rows = list(enumerate([text_a, text_b, text_a, "", text_b, ""]))
    two_rows_per_partition_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "doc_id long, text string"
    )
    assert_same_rows(
        find_duplicate_spans(two_rows_per_partition_df),
        [(2, [(0, 50)]), (4, [(0, 50)])],
    )


def test_removes_same_spans_from_texts_with_duplicate_ids(spark):
    passage = generate_text(1, 40)
    rows = [(1, passage), (2, f"new: {passage}"), (2, "old: ab"), (2, None)]
    deduplicated_df = remove_duplicate_spans(
        make_corpus_df(spark, rows).repartition(4, "text")
    ).select("doc_id", col("kept").cast("string"))
    assert_same_rows(
        deduplicated_df, [(1, passage), (2, "new: "), (2, "old: "), (2, "")]
    )


def test_deduplicate_passages_preserves_schema_and_utf8_boundaries(spark):
    passage = "the same fifty or more bytes stand in both of these texts"
    rows = [
        (1, f"é{passage}è"),
        (2, f"aũ{passage}éb"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = make_corpus_df(spark, rows).withColumn("n_chars", lit(-1).cast("long"))
    deduplicated_df = deduplicate_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_chars", "spans"),
        [
            (*rows[0], -1, "clash"),
            (2, "ab", 2, "clash"),
            (4, None, -1, "clash"),
            (5, "", -1, "clash"),
        ],
    )


def test_empty_corpus_returns_no_rows_and_too_short_length_raises(spark):
    assert remove_duplicate_spans(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(InvalidArgument):
        find_duplicate_spans(make_corpus_df(spark, []), length=2)


def test_repeated_passages_query_matches_brute_force(spark, data_dirs):
    rows = filter_rows_with_id(
        read_parquet_rows(data_dirs["tiny"], "documents", "doc_id", "text")
    )
    byte_counts = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            byte_counts[doc_id],
            byte_counts[doc_id] - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )
        for doc_id, (spans, remaining_bytes) in remove_duplicate_substrings(
            rows, 50
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dirs["tiny"]), expected)
