"""Test token encoding, packing and counting against a reference tokenizer run on full texts."""

import json
import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterworks.errors import MissingInput
from meterworks.llm import queries
from meterworks.llm.packing import pack_documents, sequence_pieces
from meterworks.llm.token_counts import (
    context_limit_totals,
    length_histogram,
    length_profile,
    length_quantiles,
)
from meterworks.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    make_corpus_df,
    filter_rows_with_id,
    generate_text,
    read_parquet_rows,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000.,'!7éΣİ漢😀\u030cJs",
    "  ",
    "the",
    "The",
    "'ll",
]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@cache
def encoders(name: str, prefix_space: bool = False) -> tuple[Encoder, Tokenizer]:
    config = json.loads(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(config), memory=20_000), Tokenizer.from_str(
        json.dumps(config)
    )


def ids_of(text: str) -> list[int]:
    return encoders(WORDS)[1].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("tokenizer", [(WORDS,), (BYTES,), (BYTES, True)])
@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(texts=["\n\n", ".", "\n\n<|endoftext|>", ""])
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, texts):
    encoder, reference_tokenizer = encoders(*tokenizer)
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packing_places_each_token_once_and_piece_counts_match_size_class(spark):
    rows = with_edge_case_rows(
        [generate_text(seed, seed % 40 + 1) for seed in range(200)]
        + [generate_text(0, 5000)]
    )
    sequences = pack_documents(
        make_corpus_df(spark, rows),
        resolve_tokenizer_path(WORDS),
        capacity=100,
        end_id=2,
    ).collect()
    packed_tokens = Counter()
    for sequence in sequences:
        ids, lengths = np.frombuffer(sequence.ids, "<u4").tolist(), [
            piece.length for piece in sequence.pieces
        ]
        assert sum(lengths) == len(ids) <= 100
        assert sequence.size_class is None or {100 // length for length in lengths} == {
            len(lengths)
        }
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            packed_tokens.update(
                (doc_id, doc_tokens, start + i, ids[offset + i]) for i in range(length)
            )
    encoded_docs = [
        (doc_id, [*ids_of(text), 2]) for doc_id, text in filter_rows_with_id(rows)
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), i, token)
        for doc_id, ids in encoded_docs
        for i, token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packed_pieces_query_has_no_gaps_and_low_padding(spark, data_dirs):
    rows = filter_rows_with_id(
        read_parquet_rows(data_dirs["tiny"], "documents", "doc_id", "text")
    )
    encoded_docs = {
        doc_id: np.array([*ids_of(text), 2], "<u4") for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, data_dirs["tiny"]).collect()
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_offsets[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            encoded_docs[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in encoded_docs.items()}
    assert max(sequence_lengths.values()) == 4096 and sum(
        sequence_lengths.values()
    ) > 0.97 * 4096 * len(sequence_lengths)


def test_length_profile_totals_limits_and_quantiles_match_brute_force(spark):
    rows = with_edge_case_rows(
        [generate_text(seed % 30, seed % 30) for seed in range(89)] + ["7" * 40_000]
    )
    lengths = sorted(len(ids_of(text)) for _, text in filter_rows_with_id(rows))
    profile_df = length_profile(
        length_histogram(make_corpus_df(spark, rows), resolve_tokenizer_path(WORDS))
    )

    def compute_truncation_stats(limit: int) -> tuple:
        return (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )

    assert_same_rows(
        profile_df.select(
            "length",
            "longer_documents",
            "truncated_tokens",
            "documents",
            "total_tokens",
        ),
        [
            (*compute_truncation_stats(length), count, sum(lengths))
            for length, count in Counter(lengths).items()
        ],
    )
    limits = [0, 1, 33, 4096, 39_999, 10**9]
    quantiles = [0, 0.07, 0.5, 0.99, 1]
    assert_same_rows(
        context_limit_totals(profile_df, limits),
        [(*compute_truncation_stats(limit), sum(lengths)) for limit in limits],
    )
    ranks = [
        max(math.ceil(round(quantile * len(lengths), 9)), 1) for quantile in quantiles
    ]
    assert dict(length_quantiles(profile_df, quantiles).collect()) == dict(
        zip(quantiles, (lengths[rank - 1] for rank in ranks))
    )


def test_token_length_profile_query_covers_all_documents(spark, data_dirs):
    length_counts = Counter(
        len(ids_of(text or ""))
        for (text,) in read_parquet_rows(data_dirs["tiny"], "documents", "text")
    )
    profile_df = queries.token_length_profile(spark, data_dirs["tiny"])
    assert_same_rows(
        profile_df.filter("documents > 0").select("length", "documents"),
        length_counts.items(),
    )


def test_empty_corpus_has_no_sequences_or_tokens_and_missing_tokenizer_raises(spark):
    empty_df = make_corpus_df(spark, [])
    tokenizer_path = resolve_tokenizer_path(WORDS)
    assert (
        sequence_pieces(pack_documents(empty_df, tokenizer_path, 8, 2)).collect() == []
    )
    assert_same_rows(
        length_profile(length_histogram(empty_df, tokenizer_path)),
        [(0, 0, 0, 0, 0, 0, 0, None)],
    )
    with pytest.raises(MissingInput):
        length_histogram(empty_df, resolve_tokenizer_path("absent.json"))
