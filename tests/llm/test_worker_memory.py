"""Tests for Python worker memory usage during and after a task. All words and fingerprints are synthetic."""

import itertools
import re
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meterworks.llm import frames, queries, simhash, tokenization

WORDS = ["".join(letters) for letters in itertools.product("aeiklmnorstu", repeat=4)]


def read_tokenizer_definition() -> str:
    return Path(
        tokenization.resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    ).read_text(encoding="utf-8")


def test_encoder_caches_words_without_per_word_objects(monkeypatch):
    encoder = tokenization.Encoder(read_tokenizer_definition())
    texts = pa.array([" ".join(WORDS)])
    encoder.encode(pa.array(["First words"]))
    blocks_before = sys.getallocatedblocks()
    token_ids = encoder.encode(texts)[0]
    assert sys.getallocatedblocks() - blocks_before < len(WORDS) / 10

    cache_misses = []
    monkeypatch.setattr(
        encoder, "_encoded", lambda pieces: cache_misses.extend(pieces) or []
    )
    assert np.array_equal(encoder.encode(texts)[0], token_ids)
    assert cache_misses == []


def test_hash_collisions_do_not_corrupt_token_ids_as_cache_fills(monkeypatch):
    monkeypatch.setattr(tokenization, "hash", len, raising=False)
    encoder = tokenization.Encoder(read_tokenizer_definition(), memory=5_000)
    reference = Tokenizer.from_str(read_tokenizer_definition())
    for start in range(0, 200, 20):
        text = " ".join(WORDS[start : start + 40])
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_large_near_duplicate_cluster_is_linked_with_bounded_memory():
    fingerprints = [
        1 << bit_a | 1 << bit_b for bit_a, bit_b in itertools.combinations(range(60), 2)
    ]
    doc_ids = list(range(len(fingerprints)))
    resident_flags = np.repeat([True, False], len(fingerprints))
    tile = pa.record_batch(
        {
            "tile": [0] * len(resident_flags),
            "resident": resident_flags,
            "doc_id": doc_ids * 2,
            "fingerprint": fingerprints * 2,
        }
    )
    tracemalloc.start()
    try:
        (links,) = simhash._compare_in_tiles(simhash.MAX_DISTANCE, iter([tile]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert links.to_pydict() == {
        "doc_id": doc_ids[1:],
        "linked_id": [0] * len(doc_ids[1:]),
    }
    assert peak_bytes < 32 * 2**20


def test_task_releases_working_memory(spark, monkeypatch):
    def get_anon_rss_mib() -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            // 1024
        )

    def allocate_buffers(batches):
        buffers = [(np.ones(2**13), pa.repeat(1, 2**13)) for _ in range(2**10)]
        yield pa.record_batch(list(buffers[-1]), ["numpy", "arrow"])

    df = spark.range(1)
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, task, schema: list(task(iter([])))
    )
    frames.map_batches(df, iter, "id long")
    baseline_mib = get_anon_rss_mib()
    (batch,) = frames.map_batches(df, allocate_buffers, "numpy double, arrow long")
    assert get_anon_rss_mib() - baseline_mib < 32
    assert batch.num_rows == 2**13
