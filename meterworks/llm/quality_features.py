"""Feature extraction for the two co-training views: text content and page metadata."""

import itertools
import string
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
)

from meterworks.llm import arrays, urls

# Each punctuation mark gets its own byte class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
]
_WHITESPACE_TRANSLATION_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_WORD_LENGTHS = 12
_WORD_BUCKETS = 32
# Smoothing terms added to each text's length, so that short texts cannot produce extreme frequencies.
_PRIOR_WORDS, _PRIOR_BYTES = 10, 60
# Number of buckets per metadata feature. Each feature has its own index range.
_METADATA_BUCKETS = {"text": 32, "lang": 32, "source": 128, "url": 128}

CONTENT_SIZE = len(_BYTE_CLASSES) + _WORD_LENGTHS + _WORD_BUCKETS + 2
METADATA_SIZE = sum(_METADATA_BUCKETS.values())


def _count_duplicates_per_text(
    hashes: np.ndarray, row_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    keys = np.sort(row_ids << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(keys[~arrays.run_start_mask(keys)] >> 40, minlength=n_texts)


def _content_matrix(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.to_byte_buffer(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = np.column_stack(
        [byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES]
    )

    words = arrays.split_at_spaces(
        arrays.translate_bytes(data, _WHITESPACE_TRANSLATION_TABLE), offsets
    )
    n_words = np.diff(words.offsets)
    row_ids = np.repeat(np.arange(len(texts)), n_words)

    def histogram(values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            row_ids * n_bins + values, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)

    same_text = row_ids[1:] == row_ids[:-1]
    word_counts = np.column_stack(
        [
            histogram(
                np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            ),
            histogram(
                (words.hashes >> 32).view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS
            ),
            _count_duplicates_per_text(words.hashes, row_ids, len(texts)),
            _count_duplicates_per_text(
                arrays.rolling_hashes(words.hashes, 2)[same_text],
                row_ids[1:][same_text],
                len(texts),
            ),
        ]
    )
    freqs = [
        class_counts / (np.diff(offsets) + _PRIOR_BYTES)[:, None],
        word_counts / (n_words + _PRIOR_WORDS)[:, None],
    ]
    return np.sqrt(np.hstack(freqs)).round(2).astype(np.float32)


def content_features(text: Column) -> Column:
    """Return the content feature vector, computed over the full text.

    Features are the square roots of the relative frequencies of byte classes, word lengths, hashed words, duplicate
    words and duplicate bigrams.
    """

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            _content_matrix(texts).ravel(), np.arange(len(texts) + 1) * CONTENT_SIZE
        )

    return extract_features(text)


def metadata_features(columns: Collection[str]) -> Column:
    """Return feature indices for a page's size class and, where the columns exist, its language, source and host.

    Null is treated as a separate category.
    """
    features = {
        "text": floor(log2(coalesce(octet_length("text"), lit(0)) + 1)).cast("int"),
        "lang": F.hash("lang"),
        "source": F.hash("source"),
        "url": F.hash(urls.host(col("url").cast("string"))),
    }
    offsets = dict(
        zip(
            _METADATA_BUCKETS,
            itertools.accumulate(_METADATA_BUCKETS.values(), initial=0),
        )
    )
    return array(
        *(
            offsets[name] + pmod(features[name], lit(_METADATA_BUCKETS[name]))
            for name in _METADATA_BUCKETS
            if name in columns
        )
    )
