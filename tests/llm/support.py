"""Small test corpora and brute-force reference implementations of the operators. All texts are synthetic."""

import hashlib
import itertools
import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "é", "ß", "an", "or"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "start",
    "end",
    "spans",
    "row",
    "rest",
    "words",
    "window",
    "length",
    "fingerprint",
    "label",
    "tokens",
]

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "?!", "Ünïcödé İ 漢字かな 😀 a\u00a0b"]
EDGE_CASE_TEXTS += ["nul\x00byte " * 9, "x" * 3000, "Ab " * 400]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def table(spark, rows: Iterable[tuple], **column_types: pa.DataType) -> DataFrame:
    """Build a three-partition DataFrame with extra columns named after the operators' internal columns."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    conflicting_columns = {
        name: lit("clash")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    }
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3, arrow_table.column_names[0])
        .withColumns(conflicting_columns)
    )


def make_corpus_df(spark, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Build rows from `texts` and the edge cases with sparse ids (some negative), plus a duplicate and a null-id row."""
    rows = [
        ((i - 2) * 10**15, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [*rows, rows[0], (None, rows[1][1])]


def filter_rows_with_id(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def simhash(text: str, shingle_size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER))
    num_shingles = max(len(words) - shingle_size + 1, 1) if words else 0
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + shingle_size]), seed=42).intdigest()
        for i in range(num_shingles)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > num_shingles
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (src, dst)
        for src, dst in pairs
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def remove_duplicate_substrings(
    rows: list[tuple[int, str]], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(set(rows)):
        data = text.encode()
        substrings, duplicate_mask = [
            data[i : i + length] for i in range(len(data) - length + 1)
        ], bytearray(len(data))
        for start in (i for i, substring in enumerate(substrings) if substring in seen):
            duplicate_mask[start : start + length] = b"\1" * length
        seen.update(substrings)
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes
    return result


def contamination(
    docs: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched benchmark item ids."""

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
            )
        )

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    result, lengths = [], set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in (
                i
                for i in range(len(words) - length + 1)
                if words[i : i + length] in ngram_index
            ):
                hit_positions.update(range(start, start + length))
                item_ids |= ngram_index[words[start : start + length]]
        result.append(
            (
                doc_id,
                len(words),
                tuple(sorted(hit_positions)),
                tuple(sorted(item_ids - {None})),
            )
        )
    return result
