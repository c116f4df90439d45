"""Encode texts to token ids with a `tokenizers` file, encoding each distinct word once per worker.

A corpus has thousands of times more words than distinct words. If a tokenizer is known never to merge across word
boundaries, texts are split into pieces at those boundaries and the ids of the pieces are concatenated. The result
is identical to encoding the whole text. All other tokenizers receive whole texts.
"""

import json
import os
import re
import string
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from meterworks.errors import InvalidConfiguration, MissingInput
from meterworks.llm import arrays

MAX_DEFINITION_BYTES = 64 * 2**20

_BATCH_BYTES = 2 * 2**20
_CACHE_BYTES = 32 * 2**20
# Overhead per cache entry: a hash, an entry index and two offsets.
_BYTES_PER_ENTRY = 28
_PIECES_PER_CALL = 500

_WHITESPACE = " \t\n\r"
_PUNCTUATION = ".,"
# Exclude the opening bracket of special tokens and the four UTF-8 lead bytes of non-ASCII whitespace.
_WORD_START_BYTES = bytes(
    byte for byte in range(0x21, 0x100) if byte not in b"<\xc2\xe1\xe2\xe3"
)

# Tokenizer pipeline steps: normalizers that act within words, and a pair that keeps words and drops whitespace.
_LOWERCASE = {"type": "Lowercase"}
_COMPOSE = {"type": "NFC"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_KEEP_WORDS_ONLY = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidConfiguration(
            "name the folder of tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


class _TokenizerTraits(NamedTuple):
    """Whether a tokenizer is guaranteed to encode words independently, ignore whitespace and ignore case."""

    word_by_word: bool = False
    drops_white_space: bool = False
    drops_case: bool = False


def _habits(definition: dict) -> _TokenizerTraits:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizers = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else []
    )
    drops_white_space = pre_tokenizers[:1] == [_KEEP_WORDS_ONLY]
    safe_normalizers = [
        _LOWERCASE,
        _COMPOSE,
        *[_COLLAPSE_WHITESPACE] * drops_white_space,
    ]
    remaining_steps = pre_tokenizers[drops_white_space:]
    word_by_word = (
        all(step in safe_normalizers for step in normalizers)
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and (
            drops_white_space
            or any(step.get("use_regex", True) for step in remaining_steps[:1])
        )
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )
    return (
        _TokenizerTraits(True, drops_white_space, _LOWERCASE in normalizers)
        if word_by_word
        else _TokenizerTraits()
    )


def _byte_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    return arrays.translate_bytes(
        data, bytes(byte in members for byte in range(256))
    ).view(bool)


class _PieceCache:
    """Cache of token ids by piece, held in flat arrays of up to `memory` bytes, a third the size of an equivalent dict.

    Pieces are looked up by hash and then compared, so a collision can cause re-encoding but never a wrong id.
    """

    def __init__(self, memory: int):
        # Each piece is followed by its ids. Entry 0, the empty piece with no ids, is the sentinel for cache misses.
        self._data = np.empty(memory, np.uint8)
        self._offsets = np.zeros(2 * (memory // _BYTES_PER_ENTRY) + 3, np.int64)
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._entries = np.zeros(1, np.int32)
        self._room = memory

    def ids_of(self, pieces: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Return the token ids of each piece, or null on a cache miss."""
        values = arrays.to_binary_array(
            self._data, self._offsets[: 2 * len(self._entries) + 1]
        )
        indices = 2 * self._entries[np.searchsorted(self._hashes, hashes)]
        is_miss = pc.not_equal(values.take(indices), pieces).to_numpy(
            zero_copy_only=False
        )
        return values.take(pa.array(indices + 1, mask=is_miss))

    def add(self, pieces: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Cache as many pieces as fit. Frequent words appear early, so a full cache never evicts entries."""
        sizes = (
            pc.binary_length(pieces).to_numpy()
            + pc.binary_length(ids).to_numpy()
            + _BYTES_PER_ENTRY
        )
        num_new = int(np.searchsorted(np.cumsum(sizes), self._room, "right"))
        num_cached = len(self._entries)
        if not num_new:
            return
        interleaved = (np.arange(num_new)[:, None] + [0, len(pieces)]).ravel()
        data, offsets = arrays.to_byte_buffer(
            pa.concat_arrays([pieces, ids]).take(interleaved)
        )
        start = self._offsets[2 * num_cached]
        self._data[start : start + len(data)] = data
        self._offsets[2 * num_cached : 2 * (num_cached + num_new) + 1] = start + offsets
        order = np.argsort(hashes[:num_new])
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._entries = np.insert(self._entries, insert_positions, num_cached + order)
        self._room -= int(sizes[:num_new].sum())


class Encoder:
    """Encodes batches of texts, caching the token ids of their pieces in up to about `memory` bytes."""

    def __init__(self, definition: str, memory: int = _CACHE_BYTES):
        self._habits = _habits(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _PieceCache(memory)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. No special tokens are added."""
        data, offsets = arrays.to_byte_buffer(texts)
        piece_offsets = self._cuts(data, offsets)
        pieces = arrays.to_binary_array(data, piece_offsets).dictionary_encode()
        id_bytes, id_offsets = arrays.to_byte_buffer(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view("<u4"),
            id_offsets[np.searchsorted(piece_offsets, offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split offsets: text boundaries, whitespace before a word, and a period or comma after a letter."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._habits.word_by_word:
            is_split[:-2] = _byte_isin(data[:-1], _WHITESPACE.encode()) & _byte_isin(
                data[1:], _WORD_START_BYTES
            )
            is_split[1:-1] |= _byte_isin(
                data[:-1], string.ascii_letters.encode()
            ) & _byte_isin(data[1:], _PUNCTUATION.encode())
            # Do not split at a text's trailing whitespace, even if the next text starts with a word.
            is_split[offsets - 1] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        normalized = pieces.view(pa.large_string())
        if self._habits.drops_white_space:
            normalized = pc.ascii_trim(normalized, _WHITESPACE)
        if self._habits.drops_case:
            normalized = pc.if_else(
                pc.ascii_is_alpha(normalized), pc.ascii_lower(normalized), normalized
            )
        distinct = normalized.view(pa.large_binary()).dictionary_encode()
        keys = distinct.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, keys), np.int64, len(keys))
        cached_ids = self._known.ids_of(distinct.dictionary, hashes)
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        missing_keys = keys[is_miss].tolist()
        encoded = dict(self._encoded(missing_keys))
        new_ids = pa.array([encoded[key] for key in missing_keys], pa.large_binary())
        self._known.add(distinct.dictionary.filter(is_miss), hashes[is_miss], new_ids)
        return pc.replace_with_mask(cached_ids, is_miss, new_ids).take(distinct.indices)

    def _encoded(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        tokenize = self._tokenizer.model.tokenize
        slow_path_pieces = []
        for piece in pieces:
            # Fast path: no step before the model changes or splits a run of lowercase ASCII letters.
            if self._habits.word_by_word and piece.isalpha() and piece.islower():
                yield piece, _pack_ids([token.id for token in tokenize(piece.decode())])
            else:
                slow_path_pieces.append(piece)
        for start in range(0, len(slow_path_pieces), _PIECES_PER_CALL):
            chunk = slow_path_pieces[start : start + _PIECES_PER_CALL]
            texts = [piece.decode(errors="replace") for piece in chunk]
            for piece, encoding in zip(
                chunk,
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
            ):
                yield piece, _pack_ids(encoding.ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate the size of a tokenizer file on the driver and broadcast it to the executors."""
    file = Path(path)
    if not file.is_file():
        raise MissingInput(f"the tokenizer was not found at {path}")
    if file.stat().st_size > MAX_DEFINITION_BYTES:
        raise InvalidConfiguration(
            f"{path} is over {MAX_DEFINITION_BYTES} bytes, too large for a tokenizer"
        )
    return spark.sparkContext.broadcast(
        {"definition": file.read_text(encoding="utf-8")}
    )


def encode_batches(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches with the token ids of their `text` column and the per-row offsets. Runs inside a task."""
    # Workers reuse broadcast values across tasks, so the encoder and its cache are reused too.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_state["encoder"] = Encoder(worker_state["definition"])
    for batch in arrays.coalesce_batches(batches, _BATCH_BYTES):
        yield batch, *worker_state["encoder"].encode(batch["text"])
