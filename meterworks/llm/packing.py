"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, JACM 1985).

A piece longer than 1/(k+1) and at most 1/k of the sequence capacity has size class k, and a class-k sequence holds
exactly k pieces. Pieces are never compared with each other, so each task packs its partition in a single pass, with
one open sequence per class and no shuffle.

Standard harmonic packing leaves up to half of a slot empty. Here, a piece that would waste more than `max_slack` of
its slot is split to fill a slot of the next class exactly, and the remainder is reclassified. At the end of a
partition, the open sequences are merged, leaving one short sequence per task rather than one per class.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from meterworks.errors import InvalidArgument
from meterworks.llm.frames import select_doc_texts, map_batches
from meterworks.llm.tokenization import encode_batches, broadcast_tokenizer

BYTES_PER_ID = 4
MAX_SLACK = 0.04

_IDS_PER_BATCH = 2**19
_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "pieces": pa.list_(_PIECE_TYPE),
        "ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after `length` tokens. The head is copied so an open sequence does not keep a whole batch in memory."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length].copy())
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


def _next_piece_length(remaining: int, capacity: int, max_slack: float) -> int:
    """Return how many of a document's remaining tokens go into its next piece."""
    if remaining >= capacity:
        return capacity
    size_class = capacity // remaining
    return (
        remaining
        if remaining >= (1 - max_slack) * (capacity // size_class)
        else capacity // (size_class + 1)
    )


def _pack_remaining_pieces(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[list[Piece]]:
    sequence, free_capacity = [], capacity
    for remainder in pieces:
        while len(remainder.ids):
            piece, remainder = remainder.cut(free_capacity)
            sequence.append(piece)
            free_capacity -= len(piece.ids)
            if not free_capacity:
                yield sequence
                sequence, free_capacity = [], capacity
    if sequence:
        yield sequence


def harmonic_pack(
    documents: Iterable[Piece], capacity: int, max_slack: float
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield (size class, sequence) pairs for one partition. Sequences merged from leftovers have size class None."""
    open_sequences = defaultdict(list)
    for remainder in documents:
        while len(remainder.ids):
            piece, remainder = remainder.cut(
                _next_piece_length(len(remainder.ids), capacity, max_slack)
            )
            size_class = capacity // len(piece.ids)
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)
    for sequence in _pack_remaining_pieces(
        itertools.chain.from_iterable(open_sequences.values()), capacity
    ):
        yield None, sequence


def _tokenize_documents(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    end_token = np.array([end_id], "<u4")
    for batch, token_ids, offsets in encode_batches(tokenizer, batches):
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), itertools.pairwise(offsets.tolist())
        ):
            yield Piece(
                doc_id,
                end - start + 1,
                0,
                np.concatenate([token_ids[start:end], end_token]),
            )


def _sequence_row(
    sequence_id: int, size_class: int | None, pieces: list[Piece]
) -> dict:
    offsets = itertools.accumulate((len(piece.ids) for piece in pieces), initial=0)
    piece_metadata = [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets)
    ]
    token_bytes = b"".join(piece.ids.tobytes() for piece in pieces)
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "pieces": piece_metadata,
        "ids": token_bytes,
    }


def _pack_partition(
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    max_slack: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequences = harmonic_pack(
        _tokenize_documents(tokenizer, end_id, batches), capacity, max_slack
    )
    first_id = TaskContext.get().partitionId() << 32
    rows = (
        _sequence_row(sequence_id, *sequence)
        for sequence_id, sequence in enumerate(sequences, first_id)
    )
    while chunk := list(itertools.islice(rows, 1 + _IDS_PER_BATCH // capacity)):
        yield pa.RecordBatch.from_pylist(chunk, _SEQUENCE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    max_slack: float = MAX_SLACK,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens.

    Returns one row per sequence with `sequence_id`, `size_class`, `pieces` and `ids`. `ids` holds unpadded
    little-endian uint32 token IDs. Each piece maps `length` tokens, beginning at `start` in a document of `doc_tokens`
    tokens, to `offset` in the sequence. With `max_slack=1`, documents are split only when they exceed the capacity or
    when leftovers are merged at the end of a partition.

    `end_id` is appended to every document, so null or empty text yields that single token. Duplicate rows are packed
    separately. Sequence IDs are unique but not consecutive. Packing is deterministic across task retries when the
    input is materialized; materialize shuffled input first if the result will be shuffled before it is written.
    """
    if capacity < 1 or not 0 <= max_slack <= 1:
        raise InvalidArgument(
            "the capacity must be positive and the slack between 0 and 1"
        )
    pack_func = partial(
        _pack_partition,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
        max_slack,
    )
    return map_batches(
        select_doc_texts(docs), pack_func, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_documents` to one row per piece, slicing each piece's `ids` from its sequence."""
    pieces = sequences.select(inline("pieces"), "sequence_id", "size_class", "ids")
    byte_offset, byte_length = (
        col(name).cast("int") * BYTES_PER_ID for name in ("offset", "length")
    )
    return pieces.withColumn("ids", substring("ids", byte_offset + 1, byte_length))
