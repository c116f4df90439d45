"""Array steps for use inside tasks. A batch of texts is one byte array, `data`, and the `offsets` of its texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
SPACE = ord(" ")


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, none of them null, and the offsets at which they start and the last one ends."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    ).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before. The first does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def sorted_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative `keys` in order, and the permutation that sorts them.

    Sorting numbers is several times faster than sorting indexes, so a key carries its index where both fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & 2**index_bits - 1


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The little-endian number that starts at each byte, reading zeros beyond the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers."""
    mixed = numbers * np.uint64(HASH_MULTIPLIER)
    mixed ^= mixed >> 32
    mixed *= np.uint64(HASH_MULTIPLIER)
    return mixed


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash modulo 2**64 of every `width` consecutive symbols, built by doubling the width."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    singles = symbols.astype(np.uint64)
    singles += 1
    singles *= np.uint64(HASH_MULTIPLIER)
    hashes, covered = singles, 1
    for bit in f"{width:b}"[1:]:
        longer = hashes[:-covered] * np.uint64(pow(HASH_MULTIPLIER, covered, 2**64))
        longer += hashes[covered:]
        hashes, covered = longer, 2 * covered
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_MULTIPLIER) + singles[covered:]
            covered = covered + 1
    return hashes


class WordBatch(NamedTuple):
    """The words of a batch: their bytes in `data`, and in `offsets` the number of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_at_spaces(data: np.ndarray, offsets: np.ndarray) -> WordBatch:
    """Find the words of all texts. A hash covers a word's length and its first and last eight bytes."""
    in_word = data != SPACE
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(in_word > joined[:-1])
    ends = np.flatnonzero(in_word > joined[1:]) + 1
    numbers = sliding_uint64(data)
    lengths = (ends - starts).astype(np.uint64)
    hashes = mix64((numbers[starts] << 64 - 8 * np.minimum(lengths, 8)) + lengths)
    long = np.flatnonzero(lengths > 8)
    hashes[long] = mix64(hashes[long] + numbers[ends[long] - 8])
    return WordBatch(starts, ends, hashes, np.searchsorted(starts, offsets))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes or more."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.nbytes
        if held >= size:
            yield pa.concat_batches(waiting)
            waiting, held = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows sorted by a numeric `key`, in batches that never part the rows of one key."""
    waiting = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*waiting, batch.slice(0, last_group)])
            waiting = []
        waiting.append(batch.slice(last_group))
    if waiting:
        yield pa.concat_batches(waiting)
