"""Suffix sorting of one block of repetitive text by prefix-free parsing.

Implements Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A *trigger* is a short byte window whose
rolling hash falls below a threshold. A *phrase* runs from one trigger through the next, so identical text splits into
identical phrases regardless of position. The distinct phrases form the *dictionary*; their sequence is the *parse*.

No phrase has an interior trigger, so one phrase suffix is never a proper prefix of another. Two text suffixes can
therefore be ordered by their phrase suffixes, with ties broken by the remainder of the parse.
Only the dictionary and the parse are suffix sorted, and on repetitive text both are far smaller than the text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterworks.llm import arrays

TRIGGER_BYTES = 4
TRIGGER_SPACING = 16
_BYTES_PER_KEY = 5


class PrefixFreeParse(NamedTuple):
    """The distinct phrases, plus the dictionary index and start offset of each phrase occurrence."""

    dictionary: pa.Array
    parse: np.ndarray
    starts: np.ndarray


def parse_texts(
    data: np.ndarray, offsets: np.ndarray, trigger_bytes: int, spacing: int
) -> PrefixFreeParse:
    """Split each text into phrases that overlap by one trigger. Triggers occur about once every `spacing` bytes."""
    triggers = np.flatnonzero(
        arrays.rolling_hashes(data, trigger_bytes) <= (2**64 - 1) // spacing
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[triggers] = (
        triggers + trigger_bytes <= offsets[np.searchsorted(offsets, triggers, "right")]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    ends = np.minimum(
        boundaries[1:] + trigger_bytes,
        offsets[np.searchsorted(offsets, starts, "right")],
    )
    phrases = arrays.substrings(data, starts, ends).dictionary_encode()
    return PrefixFreeParse(phrases.dictionary, phrases.indices.to_numpy(), starts)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    sorted_keys, order = arrays.sorted_with_order(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(arrays.run_start_mask(sorted_keys), dtype=np.int32)
    return ranks


def _composite_keys(ranks: np.ndarray, tie_breakers: np.ndarray) -> np.ndarray:
    return ranks * np.int64(tie_breakers.max() + 1) + tie_breakers


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the number of symbols from each position to the end of its string."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, prefix_length: int, depth: int
) -> np.ndarray:
    """Compute the 1-based inverse suffix array by prefix doubling.

    `keys` must order the suffixes by their first `prefix_length` symbols.
    """
    ranks = _dense_ranks(keys)
    while prefix_length < min(depth, suffix_lengths.max()):
        next_ranks = np.roll(ranks, -prefix_length)
        next_ranks *= suffix_lengths > prefix_length
        ranks = _dense_ranks(_composite_keys(ranks, next_ranks))
        prefix_length *= 2
    return ranks


def _dictionary_ranks(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    suffix_lengths = _suffix_lengths(offsets)
    # Each initial key packs the leading bytes and their count, to distinguish a zero byte from the end of a phrase.
    key_lengths = np.minimum(suffix_lengths, _BYTES_PER_KEY).astype(np.uint64)
    unused_bits = 64 - 8 * key_lengths
    keys = (
        arrays.sliding_uint64(data).byteswap()
        >> unused_bits
        << unused_bits
        >> 61 - 8 * _BYTES_PER_KEY
        | key_lengths
    )
    return _suffix_ranks(keys.view(np.int64), suffix_lengths, _BYTES_PER_KEY, depth)


def argsort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    depth: int,
    trigger_bytes: int = TRIGGER_BYTES,
    spacing: int = TRIGGER_SPACING,
) -> np.ndarray:
    """Return the permutation that sorts the suffixes at `positions` by their first `depth` bytes.

    Suffixes do not cross text boundaries. Those with the same first `depth` bytes are adjacent, in unspecified order.
    """
    if not len(positions):
        return np.empty(0, np.int64)
    dictionary, parse, starts = parse_texts(data, offsets, trigger_bytes, spacing)
    entry_data, entry_offsets = arrays.to_byte_buffer(dictionary)
    dictionary_ranks = _dictionary_ranks(entry_data, entry_offsets, depth)

    entry_starts = entry_offsets[parse]
    remaining_phrases = _suffix_lengths(np.searchsorted(starts, offsets))
    depth_in_phrases = (
        np.searchsorted(starts, starts + depth) - np.arange(len(starts))
    ).max()
    parse_ranks = _suffix_ranks(
        dictionary_ranks[entry_starts].astype(np.int64),
        remaining_phrases,
        1,
        depth_in_phrases,
    )
    next_parse_ranks = np.roll(parse_ranks, -1) * (remaining_phrases > 1)

    phrase_indices = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(data))
    )[positions]
    phrase_suffix_ranks = dictionary_ranks[
        (entry_starts - starts)[phrase_indices] + positions
    ]
    return arrays.sorted_with_order(
        _composite_keys(phrase_suffix_ranks, next_parse_ranks[phrase_indices])
    )[1]
