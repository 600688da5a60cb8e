"""Compute 64-bit word shingle hashes for a batch of texts."""

import string

import numpy as np
import pyarrow as pa

from reelstar.llm.batches import (
    Ragged,
    find_byte_runs,
    pack_uint64_prefixes,
    concat_ranges,
    lengths_to_offsets,
    splitmix64,
    utf8_bytes,
)

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array, separators: str = string.whitespace) -> Ragged:
    """Hash the words of each text after lowercasing ASCII letters and splitting on the ASCII `separators`."""
    data, offsets = utf8_bytes(texts)
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    data = data.translate(bytes.maketrans(from_chars.encode(), to_chars.encode()))
    starts, ends = find_byte_runs(np.frombuffer(data, np.uint8) != ord(" "), offsets)
    lengths = ends - starts
    hashes = (
        splitmix64(pack_uint64_prefixes(data, starts, lengths))
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )

    long_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_idx] - 1) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    chunk_starts = np.repeat(starts[long_idx], extra_chunks) + chunk_offsets
    remaining = np.repeat(lengths[long_idx], extra_chunks) - chunk_offsets
    chunk_hashes = splitmix64(
        splitmix64(pack_uint64_prefixes(data, chunk_starts, remaining))
        + chunk_offsets.view(np.uint64) * _HASH_MULTIPLIER
    )
    hashes[long_idx] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
    )
    return Ragged(hashes, np.diff(np.searchsorted(starts, offsets)))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of `width` words, in order. A shorter, non-empty text yields a single shingle."""
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    if padding.any():
        words = Ragged(
            np.insert(words.values, np.repeat(words.bounds[1:], padding), 0),
            words.lengths + padding,
        )
    hashes = np.zeros(max(len(words.values) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += words.values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    counts = np.maximum(words.lengths - width + 1, 0)
    return Ragged(
        hashes[concat_ranges(words.bounds[:-1], counts)].view(np.int64), counts
    )


def to_sorted_sets(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    rows = Ragged(rows.values.copy(), rows.lengths)
    for row in range(len(rows)):
        rows[row].sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.bounds] = True
    return rows.where(is_first[:-1])
