"""A size-partitioned MinHash index of short items, queried with long documents (based on Zhu et al., 2016).

MinHash matches sets of similar size, but a benchmark item is much smaller than a document. Items are therefore
partitioned by size, and for each partition a document is split into windows that fit its largest item.
Suppose a document contains a fraction t of an item's q shingles. Under one hash function, each shared shingle
is the minimum of both the item and its window of w shingles with probability at least 1 / (q + w - 1). These
events are mutually exclusive, so some window's MinHash equals the item's with probability at least
t * q / (q + w - 1), wherever the shingles occur. This bound sets the number of hash functions per partition.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstar.llm.batches import Ragged, concat_ranges, splitmix64
from reelstar.llm.shingles import to_sorted_sets, shingle_hashes, word_hashes

FILTER_SLOTS_PER_ITEM = 256
MAX_FILTER_SLOTS = 1 << 18

# Limit the document-item pairs searched at once, since templated items may all be candidates for every document.
MAX_PAIRS = 1 << 22


def normalize_words(texts: pa.Array) -> Ragged:
    """Hash lowercased words, treating ASCII punctuation as whitespace so that matching ignores case and quoting."""
    return word_hashes(pc.utf8_lower(texts), string.whitespace + string.punctuation)


class ContainmentIndex:
    """An index of items with a single shingle `width`. `search` identifies items by their row index in `words`."""

    def __init__(
        self, words: Ragged, width: int, min_containment: float, miss_rate: float
    ):
        self._width = width
        self._min_containment = min_containment
        self._items = to_sorted_sets(shingle_hashes(words, width))
        window_sizes = 1 << np.ceil(np.log2(self._items.lengths)).astype(np.int64)
        self._partitions = [
            _SizePartition(
                self._items,
                np.flatnonzero(window_sizes == size),
                size,
                min_containment,
                miss_rate,
            )
            for size in np.unique(window_sizes)
        ]

    def search(self, words: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document index, item index, item shingle count, shared shingle count) for each verified match."""
        step = max(MAX_PAIRS // len(self._items), 1)
        for start in range(0, len(words), step):
            shingles = shingle_hashes(
                words.take(np.arange(len(words))[start : start + step]), self._width
            )
            candidates = self._candidates(shingles)
            for doc_idx in np.flatnonzero(candidates.any(axis=1)).tolist():
                item_indices = np.flatnonzero(candidates[doc_idx])
                doc = np.sort(shingles[doc_idx])
                items = self._items.take(item_indices)
                overlaps = items.sums(
                    doc.take(np.searchsorted(doc, items.values), mode="clip")
                    == items.values
                )
                candidate_stats = np.column_stack(
                    [item_indices, items.lengths, overlaps]
                )
                for leak in candidate_stats[
                    overlaps / items.lengths >= self._min_containment
                ].tolist():
                    yield start + doc_idx, *leak

    def _candidates(self, shingles: Ragged) -> np.ndarray:
        """Return a boolean document-by-item matrix of MinHash collisions."""
        # Window sizes are increasing powers of two, so each partition's minima derive from the previous one's.
        levels = []
        prev_level = shingles
        prev_window_size = 1
        for partition in self._partitions:
            starts = Ragged(np.arange(len(prev_level.values)), prev_level.lengths)
            prev_level = starts.where(
                prev_level.places() & (partition.window // prev_window_size - 1) == 0
            )
            prev_window_size = partition.window
            levels.append((partition, prev_level.values, prev_level.owners()))

        candidates = np.zeros((len(shingles), len(self._items)), bool)
        for hash_idx in range(
            max(partition.functions for partition in self._partitions)
        ):
            minima = _permute_hashes(shingles.values, hash_idx)
            for partition, starts, doc_indices in levels:
                minima = np.minimum.reduceat(minima, starts)
                if hash_idx < partition.functions:
                    candidates[partition.matches(hash_idx, minima, doc_indices)] = True
        return candidates


class _SizePartition:
    """MinHash signatures of the items whose shingle count is in (`window` / 2, `window`]."""

    def __init__(
        self,
        sets: Ragged,
        item_indices: np.ndarray,
        window: int,
        min_containment: float,
        miss_rate: float,
    ):
        item_sets = sets.take(item_indices)
        min_size = int(item_sets.lengths.min())
        collision_prob = max(min_containment * min_size, 1) / (min_size + window - 1)
        self.window = window
        self.functions = (
            1
            if collision_prob == 1
            else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        )
        self._slots = min(
            1 << (FILTER_SLOTS_PER_ITEM * len(item_indices)).bit_length(),
            MAX_FILTER_SLOTS,
        )
        self._tables = []
        for hash_idx in range(self.functions):
            minima = np.minimum.reduceat(
                _permute_hashes(item_sets.values, hash_idx), item_sets.bounds[:-1]
            )
            order = np.argsort(minima)
            bitmap = np.zeros(self._slots, bool)
            bitmap[minima & (self._slots - 1)] = True
            self._tables.append((bitmap, minima[order], item_indices[order]))

    def matches(
        self, hash_idx: int, minima: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document and item indices where a window's MinHash equals the item's under one hash function."""
        bitmap, signatures, item_indices = self._tables[hash_idx]
        # A bitmap prefilter rejects most windows before the binary search.
        windows = np.flatnonzero(bitmap.take(minima & (self._slots - 1)))
        starts, ends = (
            np.searchsorted(signatures, minima[windows], side)
            for side in ("left", "right")
        )
        hits = np.flatnonzero(starts < ends)
        hits = hits[
            np.unique(
                doc_indices[windows[hits]] * len(item_indices) + starts[hits],
                return_index=True,
            )[1]
        ]
        counts = ends[hits] - starts[hits]
        return (
            np.repeat(doc_indices[windows[hits]], counts),
            item_indices[concat_ranges(starts[hits], counts)],
        )


def _permute_hashes(hashes: np.ndarray, hash_idx: int) -> np.ndarray:
    """Permute 64-bit hashes by multiplying them by an odd constant derived from `hash_idx`."""
    return hashes * (splitmix64(np.array([hash_idx + 1], np.uint64)).view(np.int64) | 1)
