"""NumPy views of the Arrow batches that Spark passes to a task."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 * SLICE_BYTES

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Built = TypeVar("Built")


class Ragged:
    """Variable-length rows stored in one flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = np.asarray(lengths, np.int64)
        self.bounds = lengths_to_offsets(self.lengths)

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> "Ragged":
        return cls(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        return cls(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.lengths for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the row-wise sums of `terms`, which holds one integer per value."""
        return np.diff(lengths_to_offsets(terms)[self.bounds])

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], self.sums(mask))

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], self.lengths[indices])],
            self.lengths[indices],
        )

    def heads(self, lengths: np.ndarray) -> "Ragged":
        """Truncate each row to at most its corresponding entry in `lengths`."""
        lengths = np.clip(lengths, 0, self.lengths)
        return Ragged(self.values[concat_ranges(self.bounds[:-1], lengths)], lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous chunks whose total size exceeds `limit` by at most one item."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield slices of a batch sized for the CPU cache, without splitting any text. Nulls become empty strings."""
    for row_slice in chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
    ):
        yield row_slice, texts[row_slice].fill_null("")


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def find_byte_runs(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of True in `mask`, also splitting runs at `split_points`."""
    padded = np.pad(mask, 1)
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def pack_uint64_prefixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first eight bytes of each segment of `data` into a zero-padded uint64."""
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return windows[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to `BATCH_BYTES`, since an executor holds several copies of each batch."""
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast `args` (plain data of bounded size) and return a function that lazily caches `factory(*args)`.

    A Python worker retains a broadcast between the tasks that use it, so they reuse the cached result.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_build
