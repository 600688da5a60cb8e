"""NumPy kernels for co-occurrence tasks: packing tile payloads and computing a tile's sparse matrix product."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRIP_PRODUCTS = 1 << 20
TILE_KEY = ("row_block", "column_block", "shard")
VALUE_SUM_COLUMNS = ("sum_a", "sum_b", "squares_a", "squares_b", "products")

# Takes the pairs' shared group counts and both members' weights, and returns a mask of the pairs to keep.
PairPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def output_columns(with_values: bool) -> list[str]:
    return [
        "member_a",
        "member_b",
        "shared",
        *(VALUE_SUM_COLUMNS if with_values else ()),
    ]


def pack_tile_payloads(
    entries: pa.Table, fields: list[str]
) -> Iterator[pa.RecordBatch]:
    """Pack complete groups into one row per destination tile, holding its basket `sizes` and the given `fields`.

    A basket is a group's entries within one block. Entries have their block's `number` and `shards`, and their group's
    `salt`. In off-diagonal tiles each row basket is followed by its column basket, so group IDs can be omitted.
    """
    entries = entries.sort_by(
        [(name, "ascending") for name in ("group", "number", "member")]
    )
    groups = entries["group"].to_numpy()
    blocks = entries["number"].to_numpy()
    starts = np.flatnonzero(
        np.r_[True, (groups[1:] != groups[:-1]) | (blocks[1:] != blocks[:-1])]
    )
    sizes = np.diff(starts, append=len(entries)).astype(np.int32)
    groups, blocks, shards, salts = (
        entries[name].to_numpy()[starts]
        for name in ("group", "number", "shards", "salt")
    )
    group_ends = np.searchsorted(groups, groups, side="right")
    values = [entries[name].to_numpy() for name in fields]
    schema = pa.schema(
        [(name, pa.int64()) for name in TILE_KEY]
        + [(name, pa.binary()) for name in ("sizes", *fields)]
    )

    for row_block in np.unique(blocks):
        row_baskets = np.flatnonzero(blocks == row_block)
        rows, columns = _expand_product_indices(
            row_baskets,
            row_baskets + (sizes[row_baskets] == 1),
            group_ends[row_baskets],
        )
        if len(rows) == 0:
            continue
        shard_counts = np.maximum(shards[rows], shards[columns])
        col_blocks = blocks[columns]
        shard_ids = np.where(
            shard_counts > 1, salts[rows] % np.maximum(shard_counts, 1), -1
        )
        order, payloads = np.lexsort((shard_ids, col_blocks)), []
        for tile in np.split(
            order,
            np.flatnonzero(np.diff(col_blocks[order]) | np.diff(shard_ids[order])) + 1,
        ):
            col_block = int(col_blocks[tile[0]])
            shard_id = int(shard_ids[tile[0]])
            baskets = (
                rows[tile]
                if col_block == row_block
                else np.column_stack([rows[tile], columns[tile]]).ravel()
            )
            _, entry_indices = _expand_product_indices(
                baskets, starts[baskets], starts[baskets] + sizes[baskets]
            )
            packed = [
                _compress(sizes[baskets]),
                *(_compress(column[entry_indices]) for column in values),
            ]
            payloads.append(
                (
                    int(row_block),
                    col_block,
                    shard_id if shard_id >= 0 else None,
                    *packed,
                )
            )
        yield pa.record_batch(
            [list(column) for column in zip(*payloads, strict=True)], schema=schema
        )


def unpack_tile_payloads(payloads: pa.Table, on_diagonal: bool) -> pa.Table:
    """Decode one tile's payloads into the basket table that `multiply_tile` expects."""
    packed = payloads.drop_columns(list(TILE_KEY)).to_pydict()
    arrays = {
        name: np.concatenate([_decompress(blob) for blob in blobs])
        for name, blobs in packed.items()
    }
    offsets = np.r_[0, np.cumsum(arrays.pop("sizes"))]
    baskets = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.record_batch(arrays).to_struct_array()
    )
    groups, sides = np.divmod(np.arange(len(baskets)), 1 if on_diagonal else 2)
    return pa.table({"group": groups, "is_row": sides == 0, "basket": baskets})


def multiply_tile(
    baskets: pa.Table,
    on_diagonal: bool,
    min_shared: int,
    predicate: PairPredicate | None = None,
) -> Iterator[pa.RecordBatch]:
    """Count the groups shared by each row and column member of a tile, keeping pairs with at least `min_shared`.

    `baskets` has `group`, `is_row` and `basket`, a list of entries sorted by ascending `member`, with an optional
    `value`. On the diagonal every member is both a row and a column, and each pair is emitted once.
    Rows are processed in batches of bounded cost. With a `predicate`, entries must also have their member's `weight`.
    """
    baskets = baskets.sort_by([("group", "ascending"), ("is_row", "descending")])
    entry_lists = baskets["basket"].combine_chunks()
    groups, is_row = (
        np.repeat(baskets[name].to_numpy(), entry_lists.value_lengths())
        for name in ("group", "is_row")
    )
    entries = pa.RecordBatch.from_struct_array(entry_lists.flatten())
    values = entries["value"].to_numpy() if "value" in entries.column_names else None
    encoded = entries["member"].dictionary_encode()
    members = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.int64)
    weights = np.zeros(len(members))
    if predicate:
        weights[codes] = entries["weight"].to_numpy()

    # In this sort order, each row entry pairs with a contiguous range of entries that extends to the end of its group.
    rows = np.flatnonzero(is_row)
    ends = np.searchsorted(groups, groups[rows], side="right")
    last_row_of_group = rows[
        np.searchsorted(groups[rows], groups[rows], side="right") - 1
    ]
    starts = (rows if on_diagonal else last_row_of_group) + 1

    for batch in _split_into_batches(codes[rows], ends - starts):
        left, right = _expand_product_indices(rows[batch], starts[batch], ends[batch])
        cells, cell_indices, shared = np.unique(
            codes[left] * len(members) + codes[right],
            return_inverse=True,
            return_counts=True,
        )
        mask = shared >= min_shared
        if predicate:
            mask &= predicate(
                shared, weights[cells // len(members)], weights[cells % len(members)]
            )
        columns = [
            members[cells[mask] // len(members)],
            members[cells[mask] % len(members)],
            shared[mask],
        ]
        if values is not None:
            a, b = values[left].astype(np.float64), values[right].astype(np.float64)
            columns += [
                np.bincount(cell_indices, term)[mask].astype(np.int64)
                for term in (a, b, a * a, b * b, a * b)
            ]
        yield pa.record_batch(columns, names=output_columns(values is not None))


def select_top_k_pairs(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs of a tile that rank in the top `k` for either their first or their second member.

    Pairs are ranked by the correlation of their values (if present) rounded to nine decimal places, then by
    shared group count, then by the lowest partner ID.
    """
    buffer, max_rows = [], STRIP_PRODUCTS
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > max_rows:
            buffer = [_prune_to_top_k(pa.concat_batches(buffer), k)]
            max_rows = STRIP_PRODUCTS + 2 * len(buffer[0])
    if buffer:
        yield _prune_to_top_k(pa.concat_batches(buffer), k)


def _prune_to_top_k(pairs: pa.RecordBatch, k: int) -> pa.RecordBatch:
    member_a, member_b, shared, *sums = (column.to_numpy() for column in pairs.columns)
    sort_keys = [-shared]
    if sums:
        sum_a, sum_b, squares_a, squares_b, products = (
            column.astype(np.float64) for column in sums
        )
        denominator = np.sqrt(
            (shared * squares_a - sum_a * sum_a) * (shared * squares_b - sum_b * sum_b)
        )
        sort_keys.append(
            -np.round(
                (shared * products - sum_a * sum_b)
                / np.where(denominator > 0, denominator, np.inf),
                9,
            )
        )
    mask = np.zeros(len(pairs), bool)
    for member, partner in ((member_a, member_b), (member_b, member_a)):
        order = np.lexsort((partner, *sort_keys, member))
        ranks = np.arange(len(order)) - np.searchsorted(member[order], member[order])
        mask[order[ranks < k]] = True
    return pairs.filter(mask)


def _split_into_batches(
    codes: np.ndarray, product_counts: np.ndarray
) -> list[np.ndarray]:
    """Split entries into batches of about `STRIP_PRODUCTS` products, keeping each member's entries together."""
    nonzero_indices = np.flatnonzero(product_counts)
    if len(nonzero_indices) == 0:
        return []
    member_batch_ids = np.cumsum(np.bincount(codes, product_counts)) // STRIP_PRODUCTS
    sorted_indices = nonzero_indices[np.argsort(codes[nonzero_indices], kind="stable")]
    return np.split(
        sorted_indices,
        np.flatnonzero(np.diff(member_batch_ids[codes[sorted_indices]])) + 1,
    )


def _expand_product_indices(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right entry indices of every product, pairing each row with its [start, end) range."""
    lengths = ends - starts
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(rows, lengths), np.repeat(shifts, lengths) + np.arange(
        lengths.sum()
    )


def _compress(array: np.ndarray) -> bytes:
    """Serialize an array as its dtype, uncompressed size and zstd-compressed data.

    Bytes of equal significance are grouped first (byte shuffling), so unused ones compress to almost nothing.
    """
    byte_planes = array.view(np.uint8).reshape(len(array), -1).T.tobytes()
    return (
        array.dtype.char.encode()
        + len(byte_planes).to_bytes(8)
        + pa.compress(byte_planes, "zstd", asbytes=True)
    )


def _decompress(packed: bytes) -> np.ndarray:
    dtype = np.dtype(chr(packed[0]))
    byte_planes = np.frombuffer(
        pa.decompress(packed[9:], int.from_bytes(packed[1:9]), "zstd"), np.uint8
    )
    return np.frombuffer(byte_planes.reshape(dtype.itemsize, -1).T.tobytes(), dtype)
