"""Task-level kernels for the Jaccard similarity join.

They operate on blocks of the incidence matrix of shingle sets (rows) by shingles (columns). Each row's
`columns` are sorted in ascending order. Rows are keyed by `set_id`, a 128-bit digest of the full set.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelstar.llm.batches import Ragged, splitmix64, chunk_by_size

EXTRA_PROBE_SHINGLES = 16
STRIP_PRODUCTS = 1 << 20
STRIP_COLUMNS = 1024
DENSE_SHARE = 1 / 512


@dataclass(frozen=True)
class JaccardBounds:
    """Overlap and prefix-filter bounds for pairs of sets with a Jaccard similarity of at least `threshold`.

    A set of size n shares at least ceil(threshold * n) shingles with any similar set. Under any global shingle
    order, the first k shared shingles are therefore among its first n - ceil(threshold * n) + k.
    """

    threshold: Fraction

    def min_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to contain at least one shared shingle."""
        return sizes - self.min_overlap(sizes) + 1

    def probe(self, sizes: np.ndarray) -> np.ndarray:
        """Return the probe (extended prefix) length. Probes of similar sets share at least `probe_matches` shingles."""
        return self.prefix(sizes) + sizes // EXTRA_PROBE_SHINGLES

    def probe_matches(self, sizes: np.ndarray) -> np.ndarray:
        return 1 + self.min_overlap(sizes) // EXTRA_PROBE_SHINGLES

    def links(
        self, overlaps: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose overlap is at least threshold / (1 + threshold) of their combined size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlaps * (numerator + denominator)
            >= numerator * sizes_a + numerator * sizes_b
        )


def compute_set_ids(sets: Ragged) -> pa.Array:
    """Return the digest of each set, or null for an empty set."""
    digests = (
        xxhash.xxh3_128_digest(sets[row]) if size else None
        for row, size in enumerate(sets.lengths.tolist())
    )
    return pa.array(digests, pa.binary())


def is_first_occurrence(ids: pa.Array) -> np.ndarray:
    is_first = np.zeros(len(ids), bool)
    is_first[
        np.unique(ids.dictionary_encode("encode").indices, return_index=True)[1]
    ] = True
    return is_first


def distinct_rows(block: pa.Table) -> pa.Table:
    is_first = is_first_occurrence(block["set_id"].combine_chunks())
    return block if is_first.all() else block.filter(is_first)


def partial_column_sums(block: pa.Table, n_column_blocks: int) -> pa.Table:
    """Pre-aggregate a row block's column sums into one message per column block, sending each column only once."""
    columns, sums = np.unique(
        Ragged.from_arrow(distinct_rows(block)["columns"]).values, return_counts=True
    )
    return _build_messages(block["block"][0], columns % n_column_blocks, columns, sums)


def shared_column_sums(messages: pa.Table) -> pa.Table:
    """Merge a column block's partial sums and reply to each sender with its columns that occur in multiple rows."""
    columns = Ragged.from_arrow(messages["columns"])
    codes = pa.array(columns.values).dictionary_encode().indices.to_numpy()
    sums = np.bincount(codes, Ragged.from_arrow(messages["sums"]).values)[codes].astype(
        np.int64
    )
    shared = columns.where(sums > 1)
    senders = np.repeat(messages["sender"].to_numpy(), shared.lengths)
    return _build_messages(messages["block"][0], senders, shared.values, sums[sums > 1])


def holders(columns: Ragged, replies: pa.Table) -> np.ndarray:
    """Return, for each entry of a row block, the number of rows in the full matrix that contain its column."""
    shared = pa.array(Ragged.from_arrow(replies["columns"]).values)
    sums = pa.array(Ragged.from_arrow(replies["sums"]).values)
    return sums.take(pc.index_in(columns.values, shared)).fill_null(1).to_numpy()


def screened_rows(
    rows: pa.Table, probes: Ragged, counts: np.ndarray, bounds: JaccardBounds
) -> pa.Table:
    """Return the `set_id` of rows with at least `probe_matches` probe shingles that also occur in other probes."""
    return rows.select(["set_id"]).filter(
        probes.sums(counts > 1) >= bounds.probe_matches(rows["size"].to_numpy())
    )


def reduced_rows(
    rows: pa.Table, columns: Ragged, counts: np.ndarray, bounds: JaccardBounds
) -> pa.Table:
    """Prune columns that occur in only one row, and add each row's `prefix` of rarest columns and its `anchor`.

    Rows with no shared column in their prefix cannot match and are dropped. `anchor` is a blocking key: the
    MinHash of a row's more frequent columns. Near-duplicates usually share it, which puts them in the same block.

    Rows with the same size and the same remaining columns get the same `twin_id`, since their overlaps with
    every other row are identical. `twins_link` indicates whether such rows also match each other.
    """
    row_indices = columns.owners()
    starts = columns.bounds[:-1]
    rarest_first = np.lexsort((counts, row_indices))
    prefix = Ragged(rarest_first, columns.lengths).heads(bounds.prefix(columns.lengths))
    prefix = prefix.where(counts[prefix.values] > 1)
    median = counts[rarest_first[starts + columns.lengths // 2]]
    hashes = np.where(
        2 * counts > median[row_indices],
        splitmix64(columns.values.view(np.uint64)),
        np.iinfo(np.uint64).max,
    )
    shared = columns.where(counts > 1)
    reduced = {
        **{name: rows[name] for name in ("set_id", "copies", "size")},
        "twin_id": compute_set_ids(
            Ragged(
                np.insert(shared.values, shared.bounds[1:], columns.lengths),
                shared.lengths + 1,
            )
        ),
        "twins_link": bounds.links(shared.lengths, columns.lengths, columns.lengths),
        "anchor": np.minimum.reduceat(hashes, starts).view(np.int64),
        "prefix": Ragged(columns.values[prefix.values], prefix.lengths).to_arrow(),
        "columns": shared.to_arrow(),
    }
    return pa.table(reduced).filter(prefix.lengths > 0)


def compute_tile_links(tile: pa.Table, bounds: JaccardBounds) -> pa.Table:
    """Multiply two row blocks, or one block by itself, and aggregate the matches without emitting each pair.

    Returns one row per matched row, where `links` is the number of documents it matches in this tile and
    `root` identifies its connected component within the tile.
    """
    tile = tile.sort_by("row_no")
    block, row_nos, sizes, copies = (
        tile[name].to_numpy() for name in ("block", "row_no", "size", "copies")
    )
    rows_a, rows_b = (
        np.flatnonzero(block == tile[side][0].as_py())
        for side in ("block_a", "block_b")
    )
    columns = Ragged.from_arrow(tile["columns"])
    overlaps = overlap_counts(columns.take(rows_a), columns.take(rows_b))
    is_match = bounds.links(overlaps, sizes[rows_a, None], sizes[rows_b])
    if np.array_equal(rows_a, rows_b):
        is_match = np.triu(is_match, 1)
    a, b = np.nonzero(is_match)
    a, b = rows_a[a], rows_b[b]
    degrees = (
        np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    ).astype(np.int64)
    return pa.table(
        {
            "row_no": row_nos,
            "root": row_nos[_find_component_roots(len(tile), a, b)],
            "links": degrees,
        }
    ).filter(degrees > 0)


def overlap_counts(a: Ragged, b: Ragged) -> np.ndarray:
    """Multiply the incidence matrix `a` by the transpose of `b`, accumulating over strips of columns.

    Sparse columns contribute their few products individually. Frequent columns use dense matrix multiplication.
    """
    encoded = pa.array(np.concatenate([a.values, b.values])).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(a.values)])
    rows_a, rows_b = (
        _transpose(*side, len(encoded.dictionary))
        for side in zip((a, b), codes, strict=True)
    )
    product_counts = rows_a.lengths * rows_b.lengths
    overlaps = np.zeros((len(a), len(b)), np.int64)
    is_dense = product_counts > DENSE_SHARE * overlaps.size

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), STRIP_COLUMNS):
        strip = dense_columns[start : start + STRIP_COLUMNS]
        overlaps += (
            _to_dense(rows_a.take(strip), len(a)).T
            @ _to_dense(rows_b.take(strip), len(b))
        ).astype(np.int64)

    sparse_columns = np.flatnonzero(~is_dense & (product_counts > 0))
    for strip in chunk_by_size(product_counts[sparse_columns], STRIP_PRODUCTS):
        left = rows_a.take(sparse_columns[strip])
        right = rows_b.take(sparse_columns[strip][left.owners()])
        flat_indices = np.repeat(left.values * len(b), right.lengths) + right.values
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


def _build_messages(
    sender: pa.Scalar, blocks: np.ndarray, columns: np.ndarray, sums: np.ndarray
) -> pa.Table:
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    receivers, lengths = np.unique(blocks, return_counts=True)
    return pa.table(
        {
            "block": receivers,
            "sender": pa.repeat(sender, len(receivers)),
            "columns": Ragged(columns[order], lengths).to_arrow(),
            "sums": Ragged(sums[order], lengths).to_arrow(),
        }
    )


def _transpose(rows: Ragged, codes: np.ndarray, n_columns: int) -> Ragged:
    return Ragged(
        rows.owners()[np.argsort(codes)], np.bincount(codes, minlength=n_columns)
    )


def _to_dense(rows: Ragged, n_columns: int) -> np.ndarray:
    matrix = np.zeros((len(rows), n_columns), np.float32)
    matrix[rows.owners(), rows.values] = 1
    return matrix


def _find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given the edges from `a` to `b`."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots
