"""Per-block kernels for alternating least squares (ALS) matrix factorization; `vote_blocks` handles the shuffles.

Ratings are stored in *chunks*, the rows of `sheets`. A chunk holds the `ids` of some entities (customers or movies),
their rating `counts` and, grouped by entity, their `ratings` and `partners`. A partner is the other entity in a
rating, stored as an index into the block's sorted ids for that side. Each rating is one data *point* in its entity's
regression: the residual (rating minus global mean and partner bias), followed by the partner's latent factors.

`giants` are skewed customers, whose ratings span multiple blocks.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_VOTES = 128 * 1024

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class RidgeParams(NamedTuple):
    """The global mean rating and the ridge penalties by weight name: bias first, then the latent factors."""

    mean: float
    penalties: dict[str, float]
    penalty_per_vote: float


def parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row per `block` (the first column), collecting the other columns into arrays."""
    for batch in batches:
        sorted_batch = batch.sort_by("block")
        blocks, starts = np.unique(sorted_batch["block"].to_numpy(), return_index=True)
        arrays = [
            pa.ListArray.from_arrays([*starts, len(sorted_batch)], column)
            for column in sorted_batch.columns[1:]
        ]
        yield pa.record_batch([blocks, *arrays], sorted_batch.schema.names)


def build_block_layout(
    block: int, votes: Iterator[pa.RecordBatch], n_solvers: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's ratings in two layouts: chunks of whole customers, and chunks of movies that share a `solver`."""
    columns = _copy_to_column_buffers(votes)
    customer_ids, customer_codes = _factorize_in_place(columns.pop("customer_id"))
    movie_ids, movie_codes = _factorize_in_place(columns.pop("movie_id"))
    ratings = columns.pop("rating_value")
    chunk_offsets = np.arange(0, len(ratings), SHEET_VOTES)

    def build_chunk(indices: np.ndarray, solver: int | None = None) -> pa.RecordBatch:
        ids, entity_codes, partner_codes = (
            (customer_ids, customer_codes, movie_codes)
            if solver is None
            else (movie_ids, movie_codes, customer_codes)
        )
        unique_codes, counts = np.unique(entity_codes[indices], return_counts=True)
        counts = counts.astype(np.int32)
        return _build_record_batch(
            block,
            solver,
            ids=ids[unique_codes],
            counts=counts,
            partners=partner_codes[indices],
            ratings=ratings[indices],
        )

    starts = _start_offsets(np.bincount(customer_codes))
    index_chunks = _argsort_in_chunks(
        customer_codes,
        movie_codes,
        starts[np.searchsorted(starts, chunk_offsets, "right") - 1],
    )
    yield from map(build_chunk, index_chunks)

    movie_solvers = (
        (movie_ids.astype(np.uint64) * _HASH_MULTIPLIER >> 32) % n_solvers
    ).astype(np.int32)
    ranks = np.argsort(np.argsort(movie_solvers, stable=True)).astype(np.int32)
    index_chunks = _argsort_in_chunks(
        ranks[movie_codes],
        customer_codes,
        np.append(
            chunk_offsets, _start_offsets(np.bincount(movie_solvers[movie_codes]))
        ),
    )
    yield from (
        build_chunk(indices, movie_solvers[movie_codes[indices[0]]])
        for indices in index_chunks
    )


def giant_shares(
    sheets: pa.Table, known: pa.Table, regression: RidgeParams, giants: dict[int, int]
) -> pa.Table:
    """Compute a block's partial normal equations for skewed customers. `giants` maps their ids to their solvers."""
    (_, movie_weights), partials = (
        _unpack_weights(known, regression, of_giants=False),
        [],
    )
    for chunk in _get_customer_chunks(sheets):
        ids, counts, starts = (
            chunk["ids"],
            chunk["counts"],
            _start_offsets(chunk["counts"]),
        )
        for i in np.flatnonzero(np.isin(ids, list(giants))):
            customer_data = {
                name: chunk[name][starts[i] : starts[i] + counts[i]]
                for name in ("partners", "ratings")
            }
            customer_data |= {
                "solver": giants[ids[i]],
                "ids": ids[[i]],
                "counts": counts[[i]],
            }
            partials.append(
                _build_partial_equations(
                    chunk | customer_data, movie_weights, regression
                )
            )
    return pa.Table.from_batches(partials) if partials else pa.table({})


def solve_customers(
    sheets: pa.Table, known: pa.Table, regression: RidgeParams
) -> pa.Table:
    """Solve for the weights of a block's non-skewed customers.

    `known` must contain the packed weights of exactly the block's movies and skewed customers.
    """
    ids, customer_weights = _solve_customer_weights(sheets, known, regression)
    is_local = ~np.isin(ids, _unpack_weights(known, regression, of_giants=True)[0])
    return pa.table(
        [ids[is_local], *customer_weights[is_local].T], ["id", *regression.penalties]
    )


def movie_shares(
    sheets: pa.Table, known: pa.Table, regression: RidgeParams
) -> pa.Table:
    """Solve for a block's customer weights and return its partial normal equations for each movie."""
    _, customer_weights = _solve_customer_weights(sheets, known, regression)
    movie_chunks = (chunk for chunk in _rows(sheets) if chunk["solver"] is not None)
    return pa.Table.from_batches(
        _build_partial_equations(chunk, customer_weights, regression)
        for chunk in movie_chunks
    )


def solve_partial_equations(partials: pa.Table, regression: RidgeParams) -> pa.Table:
    """Sum a solver's partial equations across blocks; return each entity's weights and the `blocks` that need them."""
    ids = np.unique(_flatten_to_numpy(partials["ids"]))
    n_weights = len(regression.penalties)
    sums = np.zeros((len(ids), _packed_equation_size(n_weights)))
    routes = []
    for partial in sorted(_rows(partials), key=lambda partial: partial["block"]):
        indices = np.searchsorted(ids, partial["ids"])
        has_points = _should_send_points(partial["counts"], n_weights)
        sums[indices[~has_points]] += partial["sums"].reshape(-1, sums.shape[1])
        sums[indices[has_points]] += _build_normal_equations(
            partial["points"].reshape(n_weights, -1), partial["counts"][has_points]
        )
        routes.append(indices << 32 | partial["block"])
    # Deduplicate routes so that a movie spanning several chunks of a block is sent to that block only once.
    routes = np.unique(np.concatenate(routes))
    blocks = pa.ListArray.from_arrays(
        np.searchsorted(routes >> 32, np.arange(len(ids) + 1)), routes.astype(np.int32)
    )
    return pa.table(
        [ids, blocks, *_solve_ridge(sums, regression).T],
        ["id", "blocks", *regression.penalties],
    )


def _solve_customer_weights(
    sheets: pa.Table, known: pa.Table, regression: RidgeParams
) -> tuple[np.ndarray, np.ndarray]:
    (_, movie_weights), chunks = _unpack_weights(
        known, regression, of_giants=False
    ), _get_customer_chunks(sheets)
    equations = (
        _build_normal_equations(
            _build_regression_points(chunk, movie_weights, regression), chunk["counts"]
        )
        for chunk in chunks
    )
    ids = np.concatenate([chunk["ids"] for chunk in chunks])
    customer_weights = np.concatenate(
        [_solve_ridge(sums, regression) for sums in equations]
    )
    skewed_ids, skewed_weights = _unpack_weights(known, regression, of_giants=True)
    customer_weights[np.searchsorted(ids, skewed_ids)] = skewed_weights
    return ids, customer_weights


def _unpack_weights(
    known: pa.Table, regression: RidgeParams, of_giants: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ids and weights, sorted by id, for the skewed customers if `of_giants` and otherwise for the movies."""
    ids = _flatten_to_numpy(known["id"])
    order = np.argsort(ids)
    order = order[_flatten_to_numpy(known["is_giant"])[order] == of_giants]
    return ids[order], np.column_stack(
        [_flatten_to_numpy(known[name])[order] for name in regression.penalties]
    )


def _get_customer_chunks(sheets: pa.Table) -> list[dict[str, Any]]:
    return sorted(
        (chunk for chunk in _rows(sheets) if chunk["solver"] is None),
        key=lambda chunk: chunk["ids"][0],
    )


def _build_partial_equations(
    chunk: dict[str, Any], weights: np.ndarray, regression: RidgeParams
) -> pa.RecordBatch:
    """Build a chunk's partial normal equations: per-entity sums, or the raw points where those take less space."""
    counts = chunk["counts"]
    points = _build_regression_points(chunk, weights, regression)
    send_points = _should_send_points(counts, len(points))
    payload = {
        "sums": _build_normal_equations(points, counts)[~send_points].ravel(),
        "points": points[:, np.repeat(send_points, counts)].ravel(),
    }
    return _build_record_batch(
        chunk["block"], chunk["solver"], ids=chunk["ids"], counts=counts, **payload
    )


def _build_regression_points(
    chunk: dict[str, Any], weights: np.ndarray, regression: RidgeParams
) -> np.ndarray:
    points = np.ascontiguousarray(weights.take(chunk["partners"], axis=0).T)
    points[0] = chunk["ratings"].astype(np.float64) - regression.mean - points[0]
    return points


def _build_normal_equations(points: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build each entity's normal equations: the upper triangle of the Gram matrix, then the right-hand side."""
    features = [np.ones(points.shape[1]), *points[1:]]
    starts = _start_offsets(counts)
    terms = [
        *combinations_with_replacement(features, 2),
        *((feature, points[0]) for feature in features),
    ]
    return np.array(
        [np.add.reduceat(first * second, starts) for first, second in terms]
    ).T


def _solve_ridge(sums: np.ndarray, regression: RidgeParams) -> np.ndarray:
    n_weights = len(regression.penalties)
    upper = np.triu_indices(n_weights)
    factor_indices = np.arange(1, n_weights)
    gram = np.empty((len(sums), n_weights, n_weights))
    gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = sums[:, :-n_weights]
    gram[:, factor_indices, factor_indices] += regression.penalty_per_vote * sums[:, :1]
    gram += np.diag(list(regression.penalties.values()))
    return np.linalg.solve(gram, sums[:, -n_weights:, None])[:, :, 0]


def _packed_equation_size(size: int) -> int:
    return size * (size + 1) // 2 + size


def _should_send_points(counts: np.ndarray, size: int) -> np.ndarray:
    return counts < _packed_equation_size(size) / size


def _copy_to_column_buffers(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Copy packed values into one buffer per column, so that each can be freed as soon as it has been used."""
    buffers = defaultdict(bytearray)
    for batch in batches:
        for name in batch.drop_columns("block").column_names:
            values = _flatten_to_numpy(batch[name])
            buffers[name, values.dtype] += values.data
    return {
        name: np.frombuffer(buffer, dtype) for (name, dtype), buffer in buffers.items()
    }


def _factorize_in_place(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them. Sorts `values` in place.

    Equivalent to `np.unique(values, return_inverse=True)`, which needs several times more memory.
    """
    order = np.argsort(values)
    codes = np.empty(len(values), np.int32)
    values.sort()
    is_first = np.append(True, values[1:] != values[:-1])
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return values[is_first], codes


def _argsort_in_chunks(
    first: np.ndarray, second: np.ndarray, chunk_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices that sort by `first` and then `second`, in chunks starting at `chunk_offsets`."""
    yield from np.split(
        np.argsort(first.astype(np.int64) << 32 | second), np.unique(chunk_offsets)[1:]
    )


def _start_offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _flatten_to_numpy(arrays: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(arrays).to_numpy()


def _build_record_batch(
    block: int, solver: int | None, **arrays: np.ndarray
) -> pa.RecordBatch:
    keys = {
        "block": pa.array([block], pa.int32()),
        "solver": pa.array([solver], pa.int32()),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.record_batch(keys | list_columns)


def _rows(table: pa.Table) -> Iterator[dict[str, Any]]:
    for row in zip(*table.columns, strict=True):
        values = (
            np.asarray(cell.values) if isinstance(cell, pa.ListScalar) else cell.as_py()
            for cell in row
        )
        yield dict(zip(table.column_names, values, strict=True))
