"""Small dense linear algebra kernels that the factor model runs inside tasks."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the tasks, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SCORED_PAIRS = 128 * 1024


def top_k_unseen_movies(customers: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Return each customer's top `k` movies by the dot product of their `vector` columns.

    Movies in `seen` or scoring below the threshold `bar` are excluded. Ties are broken by lowest movie id.
    Customers are scored in small batches to stay within the CPU cache.
    """
    movies = movies.sort_by("movie_id")
    movie_ids = movies["movie_id"].to_numpy()
    customer_vecs = _to_matrix(customers)
    movie_vecs = np.ascontiguousarray(_to_matrix(movies).T)
    thresholds = customers["bar"].fill_null(-np.inf).to_numpy() - 1e-9
    top_indices = np.zeros((len(customer_vecs), k), dtype=np.int64)
    scores = np.full((len(customer_vecs), k), -np.inf)

    seen = customers["seen"].combine_chunks()
    seen_ids = seen.flatten().to_numpy()
    in_movies = np.isin(seen_ids, movie_ids)
    seen_rows = np.repeat(
        np.arange(len(customer_vecs)), seen.value_lengths().fill_null(0).to_numpy()
    )[in_movies]
    seen_columns = np.searchsorted(movie_ids, seen_ids[in_movies])

    batch_size = max(1, MAX_SCORED_PAIRS // len(movie_ids))
    for start in range(0, len(customer_vecs), batch_size):
        batch = slice(start, start + batch_size)
        seen_slice = slice(*np.searchsorted(seen_rows, [start, start + batch_size]))
        batch_scores = np.einsum("cf,fm->cm", customer_vecs[batch], movie_vecs)
        rows = np.arange(len(batch_scores))
        batch_scores[seen_rows[seen_slice] - start, seen_columns[seen_slice]] = -np.inf
        for rank in range(k):
            best_columns = batch_scores.argmax(axis=1)
            top_indices[batch, rank], scores[batch, rank] = (
                best_columns,
                batch_scores[rows, best_columns],
            )
            if (scores[batch, rank] < thresholds[batch]).all():
                break
            batch_scores[rows, best_columns] = -np.inf

    valid = np.isfinite(scores) & (scores >= thresholds[:, None])
    customer_ids = np.repeat(customers["customer_id"].to_numpy(), valid.sum(axis=1))
    return pa.table(
        {
            "customer_id": customer_ids,
            "movie_id": movie_ids[top_indices[valid]],
            "score": scores[valid],
        }
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
