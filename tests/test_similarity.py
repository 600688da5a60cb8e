import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from reelstar.analytics import similarity
from reelstar.analytics.similarity import (
    minhash_bands,
    recommend_from_co_likes,
    similar_customers,
    similar_movies,
)
from reelstar.operators import cooccurrence, tile_products
from reelstar.operators.cooccurrence import count_cooccurrences
from reelstar.operators.prefix_filter import PrefixFilter
from reelstar.operators.tables import create_literal_df
from reelstar.queries.relations import approx_similar_customers
from tests.support import (
    RATING_SCHEMA,
    counting_rows,
    physical_plan,
    collect_sorted_rows,
    select,
)


def brute_force_pair_stats(entries, min_shared):
    """Return the count and value sums for pairs sharing at least `min_shared` groups, lower member ID first."""
    groups = defaultdict(list)
    sums = defaultdict(lambda: np.zeros(6, dtype=int))
    for group, member, value in sorted(entries):
        groups[group].append((member, value))
    for members in groups.values():
        for (member_a, a), (member_b, b) in combinations(members, 2):
            sums[member_a, member_b] += (1, a, b, a * a, b * b, a * b)
    return sorted(
        (*pair, *totals.tolist())
        for pair, totals in sums.items()
        if totals[0] >= min_shared
    )


def normalize_pair_order(pairs):
    return sorted(
        pair if pair[0] < pair[1] else tuple(pair[i] for i in (1, 0, 2, 4, 3, 6, 5, 7))
        for pair in pairs
    )


@settings(deadline=None, database=None)
@given(
    cells=st.dictionaries(
        st.tuples(st.integers(-3, 4), st.integers(-4, 6)), st.integers(1, 5), min_size=1
    ),
    on_diagonal=st.booleans(),
    min_shared=st.integers(1, 3),
    strip_products=st.sampled_from([1, 5, 1000]),
)
def test_multiply_tile_matches_brute_force(
    cells, on_diagonal, min_shared, strip_products
):
    entries = [(group, member, value) for (group, member), value in cells.items()]
    baskets = defaultdict(list)
    for group, member, value in sorted(entries, key=lambda entry: entry[1]):
        baskets[group, on_diagonal or member % 2 == 0].append(
            {"member": member, "value": value}
        )
    rows = [
        {"group": group, "is_row": is_row, "basket": basket}
        for (group, is_row), basket in baskets.items()
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tile_products, "STRIP_PRODUCTS", strip_products)
        batches = list(
            tile_products.multiply_tile(
                pa.Table.from_pylist(rows), on_diagonal, min_shared
            )
        )
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    expected = [
        pair
        for pair in brute_force_pair_stats(entries, min_shared)
        if on_diagonal or (pair[0] + pair[1]) % 2
    ]
    assert normalize_pair_order(actual) == expected


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MIN_BLOCK_MEMBERS": 20, "TASK_ENTRIES": 300},
        {
            "GIANT_PASS_PRODUCTS": 2500,
            "PRODUCTS_PER_SHUFFLED_PAIR": 1,
            "TASK_ENTRIES": 700,
        },
    ],
    ids=["plain", "sharded", "giants"],
)
def test_cooccurrences_match_brute_force_under_skew(
    unbroadcast_spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(cooccurrence, name, limit)
    rng = random.Random(0)
    cells = {
        (group, int(rng.expovariate(0.05))) for group in range(200) for _ in range(4)
    }
    cells |= {(group, 2**62) for group in range(200)} | {
        (large_group, m) for large_group in (-1, -2) for m in range(150)
    }
    entries = [(*cell, rng.randint(1, 5)) for cell in sorted(cells)]
    ratings_df = create_literal_df(
        unbroadcast_spark, entries, "customer bigint, movie bigint, stars tinyint"
    )
    large_groups_spy = Mock(wraps=cooccurrence._add_giants)
    monkeypatch.setattr(cooccurrence, "_add_giants", large_groups_spy)
    actual_df = count_cooccurrences(ratings_df, "customer", "movie", 3, "stars")
    assert normalize_pair_order(
        collect_sorted_rows(actual_df)
    ) == brute_force_pair_stats(entries, 3)
    assert large_groups_spy.called == ("GIANT_PASS_PRODUCTS" in limits)
    has_pair_aggregation = "sum(shared" in physical_plan(actual_df)
    assert has_pair_aggregation == bool(limits)


def top_k_neighbors(weights, k):
    """Return (row, rank, column) for each row's top k positive weights, after zeroing the diagonal in place."""
    np.fill_diagonal(weights, 0)
    top_columns = np.argsort(-weights, kind="stable")[:, :k]
    return [
        (row, rank + 1, column)
        for (row, rank), column in np.ndenumerate(top_columns)
        if weights[row, column] > 0
    ]


@pytest.mark.parametrize("customers", [2, 5, 20])
def test_long_shared_histories_give_exact_top_k_without_shuffling_all_pairs(
    spark, customers
):
    num_movies = 4000
    rating_matrix = np.random.default_rng(customers).integers(
        4, 6, (customers, num_movies)
    )
    dense_ratings = [
        (customer, movie, int(value))
        for (customer, movie), value in np.ndenumerate(rating_matrix)
    ]
    ratings_df = create_literal_df(
        spark,
        [*dense_ratings, (-1, 3000, 5), (-1, 3500, 5), (-2, 3000, 5)],
        RATING_SCHEMA,
    )
    with counting_rows(spark) as metrics:
        recommendations = collect_sorted_rows(recommend_from_co_likes(ratings_df))
        neighbors = [
            row[:3]
            for row in collect_sorted_rows(
                similar_movies(ratings_df.where("customer_id >= 0"))
            )
        ]
    assert 0 < metrics["shuffled"] < num_movies**2 / 10

    assert [row[2] for row in recommendations] == [3500, 0, 1, 2, 3] + [0, 1, 2, 3, 4]
    assert [row[3] for row in recommendations] == [customers + 1] + [customers] * 4 + [
        2 * customers
    ] * 5
    assert neighbors == (
        top_k_neighbors(np.corrcoef(rating_matrix.T).round(9), 10)
        if customers >= 10
        else []
    )


def test_top_k_avoids_quadratic_work_when_two_customers_like_all_movies(spark):
    full_catalogue_df = spark.range(400_000).selectExpr(
        "id % 2 AS customer", "id div 2 AS movie"
    )
    assert (
        count_cooccurrences(full_catalogue_df, "customer", "movie", 2, top=1).count()
        == 2 * 200_000 - 3
    )


@pytest.mark.parametrize("min_jaccard", [0.05, 0.4, 0.6, 0.9, 1])
def test_minhash_bands_give_high_recall_at_threshold(min_jaccard):
    num_bands, rows_per_band = minhash_bands(min_jaccard)
    matching_bands = np.random.default_rng(0).binomial(
        num_bands, min_jaccard**rows_per_band, 100_000
    )
    assert np.mean(matching_bands >= 2) > 0.98


def test_finds_similar_customers_at_low_threshold(spark):
    pairs = [
        (n, 100 * (n // 2) + 9 * (n % 2) + movie)
        for n in range(200)
        for movie in range(21)
    ]
    actual_df = similar_customers(
        create_literal_df(spark, pairs, "customer_id bigint, movie_id bigint"),
        min_jaccard=0.4,
    )
    assert actual_df.where("jaccard = 0.4").count() >= 95


def test_cooccurrences_avoid_quadratic_work_when_one_customer_rates_all_movies(spark):
    full_catalogue_df = spark.range(1_000_000).selectExpr(
        "-1L AS customer", "id AS movie"
    )
    two_movie_histories_df = spark.range(1_000_000).selectExpr(
        "id div 2 AS customer", "id AS movie"
    )
    actual_df = count_cooccurrences(
        full_catalogue_df.union(two_movie_histories_df), "customer", "movie", 2
    )
    assert collect_sorted_rows(
        actual_df.groupBy(expr("member_a ^ member_b"), "shared").count()
    ) == [(1, 2, 500_000)]


def assert_finds_similar_customers(actual, pairs):
    histories = defaultdict(set)
    for customer, movie in sorted(pairs):
        histories[customer].add(movie)
    eligible_customers = [
        customer for customer, movies in histories.items() if len(movies) >= 20
    ]
    overlaps = (
        (a, b, len(histories[a] & histories[b]), len(histories[a] | histories[b]))
        for a, b in combinations(eligible_customers, 2)
    )
    expected = {
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if 5 * intersection >= 3 * union
    }
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.9 * len(expected)


def test_finds_similar_customers_exactly_at_threshold(spark):
    pairs = []
    for group in range(100):
        movies = range(1000 * group, 1000 * group + 26)
        # Jaccard similarity to the first customer: exactly 0.6, just below, and high but with too few movies.
        histories = [movies[:20], movies[5:25], movies[6:26], movies[:19]]
        pairs += [
            (2**40 * i + group, movie)
            for i, history in enumerate(histories)
            for movie in history
        ]
    actual = collect_sorted_rows(
        similar_customers(
            create_literal_df(spark, pairs, "customer_id bigint, movie_id bigint")
        )
    )
    assert_finds_similar_customers(actual, pairs)
    assert sum(jaccard == 0.6 for *_, jaccard in actual) >= 95


def test_pairs_customers_with_duplicate_and_near_duplicate_histories(unbroadcast_spark):
    movies_by_group = {
        range(0, 90, 3): range(20),
        range(1, 12, 3): range(1, 21),
        range(2, 3): range(22),
    }
    pairs = [
        (customer, movie)
        for group, movies in movies_by_group.items()
        for customer in group
        for movie in movies
    ]
    ratings_df = create_literal_df(
        unbroadcast_spark, pairs, "customer_id bigint, movie_id bigint"
    )
    actual = collect_sorted_rows(similar_customers(ratings_df))
    assert_finds_similar_customers(actual, pairs)
    assert len(actual) == 35 * 34 / 2


@pytest.mark.parametrize("tenths", [2, 6])
def test_prefix_filter_candidates_include_every_similar_pair_once(spark, tenths):
    rng = random.Random(tenths)
    sets = [
        {int(rng.expovariate(0.2)) for _ in range(rng.randint(1, 25))}
        for _ in range(150)
    ]
    rows = [
        (member, element, len(elements))
        for member, elements in enumerate(sets)
        for element in elements
    ]
    prefix_filter = PrefixFilter(
        create_literal_df(spark, rows, "member bigint, element bigint, size bigint"),
        tenths / 10,
    )
    candidates = [tuple(sorted(pair)) for pair in prefix_filter.candidates().collect()]
    pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 10 * len(sets[a] & sets[b]) >= tenths * len(sets[a] | sets[b])
    }
    assert (
        similar_pairs
        and similar_pairs <= set(candidates)
        and len(candidates) == len(set(candidates)) < len(pairs)
    )


def test_popular_movies_do_not_inflate_candidates_or_reduce_recall(spark, monkeypatch):
    num_customers = 6000
    popular_movies = range(-15, 0)
    histories = {
        n: [*popular_movies, *range(10 * n, 10 * n + 7)] for n in range(num_customers)
    }
    # Add near-duplicate customers exactly at the Jaccard threshold, and one similar to all the original customers.
    histories |= {
        num_customers + n: [*histories[n][:18], *range(-10 * n - 28, -10 * n - 20)]
        for n in range(50)
    }
    histories[-1] = popular_movies
    ratings_df = create_literal_df(
        spark,
        [(n, m) for n in histories for m in histories[n]],
        "customer_id bigint, movie_id bigint",
    )
    join_spy = Mock(wraps=similarity.expanding_join)
    monkeypatch.setattr(similarity, "expanding_join", join_spy)
    actual = collect_sorted_rows(similar_customers(ratings_df, min_movies=15))
    assert actual == [(-1, n, 15, 15 / 22) for n in range(num_customers)] + [
        (n, num_customers + n, 18, 0.6) for n in range(50)
    ]
    assert join_spy.call_args.args[0].count() < 2 * num_customers


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_similar_customers_query(request, spark, data):
    data_dir = request.getfixturevalue(data)
    pairs = select(data_dir, "SELECT customer_id, movie_id FROM votes")
    assert_finds_similar_customers(
        collect_sorted_rows(approx_similar_customers(spark, data_dir)), pairs
    )
