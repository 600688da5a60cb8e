import random
from collections import Counter, defaultdict

import pytest

from reelstar.analytics import graph
from reelstar.operators import joins
from reelstar.operators.tables import create_literal_df
from reelstar.queries import relations
from tests.support import (
    RATING_SCHEMA,
    assert_same_rows,
    counting_rows,
    collect_sorted_rows,
    select,
)


def build_adjacency(votes):
    adjacency = defaultdict(dict)
    for customer, movie, rating in votes:
        adjacency["customer", customer]["movie", movie] = adjacency["movie", movie][
            "customer", customer
        ] = rating
    return adjacency


def expected_components(votes):
    adjacency, rows = build_adjacency(votes), []
    unvisited = set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited & adjacency[node].keys()
            unvisited -= new_neighbours
            component.extend(new_neighbours)
        node_counts = Counter(node_type for node_type, _ in component)
        min_movie_id = min(
            node_id for node_type, node_id in component if node_type == "movie"
        )
        rows += [
            (*node, min_movie_id, node_counts["customer"], node_counts["movie"])
            for node in component
        ]
    return rows


def expected_core(votes, min_links=10):
    adjacency = build_adjacency(votes)
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(core & adjacency[node].keys()) < min_links
    }:
        core -= low_degree_nodes
    return [
        (*node, len(core & adjacency[node].keys()), len(adjacency[node]))
        for node in core
    ]


def expected_pagerank(votes, steps=20):
    adjacency = build_adjacency(votes)
    weighted_degree = {node: sum(adjacency[node].values()) for node in adjacency}
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(steps):
        contributions = {
            node: sum(
                scores[n] * w / weighted_degree[n] for n, w in adjacency[node].items()
            )
            for node in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * contributions[node]
            for node in adjacency
        }
    return [
        (node[1], len(adjacency[node]), scores[node])
        for node in adjacency
        if node[0] == "movie"
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize(
    "query, expected",
    [
        (relations.rating_graph_components, expected_components),
        (relations.dense_rating_core, expected_core),
        (relations.movie_pagerank, expected_pagerank),
    ],
)
def test_graph_query_matches_brute_force(request, spark, data, query, expected):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        collect_sorted_rows(query(spark, data_dir)),
        expected(select(data_dir, "SELECT * FROM votes")),
    )


def test_components_span_long_chains_and_distinguish_customer_and_movie_ids(
    unbroadcast_spark,
):
    chain = [
        (customer, customer + offset, 3) for customer in range(400) for offset in (0, 1)
    ]
    votes = [*chain, (400, 1000, 3), (1000, 2000, 3), (1001, 2000, 3), (1001, -7, 3)]
    components_df = graph.find_components(
        create_literal_df(unbroadcast_spark, votes, RATING_SCHEMA)
    )
    assert_same_rows(collect_sorted_rows(components_df), expected_components(votes))


def test_very_long_chain_forms_single_component(spark):
    chain_df = spark.range(100_000).selectExpr(
        "id AS customer_id", "explode(array(id, id + 1)) AS movie_id"
    )
    components_df = (
        graph.find_components(chain_df).drop("node_type", "node_id").distinct()
    )
    assert collect_sorted_rows(components_df) == [(0, 100_000, 100_001)]


def test_k_core_iteratively_prunes_dangling_chain(unbroadcast_spark):
    cycle = [
        (customer, (customer + offset) % 5, 3)
        for customer in range(5)
        for offset in (0, 1)
    ]
    chain = [
        (customer, customer - offset, 3)
        for customer in range(5, 11)
        for offset in (0, 1)
    ]
    actual = collect_sorted_rows(
        graph.find_k_core(
            create_literal_df(unbroadcast_spark, cycle + chain, RATING_SCHEMA),
            min_links=2,
        )
    )
    assert len(actual) == 10
    assert_same_rows(actual, expected_core(cycle + chain, 2))


def test_later_k_core_iterations_shuffle_only_removed_edges(spark):
    base_votes = [
        (customer, movie, 3)
        for customer in range(-1000, 0)
        for movie in (customer, customer // 2, customer ^ 1)
    ]

    def count_shuffled_rows(chain_length):
        votes = base_votes + [
            (customer, customer - offset, 3)
            for customer in range(chain_length)
            for offset in (0, 1)
        ]
        with counting_rows(spark) as metrics:
            actual = collect_sorted_rows(
                graph.find_k_core(
                    create_literal_df(spark, sorted(set(votes)), RATING_SCHEMA),
                    min_links=2,
                )
            )
        assert_same_rows(actual, expected_core(votes, 2))
        return metrics["shuffled"]

    assert 0 < count_shuffled_rows(5) - count_shuffled_rows(1) < 100


def test_pagerank_handles_skewed_movie_and_customer_keys(
    unbroadcast_spark, monkeypatch
):
    monkeypatch.setattr(joins, "SHARD_ROWS", 300)
    rng = random.Random(0)
    pairs = {
        pair for n in range(2000) for pair in [(0, n), (n, 0), (n, rng.randrange(2000))]
    }
    votes = [(*pair, rng.randint(1, 5)) for pair in sorted(pairs)]
    pagerank_df = graph.movie_pagerank(
        create_literal_df(unbroadcast_spark, votes, RATING_SCHEMA), steps=5
    )
    assert_same_rows(collect_sorted_rows(pagerank_df), expected_pagerank(votes, 5))
