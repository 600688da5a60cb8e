"""Algorithms on the bipartite customer-movie rating graph. `edges` must contain distinct pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from reelstar.operators.components import connected_components
from reelstar.operators.joins import FIELD_BYTES, lookup, checkpoint_with_size
from reelstar.operators.rating_matrix import RatingMatrix
from reelstar.operators.tables import union_with_labels
from reelstar.scratch import checkpoint, materialize, materialize_with_metrics

_OPPOSITE_KEY = {"customer_id": "movie_id", "movie_id": "customer_id"}


def find_components(edges: DataFrame) -> DataFrame:
    """Label each node with its connected component's id (the minimum movie id), customer count and movie count.

    Customers only serve to connect the movies they rated, so the algorithm runs on a movie-only graph in which
    each movie is linked to the minimum movie id of every customer who rated it.
    """
    edges = materialize(edges)
    anchors, anchor_bytes = checkpoint_with_size(
        edges.groupBy("customer_id").agg(F.min("movie_id").alias("anchor"))
    )
    movie_edges = lookup(edges, anchors, ["customer_id"], table_bytes=anchor_bytes)
    labels = connected_components(
        movie_edges.selectExpr("movie_id AS node_a", "anchor AS node_b")
    )

    movies = edges.selectExpr("movie_id AS node_id", "movie_id AS anchor").distinct()
    nodes = union_with_labels(
        "node_type", {"customer": anchors.toDF("node_id", "anchor"), "movie": movies}
    )
    labelled = lookup(nodes, labels.toDF("anchor", "label"), ["anchor"], "left")
    labelled = materialize(labelled.withColumn("label", coalesce("label", "anchor")))
    components = labelled.groupBy("label").agg(
        F.min("anchor").alias("component_id"),
        expr("count_if(node_type = 'customer') AS component_customers"),
        expr("count_if(node_type = 'movie') AS component_movies"),
    )
    return lookup(labelled, components, ["label"]).drop("label", "anchor")


def find_k_core(edges: DataFrame, min_links: int = 10) -> DataFrame:
    """Return the nodes of the k-core: the largest subgraph in which every node has at least `min_links` edges.

    Low-degree nodes are pruned until none remain, alternating between customers and movies. Each iteration
    shuffles only the edges of the pruned nodes, to decrement their neighbours' degrees. The edge table is
    rewritten whenever more than half of its edges have been pruned.
    """
    is_low_degree = col("core_links") < min_links
    metrics = {
        "weak": count_if(is_low_degree),
        "links": coalesce(F.sum("core_links"), lit(0)),
    }
    edges, nodes, totals = materialize(edges), {}, {}
    for key in _OPPOSITE_KEY:
        degrees = edges.groupBy(key).agg(
            count("*").alias("core_links"), count("*").alias("all_links")
        )
        nodes[key], totals[key] = materialize_with_metrics(degrees, **metrics)
    stored_edge_count = totals["movie_id"]["links"]

    while key := next((key for key in _OPPOSITE_KEY if totals[key]["weak"]), None):
        other_key = _OPPOSITE_KEY[key]
        pruned_nodes = nodes[key].where(is_low_degree).select(key)
        pruned_edges = lookup(
            edges,
            pruned_nodes,
            [key],
            "left_semi",
            2 * FIELD_BYTES * totals[key]["weak"],
        )
        nodes[key], totals[key]["weak"] = nodes[key].where(~is_low_degree), 0
        joined = lookup(
            nodes[other_key],
            pruned_edges.groupBy(other_key).agg(count("*").alias("lost")),
            [other_key],
            "left",
        )
        updated_degrees = joined.withColumn(
            "core_links", expr("core_links - coalesce(lost, 0)")
        ).drop("lost")
        nodes[other_key], totals[other_key] = materialize_with_metrics(
            updated_degrees, **metrics
        )
        if (
            totals[other_key]["weak"]
            and 2 * totals[other_key]["links"] < stored_edge_count
        ):
            for node_key, remaining_nodes in nodes.items():
                edges = lookup(
                    edges, remaining_nodes.select(node_key), [node_key], "left_semi"
                )
            edges = materialize(edges)
            stored_edge_count = totals[other_key]["links"]

    nodes_by_type = {
        key.removesuffix("_id"): core.withColumnRenamed(key, "node_id")
        for key, core in nodes.items()
    }
    return union_with_labels("node_type", nodes_by_type)


def movie_pagerank(
    votes: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each movie's PageRank `score` after exactly `steps` iterations, weighting edges by `rating_value`.

    The graph is bipartite, so the final movie scores depend on only one side per iteration, alternating between
    customers and movies. Computing just that side halves the work.
    """
    with RatingMatrix(votes) as matrix:
        node_count = max(
            1,
            matrix.movie_count + matrix.links.select("customer_id").distinct().count(),
        )
        initial_score = f"{1 / node_count!r}D"
        updated_score = f"{(1 - damping) / node_count!r}D + {damping!r}D * sum(score * rating_value / weight)"
        totals = [count("*").alias("links"), F.sum("rating_value").alias("weight")]
        init_aggs = [*totals, expr(f"{initial_score} AS score")]
        step_aggs = [*totals, expr(f"{updated_score} AS score")]

        if steps % 2:
            movies = checkpoint(
                matrix.per_movie(
                    matrix.links.groupBy("customer_id").agg(*init_aggs), *step_aggs
                )
            )
        else:
            movies = matrix.links.groupBy("movie_id").agg(*init_aggs)
        for _ in range(steps // 2):
            movies = checkpoint(
                matrix.per_movie(matrix.per_customer(movies, *step_aggs), *step_aggs)
            )
    return movies.selectExpr("movie_id", "links AS customers", "score")
