"""Similarity and graph analysis of the movies and customers in the staged ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelstar.analytics import graph, similarity
from reelstar.plans.staging import latest_ratings, get_rated_pairs
from reelstar.sources.dataset import Dataset


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie, based on ratings from customers who rated both."""
    return similarity.similar_movies(
        latest_ratings(Dataset(spark, data_dir).staged_ratings)
    )


def also_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between liked movies, with support, confidence and lift."""
    return similarity.mine_association_rules(
        latest_ratings(Dataset(spark, data_dir).staged_ratings)
    )


def recommend_from_co_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated movies per customer, from those most often liked together with their favourites."""
    return similarity.recommend_from_co_likes(
        latest_ratings(Dataset(spark, data_dir).staged_ratings)
    )


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers who rated nearly the same movies, such as secondary or duplicate accounts."""
    return similarity.similar_customers(
        get_rated_pairs(Dataset(spark, data_dir).staged_ratings)
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the customer-movie graph."""
    return graph.find_components(
        get_rated_pairs(Dataset(spark, data_dir).staged_ratings)
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core of the customer-movie graph, in which every vertex has at least ten neighbours."""
    return graph.find_k_core(get_rated_pairs(Dataset(spark, data_dir).staged_ratings))


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by PageRank on the customer-movie graph, with edges weighted by rating."""
    return graph.movie_pagerank(latest_ratings(Dataset(spark, data_dir).staged_ratings))
