"""Additive baseline model: rating = global mean + movie effect + customer effect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reelstar.operators.rating_matrix import RatingMatrix
from reelstar.operators.tables import union_with_labels
from reelstar.schema import MAX_RATING, MIN_RATING
from reelstar.scratch import checkpoint


def overall_mean(ratings: DataFrame) -> float:
    """Return the mean `rating_value`, or the midpoint of the rating scale if there are no ratings."""
    return ratings.agg(avg("rating_value")).first()[0] or (MIN_RATING + MAX_RATING) / 2


def fit_baseline_effects(
    ratings: DataFrame,
    n_iterations: int = 10,
    movie_penalty: int = 25,
    customer_penalty: int = 10,
) -> DataFrame:
    """Fit movie and customer effects (biases), and return each one plus the global mean as `adjusted_mean`.

    Each iteration refits the movie effects and then the customer effects. A regularization penalty acts as that
    many extra ratings with zero residual, shrinking effects based on few ratings toward zero.
    """
    with RatingMatrix(ratings) as matrix:
        mean = overall_mean(matrix.links)

        def build_effect_aggs(penalty: int) -> list[Column]:
            effect = F.sum(col("rating_value") - mean - col("effect")) / (
                count("*") + penalty
            )
            return [count("*").alias("ratings"), effect.alias("effect")]

        movie_aggs = build_effect_aggs(movie_penalty)
        customer_aggs = build_effect_aggs(customer_penalty)
        movies = (
            matrix.links.withColumn("effect", lit(0.0))
            .groupBy("movie_id")
            .agg(*movie_aggs)
        )
        for _ in range(n_iterations - 1):
            movies = checkpoint(
                matrix.per_movie(
                    matrix.per_customer(movies, *customer_aggs), *movie_aggs
                )
            )
        customers = checkpoint(matrix.per_customer(movies, *customer_aggs))

    columns = ("subject_id", "ratings", "effect")
    effects = union_with_labels(
        "subject",
        {"customer": customers.toDF(*columns), "movie": movies.toDF(*columns)},
    )
    return effects.select(
        "subject",
        "subject_id",
        "ratings",
        (col("effect") + mean).alias("adjusted_mean"),
    )
