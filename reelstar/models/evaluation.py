"""Holdout evaluation on probe pairs, and baseline predictors to compare models against."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
)

from reelstar.operators.joins import lookup
from reelstar.operators.tables import union_all
from reelstar.scratch import checkpoint_with_metrics, materialize

# Two features are treated as collinear when their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12

_PAIR_KEY = ["customer_id", "movie_id"]


class Split(NamedTuple):
    training: DataFrame
    held_out: DataFrame


def split_holdout(ratings: DataFrame, probe_pairs: DataFrame) -> Split:
    """Hold out the ratings that match the deduplicated probe pairs. Pairs without a rating are ignored."""
    probes = probe_pairs.select(*_PAIR_KEY).distinct().withColumn("is_probe", lit(True))
    # Force a sort-merge join: the probe set grows with the ratings, but compresses so well that Spark would broadcast it.
    flagged = materialize(ratings.join(probes.hint("merge"), _PAIR_KEY, "left"))
    return Split(
        flagged.where("is_probe IS NULL").drop("is_probe"),
        flagged.where("is_probe").drop("is_probe"),
    )


def rmse(prediction: Column) -> Column:
    """Return the root mean squared error of `prediction` against `rating_value`."""
    return sqrt(avg(F.pow(prediction - col("rating_value"), 2)))


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of `pairs` and the `rmse` of their `predicted_rating`."""
    return predictions.agg(
        count("*").alias("pairs"), rmse(col("predicted_rating")).alias("rmse")
    )


def recommendation_quality(recs: DataFrame, held_out_likes: DataFrame) -> DataFrame:
    """Evaluate the ranked recommendations `recs` over all customers with at least one held-out like.

    Returns one row with the number of those `customers`, how many were `served` a recommendation, the total
    `hits`, the mean recall and the mean reciprocal rank.
    """
    combined = union_all(
        [
            recs.select(*_PAIR_KEY, "place"),
            held_out_likes.selectExpr(*_PAIR_KEY, "true AS liked"),
        ]
    )
    pairs = combined.groupBy(*_PAIR_KEY).agg(
        F.min("place").alias("place"), bool_or("liked").alias("liked")
    )
    customer_metrics = pairs.groupBy("customer_id").agg(
        count("liked").alias("likes"),
        count("place").alias("suggested"),
        expr("count(IF(liked, place, NULL)) AS hits"),
        expr("min(IF(liked, place, NULL)) AS first_hit"),
    )
    return customer_metrics.where("likes > 0").selectExpr(
        "count(*) AS customers",
        "count_if(suggested > 0) AS served",
        "coalesce(sum(hits), 0) AS hits",
        "avg(hits / likes) AS mean_recall",
        "avg(coalesce(1 / first_hit, 0)) AS mean_reciprocal_rank",
    )


def baseline_errors(split: Split) -> DataFrame:
    """Return the holdout RMSE of predicting the global, per-movie or per-customer training mean.

    `fallbacks` counts the ratings whose movie or customer is absent from training, where the global mean is used.
    """
    scores = [
        struct(
            lit(predictor).alias("predictor"),
            count("*").alias("pairs"),
            count_if(isnull(predictor) & (predictor != "global_mean")).alias(
                "fallbacks"
            ),
            rmse(coalesce(predictor, "global_mean")).alias("rmse"),
        )
        for predictor in ("global_mean", "movie_mean", "customer_mean")
    ]
    return (
        _with_training_means(split)
        .agg(array(*scores).alias("scores"))
        .select(inline("scores"))
    )


def linear_blend(split: Split) -> DataFrame:
    """Fit a least-squares blend of the movie and customer means to the held-out ratings.

    Returns one row. All columns except `pairs` are null if the solution is not unique.
    """
    features = _with_training_means(split).selectExpr(
        "coalesce(movie_mean, global_mean) AS movie",
        "coalesce(customer_mean, global_mean) AS customer",
        "rating_value",
    )
    covariances = [
        covar_pop(col_a, col_b)
        for col_a in features.columns[:2]
        for col_b in features.columns
    ]
    features, moments = checkpoint_with_metrics(
        features,
        both_vary=expr("min(movie) < max(movie) AND min(customer) < max(customer)"),
        means=array(*(avg(name) for name in features.columns)),
        covariances=array(*covariances),
    )
    intercept, movie_weight, customer_weight = (
        lit(value).cast("double") for value in _solve_least_squares(**moments)
    )
    return features.agg(
        count("*").alias("pairs"),
        intercept.alias("intercept"),
        movie_weight.alias("movie_weight"),
        customer_weight.alias("customer_weight"),
        rmse(
            intercept + movie_weight * col("movie") + customer_weight * col("customer")
        ).alias("rmse"),
    )


def _solve_least_squares(
    both_vary: bool | None, means: list[float], covariances: list[float]
) -> list[float | None]:
    """Solve for the intercept and two weights, given the moments of two features followed by the target."""
    if not both_vary:
        return [None] * 3
    cov_matrix = np.reshape(covariances, (2, 3))
    feature_cov = cov_matrix[:, :2]
    target_cov = cov_matrix[:, 2]
    if (
        np.linalg.det(feature_cov)
        <= COLLINEARITY_TOLERANCE * feature_cov.diagonal().prod()
    ):
        return [None] * 3
    weights = np.linalg.solve(feature_cov, target_cov)
    return [float(means[2] - weights @ means[:2]), *weights.tolist()]


def _with_training_means(split: Split) -> DataFrame:
    df = split.held_out
    for key, name in (("movie_id", "movie_mean"), ("customer_id", "customer_mean")):
        df = lookup(
            df,
            split.training.groupBy(key).agg(avg("rating_value").alias(name)),
            [key],
            "left",
        )
    return df.withColumn(
        "global_mean", split.training.agg(avg("rating_value")).scalar()
    )
