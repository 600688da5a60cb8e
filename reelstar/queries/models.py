"""Rating models: training, evaluation on the probe set, recommendations and customer segmentation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, when

from reelstar.analytics import similarity
from reelstar.models import effects, evaluation, factors, segments
from reelstar.models.recommend import recommend
from reelstar.operators.tables import union_with_labels
from reelstar.plans.staging import latest_ratings
from reelstar.plans.star import build_customer_dimension
from reelstar.scratch import materialize, output_path, write_and_read
from reelstar.sources.block_files import (
    parse_probe_entries,
    parse_qualifying_entries,
    write_prediction_files,
)
from reelstar.sources.dataset import Dataset

PREDICTION_DECIMALS = 4

log = logging.getLogger(__name__)


def movie_and_customer_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate movie and customer rating biases, each controlling for the other."""
    return effects.fit_baseline_effects(
        latest_ratings(Dataset(spark, data_dir).staged_ratings)
    )


def probe_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of simple mean predictors on the probe set, as a baseline for other models."""
    return evaluation.baseline_errors(_probe_split(Dataset(spark, data_dir)))


def probe_linear_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the best linear blend of the movie-mean and customer-mean predictors on the probe set."""
    return evaluation.linear_blend(_probe_split(Dataset(spark, data_dir)))


def probe_factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the latent factor model and predict the held-out probe ratings. Writes the error as a one-row table."""
    training, holdout = _probe_split(Dataset(spark, data_dir))
    predictions = materialize(factors.fit(training).predict(holdout))
    metrics = write_and_read(
        evaluation.prediction_error(predictions),
        output_path(spark, "probe_error", output),
    )
    log.info(
        "Root mean squared error of the taste model on the probe ratings: %s",
        metrics.first().rmse,
    )
    return predictions.selectExpr(
        "movie_id",
        "customer_id",
        "int(rating_value) AS actual_rating",
        "predicted_rating",
    )


def probe_recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare personalized recommendations with a popularity baseline on the held-out likes."""
    training, holdout = _probe_split(Dataset(spark, data_dir))
    likes = holdout.where(similarity.LIKED_CONDITION)
    eval_customers = materialize(build_customer_dimension(likes))
    recommendations = {
        "popular": similarity.recommend_most_liked(training, eval_customers),
        "co_likes": similarity.recommend_from_co_likes(
            training, customers=eval_customers
        ),
    }
    metrics = {
        name: evaluation.recommendation_quality(df, likes)
        for name, df in recommendations.items()
    }
    return union_with_labels("recommender", metrics)


def tune_rating_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune rank and regularization by their error on the probe set, and save the best model."""
    return factors.tune_hyperparameters(
        _probe_split(Dataset(spark, data_dir)), output_path(spark, "model", output)
    )


def qualifying_prediction_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict every qualifying entry and write the prediction files, preserving the input order."""
    dataset = Dataset(spark, data_dir)
    scored = factors.fit(latest_ratings(dataset.staged_ratings)).predict(
        parse_qualifying_entries(dataset.qualifying_lines)
    )
    rounded_prediction = when(
        isnotnull("customer_id"), F.round("predicted_rating", PREDICTION_DECIMALS)
    )
    predictions = materialize(scored.withColumn("predicted_rating", rounded_prediction))
    write_prediction_files(predictions, output_path(spark, "predictions", output))
    return predictions


def recommend_from_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each staged customer's top ten unrated catalogue movies, ranked by the latent factor model."""
    dataset = Dataset(spark, data_dir)
    ratings = materialize(latest_ratings(dataset.staged_ratings))
    return recommend(
        factors.fit(ratings),
        build_customer_dimension(dataset.staged_ratings),
        dataset.stored_movies,
        ratings,
    )


def customer_rating_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequent raters into five segments by their rating distribution."""
    return segments.cluster_customers_by_ratings(
        Dataset(spark, data_dir).stored_ratings
    )


def _probe_split(data: Dataset) -> evaluation.Split:
    return evaluation.split_holdout(
        latest_ratings(data.staged_ratings), parse_probe_entries(data.probe_lines)
    )
