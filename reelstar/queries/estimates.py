"""Approximate aggregations using sketches."""

from pyspark.sql import DataFrame, SparkSession

from reelstar.analytics import sketches
from reelstar.plans import staging
from reelstar.plans.star import filter_valid_date_keys
from reelstar.scratch import scratch_path, write_and_read
from reelstar.sources.dataset import Dataset


def approx_calendar_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers and rated movies by month, quarter, year and overall from stored monthly sketches."""
    monthly_sketches = sketches.monthly_audience_sketches(
        staging.get_valid_rows(Dataset(spark, data_dir).staged_ratings)
    )
    return sketches.audience_from_sketches(
        write_and_read(monthly_sketches, scratch_path(spark, "sketches"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of years."""
    return sketches.audience_overlap(
        filter_valid_date_keys(Dataset(spark, data_dir).stored_ratings)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count per customer and per movie."""
    return sketches.activity_quantiles(Dataset(spark, data_dir).stored_ratings)


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter movies in staging, using memory independent of the catalogue size."""
    return sketches.find_heavy_hitter_movies(Dataset(spark, data_dir).staged_ratings)
