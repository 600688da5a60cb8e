"""Streaming queries, backfilled by replaying the archived deliveries with a restart between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from reelstar.functions.dates import parse_date
from reelstar.operators.tables import union_with_labels
from reelstar.schema import DIM_FECHA, DIM_USUARIO, FACT_RATING
from reelstar.scratch import scratch_path
from reelstar.sources.dataset import Dataset
from reelstar.streaming import activity, ingest
from reelstar.streaming.changelog import read_current
from reelstar.streaming.replay import replay_deliveries, replay_files
from reelstar.streaming.runner import StreamJob
from reelstar.warehouse.versions import Snapshot


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files as they arrive and return staged record counts per file and movie."""
    lines = Dataset(spark, data_dir).rating_lines
    staged = ingest.read_records(
        replay_files(lines, ingest.rating_files_job, scratch_path(spark, "stream"))
    )
    return staged.groupBy(
        col("file_name").cast("bigint").alias("file_no"), "movie_id"
    ).agg(
        count("*").alias("record_count"),
        count_distinct("customer_id").alias("customers"),
        count(parse_date("rating_date")).alias("valid_dates"),
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from the stream using the batch load's rules and return the final table."""
    return read_current(
        _replay(spark, data_dir, ingest.fact_load_job), FACT_RATING.name
    )


def stream_dimension_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the customer and date dimensions from the stream and return each member's first delivery date."""
    snapshot = _replay(spark, data_dir, ingest.dimension_upkeep_job)
    members = {
        table.name: read_current(snapshot, table.name).selectExpr(
            f"{table.key[0]} AS member_key", "first_delivered_on"
        )
        for table in (DIM_USUARIO, DIM_FECHA)
    }
    return union_with_labels("table_name", members)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed ratings per day, finalizing each day after 30 days and counting late data separately."""
    return (
        _replay(spark, data_dir, activity.daily_activity_job)
        .read(activity.DAILY_ACTIVITY)
        .drop("on_time_sum")
    )


def stream_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's ten highest-rated catalog movies with at least 20 ratings."""
    movies = Dataset(spark, data_dir).stored_movies.select("movie_id", "title")
    return _replay(
        spark, data_dir, lambda staged: activity.top_movies_job(staged, movies)
    ).read(activity.TOP_MOVIES)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated movies in each four-week sliding window of the stream."""
    return _replay(spark, data_dir, activity.trending_movies_job).read(
        activity.TRENDING_MOVIES
    )


def stream_customer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's streamed ratings using a 30-day inactivity gap."""
    return read_current(
        _replay(spark, data_dir, activity.customer_spells_job), activity.SPELLS
    )


def _replay(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame], StreamJob]
) -> Snapshot:
    return replay_deliveries(
        Dataset(spark, data_dir).staged_ratings, job, scratch_path(spark, "stream")
    )
