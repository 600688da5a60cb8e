"""Dimensional modelling: build the customer and date dimensions and the fact rows from ratings.

Dimensions are built from all staged rows before filtering, so a dimension member may have no facts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reelstar.functions.dates import (
    calendar_columns,
    date_from_key,
    date_key,
    is_valid_date_key,
)
from reelstar.operators.joins import lookup
from reelstar.plans import staging
from reelstar.schema import FACT_RATING, StarSchema


def build_customer_dimension(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs."""
    return ratings.select("customer_id").dropna().distinct()


def build_date_dimension(ratings: DataFrame) -> DataFrame:
    """Return the distinct dates with their calendar attributes. Expects rows from `staging.with_full_date`."""
    # A plain null filter would be pushed down to the scan, parsing every row's date a second time.
    dates = (
        ratings.groupBy("full_date")
        .agg(count("full_date").alias("dated_rows"))
        .where("dated_rows > 0")
    )
    return with_calendar_attributes(dates.select("full_date"))


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Add the remaining date dimension columns, derived from `full_date`."""
    return dates.select(date_key("full_date").alias("date_key"), "*").withColumns(
        calendar_columns("full_date")
    )


def build_fact_rows(ratings: DataFrame) -> DataFrame:
    """Return the complete rows with a `date_key` and `rating_value`. Expects rows from `staging.with_full_date`.

    The key is derived from the date, which is equivalent to a date dimension lookup. Duplicates and
    out-of-range ratings are left for the load step to reject.
    """
    complete_rows = ratings.dropna(
        subset=["customer_id", "movie_id", "rating", "full_date"]
    )
    return complete_rows.withColumn(
        "date_key", date_key("full_date")
    ).withColumnRenamed("rating", "rating_value")


def filter_valid_date_keys(facts: DataFrame) -> DataFrame:
    """Keep the facts whose `date_key` is a valid date, adding `full_date` and its calendar attributes."""
    valid = facts.where(is_valid_date_key("date_key")).withColumn(
        "full_date", date_from_key("date_key")
    )
    return valid.withColumns(calendar_columns("full_date"))


def build_date_dimension_from_facts(facts: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct valid date keys in `facts`."""
    return filter_valid_date_keys(facts.select("date_key").distinct())


def denormalize_ratings(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich every fact with movie attributes (if `listed`) and calendar attributes (if its date key is valid)."""
    catalogue = movies.selectExpr(
        "movie_id", "true AS listed", "title", "year_of_release"
    )
    joined = lookup(facts, catalogue, ["movie_id"], "left").fillna({"listed": False})
    dated = joined.select(
        *FACT_RATING.columns,
        *catalogue.columns[1:],
        date_from_key("date_key").alias("full_date")
    )
    return dated.withColumns(calendar_columns("full_date"))


def build_star_from_facts(movies: DataFrame, facts: DataFrame) -> StarSchema:
    """Build a star schema from an existing fact table."""
    return StarSchema(
        movies,
        build_customer_dimension(facts),
        build_date_dimension_from_facts(facts),
        facts,
    )


def build_star_from_staging(movies: DataFrame, staged: DataFrame) -> StarSchema:
    """Build a star schema from staged ratings, applying the load's validation and deduplication rules."""
    facts = FACT_RATING.typed(staging.get_deduplicated_facts(staged))
    raw_dates = staged.select("rating_date").distinct()
    return StarSchema(
        movies,
        build_customer_dimension(staged),
        build_date_dimension(staging.with_full_date(raw_dates)),
        facts,
    )
