"""Customer rating behaviour: summary statistics, re-ratings and deviation from other customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from reelstar.analytics.reports import (
    avg_rating,
    rating_totals,
    rating_total_aggregates,
)
from reelstar.functions.ratios import mean, percentage
from reelstar.operators.joins import lookup
from reelstar.operators.ordering import add_row_numbers
from reelstar.operators.tables import union_with_labels
from reelstar.scratch import materialize

ENTITY_KEYS = {"customer": "customer_id", "movie": "movie_id"}


def customer_stats(facts: DataFrame) -> DataFrame:
    """Compute each customer's activity counts, mean rating and date range from facts with a `full_date`.

    Two distinct counts in one aggregation would triple the rows before the shuffle. Instead, flag the first fact
    of each customer-movie pair (a pair has at most one fact per day) and sum the flags by day.
    """
    is_first = (
        row_number().over(
            Window.partitionBy("customer_id", "movie_id").orderBy("full_date")
        )
        == 1
    )
    daily = facts.withColumn("is_first", is_first).groupBy("customer_id", "full_date")
    daily = daily.agg(
        *map(
            expr,
            [
                "count(*) AS ratings",
                "sum(rating_value) AS stars",
                "count_if(is_first) AS new",
            ],
        )
    )
    return daily.groupBy("customer_id").agg(
        F.sum("ratings").alias("total_calificaciones"),
        mean("sum(stars)", "sum(ratings)").alias("rating_promedio"),
        F.sum("new").alias("movies"),
        count("*").alias("active_days"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
    )


def get_latest_ratings(facts: DataFrame) -> DataFrame:
    """Return the latest fact for each customer-movie pair, with its rating count and previous rating.

    A pair has at most one fact per day, so window partition size is bounded by the date range.
    """
    pair_window = Window.partitionBy("customer_id", "movie_id").orderBy("date_key")
    history = facts.select(
        "customer_id",
        "movie_id",
        "rating_value",
        "date_key",
        row_number().over(pair_window).cast("bigint").alias("times_rated"),
        lag("rating_value").over(pair_window).alias("previous_rating"),
        lead("date_key").over(pair_window).alias("next_key"),
    )
    return history.where("next_key IS NULL").drop("next_key")


def rerating_transitions(facts: DataFrame) -> DataFrame:
    """Aggregate re-ratings by previous and new rating: count, distinct customers and mean days elapsed."""
    pair_window = Window.partitionBy("customer_id", "movie_id").orderBy("full_date")
    history = facts.select(
        lag("rating_value").over(pair_window).alias("from_rating"),
        col("rating_value").alias("to_rating"),
        datediff("full_date", lag("full_date").over(pair_window)).alias("days"),
        "customer_id",
    )
    transitions = history.where("from_rating IS NOT NULL").groupBy(
        "from_rating", "to_rating"
    )
    return transitions.agg(
        count("*").alias("transitions"),
        count_distinct("customer_id").alias("customers"),
        mean("sum(days)", "count(*)").alias("avg_days"),
    )


def compare_to_other_customers(votes: DataFrame) -> DataFrame:
    """Compare each customer's ratings with the mean of all other customers' ratings of the same movies."""
    votes = materialize(votes)
    shared_movies = rating_totals(votes, ["movie_id"]).where("total_ratings > 1")
    leave_one_out_mean = expr("(rating_sum - rating_value) / (total_ratings - 1)")
    with_mean = lookup(votes, shared_movies, ["movie_id"]).withColumn(
        "crowd", leave_one_out_mean
    )
    return with_mean.groupBy("customer_id").agg(
        count("*").alias("movies"),
        avg("rating_value").alias("own_mean"),
        avg("crowd").alias("crowd_mean"),
        expr("avg(abs(rating_value - crowd)) AS mean_abs_gap"),
    )


def activity_per_entity(facts: DataFrame) -> DataFrame:
    """Return `rating_totals` for every customer and every movie, keyed by `subject` and `subject_id`."""
    totals = {
        name: rating_totals(facts, [col(key).alias("subject_id")])
        for name, key in ENTITY_KEYS.items()
    }
    return union_with_labels("subject", totals)


def rating_share_by_decile(facts: DataFrame) -> DataFrame:
    """Compute the cumulative share of ratings by decile of movies and of customers, most active first."""
    ranked = add_row_numbers(
        activity_per_entity(facts),
        ["subject"],
        [desc("total_ratings"), "subject_id"],
        "rank",
    )
    subject_totals = ranked.groupBy("subject").agg(
        count("*").alias("all_members"), F.sum("total_ratings").alias("all_ratings")
    )
    decile = expr("int(10 * (rank - 1) div all_members + 1) AS decile")
    entities = ranked.join(broadcast(subject_totals), "subject")
    deciles = entities.groupBy("subject", decile, "all_ratings").agg(
        count("*").alias("members"), *rating_total_aggregates()
    )
    cumulative = deciles.withColumn(
        "held",
        F.sum("total_ratings").over(Window.partitionBy("subject").orderBy("decile")),
    )
    cumulative_pct = percentage("held", "all_ratings").alias("cumulative_pct")
    return cumulative.select(
        "subject", "decile", "members", "total_ratings", avg_rating(), cumulative_pct
    )


def sample_by_customer(
    facts: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for a `fraction` of the customers, sampled deterministically by a hash of their id."""
    num_buckets = 2**32
    return facts.where(
        pmod(xxhash64("customer_id", lit(seed)), num_buckets)
        < round(fraction * num_buckets)
    )
