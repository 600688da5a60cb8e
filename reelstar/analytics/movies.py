"""Statistics and charts per movie. Ratings are aggregated before they meet the catalogue."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    trunc,
    unix_date,
)

from reelstar.analytics.reports import (
    DEFAULT_TOP_K,
    audience_measures,
    avg_rating,
    rating_totals,
    rating_total_aggregates,
)
from reelstar.functions.ratios import mean
from reelstar.functions.text import title_collation_key
from reelstar.operators.joins import lookup
from reelstar.operators.ranking import top, top_per_group
from reelstar.schema import RATING_VALUES, UNKNOWN_RELEASE_YEAR
from reelstar.scratch import checkpoint


def movie_stats(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, distinct customers and mean rating of every movie that is listed, rated or both."""
    per_customer = rating_totals(facts, ["movie_id", "customer_id"])
    totals = per_customer.groupBy("movie_id").agg(
        *rating_total_aggregates(), count("*").alias("customers")
    )
    both = movies.withColumn("listed", lit(True)).join(totals, "movie_id", "full")
    filled = both.fillna({"listed": False, "total_ratings": 0, "customers": 0})
    return filled.select(
        "movie_id",
        "listed",
        "title",
        "year_of_release",
        "total_ratings",
        "customers",
        avg_rating(),
    )


def weighted_ranking(
    facts: DataFrame, movies: DataFrame, k: int = 100, prior_ratings: int = 25
) -> DataFrame:
    """The best listed movies when each also gets `prior_ratings` votes at the overall mean."""
    # The join would add this filter to its side alone, and the two sides could no longer share one scan.
    totals = rating_totals(facts.where("movie_id IS NOT NULL"), ["movie_id"])
    overall_mean = totals.selectExpr("sum(rating_sum) / sum(total_ratings)").scalar()
    score = (col("rating_sum") + prior_ratings * overall_mean) / (
        col("total_ratings") + prior_ratings
    )
    scored = totals.join(movies, "movie_id").select(
        "movie_id", "title", "total_ratings", score.alias("score")
    )
    return top(scored, k, [desc("score"), desc("total_ratings"), "movie_id"])


def most_rated_per_year(
    facts: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """The most-rated listed movies of each `year`, with their place in the year before, however low.

    That place is found by counting the movies ahead, so no year's full ranking is ever sorted.
    """
    totals = checkpoint(
        rating_totals(facts, ["year", "movie_id"]).join(movies, "movie_id", "left_semi")
    )
    chart = top_per_group(totals, "year", k, [desc("total_ratings"), "movie_id"])

    # The broadcast tables have at most k rows per calendar year.
    year_before = chart.selectExpr("smallint(year - 1) AS year", "movie_id")
    earlier = totals.join(broadcast(year_before), ["year", "movie_id"])
    earlier = earlier.selectExpr(
        "year", "movie_id AS charted_id", "total_ratings AS charted_ratings"
    )
    not_behind = totals.join(broadcast(earlier), "year").where(
        "total_ratings > charted_ratings OR total_ratings = charted_ratings AND movie_id <= charted_id"
    )
    previous = not_behind.selectExpr(
        "smallint(year + 1) AS year", "charted_id AS movie_id"
    )
    previous = previous.groupBy("year", "movie_id").agg(
        count("*").alias("previous_place")
    )

    titled = movies.join(
        broadcast(chart.join(previous, ["year", "movie_id"], "left")), "movie_id"
    )
    return titled.select(
        "year",
        "place",
        "movie_id",
        "title",
        "total_ratings",
        avg_rating(),
        "previous_place",
    )


def decade_cube(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and audience by decade of release and `year` of rating, with all subtotals.

    Movies without a known year fall in the decade `unknown`, and those not in the catalogue in `unlisted`.
    """
    cell = ["release_decade", "rating_year"]
    decade = f"coalesce(string(floor(nullif(year_of_release, {UNKNOWN_RELEASE_YEAR}) / 10) * 10), 'unknown')"
    decades = movies.selectExpr("movie_id", f"{decade} AS release_decade")
    ratings = facts.selectExpr(
        "movie_id", "customer_id", "date_key", "rating_value", "year AS rating_year"
    )
    ratings = lookup(ratings, decades, ["movie_id"], "left").fillna(
        {"release_decade": "unlisted"}
    )

    def per_member(member: str) -> DataFrame:
        sets = [
            [member, *kept]
            for size in range(len(cell) + 1)
            for kept in combinations(cell, size)
        ]
        return (
            rating_totals(ratings, [member, *cell])
            .groupingSets(sets, member, *cell)
            .agg(*rating_total_aggregates())
        )

    cube = audience_measures(
        per_member("customer_id"),
        per_member("movie_id").select("movie_id", *cell),
        cell,
    )
    return cube.fillna({"release_decade": "all"})


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Each movie's count and mean per month of `full_date`, and the same figures up to that month's end."""
    months = rating_totals(
        ratings, ["movie_id", trunc("full_date", "month").alias("month_start")]
    )
    so_far = Window.partitionBy("movie_id").orderBy("month_start")
    running = months.withColumns(
        {
            "ratings_to_date": F.sum("total_ratings").over(so_far),
            "sum_to_date": F.sum("rating_sum").over(so_far),
        }
    )
    avg_to_date = mean("sum_to_date", "ratings_to_date").alias("avg_to_date")
    return running.select(
        "movie_id",
        "month_start",
        "total_ratings",
        avg_rating(),
        "ratings_to_date",
        avg_to_date,
    )


def rating_spread(votes: DataFrame) -> DataFrame:
    """Each movie's star histogram, with the median and population standard deviation that follow from it."""
    histogram = votes.groupBy("movie_id").agg(
        count("*").alias("customers"),
        *(expr(f"count_if(rating_value = {s}) AS stars_{s}") for s in RATING_VALUES),
    )

    def vote_at(position: str) -> str:
        up_to = {
            s: " + ".join(f"stars_{lower}" for lower in RATING_VALUES if lower <= s)
            for s in RATING_VALUES
        }
        return (
            "CASE "
            + " ".join(f"WHEN {position} <= {up_to[s]} THEN {s}" for s in RATING_VALUES)
            + " END"
        )

    # Summing the squared gaps between all pairs of votes gives the variance without cancellation.
    gaps = " + ".join(
        f"double(stars_{a}) * stars_{b} * {(a - b) ** 2}"
        for a, b in combinations(RATING_VALUES, 2)
    )
    return histogram.selectExpr(
        "*",
        f"({vote_at('(customers + 1) div 2')} + {vote_at('customers div 2 + 1')}) / 2 AS median_rating",
        f"sqrt({gaps}) / customers AS stddev_rating",
    )


def detect_rating_spikes(
    ratings: DataFrame, min_ratings: int = 5, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Days on which a movie got at least `min_ratings`, and `factor` times its daily rate of the days before."""
    days = rating_totals(ratings, ["movie_id", "full_date"]).withColumnRenamed(
        "total_ratings", "day_ratings"
    )
    before = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date("full_date"))
        .rangeBetween(-prior_days, -1)
    )
    compared = days.withColumns(
        {
            "prior_ratings": F.sum("day_ratings").over(before),
            "prior_sum": F.sum("rating_sum").over(before),
        }
    ).fillna({"prior_ratings": 0})
    spikes = compared.where(
        f"day_ratings >= {min_ratings:d} AND {prior_days:d} * day_ratings >= {factor:d} * prior_ratings"
    )
    return spikes.select(
        "movie_id",
        "full_date",
        "day_ratings",
        "prior_ratings",
        mean("rating_sum", "day_ratings").alias("day_avg"),
        mean("prior_sum", "prior_ratings").alias("prior_avg"),
    )


def find_duplicate_titles(movies: DataFrame) -> DataFrame:
    """The movies that share their title with another when case, accents and trailing spaces are ignored."""
    spellings = movies.groupBy("title").agg(
        F.min("movie_id").alias("first_id"), count("*").alias("movies")
    )
    groups = spellings.groupBy(title_collation_key("title").alias("collated")).agg(
        F.min("first_id").alias("group_id"),
        F.sum("movies").alias("group_size"),
        count("*").alias("spellings"),
    )
    titles = movies.select(
        "movie_id", "title", title_collation_key("title").alias("collated")
    )
    return lookup(titles, groups.where("group_size > 1"), ["collated"]).drop("collated")
