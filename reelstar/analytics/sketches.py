"""Approximate aggregations using bounded-size sketches that combine map-side and can be stored and merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from reelstar.analytics.customers import activity_per_entity
from reelstar.scratch import checkpoint

# Log2 of the sketch sizes, giving standard errors of about 0.8% (HLL) and 0.4% (theta).
HLL_PRECISION = 14
THETA_PRECISION = 16

QUANTILE_ACCURACY = 10_000
PERCENTILES = (10, 25, 50, 75, 90, 95, 99)


def monthly_audience_sketches(ratings: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of customers and movies for each month of `full_date`."""
    return ratings.groupBy(trunc("full_date", "month").alias("month_start")).agg(
        count("*").alias("valid_rows"),
        hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        hll_sketch_agg("movie_id", HLL_PRECISION).alias("movies"),
    )


def audience_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and movies by month, quarter, year and overall from `monthly_audience_sketches`."""
    periods = monthly_sketches.withColumn(
        "level", explode(lit(["month", "quarter", "year", "all"]))
    )
    period_start = expr(
        "IF(level = 'all', NULL, trunc(month_start, level)) AS period_start"
    )
    return periods.groupBy("level", period_start).agg(
        F.sum("valid_rows").alias("valid_rows"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        hll_sketch_estimate(hll_union_agg("movies")).alias("approx_movies"),
    )


def audience_overlap(facts: DataFrame) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of years, using one theta sketch per `year`."""
    sketches = checkpoint(
        facts.groupBy("year").agg(theta_sketch_agg("customer_id", THETA_PRECISION))
    )
    left = sketches.toDF("year_a", "sketch_a").withColumn(
        "last_year", sketches.agg(F.max("year")).scalar()
    )
    exploded = left.withColumn("year_b", expr("explode(sequence(year_a, last_year))"))
    pairs = exploded.where("year_b > year_a").join(
        sketches.toDF("year_b", "sketch_b"), "year_b"
    )
    union = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", THETA_PRECISION))
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return pairs.select(
        "year_a",
        "year_b",
        union.alias("approx_either"),
        least(overlap, union).alias("approx_both"),
    )


def activity_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the rating count per customer and per movie."""
    estimates = percentile_approx(
        "total_ratings", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    by_subject = activity_per_entity(facts).groupBy("subject")
    summary = by_subject.agg(
        count("*").alias("members"), estimates.alias("approx_ratings")
    )
    labelled = summary.withColumn("pct", lit(list(percentiles)))
    exploded = labelled.select(
        "subject", "members", inline(arrays_zip("pct", "approx_ratings"))
    )
    return exploded.select("subject", "pct", "members", "approx_ratings")


def find_heavy_hitter_movies(
    ratings: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Return the movies that account for at least `min_support` of the rows with a non-null `movie_id`.

    A frequent-items sketch with `2 / min_support` counters selects the candidates, and a second pass counts
    only those, so memory usage does not grow with the number of movies.
    """
    movies = ratings.select("movie_id").dropna()
    candidates = movies.freqItems(["movie_id"], min_support / 2).selectExpr(
        "explode(movie_id_freqItems) AS candidate"
    )
    joined = movies.join(broadcast(candidates), expr("movie_id = candidate"), "left")
    counts = joined.groupBy(col("candidate").alias("movie_id")).agg(
        count("*").alias("approx_rows")
    )
    counts_with_total = counts.selectExpr("*", "sum(approx_rows) OVER () AS total_rows")
    return counts_with_total.where(
        f"movie_id IS NOT NULL AND approx_rows >= {min_support:.10f} * total_rows"
    )
