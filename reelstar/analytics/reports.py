"""The five standard reports. Ranking ties are broken by lowest id, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from reelstar.functions.ratios import mean, percentage
from reelstar.operators.joins import lookup
from reelstar.operators.ranking import top
from reelstar.operators.tables import union_all, union_with_labels
from reelstar.parallel import map_concurrently
from reelstar.schema import STAR_TABLES, StarSchema
from reelstar.scratch import materialize

DEFAULT_TOP_K = 10


def standard_reports(star: StarSchema) -> dict[str, DataFrame]:
    """Build all five reports, keyed by name.

    The facts are pre-aggregated once by customer and once by movie. The four rating reports read these
    materialized `rating_totals` instead of the facts.
    """
    facts = facts_with_year(star, keep_undated=True)
    totals = [
        rating_totals(facts, ["year", "customer_id"]),
        rating_totals(facts, ["year", "movie_id", "rating_value"]),
    ]
    by_customer, by_movie = map_concurrently(facts.sparkSession, materialize, totals)
    return {
        "table_counts": table_counts(star),
        "top_movies": top_movies(by_movie, star.dim_pelicula),
        "distribution": rating_distribution(by_movie),
        "yearly": yearly_trend(by_movie, by_customer).where("year IS NOT NULL"),
        "top_users": top_users(by_customer),
    }


def table_counts(star: StarSchema) -> DataFrame:
    """Return the row count (`registros`) of each table (`tabla`)."""
    counts = {
        table.label: star.rows(table).selectExpr("count(*) AS registros")
        for table in STAR_TABLES
    }
    return union_with_labels("tabla", counts)


def top_movies(
    facts: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` catalogue movies by mean rating, with no minimum rating count."""
    return rank_by_avg_rating(_aggregate_totals(facts, "movie_id"), movies, k)


def rank_by_avg_rating(
    totals: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank per-movie `rating_totals` by rounded mean, then by count, excluding movies not in the catalogue."""
    joined = totals.join(movies, "movie_id").select(
        *movies.columns, "total_ratings", avg_rating()
    )
    return top(joined, k, [desc("avg_rating"), desc("total_ratings"), "movie_id"])


def rating_distribution(facts: DataFrame) -> DataFrame:
    """Return the count (`cantidad`) and percentage (`porcentaje`) of each observed rating, sorted by rating."""
    histogram = _aggregate_totals(facts, "rating_value").selectExpr(
        "rating_value", "total_ratings AS cantidad"
    )
    with_total = histogram.withColumn(
        "total", histogram.agg(F.sum("cantidad")).scalar()
    )
    report = with_total.select(
        "rating_value", "cantidad", percentage("cantidad", "total").alias("porcentaje")
    )
    return report.orderBy("rating_value")


def facts_with_year(star: StarSchema, keep_undated: bool = False) -> DataFrame:
    """Add `year` to the facts from the date dimension. `keep_undated` retains unmatched facts with a null year."""
    years = star.dim_fecha.select("date_key", "year")
    return lookup(
        star.fact_rating, years, ["date_key"], "left" if keep_undated else "inner"
    )


def yearly_trend(
    facts: DataFrame, customer_totals: DataFrame | None = None
) -> DataFrame:
    """Compute rating count, mean, and distinct customers and movies per `year`, sorted by year.

    If `customer_totals` (`rating_totals` per year and customer) is given, `facts` only needs `year` and `movie_id`.
    """
    if customer_totals is None:
        customer_totals = rating_totals(facts, ["year", "customer_id"])
    movies = facts.select("year", "movie_id").distinct()
    return audience_measures(customer_totals, movies, ["year"]).orderBy("year")


def top_users(facts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` customers by rating count (`total_calificaciones`), with their mean (`rating_promedio`)."""
    top_k = top(
        _aggregate_totals(facts, "customer_id"),
        k,
        [desc("total_ratings"), "customer_id"],
    )
    rating_count = col("total_ratings").alias("total_calificaciones")
    return top_k.select(
        "place", "customer_id", rating_count, avg_rating().alias("rating_promedio")
    )


def rating_totals(facts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute `total_ratings` and `rating_sum` per group. Unlike a mean, these measures are additive."""
    return facts.groupBy(*keys).agg(
        expr("count(*) AS total_ratings"), expr("sum(rating_value) AS rating_sum")
    )


def rating_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up `rating_totals` rows."""
    return [
        expr("sum(total_ratings) AS total_ratings"),
        expr("sum(rating_sum) AS rating_sum"),
    ]


def avg_rating() -> Column:
    """Return the mean rating expression for a `rating_totals` row."""
    return mean("rating_sum", "total_ratings").alias("avg_rating")


def audience_measures(
    customer_totals: DataFrame, movies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the `yearly_trend` measures for each group from its per-customer totals and distinct movies.

    This avoids two `count_distinct` calls in one aggregation, which would shuffle every fact three times.
    """
    groups = union_all([customer_totals, movies]).groupBy(*keys)
    totals = groups.agg(
        *rating_total_aggregates(),
        count("customer_id").alias("usuarios_activos"),
        count("movie_id").alias("peliculas_calificadas"),
    )
    return totals.select(
        *keys,
        "total_ratings",
        avg_rating(),
        "usuarios_activos",
        "peliculas_calificadas",
    )


def _aggregate_totals(df: DataFrame, key: str) -> DataFrame:
    """Compute `rating_totals` per `key` from either facts or finer-grained totals."""
    if {"total_ratings", "rating_sum"} <= set(df.columns):
        return df.groupBy(key).agg(*rating_total_aggregates())
    return rating_totals(df, [key])
