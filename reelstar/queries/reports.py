"""The standard reports, plus additional movie, customer and time-series analytics."""

from pyspark.sql import DataFrame, SparkSession

from reelstar.analytics import calendar, customers, movies, reports
from reelstar.plans import staging
from reelstar.plans.star import filter_valid_date_keys, build_star_from_facts
from reelstar.sources.dataset import Dataset


def report_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the star schema built from the stored movies and ratings."""
    dataset = Dataset(spark, data_dir)
    return reports.table_counts(
        build_star_from_facts(dataset.stored_movies, dataset.stored_ratings)
    )


def report_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten catalogue movies with the highest mean rating."""
    dataset = Dataset(spark, data_dir)
    return reports.top_movies(dataset.stored_ratings, dataset.stored_movies).drop(
        "movie_id"
    )


def report_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each rating value."""
    return reports.rating_distribution(Dataset(spark, data_dir).stored_ratings)


def report_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean rating, active customers and rated movies per rating year."""
    return reports.yearly_trend(
        filter_valid_date_keys(Dataset(spark, data_dir).stored_ratings)
    )


def report_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most ratings."""
    return reports.top_users(Dataset(spark, data_dir).stored_ratings)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the yearly trend metrics by year, quarter, month and day, with a grand total."""
    return calendar.rollup_by_calendar(
        filter_valid_date_keys(Dataset(spark, data_dir).stored_ratings)
    )


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per ISO week, with the week-over-week change."""
    return calendar.weekly_activity(
        filter_valid_date_keys(Dataset(spark, data_dir).stored_ratings)
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active customers for every date with staged ratings."""
    return calendar.rolling_active_customers(
        staging.get_valid_rows(Dataset(spark, data_dir).staged_ratings)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the month of the first rating."""
    return calendar.cohort_retention(
        staging.get_valid_rows(Dataset(spark, data_dir).staged_ratings)
    )


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean for every movie, including unrated ones and those not in the catalogue."""
    dataset = Dataset(spark, data_dir)
    return movies.movie_stats(dataset.stored_ratings, dataset.stored_movies)


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies, shrinking means toward the global mean so that small samples do not dominate."""
    dataset = Dataset(spark, data_dir)
    return movies.weighted_ranking(dataset.stored_ratings, dataset.stored_movies)


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten most-rated movies, with their rank in the previous year."""
    dataset = Dataset(spark, data_dir)
    return movies.most_rated_per_year(
        filter_valid_date_keys(dataset.stored_ratings), dataset.stored_movies
    )


def release_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings into a cube by release decade and rating year, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return movies.decade_cube(
        filter_valid_date_keys(dataset.stored_ratings), dataset.stored_movies
    )


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's monthly and cumulative rating count and mean."""
    return movies.monthly_trend(
        filter_valid_date_keys(Dataset(spark, data_dir).stored_ratings)
    )


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's histogram, median and spread of customers' latest ratings, to find polarizing titles."""
    return movies.rating_spread(
        staging.latest_ratings(Dataset(spark, data_dir).staged_ratings)
    )


def rating_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rating count, such as after a promotion or campaign."""
    return movies.detect_rating_spikes(
        staging.get_deduplicated_facts(Dataset(spark, data_dir).staged_ratings)
    )


def title_collation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with duplicate titles, ignoring case and accents."""
    return movies.find_duplicate_titles(Dataset(spark, data_dir).stored_movies)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each staged customer's rating volume, average rating and active period."""
    return customers.customer_stats(
        staging.get_deduplicated_facts(Dataset(spark, data_dir).staged_ratings)
    )


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each customer and movie."""
    return customers.get_latest_ratings(
        staging.get_deduplicated_facts(Dataset(spark, data_dir).staged_ratings)
    )


def rerating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating transitions when customers rate the same movie again on a later date."""
    return customers.rerating_transitions(
        filter_valid_date_keys(Dataset(spark, data_dir).stored_ratings)
    )


def customer_versus_crowd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer with all others on the same movies, to find harsh, generous and contrarian raters."""
    return customers.compare_to_other_customers(
        staging.latest_ratings(Dataset(spark, data_dir).staged_ratings)
    )


def rating_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all ratings in each movie decile and each customer decile."""
    return customers.rating_share_by_decile(Dataset(spark, data_dir).stored_ratings)


def sample_customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of customers with their full histories, which is less biased than a row cap."""
    return customers.sample_by_customer(Dataset(spark, data_dir).stored_ratings)
