"""Acceptance audit: validate a delivered dataset against its specification before it is used for modelling."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from reelstar.operators.joins import lookup
from reelstar.operators.tables import create_literal_df, union_all, union_with_labels
from reelstar.plans import staging
from reelstar.scratch import materialize, scratch_scope
from reelstar.sources.block_files import parse_probe_entries, parse_qualifying_entries
from reelstar.sources.text_files import POSITION_COLUMNS

RATING_PERIOD = (date(1998, 10, 1), date(2005, 12, 31))
RELEASE_YEARS = (1890, 2005)

_PAIR_KEY = ["movie_id", "customer_id"]
_FAILURE_COLUMNS = ("seq", *POSITION_COLUMNS, *_PAIR_KEY)


def audit_dataset(
    staged: DataFrame,
    movies: DataFrame,
    probe_lines: DataFrame,
    qualifying_lines: DataFrame,
    failures_path: str,
    rating_period: tuple[date, date] = RATING_PERIOD,
    release_years: tuple[int, int] = RELEASE_YEARS,
) -> DataFrame:
    """Run the data quality checks and return the `checked` and `failed` counts per `check_name`.

    Each failing record is written to `failures_path` with its position or IDs.

    valid_row: a staged row is valid. Only valid rows count as ratings.
    rating_period: a rating's date is within `rating_period`, inclusive.
    movie_listed: a rated movie is in the catalogue.
    release_year: a listed movie has a year within `release_years`.
    movie_sequence: a listed movie ID is 1, or directly follows another listed ID.
    probe_rated: a probe entry's customer has rated its movie.
    qualifying_known: a qualifying entry's movie and customer both have ratings.
    qualifying_withheld: a qualifying entry's customer has not rated its movie.
    """
    spark = staged.sparkSession
    with scratch_scope(spark):
        with_dates = staging.with_full_date(staged)
        rows = with_dates.select(
            "seq", *_PAIR_KEY, expr(staging.IS_VALID).alias("valid"), "full_date"
        )
        rows = materialize(
            rows.withColumn("in_period", col("full_date").between(*rating_period)).drop(
                "full_date"
            )
        )
        ratings = rows.where("valid")
        rated_movies = materialize(ratings.select("movie_id").distinct())
        entries = materialize(
            _match_entries_to_ratings(
                probe_lines, qualifying_lines, ratings, rated_movies
            )
        )
        catalogue = movies.selectExpr("movie_id", "true AS listed")
        successors = movies.selectExpr(
            "try_add(movie_id, 1) AS movie_id", "true AS follows"
        )

        # Each check is a SQL predicate that is true if a record passes, and null if the check does not apply to it.
        check_results = [
            _evaluate_checks(
                rows, valid_row="valid", rating_period="IF(valid, in_period, NULL)"
            ),
            _evaluate_checks(
                rated_movies.join(catalogue, "movie_id", "left"),
                movie_listed="listed IS TRUE",
            ),
            _evaluate_checks(
                movies.join(successors, "movie_id", "left"),
                release_year="(year_of_release BETWEEN {:d} AND {:d}) IS TRUE".format(
                    *release_years
                ),
                movie_sequence="movie_id = 1 OR follows IS TRUE",
            ),
            _evaluate_checks(
                entries,
                probe_rated="IF(is_probe, rated, NULL)",
                qualifying_known="IF(is_probe, NULL, movie_known AND customer_known)",
                qualifying_withheld="IF(is_probe, NULL, NOT rated)",
            ),
        ]
        check_names = [name for checks, _ in check_results for name in checks]
        results = union_all(df for _, df in check_results)
        results.where("NOT passed").select("check_name", *_FAILURE_COLUMNS).write.mode(
            "overwrite"
        ).parquet(failures_path)
        totals = (
            results.groupBy("check_name")
            .agg(count("passed"), count_if(~col("passed")))
            .take(len(check_names))
        )
    counts_by_check = dict.fromkeys(check_names, (0, 0)) | {
        name: counts for name, *counts in totals
    }
    summary = [(name, *counts) for name, counts in counts_by_check.items()]
    return create_literal_df(
        spark, summary, "check_name string, checked bigint, failed bigint"
    )


def _match_entries_to_ratings(
    probe: DataFrame, qualifying: DataFrame, ratings: DataFrame, rated_movies: DataFrame
) -> DataFrame:
    """Return the probe and qualifying entries, with flags for whether their pair, movie and customer have ratings."""
    sources = {
        True: parse_probe_entries(probe, *POSITION_COLUMNS),
        False: parse_qualifying_entries(qualifying).dropna(),
    }
    entries = materialize(union_with_labels("is_probe", sources))
    # Ratings far outnumber entries, so filter them with a semi join before anything is shuffled.
    rated_pairs = lookup(
        ratings.select("seq", *_PAIR_KEY),
        entries.select(*_PAIR_KEY).distinct(),
        _PAIR_KEY,
        "left_semi",
    ).select(*_PAIR_KEY)
    keys_by_flag = {
        "rated": rated_pairs,
        "movie_known": rated_movies,
        "customer_known": ratings.select("customer_id"),
    }
    for flag, keys in keys_by_flag.items():
        entries = lookup(
            entries, keys.distinct().withColumn(flag, lit(True)), keys.columns, "left"
        )
    return entries.fillna(False, list(keys_by_flag))


def _evaluate_checks(df: DataFrame, **checks: str) -> tuple[list[str], DataFrame]:
    """Return the check names and a DataFrame with `check_name` and `passed` for every record and check."""
    stack_args = ", ".join(
        f"'{name}', {predicate}" for name, predicate in checks.items()
    )
    id_columns = [name for name in _FAILURE_COLUMNS if name in df.columns]
    return list(checks), df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, passed)", *id_columns
    )
