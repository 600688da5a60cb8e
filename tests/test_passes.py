"""Check that jobs avoid unnecessary scans and shuffles.

All lines and ratings, including the corrupted ones, are synthetic test data.
"""

import pytest

from reelstar.analytics import reports
from reelstar.operators.tables import create_literal_df
from reelstar.plans.star import build_star_from_facts
from reelstar.schema import DIM_PELICULA, FACT_RATING, StarSchema
from reelstar.scratch import materialize
from reelstar.sources.block_files import parse_rating_lines
from reelstar.sources.dataset import Dataset
from reelstar.sources.text_files import LINE_SCHEMA
from tests.support import counting_rows, collect_sorted_rows

ROW_COUNT = 10_000


def test_parsing_after_shuffle_returns_same_rows_with_fewer_shuffle_bytes(
    spark, awkward_data
):
    regular_df = spark.range(ROW_COUNT).selectExpr(
        "-7L AS file_no", "id AS line_no", "id || ',3,2005-01-01' AS line_text"
    )
    malformed_df = create_literal_df(
        spark,
        [(-8, 1, None), (-8, 2, ""), (-8, 3, "1,2,3"), (-8, 3, "1,2,3")],
        LINE_SCHEMA,
    )
    lines_df = (
        Dataset(spark, awkward_data).rating_lines.union(regular_df).union(malformed_df)
    )
    with counting_rows(spark) as parse_first_metrics:
        expected = collect_sorted_rows(parse_rating_lines(lines_df))
    with counting_rows(spark) as shuffle_first_metrics:
        assert (
            collect_sorted_rows(parse_rating_lines(lines_df, to_store=True)) == expected
        )
    assert (
        shuffle_first_metrics["shuffled_bytes"]
        < 0.9 * parse_first_metrics["shuffled_bytes"]
    )


def make_fact_lines(spark, customer_expr, rating_expr="3"):
    """Build and materialize fact export lines from SQL expressions over the line number `id`."""
    column_exprs = (
        f"{customer_expr} AS customer_id",
        "1L AS movie_id",
        "20050101L AS date_key",
        f"{rating_expr} AS rating_value",
    )
    return materialize(
        spark.range(ROW_COUNT).selectExpr(
            "1L AS file_no", "id AS line_no", "true AS readable", *column_exprs
        )
    )


@pytest.mark.parametrize("size", [0, ROW_COUNT])
def test_rating_reports_share_two_fact_table_scans(spark, size):
    # Include duplicate keys, nulls in every column and invalid dates such as February 30.
    date_key_expr = "nullif(20030228 + id % 2 * 10000 + id % 3, 20040228)"
    facts_df = spark.range(size).selectExpr(
        "nullif(id % 13, 0)",
        "nullif(id % 7, 0)",
        date_key_expr,
        "nullif(id % 11 % 6, 0)",
    )
    movies_df = create_literal_df(
        spark,
        [(1, "Listed", None), (2, "", 2000), (99, "Unrated", 2001)],
        DIM_PELICULA.schema,
    )
    star = StarSchema(
        *map(
            materialize,
            build_star_from_facts(
                movies_df, FACT_RATING.typed(facts_df.toDF(*FACT_RATING.columns))
            ),
        )
    )
    standalone_reports = {
        "top_movies": reports.top_movies(star.fact_rating, movies_df),
        "distribution": reports.rating_distribution(star.fact_rating),
        "yearly": reports.yearly_trend(reports.facts_with_year(star)),
        "top_users": reports.top_users(star.fact_rating),
    }
    with counting_rows(spark) as metrics:
        shared_reports = reports.standard_reports(star)
        actual = {
            name: (shared_reports[name].dtypes, shared_reports[name].collect())
            for name in standalone_reports
        }
    assert actual == {
        name: (report.dtypes, report.collect())
        for name, report in standalone_reports.items()
    }
    assert metrics["read"] <= 2.5 * size
