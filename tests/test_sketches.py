"""Check that estimates and samples stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelstar.analytics import customers, sketches
from reelstar.operators.tables import union_with_labels
from reelstar.queries import estimates
from reelstar.queries.reports import sample_customer_histories
from tests.support import collect_sorted_rows, select


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_calendar_audience(spark, data_dir):
    ratings_by_period = defaultdict(list)
    for day, *ids in select(
        data_dir, "SELECT full_date, customer_id, movie_id FROM valid_rows"
    ):
        month = day.replace(day=1)
        quarter = month.replace(month=month.month - (month.month - 1) % 3)
        for period in [
            ("month", month),
            ("quarter", quarter),
            ("year", month.replace(month=1)),
            ("all", None),
        ]:
            ratings_by_period[period].append(ids)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_calendar_audience(spark, data_dir)
        )
    }
    assert actual.keys() == ratings_by_period.keys()
    for period, ratings in ratings_by_period.items():
        exact_counts = [len(set(ids)) for ids in zip(*ratings, strict=True)]
        assert actual[period] == (
            len(ratings),
            *(pytest.approx(count, rel=0.05, abs=2) for count in exact_counts),
        )


def assert_overlaps_are_close(actual, audiences):
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for year_a, year_b, approx_union, approx_intersection in actual:
        union = len(audiences[year_a] | audiences[year_b])
        intersection = len(audiences[year_a] & audiences[year_b])
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=max(2, 0.03 * union)
        )
        assert 0 <= approx_intersection <= approx_union


def test_audience_overlap(spark, data_dir):
    yearly_customers = select(
        data_dir,
        "SELECT year(full_date), list(customer_id) FROM dated_facts GROUP BY 1",
    )
    actual = collect_sorted_rows(estimates.approx_audience_overlap(spark, data_dir))
    assert_overlaps_are_close(
        actual, {year: set(ids) for year, ids in yearly_customers}
    )


def test_audience_overlap_beyond_sketch_size(spark):
    audiences = {
        2001: range(400_000),
        2002: range(300_000, 900_000),
        2009: range(900_000, 900_010),
    }
    dfs_by_year = {
        year: spark.range(ids.start, ids.stop).toDF("customer_id")
        for year, ids in audiences.items()
    }
    actual = collect_sorted_rows(
        sketches.audience_overlap(union_with_labels("year", dfs_by_year))
    )
    assert_overlaps_are_close(
        actual, {year: set(ids) for year, ids in audiences.items()}
    )


def test_activity_quantiles(spark, data_dir):
    actual = collect_sorted_rows(estimates.approx_activity_quantiles(spark, data_dir))
    for entity_type in ("customer", "movie"):
        counts = sorted(
            n
            for (n,) in select(
                data_dir,
                f"SELECT count(*) FROM stored_ratings GROUP BY {entity_type}_id",
            )
        )
        rows = [row[1:] for row in actual if row[0] == entity_type]
        assert [pct for pct, *_ in rows] == (
            list(sketches.PERCENTILES) if counts else []
        )
        for pct, num_entities, estimate in rows:
            assert num_entities == len(counts)
            rank_tolerance = 0.001 * num_entities + 1
            assert estimate in [
                n
                for rank, n in enumerate(counts, 1)
                if abs(rank - pct * num_entities / 100) <= rank_tolerance
            ]


def test_heavy_hitter_movies(spark, data_dir):
    counts = dict(
        select(
            data_dir,
            "SELECT movie_id, count(*) FROM staged_ratings WHERE movie_id NOT NULL GROUP BY 1",
        )
    )
    total = sum(counts.values())
    expected = sorted(
        (movie, count, total) for movie, count in counts.items() if 200 * count >= total
    )
    assert (
        collect_sorted_rows(estimates.approx_heavy_movies(spark, data_dir)) == expected
    )


def test_finds_heavy_hitter_exactly_at_threshold_among_singletons(spark):
    ratings_df = spark.range(0, 400_000, 1, 7).selectExpr(
        "IF(id % 200 = 0, -1, id) AS movie_id"
    )
    assert collect_sorted_rows(sketches.find_heavy_hitter_movies(ratings_df)) == [
        (-1, 2000, 400_000)
    ]


def test_sample_keeps_full_histories_for_unbiased_ten_percent_of_customers(
    spark, data_dir
):
    facts = select(data_dir, "SELECT * FROM stored_ratings")
    sample = collect_sorted_rows(sample_customer_histories(spark, data_dir))
    sampled_ids = {row[0] for row in sample}
    assert sample == sorted(row for row in facts if row[0] in sampled_ids)
    rating_counts = Counter(row[0] for row in facts)
    by_id = sorted(rating_counts)
    by_activity = sorted(by_id, key=rating_counts.get, reverse=True)
    for group in (by_id, by_id[: len(by_id) // 2], by_activity[: len(by_id) // 2]):
        assert (
            abs(len(sampled_ids.intersection(group)) - 0.1 * len(group))
            <= 1.5 * math.sqrt(len(group)) + 1
        )


def test_sample_is_unbiased_for_evenly_spaced_ids(spark):
    facts_df = spark.range(100_000).selectExpr("id * 10 * 4294967296 AS customer_id")
    assert customers.sample_by_customer(facts_df).count() == pytest.approx(
        10_000, abs=400
    )
