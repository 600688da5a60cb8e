"""Scalability tests: shuffle volume and per-task memory must not grow faster than the input."""

import numpy as np
from pyspark.sql import functions as F

from reelstar.analytics import similarity
from reelstar.analytics.customers import get_latest_ratings
from reelstar.models import evaluation, factors, recommend
from reelstar.models.factors import FactorModel
from reelstar.operators import cooccurrence, grouping
from reelstar.plans import staging
from reelstar.scratch import materialize
from reelstar.streaming import activity
from reelstar.warehouse.versions import Snapshot
from tests.support import (
    counting_rows,
    physical_plan,
    collect_sorted_rows,
    create_session_with_settings,
)


def make_scattered_ratings(spark, num_customers, ratings_per_customer, num_movies):
    """Generate about `ratings_per_customer` five-star ratings for each customer, spread across all partitions."""
    columns = (
        f"id % {num_customers} AS customer_id",
        f"pmod(xxhash64(id), {num_movies}) AS movie_id",
        "5Y AS rating_value",
    )
    return (
        spark.range(num_customers * ratings_per_customer)
        .selectExpr(*columns)
        .distinct()
        .repartition(8)
        .localCheckpoint()
    )


def test_bounded_aggregation_matches_group_by_with_skewed_and_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "GROUPED_ROWS", 2000)
    input_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 9000, 1)) AS key"
    )

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("id"))

    result_df = grouping.aggregate_in_bounded_tasks(
        input_df, "key", sum_by_key, input_df
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(sum_by_key(input_df))
    assert "Union" in physical_plan(result_df) and result_df.rdd.getNumPartitions() > 10


def test_skewed_movie_does_not_force_writing_pairs_of_other_movies(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TASK_ENTRIES", 40_000)
    skewed_movie_df = spark.range(40_000).selectExpr(
        "id AS customer_id", "-1L AS movie_id", "5Y AS rating_value"
    )
    ratings_df = make_scattered_ratings(spark, 1000, 30, 2000).union(skewed_movie_df)
    with counting_rows(spark) as metrics:
        pair_count = cooccurrence.count_cooccurrences(
            ratings_df, "customer_id", "movie_id", 10, "rating_value"
        ).count()
    assert (
        pair_count
        == ratings_df.where("movie_id >= 0")
        .groupBy("movie_id")
        .count()
        .where("count >= 10")
        .count()
    )
    assert 0 < metrics["written"] < 10_000


def test_similar_customers_does_not_shuffle_partial_signatures(spark):
    pairs_df = make_scattered_ratings(spark, 2000, 30, 5000).drop("rating_value")
    with counting_rows(spark) as metrics:
        assert similarity.similar_customers(pairs_df).count() == 0
    assert 0 < metrics["shuffled_bytes"] < 150 * pairs_df.count()


def test_co_like_recommender_shuffles_ratings_instead_of_all_candidates(spark):
    ratings_df = make_scattered_ratings(spark, 5000, 10, 400)
    with counting_rows(spark) as metrics:
        assert (
            len(similarity.recommend_from_co_likes(ratings_df, neighbours=30).collect())
            == 5 * 5000
        )
    assert 0 < metrics["shuffled"] < 10 * ratings_df.count()


def test_shuffle_bytes_stay_bounded_with_many_cooccurrence_tiles(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TASK_PRODUCTS", 20_000)
    ratings_df = make_scattered_ratings(spark, 2000, 40, 5000)
    left_df, right_df = (
        ratings_df.selectExpr("customer_id", f"movie_id AS {name}")
        for name in ("first", "second")
    )
    expected_df = (
        left_df.join(right_df, "customer_id")
        .where("first != second")
        .groupBy("first", "second")
        .count()
    )
    with counting_rows(spark) as metrics:
        actual = collect_sorted_rows(
            similarity.mine_association_rules(ratings_df, min_support=4).drop(
                "confidence", "lift"
            )
        )
    assert actual and actual == collect_sorted_rows(expected_df.where("count >= 4"))
    assert 0 < metrics["shuffled_bytes"] < 150 * ratings_df.count()


def test_customers_are_not_replicated_per_movie_block_when_no_block_is_pruned(
    spark, monkeypatch
):
    monkeypatch.setattr(recommend, "SHELF_MOVIES", 4)
    # All factor vectors have the same norm, so no movie block can be pruned.
    customers_df, movies_df = (
        spark.range(size).selectExpr(
            f"id AS {key}",
            "0D AS bias",
            f"cos({angle}) AS factor_1",
            f"sin({angle}) AS factor_2",
        )
        for key, size, angle in [
            ("customer_id", 1000, "sqrt(id + 0.3)"),
            ("movie_id", 400, "id"),
        ]
    )
    rated_df = spark.range(1000).selectExpr("id AS customer_id", "id % 400 AS movie_id")
    with counting_rows(spark) as metrics:
        actual = collect_sorted_rows(
            recommend.recommend(
                FactorModel(3.0, customers_df, movies_df),
                customers_df,
                movies_df,
                rated_df,
                k=3,
            )
        )
    scores = np.cos(np.sqrt(np.arange(1000) + 0.3)[:, None] - np.arange(400))
    scores[np.arange(1000), np.arange(1000) % 400] = -np.inf
    assert [row[2] for row in actual] == np.argsort(-scores)[:, :3].ravel().tolist()
    assert 0 < metrics["shuffled"] < 40 * 1000


def test_tuning_driver_result_size_does_not_grow_with_catalogue_size(spark, tmp_path):
    def measure_result_bytes(cardinality):
        ratings_df = make_scattered_ratings(
            spark, cardinality, 60_000 // cardinality, cardinality
        )
        split = evaluation.split_holdout(
            ratings_df, ratings_df.where("customer_id < 5")
        )
        with counting_rows(spark) as metrics:
            factors.tune_hyperparameters(
                split,
                str(tmp_path),
                [factors.FactorSettings(rank, sweeps=2) for rank in (2, 4)],
            )
        return metrics["result_bytes"]

    assert 0 < measure_result_bytes(30_000) < measure_result_bytes(300) + 500_000


def test_holdout_driver_result_size_does_not_grow_with_probe_count(spark):
    ratings_df = materialize(make_scattered_ratings(spark, 20_000, 10, 50_000))

    def measure_result_bytes(num_customers):
        probes_df = ratings_df.where(f"customer_id < {num_customers}")
        with counting_rows(spark) as metrics:
            training_df, holdout_df = evaluation.split_holdout(ratings_df, probes_df)
        assert (training_df.count(), holdout_df.count()) == (
            ratings_df.count() - probes_df.count(),
            probes_df.count(),
        )
        return metrics["result_bytes"]

    assert 0 < measure_result_bytes(15_000) < measure_result_bytes(15) + 200_000


def test_factor_model_iterations_do_not_reshuffle_ratings(spark, unbroadcast_spark):
    ratings_df = make_scattered_ratings(unbroadcast_spark, 10_000, 20, 200)

    def measure_shuffle_bytes(iterations):
        with counting_rows(spark) as metrics:
            factors.fit(ratings_df, factors.FactorSettings(sweeps=iterations))
        return metrics["shuffled_bytes"]

    assert (
        0 < measure_shuffle_bytes(2) - measure_shuffle_bytes(1) < 2 * ratings_df.count()
    )


def test_recommend_most_liked_shuffles_only_target_customer_ratings(spark):
    session = create_session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    ratings_df = make_scattered_ratings(session, 5000, 10, 100)
    customers_df = session.range(20).toDF("customer_id")
    with counting_rows(spark) as metrics:
        assert (
            len(similarity.recommend_most_liked(ratings_df, customers_df).collect())
            == 5 * 20
        )
    assert 0 < metrics["shuffled"] < ratings_df.count() / 10


def make_staged_ratings(ids_df, customer, movie, day_offset="0", rating="3"):
    """Build valid staged ratings from SQL expressions over `id`. `day_offset` is relative to Monday, 2005-01-03."""
    return ids_df.selectExpr(
        "id AS seq",
        "DATE '2006-01-02' AS delivered_on",
        f"bigint({movie}) AS movie_id",
        f"bigint({customer}) AS customer_id",
        f"int({rating}) AS rating",
        f"string(DATE '2005-01-03' + int({day_offset})) AS rating_date",
    )


def test_trending_aggregates_only_candidates_and_finds_top_movie_that_tops_no_single_week(
    spark, tmp_path
):
    long_tail_df = make_staged_ratings(spark.range(20_000), "id", "id", "id % 4 * 7")
    weekly_top_df = make_staged_ratings(
        spark.range(400), "id", "-1 - id % 4", "id % 4 * 7"
    )
    steady_movie_df = make_staged_ratings(spark.range(99), "id", "-9", "id % 3 * 7")
    late_batch_df = make_staged_ratings(
        spark.range(5), "id", "IF(id < 2, -9, -8)", "21"
    )
    job = activity.trending_movies_job(late_batch_df, k=1)
    draft = Snapshot.open(spark, str(tmp_path)).edit()

    def get_top_movie():
        return (
            draft.read(activity.TRENDING_MOVIES)
            .where("window_start = DATE '2005-01-03'")
            .first()[2:]
        )

    with counting_rows(spark) as metrics:
        job.update(long_tail_df.union(weekly_top_df).union(steady_movie_df), draft)
    assert get_top_movie() == (-4, 100) and 0 < metrics["shuffled"] < 5 * 20_000
    job.update(late_batch_df, draft)
    assert get_top_movie() == (-9, 101)


def task_memory(spark, job, size):
    """Run `job` on one partition of `size` ratings plus a duplicate; return the row count and peak task memory."""
    staged_df = make_staged_ratings(
        spark.range(size + 1, numPartitions=1),
        f"id % {size} div 5",
        "id % 5",
        rating="1 + sign(id)",
    )
    with counting_rows(spark) as metrics:
        row_count = materialize(job(materialize(staged_df))).count()
    return row_count, metrics["task_memory"]


def test_latest_ratings_task_memory_does_not_grow_with_file_size(spark):
    def job(staged_df):
        return get_latest_ratings(staging.get_deduplicated_facts(staged_df))

    (_, small_peak_bytes), (row_count, large_peak_bytes) = (
        task_memory(spark, job, size) for size in (200_000, 2_000_000)
    )
    assert row_count == 2_000_000 and large_peak_bytes < small_peak_bytes + 64 * 1024**2
