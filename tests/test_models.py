from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelstar.models import block_kernels, evaluation, factors, recommend, vote_blocks
from reelstar.models.factors import FactorModel, FactorSettings
from reelstar.operators.tables import create_literal_df
from reelstar.queries import models
from reelstar.queries.etl import write_rating_blocks
from reelstar.scratch import OUTPUT_SETTING, scratch_scope
from reelstar.sources.block_files import write_prediction_files
from tests.support import (
    RATING_SCHEMA,
    assert_same_rows,
    collect_sorted_rows,
    select,
    create_session_with_settings,
    list_visible_files,
    write_dataset,
)

PROBE_FEATURES_SQL = """
    SELECT coalesce(movie_mean, global_mean), coalesce(customer_mean, global_mean), rating FROM probe_features"""


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_effects_match_reference_implementation(request, spark, data):
    data_dir = request.getfixturevalue(data)
    ratings = select(data_dir, "SELECT * FROM votes")
    global_mean = fmean(rating for *_, rating in ratings) if ratings else 0
    ratings_by_entity = defaultdict(list)
    effects = defaultdict(float)
    for customer, movie, rating in ratings:
        ratings_by_entity["movie", movie].append((("customer", customer), rating))
        ratings_by_entity["customer", customer].append((("movie", movie), rating))
    for entity_type, penalty in [("movie", 25), ("customer", 10)] * 10:
        for entity, history in ratings_by_entity.items():
            if entity[0] == entity_type:
                effects[entity] = sum(
                    rating - global_mean - effects[other] for other, rating in history
                ) / (len(history) + penalty)
    expected = [
        (*entity, len(history), global_mean + effects[entity])
        for entity, history in ratings_by_entity.items()
    ]
    assert_same_rows(
        collect_sorted_rows(models.movie_and_customer_effects(spark, data_dir)),
        expected,
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_linear_blend_matches_least_squares(request, spark, data):
    data_dir = request.getfixturevalue(data)
    probe_data = np.array(select(data_dir, PROBE_FEATURES_SQL))
    design = np.column_stack([np.ones(len(probe_data)), probe_data[:, :2]])
    weights = np.linalg.lstsq(design, probe_data[:, 2])[0]
    expected = (
        len(probe_data),
        *weights,
        root_mean_square(design @ weights - probe_data[:, 2]),
    )
    assert collect_sorted_rows(models.probe_linear_blend(spark, data_dir)) == [
        pytest.approx(expected)
    ]


@pytest.mark.parametrize(
    "training, held_out",
    [
        ([], []),
        ([], [(1, 1, 3), (2, 2, 4), (3, 3, 5)]),
        ([(1, 9, 1), (2, 9, 2), (3, 9, 4)], [(1, 1, 3), (2, 1, 4), (3, 1, 1)]),
        ([(1, 1, 1), (2, 2, 2), (3, 3, 4)], [(1, 2, 3), (2, 3, 4)]),
    ],
    ids=["no votes", "no training", "constant feature", "collinear features"],
)
def test_linear_blend_is_null_without_unique_solution(spark, training, held_out):
    split = evaluation.Split(
        *(
            create_literal_df(spark, ratings, RATING_SCHEMA)
            for ratings in (training, held_out)
        )
    )
    assert collect_sorted_rows(evaluation.linear_blend(split)) == [
        (len(held_out), None, None, None, None)
    ]


def test_factor_model_beats_movie_mean_baseline_and_writes_probe_rmse(
    spark, medium_data, tmp_path
):
    baseline = np.array(select(medium_data, PROBE_FEATURES_SQL))
    actual, predicted = np.array(
        collect_sorted_rows(
            models.probe_factor_model(spark, medium_data, str(tmp_path))
        )
    )[:, 2:].T
    saved_metrics = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "probe_error"))
    )
    assert_same_rows(
        saved_metrics, [(len(actual), root_mean_square(predicted - actual))]
    )
    assert sorted(actual) == sorted(baseline[:, 2])
    assert 1 <= predicted.min() and predicted.max() <= 5
    assert root_mean_square(predicted - actual) <= 0.9 * root_mean_square(
        baseline[:, 0] - baseline[:, 2]
    )


def test_customer_factors_match_ridge_regression_solution(
    unbroadcast_spark, awkward_data
):
    ratings = select(awkward_data, "SELECT * FROM votes")
    settings = FactorSettings(
        rank=2, penalty=2.0, penalty_per_vote=0.1, bias_penalty=0.5, sweeps=1
    )
    model = factors.fit(
        create_literal_df(unbroadcast_spark, ratings, RATING_SCHEMA), settings
    )
    weights_by_movie = {
        movie: weights for movie, *weights in collect_sorted_rows(model.movies)
    }
    for customer, *weights in collect_sorted_rows(model.customers):
        history = [
            (weights_by_movie[movie], rating)
            for rater, movie, rating in ratings
            if rater == customer
        ]
        design = np.array([[1, *movie_weights[1:]] for movie_weights, _ in history])
        target = np.array(
            [
                rating - model.mean - movie_weights[0]
                for movie_weights, rating in history
            ]
        )
        penalties = np.diag([0.5, 2 + 0.1 * len(history), 2 + 0.1 * len(history)])
        assert weights == pytest.approx(
            np.linalg.solve(design.T @ design + penalties, design.T @ target)
        )


@pytest.mark.parametrize(
    "block, giant", [(100, 1000), (20, 40), (100, 5)], ids=["no giant", "one", "many"]
)
def test_multi_block_als_iteration_matches_direct_least_squares(
    spark, monkeypatch, block, giant
):
    monkeypatch.setattr(vote_blocks, "BLOCK_VOTES", block)
    monkeypatch.setattr(vote_blocks, "GIANT_VOTES", giant)
    monkeypatch.setattr(vote_blocks, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(vote_blocks, "SOLVER_SHARES", 40)
    monkeypatch.setattr(block_kernels, "SHEET_VOTES", 7)
    rng = np.random.default_rng(0)
    # One movie is rated by every customer and one customer rates every movie, so both exceed SHEET_VOTES.
    pairs = [
        (c, m)
        for c in range(80)
        for m in range(50)
        if c * m == 0 or rng.random() < 1 / m
    ]
    ratings = [
        ((c - 40) << 40, (m - 25) << 40, int(rng.integers(1, 6))) for c, m in pairs
    ]
    ratings_df = create_literal_df(spark, ratings, RATING_SCHEMA)
    before, after = (
        factors.fit(ratings_df, FactorSettings(3, 2.0, 0.1, 0.5, iterations))
        for iterations in (1, 2)
    )

    def solve_factors(key_index, fixed_factors_df):
        weights = {
            fixed_id: vector
            for fixed_id, *vector in collect_sorted_rows(fixed_factors_df)
        }
        solutions = []
        for entity_id in {row[key_index] for row in ratings}:
            samples = np.array(
                [
                    (row[2], *weights[row[1 - key_index]])
                    for row in ratings
                    if row[key_index] == entity_id
                ]
            )
            design = np.column_stack([np.ones(len(samples)), samples[:, 2:]])
            target = samples[:, 0] - before.mean - samples[:, 1]
            penalties = np.diag([0.5] + [2 + 0.1 * len(samples)] * 3)
            solutions.append(
                (
                    entity_id,
                    *np.linalg.solve(
                        design.T @ design + penalties, design.T @ target
                    ).tolist(),
                )
            )
        return solutions

    assert_same_rows(
        collect_sorted_rows(before.customers), solve_factors(0, before.movies)
    )
    assert_same_rows(
        collect_sorted_rows(after.movies), solve_factors(1, before.customers)
    )


def test_duplicate_probe_ratings_are_held_out_once(spark):
    ratings_df = create_literal_df(
        spark, [(1, 1, 5), (1, 2, 4), (2, 1, 3)], RATING_SCHEMA
    )
    probe_df = create_literal_df(
        spark, [(1, 2), (1, 2), (9, 9)], "customer_id bigint, movie_id bigint"
    )
    training_df, held_out_df = evaluation.split_holdout(ratings_df, probe_df)
    assert (collect_sorted_rows(training_df), collect_sorted_rows(held_out_df)) == (
        [(1, 1, 5), (2, 1, 3)],
        [(1, 2, 4)],
    )


def test_tuning_saves_model_with_lowest_rmse(spark, tmp_path):
    # Two customer groups with opposite preferences, which only a weakly regularized model can separate.
    ratings = [(c, m, 5 if (c + m) % 2 else 1) for c in range(30) for m in range(20)]
    subsets = [
        [row for i, row in enumerate(ratings) if (i % 7 == 0) == is_probe]
        for is_probe in (False, True)
    ]
    split = evaluation.Split(
        *(create_literal_df(spark, subset, RATING_SCHEMA) for subset in subsets)
    )
    grid = [
        FactorSettings(rank=1, penalty=penalty, sweeps=3) for penalty in (500.0, 0.5)
    ]
    low_penalty, high_penalty = (
        factors.tune_hyperparameters(split, str(tmp_path), grid)
        .orderBy("penalty")
        .collect()
    )
    assert (
        low_penalty.is_best
        and not high_penalty.is_best
        and low_penalty.rmse < 0.5 < high_penalty.rmse
    )
    predictions_df = FactorModel.load(spark, str(tmp_path)).predict(split.held_out)
    assert predictions_df.agg(evaluation.rmse(col("predicted_rating"))).first()[
        0
    ] == pytest.approx(low_penalty.rmse)


def test_recommendations_match_brute_force_scoring(unbroadcast_spark, monkeypatch):
    monkeypatch.setattr(recommend, "SHELF_MOVIES", 8)
    monkeypatch.setattr(recommend, "BUCKET_CUSTOMERS", 16)
    rng = np.random.default_rng(0)
    customer_weights = rng.normal(0, 0.6, (41, 3))
    movie_weights = rng.normal(0, 0.6, (70, 3))
    customer_weights[40] = movie_weights[60:] = 0
    catalogue = range(5, 70)
    rated_pairs = {
        (c, m)
        for c in range(40)
        for m in range(70)
        if rng.random() < [0.1, 0.6, 0.97, 1][c % 4]
    }

    def make_df(rows, schema):
        return create_literal_df(unbroadcast_spark, rows, schema)

    def make_factors_df(key, weights):
        rows = [(entity_id, *row) for entity_id, row in enumerate(weights.tolist())]
        return make_df(
            rows, f"{key} bigint, bias double, factor_1 double, factor_2 double"
        )

    actual_df = recommend.recommend(
        FactorModel(
            3.5,
            make_factors_df("customer_id", customer_weights[:40]),
            make_factors_df("movie_id", movie_weights[:60]),
        ),
        make_df([(customer,) for customer in range(41)], "customer_id bigint"),
        make_df([(movie,) for movie in catalogue], "movie_id bigint"),
        make_df(sorted(rated_pairs), "customer_id bigint, movie_id bigint"),
        k=5,
    )
    scores = (
        3.5
        + customer_weights[:, :1]
        + movie_weights[:, 0]
        + customer_weights[:, 1:] @ movie_weights[:, 1:].T
    ).tolist()
    expected = []
    for customer, movie_scores in enumerate(scores):
        top_k = sorted(
            (-movie_scores[movie], movie)
            for movie in catalogue
            if (customer, movie) not in rated_pairs
        )[:5]
        expected += [
            (customer, rank, movie, -neg_score, min(5, max(1, -neg_score)))
            for rank, (neg_score, movie) in enumerate(top_k, 1)
        ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_customer_without_valid_ratings_gets_recommendations(spark, tmp_path):
    ratings = [
        (1, 1, 5, "2005-01-01"),
        (2, 1, 2, "2005-01-01"),
        (1, 2, 9, "2005-01-01"),
        (1, None, 3, "2005-01-01"),
    ]
    tables = {
        "staged_ratings": [
            (seq, date(2005, 1, 3), *rating) for seq, rating in enumerate(ratings)
        ],
        "stored_movies": [(movie, "Title", 2000) for movie in range(1, 13)],
    }
    counts_df = (
        models.recommend_from_factor_model(spark, write_dataset(tmp_path, tables))
        .groupBy("customer_id")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(1, 10), (2, 10)]


def test_output_files_survive_scratch_cleanup(spark, awkward_data, tmp_path):
    session = create_session_with_settings(spark, {OUTPUT_SETTING: str(tmp_path)})
    with scratch_scope(session):
        for query in (
            models.tune_rating_model,
            models.qualifying_prediction_file,
            write_rating_blocks,
        ):
            query(session, awkward_data)
    assert FactorModel.load(spark, str(tmp_path / "model")).movies.count() > 0
    assert list_visible_files(tmp_path / "predictions") and list_visible_files(
        tmp_path / "blocks"
    )


def test_every_customer_gets_up_to_ten_unrated_catalogue_movies(spark, small_data):
    rated_pairs = set(select(small_data, "SELECT customer_id, movie_id FROM votes"))
    catalogue = {
        movie for (movie,) in select(small_data, "SELECT movie_id FROM stored_movies")
    }
    recommendations = defaultdict(set)
    for customer, _, movie, *_ in collect_sorted_rows(
        models.recommend_from_factor_model(spark, small_data)
    ):
        recommendations[customer].add(movie)
    for (customer,) in select(
        small_data,
        "SELECT DISTINCT customer_id FROM staged_ratings WHERE customer_id NOT NULL",
    ):
        unrated_movies = {
            movie for movie in catalogue if (customer, movie) not in rated_pairs
        }
        assert recommendations[customer] <= unrated_movies and len(
            recommendations[customer]
        ) == min(10, len(unrated_movies))


def test_qualifying_predictions_are_written_in_input_order(
    spark, awkward_data, tmp_path
):
    predictions_df = models.qualifying_prediction_file(spark, awkward_data)
    rows = collect_sorted_rows(predictions_df)
    assert [(row[0], *row[2:4]) for row in rows] == [
        *[(1, 1, customer) for customer in (None, 1, 1, 777)],
        *[(5, 888, None), (5, 888, 2), (5, 2, None)],
    ]
    predicted = [row[4] for row in rows]
    assert predicted[1] == predicted[2] and all(
        1 <= predicted[i] <= 5 for i in (1, 2, 3, 5)
    )
    write_prediction_files(predictions_df, str(tmp_path))
    assert {
        path.name: path.read_text().split() for path in list_visible_files(tmp_path)
    } == {
        "predictions_1.txt": ["1:", *map(str, predicted[1:4])],
        "predictions_5.txt": ["888:", str(predicted[5]), "2:"],
    }


def test_qualifying_predictions_correlate_with_movie_and_customer_means(
    spark, medium_data
):
    rows = collect_sorted_rows(models.qualifying_prediction_file(spark, medium_data))
    movie_means, customer_means = (
        dict(select(medium_data, f"SELECT {key}, avg(rating) FROM votes GROUP BY 1"))
        for key in ("movie_id", "customer_id")
    )
    samples = [
        (predicted, movie_means[m], customer_means[c])
        for *_, m, c, predicted in rows
        if m in movie_means and c in customer_means
    ]
    assert len(samples) >= 1000 and np.corrcoef(np.array(samples).T)[0].min() >= 0.25


def test_rating_styles_form_compact_clusters(spark, medium_data):
    shares_sql = ", ".join(
        f"avg((rating_value = {rating})::INT)" for rating in range(1, 6)
    )
    sql = f"SELECT customer_id, count(*), {shares_sql} FROM stored_ratings GROUP BY 1 HAVING count(*) >= 20"
    eligible_customers = sorted(select(medium_data, sql))
    actual = collect_sorted_rows(models.customer_rating_styles(spark, medium_data))
    assert [row[:2] for row in actual] == [row[:2] for row in eligible_customers]

    profiles = np.array([row[2:] for row in eligible_customers])
    segments = np.array([row[2] for row in actual])
    assert set(segments) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assigned_distances = distances[np.arange(len(profiles)), segments - 1]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.5 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


@pytest.mark.parametrize(
    "query",
    [
        models.probe_factor_model,
        models.qualifying_prediction_file,
        models.recommend_from_factor_model,
        models.customer_rating_styles,
    ],
)
def test_model_queries_return_no_rows_for_empty_input(spark, empty_data, query):
    assert collect_sorted_rows(query(spark, empty_data)) == []


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_tuning_marks_exactly_one_trial_as_best(request, spark, data):
    trials = models.tune_rating_model(spark, request.getfixturevalue(data)).collect()
    assert (
        len(trials) == len(factors.DEFAULT_GRID)
        and sum(trial.is_best for trial in trials) == 1
    )
