import zlib

import numpy as np
import pytest

from reelstar.llm import queries
from reelstar.llm.corpus import Corpus
from reelstar.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from reelstar.llm.rule_ensemble import Condition, fit_rule_ensemble
from reelstar.operators.tables import create_literal_df
from tests.llm.support import (
    assert_no_python_udfs,
    assert_no_shuffle,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import sort_rows, collect_sorted_rows


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def test_sparse_rule_ensemble_learns_feature_interaction_despite_label_noise():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 6))
    true_labels = (features[:, 0] > 0.5) & (features[:, 1] <= 0.4) | (
        features[:, 2] > 0.9
    )
    noisy_labels = (true_labels ^ (rng.random(len(true_labels)) < 0.05)).astype(float)
    intercept, rules = fit_rule_ensemble(
        features[:4000], noisy_labels[:4000], trees=30, depth=3, seed=0
    )
    logits = intercept + sum(
        weight
        * np.all(
            [(features[4000:, c.feature] > c.threshold) == c.above for c in conditions],
            axis=0,
        )
        for conditions, weight in rules.items()
    )
    assert np.mean((logits > 0) == true_labels[4000:]) > 0.97
    assert len(rules) < 100 and max(map(len, rules)) > 1


def test_compiled_rules_match_manually_computed_scores(spark):
    rules = {
        (Condition(0, True, 2.0),): 2.0,
        (Condition(0, True, 1.0), Condition(1, False, 0.0)): 1.0,
    }
    model = QualityModel(("n_words", "symbol_ratio"), -1.0, rules)
    docs = documents(spark, enumerate([None, "a b", "a b #", "a b c"]))
    _, scores, predicted = zip(
        *collect_sorted_rows(score_quality(docs, model)), strict=True
    )
    assert scores == pytest.approx(1 / (1 + np.exp([1, 0, -1, -2])))
    assert predicted == (0, 1, 1, 1)
    assert model.describe() == [
        "+2.00 if n_words > 2",
        "+1.00 if n_words > 1 and symbol_ratio <= 0",
    ]


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = make_edge_case_rows() + [
        (200 + n, prose(n).replace(" ", " | " if n % 2 else " ")) for n in range(60)
    ]
    labels = [(200 + n, 1 - n % 2) for n in range(50)] + [
        (None, 1),
        (0, 0),
        (101, 1),
        (101, 1),
        (102, None),
        (999, 1),
    ]
    docs = documents(spark, rows)
    scored = collect_sorted_rows(
        score_quality(docs, fit_quality_model(docs, make_labels_df(spark, labels)))
    )
    assert [row[:1] for row in scored] == sort_rows(row[:1] for row in rows)
    scores = {doc_id: score for doc_id, score, _ in scored}
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]
    assert [scores[250 + n] > 0.5 for n in range(10)] == [n % 2 == 0 for n in range(10)]


def test_score_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark):
    docs = documents(spark, [(1, "a"), (2, "b")])
    for labels, prior in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = fit_quality_model(docs, make_labels_df(spark, labels))
        assert [
            row.score for row in score_quality(docs, model).collect()
        ] == pytest.approx([prior] * 2)
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, make_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )


def test_query_is_accurate_on_held_out_labels_without_python_udfs_or_shuffle(
    spark, medium_data
):
    result = queries.quality_classifier(spark, medium_data)
    assert_no_python_udfs(result)
    assert_no_shuffle(result)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = result.join(Corpus(spark, medium_data).labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )
