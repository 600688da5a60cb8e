import random
import re
from collections import Counter

import pytest

from reelstar.llm import queries
from reelstar.llm.corpus import Corpus
from reelstar.llm.quality_rules import (
    BASE_COUNTS,
    Threshold,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.support import (
    assert_no_python_udfs,
    assert_no_shuffle,
    documents,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
)
from tests.support import sort_rows, collect_sorted_rows


def compute_expected_base_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def assert_base_metrics_match(result, rows):
    expected = sort_rows(compute_expected_base_metrics(*row) for row in rows)
    assert (
        collect_sorted_rows(result.select("doc_id", *BASE_COUNTS, "base_failed"))
        == expected
    )


def test_counts_match_brute_force_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "A\n", "#\t", "\n", " \n", "😀\r\n"]
    rows = make_edge_case_rows() + [
        (200 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    assert_base_metrics_match(evaluate_quality(documents(spark, rows)), rows)


def test_reports_failed_rule_for_each_quality_issue(spark):
    words = split_on_whitespace(prose(1, 120))
    texts = {
        (): prose(1),
        ("too_short",): "the cat sat",
        ("repeated_phrases",): f"{prose(1, 20)} {prose(1, 20)}",
        ("odd_word_length",): " ".join(
            word if len(word) < 4 else word * 4 for word in words
        ),
        ("many_symbols",): " ".join(
            word if len(word) < 4 else f"#{word}" for word in words
        ),
        ("few_stop_words",): " ".join(word for word in words if len(word) > 3),
        ("repeated_lines",): prose(1, 120, 60) + "\nhome" * 5,
        ("mostly_bullets",): "- " + prose(1).replace("\n", "\n- "),
        ("cut_off_lines",): prose(1).replace(".", "..."),
    }
    result = (
        evaluate_quality(documents(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row.failed_rules) for row in result] == list(texts)
    assert [row.doc_id for row in result if row.kept] == [0]


def test_value_at_exact_threshold_passes(spark):
    def make_text(n_fillers):
        return "a b c d e " + " ".join(f"w{n}" for n in range(n_fillers)) + " a b c d e"

    rows = [(1, make_text(40)), (2, make_text(39)), (3, prose(3, 10)), (4, prose(3, 9))]
    assert collect_sorted_rows(
        filter_by_quality(documents(spark, rows), []).select("doc_id")
    ) == [(1,), (3,)]


def test_custom_thresholds_are_applied_and_validated(spark):
    docs = documents(spark, [(1, prose(1)), (2, prose(2).upper())])
    assert collect_sorted_rows(
        filter_by_quality(docs, [Threshold("loud", "capital_ratio", high=0.5)]).select(
            "doc_id"
        )
    ) == [(1,)]
    with pytest.raises(ValueError, match="Unknown statistics"):
        evaluate_quality(docs, [Threshold("typo", "captial_ratio")])


def test_passing_rows_are_unchanged_and_empty_input_is_supported(spark):
    docs = documents(spark, make_edge_case_rows())
    assert collect_sorted_rows(filter_by_quality(docs)) == collect_sorted_rows(
        docs.where("text LIKE '%.'")
    )
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_query_agrees_with_labels_without_python_udfs_or_shuffle(spark, medium_data):
    corpus = Corpus(spark, medium_data)
    result = queries.quality_rules(spark, medium_data)
    assert_no_python_udfs(result)
    assert_no_shuffle(result)
    assert_base_metrics_match(
        result, corpus.documents.select("doc_id", "text").collect()
    )
    labelled_df = result.join(corpus.labels, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rate_by_label = dict(labelled_df.groupBy("quality").avg("kept").collect())
    assert pass_rate_by_label[1] > 0.95 and pass_rate_by_label[0] < 0.1
