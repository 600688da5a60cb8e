import random
import string

import pytest

from reelstar.llm import queries
from reelstar.llm.corpus import Corpus
from reelstar.llm.decontamination import (
    LeakSearchConfig,
    drop_leaking_documents,
    find_leaks,
)
from reelstar.operators.tables import create_literal_df
from tests.llm.support import (
    assert_no_shuffle,
    documents,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
)
from tests.support import sort_rows, collect_sorted_rows


def make_benchmark_df(spark, rows):
    return create_literal_df(spark, list(rows), "item_id bigint, text string")


def find_leaks_brute_force(rows, items, threshold=0.8):
    def get_shingles(text):
        words = split_on_whitespace(
            (text or "").lower().translate(str.maketrans(string.punctuation, " " * 32))
        )
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    benchmark_shingles = [(item_id, get_shingles(text)) for item_id, text in set(items)]
    overlaps = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in rows
        )
        for item_id, item_shingles in benchmark_shingles
    ]
    return sort_rows(row for row in overlaps if row[3] and row[3] / row[2] >= threshold)


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(min_containment=0.3, block_bytes=3000)],
)
def test_full_partial_and_split_leaks_match_brute_force_across_item_sizes(
    spark, search
):
    rng = random.Random(0)
    items = [
        (n, prose(1000 + n, size))
        for n, size in enumerate([5, 6, 9, 14, 21, 36, 37, 70, 300])
    ]
    rows = []
    for n in range(200):
        doc_words = split_on_whitespace(prose(n, rng.choice([5, 200, 3000])))
        item_words = split_on_whitespace(rng.choice(items)[1])
        item_words = item_words[
            : round(len(item_words) * rng.choice([1, 1, 0.9, 0.85, 0.5]))
        ]
        split_at = rng.choice([0, len(item_words) // 2])
        for part in (item_words[:split_at], item_words[split_at:]):
            insert_at = rng.randint(0, len(doc_words))
            doc_words[insert_at:insert_at] = part
        rows.append((n, " ".join(doc_words)))
    docs = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    expected = find_leaks_brute_force(rows, items, search.min_containment)
    assert (
        collect_sorted_rows(find_leaks(docs, benchmark_df, search).drop("containment"))
        == expected
    )
    clean_ids = collect_sorted_rows(
        drop_leaking_documents(docs, benchmark_df, search).select("doc_id")
    )
    assert (
        clean_ids == sorted({row[:1] for row in rows} - {row[:1] for row in expected})
        and 0 < len(clean_ids) < 150
    )


def test_handles_case_punctuation_short_items_and_exact_threshold(spark):
    items = [(1, "été b c d e f g h i"), (2, "just three words"), (3, "yes")]
    texts = [
        "ÉTÉ, B! C\n'D' e f g h",
        "été b c d e f g",
        "x just three words y",
        "just three yes words",
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(leaks_df) == [(0, 1, 5, 4, 0.8), (2, 2, 1, 1, 1.0)]


def test_shared_template_is_not_reported_as_leak(spark):
    template = "read the passage below and answer the question"
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{template} {prose(10_000 + n, 8)}") for n in range(5000)]
    )
    rows = [(n, f"{template} " * 5) for n in range(2000)] + [
        (2000, f"{template} {prose(10_042, 8)}")
    ]
    assert collect_sorted_rows(
        find_leaks(documents(spark, rows).coalesce(1), benchmark_df)
    ) == [(2000, 42, 12, 12, 1.0)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rows = make_edge_case_rows()
    tail = " ".join(split_on_whitespace(prose(100, 30_000))[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, tail),
        (4, prose(101, 20)),
        (4, prose(101, 20)),
        (None, prose(106, 20)),
    ]
    docs = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    leaks_df = find_leaks(docs, benchmark_df).select("doc_id", "item_id")
    assert collect_sorted_rows(leaks_df) == [(None, None), (100, 3), (101, 4), (101, 4)]
    clean_df = drop_leaking_documents(docs, benchmark_df)
    assert clean_df.columns == docs.columns and clean_df.count() == len(rows) - 4


def test_empty_tables_and_empty_texts_have_no_leaks(spark):
    benchmark_df = make_benchmark_df(spark, [(1, prose(1))])
    assert find_leaks(documents(spark, []), benchmark_df).count() == 0
    assert find_leaks(documents(spark, [(1, None), (2, "")]), benchmark_df).count() == 0
    assert (
        drop_leaking_documents(
            documents(spark, [(1, prose(1))]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_matches_brute_force_without_shuffle(spark, medium_data):
    corpus = Corpus(spark, medium_data)
    result = queries.benchmark_leaks(spark, medium_data)
    assert_no_shuffle(result)
    expected = find_leaks_brute_force(
        collect_sorted_rows(corpus.documents.select("doc_id", "text")),
        collect_sorted_rows(corpus.benchmark),
    )
    assert expected and collect_sorted_rows(result.drop("containment")) == expected
