import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from reelstar.llm import incidence, jaccard_join, queries
from reelstar.llm.batches import Ragged
from reelstar.llm.corpus import Corpus
from reelstar.llm.jaccard_join import jaccard_groups, deduplicate_by_jaccard
from tests.llm.support import documents, make_edge_case_rows, prose, split_on_whitespace
from tests.support import sort_rows, collect_sorted_rows


def find_groups_brute_force(rows, threshold=Fraction(4, 5), width=5):
    def get_shingles(text):
        words = split_on_whitespace((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}

    shingles = [get_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if not shingles[a].isdisjoint(shingles[b]) and len(
            shingles[a] & shingles[b]
        ) >= threshold * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                groups[a] | groups[b],
            )
            for i in merged:
                groups[i] = merged
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        zip(
            (row[0] for row in rows),
            map(len, shingles),
            component_ids,
            degrees,
            strict=True,
        )
    )


def generate_near_duplicates(seed):
    """Generate texts with cumulative random edits and boilerplate, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    footer = split_on_whitespace(prose(999, 12))
    texts = []
    for base_seed, size in enumerate([3, 8, 20, 60, 60, 150, 400]):
        variants = [split_on_whitespace(prose(base_seed, size))]
        for _ in range(35):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 60)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 2)] = rng.choices(
                    ["x", "y"], k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += [" ".join(words + footer * rng.randint(0, 1)) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("dense_share", [0, 0.05, 2])
def test_sparse_and_dense_overlap_counts_match_matrix_product(monkeypatch, dense_share):
    for name, value in {
        "DENSE_SHARE": dense_share,
        "STRIP_PRODUCTS": 50,
        "STRIP_COLUMNS": 7,
    }.items():
        monkeypatch.setattr(incidence, name, value)
    a, b = (
        np.random.default_rng(n_rows).random((n_rows, 60)) < np.linspace(0, 0.6, 60)
        for n_rows in (20, 30)
    )
    sparse_matrices = [
        Ragged(np.nonzero(matrix)[1], matrix.sum(axis=1)) for matrix in (a, b)
    ]
    assert np.array_equal(
        incidence.overlap_counts(*sparse_matrices), a.astype(int) @ b.T
    )


def test_matches_brute_force_with_small_blocks_and_broadcast_disabled(
    unbroadcast_spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SUM_BLOCK_ENTRIES", 1000)
    monkeypatch.setattr(jaccard_join, "TILE_BLOCK_ROWS", 5)
    rows = generate_near_duplicates(0)
    assert collect_sorted_rows(
        jaccard_groups(documents(unbroadcast_spark, rows))
    ) == find_groups_brute_force(rows)


def test_supports_custom_threshold_and_shingle_width(spark):
    rows = generate_near_duplicates(1)
    assert collect_sorted_rows(
        jaccard_groups(documents(spark, rows), 0.5, 2)
    ) == find_groups_brute_force(rows, Fraction(1, 2), 2)


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    rows = make_edge_case_rows() + [
        (200, "a b c d e f g h i"),
        (201, "A B\tC d e f g h"),
        (202, "a b c d e f g"),
        (203, "TWO words"),
        (204, "École"),
        (205, "école"),
        (206, prose(100, 29_000)),
        (207, prose(106)),
    ]
    result = collect_sorted_rows(jaccard_groups(documents(spark, rows)))
    assert result == find_groups_brute_force(rows)
    assert [row[2] for row in result if 200 <= (row[0] or 0) <= 207] == [
        200,
        200,
        202,
        4,
        204,
        205,
        100,
        207,
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    near_dup = prose(1, 200) + " more"
    rows = [
        (5, prose(1, 200)),
        (3, near_dup),
        (3, near_dup),
        (None, near_dup),
        (None, prose(2)),
        (None, prose(2)),
    ]
    docs = documents(
        spark, rows + [(7, ""), (8, "")] + [(n, prose(3)) for n in range(10, 300)]
    )
    deduped_df = deduplicate_by_jaccard(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (None, prose(2)),
        (3, near_dup),
        (7, ""),
        (8, ""),
        (10, prose(3)),
    ]


def test_templated_pages_avoid_quadratic_work(spark):
    pages_df = spark.range(100_000).selectExpr(
        "id AS doc_id", f"'{prose(1, 15)} visit ' || id AS text"
    )
    assert collect_sorted_rows(
        jaccard_groups(pages_df).groupBy("component_id", "n_links").count()
    ) == [(0, 99_999, 100_000)]


def test_variants_below_threshold_are_grouped_only_via_common_neighbour(spark):
    rows = [(n, f"{prose(n // 3, 14)} own{n} words{n}") for n in range(6)] + [
        (6, prose(1, 14))
    ]
    assert [
        row[2:] for row in collect_sorted_rows(jaccard_groups(documents(spark, rows)))
    ] == [
        *[(0, 0), (1, 0), (2, 0)],
        *[(3, 1), (3, 1), (3, 1), (3, 3)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_data):
    rows = collect_sorted_rows(
        Corpus(spark, small_data).documents.select("doc_id", "text")
    )
    assert collect_sorted_rows(
        queries.jaccard_join(spark, small_data)
    ) == find_groups_brute_force(rows)
