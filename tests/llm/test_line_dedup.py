import random
from itertools import pairwise
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstar.llm import line_dedup, queries
from reelstar.llm.corpus import Corpus
from reelstar.llm.line_dedup import MIN_BLOCK_CHARS, remove_repeated_blocks
from reelstar.llm.patience import MatchingBlock, align, find_matching_blocks
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import sort_rows, collect_sorted_rows

SEQUENCES = st.lists(st.integers(0, 7), max_size=25)


def get_deduplicated_texts(spark, texts, **options):
    result = remove_repeated_blocks(documents(spark, enumerate(texts)), **options)
    return [row.text for row in result.orderBy("doc_id").collect()]


def test_unique_lines_anchor_the_alignment():
    assert align("xxxAy", "zAxxx") == [(1, 3)]
    assert align("pAxxBq", "rAxxBs") == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert find_matching_blocks("ABCDE", "DExABC") == [
        MatchingBlock(0, 3, 2),
        MatchingBlock(3, 0, 3),
    ]


@given(SEQUENCES, SEQUENCES)
def test_alignment_is_monotonic_and_blocks_cover_exactly_the_common_lines(
    earlier, later
):
    matches = align(earlier, later)
    assert all(later[index] == earlier[source_index] for index, source_index in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(matches))
    blocks = find_matching_blocks(earlier, later)
    assert all(
        later[start : start + n] == earlier[src_start : src_start + n]
        for start, src_start, n in blocks
    )
    covered = {index for start, _, n in blocks for index in range(start, start + n)}
    assert covered == {index for index, line in enumerate(later) if line in earlier}


def test_removes_blocks_from_later_document_and_keeps_incidental_matches(spread_spark):
    first = prose(1, 40, 5)
    second = prose(2, 40, 5)
    unique_line = prose(3, 8)
    original = f"{first}\nYes.\n{second}"
    texts = [
        original,
        f"{second}\n{unique_line}\n  {first} ",
        f"Yes.\n{prose(4)}",
        original,
    ]
    assert get_deduplicated_texts(spread_spark, texts) == [
        texts[0],
        unique_line,
        texts[2],
        "",
    ]
    report = (
        remove_repeated_blocks(documents(spread_spark, enumerate(texts)))
        .where("doc_id = 1")
        .first()
    )
    assert (report.n_lines, report.n_removed_lines, report.blocks) == (
        17,
        16,
        [(0, 8, 0), (9, 8, 0)],
    )


def test_keeps_first_copy_of_passage_and_footers_of_non_overlapping_documents(spark):
    passage = prose(0, 60, 6)
    texts = [f"{passage}\n{prose(n)}\nAll rights reserved." for n in range(1, 41)]
    clean = [f"{prose(n)}\nAll rights reserved." for n in range(41, 81)]
    assert get_deduplicated_texts(spark, [*texts, *clean]) == [
        texts[0],
        *map(prose, range(2, 41)),
        *clean,
    ]


def test_minimum_size_block_triggers_removal_of_shorter_blocks_in_same_document_pair(
    spark,
):
    texts = ["abc\nde\nx\nfg\nhi", "abc\nde\ny\nfg\nhi", "abc\nz\nfg\nhi"]
    assert get_deduplicated_texts(spark, texts, min_block_chars=5) == [
        texts[0],
        "y",
        texts[2],
    ]


def test_empties_fully_duplicated_document_regardless_of_length(spark):
    texts = ["a\nx\nb", "a\nb", " a\n\nb", "p\nb\na\nq", "b\na", "x", "x\nown"]
    assert get_deduplicated_texts(spark, texts) == [
        *texts[:2],
        "",
        texts[3],
        "",
        "",
        texts[6],
    ]


def test_removes_block_whose_lines_first_appeared_non_contiguously(spark):
    a, b, c = (letter * 60 for letter in "abc")
    texts = [f"{a}\nx\n{b}\ny\n{c}", *[f"{a}\n{b}\n{c}"] * 3]
    assert get_deduplicated_texts(spark, texts) == [*texts[:2], "", ""]


def test_removes_all_short_line_blocks_found_by_brute_force(spread_spark):
    rng = random.Random(0)
    line_pool = [letter * (1 + n % 5) for n, letter in enumerate("abcdefghijkl")]
    docs = [rng.sample(line_pool, rng.randint(1, 9)) for _ in range(150)]
    result = remove_repeated_blocks(
        documents(spread_spark, enumerate(map("\n".join, docs))), min_block_chars=7
    )
    seen = set()
    for lines, row in zip(docs, result.orderBy("doc_id").collect(), strict=True):
        spans = {
            tuple(lines[start:end])
            for end in range(len(lines) + 1)
            for start in range(end)
        }
        block_lines = {
            line for span in spans & seen if len("".join(span)) >= 7 for line in span
        }
        assert (
            block_lines
            <= set(lines) - set(row.text.split())
            <= {line for line in lines if (line,) in seen}
        )
        seen |= spans


@pytest.mark.parametrize("holders", [16, 17, 3000])
def test_removes_block_regardless_of_document_frequency(spark, holders):
    longer, shorter = "a" * 70, "b" * 53
    texts = [shorter, *(f"own {n}\n{longer}\n{shorter}" for n in range(holders))]
    assert get_deduplicated_texts(spark, texts) == [
        *texts[:2],
        *(f"own {n}" for n in range(1, holders)),
    ]


def test_block_matching_ignores_blank_lines(spark):
    passage = prose(1, 40, 5)
    assert (
        get_deduplicated_texts(
            spark, [passage, "own\n\n" + passage.replace("\n", "\r\n\r\n") + "\nend"]
        )[1]
        == "own\n\nend"
    )


def test_long_texts_overlapping_thousands_of_documents_avoid_quadratic_work(
    spark, monkeypatch
):
    quotes = [prose(n, 24, 24) for n in range(3000)]
    book = [prose(n, 24, 24) for n in range(3000, 9000)]
    edited = [line if n % 2 else f"{line} Edited." for n, line in enumerate(book)]
    texts = [
        *quotes,
        "\n".join(book),
        "\n".join(edited),
        "\n".join(quotes),
        *book[:3000],
    ]
    align_spy = Mock(wraps=line_dedup._aligned_blocks)
    monkeypatch.setattr(line_dedup, "_aligned_blocks", align_spy)
    assert get_deduplicated_texts(spark, texts) == [
        *quotes,
        "\n".join(book),
        "\n".join(edited[::2]),
        *[""] * 3001,
    ]
    assert (
        align_spy.call_args.args[0]
        .selectExpr("sum(size(lines) + size(source_lines))")
        .first()[0]
        == 18_000
    )


def test_non_contiguous_lines_in_earlier_document_do_not_form_a_block(spark):
    assert (
        get_deduplicated_texts(spark, ["abc\nx\nde", "abc\nde"], min_block_chars=5)[1]
        == "abc\nde"
    )


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    rows = make_edge_case_rows()
    result = remove_repeated_blocks(
        documents(spark, [*rows, (None, prose(100, 30_000)), (500, prose(103))])
    )
    assert collect_sorted_rows(result.select("doc_id", "text")) == sort_rows(
        [*rows, (None, ""), (500, "")]
    )
    assert remove_repeated_blocks(documents(spark, [])).count() == 0


def test_query_removes_all_long_duplicate_lines_and_keeps_first_occurrences(
    spark, medium_data
):
    texts, seen = (
        dict(Corpus(spark, medium_data).documents.select("doc_id", "text").collect()),
        set(),
    )
    result = queries.line_dedup(spark, medium_data).orderBy("doc_id").collect()
    assert [row.doc_id for row in result] == sorted(texts) and any(
        row.blocks for row in result
    )
    for row in result:
        before, after = (
            {line.strip() for line in text.split("\n")}
            for text in (texts[row.doc_id], row.text)
        )
        assert before - after <= seen
        assert all(len(line) < MIN_BLOCK_CHARS for line in after & seen)
        seen |= before
