import math
from collections import Counter
from fractions import Fraction

import pytest

from reelstar.llm import mixing, queries
from reelstar.llm.mixing import (
    Sources,
    compute_damped_weights,
    mix_sources,
    schedule_mix,
)
from tests.llm.support import assert_no_python_udfs, documents, make_edge_case_rows
from tests.support import sort_rows, collect_sorted_rows


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, f"text {n}", None, source) for n, source in enumerate(sources)]
    )


def simulate_edf_schedule(weights, sizes):
    """Return the source of each slot under earliest-deadline-first scheduling, until a source is exhausted."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    slot_counts, order = Counter(), []
    while True:
        released = [
            name
            for name, share in shares.items()
            if math.floor(slot_counts[name] / share) <= len(order)
        ]
        next_source = min(
            released,
            key=lambda name: (math.ceil((slot_counts[name] + 1) / shares[name]), name),
        )
        if slot_counts[next_source] == sizes[next_source]:
            return order
        slot_counts[next_source] += 1
        order.append(next_source)


def assert_within_one_block(schedule):
    mixed = [row for row in schedule if row.in_mix]
    weights = {row.source: row.weight for row in mixed}
    source_by_slot = {row.slot: row.source for row in mixed}
    slot_counts = Counter()
    assert sorted(source_by_slot) == list(range(len(source_by_slot)))
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    for slot in range(len(source_by_slot)):
        slot_counts[source_by_slot[slot]] += 1
        assert all(
            abs(slot_counts[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )


@pytest.mark.parametrize(
    "weights",
    [{"a": 12, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}, {"a": 5, "b": 3, "c": 2}],
)
def test_schedule_matches_sequential_edf_simulation(spread_spark, weights):
    sizes = {name: 200 if name == "a" else 31 for name in weights}
    schedule = (
        schedule_mix(make_corpus_df(spread_spark, sizes), weights)
        .orderBy("slot")
        .collect()
    )
    assert [row.source for row in schedule if row.in_mix] == simulate_edf_schedule(
        weights, sizes
    )
    assert len({row.position for row in schedule}) == sum(sizes.values())
    assert_within_one_block(schedule)


@pytest.mark.parametrize("stretch_bits", [7, 14])
def test_weights_are_not_rounded_to_simple_fractions(spark, monkeypatch, stretch_bits):
    weights = {"a": 600_011, "b": 250_007, "c": 130_003, "d": 19_997, "e": 199}
    sizes = {"a": 200, "b": 90, "c": 50, "d": 8, "e": 2}
    monkeypatch.setattr(mixing, "STRETCH_BITS", stretch_bits)
    schedule = (
        schedule_mix(make_corpus_df(spark, sizes), weights).orderBy("slot").collect()
    )
    assert [row.source for row in schedule if row.in_mix] == simulate_edf_schedule(
        weights, sizes
    )
    assert len({row.slot for row in schedule}) == sum(sizes.values())
    for row in schedule:
        share = Fraction(weights[row.source], sum(weights.values()))
        assert row.weight == pytest.approx(float(share), rel=1e-12)
        assert math.floor(row.block / share) == row.release <= row.slot
        assert math.ceil((row.block + 1) / share) == row.deadline > row.slot


def test_blocks_are_contiguous_and_order_is_independent_of_partitioning(
    spark, monkeypatch
):
    docs = make_corpus_df(spark, {"a": 50, "b": 20})
    weights = {"a": 0.75, "b": 0.25}
    schedule = (
        schedule_mix(docs, weights, block_documents=4).orderBy("position").collect()
    )
    assert [row.source for row in schedule[:16]] == ["a"] * 12 + ["b"] * 4
    monkeypatch.setattr(mixing, "MAX_CHUNK_ROWS", 1)
    mixed_df = mix_sources(docs.repartition(5), weights, block_documents=4)
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in schedule if row.in_mix
    ]


def test_handles_unweighted_sources_and_weights_for_missing_sources(spark):
    docs = make_corpus_df(spark, {"a": 4, "b": 3, "c": 1, None: 4})
    schedule = schedule_mix(docs, {"a": 1, None: 1, "absent": 5}).collect()
    slot_counts = Counter(
        (row.source, row.in_mix) for row in schedule if row.slot is not None
    )
    assert slot_counts == {("a", True): 4, (None, True): 4}
    assert len(schedule) == 12
    assert mix_sources(docs, {"a": 1, Sources.OTHERS: 2}).count() == 12
    assert mix_sources(docs, {}).count() == 0


def test_low_weight_source_does_not_truncate_mix(spark):
    docs = make_corpus_df(spark, {"a": 100, "tiny": 1})
    assert mix_sources(docs, {"a": 100, "tiny": 1}).count() == 101


def test_only_sources_above_mean_size_are_damped(spark):
    docs = make_corpus_df(spark, {"hot": 80, "a": 10, "b": 5, "c": 3, None: 2})
    assert dict(compute_damped_weights(docs).collect()) == {
        "hot": 40,
        "a": 10,
        "b": 5,
        "c": 3,
        None: 2,
    }


def test_high_cardinality_sources_keep_individual_weights(spark):
    sizes = {f"site {n}": 1 + 200 // n for n in range(1, 1201)}
    mean_size = sum(sizes.values()) / len(sizes)
    expected = {
        name: min(size, math.sqrt(size * mean_size)) for name, size in sizes.items()
    }
    docs = make_corpus_df(spark, sizes)
    total_weight = sum(expected.values())
    for weights in (compute_damped_weights(docs), expected):
        schedule = schedule_mix(docs, weights).collect()
        assert {
            row.source: row.weight * total_weight for row in schedule if row.in_mix
        } == pytest.approx(expected)
        assert_within_one_block(schedule)


def test_every_edge_case_row_gets_a_unique_position(spark):
    docs = documents(spark, make_edge_case_rows())
    schedule = schedule_mix(docs, compute_damped_weights(docs))
    assert collect_sorted_rows(schedule.select("doc_id")) == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert collect_sorted_rows(schedule.select("position")) == [
        (n,) for n in range(len(make_edge_case_rows()))
    ]
    empty_df = documents(spark, [])
    assert schedule_mix(empty_df, compute_damped_weights(empty_df)).count() == 0


def test_query_respects_weights_without_python_udfs(spark, medium_data):
    result = queries.source_mix(spark, medium_data)
    assert_no_python_udfs(result)
    assert_within_one_block(result.collect())
