import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, spark_partition_id

from reelstar.operators import joins, ordering
from reelstar.operators.joins import (
    PartitionedRows,
    Salting,
    fits_broadcast,
    lookup,
    checkpoint_with_size,
    prune_by_incoming_keys,
)
from reelstar.operators.keys import split_duplicates
from reelstar.operators.ordering import (
    forward_fill,
    join_chunk_summary,
    take_leading_lines,
    number_in_line_order,
    add_row_numbers,
)
from reelstar.operators.tables import create_literal_df
from reelstar.scratch import materialize
from tests.support import (
    sort_rows,
    physical_plan,
    collect_sorted_rows,
    create_session_with_settings,
)


@pytest.fixture
def skewed(unbroadcast_spark, monkeypatch):
    """Return 30,000 rows, a third of them with key 0, and set the shard size to 1,000 rows."""
    monkeypatch.setattr(joins, "SHARD_ROWS", 1000)
    return unbroadcast_spark.range(30_000).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id % 2000)")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, how):
    lookup_df = skewed.sparkSession.range(0, 2000, 2).selectExpr(
        "id AS key", "explode(array(1, 2)) AS fact"
    )
    joined_df = lookup(skewed, lookup_df, ["key"], how)
    assert "_shard" in physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salting_splits_hot_key_across_shards(skewed):
    salting = Salting(skewed, ["key"])
    assert (
        salting.deal(skewed)
        .groupBy(salting.join_key)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


def test_expanding_join_partitions_by_output_size(unbroadcast_spark, monkeypatch):
    monkeypatch.setattr(joins, "SHARD_ROWS", 1000)
    left_df = unbroadcast_spark.range(201).selectExpr(
        "id", "id div 200 AS key", "IF(id < 200, 300, 1) AS matches"
    )
    right_df = unbroadcast_spark.range(301).selectExpr(
        "id div 300 AS key", "id AS fact"
    )
    joined_df = joins.expanding_join(left_df, right_df, "key", F.sum("matches"))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 30_000


def test_partitioned_rows_join_without_reshuffling(skewed):
    partitioned = PartitionedRows(skewed, "key", 4)
    values_df = skewed.sparkSession.range(2000).selectExpr("id AS key", "-id AS value")
    joined_df = partitioned.join(values_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(values_df, "key")
    )
    assert (
        physical_plan(joined_df)
        .rpartition("== Initial Plan ==")[0]
        .count("ENSURE_REQUIREMENTS")
        <= 1
    )
    partitioned.release()


def test_table_is_broadcast_only_within_threshold(spark):
    session = create_session_with_settings(spark, {joins.BROADCAST_SETTING: 20 * 1024})
    assert fits_broadcast(session, 20 * 1024) and not fits_broadcast(
        session, 20 * 1024 + 1
    )
    df = session.range(100_000).selectExpr("id", "id % 100 AS key")
    for width, is_broadcast in [(10, True), (1000, False)]:
        lookup_df = session.range(100).selectExpr(
            "id AS key", f"repeat('x', {width}) AS text"
        )
        assert (
            "Broadcast" in physical_plan(lookup(df, lookup_df, ["key"]))
        ) == is_broadcast


@pytest.mark.parametrize("days", [0, 3, 2500, 30_000])
def test_pruning_keeps_only_matching_ranges_for_any_key_count(spark, days):
    stored_df = spark.range(-100_000, 100_000).toDF("day")
    incoming_df = spark.range(days).selectExpr("id div 3 + 50000 * (id % 3 - 1) AS day")
    assert collect_sorted_rows(
        prune_by_incoming_keys(stored_df, incoming_df, "day")
    ) == collect_sorted_rows(incoming_df)


def test_sparse_keys_are_merged_into_pushed_down_range_filters(spark):
    stored_df = materialize(spark.range(1_000_000).toDF("day"))
    incoming_df = spark.range(500).selectExpr("id * id AS day")
    pruned_df = prune_by_incoming_keys(stored_df, incoming_df, "day")
    assert (
        pruned_df.join(incoming_df, "day").count() == 500
        and pruned_df.count() < 200_000
    )
    assert "PushedFilters: [Or(" in physical_plan(pruned_df)


def test_shard_size_scales_with_row_count_to_salt_all_hot_keys(skewed, monkeypatch):
    monkeypatch.setattr(joins, "MOST_SHARDS", 12)
    df = skewed.withColumn("key", col("id") % 3)
    salting = Salting(df, ["key"])
    shard_counts_df = salting.deal(df).groupBy("key").agg(count_distinct("_shard"))
    assert all(3 <= count <= 6 for _, count in collect_sorted_rows(shard_counts_df))


def test_chunk_summary_join_respects_broadcast_threshold(spark, unbroadcast_spark):
    for session, is_broadcast in [(spark, True), (unbroadcast_spark, False)]:
        df = session.range(20).selectExpr("id div 10 AS chunk")
        joined_df = join_chunk_summary(
            df, session.range(2).selectExpr("id AS chunk", "-id AS fact"), ["chunk"]
        )
        assert collect_sorted_rows(joined_df) == [(0, 0)] * 10 + [(1, -1)] * 10
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


def test_size_estimate_includes_array_elements(spark):
    _, size_bytes = checkpoint_with_size(
        spark.range(10).selectExpr("array_repeat(binary(repeat('x', 92)), 10) AS blobs")
    )
    assert 10_000 < size_bytes < 11_000


def test_size_estimate_includes_nested_strings(spark):
    _, size_bytes = checkpoint_with_size(
        spark.range(10).selectExpr("struct(id, repeat('é', 500) AS text) AS nested")
    )
    assert 10_000 < size_bytes < 11_000


@pytest.fixture
def lines(monkeypatch):
    """Return non-contiguous lines from three files, using eight line numbers per chunk and four chunks per section."""
    monkeypatch.setattr(ordering, "LINE_CHUNK_BITS", 3)
    monkeypatch.setattr(ordering, "SECTION_CHUNKS", 4)
    rng = random.Random(0)
    positions = sorted(
        {(rng.choice([-1, 4, 9]), rng.randrange(-100, 300)) for _ in range(600)}
    )
    return [
        (*position, rng.random() < 0.06, rng.choice([None, 1, 2, 3]))
        for position in positions
    ]


def make_lines_table(spark, lines):
    return create_literal_df(
        spark, lines[::-1], "file_no bigint, line_no bigint, marked boolean, value int"
    )


def test_forward_fill_crosses_chunks_but_not_files(spread_spark, lines):
    latest_by_file, expected = {}, []
    for file_no, line_no, marked, value in lines:
        if marked:
            latest_by_file[file_no] = line_no, value
        expected.append((file_no, line_no, *latest_by_file.get(file_no, (None, None))))
    marked_df = make_lines_table(spread_spark, lines).withColumn(
        "marked", expr("IF(marked, line_no, NULL)")
    )
    assert collect_sorted_rows(forward_fill(marked_df, "marked", "value")) == expected


def test_line_numbering_is_continuous_across_chunks_and_files(spread_spark, lines):
    expected = [(*line, row_number) for row_number, line in enumerate(lines, start=1)]
    assert (
        collect_sorted_rows(
            number_in_line_order(make_lines_table(spread_spark, lines), "seq")
        )
        == expected
    )


@pytest.mark.parametrize("at_least", [1, 211])
def test_leading_lines_are_an_exact_prefix(spread_spark, lines, at_least):
    head = collect_sorted_rows(
        take_leading_lines(make_lines_table(spread_spark, lines), at_least)
    )
    assert at_least <= len(head) < at_least + 8 and head == lines[: len(head)]
    assert take_leading_lines(make_lines_table(spread_spark, lines), len(lines)) is None


def test_row_numbers_match_window_function_across_partitions(spread_spark):
    df = spread_spark.range(3000).selectExpr(
        "IF(id % 10 < 8, 0, id % 7) AS team", "xxhash64(id) AS score"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY score DESC)"
    )
    assert collect_sorted_rows(
        add_row_numbers(df, ["team"], [desc("score")], "rank")
    ) == collect_sorted_rows(expected_df)


def test_deduplication_keeps_first_row_per_key_under_skew(skewed):
    deduplicated_df, duplicates_df = split_duplicates(
        skewed, ["key"], ["id"], ["key", "id"]
    )
    first_ids = {}
    for row_id, key in collect_sorted_rows(skewed):
        first_ids.setdefault(key, row_id)
    assert collect_sorted_rows(deduplicated_df) == sorted(first_ids.items())
    expected_duplicates = [
        (key, row_id, first_ids[key])
        for row_id, key in collect_sorted_rows(skewed)
        if row_id != first_ids[key]
    ]
    assert collect_sorted_rows(
        duplicates_df.select("key", "id", "kept_id")
    ) == sort_rows(expected_duplicates)
