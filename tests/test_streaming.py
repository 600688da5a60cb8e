"""Streaming results must not depend on arrival order, batch boundaries or restarts."""

import os
from datetime import date
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelstar.operators.tables import create_literal_df, union_with_labels
from reelstar.queries.equivalent_sql import load_equivalent_sql
from reelstar.schema import STAGED_SCHEMA
from reelstar.scratch import materialize
from reelstar.sources.dataset import Dataset
from reelstar.streaming import activity, changelog, ingest
from reelstar.streaming.changelog import read_current
from reelstar.streaming.runner import read_staged_stream
from reelstar.warehouse.versions import Draft, Snapshot
from tests.support import (
    assert_same_rows,
    counting_rows,
    collect_sorted_rows,
    run_sql,
    write_text,
)


class LandingZone:
    """A landing directory and the tables a streaming job maintains from it."""

    def __init__(self, spark, base_dir, job):
        self.spark = spark
        self.job = job
        self.path = str(base_dir / "landing")
        self.root = str(base_dir / "tables")

    def land(self, rows):
        create_literal_df(self.spark, rows, STAGED_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)
        return self

    def catch_up(self):
        return self.job(
            read_staged_stream(self.spark, self.path, maxFilesPerTrigger=1)
        ).catch_up(self.root)


def run_batch_and_crash(run_job, after_commit):
    """Run one micro-batch and fail just before or after its commit, before Spark checkpoints it."""
    original_commit = Draft.commit

    def failing_commit(draft):
        if after_commit:
            original_commit(draft)
        raise InterruptedError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Draft, "commit", failing_commit)
        run_job()


def read_members(tables, names):
    dimensions = {name: read_current(tables, name) for name in names}
    keyed_dimensions = {
        name: df.withColumnRenamed(df.columns[0], "member_key")
        for name, df in dimensions.items()
    }
    return union_with_labels("table_name", keyed_dimensions)


@pytest.mark.parametrize(
    "query, job, table, read",
    [
        ("stream_fact_load", ingest.fact_load_job, "fact_rating", read_current),
        (
            "stream_customer_spells",
            activity.customer_spells_job,
            activity.SPELLS,
            read_current,
        ),
        (
            "stream_daily_activity",
            activity.daily_activity_job,
            activity.DAILY_ACTIVITY,
            Snapshot.read,
        ),
        (
            "stream_trending_movies",
            activity.trending_movies_job,
            activity.TRENDING_MOVIES,
            Snapshot.read,
        ),
        (
            "stream_top_movies",
            activity.top_movies_job,
            activity.TOP_MOVIES,
            Snapshot.read,
        ),
        (
            "stream_dimension_upkeep",
            ingest.dimension_upkeep_job,
            ["dim_usuario", "dim_fecha"],
            read_members,
        ),
    ],
    ids=["facts", "spells", "daily", "trending", "top", "dimensions"],
)
def test_stream_matches_batch_despite_reordering_and_crashes(
    spark, awkward_data, tmp_path, query, job, table, read
):
    dataset = Dataset(spark, awkward_data)
    job_args = [dataset.stored_movies] if job is activity.top_movies_job else []
    landing = LandingZone(spark, tmp_path, lambda stream: job(stream, *job_args))
    rows = collect_sorted_rows(dataset.staged_ratings)
    landing.land(rows[2::3]).catch_up()
    landing.land(rows[1::3]).land(rows[0::3])
    run_batch_and_crash(landing.catch_up, after_commit=False)
    run_batch_and_crash(landing.catch_up, after_commit=True)
    snapshot = landing.catch_up()

    assert (snapshot.version, snapshot.batch_id) == (3, 2)
    columns, expected = run_sql(awkward_data, load_equivalent_sql(query))
    assert_same_rows(
        collect_sorted_rows(read(snapshot, table).select(columns)), expected
    )


def test_late_rating_merges_two_spells_and_compaction_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "MAX_FOLDERS", 1)
    landing = LandingZone(spark, tmp_path, activity.customer_spells_job)
    delivery_date = date(2009, 1, 1)
    snapshot = landing.land(
        [
            (1, delivery_date, 1, 7, 3, "2005-01-01"),
            (2, delivery_date, 1, 7, 3, "2005-03-02"),
        ]
    ).catch_up()
    assert read_current(snapshot, activity.SPELLS).count() == 2
    snapshot = landing.land([(3, delivery_date, 1, 7, 3, "2005-01-31")]).catch_up()
    assert collect_sorted_rows(read_current(snapshot, activity.SPELLS)) == [
        (7, date(2005, 1, 1), date(2005, 3, 2), 3)
    ]
    assert len(snapshot.folders(activity.SPELLS)) == 1


def test_small_batches_do_not_rewrite_or_shuffle_large_base_table(spark, tmp_path):
    draft = Snapshot.open(spark, str(tmp_path)).edit()

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def merge_counts(ids_df):
        changelog.merge(
            draft,
            "counts",
            ids_df.selectExpr("xxhash64(id) AS key", "1L AS n"),
            ["key"],
            sum_by_key,
            "key",
        )

    merge_counts(spark.range(100_000))
    (base_folder,) = draft.folders("counts")
    for batch_id in range(40):
        with counting_rows(spark) as row_counts:
            merge_counts(spark.range(batch_id, batch_id + 2, numPartitions=1))
        assert row_counts["shuffled"] < 1000
        assert (
            draft.folders("counts")[0] == base_folder
            and len(draft.folders("counts")) <= changelog.MAX_FOLDERS
        )
    assert collect_sorted_rows(read_current(draft, "counts").groupBy("n").count()) == [
        (1, 99_959),
        (2, 2),
        (3, 39),
    ]


@pytest.mark.parametrize("session", ["spark", "unbroadcast_spark"])
def test_fact_load_scans_existing_facts_once_per_batch(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    batch_size = 5000
    delivery_date = date(2006, 1, 1)
    draft = Snapshot.open(spark, str(tmp_path)).edit()

    def load_batch(ratings):
        staged_rows = [
            (seq, delivery_date, 1, customer_id, rating, "2005-01-01")
            for seq, customer_id, rating in ratings
        ]
        batch_df = materialize(create_literal_df(spark, staged_rows, STAGED_SCHEMA))
        with counting_rows(spark) as row_counts:
            ingest.fact_load_job(batch_df).update(batch_df, draft)
        return row_counts["read"]

    load_batch((n, n, 3) for n in range(batch_size))
    # Existing keys with a lower and a higher seq, a copy of a stored row, an in-batch duplicate and a null customer.
    edge_cases = [
        (-1, 0, 5),
        (3 * batch_size, 1, 1),
        (2, 2, 3),
        (batch_size, batch_size, 3),
        (-2, None, 3),
    ]
    rows_read = load_batch(
        [*edge_cases, *((n, n, 3) for n in range(batch_size, 2 * batch_size))]
    )
    load_batch([])
    expected_facts = [
        (0, 1, 20050101, 5, -1),
        *((n, 1, 20050101, 3, n) for n in range(1, 2 * batch_size)),
    ]
    assert collect_sorted_rows(read_current(draft, "fact_rating")) == expected_facts
    assert collect_sorted_rows(
        draft.read(ingest.INVALID_RATINGS).select("seq", "reason")
    ) == [(-2, "missing_value")]
    assert rows_read < 6.5 * batch_size


def test_append_only_table_stays_within_folder_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "MAX_FOLDERS", 3)
    draft = Snapshot.open(spark, str(tmp_path)).edit()
    for batch_id in range(8):
        changelog.append(draft, "log", spark.range(batch_id, batch_id + 1))
    assert len(draft.folders("log")) <= 3 and collect_sorted_rows(
        draft.read("log")
    ) == collect_sorted_rows(spark.range(8))


def test_top_movies_rescans_only_when_candidate_buffer_is_exhausted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(activity, "RESERVE_PER_PLACE", 2)
    monkeypatch.setattr(
        activity, "read_current", read_current_spy := Mock(wraps=read_current)
    )
    movies_df = spark.range(1, 5).selectExpr("id AS movie_id", "'Title' AS title")
    seq = count()
    landing = LandingZone(
        spark,
        tmp_path,
        lambda stream: activity.top_movies_job(stream, movies_df, k=1, min_ratings=1),
    )

    def process_ratings(*ratings):
        landing.land(
            [
                (next(seq), date(2005, 1, 3), movie_id, 7, rating, "2005-01-01")
                for movie_id, rating in ratings
            ]
        )
        return (
            landing.catch_up().read(activity.TOP_MOVIES).first().movie_id,
            read_current_spy.call_count,
        )

    assert process_ratings((1, 5), (2, 4), (3, 4), (4, 1), (99, 5)) == (1, 0)
    assert process_ratings((1, 1)) == (2, 0)
    assert process_ratings((2, 1)) == (3, 1)
    assert process_ratings(*[(4, 5)] * 9) == (4, 1)


def test_out_of_order_delivery_corrects_dimension_member(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, ingest.dimension_upkeep_job)
    landing.land([(2, date(2005, 2, 7), None, 7, None, "2005-01-01")]).catch_up()
    snapshot = landing.land([(1, date(2005, 1, 3), 1, 7, 3, "2005-02-30")]).catch_up()
    assert collect_sorted_rows(read_current(snapshot, "dim_usuario")) == [
        (7, date(2005, 1, 3))
    ]
    date_attributes = (20050101, date(2005, 1, 1), 2005, 1, 1, 1, 53)
    assert collect_sorted_rows(read_current(snapshot, "dim_fecha")) == [
        (*date_attributes, date(2005, 2, 7))
    ]


@pytest.mark.parametrize(
    "job, side_output, seq",
    [
        (activity.daily_activity_job, activity.LATE_RATINGS, 2),
        (ingest.fact_load_job, ingest.INVALID_RATINGS, 3),
    ],
)
def test_late_and_invalid_rows_are_routed_to_side_outputs(
    spark, tmp_path, job, side_output, seq
):
    dates_by_seq = {1: "2005-01-01", 2: "2004-12-31", 3: "2004-02-30"}
    landing = LandingZone(spark, tmp_path, job).land(
        [(n, date(2005, 1, 31), 1, 7, 3, day) for n, day in dates_by_seq.items()]
    )
    assert collect_sorted_rows(landing.catch_up().read(side_output).select("seq")) == [
        (seq,)
    ]


def test_rating_files_are_ingested_exactly_once_despite_splits_old_mtimes_and_crashes(
    spread_spark, tmp_path
):
    def run_job():
        return ingest.rating_files_job(
            spread_spark, str(tmp_path / "landing")
        ).catch_up(str(tmp_path / "tables"))

    write_text(
        tmp_path / "landing" / "week 2.txt",
        ["5:", *(f"{n},3,2005-01-01\xa0" for n in range(100))],
    )
    run_job()
    # The second line is intentionally malformed.
    write_text(tmp_path / "landing" / "week 1.txt", ["9,3,2005-01-01", "déjà vu"])
    os.utime(tmp_path / "landing" / "week 1.txt", (1e9, 1e9))
    run_batch_and_crash(run_job, after_commit=False)
    run_batch_and_crash(run_job, after_commit=True)
    run_job()
    snapshot = run_job()

    staged_df = ingest.read_records(snapshot).select(
        "file_name", "line_no", "movie_id", "customer_id"
    )
    assert collect_sorted_rows(staged_df) == [
        ("week 1.txt", 1, None, 9),
        *(("week 2.txt", n + 2, 5, n) for n in range(100)),
    ]
    malformed_df = snapshot.read(ingest.MALFORMED_LINES).select(
        "file_name", "line_no", "line_text"
    )
    assert collect_sorted_rows(malformed_df) == [("week 1.txt", 2, "déjà vu")]
