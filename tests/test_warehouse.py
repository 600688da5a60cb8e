from datetime import date

import pyarrow.parquet as pq
import pytest

from reelstar.operators.tables import create_literal_df
from reelstar.plans import maintenance
from reelstar.plans.star import build_star_from_facts
from reelstar.schema import DIM_PELICULA, FACT_RATING, STAGED_SCHEMA, STAR_TABLES
from reelstar.sources.text_files import LINE_SCHEMA
from reelstar.warehouse.catalog import CatalogWarehouse
from reelstar.warehouse.parquet import ParquetWarehouse
from reelstar.warehouse.versions import Snapshot
from tests.support import counting_rows, physical_plan, collect_sorted_rows, write_text

MOVIES = [(1, "", None), (2, "Spaces  ", 1800), (2**40, "\U0001f3ac" * 255, 2005)]
FACTS = [
    (-(2**63), 1, 20030101, 5),
    (1, 2, 20040230, 1),
    (2**63 - 1, 99, 20040101, 3),
    (3, 1, -7, 2),
]


def make_star_schema(spark, movies, facts):
    tables = create_literal_df(spark, movies, DIM_PELICULA.schema), create_literal_df(
        spark, facts, FACT_RATING.schema
    )
    return build_star_from_facts(*tables)


def collect_schemas_and_rows(star):
    return [(df.dtypes, collect_sorted_rows(df)) for df in star]


def make_staged_table(spark, *ratings):
    rows = [(seq, date(2006, 1, 1), *rating) for seq, rating in enumerate(ratings)]
    return create_literal_df(spark, rows, STAGED_SCHEMA)


@pytest.fixture
def filled(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.publish(make_star_schema(spark, MOVIES, FACTS))
    return warehouse


def test_load_delivery_updates_all_tables_atomically_and_idempotently(
    spark, filled, tmp_path
):
    # Synthetic data with one malformed line in each file.
    rating_lines = [
        "8,3,2006-01-02",
        "1:",
        "9,7,2006-01-01",
        "9,4,2006-01-01",
        "9,2,2006-01-01",
        "oops",
    ]
    rating_lines += [f"{-(2**63)},1,2003-01-01"]
    title_lines = ["2,1999,Née", "5,,New", "x,,Bad"]
    input_paths = [write_text(tmp_path / "ratings.txt", rating_lines)], write_text(
        tmp_path / "titles.csv", title_lines
    )
    existing_folders = filled.snapshot().folders(FACT_RATING.name)
    for version in (2, 3):
        snapshot = maintenance.load_delivery(filled, *input_paths)
        assert snapshot.version == version and filled.row_counts() == [4, 6, 4, 5]
    assert set(existing_folders) < set(snapshot.folders(FACT_RATING.name))
    assert collect_sorted_rows(snapshot.read(FACT_RATING.name)) == sorted(
        [*FACTS, (9, 1, 20060101, 4)]
    )
    assert collect_sorted_rows(snapshot.read(DIM_PELICULA.name))[1:3] == [
        (2, "Née", 1999),
        (5, "New", 1800),
    ]
    assert collect_sorted_rows(snapshot.read("dim_fecha"))[2] == (
        20060101,
        date(2006, 1, 1),
        2006,
        1,
        1,
        1,
        52,
    )
    rejected_df = snapshot.read(maintenance.REJECTED_RATINGS).select(
        "line_no", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        (1, "schema"),
        (3, "range"),
        (5, "duplicate"),
    ]
    assert collect_sorted_rows(
        snapshot.read(maintenance.MALFORMED_LINES).select("line_text")
    ) == [("oops",)]


def test_load_delivery_extracts_dates_in_one_pass(spark, filled, tmp_path):
    # Synthetic data: a date that yields no fact, an existing key, a duplicate, an invalid date and a blank line.
    rating_lines = [
        "8,3,1999-01-02",
        "99:",
        f"{2**63 - 1},1,2004-01-01",
        "0,5,2006-01-01",
        "8,3,2004-02-30",
        "",
    ]
    rating_lines += [f"{customer_id},3,2006-01-01" for customer_id in range(10_000)]
    input_paths = [write_text(tmp_path / "ratings.txt", rating_lines)], write_text(
        tmp_path / "titles.csv", []
    )
    with counting_rows(spark) as row_counts:
        snapshot = maintenance.load_delivery(filled, *input_paths)
    new_facts = [
        (customer_id, 99, 20060101, 3 if customer_id else 5)
        for customer_id in range(10_000)
    ]
    assert collect_sorted_rows(snapshot.read(FACT_RATING.name)) == sorted(
        [*FACTS, *new_facts]
    )
    assert [row[0] for row in collect_sorted_rows(snapshot.read("dim_fecha"))] == [
        19990102,
        20030101,
        20040101,
        20060101,
    ]
    assert row_counts["read"] < 12.5 * len(rating_lines)


def test_expired_folders_exclude_retained_versions_and_open_drafts(spark, tmp_path):
    def create_overwrite_draft():
        draft = Snapshot.open(spark, str(tmp_path)).edit()
        draft.replace("numbers", spark.range(1))
        return draft

    first_snapshot = create_overwrite_draft().commit()
    abandoned_draft = create_overwrite_draft()
    latest_snapshot = create_overwrite_draft().commit()
    create_overwrite_draft()
    assert latest_snapshot.expired_folders(keep_versions=2) == abandoned_draft.folders(
        "numbers"
    )
    assert latest_snapshot.expired_folders() == first_snapshot.folders(
        "numbers"
    ) + abandoned_draft.folders("numbers")


def test_catalog_publish_sets_table_comments(spark):
    warehouse = CatalogWarehouse(spark, "commented")
    warehouse.publish(make_star_schema(spark, [], []))
    for table in STAR_TABLES:
        assert (
            spark.catalog.getTable(warehouse.table_name(table)).description
            == table.comment
        )


def test_failed_publish_leaves_warehouse_unchanged(spark, filled):
    original_contents = collect_schemas_and_rows(filled.read())
    star = make_star_schema(spark, [], [(7, 7, 19990101, 1)])
    failing_df = star.fact_rating.repartition(1).where(
        "assert_true(movie_id < 0) IS NULL"
    )
    with pytest.raises(Exception, match="is not true"):
        filled.publish(star._replace(fact_rating=failing_df))
    assert collect_schemas_and_rows(filled.read()) == original_contents

    filled.publish(star)
    assert collect_schemas_and_rows(filled.read()) == collect_schemas_and_rows(star)
    assert collect_schemas_and_rows(filled.read(version=1)) == original_contents


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_draft, second_draft = (
        Snapshot.open(spark, str(tmp_path)).edit() for _ in range(2)
    )
    first_draft.append("numbers", spark.range(1))
    second_draft.append("numbers", spark.range(5))
    first_draft.commit()
    with pytest.raises(FileExistsError):
        second_draft.commit()
    assert Snapshot.open(spark, str(tmp_path)).read("numbers").count() == 1


def test_snapshot_opens_latest_version_for_any_history_length(spark, tmp_path):
    for version in range(20):
        snapshot = Snapshot.open(spark, str(tmp_path))
        assert snapshot.version == version
        snapshot.edit().commit()


def test_merge_ratings_is_idempotent_and_preserves_existing_files(spark, filled):
    existing_folders = filled.snapshot().folders(FACT_RATING.name)
    staged_df = make_staged_table(
        spark,
        (1, -(2**63), 1, "2003-01-01"),
        (5, 5, 9, "2003-01-01"),
        (5, 5, 4, "2003-01-01"),
    )
    for _ in range(2):
        snapshot = maintenance.merge_ratings(filled, staged_df)
        assert collect_sorted_rows(snapshot.read(FACT_RATING.name)) == sorted(
            [*FACTS, (5, 5, 20030101, 4)]
        )
    assert set(existing_folders) < set(snapshot.folders(FACT_RATING.name))
    assert collect_sorted_rows(
        snapshot.read(maintenance.INVALID_RATINGS).select("seq", "reason")
    ) == [(1, "range")]


def test_new_facts_populate_customer_and_date_dimensions(spark, filled):
    maintenance.merge_ratings(
        filled,
        make_staged_table(spark, (1, 50, 4, "2005-05-05"), (1, 1, 4, "2003-01-01")),
    )
    maintenance.reload_year(
        filled,
        make_staged_table(spark, (1, 60, 4, "2001-01-01"), (1, 70, 4, "2002-01-01")),
        2001,
    )
    star = filled.read()
    assert collect_sorted_rows(star.dim_usuario) == sorted(
        (customer_id,) for customer_id in [50, 60, *(fact[0] for fact in FACTS)]
    )
    assert [row[0] for row in collect_sorted_rows(star.dim_fecha)] == [
        20010101,
        20030101,
        20040101,
        20050505,
    ]


@pytest.mark.parametrize(
    "ratings, restated", [([(5, 5, 4, "2004-05-05")], [(5, 5, 20040505, 4)]), ([], [])]
)
def test_reload_year_preserves_other_partitions(spark, filled, ratings, restated):
    other_year_folders = filled.snapshot().folders(FACT_RATING.name, [0, 2003])
    snapshot = maintenance.reload_year(
        filled, make_staged_table(spark, (6, 6, 4, "2003-05-05"), *ratings), 2004
    )
    assert collect_sorted_rows(snapshot.read(FACT_RATING.name)) == sorted(
        [FACTS[0], FACTS[3], *restated]
    )
    assert snapshot.folders(FACT_RATING.name, [0, 2003]) == other_year_folders


def test_upsert_movies_is_idempotent(spark, filled):
    lines = ["1,,", "2,NULL,Spaces  ", "3,40000,Too late", "3,2000,New", "x,2000,Bad"]
    titles_df = create_literal_df(
        spark, [(0, line_no, text) for line_no, text in enumerate(lines)], LINE_SCHEMA
    )
    expected_movies = [(1, "", 1800), (2, "Spaces", 1800), (3, "New", 2000), MOVIES[2]]
    for expected_outcomes in (["updated", "updated", "inserted"], ["unchanged"] * 3):
        snapshot = maintenance.upsert_movies(filled, titles_df)
        assert collect_sorted_rows(snapshot.read(DIM_PELICULA.name)) == expected_movies
        assert [
            outcome
            for _, outcome in collect_sorted_rows(
                snapshot.read(maintenance.MOVIE_OUTCOMES)
            )
        ] == expected_outcomes
    assert collect_sorted_rows(
        snapshot.read(maintenance.REJECTED_TITLES).select("line_no")
    ) == [(2,), (4,)]


def test_file_layout_enables_data_skipping_for_each_filter_column(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1000")
    facts_df = session.range(120_000).selectExpr(
        "id AS customer_id",
        "pmod(hash(id, 1), 500) AS movie_id",
        "20040115 + 100 * pmod(hash(id, 2), 4) AS date_key",
        "pmod(hash(id, 3), 5) + 1 AS rating_value",
    )
    warehouse = ParquetWarehouse(session, str(tmp_path))
    warehouse.publish_tables({FACT_RATING: facts_df})
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.rglob("part-*.parquet")
    ]
    for column, value in [
        ("movie_id", 250),
        ("date_key", 20040315),
        ("rating_value", 2),
    ]:
        column_stats = [
            row_group.column(FACT_RATING.columns.index(column)).statistics
            for row_group in row_groups
        ]
        assert sum(
            stats.min <= value <= stats.max for stats in column_stats
        ) < 0.4 * len(row_groups)
    assert "GreaterThanOrEqual(date_key,20040301)" in physical_plan(
        warehouse.facts_between(20040301, 20040331)
    )
    assert warehouse.facts_between(20050101, 20051231).inputFiles() == []
