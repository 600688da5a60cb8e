"""Incremental updates to a loaded warehouse. Each operation is idempotent and runs as a single commit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, struct

from reelstar.functions.dates import date_key
from reelstar.functions.text import LATIN_1
from reelstar.operators.joins import prune_by_incoming_keys
from reelstar.parallel import run_concurrently
from reelstar.plans import staging
from reelstar.plans.load import check_lines
from reelstar.plans.star import (
    build_customer_dimension,
    build_date_dimension,
    build_date_dimension_from_facts,
)
from reelstar.schema import DIM_FECHA, DIM_PELICULA, DIM_USUARIO, FACT_RATING
from reelstar.scratch import checkpoint, materialize, scratch_scope
from reelstar.sources.block_files import (
    RECORD_FIELDS,
    select_malformed_lines,
    parse_rating_lines,
    select_records,
    drop_parsed_text,
)
from reelstar.sources.text_files import POSITION_COLUMNS, Paths, read_lines
from reelstar.sources.titles import TITLE_FILE_NO, parse_title_lines
from reelstar.warehouse.layout import RATING_YEAR, apply_write_layout, rating_year
from reelstar.warehouse.parquet import ParquetWarehouse
from reelstar.warehouse.versions import Draft, Snapshot

INVALID_RATINGS = "invalid_ratings"
MALFORMED_LINES = "malformed_lines"
REJECTED_RATINGS = "rejected_ratings"
REJECTED_TITLES = "rejected_titles"
MOVIE_OUTCOMES = "movie_outcomes"

_UPSERT_OUTCOME = """
    CASE WHEN stored_title IS NULL THEN 'inserted'
         WHEN title = stored_title AND year_of_release <=> stored_year THEN 'unchanged'
         ELSE 'updated'
    END AS outcome"""


def load_delivery(
    warehouse: ParquetWarehouse, rating_paths: Paths, title_path: str
) -> Snapshot:
    """Incrementally load an ordered batch of raw Latin-1 files into all four tables, without rewriting existing facts.

    The batch is deduplicated to the first valid line per key. New keys are inserted and movies are upserted.
    Every record contributes its customer and date to the dimensions, even if it produces no fact row.
    `malformed_lines`, `rejected_ratings` and `rejected_titles` hold this batch's rejects, each with its reason.
    """
    draft = warehouse.snapshot().edit()
    spark = draft.spark

    def load_ratings() -> None:
        parsed = drop_parsed_text(
            parse_rating_lines(read_lines(spark, rating_paths, LATIN_1), to_store=True)
        )
        lines = materialize(staging.with_full_date(parsed))
        records = select_records(lines, "full_date")
        days = checkpoint(build_date_dimension(records))
        _append_dimension_rows(draft, build_customer_dimension(records), days)
        audit_columns = (
            *POSITION_COLUMNS,
            struct(*RECORD_FIELDS).alias("record"),
            lit(True).alias("readable"),
        )
        candidates = records.withColumns(
            {"date_key": date_key("full_date"), "rating_value": col("rating")}
        )
        facts, rejected = check_lines(
            candidates.select(*audit_columns, *FACT_RATING.columns), FACT_RATING
        )
        draft.append(
            FACT_RATING.name,
            apply_write_layout(FACT_RATING, _filter_new_facts(draft, facts, days)),
            RATING_YEAR,
        )
        draft.replace(REJECTED_RATINGS, rejected)
        draft.replace(MALFORMED_LINES, select_malformed_lines(lines))

    def load_titles() -> None:
        _upsert_movies(draft, read_lines(spark, {TITLE_FILE_NO: title_path}, LATIN_1))

    with scratch_scope(spark):
        run_concurrently(spark, load_ratings, load_titles)
    return draft.commit()


def merge_ratings(warehouse: ParquetWarehouse, staged: DataFrame) -> Snapshot:
    """Insert the staged facts whose key is not yet in the fact table, keeping the first row loaded per key.

    Only keys in the period covered by staging are read, and no existing file is rewritten.
    `invalid_ratings` holds the rows that failed validation in this merge.
    """
    draft = warehouse.snapshot().edit()
    with scratch_scope(staged.sparkSession):
        facts = materialize(FACT_RATING.typed(staging.get_deduplicated_facts(staged)))
        _append_facts(draft, _filter_new_facts(draft, facts, days=facts))
    draft.replace(INVALID_RATINGS, staging.get_invalid_rows(staged))
    return draft.commit()


def reload_year(warehouse: ParquetWarehouse, staged: DataFrame, year: int) -> Snapshot:
    """Overwrite one year's fact partition with the staged facts for that year. Other partitions are untouched."""
    year_facts = staging.get_deduplicated_facts(
        staged.where(col("rating_date").startswith(f"{year:04d}-"))
    )
    draft = warehouse.snapshot().edit()
    draft.drop_partition(FACT_RATING.name, year)
    _append_facts(draft, year_facts)
    return draft.commit()


def upsert_movies(warehouse: ParquetWarehouse, title_lines: DataFrame) -> Snapshot:
    """Upsert a title file into the movie dimension, using the first valid entry per movie.

    `movie_outcomes` records whether each movie in the file was `inserted`, `updated` or `unchanged`,
    and `rejected_titles` holds the remaining lines.
    """
    draft = warehouse.snapshot().edit()
    with scratch_scope(title_lines.sparkSession):
        _upsert_movies(draft, title_lines)
    return draft.commit()


def _upsert_movies(draft: Draft, title_lines: DataFrame) -> None:
    existing = draft.read(DIM_PELICULA.name)
    parsed = parse_title_lines(title_lines).withColumn(
        "readable", expr("kind = 'record'")
    )
    incoming, rejected = check_lines(parsed, DIM_PELICULA)
    previous_values = existing.selectExpr(
        "movie_id", "title AS stored_title", "year_of_release AS stored_year"
    )
    outcomes = incoming.join(previous_values, "movie_id", "left").selectExpr(
        "movie_id", _UPSERT_OUTCOME
    )
    movies = existing.join(incoming, "movie_id", "left_anti").unionByName(incoming)
    draft.replace(DIM_PELICULA.name, apply_write_layout(DIM_PELICULA, movies))
    draft.replace(MOVIE_OUTCOMES, outcomes)
    draft.replace(REJECTED_TITLES, rejected)


def _filter_new_facts(draft: Draft, incoming: DataFrame, days: DataFrame) -> DataFrame:
    """Return the rows of `incoming` whose key is not in the fact table.

    `days` must be materialized and contain every `date_key` in `incoming`. It is only used to prune the fact scan.
    """
    years = days.agg(collect_set(rating_year())).first()[0]
    existing = prune_by_incoming_keys(
        draft.read(FACT_RATING.name, years), days, "date_key"
    )
    return incoming.join(existing, list(FACT_RATING.key), "left_anti")


def _append_facts(draft: Draft, facts: DataFrame) -> None:
    appended = draft.append(
        FACT_RATING.name, apply_write_layout(FACT_RATING, facts), RATING_YEAR
    )
    _append_dimension_rows(
        draft,
        build_customer_dimension(appended),
        build_date_dimension_from_facts(appended),
    )


def _append_dimension_rows(draft: Draft, customers: DataFrame, days: DataFrame) -> None:
    """Append new customers and dates, skipping any dimension the warehouse does not have."""
    for table, incoming in ((DIM_USUARIO, customers), (DIM_FECHA, days)):
        if table.name in draft:
            new_rows = incoming.join(
                draft.read(table.name), list(table.key), "left_anti"
            )
            draft.append(table.name, apply_write_layout(table, new_rows))
