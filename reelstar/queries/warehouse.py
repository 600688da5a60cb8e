"""Queries that publish, export and maintain a populated warehouse."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from reelstar.analytics.reports import facts_with_year, yearly_trend
from reelstar.functions.checksums import TOTALS_SCHEMA, control_totals
from reelstar.operators.joins import lookup
from reelstar.operators.tables import create_literal_df, union_with_labels
from reelstar.plans import audits, maintenance
from reelstar.plans.load import check_exports, load_warehouse
from reelstar.plans.star import (
    denormalize_ratings,
    build_star_from_facts,
    build_star_from_staging,
)
from reelstar.schema import (
    DIM_FECHA,
    DIM_PELICULA,
    DIM_USUARIO,
    FACT_RATING,
    STAR_TABLES,
    StarSchema,
    Table,
)
from reelstar.scratch import output_path, scratch_path, scratch_scope, write_and_read
from reelstar.sources.dataset import Dataset
from reelstar.warehouse.catalog import CatalogWarehouse
from reelstar.warehouse.connection import embedded_database
from reelstar.warehouse.jdbc import JdbcWarehouse
from reelstar.warehouse.parquet import ParquetWarehouse

JDBC_URL_SETTING = "spark.reelstar.jdbc.url"
RESTATED_YEAR = 2004


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a populated catalog database from new exports twice and return the yearly trend."""
    dataset = Dataset(spark, data_dir)
    folder = scratch_path(spark, "refresh")
    warehouse = CatalogWarehouse(
        spark, f"reelstar_{uuid.uuid4().hex}", f"{folder}/database"
    )
    warehouse.create(DIM_PELICULA, dataset.stored_movies)
    warehouse.create(FACT_RATING, dataset.stored_ratings)
    exports_dir = dataset.restore_exports(f"{folder}/exports")
    for _ in range(2):
        load_warehouse(spark, exports_dir, warehouse)
    return yearly_trend(facts_with_year(warehouse.read(), keep_undated=True))


def warehouse_atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible row counts after publishing a version, leaving the next uncommitted, then publishing it."""
    dataset = Dataset(spark, data_dir)
    warehouse = ParquetWarehouse(spark, scratch_path(spark, "warehouse"))
    old_star = build_star_from_facts(dataset.stored_movies, dataset.stored_ratings)
    new_star = build_star_from_staging(dataset.stored_movies, dataset.staged_ratings)
    counts_by_phase = {}
    for phase, (step, star) in enumerate(
        [
            (warehouse.publish, old_star),
            (warehouse.prepare, new_star),
            (warehouse.publish, new_star),
        ],
        start=1,
    ):
        step(star)
        visible_star = warehouse.read()
        counts = {
            table.name: visible_star.rows(table).selectExpr("count(*) AS row_count")
            for table in STAR_TABLES
        }
        counts_by_phase[phase] = union_with_labels("table_name", counts)
    return union_with_labels("phase", counts_by_phase)


def warehouse_database_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored star schema to a SQL database and return the row counts and checksums read back.

    Uses the database at `spark.reelstar.jdbc.url`, falling back to an embedded database in a local session.
    """
    dataset = Dataset(spark, data_dir)
    with _database(spark) as warehouse:
        warehouse.publish(
            build_star_from_facts(dataset.stored_movies, dataset.stored_ratings)
        )
        # String length semantics vary by database, so measure titles in Spark. The other sums are pushed down.
        title_totals = (
            warehouse.read_table(DIM_PELICULA)
            .agg(*control_totals("octet_length(title)"))
            .first()
        )
        checksum_columns = {
            DIM_USUARIO: "customer_id",
            DIM_FECHA: "date_key",
            FACT_RATING: "rating_value",
        }
        totals = [
            (table.name, *warehouse.control_totals(table, [column]))
            for table, column in checksum_columns.items()
        ]
    return create_literal_df(
        spark,
        [(DIM_PELICULA.name, *title_totals), *totals],
        f"table_name string, {TOTALS_SCHEMA}",
    )


def warehouse_database_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a populated SQL database's totals after an uncommitted load, a completed load and a constraint check.

    Writes the rejected lines and the first warnings to `output`. The database is selected as in
    `warehouse_database_delivery`.
    """
    dataset = Dataset(spark, data_dir)
    folder = output_path(spark, "database_load", output)
    totals = []
    with scratch_scope(spark), _database(spark) as warehouse:

        def record_totals(phase: int) -> None:
            for table in STAR_TABLES:
                checksum_columns = table.columns if table is FACT_RATING else table.key
                totals.append(
                    (
                        phase,
                        table.name,
                        *warehouse.control_totals(table, checksum_columns),
                    )
                )

        exports_dir = dataset.restore_exports(scratch_path(spark, "exports"))
        rejected_dir = f"{folder}/rejected"
        empty_dimensions = [
            create_literal_df(spark, [], table.schema)
            for table in (DIM_USUARIO, DIM_FECHA)
        ]
        warehouse.publish(
            StarSchema(dataset.stored_movies, *empty_dimensions, dataset.stored_ratings)
        )
        warehouse.prepare(
            StarSchema(
                *(load.kept for load in check_exports(spark, exports_dir, rejected_dir))
            )
        )
        record_totals(1)
        summary = load_warehouse(spark, exports_dir, warehouse, rejected_dir)
        audits.warnings_after_load(summary, exports_dir, rejected_dir).write.mode(
            "overwrite"
        ).parquet(f"{folder}/warnings")
        record_totals(2)
        if unenforced := warehouse.unenforced_rules():
            raise RuntimeError(
                f"The database does not enforce these rules: {', '.join(unenforced)}"
            )
        record_totals(3)
    return create_literal_df(
        spark, totals, f"phase int, table_name string, {TOTALS_SCHEMA}"
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the raw files into the stored star schema and return row counts before and after."""
    dataset = Dataset(spark, data_dir)
    folder = scratch_path(spark, "incremental")
    warehouse = ParquetWarehouse(spark, f"{folder}/warehouse")
    warehouse.publish(
        build_star_from_facts(dataset.stored_movies, dataset.stored_ratings)
    )
    star_before = warehouse.read()
    maintenance.load_delivery(warehouse, *dataset.restore_raw_files(f"{folder}/raw"))
    checksum_exprs = {
        DIM_PELICULA: [
            "movie_id",
            "coalesce(year_of_release, 0)",
            "char_length(title)",
        ],
        FACT_RATING: FACT_RATING.columns,
    }

    def summarize_table(table: Table, loaded_df: DataFrame) -> DataFrame:
        rows_before = (
            star_before.rows(table).agg(count("*")).scalar().alias("rows_before")
        )
        totals = loaded_df.agg(*control_totals(*checksum_exprs.get(table, table.key)))
        return totals.select(
            rows_before, col("row_count").alias("rows_after"), "check_sum"
        )

    loaded_tables = zip(STAR_TABLES, warehouse.read(), strict=True)
    return union_with_labels(
        "table_name",
        {table.name: summarize_table(table, df) for table, df in loaded_tables},
    )


def export_flat_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored ratings denormalized with their movie and date attributes and return the written table."""
    dataset = Dataset(spark, data_dir)
    denormalized = denormalize_ratings(dataset.stored_ratings, dataset.stored_movies)
    return write_and_read(denormalized, output_path(spark, "flat_ratings", output))


def fact_layout_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored tables and run one lookup per access path: movie, date, rating and release year."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_populated_warehouse(
        spark,
        {DIM_PELICULA: dataset.stored_movies, FACT_RATING: dataset.stored_ratings},
    )
    snapshot = warehouse.snapshot()
    facts = snapshot.read(FACT_RATING.name)
    movies = snapshot.read(DIM_PELICULA.name)
    # Collect the id first, because only a literal can be pushed down to the Parquet scan as a filter.
    most_rated = (
        facts.groupBy("movie_id").count().orderBy(desc("count"), "movie_id").take(1)
    )
    movies_1990s = movies.where("year_of_release BETWEEN 1990 AND 1999").select(
        "movie_id"
    )
    lookups = {
        "movie": facts.where(
            col("movie_id").isin([row.movie_id for row in most_rated])
        ),
        "date": warehouse.facts_between(20041001, 20041231),
        "rating": facts.where("rating_value = 1"),
        "release": lookup(facts, movies_1990s, ["movie_id"], "left_semi"),
        "all": facts,
    }
    aggregates = [
        "count(*) AS row_count",
        "count(DISTINCT customer_id) AS customers",
        "coalesce(sum(rating_value), 0) AS rating_sum",
    ]
    return union_with_labels(
        "lookup", {name: df.selectExpr(*aggregates) for name, df in lookups.items()}
    )


def merge_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged ratings into the stored facts and return the full table with each row's origin."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_populated_warehouse(
        spark, {FACT_RATING: dataset.stored_ratings}
    )
    merged = maintenance.merge_ratings(warehouse, dataset.staged_ratings)
    origin = f"IF(version = {merged.version}, 'inserted', 'stored') AS origin"
    return merged.read_with_versions(FACT_RATING.name).selectExpr(
        *FACT_RATING.columns, origin
    )


def upsert_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the title file into the stored movies and return the full table with each movie's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_populated_warehouse(
        spark, {DIM_PELICULA: dataset.stored_movies}
    )
    upserted = maintenance.upsert_movies(warehouse, dataset.title_lines)
    movies = upserted.read(DIM_PELICULA.name).join(
        upserted.read(maintenance.MOVIE_OUTCOMES), "movie_id", "left"
    )
    return movies.fillna({"outcome": "untouched"})


def reload_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the 2004 facts from staging and return the full table aggregated by date key."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_populated_warehouse(
        spark, {FACT_RATING: dataset.stored_ratings}
    )
    reloaded = maintenance.reload_year(warehouse, dataset.staged_ratings, RESTATED_YEAR)
    facts = reloaded.read(FACT_RATING.name)
    return facts.groupBy("date_key").agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        F.sum("rating_value").alias("rating_sum"),
    )


def reconcile_staging_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per movie, the keys that a refresh from staging would insert, delete, update or leave unchanged."""
    dataset = Dataset(spark, data_dir)
    return audits.compare_with_stored(dataset.staged_ratings, dataset.stored_ratings)


@contextmanager
def _database(spark: SparkSession) -> Iterator[JdbcWarehouse]:
    configured_url = spark.conf.get(JDBC_URL_SETTING, None)
    with (
        nullcontext(configured_url) if configured_url else embedded_database(spark)
    ) as url:
        yield JdbcWarehouse(spark, url)


def _create_populated_warehouse(
    spark: SparkSession, tables: dict[Table, DataFrame]
) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.publish_tables(tables)
    return warehouse
