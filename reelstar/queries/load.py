"""Queries that validate and load exports, and run data quality checks on the results."""

from pyspark.sql import DataFrame, SparkSession

from reelstar.parallel import map_concurrently
from reelstar.plans import audits
from reelstar.plans.acceptance import audit_dataset
from reelstar.plans.load import check_lines, load_export, load_warehouse
from reelstar.plans.staging import split_staging
from reelstar.schema import (
    DIM_PELICULA,
    FACT_RATING,
    STAR_TABLES,
    ValidationResult,
    StarSchema,
    Table,
)
from reelstar.scratch import output_path, scratch_path, scratch_scope
from reelstar.sources.csv_exports import parse_export_lines
from reelstar.sources.dataset import Dataset
from reelstar.warehouse.parquet import ParquetWarehouse


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four CSV exports into a warehouse and report the loaded and rejected rows per table."""
    scratch_dir = scratch_path(spark, "load")
    exports = Dataset(spark, data_dir).restore_exports(f"{scratch_dir}/exports")
    return load_warehouse(
        spark, exports, ParquetWarehouse(spark, f"{scratch_dir}/warehouse")
    )


def load_movie_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quoted movie CSV and return the table, with titles intact and one row per movie."""
    return _load_table(spark, data_dir, DIM_PELICULA)


def load_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact CSV, enforcing schema, range and key constraints, and return the table."""
    return _load_table(spark, data_dir, FACT_RATING)


def load_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's accepted and rejected line counts and its first 100 load warnings."""
    return audits.load_warnings(
        dict(zip(STAR_TABLES, _validate_exports(spark, data_dir), strict=True))
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan facts whose customer, movie or date is missing from the loaded dimensions."""
    return audits.orphan_facts(
        StarSchema(*(result.kept for result in _validate_exports(spark, data_dir)))
    )


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded movies, customers and dates that no loaded fact references (the inverse of `foreign_key_audit`)."""
    return audits.unused_members(
        StarSchema(*(result.kept for result in _validate_exports(spark, data_dir)))
    )


def staging_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write staging out as accepted and rejected rows, and return the rejected rows with their reasons."""
    result = split_staging(
        Dataset(spark, data_dir).staged_ratings, output_path(spark, "staging", output)
    )
    return result.rejected.drop("delivered_on")


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the staged keys where deduplicating to the first row discards a conflicting rating."""
    return audits.key_conflicts(Dataset(spark, data_dir).staged_ratings)


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate, late-arriving and orphan ratings per delivery."""
    dataset = Dataset(spark, data_dir)
    return audits.delivery_quality(dataset.staged_ratings, dataset.stored_movies)


def dataset_acceptance_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the ratings, catalogue, probe and qualifying files together before modelling, and write the failures."""
    dataset = Dataset(spark, data_dir)
    failures_dir = output_path(spark, "audit_failures", output)
    return audit_dataset(
        dataset.staged_ratings,
        dataset.stored_movies,
        dataset.probe_lines,
        dataset.qualifying_lines,
        failures_dir,
    )


def _load_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    scratch_dir = scratch_path(spark, "load")
    exports = Dataset(spark, data_dir).restore_exports(
        f"{scratch_dir}/exports", (table,)
    )
    warehouse = ParquetWarehouse(spark, f"{scratch_dir}/warehouse")
    with scratch_scope(spark):
        return warehouse.publish_tables(
            {table: load_export(spark, exports, table).kept}
        ).read(table.name)


def _validate_exports(spark: SparkSession, data_dir: str) -> list[ValidationResult]:
    def validate_table(table: Table) -> ValidationResult:
        return check_lines(
            parse_export_lines(Dataset(spark, data_dir).export_lines(table), table),
            table,
        )

    return map_concurrently(spark, validate_table, STAR_TABLES)
