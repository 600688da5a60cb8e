"""Extraction and dimensional modelling."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, lit

from reelstar.functions.text import LATIN_1
from reelstar.operators.tables import create_literal_df, union_all, union_with_labels
from reelstar.parallel import map_concurrently
from reelstar.plans import audits, star
from reelstar.plans.end_to_end import run_end_to_end
from reelstar.plans.etl import (
    FIRST_FAULTS,
    MALFORMED_LINES,
    EtlOptions,
    EtlRun,
    MalformedInputError,
    run_etl,
)
from reelstar.plans.staging import with_full_date
from reelstar.schema import DIM_FECHA, DIM_PELICULA, DIM_USUARIO, FACT_RATING
from reelstar.scratch import output_path, scratch_path, scratch_scope, write_and_read
from reelstar.sources import block_files
from reelstar.sources.csv_exports import read_export, read_export_lines, write_export
from reelstar.sources.dataset import Dataset
from reelstar.sources.text_files import (
    POSITION_COLUMNS,
    read_folder,
    read_lines,
    write_parts,
)
from reelstar.sources.titles import (
    select_malformed_titles,
    parse_title_lines,
    select_title_entries,
)
from reelstar.warehouse.parquet import ParquetWarehouse

LENIENT_OPTIONS = EtlOptions(strict=False)
TRIAL_RECORD_CAP = 2000
FALLBACK_DATE_FORMATS = ("yyyy/MM/dd", "yyyyMMdd", "MM/dd/yyyy")


def etl_star_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full ETL on the raw files and return the row count and checksum of staging and each export."""
    rating_paths, title_path = Dataset(spark, data_dir).restore_raw_files(
        scratch_path(spark, "raw")
    )
    return run_etl(
        spark,
        rating_paths,
        title_path,
        output_path(spark, "exports", output),
        LENIENT_OPTIONS,
    )


def etl_capped_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full ETL with no record cap, the default cap and a trial cap, and return each run's totals."""
    input_paths = Dataset(spark, data_dir).restore_raw_files(scratch_path(spark, "raw"))
    output_dir = output_path(spark, "capped_exports", output)

    def run_with_cap(cap: int | None) -> DataFrame:
        export_dir = f"{output_dir}/first_{cap}" if cap else f"{output_dir}/all"
        totals = run_etl(
            spark, *input_paths, export_dir, replace(LENIENT_OPTIONS, cap=cap)
        )
        malformed_count = (
            spark.read.parquet(f"{export_dir}/{MALFORMED_LINES}")
            .where("source = 'ratings'")
            .count()
        )
        malformed_totals = create_literal_df(
            spark, [("malformed", malformed_count, 0)], totals.schema.toDDL()
        )
        return totals.union(malformed_totals).select(
            lit(cap).cast("bigint").alias("row_cap"), "*"
        )

    return union_all(
        map_concurrently(
            spark,
            run_with_cap,
            [None, block_files.DEFAULT_RECORD_CAP, TRIAL_RECORD_CAP],
        )
    )


def etl_strict_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL in strict mode and report the first error in each input file and which one aborts the run."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "etl")
    with suppress(MalformedInputError):
        EtlRun(dataset.rating_lines, dataset.title_lines, output_dir).run()
    return spark.read.parquet(f"{output_dir}/{FIRST_FAULTS}")


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the ETL after its first export, rerun it and summarize the exported facts per movie."""
    scratch_dir = scratch_path(spark, "etl")
    input_paths = Dataset(spark, data_dir).restore_raw_files(f"{scratch_dir}/raw")
    export_dir = f"{scratch_dir}/exports"
    with scratch_scope(spark):
        partial_run = EtlRun.on_files(spark, *input_paths, export_dir, LENIENT_OPTIONS)
        partial_run.stage()
        partial_run.export(DIM_PELICULA)
    run_etl(spark, *input_paths, export_dir, LENIENT_OPTIONS)
    facts = read_export(spark, export_dir, FACT_RATING)
    return facts.groupBy("movie_id").agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        F.min("date_key").cast("int").alias("first_date_key"),
        F.max("date_key").cast("int").alias("last_date_key"),
    )


def raw_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, the load and the standard reports, and return the four rating reports in one long-format table."""
    scratch_dir = scratch_path(spark, "run")
    input_paths = Dataset(spark, data_dir).restore_raw_files(f"{scratch_dir}/raw")
    warehouse = ParquetWarehouse(spark, f"{scratch_dir}/warehouse")
    reports = run_end_to_end(
        spark, *input_paths, f"{scratch_dir}/output", warehouse, LENIENT_OPTIONS
    )
    columns = {
        "top_movies": ("movie_id", "total_ratings", "avg_rating"),
        "distribution": ("rating_value", "cantidad", "porcentaje"),
        "yearly": ("year", "total_ratings", "avg_rating"),
        "top_users": ("customer_id", "total_calificaciones", "rating_promedio"),
    }
    aligned = {
        name: reports[name]
        .select(*columns[name])
        .toDF("item", "total_ratings", "figure")
        for name in columns
    }
    return union_with_labels("report", aligned)


def etl_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the extracted, exported and loaded row counts by accounting for every raw rating line."""
    return audits.line_fates(Dataset(spark, data_dir).rating_lines)


def title_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the title file with the movie dimension's row count by accounting for every line."""
    return audits.title_fates(Dataset(spark, data_dir).title_lines)


def read_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the rating files into numbered staging rows, forward-filling the movie ID from each block header."""
    paths = write_parts(
        Dataset(spark, data_dir).rating_lines, scratch_path(spark, "raw"), LATIN_1
    )
    records = block_files.parse_numbered_records(read_lines(spark, paths, LATIN_1))
    return records.select("seq", "file_no", *block_files.RECORD_FIELDS)


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rating lines that cannot be parsed, with their position and reason."""
    parsed = block_files.parse_rating_lines(Dataset(spark, data_dir).rating_lines)
    return write_and_read(
        block_files.select_malformed_lines(parsed),
        output_path(spark, "quarantine", output),
    )


def cap_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first N records across the ordered rating files, for both the default cap and a trial cap."""
    caps = [block_files.DEFAULT_RECORD_CAP, TRIAL_RECORD_CAP]
    records = block_files.parse_first_records(
        Dataset(spark, data_dir).rating_lines, max(caps)
    )
    row_cap = explode(lit(caps).cast("array<bigint>")).alias("row_cap")
    return records.select(row_cap, "seq", *block_files.RECORD_FIELDS).where(
        "seq <= row_cap"
    )


def rating_block_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every block in the rating files with its size, to detect empty blocks and duplicate movies."""
    return audits.block_inventory(Dataset(spark, data_dir).rating_lines)


def build_dim_pelicula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the movie dimension from the title file and read it back with row numbers."""
    export_dir = scratch_path(spark, "exports")
    titles = parse_title_lines(Dataset(spark, data_dir).title_lines)
    select_malformed_titles(titles).write.parquet(f"{export_dir}/malformed")
    write_export(
        select_title_entries(titles), DIM_PELICULA, export_dir, POSITION_COLUMNS
    )
    exported = read_export_lines(spark, export_dir, DIM_PELICULA, with_text=False)
    return exported.selectExpr("row_no", "movie_id", "int(year_of_release)", "title")


def build_dim_usuario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct staged customers in ascending order and read them back with row numbers."""
    export_dir = scratch_path(spark, "exports")
    customers = star.build_customer_dimension(Dataset(spark, data_dir).staged_ratings)
    write_export(customers, DIM_USUARIO, export_dir, DIM_USUARIO.key)
    return read_export_lines(spark, export_dir, DIM_USUARIO, with_text=False).select(
        "customer_id", "row_no"
    )


def build_dim_fecha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the date dimension for all dates in staging and read it back."""
    export_dir = scratch_path(spark, "exports")
    raw_dates = Dataset(spark, data_dir).staged_ratings.select("rating_date").distinct()
    write_export(
        star.build_date_dimension(with_full_date(raw_dates)),
        DIM_FECHA,
        export_dir,
        DIM_FECHA.key,
    )
    return DIM_FECHA.typed(read_export(spark, export_dir, DIM_FECHA))


def build_fact_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete staged ratings with their date keys and read them back with row numbers."""
    export_dir = scratch_path(spark, "exports")
    write_export(
        star.build_fact_rows(with_full_date(Dataset(spark, data_dir).staged_ratings)),
        FACT_RATING,
        export_dir,
        ["seq"],
    )
    exported = read_export_lines(spark, export_dir, FACT_RATING, with_text=False)
    return exported.selectExpr(
        "row_no", "customer_id", "movie_id", "int(date_key)", "int(rating_value)"
    )


def recover_date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged ratings per day that are recovered by accepting three fallback date formats."""
    return audits.date_spellings(
        Dataset(spark, data_dir).staged_ratings, FALLBACK_DATE_FORMATS
    )


def write_rating_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored facts as rating files and read back every line with its offset within its block."""
    output_dir = output_path(spark, "blocks", output)
    block_files.write_rating_files(Dataset(spark, data_dir).stored_ratings, output_dir)
    lines = block_files.parse_blocks(read_folder(spark, output_dir, LATIN_1))
    return lines.selectExpr(
        "movie_id", "line_no - header_line_no AS line_in_block", "line_text"
    )
