"""Streaming versions of the ETL and load jobs. Late-arriving rows are always processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelstar.functions.text import LATIN_1
from reelstar.operators.keys import first_per_key
from reelstar.operators.tables import create_literal_df
from reelstar.parallel import map_concurrently
from reelstar.plans import staging
from reelstar.plans.star import with_calendar_attributes
from reelstar.schema import DIM_FECHA, DIM_USUARIO, FACT_RATING, Table
from reelstar.scratch import materialize
from reelstar.sources.block_files import (
    select_malformed_lines,
    parse_rating_lines,
    select_records,
    drop_parsed_text,
)
from reelstar.sources.text_files import number_folder_lines, scan_text_stream
from reelstar.streaming.changelog import append, merge
from reelstar.streaming.runner import StreamJob
from reelstar.warehouse.versions import Draft, Snapshot

RECORDS = "records"
MALFORMED_LINES = "malformed_lines"
INVALID_RATINGS = "invalid_ratings"

_RECORD_SCHEMA = "file_name string, line_no bigint, movie_id bigint, customer_id bigint, rating bigint, rating_date string"


def rating_files_job(spark: SparkSession, landing: str) -> StreamJob:
    """Parse each rating file moved into the `landing` folder, appending to `records` and `malformed_lines`.

    Rows are keyed by `file_name` and `line_no`. Each batch reads all available files, so a file delivered
    as a folder of part files is not split across batches.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        lines = number_folder_lines(batch, landing)
        parsed = materialize(drop_parsed_text(parse_rating_lines(lines)))
        append(draft, RECORDS, select_records(parsed, "file_name").drop("file_no"))
        append(
            draft,
            MALFORMED_LINES,
            select_malformed_lines(parsed, "file_name").drop("file_no"),
        )

    return StreamJob(scan_text_stream(spark, landing, LATIN_1), process_batch)


def read_records(snapshot: Snapshot) -> DataFrame:
    """Read the staging table written by `rating_files_job`. It is empty until the first file arrives."""
    return (
        snapshot.read(RECORDS)
        if RECORDS in snapshot
        else create_literal_df(snapshot.spark, [], _RECORD_SCHEMA)
    )


def fact_load_job(staged: DataFrame) -> StreamJob:
    """Maintain the changelog table `fact_rating`, keeping the lowest `seq` per key regardless of arrival order.

    Rows that fail validation are appended to `invalid_ratings`.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(df, FACT_RATING.key, ["seq"]).drop("copies")

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        valid_df = staging.get_valid_rows(batch).select(*FACT_RATING.columns, "seq")
        merge(
            draft,
            FACT_RATING.name,
            valid_df,
            FACT_RATING.key,
            deduplicate,
            "date_key",
            one_per_key=True,
        )
        append(draft, INVALID_RATINGS, staging.get_invalid_rows(batch))

    return StreamJob(staged, process_batch)


def dimension_upkeep_job(staged: DataFrame) -> StreamJob:
    """Maintain the changelog tables `dim_usuario` and `dim_fecha`, tracking each member's `first_delivered_on`."""

    def keep_earliest(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            *(name for name in df.columns if name != "first_delivered_on")
        )
        return grouped.agg(F.min("first_delivered_on").alias("first_delivered_on"))

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        delivered = col("delivered_on").alias("first_delivered_on")
        dates = staging.with_full_date(batch).select("full_date", delivered).dropna()
        updates = {
            DIM_USUARIO: batch.select("customer_id", delivered).dropna(),
            DIM_FECHA: with_calendar_attributes(dates),
        }

        def upsert_dimension(table: Table) -> None:
            merge(
                draft,
                table.name,
                updates[table],
                table.key,
                keep_earliest,
                cluster_by=table.key[0],
            )

        map_concurrently(batch.sparkSession, upsert_dimension, list(updates))

    return StreamJob(staged, process_batch)
