"""Partitioning and clustering for data skipping, used instead of indexes.

Parquet stores min/max statistics for files, row groups and pages, so a filter on a clustering column can
skip non-matching data. Facts are clustered by month, then rating value, then movie. The first two have low
cardinality, which leaves long runs sorted by movie, so filters on any of the three benefit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from reelstar.schema import DIM_PELICULA, FACT_RATING, Table

RATING_YEAR = "rating_year"
UNKNOWN_YEAR = 0
VALID_YEARS = range(1000, 10000)


def rating_year() -> Column:
    """Return a fact's partition year, or `UNKNOWN_YEAR` if out of range, as date keys are not validated on load."""
    year = "date_key div 10000"
    return expr(
        f"IF({year} >= {VALID_YEARS.start} AND {year} < {VALID_YEARS.stop}, {year}, {UNKNOWN_YEAR})"
    )


def partition_column(table: Table) -> str | None:
    return RATING_YEAR if table is FACT_RATING else None


def apply_write_layout(table: Table, df: DataFrame) -> DataFrame:
    """Cast rows to the table's schema and cluster them for writing, adding its `partition_column` if it has one.

    The sort order ends with the primary key, so range partitions stay balanced even for a popular movie or date.
    """
    typed_df = table.typed(df)
    sort_cols: list[Column | str] = list(table.key)
    if table is FACT_RATING:
        typed_df = typed_df.withColumn(RATING_YEAR, rating_year())
        sort_cols = [
            RATING_YEAR,
            expr("date_key div 100"),
            "rating_value",
            "movie_id",
            "date_key",
            "customer_id",
        ]
    elif table is DIM_PELICULA:
        sort_cols = ["year_of_release", "movie_id"]
    return typed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
