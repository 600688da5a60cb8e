"""Parse the title file: Latin-1 `movie_id,year,title` lines, where the unquoted title may contain commas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, get, lit, split

from reelstar.functions.text import null_unless_matches, parse_integer, strip
from reelstar.schema import UNKNOWN_RELEASE_YEAR

TITLE_FILE_NO = 0


def parse_title_lines(
    lines: DataFrame, default_year: int = UNKNOWN_RELEASE_YEAR
) -> DataFrame:
    """Split each line on its first two commas and classify it.

    `kind` is `short` if the line has fewer than two commas, `malformed` if the ID is not an integer, and
    `record` otherwise. A year that is not one to nine ASCII digits, such as `NULL` or `1999.0`, is replaced
    with `default_year`.
    """
    split_lines = lines.withColumn("_fields", split(strip("line_text"), ",", 3))
    year = null_unless_matches(get("_fields", 1), "[0-9]{1,9}").cast("int")
    parsed = split_lines.select(
        *lines.columns,
        parse_integer(get("_fields", 0)).alias("movie_id"),
        coalesce(year, lit(default_year)).alias("year_of_release"),
        strip(get("_fields", 2)).alias("title"),
    )
    kind_sql = "CASE WHEN title IS NULL THEN 'short' WHEN movie_id IS NULL THEN 'malformed' ELSE 'record' END"
    return parsed.withColumn("kind", expr(kind_sql))


def select_title_entries(parsed: DataFrame) -> DataFrame:
    """Return the valid records from `parse_title_lines`. Duplicate IDs and overlong titles are not removed."""
    return parsed.where("kind = 'record'").drop("kind")


def select_malformed_titles(parsed: DataFrame) -> DataFrame:
    """Return the lines from `parse_title_lines` whose ID is not an integer."""
    malformed = parsed.where("kind = 'malformed'")
    return malformed.selectExpr(
        "file_no", "line_no", "'bad_movie_id' AS reason", "line_text"
    )
