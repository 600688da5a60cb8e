"""Readers and writers for the CSV exports that the ETL produces and the load consumes.

The export `<table>.csv` is written as a folder of UTF-8 files, each with a header. A single file of
that name, as written by other tools, can also be read.

Spark's CSV reader tolerates padding, unescaped quotes and blank lines, and does not report line numbers.
The load has to account for every line, so exports are read as text and parsed against the declared
schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    regexp_extract_all,
    split,
    substring_index,
)

from reelstar.functions.dates import parse_date
from reelstar.functions.text import UTF_8, null_unless_matches
from reelstar.operators.joins import lookup
from reelstar.schema import Table
from reelstar.scratch import materialize
from reelstar.sources.text_files import POSITION_COLUMNS, number_folder_lines, scan_text

# Possessive quantifiers prevent regex engine recursion on arbitrarily long titles.
_QUOTED_OR_PLAIN_FIELD = '("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# Tools that store integers as floats write them with a trailing ".0".
_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.0)?"


def export_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.csv"


def write_export(
    df: DataFrame, table: Table, folder: str, sort_columns: Sequence[str]
) -> None:
    """Overwrite a table's export, sorted by `sort_columns` within and across files in file name order."""
    df.orderBy(*sort_columns).select(*table.export_columns).write.csv(
        export_path(folder, table),
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def read_export_lines(
    spark: SparkSession, folder: str, table: Table, with_text: bool = True
) -> DataFrame:
    """Parse and materialize the data lines of a table's export, skipping each file's header.

    Each line has its position, its `row_no` across the export, the table's columns, a `readable` flag for
    whether it matches the schema, and its raw text if `with_text` is set. Empty fields are null. Numbers are
    parsed as `bigint`; range checks are left to the load.
    """
    path = export_path(folder, table)
    parsed = _parse_lines(scan_text(spark, [path], UTF_8), table)
    if with_text:
        # Nearly every line can be rebuilt by joining its values with commas, so store the text only if it differs.
        rebuilt_text = concat_ws(",", *table.export_columns)
        stored = number_folder_lines(
            parsed.withColumn("line_text", nullif("line_text", rebuilt_text)), path
        )
        lines = stored.withColumn("line_text", coalesce("line_text", rebuilt_text))
    else:
        lines = number_folder_lines(parsed.drop("line_text"), path)
    row_no = expr("lines_in_earlier_files + line_no - file_no")
    return (
        lines.where("line_no > 1")
        .withColumn("row_no", row_no)
        .drop("lines_in_earlier_files")
    )


def parse_export_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse CSV files from a line table. Like `read_export_lines`, but without `row_no`."""
    headers = lines.groupBy("file_no").agg(F.min("line_no").alias("line_no"))
    return materialize(
        _parse_lines(lookup(lines, headers, POSITION_COLUMNS, "left_anti"), table)
    )


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an export without applying load validation. Numbers are read as `bigint`."""
    types = {
        field.name: field.type if field.type in ("string", "date") else "bigint"
        for field in table.fields
    }
    schema = ", ".join(f"{name} {types[name]}" for name in table.export_columns)
    # A newline is a safe sentinel, as no field can contain one. The defaults read empty titles as null and drop NULs.
    reader = spark.read.options(nullValue="\n", charToEscapeQuoteEscaping="\n")
    return reader.csv(export_path(folder, table), schema, header=True, escape='"')


def _parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    names = table.export_columns
    text = expr(
        "IF(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"
    )
    fields = _split_quoted_fields(len(names)) if table.quoted else split("_text", ",")
    tokenized = lines.withColumn("_text", text).withColumn("_fields", fields)
    raw_values = tokenized.withColumns(
        {f"_{name}": _field_text(i, table.quoted) for i, name in enumerate(names)}
    )
    parsed = raw_values.withColumns(
        {
            field.name: _parse_field(f"_{field.name}", field.type)
            for field in table.fields
        }
    )
    all_parsed = " AND ".join(
        f"(_{name} IS NULL OR {name} IS NOT NULL)" for name in names
    )
    is_readable = expr(f"size(_fields) <=> {len(names)} AND {all_parsed}")
    return parsed.select(*lines.columns, *table.columns, is_readable.alias("readable"))


def _split_quoted_fields(field_count: int) -> Column:
    """Split `_text` into fields, preserving quotes. Return null unless it has exactly `field_count` fields."""
    line_pattern = ",".join([_QUOTED_OR_PLAIN_FIELD] * field_count)
    terminated = concat(null_unless_matches("_text", line_pattern), lit(","))
    return regexp_extract_all(terminated, lit(f"{_QUOTED_OR_PLAIN_FIELD},"))


def _field_text(index: int, quoted: bool) -> Column:
    field = f"get(_fields, {index})"
    plain = f"nullif({field}, '')"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(
        f"""IF(startswith({field}, '"'), {unquoted}, {plain})""" if quoted else plain
    )


def _parse_field(column: str, declared_type: str) -> Column:
    if declared_type == "string":
        return col(column)
    if declared_type == "date":
        return parse_date(column)
    return substring_index(
        null_unless_matches(column, _NUMBER_PATTERN), ".", 1
    ).try_cast("bigint")
