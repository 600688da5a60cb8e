"""Read text files into line tables and write line tables back to text files.

A line table has one row per line: `file_no` (order of the files), `line_no` (order within the file)
and `line_text`. Any file path may also be a folder of part files, which are read in name order
and treated as a single file.
"""

import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    decode,
    dense_rank,
    encode,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    when,
)

from reelstar.functions.text import UTF_8, natural_sort_key, parse_integer
from reelstar.operators.ordering import (
    number_rows_in_runs,
    materialize_runs,
    with_offsets,
)
from reelstar.operators.tables import create_literal_df
from reelstar.scratch import scratch_path, scratch_scope
from reelstar.sources import filesystem

LINE_SCHEMA = "file_no bigint, line_no bigint, line_text string"
POSITION_COLUMNS = ("file_no", "line_no")

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

Paths = Sequence[str] | Mapping[int, str]

_BYTE_ORDER_MARK = "ï»¿"
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

_SPLIT_KEY = ("_part", "_split_start")
_URI_SCHEME_PATTERN = "^[A-Za-z0-9+.-]+:/+"
_PART_PATH_SQL = f"regexp_replace(_part, '{_URI_SCHEME_PATTERN}', '')"


def paths_by_file_number(paths: Paths) -> dict[int, str]:
    """Return paths keyed by file number. A list is numbered from 1, and a mapping keeps its keys."""
    if isinstance(paths, str):
        raise TypeError("Expected a list of paths, got a single string")
    return (
        dict(paths) if isinstance(paths, Mapping) else dict(enumerate(paths, start=1))
    )


def read_lines(spark: SparkSession, paths: Paths, encoding: str) -> DataFrame:
    """Read files into a line table in the given order, regardless of how Spark splits them."""
    files = paths_by_file_number(paths)
    path_rows = [
        (file_no, _path_without_scheme(spark, path)) for file_no, path in files.items()
    ]
    paths_df = create_literal_df(spark, path_rows, "file_no bigint, _address string")
    depths = f"sequence(1, size(split({_PART_PATH_SQL}, '/')))"
    path_prefixes = expr(
        f"explode(transform({depths}, n -> substring_index({_PART_PATH_SQL}, '/', n)))"
    )

    def assign_file_no(splits: DataFrame) -> DataFrame:
        return (
            splits.withColumn("_address", path_prefixes)
            .join(paths_df, "_address")
            .drop("_address")
        )

    return _number_lines(scan_text(spark, files.values(), encoding), assign_file_no)


def read_folder(spark: SparkSession, folder: str, encoding: str) -> DataFrame:
    """Read every file in a folder in name order. See `number_folder_lines` for the output columns."""
    return number_folder_lines(scan_text(spark, [folder], encoding), folder)


def scan_text(spark: SparkSession, paths: Iterable[str], encoding: str) -> DataFrame:
    """Read files as unnumbered `line_text` rows. Globs are not expanded, as they do not define a file order."""
    escaped_paths = sorted({_escape_glob(path) for path in paths})
    return _decode_with_split_metadata(
        spark.read.options(**_reader_options(encoding)).text(escaped_paths), encoding
    )


def scan_text_stream(spark: SparkSession, folder: str, encoding: str) -> DataFrame:
    """Stream the files that arrive in a folder, with the same output as `scan_text`."""
    reader = spark.readStream.options(
        **_reader_options(encoding), **UNLIMITED_FILE_AGE_OPTIONS
    )
    return _decode_with_split_metadata(reader.text(folder), encoding)


def number_folder_lines(raw_lines: DataFrame, folder: str) -> DataFrame:
    """Convert `scan_text` output into a line table with `file_name` and `lines_in_earlier_files`.

    The input must contain complete files from `folder`. The lines are materialized, so any columns
    added to the scan are computed only once.
    """
    depth = len(_path_without_scheme(raw_lines.sparkSession, folder).split("/")) + 1
    encoded_name = (
        f"substring_index(substring_index({_PART_PATH_SQL}, '/', {depth}), '/', -1)"
    )
    # Plus signs are literal in paths, but `url_decode` would turn them into spaces.
    file_name = expr(f"url_decode(replace({encoded_name}, '+', '%2B'))")
    partition_number = parse_integer(substring_index("file_name", "=", -1))
    rank = dense_rank().over(
        Window.orderBy(partition_number, natural_sort_key("file_name"), "file_name")
    )
    line_offset = F.sum("_rows").over(
        Window.orderBy("file_no").rangeBetween(Window.unboundedPreceding, -1)
    )

    def assign_file_no(splits: DataFrame) -> DataFrame:
        numbered_splits = splits.withColumn("file_name", file_name).withColumn(
            "file_no", rank.cast("bigint")
        )
        return numbered_splits.withColumn(
            "lines_in_earlier_files", coalesce(line_offset, lit(0))
        )

    return _number_lines(raw_lines, assign_file_no)


def write_parts(lines: DataFrame, folder: str, encoding: str) -> dict[int, str]:
    """Overwrite `folder` with one subfolder of part files per `file_no`, and return the paths by file number."""
    _write_sorted_ranges(lines, folder, ["line_no"], encoding)
    names = [
        name
        for name in filesystem.list_child_names(lines.sparkSession, folder)
        if name.startswith("file_no=")
    ]
    return dict(
        sorted((int(name.partition("=")[2]), f"{folder}/{name}") for name in names)
    )


def write_files(
    lines: DataFrame,
    folder: str,
    name: str,
    encoding: str,
    order: Sequence[str] = ("line_no",),
) -> None:
    """Overwrite `folder` with a single file per `file_no`, for tools that cannot read part files.

    `name` is a template such as `ratings_{}.txt`. Large files are range-partitioned, sorted and written in parallel.
    One task per file then concatenates the parts. Each output file appears atomically, even if tasks are retried.
    """
    spark = lines.sparkSession
    with scratch_scope(spark):
        parts_folder = scratch_path(spark, "parts")
        _write_sorted_ranges(lines, parts_folder, order, encoding)
        _write_sorted_ranges(lines.limit(0), folder, order, encoding)
        _concatenate_parts(spark, parts_folder, folder, name)


def _decode_with_split_metadata(df: DataFrame, encoding: str) -> DataFrame:
    """Decode lines and tag each with its source file and input split."""
    split_cols = expr("_metadata.file_path AS _part"), expr(
        "_metadata.file_block_start AS _split_start"
    )
    if encoding == UTF_8:
        return df.select(*split_cols, make_valid_utf8("value").alias("line_text"))
    decoded = df.select(
        *split_cols,
        "_metadata.file_size",
        decode(expr("binary(value)"), encoding).alias("value"),
    )
    strip_cr_sql = "IF(endswith(value, '\\r'), left(value, length(value) - 1), value)"
    exploded = decoded.selectExpr(
        "*", f"posexplode(split({strip_cr_sql}, '\\r')) AS (place, line_text)"
    )
    size_exprs = (
        "file_size AS _part_bytes",
        "IF(place = 0, length(value) + 1, 0) AS _bytes",
    )
    return exploded.selectExpr(*_SPLIT_KEY, *size_exprs, "line_text")


def _reader_options(encoding: str) -> dict[str, str]:
    """Return text reader options. Latin-1 is split on LF only so bytes can be counted; CR is handled later."""
    return {"recursiveFileLookup": "true"} | (
        {} if encoding == UTF_8 else {"lineSep": "\n"}
    )


def _number_lines(
    raw_lines: DataFrame, assign_file_no: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Number the lines in each file. `assign_file_no` adds `file_no` to a DataFrame with one row per split."""
    is_latin_1 = "_bytes" in raw_lines.columns
    size_aggs = (
        [F.sum("_bytes").alias("_read"), F.max("_part_bytes").alias("_size")]
        if is_latin_1
        else []
    )
    materialized, splits = materialize_runs(raw_lines, _SPLIT_KEY, *size_aggs)
    splits = with_offsets(
        assign_file_no(splits), [natural_sort_key("_part"), *_SPLIT_KEY], ["file_no"]
    )
    if not is_latin_1:
        return number_rows_in_runs(materialized, splits, _SPLIT_KEY, "line_no").drop(
            *_SPLIT_KEY
        )

    splits = splits.withColumn("_marked_line", _bom_stripped_line()).drop(
        "_read", "_size"
    )
    lines = number_rows_in_runs(materialized, splits, _SPLIT_KEY, "line_no")
    text_with_bom = expr(
        f"IF(line_no = _marked_line, '{_BYTE_ORDER_MARK}' || line_text, line_text)"
    )
    return lines.withColumn("line_text", text_with_bom).drop(
        *_SPLIT_KEY, "_part_bytes", "_bytes", "_marked_line"
    )


def _bom_stripped_line() -> Column:
    """Return the number of the line from which Spark stripped a UTF-8 byte order mark (BOM), or null.

    Spark drops a BOM at the start of a part file, although in Latin-1 those bytes are three characters. This is
    detected when the lines and their terminators total less than the file size, so compressed files are excluded.
    """
    window = Window.partitionBy("file_no", "_part")
    bytes_missing = col("_size") > F.sum("_read").over(window)
    return when(
        bytes_missing & ~col("_part").rlike(_COMPRESSED_SUFFIX_PATTERN),
        F.min("_offset").over(window) + 1,
    )


def _path_without_scheme(spark: SparkSession, path: str) -> str:
    return re.sub(_URI_SCHEME_PATTERN, "", filesystem.to_uri(spark, path))


def _escape_glob(path: str) -> str:
    if path.rstrip("/").rpartition("/")[2].startswith(("_", ".")):
        raise ValueError(
            f"Spark would skip {path} without a word, because of how its name begins"
        )
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _write_sorted_ranges(
    lines: DataFrame, folder: str, order: Sequence[str], encoding: str
) -> None:
    """Overwrite `folder` with `file_no=<number>` subfolders of range-partitioned, sorted part files."""
    sorted_lines = lines.repartitionByRange("file_no", *order).sortWithinPartitions(
        "file_no", *order
    )
    writer = sorted_lines.select("file_no", _encode_text("line_text", encoding)).write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "file_no"
    ).text(folder)


def _encode_text(col_name: str, encoding: str) -> Column:
    # The text writer outputs a string's bytes unchanged, even if they are not valid UTF-8.
    return (
        col(col_name)
        if encoding == UTF_8
        else encode(col_name, encoding).cast("string")
    )


def _concatenate_parts(
    spark: SparkSession, parts_folder: str, folder: str, name: str
) -> None:
    source = filesystem.to_arrow_uri(spark, parts_folder)
    target = filesystem.to_arrow_uri(spark, folder)

    def write_file(file_no: str, part_names: list[str]) -> None:
        (source_fs, source_root), (target_fs, target_root) = FileSystem.from_uri(
            source
        ), FileSystem.from_uri(target)
        temp_path = f"{target_root}/.{uuid.uuid4().hex}.unfinished"
        with target_fs.open_output_stream(temp_path) as output_stream:
            for part_name in part_names:
                with source_fs.open_input_stream(
                    f"{source_root}/file_no={file_no}/{part_name}"
                ) as input_stream:
                    shutil.copyfileobj(input_stream, output_stream)
        target_fs.move(temp_path, f"{target_root}/{name.format(file_no)}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                write_file(**row)
            yield batch

    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(parts_folder)
    )
    listing = listing.select(
        regexp_extract("path", ".*/file_no=(.+)/", 1).alias("file_no"), "path"
    )
    part_name = substring_index("path", "/", -1)
    sorted_names = sort_array(
        collect_list(struct(natural_sort_key(part_name), part_name.alias("name")))
    )["name"]
    # The listing is small but the files are large, so its partitions must not be coalesced.
    repartitioned = listing.repartition(
        spark.sparkContext.defaultParallelism, "file_no"
    )
    files = repartitioned.groupBy("file_no").agg(sorted_names.alias("part_names"))
    files.mapInArrow(write_partition, files.schema.toNullable()).write.format(
        "noop"
    ).mode("overwrite").save()
