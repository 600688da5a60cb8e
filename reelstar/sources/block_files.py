"""Readers and writers for block files: a `movie_id:` header line followed by that movie's records.

Ratings, probe pairs, qualifying pairs and predictions all use this format. Lines are stripped of
whitespace on read, blank lines do not end a block, and a block never spans files.
"""

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    row_number,
    size,
    split,
)

from reelstar.functions.dates import date_from_key, is_valid_date_key
from reelstar.functions.text import LATIN_1, parse_integer, strip
from reelstar.operators.joins import lookup, choose_partition_count
from reelstar.operators.ordering import (
    forward_fill,
    take_leading_lines,
    number_in_line_order,
    filter_up_to_line,
    with_line_chunks,
)
from reelstar.operators.tables import union_all
from reelstar.scratch import checkpoint_with_metrics
from reelstar.sources import filesystem
from reelstar.sources.text_files import (
    POSITION_COLUMNS,
    Paths,
    paths_by_file_number,
    read_lines,
    write_files,
)

RECORD_FIELDS = ("movie_id", "customer_id", "rating", "rating_date")
DEFAULT_RECORD_CAP = 1_000_000

_MALFORMED_REASON = """
    CASE WHEN is_blank THEN NULL
         WHEN is_header THEN IF(movie_id IS NULL, 'bad_header', NULL)
         WHEN header_line_no IS NOT NULL AND movie_id IS NULL THEN 'in_bad_block'
         WHEN field_count != 3 THEN 'field_count'
         WHEN customer_id IS NULL THEN 'bad_customer'
         WHEN rating IS NULL THEN 'bad_rating'
    END"""

_LINE_KIND = """
    CASE WHEN is_blank THEN 'blank'
         WHEN reason IS NOT NULL THEN 'malformed'
         WHEN is_header THEN 'header'
         ELSE 'record'
    END"""


def parse_blocks(
    lines: DataFrame, in_order: bool = False, **fields: Column
) -> DataFrame:
    """Add each line's block `header_line_no` and `movie_id`. `movie_id` is null if the header is malformed.

    Also adds `is_blank`, `is_header`, `field_count` and the given expressions over a line's fields.
    `in_order` is passed through to `forward_fill`.
    """
    stripped = lines.withColumn("_text", strip("line_text")).withColumns(
        {"_fields": split("_text", ","), "is_header": expr("endswith(_text, ':')")}
    )
    header_movie_id = parse_integer(
        expr("IF(is_header, left(_text, length(_text) - 1), NULL)")
    )
    annotated = stripped.withColumns(
        {
            "is_blank": expr("_text = ''"),
            "field_count": size("_fields"),
            "header_line_no": expr("IF(is_header, line_no, NULL)"),
            "movie_id": header_movie_id,
            **fields,
        }
    )
    return forward_fill(
        annotated.drop("_text", "_fields"), "header_line_no", "movie_id", in_order
    )


def parse_rating_lines(
    lines: DataFrame, in_order: bool = False, to_store: bool = False
) -> DataFrame:
    """Parse and classify the lines of rating files, whose record format is `customer_id,rating,date`.

    `kind` is `blank`, `header`, `record` or `malformed`, and malformed lines get a `reason`. Invalid dates,
    out-of-range ratings and missing headers are handled downstream, so those lines count as records.

    Set `to_store` if the result is stored unfiltered. Its text has to be shuffled anyway, so the fields are then
    parsed after the shuffle. Otherwise they are parsed before it, so a downstream filter cannot repeat the parsing.
    """
    fields = {
        "customer_id": parse_integer(_field(0)),
        "rating": parse_integer(_field(1)),
        "rating_date": _field(2),
    }
    if to_store:
        tokenized = parse_blocks(lines, in_order).withColumn(
            "_fields", split(strip("line_text"), ",")
        )
        parsed = tokenized.withColumns({"field_count": size("_fields"), **fields})
    else:
        parsed = parse_blocks(lines, in_order, **fields)
    classified = parsed.withColumn("reason", expr(_MALFORMED_REASON)).withColumn(
        "kind", expr(_LINE_KIND)
    )
    return classified.select(
        *lines.columns, "kind", "reason", "header_line_no", *RECORD_FIELDS
    )


def select_records(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the records and their positions from the output of `parse_rating_lines`."""
    return parsed.where("kind = 'record'").select(
        *extra_columns, *POSITION_COLUMNS, *RECORD_FIELDS
    )


def select_malformed_lines(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the malformed lines, with their raw text and reason, from the output of `parse_rating_lines`."""
    malformed = parsed.where("kind = 'malformed'")
    return malformed.select(
        *extra_columns, *POSITION_COLUMNS, "reason", "header_line_no", "line_text"
    )


def drop_parsed_text(parsed: DataFrame) -> DataFrame:
    """Keep the text of malformed lines only, which halves the size of stored parse results."""
    return parsed.withColumn(
        "line_text", expr("IF(kind = 'malformed', line_text, NULL)")
    )


def parse_numbered_records(lines: DataFrame) -> DataFrame:
    """Parse rating files into records with a 1-based sequence number, `seq`."""
    return number_in_line_order(
        select_records(parse_rating_lines(with_line_chunks(lines)), "_chunk"), "seq"
    )


def parse_first_records(
    lines: DataFrame, max_records: int = DEFAULT_RECORD_CAP
) -> DataFrame:
    """Return the first `max_records` rows of `parse_numbered_records`, parsing few lines beyond those needed."""
    line_limit = max_records + max_records // 4
    while True:
        head = take_leading_lines(lines, line_limit)
        records = parse_numbered_records(lines if head is None else head)
        if head is None or records.count() >= max_records:
            return records.where(col("seq") <= max_records)
        line_limit *= 8


def take_lines_up_to_record(
    lines: DataFrame, max_records: int
) -> tuple[DataFrame, int]:
    """Return the lines through record number `max_records` (all lines if there are fewer) and their record count."""
    last = (
        parse_first_records(lines, max_records)
        .orderBy(desc("seq"))
        .select("seq", *POSITION_COLUMNS)
        .first()
    )
    count = last.seq if last else 0
    return (
        filter_up_to_line(lines, last.file_no, last.line_no)
        if count == max_records
        else lines
    ), count


def read_rating_lines(
    spark: SparkSession, paths: Paths, max_records: int | None = None
) -> DataFrame:
    """Read rating files into a line table, stopping after `max_records` records if given.

    With a limit, files are read in batches of doubling size until enough records are found. A missing
    file ends its batch early, so it fails the run only if the preceding files have too few records.
    """
    if max_records is None:
        return read_lines(spark, paths, LATIN_1)
    pending = sorted(paths_by_file_number(paths).items())
    batch_dfs = []
    remaining_records = max_records
    while True:
        existing = takewhile(
            lambda file: filesystem.exists(spark, file[1]),
            pending[1 : 2 ** len(batch_dfs)],
        )
        batch = [*pending[:1], *existing]
        pending = pending[len(batch) :]
        lines, record_count = take_lines_up_to_record(
            read_lines(spark, dict(batch), LATIN_1), remaining_records
        )
        batch_dfs.append(lines)
        remaining_records -= record_count
        if not (remaining_records and pending):
            return union_all(batch_dfs)


def parse_probe_entries(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse `movie_id`, `customer_id` pairs from probe files, whose entries contain only a customer id."""
    parsed = parse_blocks(lines, customer_id=parse_integer(_field(0)))
    entries = parsed.where(
        "field_count = 1 AND movie_id IS NOT NULL AND customer_id IS NOT NULL"
    )
    return entries.select(*extra_columns, "movie_id", "customer_id")


def parse_qualifying_entries(lines: DataFrame) -> DataFrame:
    """Parse the valid headers (with a null `customer_id`) and `customer_id,date` entries of qualifying files."""
    parsed = parse_blocks(lines, customer_id=parse_integer(_field(0)))
    valid = parsed.where(
        "movie_id IS NOT NULL AND (is_header OR field_count = 2 AND customer_id IS NOT NULL)"
    )
    return valid.select(*POSITION_COLUMNS, "movie_id", "customer_id")


def write_rating_files(facts: DataFrame, folder: str, files: int | None = None) -> None:
    """Write facts with valid dates as rating files: one block per movie, sorted by date and then customer.

    Movies are hash-partitioned across `files` files. Each movie that exceeds the average rows per file
    is written to its own additional file.
    """
    valid_facts = facts.where(is_valid_date_key("date_key"))
    movie_counts, totals = checkpoint_with_metrics(
        valid_facts.groupBy("movie_id").count(), facts=coalesce(F.sum("count"), lit(0))
    )
    files = files or choose_partition_count(facts.sparkSession, totals["facts"])
    # Fewer than `files` movies can exceed the threshold, so the unpartitioned window stays small.
    skewed_movies = movie_counts.where(col("count") * files > totals["facts"])
    dedicated_files = skewed_movies.select(
        "movie_id",
        (files + row_number().over(Window.orderBy("movie_id"))).alias("file_no"),
    )

    headers = movie_counts.selectExpr("movie_id", "movie_id || ':' AS line_text")
    record_text = concat_ws(
        ",", "customer_id", "rating_value", date_from_key("date_key").cast("string")
    )
    lines = lookup(
        union_all([headers, valid_facts.withColumn("line_text", record_text)]),
        dedicated_files,
        ["movie_id"],
        "left",
    )
    output_lines = lines.withColumn(
        "file_no", expr(f"coalesce(file_no, pmod(xxhash64(movie_id), {files:d}) + 1)")
    )
    # Headers have a null date, so they sort first within each block.
    write_files(
        output_lines,
        folder,
        "ratings_{}.txt",
        LATIN_1,
        ["movie_id", "date_key", "customer_id"],
    )


def write_prediction_files(predictions: DataFrame, folder: str) -> None:
    """Write the rows of `parse_qualifying_entries` in their original order, with a `predicted_rating` per entry."""
    text = expr("IF(customer_id IS NULL, movie_id || ':', string(predicted_rating))")
    write_files(
        predictions.withColumn("line_text", text), folder, "predictions_{}.txt", LATIN_1
    )


def _field(index: int) -> Column:
    return get("_fields", index)
