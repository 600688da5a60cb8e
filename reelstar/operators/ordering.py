"""Order-dependent operators that never put a whole file or group in one task.

Rows are processed in chunks of bounded size. State from preceding chunks comes from a summary table
with one row per chunk. The summary of a line table is in turn processed in sections.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from reelstar.operators.joins import fits_broadcast, checkpoint_with_size
from reelstar.scratch import materialize

LINE_CHUNK_BITS = 16
SECTION_CHUNKS = 4096

_LINE_CHUNK = ["file_no", "_chunk"]
CHUNKED_POSITION = (*_LINE_CHUNK, "line_no")


def with_line_chunks(lines: DataFrame) -> DataFrame:
    """Add `_chunk` if missing. As long as the column is retained, this module's operators can share one shuffle."""
    return (
        lines
        if "_chunk" in lines.columns
        else lines.withColumn("_chunk", shiftright("line_no", LINE_CHUNK_BITS))
    )


def forward_fill(
    lines: DataFrame, marker: str, value: str, in_order: bool = False
) -> DataFrame:
    """Forward-fill `marker` and `value` within each file from the nearest marked line at or before each line.

    `marker` holds a marked line's own `line_no` and is null elsewhere. A null `value` is propagated like any other.
    With `in_order`, the same shuffle also sorts the lines by `CHUNKED_POSITION`.
    """
    chunked = with_line_chunks(lines)
    last_value_exprs = {marker: F.max(marker), value: max_by(value, marker)}

    def get_last_values(rows: DataFrame, group: Sequence[str]) -> DataFrame:
        return rows.groupBy(*group).agg(
            *(expr.alias(name) for name, expr in last_value_exprs.items())
        )

    def propagate(
        rows: DataFrame, group: Sequence[str], order_by: str, frame_end: int
    ) -> DataFrame:
        window = (
            Window.partitionBy(*group)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        filled = rows.withColumns(
            {name: expr.over(window) for name, expr in last_value_exprs.items()}
        )
        return filled.where(col(order_by).isNotNull())

    # Seed each section and chunk with the preceding value, as a row whose null sort key places it first.
    section_key = ["file_no", "_section"]
    chunk_ends = get_last_values(chunked, _LINE_CHUNK).withColumn(
        "_section", F.expr(f"_chunk div {SECTION_CHUNKS}")
    )
    section_seeds = propagate(
        get_last_values(chunk_ends, section_key), ["file_no"], "_section", -1
    )
    chunk_seeds = propagate(
        chunk_ends.unionByName(section_seeds, allowMissingColumns=True),
        section_key,
        "_chunk",
        -1,
    )
    seeded = chunked.unionByName(chunk_seeds.drop("_section"), allowMissingColumns=True)
    seeded = seeded.repartitionByRange(*_LINE_CHUNK) if in_order else seeded
    return propagate(seeded, _LINE_CHUNK, "line_no", 0).select(*lines.columns)


def take_leading_lines(lines: DataFrame, min_lines: int) -> DataFrame | None:
    """Return a prefix of a line table with at least `min_lines` lines, or None if that requires the whole table."""
    first_excluded = (
        _line_chunk_offsets(lines)
        .where(col("_offset") >= min_lines)
        .orderBy("_offset")
        .first()
    )
    if first_excluded is None:
        return None
    return filter_up_to_line(
        lines,
        first_excluded["file_no"],
        (first_excluded["_chunk"] << LINE_CHUNK_BITS) - 1,
    )


def filter_up_to_line(lines: DataFrame, file_no: int, line_no: int) -> DataFrame:
    """Return the lines up to and including a position. The filter is pushed down to a materialized table's scan."""
    return lines.where(
        f"file_no < {file_no:d} OR file_no = {file_no:d} AND line_no <= {line_no:d}"
    )


def number_in_line_order(lines: DataFrame, name: str) -> DataFrame:
    """Number lines from 1 by `file_no` and `line_no`. The lines are materialized, so they are computed only once."""
    row_in_chunk = row_number().over(
        Window.partitionBy(*_LINE_CHUNK).orderBy("line_no")
    )
    materialized = materialize(
        with_line_chunks(lines).withColumn("_place", row_in_chunk)
    )
    numbered = join_chunk_summary(
        materialized, _line_chunk_offsets(materialized), _LINE_CHUNK
    )
    return numbered.select(*lines.columns, F.expr("_offset + _place").alias(name)).drop(
        "_chunk"
    )


def add_row_numbers(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Compute `row_number()` per `group` for groups of any size. `order_by` must have no ties."""
    sorted_rows = rows.repartitionByRange(*group, *order_by).sortWithinPartitions(
        *group, *order_by
    )
    run = [*group, "_range"]
    materialized, runs = materialize_runs(
        sorted_rows.withColumn("_range", spark_partition_id()), run
    )
    return number_rows_in_runs(
        materialized, with_offsets(runs, ["_range"], group), run, name
    ).select(*rows.columns, name)


def materialize_runs(
    rows: DataFrame, run: Sequence[str], *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize rows with their physical order, and summarize each run of consecutive rows.

    Physical order only holds within one evaluation of a plan: a recomputation may partition its input
    differently, for example after executor loss. The order is therefore persisted before it is used.
    """
    indexed = materialize(rows.withColumn("_serial", monotonically_increasing_id()))
    return indexed, indexed.groupBy(*run).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first"), *aggregates
    )


def number_rows_in_runs(
    rows: DataFrame, runs: DataFrame, run: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of `materialize_runs` from 1 without a shuffle. Apply `with_offsets` to `runs` first."""
    shifts = runs.withColumn("_shift", F.expr("_offset - _first + 1")).drop(
        "_rows", "_first", "_offset"
    )
    numbered = join_chunk_summary(rows, shifts, run).withColumn(
        name, F.expr("_serial + _shift")
    )
    return numbered.drop("_serial", "_shift")


def with_offsets(
    chunks: DataFrame, order_by: Sequence[Column | str], group: Sequence[str] = ()
) -> DataFrame:
    """Add `_offset`, the sum of `_rows` over a group's earlier chunks, to a chunk summary."""
    window = (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return chunks.withColumn("_offset", F.sum("_rows").over(window) - col("_rows"))


def with_sectioned_offsets(
    chunks: DataFrame, order_by: Sequence[str], size: int, group: Sequence[str] = ()
) -> DataFrame:
    """Add `_offset` like `with_offsets`, for summaries too large for one task.

    Each section spans `size` values of the last `order_by` column.
    """
    section_order = [*order_by[:-1], "_section"]
    section_key = [*group, *section_order]
    sectioned = chunks.withColumn("_section", F.expr(f"{order_by[-1]} div {size:d}"))
    section_offsets = with_offsets(
        sectioned.groupBy(*section_key).agg(F.sum("_rows").alias("_rows")),
        section_order,
        group,
    )
    # A struct key is never null, so the join adds no null filter to one side and both reuse the computation of `chunks`.
    join_key = struct(*section_key).alias("_key")
    local_offsets = with_offsets(sectioned, order_by[-1:], section_key).select(
        "*", join_key
    )
    joined = local_offsets.join(
        section_offsets.select(join_key, col("_offset").alias("_start")), "_key"
    )
    return joined.select(*chunks.columns, F.expr("_start + _offset AS _offset"))


def join_chunk_summary(
    rows: DataFrame, summary: DataFrame, chunk_key: Sequence[str]
) -> DataFrame:
    """Join a chunk summary to its rows. Chunk size is bounded, so the fallback sort-merge join has no hot keys."""
    summary, size = checkpoint_with_size(summary)
    return rows.join(
        summary.hint(
            "broadcast" if fits_broadcast(rows.sparkSession, size) else "merge"
        ),
        list(chunk_key),
    )


def _line_chunk_offsets(lines: DataFrame) -> DataFrame:
    chunks = (
        with_line_chunks(lines).groupBy(*_LINE_CHUNK).agg(count("*").alias("_rows"))
    )
    return with_sectioned_offsets(chunks, _LINE_CHUNK, SECTION_CHUNKS)
