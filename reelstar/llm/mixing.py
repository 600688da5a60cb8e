"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996), implemented with DataFrame operations.

Each source is randomly ordered and split into blocks. The mix is a sequence of slots, each holding one block.
Block k of a source with weight w is released at slot floor(k / w) and is due before slot ceil((k + 1) / w). Each
slot is assigned to the released block with the earliest deadline. After any t slots, each source's block count
therefore differs from w * t by less than one.

Equivalently, blocks can be processed in priority order, each taking the first free slot at or after its release.
The slots taken by the higher-priority half depend only on how many of its blocks are pending, which can be computed
with running sums. Blocks and slots are therefore bisected together until each block has one slot, which avoids a
sequential pass.
"""

import math
from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    getbit,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    split,
    when,
    xxhash64,
)

from reelstar.llm.columns import pack_row
from reelstar.llm.sampling import uniform
from reelstar.operators.joins import lookup, choose_partition_count
from reelstar.operators.ordering import (
    join_chunk_summary,
    add_row_numbers,
    with_sectioned_offsets,
    with_offsets,
)
from reelstar.operators.tables import create_literal_df
from reelstar.scratch import materialize, materialize_with_metrics

STRETCH_BITS = 14
MAX_CHUNK_ROWS = 100_000
CHUNKS_PER_PARTITION = 8

_DECIMAL_DIGITS = 38
# Lane keys sort by source name, followed by the null source and then `Sources.OTHERS`.
_NAMED_LANE = "0"
_NULL_LANE = "1"
_OTHERS_LANE = "2"


class Sources(Enum):
    """`Sources.OTHERS` is a catch-all weight key that treats all sources without their own weight as one source."""

    OTHERS = "others"


Weights = Mapping[str | None | Sources, float] | DataFrame


def compute_damped_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute weights that prevent large sources from dominating, without oversampling any source.

    A source at or below the mean size is weighted by its size. A source r times the mean size gets a weight of
    r ** `exponent` times the mean. Returns one row per `source` with its `weight`.
    """
    sizes = docs.groupBy(col("source").cast("string").alias("source")).count()
    sizes, metrics = materialize_with_metrics(
        sizes, sources=count("*"), documents=F.sum("count")
    )
    size = col("count").cast("double")
    n_sources = metrics["sources"] or 1
    n_docs = metrics["documents"] or 1
    damped_size = n_docs / n_sources * (size * n_sources / n_docs) ** exponent
    return sizes.select("source", least(size, damped_size).alias("weight"))


def schedule_mix(
    docs: DataFrame, weights: Weights, block_documents: int = 1, seed: int = 0
) -> DataFrame:
    """Compute each row's position in the mix. `weights` are relative and apply to document counts.

    Returns `doc_id`, `source`, the source's `weight`, the row's `block` within the source, that block's `release`,
    `deadline` and `slot`, the row's `position`, and `in_mix`. The mix ends at the first slot whose source is
    exhausted, since the weights cannot be maintained after that. Later rows still get slots, but `in_mix` is false.

    `weights` is a mapping or a DataFrame of `source` and `weight`, and may cover any number of sources.
    Releases and deadlines use 38-digit integer arithmetic, so the one-block error bound holds for the weights as
    given. Raises ValueError if a weight is so small that positions would overflow 64 bits.

    Use the key None for a null source. Sources without a weight get null slots and are excluded from the mix, and
    weights for sources without documents are ignored. Deadline ties are broken by source sort order. Rows with the
    same id, including null, are consecutive and ordered by text hash. Text is otherwise unused, so it may be null,
    empty or of any length. Empty input returns an empty result. Other columns are ignored.
    """
    scheduled = _schedule_rows(
        docs.select("doc_id", "source", "text"),
        ["doc_id", "source"],
        weights,
        block_documents,
        seed,
    )
    return scheduled.select(
        "doc_id",
        "source",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_documents: int = 1, seed: int = 0
) -> DataFrame:
    """Return the rows that `schedule_mix` includes in the mix, ordered by position and preserving all columns."""
    scheduled = _schedule_rows(docs, [pack_row()], weights, block_documents, seed)
    return scheduled.where("in_mix").orderBy("position").select("row.*")


def _schedule_rows(
    docs: DataFrame,
    passthrough: Sequence[Column | str],
    weights: Weights,
    block_documents: int,
    seed: int,
) -> DataFrame:
    """Schedule rows by `lane`. Each source has its own lane, except that sources under `Sources.OTHERS` share one."""
    if block_documents < 1:
        raise ValueError("Expected blocks of one document or more")
    target_weights = _lane_weights(docs.sparkSession, weights)
    rows = docs.select(
        *passthrough,
        _lane_key(),
        uniform(lit(seed), "doc_id").alias("draw"),
        xxhash64("text").alias("tie"),
    )
    if isinstance(weights, Mapping) and Sources.OTHERS in weights:
        resolved_lane = when(col("wanted").isNotNull(), col("lane")).otherwise(
            _OTHERS_LANE
        )
        rows = (
            lookup(rows, target_weights, ["lane"], "left")
            .withColumn("lane", resolved_lane)
            .drop("wanted")
        )

    lanes, metrics = materialize_with_metrics(
        rows.groupBy("lane")
        .agg(count("*").alias("size"))
        .join(target_weights, "lane", "left"),
        lanes=count("*"),
        documents=coalesce(F.sum("size"), lit(0)),
        largest=coalesce(F.max("size"), lit(0)),
        heaviest=F.max("wanted"),
    )
    # The sum of the weights multiplied by any block number must not overflow the decimal type.
    weight_digits = (
        _DECIMAL_DIGITS - 1 - len(str((metrics["largest"] + 2) * metrics["lanes"]))
    )
    scaled_weight = _scale_to_integer(
        col("wanted"), weight_digits - math.ceil(math.log10(metrics["heaviest"] or 1))
    )
    n_blocks = expr(f"(size - 1) div {block_documents:d} + 1")
    weighted_lanes = lanes.where("wanted > 0").select(
        "lane", scaled_weight.alias("units"), n_blocks.alias("blocks")
    )
    slots = _assign_block_slots(weighted_lanes, 2**62 // block_documents)

    numbered = _with_lane_row_numbers(
        rows, lanes, metrics["documents"], metrics["largest"]
    )
    blocks = numbered.withColumn("block", expr(f"place div {block_documents:d}"))
    return lookup(blocks, slots, ["lane", "block"], "left").withColumns(
        {
            "weight": coalesce("weight", lit(0.0)),
            "position": col("slot") * block_documents + col("place") % block_documents,
            "in_mix": coalesce("in_mix", lit(False)),
        }
    )


def _lane_key() -> Column:
    return coalesce(
        concat(lit(_NAMED_LANE), col("source").cast("string")), lit(_NULL_LANE)
    ).alias("lane")


def _lane_weights(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate `weights` and return the target weight (`wanted`) for each `lane`."""
    if isinstance(weights, DataFrame):
        target_weights = weights.select(
            _lane_key(), col("weight").cast("double").alias("wanted")
        )
        if not target_weights.where(
            (col("wanted") < 0) | (col("wanted") >= math.inf)
        ).isEmpty():
            raise ValueError("Expected finite weights, none negative")
        return target_weights.groupBy("lane").agg(F.sum("wanted").alias("wanted"))
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Expected finite weights, none negative")
    reserved_lanes = {None: _NULL_LANE, Sources.OTHERS: _OTHERS_LANE}
    lanes = [
        (reserved_lanes.get(name, f"{_NAMED_LANE}{name}"), float(weight))
        for name, weight in weights.items()
    ]
    return create_literal_df(spark, lanes, "lane string, wanted double")


def _scale_to_integer(weight: Column, digits: int) -> Column:
    """Scale `weight` by 10 ** `digits` to a positive integer. Uses its string form so 0.3 stays exactly 3 * 0.1."""
    parts = split(weight.cast("string"), "E")
    exponent = coalesce(get(parts, 1).cast("int"), lit(0)) + digits
    return greatest(
        concat_ws("E", parts[0], exponent).cast(f"decimal({_DECIMAL_DIGITS}, 0)"),
        lit(1),
    )


def _assign_block_slots(lanes: DataFrame, slot_limit: int) -> DataFrame:
    """Compute each block's `weight`, `release`, `deadline`, `slot` and `in_mix` from its lane's `units` and `blocks`.

    A sentinel block is appended to each lane to mark its exhaustion. The mix ends at the first sentinel.
    """
    lanes, metrics = materialize_with_metrics(
        lanes,
        units=F.sum("units"),
        blocks=expr("sum(blocks + 1)"),
        reach=expr("max((blocks + 1) / double(units))"),
    )
    total_units = int(metrics["units"] or 1)
    n_blocks = metrics["blocks"] or 0
    if total_units * (metrics["reach"] or 0) > slot_limit:
        raise ValueError(
            "A weight is so light that the positions of its documents would not fit 64 bits"
        )
    chunk_size = 1 << STRETCH_BITS
    chunk_starts = lanes.withColumn(
        "opening", expr(f"explode(sequence(0, blocks, {chunk_size}))")
    )
    chunks = chunk_starts.repartition(
        choose_partition_count(lanes.sparkSession, n_blocks), "lane", "opening"
    )
    blocks = chunks.withColumn(
        "block",
        expr(f"explode(sequence(opening, least(opening + {chunk_size - 1}, blocks)))"),
    )
    with_deadlines = blocks.selectExpr(
        "lane",
        "block",
        "block = blocks AS is_missing",
        f"double(units) / {total_units}D AS weight",
        f"(block * {total_units}BD) div units AS release",
        f"((block + 1) * {total_units}BD - 1) div units + 1 AS deadline",
    )
    ranked = add_row_numbers(
        with_deadlines, [], ["deadline", "lane"], "rank"
    ).withColumn("rank", col("rank") - 1)
    scheduled, slot_metrics = materialize_with_metrics(
        ranked.join(_assign_first_free_slots(ranked, n_blocks).hint("merge"), "rank"),
        end=F.min(when(col("is_missing"), col("slot"))),
    )
    return scheduled.withColumn(
        "in_mix", col("slot") < (slot_metrics["end"] or 0)
    ).drop("rank", "is_missing")


def _assign_first_free_slots(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each block, in order of zero-based `rank`, the first free `slot` at or after its `release`.

    Releases and slots are treated as time-ordered events. The rank of each slot's block is resolved one bit at a
    time, starting with the most significant bit.
    """
    releases = blocks.select(
        "rank", col("release").alias("time"), lit(False).alias("is_slot")
    )
    # The set of occupied slots is independent of assignment order, so compute it in release order.
    occupied = _with_running_counter(
        releases,
        lit(0),
        step=lit(1),
        floor=col("time"),
        in_stretches=n_blocks > 1 << STRETCH_BITS,
    )
    events_expr = "inline(array(struct(rank, time, is_slot), struct(0L AS rank, level AS time, true AS is_slot)))"
    events = occupied.selectExpr(events_expr)
    for bit in reversed(range(max(n_blocks - 1, 0).bit_length())):
        if bit == STRETCH_BITS - 1:
            # Each group now fits in a single task, so one shuffle covers all remaining bits.
            events = events.withColumn(
                "part", shiftright("rank", STRETCH_BITS)
            ).repartition("part")
        delta = when(col("is_slot"), -1).otherwise(1 - getbit("rank", lit(bit)))
        pending = _with_running_counter(
            events, shiftright("rank", bit + 1), delta, lit(0), bit >= STRETCH_BITS
        )
        rank = expr(f"rank + if(is_slot AND level = 0, {1 << bit}, 0)")
        events = pending.withColumn("rank", rank).select(*events.columns)
    return events.where("is_slot").select("rank", col("time").alias("slot"))


def _with_running_counter(
    events: DataFrame, group: Column, step: Column, floor: Column, in_stretches: bool
) -> DataFrame:
    """Add a per-group running counter, `level`. Each event clamps it to at least `floor`, records it, then adds `step`.

    Set `in_stretches` to support arbitrarily large groups. Events are then split into time buckets that are processed
    in parallel, and each bucket's initial level is derived from a summary of the preceding buckets.
    """
    df = events.withColumns({"group": group, "step": step, "floor": floor})
    keys = [name for name in ("part", "group") if name in df.columns]
    if in_stretches:
        df, keys = df.withColumn("stretch", shiftright("time", STRETCH_BITS)), [
            *keys,
            "stretch",
        ]
    window = (
        Window.partitionBy(*keys)
        .orderBy("time", "is_slot", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = df.withColumn("steps", F.sum("step").over(window) - col("step"))
    adjusted = prefix_sums.withColumn(
        "lift", F.max(col("floor") - col("steps")).over(window)
    )
    if in_stretches:
        adjusted = materialize(adjusted)
        buckets = adjusted.groupBy(*keys).agg(
            F.sum("step").alias("_rows"), F.max("lift").alias("lift")
        )
        preceding_window = (
            Window.partitionBy("group")
            .orderBy("stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        initial_level = F.max(col("lift") - col("_offset")).over(
            preceding_window
        ) + col("_offset")
        bucket_levels = with_offsets(buckets, ["stretch"], ["group"]).select(
            *keys, initial_level.alias("inherited")
        )
        adjusted = join_chunk_summary(adjusted, bucket_levels, keys).withColumn(
            "lift", greatest("lift", "inherited")
        )
    return adjusted.select(*events.columns, expr("lift + steps AS level"))


def _with_lane_row_numbers(
    rows: DataFrame, lanes: DataFrame, documents: int, largest: int
) -> DataFrame:
    """Add each row's index (`place`) in its lane, ordered by `draw`. Numbers in chunks to support lanes of any size."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_rows = min(
        documents // (CHUNKS_PER_PARTITION * n_partitions) + 1, MAX_CHUNK_ROWS
    )
    # Safe to broadcast: few lanes span multiple chunks, regardless of the total number of lanes.
    large_lanes = lanes.select(
        "lane", ceil(col("size") / chunk_rows).alias("chunks")
    ).where("chunks > 1")
    chunk_id = F.floor(col("draw") * coalesce("chunks", lit(1)))
    chunked = (
        rows.join(broadcast(large_lanes), "lane", "left")
        .withColumn("chunk", chunk_id)
        .drop("chunks")
    )
    counts = chunked.groupBy("lane", "chunk").agg(count("*").alias("_rows"))
    index_in_chunk = (
        row_number().over(Window.partitionBy("lane", "chunk").orderBy("draw", "tie"))
        - 1
    )
    section_chunks = math.isqrt(largest // chunk_rows) + 1
    offsets = with_sectioned_offsets(counts, ["chunk"], section_chunks, ["lane"])
    rows_with_offsets = join_chunk_summary(chunked, offsets, ["lane", "chunk"])
    return rows_with_offsets.withColumn("place", col("_offset") + index_in_chunk)
