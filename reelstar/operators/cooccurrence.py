"""Exact co-occurrence counts: how many groups two members share, such as the customers common to two movies.

A self-join would shuffle every pair of every group. Instead the counts are computed as a sparse matrix
product. Members are hashed into blocks, and each task multiplies one block by another (a tile) and emits
only the pairs that the caller needs. Two kinds of skew are handled separately:

- A hot member gets its own block. Its tiles are sharded by group, and the partial counts are summed.
- A large group, whose pairs outnumber those of all smaller groups combined, is excluded from the product.
  It is counted in a second pass, only for candidate pairs that can still reach the threshold.
"""

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    expr,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelstar.operators.joins import lookup, size_in_bytes, choose_partition_count
from reelstar.operators.ranking import top_per_group
from reelstar.operators.tile_products import (
    TILE_KEY,
    PairPredicate,
    select_top_k_pairs,
    multiply_tile,
    output_columns,
    pack_tile_payloads,
    unpack_tile_payloads,
)
from reelstar.scratch import checkpoint_with_metrics, materialize

TASK_ENTRIES = 4_000_000
MAX_PACKED_ENTRIES = 1_000_000
TASK_PRODUCTS = 200_000_000
BLOCK_COUNTS = [round(4 * 1.5**step) for step in range(30)]
MIN_BLOCK_MEMBERS = 4096

# Approximate cost of shuffling one pair, measured in products computed inside a task.
PRODUCTS_PER_SHUFFLED_PAIR = 64
# Approximate cost of launching the extra jobs for large groups, in the same unit.
GIANT_PASS_PRODUCTS = 4_000_000

# Tiles are few and expensive. Extra partitions make it less likely that two hash to the same one.
PARTITIONS_PER_TASK = 4


class PairFilter(NamedTuple):
    """A predicate (`test`) that every required pair satisfies, and the table of per-member `weights` it uses."""

    weights: DataFrame
    test: PairPredicate


class _Work(NamedTuple):
    """A workload estimate: the large group ids (`giants`), and the entry and product counts of all other groups.

    `copies` estimates the total entries replicated across all tiles for each of the `BLOCK_COUNTS`. A group
    spans no more blocks than it has members.
    """

    giants: list[int]
    entries: int
    products: float
    copies: list[float]

    def without(self, group: int, size: int) -> "_Work":
        copies = [
            total - size * min(size, count)
            for total, count in zip(self.copies, BLOCK_COUNTS, strict=True)
        ]
        return _Work(
            [*self.giants, group],
            self.entries - size,
            max(0, self.products - size**2),
            copies,
        )


def count_cooccurrences(
    df: DataFrame,
    group: str,
    member: str,
    min_shared: int,
    value: str | None = None,
    top: int | None = None,
    screen: PairFilter | None = None,
) -> DataFrame:
    """Return each unordered pair (`member_a`, `member_b`) with at least `min_shared` groups in common.

    `df` is a materialized table with one row per group and member, both integers. The result has the number
    of `shared` groups. Given a small integer `value` column, it also has each side's sum and sum of squares
    (`sum_a`, `squares_a`, and so on) and the sum of `products` over those groups.

    Pass `top` if only each member's top pairs are needed, as ranked by `select_top_k_pairs`, or `screen` if only
    pairs that pass a filter are needed. Both prune within tasks on a best-effort basis, so other pairs may remain.
    """
    value_exprs = [f"{value} AS value"] if value else []
    entries = df.selectExpr(f"{group} AS group", f"{member} AS member", *value_exprs)
    members = (
        entries.groupBy("member")
        .agg(F.count("*").alias("entries"))
        .where(col("entries") >= min_shared)
    )
    members, metrics = checkpoint_with_metrics(
        members, members=F.count("*"), entries=F.sum("entries")
    )
    groups = (
        lookup(entries, members, ["member"], "left_semi")
        .groupBy("group")
        .agg(F.count("*").alias("size"))
    )
    groups, work = _estimate_work(
        groups.where("size > 1"), min_shared, None if value else top
    )

    num_blocks, copies = _choose_block_count(metrics["members"], work)
    in_large_group = col("group").isin(work.giants)
    regular = entries.where(~in_large_group)
    if 2 * work.entries < (metrics["entries"] or 0):
        # Most entries are in singleton groups, so it is worth filtering them out before packing.
        regular = lookup(regular, groups.select("group"), ["group"], "left_semi")
    if screen:
        members = members.join(screen.weights.toDF("member", "weight"), "member")
    blocks = _blocks(
        members,
        num_blocks,
        work.entries,
        reach=copies / num_blocks / max(work.entries, 1),
    )
    blocks, stats = checkpoint_with_metrics(
        blocks, sharded=expr("any(block.shards > 1)"), size=size_in_bytes(blocks)
    )
    payloads = _pack_entries_by_tile(
        lookup(regular, blocks, ["member"], table_bytes=stats["size"]), work.entries
    )
    payloads = payloads.repartition(
        PARTITIONS_PER_TASK * choose_partition_count(df.sparkSession, copies), *TILE_KEY
    )

    if not work.giants:
        return _multiply_tiles(
            payloads, stats["sharded"], min_shared, top, screen.test if screen else None
        )
    pairs = _multiply_tiles(
        payloads, stats["sharded"], max(1, min_shared - len(work.giants))
    )
    if len(work.giants) >= min_shared:
        pairs = _add_large_group_candidates(
            pairs, entries.where(in_large_group), min_shared, top
        )
    return _add_giants(pairs, entries.where(in_large_group)).where(
        col("shared") >= min_shared
    )


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each pair in both directions, as the columns `first` and `second`. Other columns must be symmetric."""
    pair_cols = expr(
        f"stack(2, member_a, member_b, member_b, member_a) AS ({first}, {second})"
    )
    return pairs.select(pair_cols, "*").drop("member_a", "member_b")


def _estimate_work(
    groups: DataFrame, min_shared: int, top: int | None
) -> tuple[DataFrame, _Work]:
    """Checkpoint the group sizes and choose how many of the largest groups to exclude to minimize estimated cost.

    Each excluded group lowers the in-task threshold by one, so tasks emit more of the other groups' pairs:
    roughly one in `threshold ** 2`. With `min_shared` or more excluded groups, pairs can qualify through those
    alone. If all pairs are requested, these belong in the result and nothing is saved. If only the `top` pairs
    are, `_add_large_group_candidates` avoids enumerating them all.
    """
    copies = expr(
        f"array({', '.join(f'coalesce(sum(size * least(size, {n}D)), 0)' for n in BLOCK_COUNTS)})"
    )
    groups, metrics = checkpoint_with_metrics(
        groups, entries=F.sum("size"), products=F.sum(F.pow("size", 2)), copies=copies
    )
    total_work = _Work(
        [], metrics["entries"] or 0, metrics["products"] or 0, metrics["copies"]
    )

    def estimate_cost(work: _Work) -> float:
        num_excluded = len(work.giants)
        shuffled = work.products / max(1, min_shared - num_excluded) ** 2
        if num_excluded >= min_shared:
            shuffled += (
                (total_work.entries - work.entries)
                * (top + 1)
                * 2 ** (num_excluded - 1)
            )
        return work.products + (
            GIANT_PASS_PRODUCTS + PRODUCTS_PER_SHUFFLED_PAIR * shuffled
            if num_excluded
            else 0
        )

    # Candidate pairs double with each excluded group, so excluding more than this cannot be optimal.
    max_excluded = (
        min_shared - 1 + (int(total_work.products).bit_length() if top else 0)
    )
    largest = groups.orderBy(desc("size"), "group").take(max_excluded)
    return groups, min(
        accumulate(largest, lambda acc, row: acc.without(*row), initial=total_work),
        key=estimate_cost,
    )


def _choose_block_count(members: int, work: _Work) -> tuple[int, float]:
    """Return the smallest block count at which an average tile fits in a task, and the total entries of all tiles."""
    for num_blocks, copies in zip(BLOCK_COUNTS, work.copies, strict=True):
        fits_memory = (
            4 * copies / num_blocks**2 <= TASK_ENTRIES
            or members / num_blocks <= MIN_BLOCK_MEMBERS
        )
        if fits_memory and work.products / num_blocks**2 <= TASK_PRODUCTS:
            break
    return num_blocks, copies


def _blocks(
    members: DataFrame, num_blocks: int, entries: int, reach: float
) -> DataFrame:
    """Assign each member a `block` struct with the block `number` and how many `shards` its tiles need.

    `reach` is the fraction of a block's entries that one tile receives. Sharded tiles emit all their pairs
    unpruned, so a hot member that could cause a whole block to be sharded gets its own block.
    """
    hashed = members.withColumn("number", pmod(F.hash("member"), num_blocks))
    is_hot = (8 * reach * col("entries") > TASK_ENTRIES) & (
        2 * num_blocks * col("entries") > entries
    )
    rank = row_number().over(
        Window.partitionBy("number").orderBy(desc("entries"), "member")
    )
    assigned = hashed.withColumn(
        "number", col("number") + when(is_hot, num_blocks * rank).otherwise(0)
    )
    num_shards = ceil(
        2 * reach * F.sum("entries").over(Window.partitionBy("number")) / TASK_ENTRIES
    ).cast("int")
    return assigned.withColumn(
        "block", struct("number", num_shards.alias("shards"))
    ).drop("number", "entries")


def _pack_entries_by_tile(entries: DataFrame, num_entries: int) -> DataFrame:
    """Repartition entries by group and pack each partition into one compressed row per tile."""
    payload_cols = [name for name in entries.columns if name not in ("group", "block")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if len(batch)]:
            yield from pack_tile_payloads(
                pa.Table.from_batches(non_empty), payload_cols
            )

    num_partitions = max(
        choose_partition_count(entries.sparkSession, num_entries),
        math.ceil(num_entries / MAX_PACKED_ENTRIES),
    )
    partitioned = entries.select("group", "block.*", *payload_cols).repartition(
        num_partitions, "group"
    )
    fields = [
        *(f"{name} bigint" for name in TILE_KEY),
        *(f"{name} binary" for name in ("sizes", *payload_cols)),
    ]
    return partitioned.withColumn("salt", xxhash64("group")).mapInArrow(
        pack, ", ".join(fields)
    )


def _multiply_tiles(
    payloads: DataFrame,
    any_sharded: bool,
    min_shared: int,
    top: int | None = None,
    predicate: PairPredicate | None = None,
) -> DataFrame:
    def multiply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_block, column_block, shard = (part.as_py() for part in key)
        tile = unpack_tile_payloads(
            pa.Table.from_batches(batches), row_block == column_block
        )
        if shard is None:
            pair_batches = multiply_tile(
                tile, row_block == column_block, min_shared, predicate
            )
            pair_batches = (
                select_top_k_pairs(pair_batches, top) if top else pair_batches
            )
        else:
            # A shard sees only some of the groups, so its counts are partial and cannot be filtered yet.
            pair_batches = multiply_tile(tile, row_block == column_block, 1)
        for batch in pair_batches:
            yield batch.append_column(
                "is_partial", pa.repeat(shard is not None, len(batch))
            )

    columns = output_columns("value" in payloads.columns)
    schema = ", ".join([*(f"{name} bigint" for name in columns), "is_partial boolean"])
    pairs = payloads.groupBy(*TILE_KEY).applyInArrow(multiply, schema)
    if not any_sharded:
        return pairs.select(columns)
    pairs = materialize(pairs)
    merged = _merge_partial_sums(pairs.where("is_partial").select(columns)).where(
        col("shared") >= min_shared
    )
    return pairs.where("NOT is_partial").select(columns).union(merged)


def _add_large_group_candidates(
    pairs: DataFrame, entries: DataFrame, min_shared: int, top: int
) -> DataFrame:
    """Add zero-count candidate pairs that could rank in a member's `top` pairs through large groups alone.

    Members of the same set of large groups tie, and the lowest id wins, so the first `top + 1` represent them all.
    """
    memberships = entries.groupBy("member").agg(
        sort_array(collect_list("group")).alias("giants")
    )
    representatives = top_per_group(
        memberships.where(F.size("giants") >= min_shared), "giants", top + 1, ["member"]
    )
    candidates = lookup(
        entries,
        representatives.selectExpr("explode(giants) AS group", "member AS member_b"),
        ["group"],
    )
    combined = pairs.union(
        candidates.selectExpr("member", "member_b", "0L").where("member != member_b")
    )
    pair_exprs = (
        "least(member_a, member_b) AS member_a",
        "greatest(member_a, member_b) AS member_b",
    )
    return _merge_partial_sums(combined.selectExpr(*pair_exprs, "shared"))


def _add_giants(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the contribution of the large groups' `entries` to each pair's aggregates."""
    pairs = materialize(pairs)
    left, right = (
        entries.withColumnsRenamed({"member": f"member_{s}", "value": f"sum_{s}"})
        for s in "ab"
    )
    shared = lookup(
        lookup(pairs.select("member_a", "member_b"), left, ["member_a"]),
        right,
        ["member_b", "group"],
    )
    terms = ["1 AS shared"]
    if "value" in entries.columns:
        terms += [
            "bigint(sum_a) * sum_a AS squares_a",
            "bigint(sum_b) * sum_b AS squares_b",
            "bigint(sum_a) * sum_b AS products",
        ]
    return _merge_partial_sums(
        pairs.unionByName(shared.selectExpr("*", *terms).drop("group"))
    )


def _merge_partial_sums(partials: DataFrame) -> DataFrame:
    key_cols = partials.columns[:2]
    sum_cols = partials.columns[2:]
    return partials.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
