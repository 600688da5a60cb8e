"""Skew-aware joins of a large DataFrame to a lookup table, where one key may account for most of the rows.

The table is broadcast if its measured size is within `spark.reelstar.broadcastBytes`. Otherwise the
rows of each hot key are salted across several shards, and only those keys' lookup rows are replicated.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelstar.scratch import checkpoint_with_metrics, materialize

BROADCAST_SETTING = "spark.reelstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024**2
FIELD_BYTES = 8

SHARD_ROWS = 50_000
MOST_SHARDS = 1_000_000
HOT_KEY_SAMPLE = 0.01

MAX_TASK_ROWS = 4_000_000
PRUNING_BUCKETS = 10_000
PRUNING_RANGES = 64


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Join `rows` to `table` on `key`, as an inner, left, semi or anti join.

    `table` is checkpointed and measured, unless `table_bytes` from an earlier `checkpoint_with_size` call is given.
    If it is too large to broadcast, `rows` is scanned an extra time to detect hot keys. The salt is a row hash, so
    rows with the same key must differ in some column to reach different shards. Disable `may_be_hot` to skip the
    extra scan, but only when each key is guaranteed to have few rows.
    """
    if table_bytes is None:
        table, table_bytes = checkpoint_with_size(table)
    if fits_broadcast(rows.sparkSession, table_bytes):
        return rows.join(broadcast(table), list(key), how)
    return Salting(rows, key, may_be_hot).join(rows, table, how)


def lookup_pair_attributes(pairs: DataFrame, end: str, table: DataFrame) -> DataFrame:
    """Look up `<end>_a` and `<end>_b` in a table keyed by its first column.

    The table's other columns are added with `_a` and `_b` suffixes. `pairs` is computed only once.
    """
    table, table_bytes = checkpoint_with_size(table)
    side_tables = [
        table.toDF(*(f"{name}_{side}" for name in [end, *table.columns[1:]]))
        for side in "ab"
    ]
    if fits_broadcast(pairs.sparkSession, table_bytes):
        return pairs.join(broadcast(side_tables[0]), f"{end}_a").join(
            broadcast(side_tables[1]), f"{end}_b"
        )
    joined = materialized = materialize(pairs)
    for side_table in side_tables:
        joined = Salting(materialized, side_table.columns[:1]).join(joined, side_table)
    return joined


def expanding_join(
    rows: DataFrame, table: DataFrame, key: str, results: Column
) -> DataFrame:
    """Run a high fan-out inner join, salting each key according to its output row count.

    `results` is an aggregate over a key's `rows` that gives that count. `rows` must be materialized and distinct.
    """
    key_stats = rows.groupBy(key).agg(
        count("*").alias("_rows"), results.alias("_results")
    )
    key_stats = key_stats.withColumn(
        "_shards", expr(f"int(least(_rows, ceil(_results / {SHARD_ROWS})))")
    )
    # Keys that need no salting are aggregated into one row, whose null key matches nothing.
    hot_keys = key_stats.groupBy(
        when(col("_shards") > 1, col(key)).alias(key), "_shards"
    ).sum("_results")
    hot_keys, metrics = checkpoint_with_metrics(
        hot_keys, results=F.sum("sum(_results)"), size=size_in_bytes(hot_keys)
    )
    num_partitions = choose_partition_count(rows.sparkSession, metrics["results"] or 0)
    salted_key = [key, "_shard"]

    def add_salt(df: DataFrame, shard: Column) -> DataFrame:
        with_counts = lookup(
            df, hot_keys.select(key, "_shards"), [key], "left", metrics["size"]
        ).fillna({"_shards": 1})
        return with_counts.withColumn("_shard", shard).drop("_shards")

    salted = add_salt(rows, pmod(F.hash(*rows.columns), "_shards")).repartition(
        num_partitions, *salted_key
    )
    replicated = add_salt(table, expr("explode(sequence(0, _shards - 1))"))
    return salted.join(replicated.hint("merge"), salted_key).drop("_shard")


def prune_by_incoming_keys(
    existing: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Filter `existing` before a join, so its scan can skip values of an integer column not found in `incoming`.

    Only literal predicates are pushed down, so any number of incoming values is covered by at most
    `PRUNING_RANGES` ranges that exclude the widest gaps between them. `incoming` must be materialized.
    """
    for shift in range(0, 64, 8):
        buckets = incoming.groupBy(
            shiftright(col(column).cast("bigint"), shift).alias("_bucket")
        )
        bounds = sorted(
            buckets.agg(F.min(column), F.max(column))
            .dropna()
            .drop("_bucket")
            .take(PRUNING_BUCKETS + 1)
        )
        if len(bounds) <= PRUNING_BUCKETS:
            break
    if not bounds:
        return existing.where("false")
    splits = sorted(
        heapq.nlargest(
            PRUNING_RANGES - 1,
            range(1, len(bounds)),
            lambda i: bounds[i][0] - bounds[i - 1][1],
        )
    )
    ranges = [
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in pairwise([0, *splits, len(bounds)])
    ]
    return existing.where(
        " OR ".join(
            f"{column} >= {low:d} AND {column} <= {high:d}" for low, high in ranges
        )
    )


def checkpoint_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `table` and return it with its uncompressed size in bytes."""
    checkpointed, metrics = checkpoint_with_metrics(table, size=size_in_bytes(table))
    return checkpointed, metrics["size"]


def size_in_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of `table`."""
    row_bytes = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return expr(f"coalesce(sum({FIELD_BYTES} + {row_bytes}), 0)")


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether `size` bytes, measured rather than estimated, is within the broadcast threshold."""
    return size <= int(
        spark.conf.get(BROADCAST_SETTING, None) or DEFAULT_BROADCAST_BYTES
    )


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose a partition count that bounds partition size and utilizes the cluster without near-empty partitions."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / SHARD_ROWS)
    )
    return max(1, parallelism, math.ceil(rows / MAX_TASK_ROWS))


class Salting:
    """Detects the keys of `rows` that are too frequent for one task and assigns each a shard count.

    Hot keys are found by sampling, which affects only partitioning and never the join result. Shard size grows with
    the row count, so the rows fill at most `MOST_SHARDS` shards. Each hot key fills more than one shard, which
    bounds the number of hot keys.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], may_be_hot: bool = True):
        self._key = list(key)
        if not may_be_hot:
            self._hot_count, self.join_key = 0, self._key
            return
        sampled = rows.select(*key).sample(HOT_KEY_SAMPLE, seed=0).groupBy(*key)
        hot_keys = sampled.agg((count("*") / HOT_KEY_SAMPLE).alias("_rows")).where(
            col("_rows") > SHARD_ROWS
        )
        hot_keys, metrics = checkpoint_with_metrics(
            hot_keys, keys=count("*"), rows_seen=F.sum("_rows")
        )
        rows_per_shard = max(SHARD_ROWS, (metrics["rows_seen"] or 0) / MOST_SHARDS)
        shard_count = ceil(col("_rows") / rows_per_shard).cast("int").alias("_shards")
        self._hot = hot_keys.select(*key, shard_count).where("_shards > 1")
        self._hot_count = metrics["keys"]
        self.join_key = [*key, "_shard"] if self._hot_count else self._key

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        # Force a sort-merge join, or Spark may still broadcast based on a size estimate known to be too low.
        return (
            self.deal(rows)
            .join(self.copy(table).hint("merge"), self.join_key, how)
            .drop("_shard")
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one shard of its key by row hash, so the salt is deterministic across task retries."""
        if not self._hot_count:
            return rows
        shard = pmod(F.hash(*rows.columns), "_shards")
        return self._with_shard_count(rows).withColumn("_shard", shard).drop("_shards")

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each lookup row to every shard of its key."""
        if not self._hot_count:
            return table
        shard = expr("explode(sequence(0, _shards - 1))")
        return self._with_shard_count(table).withColumn("_shard", shard).drop("_shards")

    def _with_shard_count(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self._hot), self._key, "left").fillna({"_shards": 1})


class PartitionedRows:
    """Rows partitioned by key once and cached, for algorithms that join them to new values in every iteration."""

    def __init__(self, rows: DataFrame, key: str, num_partitions: int):
        self._salting = Salting(rows, [key])
        salted = self._salting.deal(rows).repartition(
            num_partitions, *self._salting.join_key
        )
        self._cached = salted.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        # Downstream plans only see a cached table's partitioning once the cache is materialized.
        self._cached.count()
        self.rows = self._cached.drop("_shard")

    def join(self, values: DataFrame) -> DataFrame:
        """Join to `values`, which has one row per key. Only `values` is shuffled."""
        replicated = self._salting.copy(values).hint("shuffle_hash")
        return self._cached.join(replicated, self._salting.join_key).drop("_shard")

    def release(self) -> None:
        self._cached.unpersist()


def _byte_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"{FIELD_BYTES} + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_sql("element", data_type.elementType)
        return f"{FIELD_BYTES} + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
    if isinstance(data_type, MapType):
        raise TypeError(f"Cannot measure the {data_type.simpleString()} column {value}")
    return str(FIELD_BYTES)
