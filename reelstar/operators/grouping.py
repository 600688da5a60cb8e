"""Aggregation in tasks of bounded size, for high-cardinality keys that rarely repeat within a file.

Spark runs a partial aggregation before the shuffle. That saves nothing on such keys, and makes each task hold its
whole input split in a hash table. So the rows are repartitioned first, with a partition count based on the row count.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reelstar.operators.joins import (
    HOT_KEY_SAMPLE,
    lookup,
    size_in_bytes,
    choose_partition_count,
)
from reelstar.scratch import checkpoint_with_metrics

GROUPED_ROWS = 500_000


def aggregate_in_bounded_tasks(
    df: DataFrame,
    key: str,
    agg_fn: Callable[[DataFrame], DataFrame],
    source: DataFrame,
    growth: int = 1,
) -> DataFrame:
    """Compute `agg_fn(df)` in tasks of bounded size. `agg_fn` must aggregate within each `key`, never across keys.

    `source` is the materialized table that `df` derives from; each of its rows yields up to `growth` rows to aggregate.
    Its keys are sampled only to choose the partitioning. Hot keys too large for one task are still aggregated map-side.
    """
    sampled = source.select(key).dropna().sample(HOT_KEY_SAMPLE, seed=0)
    counts = sampled.groupBy(key).agg(
        (count("*") * growth / HOT_KEY_SAMPLE).alias("_rows")
    )
    # All non-hot keys collapse into one row, whose null key never matches in a join.
    hot_keys = counts.groupBy(
        when(col("_rows") > GROUPED_ROWS, col(key)).alias(key)
    ).agg(F.sum("_rows").alias("_rows"))
    hot_keys, metrics = checkpoint_with_metrics(
        hot_keys,
        keys=count(key),
        rows_seen=F.sum("_rows"),
        size=size_in_bytes(hot_keys),
    )
    total_rows = metrics["rows_seen"] or 0
    num_partitions = max(
        choose_partition_count(df.sparkSession, total_rows),
        math.ceil(total_rows / GROUPED_ROWS),
    )
    if not metrics["keys"]:
        return agg_fn(df.repartition(num_partitions, key))
    regular_df, hot_df = (
        lookup(df, hot_keys, [key], how, metrics["size"])
        for how in ("left_anti", "left_semi")
    )
    return agg_fn(regular_df.repartition(num_partitions, key)).unionByName(
        agg_fn(hot_df)
    )
