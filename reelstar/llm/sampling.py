"""Deterministic, size-bounded sampling of training data."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sample_training_examples(
    examples: DataFrame, features: Column, max_examples: int
) -> pa.Table:
    """Collect `label` and `features` for at most `max_examples` rows, each sampled with probability `chance`.

    `examples` must have `text`, `label` and `chance`. Sampling hashes the text, so it is independent of partitioning
    and ids, and duplicates count once. Features are computed on the executors, for sampled rows only.
    """
    sampled_df = examples.withColumn("draw", uniform("text") / col("chance")).where(
        "draw < 1"
    )
    distinct_df = sampled_df.select("draw", "label", "text").distinct()
    train_df = (
        distinct_df.select("draw", "label", features.alias("features"))
        .orderBy("draw", "label")
        .limit(max_examples)
    )
    return train_df.toArrow()
