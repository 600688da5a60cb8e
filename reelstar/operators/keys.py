"""Primary-key deduplication that keeps the first row of each key.

The first row is selected by an aggregation with map-side combine, so a key that occurs a billion times
is shuffled as one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from reelstar.operators.joins import lookup
from reelstar.scratch import materialize


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each key by `order_by`, with the key's row count as `copies`."""
    value_columns = [name for name in rows.columns if name not in (*key, *order_by)]
    row_count = count("*").alias("copies")
    if len(order_by) == 1:
        # Without a struct in the aggregation buffer, Spark can use a hash aggregate instead of a sort aggregate.
        first_values = [min_by(name, order_by[0]).alias(name) for name in value_columns]
        deduped = rows.groupBy(*key).agg(
            F.min(order_by[0]).alias(order_by[0]), *first_values, row_count
        )
    else:
        first_row = F.min(struct(*order_by, *value_columns)).alias("_first")
        deduped = (
            rows.groupBy(*key)
            .agg(first_row, row_count)
            .select(*key, "_first.*", "copies")
        )
    return deduped.select(*rows.columns, "copies")


def split_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    eligible: str = "true",
) -> tuple[DataFrame, DataFrame]:
    """Return the `columns` of each key's first row, and the duplicate rows with all their columns.

    `order_by` must be unique. Each duplicate gets the retained row's `order_by` values as `kept_<column>`.
    Only duplicated keys take part in the join, and they are usually few enough to broadcast.

    Rows for which the SQL condition `eligible` is false are never retained. They are returned with the
    duplicates, in the same pass.
    """
    required_columns = dict.fromkeys([*key, *order_by, *columns])
    deduped = materialize(
        first_per_key(rows.where(eligible).select(*required_columns), key, order_by)
    )
    duplicate_keys = deduped.where("copies > 1").selectExpr(
        *key, *(f"{name} AS kept_{name}" for name in order_by)
    )
    is_duplicate = " OR ".join(f"{name} != kept_{name}" for name in order_by)
    return deduped.select(*columns), lookup(rows, duplicate_keys, key, "left").where(
        f"NOT ({eligible}) OR {is_duplicate}"
    )
