"""Streaming appends and upserts for large tables, at a cost proportional to the batch size.

Rewriting partitions is too expensive, since late rows touch nearly all of them in every batch. Instead, each
batch appends its new rows plus retractions of the rows they replace, and readers reconcile them (merge-on-read).
A retracted row must never reappear, which holds for monotonic values such as a running count or minimum.
Small folders are compacted as they accumulate; a large one is rewritten only once newer changes are comparable in size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelstar.operators.joins import lookup, prune_by_incoming_keys, size_in_bytes
from reelstar.operators.tables import union_with_labels
from reelstar.scratch import materialize, materialize_with_metrics
from reelstar.warehouse.versions import Draft, Snapshot

ADDED, RETIRED = 1, -1
MAX_FOLDERS = 16


def append(draft: Draft, name: str, df: DataFrame) -> None:
    """Add rows to an append-only table, compacting it as needed. The table is read like any regular table."""
    draft.append(name, df)
    draft.compact(name, MAX_FOLDERS, lambda rows: rows)


def read_current(snapshot: Snapshot, name: str) -> DataFrame:
    """Return the current rows of a changelog table maintained by `merge`."""
    added, retired = (
        snapshot.read(name).where(col("change") == sign).drop("change")
        for sign in (ADDED, RETIRED)
    )
    return added.join(retired, added.columns, "left_anti")


def read_rows_by_keys(
    snapshot: Snapshot,
    name: str,
    keys: DataFrame,
    cluster_by: str,
    unique_key_bytes: int | None = None,
) -> DataFrame:
    """Return the current rows matching the materialized `keys`. Other rows are pruned or filtered before any shuffle.

    If `keys` are distinct and the table has one current row per key, pass the size of `keys` as `unique_key_bytes`.
    """
    pruned = prune_by_incoming_keys(snapshot.read(name), keys, cluster_by)
    if unique_key_bytes is None:
        matched = lookup(pruned, keys.distinct(), keys.columns, "left_semi")
    else:
        # No key skew: each folder has at most one added and one retracted row per key, and there are few folders.
        matched = lookup(
            pruned, keys, keys.columns, "left_semi", unique_key_bytes, may_be_hot=False
        )
    return _compute_net_changes(matched).drop("change")


def merge(
    draft: Draft,
    name: str,
    incoming: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    cluster_by: str,
    one_per_key: bool = False,
) -> DataFrame:
    """Upsert by applying `combine` to the incoming rows and existing rows with the same keys, and return the result.

    `combine` must preserve the columns, which must not contain nulls, and be safe to reapply to its own output.
    Files are range-partitioned by `cluster_by`, an integer key column, so each batch can skip unrelated files.
    Set `one_per_key` if `combine` returns one row per key, which rules out duplicate or skewed keys.
    """

    def cluster(changes: DataFrame) -> DataFrame:
        return changes.repartitionByRange(cluster_by, *key).sortWithinPartitions(
            "change", cluster_by
        )

    if name not in draft:
        return draft.append(
            name, cluster(combine(incoming).withColumn("change", lit(ADDED)))
        ).drop("change")

    if one_per_key:
        incoming, metrics = materialize_with_metrics(
            combine(incoming), key_bytes=size_in_bytes(incoming.select(*key))
        )
    else:
        incoming = materialize(combine(incoming))
        metrics = {}
    existing = materialize(
        read_rows_by_keys(
            draft, name, incoming.select(*key), cluster_by, metrics.get("key_bytes")
        )
    )
    merged = combine(existing.unionByName(incoming))
    draft.append(
        name,
        cluster(
            _compute_net_changes(
                union_with_labels("change", {ADDED: merged, RETIRED: existing})
            )
        ),
    )
    draft.compact(
        name, MAX_FOLDERS, lambda changes: cluster(_compute_net_changes(changes))
    )
    return merged


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum `change` for each distinct row, dropping rows whose additions and retractions cancel out."""
    grouped = changes.groupBy(*changes.drop("change").columns)
    return grouped.agg(F.sum("change").cast("int").alias("change")).where("change != 0")
