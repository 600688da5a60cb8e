"""Shared scratch storage and helpers for truncating lineage.

Scratch data is written under the cluster's `spark.checkpoint.dir` so that it survives executor
loss. Only a local session without that setting falls back to a temporary folder.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelstar.sources.filesystem import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.reelstar.outputDir"
OBSERVATION_WAIT_SECONDS = 30

_application_folders: dict[str, OwnedFolder] = {}
_application_lock = threading.Lock()
_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, deleted when the enclosing `scratch_scope` or the application ends."""
    folder = _scope.get() or _get_or_create_application_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, label: str, folder: str | None = None) -> str:
    """Return the path for a named query's output files.

    The path is `label` under `folder`, which defaults to `spark.reelstar.outputDir`; both outlive the session.
    If neither is set, the caller only needs the query result, so the files go to a scratch path.
    """
    folder = folder or spark.conf.get(OUTPUT_SETTING, None)
    return f"{folder.rstrip('/')}/{label}" if folder else scratch_path(spark, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths allocated inside the block on exit. Intended for jobs that write their results."""
    folder = OwnedFolder.create(
        spark, _get_or_create_application_folder(spark).path, "scope"
    )
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Use for large tables, whose reads benefit from compression and pruning."""
    return write_and_read(rows, scratch_path(rows.sparkSession, "table"))


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint. Use for aggregates and iteration state."""
    _get_or_create_application_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the given aggregates over them in the same pass."""
    return _save_with_metrics(checkpoint, rows, metrics)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the given aggregates over them in the same pass."""
    return _save_with_metrics(materialize, rows, metrics)


def write_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `write_and_read` and compute the given aggregates over `rows` in the same pass."""
    return _save_with_metrics(
        lambda observed_df: write_and_read(observed_df, path), rows, metrics
    )


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and count them in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(rows, rows_seen=count("*"))
    return checkpointed, metrics["rows_seen"]


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation, observed_metrics = Observation(), {}
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    saved = save(rows.observe(observation, *aggregates))
    # Observed metrics arrive as an event, which a busy cluster may drop. Fall back to a second pass on timeout.
    metrics_thread = threading.Thread(
        target=lambda: observed_metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_WAIT_SECONDS)
    return saved, observed_metrics or saved.agg(*aggregates).first().asDict()


def _get_or_create_application_folder(spark: SparkSession) -> OwnedFolder:
    """Return this application's shared scratch folder, created on first use and deleted at exit."""
    context = spark.sparkContext
    app_id = context.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            folder = OwnedFolder.create(spark, _get_scratch_root(spark), "reelstar")
            folder.remove_at_exit()
            if context.getCheckpointDir() is None:
                context.setCheckpointDir(folder.path)
            _application_folders[app_id] = folder
        return _application_folders[app_id]


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"
