"""Backfill by replaying archived deliveries through a streaming job in rounds, simulating their original arrival.

The job stops after each round and resumes from its checkpoint for the next, like a scheduled job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from reelstar.functions.text import LATIN_1
from reelstar.sources import filesystem
from reelstar.sources.text_files import write_parts
from reelstar.streaming.runner import StreamJob, read_staged_stream
from reelstar.warehouse.versions import Snapshot

DEFAULT_REPLAY_ROUNDS = 3


def replay_deliveries(
    staged: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    folder: str,
    rounds: int = DEFAULT_REPLAY_ROUNDS,
) -> Snapshot:
    """Replay staged ratings into a new `folder` in `delivered_on` order, and return the job's final snapshot."""
    quantiles = percentile_approx(
        "delivered_on", [round_no / rounds for round_no in range(1, rounds + 1)], 100
    )
    *cutoffs, _ = sorted(set(staged.agg(quantiles).first()[0] or [None]))
    landing, pending = f"{folder}/landing", staged
    for is_due in [*(col("delivered_on") <= cutoff for cutoff in cutoffs), lit(True)]:
        pending.where(is_due).write.mode("append").parquet(landing)
        pending = staged.where(~is_due)
        snapshot = job_factory(
            read_staged_stream(staged.sparkSession, landing)
        ).catch_up(f"{folder}/tables")
    return snapshot


def replay_files(
    lines: DataFrame,
    job_factory: Callable[[SparkSession, str], StreamJob],
    folder: str,
    rounds: int = 2,
) -> Snapshot:
    """Replay a line table into a new `folder` as complete files named by `file_no`, and return the final snapshot."""
    spark = lines.sparkSession
    landing = f"{folder}/landing"
    pending = list(write_parts(lines, f"{folder}/waiting", LATIN_1).items())
    filesystem.make_folder(spark, landing)
    for round_no in range(rounds):
        for file_no, path in pending[round_no::rounds]:
            filesystem.move(spark, path, f"{landing}/{file_no}")
        snapshot = job_factory(spark, landing).catch_up(f"{folder}/tables")
    return snapshot
