"""Helpers for building inputs and comparing results."""

import json
import math
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from configparser import ConfigParser
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelstar.queries.equivalent_sql import prepend_shared_ctes
from reelstar.sources.dataset import SCHEMAS

RATING_SCHEMA = "customer_id bigint, movie_id bigint, rating_value tinyint"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
}


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write one Parquet file per dataset table. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a self-contained DuckDB query on a dataset directory and return its column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def select(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the shared CTEs, such as `votes`."""
    return run_sql(data_dir, prepend_shared_ctes(sql))[1]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in ascending order, nulls first."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_declared_shape(
    query_name: str, dtypes: Sequence[tuple[str, str]], rows: Sequence[tuple]
) -> None:
    """A result must have the column names, types and key that `result_columns.ini` gives its query."""
    config = ConfigParser()
    config.read(Path(__file__).with_name("result_columns.ini"))
    columns = config["queries"][query_name].split()
    assert [f"{name}:{dtype}" for name, dtype in dtypes] == [
        column.lstrip("*") for column in columns
    ]
    key_indices = [
        index for index, column in enumerate(columns) if column.startswith("*")
    ]
    assert len({tuple(row[index] for index in key_indices) for row in rows}) == len(
        rows
    ), "a key occurs twice"


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for the jobs run inside the `with` block, using a dedicated event log.

    The yielded counter is populated on exit with row counts (`read`, `shuffled`, `written`), shuffle write size
    (`shuffled_bytes`), total task result size (`result_bytes`) and the highest peak execution memory of any task
    (`task_memory`).
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = spark._jvm.java.net.URI(Path(log_dir).as_uri())
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            spark._jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
                metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["result_bytes"] += task_metrics["Result Size"]
                metrics["task_memory"] = max(
                    metrics["task_memory"], task_metrics["Peak Execution Memory"]
                )


def write_text(path: Path, lines: Iterable[str], encoding: str = "latin-1") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode(encoding))
    return str(path)


def list_visible_files(directory: Path) -> list[Path]:
    return sorted(
        path for path in directory.iterdir() if not path.name.startswith(("_", "."))
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
