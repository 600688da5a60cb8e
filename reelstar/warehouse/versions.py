"""Versioned Parquet tables with atomic multi-table commits.

Data folders are immutable. Each commit is a small numbered manifest file that lists the folders of
every table, so a job that fails before committing leaves the tables unchanged.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from reelstar.sources import filesystem

# A folder is compacted with the newer ones once it is at most this many times their combined size.
MERGE_RATIO = 2

_UNPARTITIONED = ""


class _TableEntry(TypedDict):
    schema: dict
    folders: dict[str, list[str]]


class Snapshot:
    """The state of all tables as of a commit. Version 0 is the empty state before the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict[str, _TableEntry],
        batch_id: int | None,
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.batch_id = batch_id
        self._tables = tables

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, version: int | None = None
    ) -> "Snapshot":
        """Load the given version of the tables under `root`, defaulting to the latest."""
        if version is None:
            version = _find_latest_version(spark, root)
        if version == 0:
            return cls(spark, root, 0, {}, None)
        manifest = json.loads(
            filesystem.read_small_file(spark, _commit_path(root, version))
        )
        return cls(spark, root, version, manifest["tables"], manifest["batch_id"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(
        self, name: str, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """Return a table's data folders, optionally limited to the given partitions."""
        if name not in self:
            raise KeyError(f"Version {self.version} of {self.root} has no table {name}")
        folders = self._tables[name]["folders"]
        selected = folders if partitions is None else map(str, partitions)
        return [
            f"{self.root}/{folder}"
            for partition in selected
            for folder in folders.get(partition, [])
        ]

    def read(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self._scan(name, self.folders(name, partitions))

    def read_with_versions(self, name: str) -> DataFrame:
        """Read a table with a `version` column identifying the commit that wrote each row."""
        commit_version = regexp_extract(
            "_metadata.file_path", r".*/data/v([0-9]+)-", 1
        ).cast("bigint")
        return self.read(name).withColumn("version", commit_version)

    def edit(self) -> "Draft":
        """Create a draft of the next version."""
        return Draft(
            self.spark,
            self.root,
            self.version + 1,
            copy.deepcopy(self._tables),
            self.batch_id,
        )

    def expired_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the data folders used only by abandoned drafts or by versions older than the last `keep_versions`.

        Deleting them is left to the warehouse owner, as this library never deletes data written by an earlier run.
        """
        prior_versions = range(max(1, self.version - keep_versions + 1), self.version)
        retained = [
            self,
            *(
                Snapshot.open(self.spark, self.root, version)
                for version in prior_versions
            ),
        ]
        prefix = f"{self.root}/data/"
        used = {
            path.removeprefix(prefix).split("/")[0]
            for s in retained
            for name in s._tables
            for path in s.folders(name)
        }
        folders = (
            filesystem.list_child_names(self.spark, prefix)
            if filesystem.exists(self.spark, prefix)
            else []
        )
        return [
            prefix + name
            for name in folders
            if name not in used and int(name[1:].split("-")[0]) <= self.version
        ]

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        ).parquet(*folders)


class Draft(Snapshot):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until `commit`."""

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append to a table, creating it if needed, and return the written rows without the `partition_by` column."""
        folder = f"data/v{self.version}-{name}-{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if partition_by is None:
            df.write.parquet(path)
            new_folders = {_UNPARTITIONED: folder}
        else:
            df.write.partitionBy(partition_by).parquet(path)
            children = [
                child
                for child in filesystem.list_child_names(self.spark, path)
                if "=" in child
            ]
            new_folders = {
                child.partition("=")[2]: f"{folder}/{child}" for child in children
            }
        schema = StructType(
            [field for field in df.schema if field.name != partition_by]
        ).toNullable()
        table = self._tables.setdefault(
            name, {"schema": schema.jsonValue(), "folders": {}}
        )
        for partition, location in new_folders.items():
            table["folders"].setdefault(partition, []).append(location)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table. `df` may be derived from the table's previous contents."""
        self._tables.pop(name, None)
        self.append(name, df, partition_by)

    def compact(
        self, name: str, max_folders: int, rewrite: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact an unpartitioned table's newest folders using `rewrite` if it has more than `max_folders`.

        Compaction is size-tiered: folders are merged only with newer ones of comparable size. A large base folder is
        left untouched while changes are small, and each row is rewritten a logarithmic number of times.
        """
        paths = self.folders(name)
        if len(paths) <= max_folders:
            return
        sizes = [filesystem.size_in_bytes(self.spark, path) for path in paths]
        start = next(
            (
                i
                for i in range(len(paths) - 2)
                if sizes[i] <= MERGE_RATIO * sum(sizes[i + 1 :])
            ),
            -2,
        )
        del self._tables[name]["folders"][_UNPARTITIONED][start:]
        self.append(name, rewrite(self._scan(name, paths[start:])))

    def drop_partition(self, name: str, partition: object) -> None:
        self._tables[name]["folders"].pop(str(partition), None)

    def commit(self) -> Snapshot:
        """Publish all changes atomically. Fails if a concurrent writer has already committed this version."""
        manifest = json.dumps({"tables": self._tables, "batch_id": self.batch_id})
        filesystem.create_file_atomically(
            self.spark, _commit_path(self.root, self.version), manifest
        )
        return Snapshot(
            self.spark, self.root, self.version, self._tables, self.batch_id
        )


def _commit_path(root: str, version: int) -> str:
    return f"{root}/commits/{version:012d}.json"


def _find_latest_version(spark: SparkSession, root: str) -> int:
    """Find the latest version. Versions are contiguous, so exponential search avoids listing every commit."""

    def is_missing(version: int) -> bool:
        return not filesystem.exists(spark, _commit_path(root, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)
