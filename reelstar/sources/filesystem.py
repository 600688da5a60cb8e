"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible filesystem."""

import re
import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class OwnedFolder:
    """A folder created by the current run. The library deletes only these folders."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession, parent: str, label: str) -> "OwnedFolder":
        """Create a uniquely named folder under `parent`."""
        path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        make_folder(spark, path)
        return cls(spark, path)

    def remove(self) -> None:
        fs, hadoop_path = _resolve(self.spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _resolve(self.spark, self.path)
        fs.deleteOnExit(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, URL-encoded form of `path`, as Spark reports it in a scan's file metadata."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a URI that tasks can open with PyArrow, which supports local mounts, HDFS, S3 and GCS."""
    return re.sub("^s3a:", "s3:", to_uri(spark, path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target already exists."""
    fs, hadoop_path = _resolve(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.rename(_hadoop_fs_class(spark, "Path")(source), hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing and renaming a temporary file. Fails if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def _hadoop_fs_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
