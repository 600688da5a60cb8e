"""Write and read a corpus as binary token shards. See `token_shards` for the file format.

The output folder contains `shards/`, written by the executors, and the Parquet table `manifest`. The manifest
is written last and is the source of truth for which shards exist, so retried or lost tasks are safe. The
folder must be on a filesystem that PyArrow can open from every executor: a shared mount, HDFS, S3 or GCS.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from reelstar.llm.batches import (
    SLICE_BYTES,
    Ragged,
    cache_per_worker,
    small_batches,
    iter_text_slices,
)
from reelstar.llm.columns import id_key
from reelstar.llm.pretokens import PieceEncoder, read_tokenizer
from reelstar.llm.token_shards import Frame, read_shard, write_shard
from reelstar.operators.ordering import with_sectioned_offsets
from reelstar.scratch import materialize
from reelstar.sources import filesystem

TASK_BYTES = 48 * 1024**2
SHARD_TOKENS = 1 << 25

_SHARD_NUMBERS_PER_1000_TASKS = 10**8
_SHARD_SCHEMA = "shard string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    order_by: Sequence[Column] = (),
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, write the token ids to a new `folder` and return the manifest.

    Documents are sorted by `order_by` (default: ascending `doc_id`, nulls last), with a hash of the text as the
    tiebreaker. Duplicate rows are preserved. Null or empty text produces only `eos_id`. A shard is closed once
    it reaches `shard_tokens`, but documents are never split or truncated. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already; token files need a new folder")
    get_encoder = cache_per_worker(spark, PieceEncoder, read_tokenizer(tokenizer_file))
    filesystem.make_folder(spark, f"{folder}/shards")
    location = filesystem.to_arrow_uri(spark, f"{folder}/shards")

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Frame]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                doc_ids = batch["doc_id"][row_slice]
                tokens = _append_eos(get_encoder().encode_texts(texts), eos_id)
                yield Frame(
                    np.array(doc_ids.fill_null(0)), np.array(doc_ids.is_null()), tokens
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, frames in enumerate(
            _group_into_shards(encode_batches(batches), shard_tokens)
        ):
            yield _write_shard_atomically(
                location,
                f"{TaskContext.get().partitionId():09d}-{shard_index:05d}.tokens",
                frames,
            )

    sort_keys = {
        f"key_{i}": key
        for i, key in enumerate([*(order_by or [id_key()]), xxhash64("text")])
    }
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    sorted_docs = keyed_docs.repartitionByRange(
        _task_count(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with small_batches(spark):
        shards = materialize(
            sorted_docs.select("doc_id", "text").mapInArrow(
                write_partition, _SHARD_SCHEMA
            )
        )
    numbered_shards = shards.selectExpr(
        "*",
        "n_tokens AS _rows",
        "bigint(regexp_replace(shard, '[^0-9]', '')) AS number",
    )
    shards_with_offsets = with_sectioned_offsets(
        numbered_shards, ["number"], _SHARD_NUMBERS_PER_1000_TASKS
    )
    shards_with_offsets.select(
        *shards.columns, col("_offset").alias("start")
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `shard` with its sizes and `start`, the total token count of the preceding shards."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens`, `shard` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers; decode it with `numpy.frombuffer(ids, "<u4")`.
    """
    manifest = read_manifest(spark, folder)
    location = filesystem.to_arrow_uri(spark, f"{folder}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(location)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            with fs.open_input_stream(f"{path}/{entry['shard']}") as file:
                for frame in read_shard(file):
                    yield _frame_to_record_batch(frame, entry["shard"], start)
                    start += len(frame.tokens.values)

    schema = "doc_id bigint, start bigint, n_tokens bigint, shard string, ids binary"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of `read_token_files` with `ids` replaced by its CRC-32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum, "shard"
    )


def stored_order() -> list[Column]:
    """Return sort keys that preserve the write order of documents read directly from files."""
    file_name = input_file_name()
    # Part numbers can exceed their zero padding, so longer file names must sort later.
    return [
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]


def _task_count(docs: DataFrame) -> int:
    """Return a task count that averages at most `TASK_BYTES` of text per task.

    The count is rounded up to a multiple of the default parallelism, unless that would make the tasks too small.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return min(
        math.ceil(total_bytes / SLICE_BYTES),
        cores * math.ceil(total_bytes / TASK_BYTES / cores),
    )


def _append_eos(tokens: Ragged, eos_id: int) -> Ragged:
    upcast_ids = tokens.values.astype(
        np.promote_types(tokens.values.dtype, np.min_scalar_type(eos_id)), copy=False
    )
    return Ragged(np.insert(upcast_ids, tokens.bounds[1:], eos_id), tokens.lengths + 1)


def _group_into_shards(
    frames: Iterable[Frame], shard_tokens: int
) -> Iterator[list[Frame]]:
    shard, n_tokens = [], 0
    for frame in frames:
        shard.append(frame)
        n_tokens += len(frame.tokens.values)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _write_shard_atomically(
    location: str, name: str, frames: list[Frame]
) -> pa.RecordBatch:
    """Write a shard atomically. Retries are idempotent because every task attempt writes the same content."""
    fs, path = FileSystem.from_uri(location)
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    with fs.open_output_stream(temp_path) as file:
        write_shard(file, frames)
        n_bytes = file.tell()
    fs.move(temp_path, f"{path}/{name}")
    n_documents = sum(len(f.tokens) for f in frames)
    n_tokens = sum(len(f.tokens.values) for f in frames)
    entry = {
        "shard": name,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
        "n_bytes": n_bytes,
    }
    return pa.RecordBatch.from_pylist([entry])


def _frame_to_record_batch(frame: Frame, shard: str, start: int) -> pa.RecordBatch:
    tokens = frame.tokens
    buffers = [
        None,
        pa.array(4 * tokens.bounds, pa.int32()).buffers()[1],
        pa.py_buffer(tokens.values),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(frame.doc_ids, mask=frame.id_is_null),
            "start": start + tokens.bounds[:-1],
            "n_tokens": tokens.lengths,
            "shard": pa.repeat(shard, len(tokens)),
            "ids": pa.Array.from_buffers(pa.binary(), len(tokens), buffers),
        }
    )
