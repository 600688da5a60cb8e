"""Detect benchmark contamination in training documents.

The benchmark is the query set. It is broadcast in blocks of bounded size, and each block requires one scan
of the corpus, with no shuffle. `containment_index` generates the candidates and verifies each of them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, inline, size
from pyspark.sql.pandas.types import from_arrow_type

from reelstar.llm.batches import cache_per_worker, iter_text_slices
from reelstar.llm.containment_index import ContainmentIndex, normalize_words
from reelstar.llm.shingles import SHINGLE_WORDS
from reelstar.operators.tables import union_all
from reelstar.scratch import materialize

# Per-item MinHash signature overhead, counted towards the block size.
SIGNATURE_BYTES = 256

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "item_shingles": pa.int64(),
            "shared_shingles": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    A document leaks an item if it contains at least `min_containment` of the item's distinct word shingles,
    ignoring case and ASCII punctuation. Items shorter than a shingle must occur in full, and items with fewer
    than `min_item_words` words are skipped as too short to indicate a leak. The false negative probability
    is at most `miss_chance`, and there are no false positives.
    """

    min_containment: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    min_item_words: int = 3
    miss_chance: float = 1e-6
    block_bytes: int = 16 * 1024**2

    def __post_init__(self):
        if not (
            0 < self.min_containment <= 1
            and 0 < self.miss_chance < 1
            and self.min_item_words > 0
        ):
            raise ValueError(
                "Expected a containment in (0, 1], a miss chance in (0, 1) and items of a word or more"
            )


DEFAULT_SEARCH_CONFIG = LeakSearchConfig()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    The output columns are `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and `containment`.

    `benchmark` needs an integer `item_id` and a `text` column. Null and empty texts on either side never match,
    and long texts are not truncated. The containment threshold is inclusive. Null ids are preserved. Duplicate
    documents are each reported, while duplicate items are deduplicated. If either input is empty, so is the
    result. Other columns are ignored.
    """
    leaks = union_all(
        docs.select("doc_id", inline(udf("text")))
        for udf in _iter_search_udfs(benchmark, config)
    )
    return leaks.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_leaking_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Drop the documents that `find_leaks` would report, preserving all input columns."""
    for block_idx, udf in enumerate(_iter_search_udfs(benchmark, config)):
        # Materialize between blocks so that a task does not hold two blocks' indexes in memory at once.
        docs = (materialize(docs) if block_idx else docs).where(size(udf("text")) == 0)
    return docs


def _iter_search_udfs(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Callable[[str], Column]]:
    """Yield one UDF per benchmark block, each mapping a text to the items it leaks from that block."""
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    block, size_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if size_bytes >= config.block_bytes:
            yield _build_search_udf(benchmark.sparkSession, block, config)
            block, size_bytes = [], 0
        block.append((item_id, text))
        size_bytes += len(text.encode()) + SIGNATURE_BYTES
    yield _build_search_udf(benchmark.sparkSession, block, config)


def _build_search_udf(
    spark: SparkSession, block: list[tuple], config: LeakSearchConfig
) -> Callable[[str], Column]:
    def build_indexes(items: list[tuple]) -> list[tuple[list[int], ContainmentIndex]]:
        words = normalize_words(pa.array([text for _, text in items], pa.string()))
        widths = np.where(
            words.lengths >= config.min_item_words,
            np.minimum(words.lengths, config.shingle_words),
            0,
        )
        indexes = []
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            index = ContainmentIndex(
                words.take(rows), width, config.min_containment, config.miss_chance
            )
            indexes.append(([items[row][0] for row in rows], index))
        return indexes

    get_indexes = cache_per_worker(spark, build_indexes, block)

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search_leaks(texts: pa.Array) -> pa.Array:
        leaks_per_doc = [[] for _ in range(len(texts))]
        for row_slice, chunk in iter_text_slices(texts):
            words = normalize_words(chunk)
            for item_ids, index in get_indexes():
                for doc_idx, item_idx, item_size, overlap in index.search(words):
                    leaks_per_doc[row_slice.start + doc_idx].append(
                        (item_ids[item_idx], item_size, overlap)
                    )
        return pa.array(leaks_per_doc, _LEAKS_TYPE)

    return search_leaks
