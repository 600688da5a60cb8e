"""Exact token counts using a two-tier map-side lookup. Pre-tokens are never shuffled.

The first tier is a broadcast hash table with the token counts of the most frequent pre-tokens. Misses
fall back to the tokenizer, which is backed by a per-worker cache.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from reelstar.llm.batches import Ragged, cache_per_worker, iter_text_slices
from reelstar.llm.columns import text_or_empty
from reelstar.llm.pretokens import (
    PieceEncoder,
    PieceTable,
    factorize_keys,
    read_tokenizer,
)
from reelstar.llm.sampling import uniform

TABLE_BITS = 19
SAMPLE_DOCUMENTS = 4_000
COUNT_BATCHES_PER_MERGE = 16


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_bits: int = TABLE_BITS,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (matching the tokenizers library) for each input row.

    The broadcast table has 2 ** `table_bits` slots of 17 bytes (9 MB by default). Pre-token frequencies are
    estimated from about `sample_documents` rows; the sample affects performance but never the counts.

    Null text is treated as empty and counts as 0, and long texts are never truncated. Duplicate rows and null
    ids are preserved, and empty input produces an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_definition = read_tokenizer(tokenizer_file)
    get_lookup_table = cache_per_worker(
        spark,
        PieceTable,
        *build_token_count_table(
            docs, tokenizer_definition, table_bits, sample_documents
        ),
    )
    get_encoder = cache_per_worker(spark, PieceEncoder, tokenizer_definition)

    def count_slice_tokens(texts: pa.Array) -> np.ndarray:
        pieces, pieces_per_text = get_encoder().split(texts)
        token_counts = get_lookup_table().find(pieces.keys).astype(np.int64)
        miss_indices = np.flatnonzero(token_counts == 0)
        token_counts[miss_indices] = (
            get_encoder().encode(pieces.take(miss_indices)).lengths
        )
        return Ragged(token_counts, pieces_per_text).sums(token_counts)

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    count_slice_tokens(text_slice)
                    for _, text_slice in iter_text_slices(texts)
                ]
            )
        )

    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_tokens_udf("text").alias("n_tokens")
    )


def build_token_count_table(
    docs: DataFrame, tokenizer_definition: str, table_bits: int, sample_documents: int
) -> PieceTable:
    """Build a hash table of token counts for the most frequent pre-tokens in a sample (maximum load factor 0.5)."""
    capacity = 1 << (table_bits - 1)
    get_encoder = cache_per_worker(
        docs.sparkSession, PieceEncoder, tokenizer_definition
    )

    def merge_most_frequent(partial_stats: list[np.ndarray]) -> np.ndarray:
        """Merge partial statistics and keep the `capacity` most frequent pre-tokens.

        Each array has four rows: the two halves of the key, the token count and the frequency.
        """
        stats = np.concatenate(partial_stats, axis=1)
        first_indices, codes = factorize_keys(stats[:2])
        frequencies = np.bincount(codes, stats[3])
        stats[3, first_indices] = frequencies
        return stats[
            :, first_indices[np.argsort(-frequencies, kind="stable")[:capacity]]
        ]

    def build_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_stats = [np.empty((4, 0), np.uint64)]
        for texts in (
            text_slice
            for batch in batches
            for _, text_slice in iter_text_slices(batch["text"])
        ):
            pieces, _ = get_encoder().split(texts)
            first_indices, codes = factorize_keys(pieces.keys)
            counts = np.stack(
                [
                    get_encoder().encode(pieces.take(first_indices)).lengths,
                    np.bincount(codes),
                ]
            )
            stats = np.concatenate(
                [pieces.keys[:, first_indices], counts.view(np.uint64)]
            )
            partial_stats.append(stats[:, counts[0] <= np.iinfo(np.uint8).max])
            if len(partial_stats) > COUNT_BATCHES_PER_MERGE:
                partial_stats = [merge_most_frequent(partial_stats)]
        stats = merge_most_frequent(partial_stats)
        table = PieceTable.empty(table_bits, np.uint8)
        table.insert(stats[:2], stats[2])
        yield pa.record_batch(
            {"keys": [table.keys.tobytes()], "lengths": [table.values.tobytes()]}
        )

    sample = docs.where(
        uniform("doc_id", "text") < sample_documents / max(docs.count(), 1)
    )
    texts = sample.select("text").distinct().coalesce(1)
    ((keys, lengths),) = texts.mapInArrow(
        build_table, "keys binary, lengths binary"
    ).collect() or [(b"", b"")]
    if not keys:
        return PieceTable.empty(table_bits, np.uint8)
    return PieceTable(
        np.frombuffer(keys, np.uint64).reshape(2, -1), np.frombuffer(lengths, np.uint8)
    )
