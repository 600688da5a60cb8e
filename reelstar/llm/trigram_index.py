"""An inverted index from trigrams to documents, built with DataFrame operations.

Posting lists are split into blocks of 64 consecutive ids, with one bitmap per block. This keeps common trigrams
from becoming hot keys and allows lists to be intersected with bitwise operations. Rows with duplicate or null ids
share a bit, which can only cause false positives.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    call_function,
    coalesce,
    col,
    exists,
    explode,
    expr,
    length,
    lit,
    lower,
    sequence,
    shiftright,
    substring,
    transform,
    try_element_at,
)

from reelstar.llm.columns import bind, id_key
from reelstar.llm.trigram_queries import MATCH_ALL, AllOf, Query, trigrams_of
from reelstar.operators.joins import lookup

PIECE_BYTES = 1024


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the postings (`trigram`, `block`, `bitmap`) for the given lowercase ASCII trigrams.

    If `trigrams` is None, all ASCII trigrams are indexed, so a persisted index can serve rules added later.
    """

    def split_into_chunks(text_bytes: Column) -> Column:
        starts = sequence(lit(0), length(text_bytes), lit(PIECE_BYTES))
        return transform(
            starts, lambda start: substring(text_bytes, start + 1, PIECE_BYTES + 2)
        )

    # Cast to binary for random access; indexing a string by character requires a scan from the start.
    chunks = docs.select(
        _block_id(),
        _bit_mask(),
        explode(bind(lower("text").cast("binary"), split_into_chunks)).alias("piece"),
    )
    positions = chunks.select(
        "*", explode(sequence(lit(1), length("piece"))).alias("start")
    )
    occurrences = positions.select(
        expr("string(substring(piece, start, 3)) AS trigram"), "block", "bit"
    )
    should_index = (
        col("trigram").rlike(r"\A\p{ASCII}{3}\z")
        if trigrams is None
        else col("trigram").isin(*trigrams)
    )
    return (
        occurrences.where(should_index)
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("bitmap"))
    )


def with_candidates(
    docs: DataFrame, queries: Sequence[Query], index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id`, `text` and `candidate`, an array flagging which queries the document may match.

    If no `index` of these documents is provided, one is built for the trigrams referenced by the queries.
    """
    trigrams = sorted(set().union(*map(trigrams_of, queries)))
    if not trigrams:
        return docs.select(
            "doc_id", "text", array_repeat(lit(True), len(queries)).alias("candidate")
        )
    postings = (
        build_trigram_index(docs, trigrams)
        if index is None
        else index.where(col("trigram").isin(trigrams))
    )
    block_postings = postings.groupBy("block").agg(
        expr("map_from_entries(collect_list(struct(trigram, bitmap))) AS lists")
    )
    bitmaps = [
        lit(0) if query == MATCH_ALL else _evaluate_bitmap_query(query, col("lists"))
        for query in queries
    ]
    block_results = block_postings.select("block", array(*bitmaps).alias("bitmaps"))
    matching_blocks = block_results.where(exists("bitmaps", lambda bitmap: bitmap != 0))

    def is_candidate(query_index: int) -> Column:
        return coalesce(col("bitmaps")[query_index], lit(0)).bitwiseAND(col("bit")) != 0

    candidate_flags = [
        lit(True) if query == MATCH_ALL else is_candidate(i)
        for i, query in enumerate(queries)
    ]
    joined = lookup(
        docs.select("doc_id", "text", _block_id(), _bit_mask()),
        matching_blocks,
        ["block"],
        "left",
    )
    return joined.select("doc_id", "text", array(*candidate_flags).alias("candidate"))


def _block_id() -> Column:
    return shiftright(id_key(), 6).alias("block")


def _bit_mask() -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), id_key().bitwiseAND(63).cast("int")
    ).alias("bit")


def _evaluate_bitmap_query(query: Query, postings: Column) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at(postings, lit(query)), lit(0))
    bitmaps = [_evaluate_bitmap_query(subquery, postings) for subquery in query.parts]
    return reduce(
        lambda a, b: a.bitwiseAND(b) if isinstance(query, AllOf) else a.bitwiseOR(b),
        bitmaps,
    )
