"""Deduplicate blocks of lines across documents using pairwise alignment.

Line hashes identify overlapping documents. Each document is paired with the earliest documents that contain its
lines and passages. A passage is the shortest run of lines that starts or ends at a given line and meets the minimum
block length. Passages cover every block found in an earlier document, and there are at most two per line, so the
number of pairs is linear rather than quadratic in the number of lines. Each pair is reduced to its shared lines and
aligned with patience diff, and matching blocks are removed from the later document. Until that final step, only
hashes are shuffled, never text.
"""

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelstar.llm.columns import ROW_KEY, bind, expand_struct, row_key
from reelstar.llm.patience import find_matching_blocks
from reelstar.operators.joins import lookup, checkpoint_with_size
from reelstar.scratch import materialize

MIN_BLOCK_CHARS = 100

_RUN_KEY = (*ROW_KEY, "run")
_SOURCE_KEY = ("source_id", "source_key")
_BLOCKS_TYPE = pa.list_(pa.struct({"first_line": pa.int32(), "n_lines": pa.int32()}))


def remove_repeated_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return `doc_id`, the cleaned `text`, `n_lines`, `n_removed_lines` and the removed `blocks` for each input row.

    Text is split on line feeds. Surrounding whitespace and blank lines are ignored when matching. A block found in
    an earlier document (one with a smaller id) is removed if it has at least `min_block_chars` characters or spans
    the whole document. Two documents overlap if they share such a block. If an overlapping document contains the
    first occurrence of one of this document's lines or passages, all other lines shared with it are removed too,
    regardless of length. Each block records its zero-based `first_line`, `n_lines` and the `source_id` of the
    earlier document.

    Null and empty texts are returned unchanged and have zero lines. Long texts are never truncated. Rows with the
    same id, including duplicate rows, are not deduplicated against each other. Null ids sort last. Empty input
    returns an empty result. Other columns are ignored.
    """
    keyed_docs = docs.select("doc_id", *row_key(), "text")
    lines = F.filter(
        transform(split("text", "\n"), _fingerprint_line),
        lambda line: line["chars"] > 0,
    )
    indexed_lines = transform(lines, lambda line, pos: line.withField("place", pos))
    hashed_docs = materialize(keyed_docs.select(*ROW_KEY, indexed_lines.alias("lines")))
    shared_lines = materialize(
        _with_passage_hashes(
            _find_shared_lines(hashed_docs, min_block_chars), min_block_chars
        )
    )
    overlaps = materialize(_find_overlaps(shared_lines, min_block_chars))
    blocks = _aligned_blocks(
        _build_alignment_inputs(hashed_docs, overlaps), min_block_chars
    )
    with_blocks = lookup(keyed_docs, blocks, ROW_KEY, "left").withColumn(
        "blocks", coalesce("blocks", array())
    )
    return with_blocks.select(
        "doc_id", expand_struct(_remove_blocks(col("text"), col("blocks"))), "blocks"
    )


def _fingerprint_line(line: Column, line_no: Column) -> Column:
    """Return a line's number and `hash`, plus a second hash (`check`) and length (`chars`) to resolve collisions."""

    def build_fingerprint(trimmed: Column) -> Column:
        fields = (
            xxhash64(trimmed).alias("hash"),
            F.hash(trimmed).alias("check"),
            F.length(trimmed).alias("chars"),
        )
        return struct(line_no.alias("line_no"), *fields)

    return bind(btrim(line, lit(string.whitespace)), build_fingerprint)


def _find_shared_lines(hashed_docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return each `line` that occurs in multiple documents, with the earliest document's id as `source_id`.

    Only these lines can match. `size` is the line count of the line's document. `short_sizes` holds the line counts
    of documents that start with this line and are too short to contain a passage.
    """
    total_chars = aggregate("lines", lit(0), lambda acc, line: acc + line["chars"])
    sized = hashed_docs.withColumns(
        {"size": F.size("lines"), "is_short": total_chars < min_block_chars}
    )
    postings = sized.select(*ROW_KEY, "size", explode("lines").alias("line")).select(
        "*", "line.place", "line.hash"
    )
    doc_hashes = sized.select(
        "*", posexplode(array_distinct("lines.hash")).alias("place", "hash")
    )
    hash_stats = doc_hashes.groupBy("hash").agg(
        count("*").alias("holders"),
        F.min("id_key").alias("source_id"),
        collect_set(when(expr("is_short AND place = 0"), col("size"))).alias(
            "short_sizes"
        ),
    )
    return lookup(postings, hash_stats.where("holders > 1"), ["hash"]).distinct()


def _with_passage_hashes(shared_lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Add the hashes of the `passages` that start or end at each line, within its run of consecutive shared lines.

    A document shorter than the minimum passage length counts as a single passage. It can appear anywhere in a longer
    document, so `excerpts` holds the hashes of the line sequences starting at this line that could match one.
    """
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("place")
    run_window = Window.partitionBy(*_RUN_KEY)
    chars = F.sum("line.chars")
    runs = shared_lines.withColumns(
        {
            "run": col("place") - row_number().over(doc_window),
            "end": chars.over(doc_window),
        }
    )
    runs = runs.withColumn("start", col("end") - col("line.chars"))
    forward_window = run_window.orderBy("start").rangeBetween(
        0, max(min_block_chars - 1, 0)
    )
    backward_window = run_window.orderBy("end").rangeBetween(
        min(1 - min_block_chars, 0), 0
    )
    passage_hashes = [
        when(
            chars.over(window) >= min_block_chars,
            xxhash64(collect_list("hash").over(window)),
        )
        for window in (forward_window, backward_window)
    ]
    runs = runs.withColumn("following", collect_list("hash").over(forward_window))
    doc_hash = when(F.size("following") == col("size"), xxhash64("following"))
    return runs.select(
        *ROW_KEY,
        "line",
        "source_id",
        array_distinct(array_compact(array(*passage_hashes, doc_hash))).alias(
            "passages"
        ),
        transform(
            "short_sizes", lambda size: xxhash64(F.slice("following", 1, size))
        ).alias("excerpts"),
    )


def _find_overlaps(shared_lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the `lines` each document shares with earlier documents, and its alignment candidates (`partners`).

    A passage match confirms an overlap with its source (`is_known`). A single-line match must be verified by alignment.
    """
    passages = shared_lines.select(*ROW_KEY, explode("passages").alias("passage"))
    postings = shared_lines.select(
        "id_key", explode(concat("passages", "excerpts")).alias("passage")
    )
    id_ranges = postings.groupBy("passage").agg(
        F.min("id_key").alias("source_id"), F.max("id_key").alias("last_id")
    )
    shared_passages = lookup(
        passages, id_ranges.where("source_id < last_id").drop("last_id"), ["passage"]
    )
    duplicates = shared_lines.unionByName(
        shared_passages, allowMissingColumns=True
    ).where("source_id < id_key")
    overlaps = duplicates.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("line")).alias("lines"),
        collect_set("source_id").alias("source_ids"),
        collect_set(when(col("passage").isNotNull(), col("source_id"))).alias(
            "known_ids"
        ),
        F.sum("line.chars").alias("chars"),
    )

    def tag_sources(ids: Column, is_known: bool) -> Column:
        return transform(
            ids, lambda x: struct(x.alias("source_id"), lit(is_known).alias("is_known"))
        )

    unverified = when(
        col("chars") >= min_block_chars, array_except("source_ids", "known_ids")
    ).otherwise(array())
    partners = concat(
        tag_sources(col("known_ids"), True), tag_sources(unverified, False)
    )
    return overlaps.select(*ROW_KEY, "lines", partners.alias("partners")).where(
        "size(partners) > 0"
    )


def _build_alignment_inputs(hashed_docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return the `lines` and `source_lines` whose hashes occur on both sides of each document-source pair.

    A long text may be quoted by many documents, or may itself quote many. To handle this skew, lines from the
    shorter side are looked up in the longer side, so the cost of a pair is bounded by its shorter side.
    """

    def group_by_hash(
        df: DataFrame, key_cols: tuple[str, ...], output_col: str
    ) -> DataFrame:
        exploded = df.select(*key_cols, explode("lines").alias("line"))
        return exploded.groupBy(*key_cols, "line.hash").agg(
            collect_set("line").alias(output_col)
        )

    sized = overlaps.select(*ROW_KEY, F.size("lines").alias("size"), "partners")
    partners = sized.select(*ROW_KEY, "size", inline("partners"))
    sources = lookup(
        hashed_docs.toDF(*_SOURCE_KEY, "lines"),
        partners.select("source_id").distinct(),
        ["source_id"],
        "left_semi",
    )
    source_sizes = sources.select(
        *_SOURCE_KEY, F.size("lines").alias("source_size")
    ).distinct()
    pairs = lookup(partners, source_sizes, ["source_id"])

    target_lines = group_by_hash(overlaps, ROW_KEY, "lines").hint("merge")
    source_lines, source_bytes = checkpoint_with_size(
        group_by_hash(sources, _SOURCE_KEY, "source_lines")
    )
    short_targets = pairs.where("size <= source_size").join(target_lines, list(ROW_KEY))
    short_sources = lookup(
        pairs.where("size > source_size"),
        source_lines,
        _SOURCE_KEY,
        table_bytes=source_bytes,
    )
    matches = lookup(
        short_targets, source_lines, [*_SOURCE_KEY, "hash"], table_bytes=source_bytes
    )
    matches = matches.unionByName(short_sources.join(target_lines, [*ROW_KEY, "hash"]))
    line_aggs = (
        sort_array(flatten(collect_list(side))).alias(side)
        for side in ("lines", "source_lines")
    )
    return matches.groupBy(*ROW_KEY, *_SOURCE_KEY, "is_known").agg(*line_aggs)


def _aligned_blocks(pairs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the `blocks` each document shares with earlier overlapping documents, omitting documents with none."""

    def unpack_lines(lines: pa.ListScalar) -> tuple[list, list]:
        """Return line numbers and fingerprints, inserting a unique sentinel wherever lines were filtered out."""
        line_nos, fingerprints, next_pos = [], [], 0
        fields = (field.to_numpy().tolist() for field in lines.values.flatten())
        for line_no, *fingerprint, pos in zip(*fields, strict=True):
            if pos > next_pos:
                line_nos.append(None)
                fingerprints.append(object())
            line_nos.append(line_no)
            fingerprints.append(tuple(fingerprint))
            next_pos = pos + 1
        return line_nos, fingerprints

    def find_duplicate_blocks(
        source: pa.ListScalar, target: pa.ListScalar, is_known: bool
    ) -> list[tuple[int, int]]:
        (_, earlier), (line_nos, later) = unpack_lines(source), unpack_lines(target)
        spans = [
            (start, start + length)
            for start, _, length in find_matching_blocks(earlier, later)
        ]
        span_chars = (
            sum(chars for _, _, chars in later[start:end]) for start, end in spans
        )
        if not is_known and max(span_chars, default=0) < min_block_chars:
            return []
        return [
            (line_nos[start], line_nos[end - 1] - line_nos[start] + 1)
            for start, end in spans
        ]

    @arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def align_pairs(
        sources: pa.Array, targets: pa.Array, is_known: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(find_duplicate_blocks, sources, targets, is_known.to_pylist()),
            _BLOCKS_TYPE,
        )

    blocks = pairs.select(
        *ROW_KEY, inline(align_pairs("source_lines", "lines", "is_known")), "source_id"
    )
    sorted_blocks = sort_array(
        collect_set(struct("first_line", "n_lines", "source_id"))
    )
    return blocks.groupBy(*ROW_KEY).agg(sorted_blocks.alias("blocks"))


def _remove_blocks(text: Column, blocks: Column) -> Column:
    spans = transform(
        blocks,
        lambda block: sequence(block.first_line, block.first_line + block.n_lines - 1),
    )
    removed_line_nos = array_distinct(flatten(spans))

    def remove_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_line_nos
        )
        cleaned_text = array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        return struct(
            when(F.size(blocks) > 0, cleaned_text).otherwise(text).alias("text"),
            when(text != "", F.size(lines))
            .otherwise(0)
            .cast("bigint")
            .alias("n_lines"),
            F.size(removed_line_nos).cast("bigint").alias("n_removed_lines"),
        )

    return bind(split(text, "\n"), remove_lines)
