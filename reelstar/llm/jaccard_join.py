"""Exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

Pairwise intersection sizes are the product of the document-shingle incidence matrix and its transpose.
Bounds derived from the set sizes (`incidence.JaccardBounds`) prune the parts that cannot contain a link,
that is, a pair that meets the similarity threshold:

1. Deduplicate documents with identical shingle sets into a single matrix row.
2. Compute column sums over a probe of each row (about a quarter of it) and prune rows with too little overlap.
3. Compute column sums over the remaining rows, drop columns that occur in only one row, and put each row's rarest
   columns first. Deduplicate rows that are now identical, such as pages generated from the same template.
4. Partition rows into blocks of bounded size. A row is sent to a tile (a pair of blocks) only if its prefix of
   rarest columns overlaps the other block's prefixes, so boilerplate does not generate candidate pairs.
5. Accumulate overlap counts per tile and discard pairs below their bound. A tile emits only a link count and
   one edge per row, so pairs are never materialized, even for a very large group of near-duplicates.

Pruning introduces no false negatives. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from reelstar.llm.batches import Ragged, small_batches, iter_text_slices
from reelstar.llm.columns import ROW_KEY, row_key, pack_row
from reelstar.llm.incidence import (
    JaccardBounds,
    distinct_rows,
    holders,
    is_first_occurrence,
    partial_column_sums,
    reduced_rows,
    screened_rows,
    compute_set_ids,
    shared_column_sums,
    compute_tile_links,
)
from reelstar.llm.shingles import (
    SHINGLE_WORDS,
    to_sorted_sets,
    shingle_hashes,
    word_hashes,
)
from reelstar.operators.components import connected_components
from reelstar.operators.joins import expanding_join, lookup
from reelstar.scratch import materialize, scratch_path, scratch_scope, write_and_read

MIN_SIMILARITY = 0.8
SUM_BLOCK_ENTRIES = 500_000
TILE_BLOCK_ROWS = 768
TILE_BLOCK_ENTRIES = 400_000

_MESSAGE_SCHEMA = (
    "block bigint, sender bigint, columns array<bigint>, sums array<bigint>"
)
_ROW_SCHEMA = (
    "set_id binary, copies bigint, size bigint, twin_id binary, twins_link boolean, "
    "anchor bigint, prefix array<bigint>, columns array<bigint>"
)


def jaccard_groups(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` (the number of linked rows) for each input row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each text is represented by its set of distinct
    shingles, or by its full word sequence if it is shorter than one shingle. Two rows are linked if their Jaccard
    similarity is at least `min_similarity`. `component_id` is the smallest id in the row's connected component.

    Null texts and texts with no words have an empty set, have no links and form singleton components. Long texts
    are never truncated. Duplicate rows are treated like any other duplicate text. Rows with a null id are linked
    normally, and a component containing only such rows has a null id. Empty input returns an empty result. Other
    columns are ignored.
    """
    members = _assign_components(docs, min_similarity, shingle_words)
    return members.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def deduplicate_by_jaccard(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep only the row with the smallest id in each `jaccard_groups` component, preserving all columns.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _assign_components(docs, min_similarity, shingle_words).where(
        "leader IS NOT NULL"
    )
    is_leader = expr("id_key = leader.id_key AND text_key = leader.text_key").alias(
        "leads"
    )
    duplicates = materialize(
        members.groupBy(*ROW_KEY, is_leader)
        .count()
        .where("NOT leads OR count > 1")
        .drop("count")
    )
    flagged = lookup(docs.select(*row_key(), pack_row()), duplicates, ROW_KEY, "left")
    deduplicated = flagged.where("leads IS NULL")
    if not duplicates.where("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("leads").dropDuplicates(list(ROW_KEY))
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, min_similarity: float, shingle_words: int
) -> DataFrame:
    """Return each row's keys and set `size`, plus the link count and component `leader` for linked rows."""
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "Expected a similarity in (0, 1] and shingles of a word or more"
        )
    bounds = JaccardBounds(Fraction(min_similarity).limit_denominator())
    keyed_docs = docs.select("doc_id", *row_key(), "text")
    members, candidate_ids = _filter_candidate_sets(keyed_docs, shingle_words, bounds)

    first = F.min(struct(*ROW_KEY, "doc_id")).alias("first")
    sets = materialize(
        members.where("size > 0")
        .groupBy("set_id", "size")
        .agg(count("*").alias("copies"), first)
    )
    candidates = materialize(
        sets.join(candidate_ids, "set_id").select(
            "first.id_key", "first.text_key", "copies", "size"
        )
    )
    matrix = _incidence_rows(
        lookup(keyed_docs, candidates.drop("size"), ROW_KEY).select("copies", "text"),
        shingle_words,
    )
    reduced = _with_column_sums(
        matrix,
        _sum_column(candidates, "size"),
        partial(reduced_rows, bounds=bounds),
        _ROW_SCHEMA,
    )
    with small_batches(docs.sparkSession):
        rows = materialize(reduced.withColumn("row_no", monotonically_increasing_id()))

    row_groups = materialize(
        rows.groupBy("twin_id").agg(
            F.min("row_no").alias("row_no"), F.sum("copies").alias("copies")
        )
    )
    edges = materialize(
        _multiply_tiles(
            lookup(rows.drop("copies"), row_groups.drop("twin_id"), ["row_no"]), bounds
        )
    )
    return lookup(
        members,
        _assign_group_leaders(sets, _label_linked_sets(rows, row_groups, edges)),
        ["set_id"],
        "left",
    )


def _filter_candidate_sets(
    keyed_docs: DataFrame, shingle_words: int, bounds: JaccardBounds
) -> tuple[DataFrame, DataFrame]:
    """Return each row's keys, `set_id` and `size`, and the sets that pass the probe filter. Frees the probe data."""
    spark = keyed_docs.sparkSession
    members_path = scratch_path(spark, "members")
    candidates_path = scratch_path(spark, "screened")
    with scratch_scope(spark), small_batches(spark):
        probed = materialize(_incidence_rows(keyed_docs, shingle_words, bounds.probe))
        probes = probed.drop("doc_id", *ROW_KEY)
        probe_filter = partial(screened_rows, bounds=bounds)
        candidates = _with_column_sums(
            probes, _sum_column(probed, "entries"), probe_filter, "set_id binary"
        )
        return write_and_read(
            probed.drop("columns", "entries"), members_path
        ), write_and_read(candidates, candidates_path)


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _incidence_rows(
    texts: DataFrame,
    shingle_words: int,
    prefix_length_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Replace `text` with its shingle set's `set_id`, `size` and first `prefix_length_fn(size)` shingles (`columns`).

    Only the first occurrence of a set in each batch carries its columns, so duplicates add little shuffle volume.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_ids, sizes, prefixes = [], [], []
            for _, text_slice in iter_text_slices(batch["text"]):
                sets = to_sorted_sets(
                    shingle_hashes(word_hashes(text_slice), shingle_words)
                )
                set_ids.append(compute_set_ids(sets))
                sizes.append(sets.lengths)
                prefixes.append(sets.heads(prefix_length_fn(sets.lengths)))
            set_ids = pa.concat_arrays(set_ids)
            columns = Ragged.stack(prefixes)
            columns = columns.heads(columns.lengths * is_first_occurrence(set_ids))
            passthrough = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            added = {
                "set_id": set_ids,
                "size": np.concatenate(sizes),
                "entries": columns.lengths,
            }
            yield pa.record_batch(passthrough | added | {"columns": columns.to_arrow()})

    added_schema = "set_id binary, size bigint, entries bigint, columns array<bigint>"
    return texts.mapInArrow(
        shingle_batches, f"{texts.drop('text').schema.toDDL()}, {added_schema}"
    )


def _with_column_sums(
    rows: DataFrame,
    entries: int,
    block_fn: Callable[[pa.Table, Ragged, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `block_fn` with each block's distinct rows, their columns, and the number of rows containing each column.

    Partial sums are shuffled from row blocks to column blocks, aggregated, and shuffled back. `entries` is the
    approximate number of matrix entries and is used to bound the size of both kinds of block.
    """
    n_blocks = entries // SUM_BLOCK_ENTRIES + 1
    blocked = rows.where("entries > 0").withColumn(
        "block", pmod(xxhash64("set_id"), lit(n_blocks))
    )

    def compute_partial_sums(block: pa.Table) -> pa.Table:
        return partial_column_sums(block, n_blocks)

    def process_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        block = distinct_rows(block)
        columns = Ragged.from_arrow(block["columns"])
        return block_fn(block, columns, holders(columns, block_totals))

    partial_sums = blocked.groupBy("block").applyInArrow(
        compute_partial_sums, _MESSAGE_SCHEMA
    )
    totals = partial_sums.groupBy("block").applyInArrow(
        shared_column_sums, _MESSAGE_SCHEMA
    )
    return (
        blocked.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _multiply_tiles(rows: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Run `compute_tile_links` on every tile that may contain a link. Each row pair is compared in at most one tile."""
    load_factor = greatest(
        count("*") / TILE_BLOCK_ROWS, F.sum("size") / TILE_BLOCK_ENTRIES
    )
    skewed_anchors = (
        rows.groupBy("anchor").agg(ceil(load_factor).alias("parts")).where("parts > 1")
    )
    salted_key = expr("xxhash64(anchor, pmod(xxhash64(set_id), parts))")
    blocked = lookup(rows, skewed_anchors, ["anchor"], "left").withColumn(
        "block", salted_key
    )

    prefixes = blocked.select(
        "block", "row_no", "size", explode("prefix").alias("shingle")
    )
    size_aggs = F.min("size").alias("low"), F.max("size").alias("high")
    postings = materialize(
        prefixes.groupBy("shingle", "block").agg(
            collect_list("row_no").alias("rows"), *size_aggs
        )
    )
    partners = postings.selectExpr(
        "shingle", "block AS partner", "low AS partner_low", "high AS partner_high"
    )
    num, denom = bounds.threshold.as_integer_ratio()
    size_filter = f"{num} * low <= {denom} * partner_high AND {num} * partner_low <= {denom} * high"
    matches = expanding_join(postings, partners, "shingle", count("*") ** 2).where(
        f"block != partner AND {size_filter}"
    )
    block_pairs = matches.groupBy("block", "partner").agg(
        expr("array_distinct(flatten(collect_list(rows))) AS rows")
    )
    row_partners = block_pairs.select(explode("rows").alias("row_no"), "partner")

    payload = blocked.select("row_no", "block", "copies", "size", "columns")
    replicated = payload.withColumn("partner", col("block")).unionByName(
        payload.join(row_partners, "row_no")
    )
    tiles = replicated.selectExpr(
        "*", "least(block, partner) AS block_a", "greatest(block, partner) AS block_b"
    )

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return compute_tile_links(tile, bounds)

    return tiles.groupBy("block_a", "block_b").applyInArrow(
        multiply_tile, "row_no bigint, root bigint, links bigint"
    )


def _label_linked_sets(
    rows: DataFrame, row_groups: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the `component` and per-document `n_links` of each set that may be linked to another set."""
    components = connected_components(
        edges.selectExpr("row_no AS node_a", "root AS node_b")
    )
    link_counts = edges.groupBy("row_no").agg(F.sum("links").alias("links"))
    linked_rows = link_counts.join(components.toDF("row_no", "component"), "row_no")
    group_labels = row_groups.join(linked_rows, "row_no", "left").selectExpr(
        "twin_id",
        "copies AS twins",
        "coalesce(links, 0) AS links",
        "coalesce(component, row_no) AS component",
    )
    set_labels = lookup(
        rows.select("set_id", "copies", "twin_id", "twins_link"),
        group_labels,
        ["twin_id"],
    )
    n_links = "IF(twins_link, twins, copies) - 1 + links AS n_links"
    return set_labels.where("twins_link OR links > 0").selectExpr(
        "set_id", "component", n_links
    )


def _assign_group_leaders(sets: DataFrame, linked_sets: DataFrame) -> DataFrame:
    """Return the component `leader` and per-document `n_links` of each set that has duplicates or links."""
    nodes = materialize(linked_sets.join(sets, "set_id"))
    with_leaders = lookup(
        nodes,
        nodes.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    unlinked_duplicates = sets.where("copies > 1").join(nodes, "set_id", "left_anti")
    return with_leaders.select("set_id", "leader", "n_links").unionByName(
        unlinked_duplicates.selectExpr(
            "set_id", "first AS leader", "copies - 1 AS n_links"
        )
    )
