"""Convert raw documents into token shards for training: `spark-submit corpus_pipeline.py <corpus> <output>`.

Each stage takes the session, the previous stage's output, and the corpus directory. Its result is materialized
as Parquet, so losing an executor recomputes at most part of one stage.

Every stage processes texts without truncation, accepts nulls in any column, and returns an empty DataFrame for
empty input. All but the last preserve the input columns, regardless of their names. In a full run, the first
stage removes null and empty texts, and the second removes duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelstar.llm.corpus import (
    EOS_TOKEN_ID,
    MIX_BLOCK_DOCUMENTS,
    TRAINING_TOKENIZER,
    Corpus,
)
from reelstar.llm.decontamination import drop_leaking_documents
from reelstar.llm.jaccard_join import deduplicate_by_jaccard
from reelstar.llm.mixing import compute_damped_weights, mix_sources
from reelstar.llm.quality_rules import filter_by_quality
from reelstar.llm.token_files import stored_order, token_checksums, write_token_files
from reelstar.scratch import OUTPUT_SETTING, materialize, output_path
from reelstar.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, very short, symbol-heavy or repetitive.

    Values exactly at a threshold pass. Rows are evaluated independently, so duplicates are all kept or all dropped.
    """
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Null ids sort last, ties are broken by text hash, and identical rows collapse to one.
    Texts with no words are always kept.
    """
    return deduplicate_by_jaccard(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark.

    At least 80% of an item must match. Texts with no words are kept, and duplicates are all kept or all dropped.
    """
    return drop_leaking_documents(docs, Corpus(spark, sf_dir).benchmark)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, including the null source, and downsample large ones to their weight.

    Scheduling ties go to the source that sorts first. Rows without text and duplicate rows count like any other.
    """
    return mix_sources(docs, compute_damped_weights(docs), MIX_BLOCK_DOCUMENTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's tokens in the order stored by the mix stage, and return their checksums.

    A null or empty text produces only the EOS token. Duplicate rows are written once per occurrence.
    """
    tokens_dir = output_path(spark, "tokens")
    write_token_files(
        docs, tokens_dir, TRAINING_TOKENIZER, EOS_TOKEN_ID, stored_order()
    )
    return token_checksums(spark, tokens_dir)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, writing shards to `tokens` under `spark.reelstar.outputDir`."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards for training."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the shards and the list of their documents"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many threads"
    )
    args = parser.parse_args()
    session = build_session(args.local_cores, {OUTPUT_SETTING: args.output})
    run(session, args.corpus).write.parquet(f"{args.output}/documents")
