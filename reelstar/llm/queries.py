"""Named queries that run each corpus operator on a full corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from reelstar.llm import corpus
from reelstar.llm.corpus import Corpus
from reelstar.llm.decontamination import find_leaks
from reelstar.llm.jaccard_join import jaccard_groups
from reelstar.llm.language_id import fit_language_model, identify_languages
from reelstar.llm.line_dedup import remove_repeated_blocks
from reelstar.llm.mixing import compute_damped_weights, schedule_mix
from reelstar.llm.quality_classifier import fit_quality_model, score_quality
from reelstar.llm.quality_rules import evaluate_quality
from reelstar.llm.secret_scan import BASE_RULES, find_secrets
from reelstar.llm.token_counts import count_tokens
from reelstar.llm.token_files import token_checksums, write_token_files
from reelstar.scratch import output_path


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and check them against the prose quality rules."""
    return evaluate_quality(Corpus(spark, data_dir).documents)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = Corpus(spark, data_dir).documents
    held_out = _in_fold(1, of=3)
    predictions_df = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token shards ordered by id, then read each shard back to verify it."""
    output_dir = output_path(spark, "tokens", output)
    write_token_files(
        Corpus(spark, data_dir).documents,
        output_dir,
        corpus.TRAINING_TOKENIZER,
        corpus.EOS_TOKEN_ID,
    )
    return token_checksums(spark, output_dir)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    dataset = Corpus(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(dataset.documents, dataset.labels.where(~held_out))
    scored_df = score_quality(dataset.documents, model, corpus.MIN_QUALITY_SCORE)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a mix that downweights large sources."""
    docs = Corpus(spark, data_dir).documents
    return schedule_mix(docs, compute_damped_weights(docs), corpus.MIX_BLOCK_DOCUMENTS)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return remove_repeated_blocks(Corpus(spark, data_dir).documents)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain benchmark items, along with each matching item."""
    dataset = Corpus(spark, data_dir)
    return find_leaks(dataset.documents, dataset.benchmark)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, and its link count."""
    return jaccard_groups(Corpus(spark, data_dir).documents)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context window."""
    counts_df = count_tokens(
        Corpus(spark, data_dir).documents, corpus.COUNTING_TOKENIZER
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > corpus.CONTEXT_TOKENS)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the id's CRC32, so other tools can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
