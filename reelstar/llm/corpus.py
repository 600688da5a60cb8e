"""Corpus reader and settings for preparing training data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
MIX_BLOCK_DOCUMENTS = 4

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables stored at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents with `doc_id`, `text`, `lang`, `source` and any additional columns."""
        return self._table("documents")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (`item_id`, `text`) that must be excluded from the training data."""
        return self._table("benchmark")

    @property
    def labels(self) -> DataFrame:
        """`quality` labels (0 or 1) for a subset of the documents, keyed by `doc_id`."""
        return self._table("labels")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
