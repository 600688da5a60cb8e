"""Language identification using averaged subword embeddings, with calibrated confidence scores.

The model is trained on a bounded sample. Its size (4 MB by default) is independent of the corpus, so
it is broadcast and inference runs in a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from reelstar.llm.batches import Ragged, cache_per_worker
from reelstar.llm.sampling import sample_training_examples
from reelstar.llm.subword_model import SubwordModel, SubwordHasher, fit_subword_model
from reelstar.operators.tables import create_literal_df

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000
MAX_LANGUAGES = 2_000
STEPS_PER_LANGUAGE = 300


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: SubwordModel


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    precision: float = 0.98,
    dimensions: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on a class-balanced sample of at most `max_examples` rows.

    20% of the sample is held out to calibrate confidence scores and choose the threshold that achieves the
    target `precision`. Rows with a null language or no letters are skipped, and duplicates count once.
    If no rows remain, the returned model has no languages.
    """
    spark = docs.sparkSession
    labelled = docs.select("text", col("lang").cast("string").alias("label")).where(
        "label IS NOT NULL"
    )
    label_counts = labelled.groupBy("label").count().take(MAX_LANGUAGES + 1)
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so they are hardly languages"
        )
    fractions = [
        (label, max_examples / len(label_counts) / n_rows)
        for label, n_rows in label_counts
    ]
    examples = labelled.join(
        broadcast(create_literal_df(spark, fractions, "label string, chance double")),
        "label",
    )
    get_hasher = cache_per_worker(spark, SubwordHasher)

    @arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_hasher().example(text.as_py()) for text in texts], pa.binary()
        )

    sample = sample_training_examples(
        examples.where(col("text").rlike(r"\p{L}")), featurize("text"), max_examples
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    features = sample["features"].to_pylist()
    buckets = Ragged(
        np.frombuffer(b"".join(features), np.uint16),
        np.array([len(row) // 2 for row in features]),
    )
    weights = fit_subword_model(
        buckets,
        labels,
        dimensions,
        STEPS_PER_LANGUAGE * len(languages),
        precision,
        seed,
    )
    return LanguageModel(tuple(languages), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, most likely language (`lang_pred`), its probability (`score`) and `rejected` flag.

    Null texts and texts with no letters are labelled `und`, scored 0 and rejected, as are all texts if the
    model has no languages. Long texts are never truncated. Ties are broken by language sort order.
    Duplicate rows and null ids are preserved, and empty input returns an empty result.
    Other columns are ignored.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    get_hasher = cache_per_worker(docs.sparkSession, SubwordHasher)
    get_model = cache_per_worker(docs.sparkSession, SubwordModel, *model.weights)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        embeddings = get_model().embeddings
        mean_embeddings = np.zeros((len(texts), embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for i, value in enumerate(texts):
            text = value.as_py() or ""
            if len(labels) > 1 and any(map(str.isalpha, text)):
                mean_embeddings[i], counts[i] = get_hasher().average(text, embeddings)
        probabilities = get_model().probabilities(mean_embeddings, counts)
        predictions = pa.array(
            labels[np.where(counts > 0, probabilities.argmax(axis=1), -1)], pa.string()
        )
        scores = np.where(counts > 0, probabilities.max(axis=1), 0.0)
        rejected = scores < get_model().threshold
        return pa.StructArray.from_arrays(
            [predictions, scores, rejected], ["lang_pred", "score", "rejected"]
        )

    return docs.select("doc_id", predict("text").alias("prediction")).select(
        "doc_id", "prediction.*"
    )
