"""A quality classifier built from a small set of weighted rules over text statistics.

The model is fitted on a bounded sample and compiled into a single Spark expression, so scoring a corpus
requires no shuffle or Python UDF.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    exp,
    lit,
    struct,
    when,
)

from reelstar.llm.columns import expand_struct
from reelstar.llm.rule_ensemble import DecisionPath, fit_rule_ensemble
from reelstar.llm.sampling import sample_training_examples, uniform
from reelstar.llm.text_statistics import RATIOS, with_statistics

STATISTICS = ("n_words", "n_lines", *RATIOS)
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityModel:
    """A logistic model whose log-odds of high quality are the `intercept` plus the weights of the matching `rules`."""

    statistics: tuple[str, ...]
    intercept: float
    rules: dict[DecisionPath, float]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Only the statistics used by the rules are computed."""

        def compute_logit(values: dict[str, Column]) -> Column:
            def matches_rule(path: DecisionPath) -> Column:
                return reduce(
                    and_,
                    (
                        (values[self.statistics[c.feature]] > c.threshold) == c.above
                        for c in path
                    ),
                )

            terms = array(
                *(
                    when(matches_rule(path), weight).otherwise(0.0)
                    for path, weight in self.rules.items()
                )
            )
            return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)

        used_stats = [
            self.statistics[condition.feature]
            for path in self.rules
            for condition in path
        ]
        return 1 / (
            1
            + exp(
                -(
                    with_statistics(text, used_stats, compute_logit)
                    if used_stats
                    else lit(self.intercept)
                )
            )
        )

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{self.statistics[c.feature]} {'>' if c.above else '<='} {c.threshold:.4g}"
                for c in path
            )
            for path, weight in sorted(
                self.rules.items(), key=lambda rule: -abs(rule[1])
            )
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    statistics: Sequence[str] = STATISTICS,
    trees: int = 30,
    depth: int = 3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on at most `max_examples` documents, using `quality` (0 or 1) from `labels` as the target.

    Labels that are null, have a null id or match no document are skipped. Duplicate texts count once per label,
    and null text is treated as empty. With no labels every score is 0.5; with a single class it is the
    smoothed class prior. Other columns in either DataFrame are ignored.
    """
    valid_df = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    fraction = max_examples / max(valid_df.count(), 1)
    sampled_df = (
        valid_df.where(uniform("doc_id") < fraction)
        .distinct()
        .orderBy(uniform("doc_id"), "label")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .withColumn("chance", lit(1.0))
    )
    vector = with_statistics(
        col("text"),
        statistics,
        lambda values: array(*(values[name] for name in statistics)),
    )
    sample = sample_training_examples(
        examples, vector.cast("array<double>"), max_examples
    )
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(len(sample), len(statistics))
    )
    ensemble = fit_rule_ensemble(
        features, sample["label"].to_numpy().astype(np.float64), trees, depth, seed
    )
    return QualityModel(tuple(statistics), *ensemble)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each input row, returning `doc_id`, `score` and `predicted` (1 if the score is at least `threshold`).

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and null ids are
    preserved, and empty input produces an empty result. Other columns are ignored.
    """
    scored_df = docs.select(
        "doc_id", expand_struct(struct(model.score(col("text")).alias("score")))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
