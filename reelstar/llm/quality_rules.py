"""Quality rules: thresholds on text statistics, compiled into a single Spark expression.

No shuffle or UDF is needed, and only the statistics referenced by the rules are computed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    col,
    lit,
    size,
    struct,
    when,
)

from reelstar.llm.columns import bind, expand_struct
from reelstar.llm.text_statistics import with_statistics

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Threshold:
    """A rule requiring `statistic` to be in [`low`, `high`] for texts with at least `from_words` words."""

    name: str
    statistic: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0

    def is_broken(self, statistics: dict[str, Column]) -> Column:
        return (statistics["n_words"] >= self.from_words) & ~statistics[
            self.statistic
        ].between(self.low, self.high)


# Always applied, in addition to the caller's thresholds.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", low=10),
    Threshold("repeated_phrases", "repeat_word_ratio", high=0.2),
)

# Ratios are unreliable at low word counts, so most rules skip very short texts.
PROSE_THRESHOLDS = (
    Threshold("odd_word_length", "mean_word_length", low=3, high=12, from_words=20),
    Threshold("many_symbols", "symbol_ratio", high=0.1),
    Threshold("few_stop_words", "stop_word_ratio", low=0.04, from_words=50),
    Threshold("repeated_lines", "dup_line_ratio", high=0.4),
    Threshold("mostly_bullets", "bullet_line_ratio", high=0.9, from_words=20),
    Threshold("cut_off_lines", "ellipsis_line_ratio", high=0.3, from_words=20),
)


def evaluate_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS
) -> DataFrame:
    """Return `doc_id`, the `BASE_COUNTS`, `base_failed`, `kept`, `failed_rules` and the ratios used for each row.

    Null text is treated as empty, so its counts are 0 and it fails `too_short`. Long texts are not truncated.
    Thresholds are inclusive. Rows are evaluated independently, so duplicate rows and null ids are
    preserved, and empty input produces an empty result. Other columns are ignored.
    """
    return docs.select(
        "doc_id", expand_struct(compile_quality_rules(col("text"), thresholds))
    )


def filter_by_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return docs.where(compile_quality_rules(col("text"), thresholds)["kept"])


def compile_quality_rules(text: Column, thresholds: Sequence[Threshold]) -> Column:
    """Compile the thresholds into a struct column holding the result fields of `evaluate_quality`."""
    rules = [*BASE_THRESHOLDS, *thresholds]

    def evaluate_rules(statistics: dict[str, Column]) -> Column:
        def build_result(failed_rules: Column) -> Column:
            return struct(
                *(statistics[name].alias(name) for name in BASE_COUNTS),
                arrays_overlap(
                    failed_rules, lit([rule.name for rule in BASE_THRESHOLDS])
                ).alias("base_failed"),
                (size(failed_rules) == 0).alias("kept"),
                failed_rules.alias("failed_rules"),
                *(
                    value.alias(name)
                    for name, value in statistics.items()
                    if name not in BASE_COUNTS
                ),
            )

        return bind(
            array_compact(
                array(*(when(r.is_broken(statistics), r.name) for r in rules))
            ),
            build_result,
        )

    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Every threshold needs a name of its own")
    return with_statistics(
        text, [*BASE_COUNTS, *(rule.statistic for rule in rules)], evaluate_rules
    )
