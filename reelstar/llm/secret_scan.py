"""Scan texts for credentials using a trigram index and DataFrame operations.

Each rule's pattern is compiled into a Boolean trigram query. The index returns candidate documents, and
the pattern runs only on those. A rule with no required trigram falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    concat,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelstar.llm.columns import bind, expand_struct, text_or_empty
from reelstar.llm.trigram_index import with_candidates
from reelstar.llm.trigram_queries import build_trigram_query

_SPANS_TYPE = "array<struct<start: bigint, rule: int, end: bigint, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost non-overlapping matches of a Java regex. `pattern` must not match an empty string.

    A match whose capture `group` is shorter than `min_chars` characters is dropped, and its text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The published formats of common credentials.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id` and `spans` for each input row. Each span holds the `kind`, `start` and `end` of a full match.

    Offsets are zero-based, in code points, and `end` is exclusive. Spans are sorted by start, then by
    rule order. `index` may be a precomputed `build_trigram_index` result for the same documents.

    Null or empty text has no spans, and long texts are not truncated. Duplicate rows and null ids are
    preserved, and empty input produces an empty result. Other columns are ignored.
    """
    flagged_df = with_candidates(
        docs, [build_trigram_query(rule.pattern) for rule in rules], index
    )
    text = text_or_empty()
    empty_spans = array().cast(_SPANS_TYPE)
    spans_by_rule = [
        when(
            col("candidate")[i] & text.rlike(rule.pattern),
            _find_match_spans(text, rule, i),
        ).otherwise(empty_spans)
        for i, rule in enumerate(rules)
    ]

    def select_output_fields(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    spans = transform(
        sort_array(concat(empty_spans, *spans_by_rule)), select_output_fields
    )
    return flagged_df.select("doc_id", expand_struct(struct(spans.alias("spans"))))


def _find_match_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return a rule's match spans. Spark does not expose offsets, so they are summed from match and gap lengths."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda s: F.length(s).cast("bigint"))

    def build_spans(lengths: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span = struct(
                end - lengths["matches"][index], lit(rule_idx), end, lit(rule.kind)
            )
            return when(lengths["groups"][index] >= rule.min_chars, span)

        offset_deltas = transform(
            lengths["matches"], lambda length, index: lengths["gaps"][index] + length
        )
        return array_compact(transform(_prefix_sums(offset_deltas), build_span)).cast(
            _SPANS_TYPE
        )

    segments = {
        "gaps": split(text, rule.pattern),
        "matches": regexp_extract_all(text, lit(rule.pattern), 0),
        "groups": regexp_extract_all(text, lit(rule.pattern), rule.group),
    }
    return bind(
        struct(*(get_lengths(value).alias(name) for name, value in segments.items())),
        build_spans,
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array by recursive doubling, as appending would take quadratic time."""

    def add_shifted(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda total, index: total + coalesce(get(acc, index - stride), lit(0))
        )

    def scan(terms: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(terms)).cast("int")), terms, add_shifted
        )

    return bind(values, scan)
