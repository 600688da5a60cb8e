"""Text statistics (counts and ratios) as Spark column expressions.

A word is a run of characters other than ASCII whitespace. Lines are split on line feeds, and blank
lines are ignored. Characters are Unicode code points.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelstar.llm.columns import bind

REPEAT_WINDOW = 5

# Common function words by language.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}


class _TextParts(NamedTuple):
    text: Column
    words: Column
    lines: Column


def _count_matching(items: Column, pattern: str) -> Column:
    return size(F.filter(items, lambda item: item.rlike(pattern)))


def _count_stop_words(parts: _TextParts) -> Column:
    stop_words = sorted(
        {word for words in STOP_WORDS.values() for word in words.split()}
    )
    return size(F.filter(parts.words, lambda word: lower(word).isin(stop_words)))


def _count_repeated_words(parts: _TextParts) -> Column:
    """Count the words covered by duplicate n-grams. Only n-grams with matching hashes are compared as strings."""
    words = parts.words

    def pack_hash_and_start(start: Column) -> Column:
        return (
            shiftleft(
                F.hash(
                    *(words[start + offset] for offset in range(REPEAT_WINDOW))
                ).cast("bigint"),
                32,
            )
            + start
        )

    def to_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        # Exclude each n-gram's overlap with the previous one. The first has no predecessor; `least` skips that null.
        increments = transform(
            sorted_starts,
            lambda start, i: least(
                start - get(sorted_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashed = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _filter_duplicate_items(hashed, lambda packed: shiftright(packed, 32))
    duplicates = _filter_duplicate_items(
        transform(candidates, to_ngram), lambda ngram: ngram["words"]
    )
    return when(
        size(words) > REPEAT_WINDOW,
        bind(sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Sorting the items must also order them by `key`."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return bind(sort_array(items), keep_duplicates)


COUNTS: dict[str, Callable[[_TextParts], Column]] = {
    "n_words": lambda parts: size(parts.words),
    "word_chars": lambda parts: length(array_join(parts.words, "")),
    "n_symbols": lambda parts: regexp_count(parts.text, lit("[#*$%&|<>]")),
    "n_dup_lines": lambda parts: size(parts.lines) - size(array_distinct(parts.lines)),
    "n_repeat_words": _count_repeated_words,
    "n_stop_words": _count_stop_words,
    "n_distinct_words": lambda parts: size(array_distinct(parts.words)),
    "n_capitals": lambda parts: regexp_count(parts.text, lit(r"\p{Lu}")),
    "n_digits": lambda parts: regexp_count(parts.text, lit("[0-9]")),
    "n_lines": lambda parts: size(parts.lines),
    "n_bullet_lines": lambda parts: _count_matching(parts.lines, r"\A\s*+[-*•]"),
    "n_ellipsis_lines": lambda parts: _count_matching(
        parts.lines, r"(?:\.\.\.|…)\s*+\z"
    ),
    "n_sentence_lines": lambda parts: _count_matching(parts.lines, r"""[.!?"]\s*+\z"""),
}

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "sentence_line_ratio": ("n_sentence_lines", "n_lines"),
}


def with_statistics(
    text: Column,
    names: Iterable[str],
    build_expr: Callable[[dict[str, Column]], Column],
) -> Column:
    """Compute the named `COUNTS` and `RATIOS` for `text` and apply `build_expr` to them.

    The text is split once, and each required count is computed once. Null text is treated as empty, and
    a ratio with a zero denominator is 0.
    """
    names = list(dict.fromkeys(names))
    if unknown := [name for name in names if name not in COUNTS and name not in RATIOS]:
        raise ValueError(
            f"Unknown statistics {unknown}; there are {[*COUNTS, *RATIOS]}"
        )
    required_counts = dict.fromkeys(
        count_name for name in names for count_name in RATIOS.get(name, [name])
    )
    text = coalesce(text, lit(""))
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_counts(split_text: Column) -> Column:
        parts = _TextParts(text, split_text["words"], split_text["lines"])
        return struct(
            *(
                COUNTS[name](parts).cast("bigint").alias(name)
                for name in required_counts
            )
        )

    def compute_statistic(counts: Column, name: str) -> Column:
        if name in COUNTS:
            return counts[name]
        numerator, denominator = RATIOS[name]
        return counts[numerator] / greatest(counts[denominator], lit(1))

    counts_struct = bind(
        struct(words.alias("words"), lines.alias("lines")), compute_counts
    )
    return bind(
        counts_struct,
        lambda counts: build_expr(
            {name: compute_statistic(counts, name) for name in names}
        ),
    )
