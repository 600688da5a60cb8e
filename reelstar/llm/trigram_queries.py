"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

Trigrams are lowercase ASCII. A query may produce false positives but never false negatives: unsupported
regex syntax adds no constraints.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_ALTERNATIVES = 16
MAX_CLASS_SIZE = 6

# Syntax that Python accepts but interprets differently from the Java regex engine used by Spark.
_INCOMPATIBLE_SYNTAX = re.compile(r"\\[v0]|\\\d\d|&&|\[(?:\\.|[^\]\\])*\[|\(\?[a-z-]*x")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches `pattern`. Return `MATCH_ALL` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        parsed = syntax.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return MATCH_ALL
    return _sequence_to_query(parsed)


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _sequence_to_query(sequence: Iterable[tuple]) -> Query:
    """Build a query from the strings each run of nodes can match, starting a new run when there are too many."""
    clauses, run_matches = [], {""}
    for opcode, value in sequence:
        node_matches = _enumerate_matches([(opcode, value)])
        extended_matches = _concat_alternatives(run_matches, node_matches)
        if extended_matches is None:
            clauses += [
                _strings_to_query(run_matches),
                MATCH_ALL if node_matches else _node_to_query(opcode, value),
            ]
        run_matches = extended_matches or node_matches or {""}
    return _all_of([*clauses, _strings_to_query(run_matches)])


def _node_to_query(opcode: int, value: tuple) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _sequence_to_query(value[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_to_query, value[1]))
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
        and value[0] > 0
    ):
        return _sequence_to_query(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _enumerate_matches(sequence: Iterable[tuple]) -> set[str] | None:
    """Return all strings the sequence can match, or None if there are too many or they cannot be determined."""
    matches = {""}
    for opcode, value in sequence:
        if opcode is syntax.LITERAL:
            node_matches = _expand_character_class([(opcode, value)])
        elif opcode is syntax.IN:
            node_matches = _expand_character_class(value)
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            node_matches = {""}
        elif opcode is syntax.SUBPATTERN:
            node_matches = _enumerate_matches(value[-1])
        elif opcode is syntax.BRANCH:
            node_matches = _union_alternatives(map(_enumerate_matches, value[1]))
        elif (
            opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
            and value[1] <= 3
        ):
            node_matches = _union_alternatives(
                _enumerate_matches(list(value[2]) * n)
                for n in range(value[0], value[1] + 1)
            )
        else:
            node_matches = None
        matches = _concat_alternatives(matches, node_matches)
    return matches


def _expand_character_class(members: list[tuple]) -> set[str] | None:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return None
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if any(last > 127 for _, last in ranges):
        return None
    characters = {
        chr(code_point).lower()
        for first, last in ranges
        for code_point in range(first, last + 1)
    }
    return characters if len(characters) <= MAX_CLASS_SIZE else None


def _concat_alternatives(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > MAX_ALTERNATIVES
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_alternatives(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return None if None in alternatives else set().union(*alternatives)


def _strings_to_query(strings: set[str]) -> Query:
    minimal_strings = [
        text
        for text in strings
        if not any(other != text and other in text for other in strings)
    ]
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in minimal_strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    clauses = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    )
    return next(iter(clauses)) if len(clauses) == 1 else AllOf(clauses)


def _any_of(queries: Iterable[Query]) -> Query:
    clauses = frozenset(queries)
    if MATCH_ALL in clauses:
        return MATCH_ALL
    return next(iter(clauses)) if len(clauses) == 1 else AnyOf(clauses)
