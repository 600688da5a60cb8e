import hashlib
import random
import re
from collections import Counter

import pytest

from reelstar.llm import queries
from reelstar.llm.corpus import Corpus
from reelstar.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
)
from reelstar.llm.trigram_index import PIECE_BYTES, build_trigram_index, with_candidates
from reelstar.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.support import assert_no_python_udfs, documents, make_edge_case_rows
from tests.support import sort_rows, collect_sorted_rows

# All credentials in this file are fake test values.
FAKE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 20,
    "google": "AIza" + "X" * 35,
    "jwt": ".".join(["eyJ" + "X" * 10] * 3),
    "url_password": "://user:made-up@",
}
FRAGMENTS = [
    "token",
    "Api_Key",
    "PASSWD",
    "=",
    ": ",
    '"',
    " ",
    "abc",
    "AKIA",
    "X" * 8,
    "0f" * 6,
    "😀",
    "İ",
    "\n",
]


def find_base_spans(text):
    patterns = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


def test_builds_expected_trigram_queries():
    assert build_trigram_query("Abcd.*xyz") == AllOf(frozenset({"abc", "bcd", "xyz"}))
    assert build_trigram_query("ab[cd]|(?:xyz)+") == AnyOf(
        frozenset({AnyOf(frozenset({"abc", "abd"})), "xyz"})
    )
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)?", "(abc)*x", "ébc", r"\p{L}abc", "[a[b]]cd", r"\Qabc\E"],
)
def test_pattern_without_guaranteed_trigram_falls_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_queries_have_no_false_negatives():
    rng = random.Random(0)

    def generate_pattern(depth):
        def generate_term():
            group = (
                f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"
                if depth
                else "(?:ab)"
            )
            quantifier = rng.choice([*[""] * 8, *"?+*", "{2}", "{1,4}"])
            return rng.choice([*"aabbC.", "[ab]", "[^a]", group]) + quantifier

        return "".join(generate_term() for _ in range(rng.randint(1, 5)))

    texts = ["".join(rng.choices("abC", k=7)) for _ in range(200)]
    for pattern in (generate_pattern(1) for _ in range(500)):
        query = build_trigram_query(pattern)
        assert all(
            matches_query(text, query) for text in texts if re.search(pattern, text)
        ), pattern


def test_base_spans_match_brute_force_on_edge_case_and_dense_rows(unbroadcast_spark):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (200 + n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(300)
    ]
    rows += [
        (None, "token=abcdef"),
        (102, "secret: 123456"),
        (-7, "token=token = abcdefg"),
    ]
    rows += [(600, "token=abcdef " * 5000)]
    rows += [
        (700 + shift, "." * (PIECE_BYTES - shift) + "AKIA" + "X" * 16)
        for shift in range(5)
    ]
    result_df = find_secrets(documents(unbroadcast_spark, rows), BASE_RULES)
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, find_base_spans(text)) for doc_id, text in rows
    )


def test_detects_each_secret_format_with_and_without_prebuilt_index(spark):
    docs_df = documents(
        spark, enumerate(f"é {secret} x" for secret in FAKE_SECRETS.values())
    )
    expected = [
        (n, [(kind, 2, 2 + len(secret))])
        for n, (kind, secret) in enumerate(FAKE_SECRETS.items())
    ]
    assert list(FAKE_SECRETS) == [rule.kind for rule in FORMAT_RULES]
    assert (
        collect_sorted_rows(find_secrets(docs_df))
        == collect_sorted_rows(
            find_secrets(docs_df, index=build_trigram_index(docs_df))
        )
        == expected
    )


def test_only_documents_with_all_trigrams_are_candidates(spark):
    docs_df = documents(spark, [(0, "abcd"), (63, "BCD abc"), (64, "abc"), (65, None)])
    flagged_df = with_candidates(
        docs_df, [build_trigram_query("abcd"), MATCH_ALL]
    ).drop("text")
    assert collect_sorted_rows(flagged_df) == [
        (0, [True, True]),
        (63, [True, True]),
        (64, [False, True]),
        (65, [False, True]),
    ]


def test_handles_rules_without_trigrams_and_empty_input(spark):
    result_df = find_secrets(
        documents(spark, [(1, "a 1234")]), [SecretRule("pin", r"\d{4}")]
    )
    assert collect_sorted_rows(result_df) == [(1, [("pin", 2, 6)])]
    assert find_secrets(documents(spark, [])).count() == 0


def test_secret_scan_query_matches_brute_force_without_python_udfs(spark, medium_data):
    def build_expected_row(doc_id, text):
        spans = find_base_spans(text)
        kind_counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result_df = queries.secret_scan(spark, medium_data)
    docs_df = Corpus(spark, medium_data).documents
    assert_no_python_udfs(result_df)
    assert collect_sorted_rows(result_df.drop("spans")) == [
        build_expected_row(*row)
        for row in collect_sorted_rows(docs_df.select("doc_id", "text"))
    ]
