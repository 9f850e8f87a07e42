"""Tests for secret detection and classification. All credentials in this file are fake."""

import re
from random import Random

from fixlake.llm.secret_scan import scan_secrets
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
HEX = "9f86d081884c7d659a2f"
OPAQUE = "zq7Lm2Xw9Rt4Yb8Nc3Vk6Hj5Gd"


def find_rule_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def listed(scanned_df, *fields):
    return scanned_df.selectExpr("doc_id", "inline(spans)").select("doc_id", *fields)


def test_spans_of_edge_case_and_long_rows_match_brute_force(spark):
    rng = Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += [
        "AKIA",
        "MADEUP0123456",
        "0",
        "0123456789abcde",
        "secret=",
        "xxxxxx",
        "token=x",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    texts += [
        "token=secret: abcdefghijklmnop",
        f"😀 {HEX}" * 5000,
        "é " * 10**6 + HEX,
        "a" * 10**5,
    ]
    rows = [
        *make_edge_case_rows(*texts),
        (None, HEX),
        (0, f"x {HEX}"),
        (0, f"x {HEX}"),
        (0, f"xx {HEX}"),
    ]
    rule_spans_expr = "transform(filter(spans, s -> s.kind != 'opaque'), s -> (s.kind, s.start, s.end))"
    scanned_df = scan_secrets(documents(spark, rows)).selectExpr(
        "doc_id", rule_spans_expr
    )
    assert sum(len(find_rule_spans(text)) > 1 for text in texts) > 50
    assert_same_rows(
        scanned_df, [(doc_id, find_rule_spans(text)) for doc_id, text in rows]
    )


def test_classification_depends_on_owner_count(spark):
    example_rows = [
        (n, HEX, None, owner) for n, owner in enumerate(["a", "a", "b", "b", None])
    ]
    live_rows = [(n, HEX[::-1], None, "a") for n in range(10, 16)]
    inert_rows = [
        (20, "password=your_password_123", None, "a"),
        (21, "4000111122223333", None, "a"),
    ]
    scanned_df = scan_secrets(
        documents(spark, [*example_rows, *live_rows, *inert_rows, live_rows[0]])
    )
    assert_same_rows(
        listed(scanned_df, "owners", "repositories", "verdict"),
        [(n, 3, 5, "example") for n in range(5)]
        + [(n, 1, 6, "live") for n in [*range(10, 16), 10]]
        + [(20, 1, 1, "inert"), (21, 1, 1, "inert")],
    )


def test_reports_opaque_string_only_if_live_and_not_matched_by_a_rule(spark):
    example_rows = [(n, OPAQUE[::-1], None, f"owner{n}") for n in range(10, 15)]
    texts = [
        f"é {OPAQUE}",
        f"token={OPAQUE}",
        f"ZZZZZ{HEX}",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    scanned_df = scan_secrets(documents(spark, [*enumerate(texts), *example_rows]))
    expected = [(0, "opaque", 2, 28), (1, "assign", 0, 32), (2, "hex", 5, 25)]
    assert_same_rows(listed(scanned_df, "kind", "start", "end"), expected)


def test_empty_input_returns_no_rows(spark):
    assert not scan_secrets(documents(spark, [])).collect()
