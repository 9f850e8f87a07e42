"""Tests for line deduplication against a brute-force reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from fixlake.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from fixlake.runtime import bounds
from tests.comparing import assert_same_rows
from tests.llm.made_up import CONFLICTING_COLUMNS, documents, make_edge_case_rows


def brute_force_line_dedup(rows, min_documents, min_length):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    frequent_keys = [
        key for key, ids in doc_ids_by_line.items() if len(ids) >= min_documents
    ]
    keys_to_drop = {key for key in frequent_keys if len(key) >= min_length}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if normalize(line) not in keys_to_drop]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


@pytest.mark.parametrize(("min_length", "broadcast_limit"), [(1, 2**28), (2, -1)])
def test_edge_case_and_long_rows_match_brute_force(
    spark, monkeypatch, min_length, broadcast_limit
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = Random(1)
    line_pool = ["Home", " HOME\t\r", "home ", "é", "É", "éA", "éa ", "", " ", "one"]
    line_pool += [f"rare {n}" for n in range(60)]
    texts = ["\n".join(["menu", *rng.choices(line_pool, k=n % 9)]) for n in range(60)]
    duplicate_positions = {0, 63, 64, 127, 640, 99_935, 99_999}
    texts += [
        "\n".join(
            "Menu" if n in duplicate_positions else f"{n}" for n in range(100_000)
        ),
        "own\n" * 200,
    ]
    rows = [
        *make_edge_case_rows(*texts),
        (None, "x\nmenu"),
        (20, "x\ny\nmenu"),
        (20, "x\ny\nmenu"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, 4, min_length))
    assert_same_rows(deduped_df, brute_force_line_dedup(rows, 4, min_length))


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    lines = [str(n) for n in range(300)]
    lines[1] = lines[255] = "shared"
    docs_df = documents(spark, [(1, "\n".join(lines)), (2, "shared"), (3, "alone")])
    bitmaps_df = build_keep_bitmaps(docs_df, min_documents=2).select("doc_id", "keep")
    assert_same_rows(bitmaps_df, [(1, [(0, ~2), (3, 2**63 - 1)]), (2, [(0, ~1)])])


def test_keep_first_preserves_first_occurrence_and_other_columns(spark):
    docs_df = documents(
        spark, [(2, "a\nb", "en"), (1, "c\nA\na", None, "web"), (3, None)]
    )
    deduped_df = drop_repeated_lines(docs_df, min_documents=2, keep_first=True)
    expected = [(2, "b", "en", None), (1, "c\nA", None, "web"), (3, None, None, None)]
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df, [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert not drop_repeated_lines(documents(spark, [])).collect()
