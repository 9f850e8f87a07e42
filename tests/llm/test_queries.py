"""Tests for the corpus queries and pipeline on sample and synthetic corpora."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fixlake.llm import byte_bpe, queries, queries_sql
from fixlake.llm.__main__ import main
from fixlake.llm.piece_models import resolve_tokenizer_path
from fixlake.runtime.bounds import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.made_up import TextGenerator, documents, make_edge_case_rows
from tests.llm.test_secret_scan import find_rule_spans
from tests.llm.test_tokens import load_reference_encoder


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(spark, output_dir, rows, trusted_ids):
    schema = "doc_id long, quality int, toxic int"
    labels_df = create_local_df(spark, [(n, 1, None) for n in trusted_ids], schema)
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.repeated_lines, queries_sql.REPEATED_LINES, id="lines"),
        pytest.param(
            queries.text_duplicates, queries_sql.TEXT_DUPLICATES, id="duplicates"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        actual = query(spark, sample_dir)
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def test_quality_predictions_agree_with_labels(spark, sample_dir):
    labels = column(sample_dir, "labels", "quality")
    predictions = queries.quality_verdicts(spark, sample_dir).collect()
    confusion = Counter((labels.get(row.doc_id), row.kept) for row in predictions)
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    languages = column(sample_dir, "documents", "lang")
    rows = queries.language_predictions(spark, sample_dir).collect()
    held_out = {n: zlib.crc32(str(n).encode()) % 4 == 2 for n in languages}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_recall_of_embedding_neighbours(spark, sample_dir):
    embeddings_by_id = column(sample_dir, "embeddings", "embedding")
    vectors = np.array([embeddings_by_id[n] for n in range(len(embeddings_by_id))])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (q, n) for q in range(0, len(vectors), 20) for n in np.argsort(-scores[q])[:20]
    }
    actual = (
        queries.embedding_neighbours(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_token_and_secret_digests_match_reference(spark, sample_dir):
    texts = column(sample_dir, "documents", "text")
    encode = load_reference_encoder(resolve_tokenizer_path(queries.BYTE_RANKS))

    def summarize_tokens(text):
        return len(encode(text)), sha256(",".join(map(str, encode(text)))), sha256(text)

    def summarize_secrets(text):
        kind_counts = Counter(kind for kind, *_ in find_rule_spans(text))
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_rule_spans(text)
        )
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(serialized_spans),
        )

    secrets_df = queries.secret_spans(spark, sample_dir)
    assert_same_rows(
        secrets_df.select(secrets_df.columns[:5]),
        [(n, *summarize_secrets(t)) for n, t in texts.items()],
    )
    round_trip_df = queries.byte_bpe_round_trip(spark, sample_dir)
    assert_same_rows(
        round_trip_df, [(n, *summarize_tokens(text)) for n, text in texts.items()]
    )


def test_flags_only_documents_above_token_limit(spark, tmp_path):
    rows = [(n, " ".join(["a"] * n)) for n in (4096, 4097)]
    counts_df = queries.token_counts(spark, write_corpus(spark, tmp_path, rows, []))
    assert_same_rows(counts_df, [(4096, 8191, 4096, False), (4097, 8193, 4097, True)])


def test_cli_writes_source_mix(spark, tmp_path):
    rows = [(1, "a b c d", None, "first"), (2, "a b c d", None, "second")]
    main(["source_mix", write_corpus(spark, tmp_path, rows, []), f"{tmp_path}/mix"])
    expected = [(1, 4, 4, 8.0, 8, "first", 2), (2, 4, 4, 4.0, 4, "second", 1)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/mix"), expected)


def test_pipeline_applies_every_stage(spark, tmp_path):
    generator = TextGenerator()
    texts = {n: generator.text(12) for n in range(100, 300)}
    footer = generator.text(1)
    sources = {n: "ab"[n % 2] for n in texts}
    rows = [
        (n, f"{t}\n{footer}" if n % 3 else t, "ka", sources[n])
        for n, t in texts.items()
    ]
    rows += [
        (400, "BUY!! NOW!! " * 50, "ka", "a"),
        (401, f"{texts[100]} {footer}", "ka", "a"),
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows + make_edge_case_rows(), texts)
    )
    vocabulary = byte_bpe.read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS))
    decoded_rows = byte_bpe.decode(
        encoded_df.filter("doc_id >= 100"), vocabulary
    ).collect()
    copies = Counter(row.doc_id for row in decoded_rows)
    assert all(row.decoded.decode() == texts[row.doc_id] for row in decoded_rows)
    assert {copies[n] for n in texts if sources[n] == "a"} == {2}
    assert 80 < sum(copies[n] for n in texts if sources[n] == "b") < 120


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert not corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [])
    ).collect()
