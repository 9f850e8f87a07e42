"""Tests for token counting, encoding and decoding against SentencePiece and tiktoken."""

import base64
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from fixlake.llm import byte_bpe, token_counts
from fixlake.llm.piece_models import read_model, serialise_model, resolve_tokenizer_path
from fixlake.llm.queries import BYTE_RANKS, PIECE_MODEL
from fixlake.runtime.bounds import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.made_up import TextGenerator, documents, make_edge_case_rows

LONG_TEXTS = [
    "a" * 100_001,
    " " * 20_000 + "x",
    "".join(Random(1).choices("etaoinsh", k=50_000)),
    TextGenerator().text(40) * 1500,
]
TEXTS = strategies.lists(
    strategies.text(" ▁aeinrst\n\r'=-0é語")
    | strategies.text(strategies.characters(codec="utf-8")),
    max_size=6,
)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def merges():
    return token_counts.MergeTable(read_model(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS))


def load_reference_encoder(path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_bpe.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def write_ranks(path, tokens):
    path.write_text(
        "".join(f"{base64.b64encode(t).decode()} {n}\n" for n, t in enumerate(tokens))
    )
    return path


def test_counts_match_sentencepiece_for_edge_case_and_long_rows(spark, pieces):
    rows = make_edge_case_rows(*LONG_TEXTS)
    counts_df = token_counts.count_tokens(
        documents(spark, rows), resolve_tokenizer_path(PIECE_MODEL)
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(
        counts_df, [(n, len(t.encode()), len(pieces.encode(t))) for n, t in texts]
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_counts_match_sentencepiece_for_arbitrary_texts(pieces, merges, texts):
    counts = token_counts.count_tokens_in_texts(merges, pa.array(texts, pa.string()))
    assert counts.tolist() == [len(pieces.encode(text)) for text in texts]


def test_vectorized_and_heap_merge_counts_match(merges):
    rng = Random(2)
    words = [
        "".join(rng.choices(" aaeenst", k=rng.randrange(1, 60))) for _ in range(300)
    ]
    sequences = [
        merges.of_character[[*map(ord, word)]].astype(np.int64) for word in words
    ]
    lengths = np.array([*map(len, words)])
    vectorized_counts = token_counts.count_merged_vectorized(
        merges, np.concatenate(sequences), lengths
    )
    assert vectorized_counts.tolist() == [
        token_counts.count_merged_with_heap(merges, seq) for seq in sequences
    ]


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "bare.model").write_bytes(serialise_model([("a", 0.0)]))
    with pytest.raises(ValueError, match="no byte fallback"):
        read_model(tmp_path / "bare.model")


def test_round_trip_of_edge_case_and_long_rows(spark, vocabulary):
    rows = make_edge_case_rows(*LONG_TEXTS)
    encode = load_reference_encoder(resolve_tokenizer_path(BYTE_RANKS))
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(byte_bpe.encode_and_decode(docs_df, vocabulary), expected)
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs_df, vocabulary), vocabulary)
    assert_same_rows(decoded_df, [(doc_id, data) for doc_id, _, data in expected])


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_50k.tiktoken"])
def test_ids_match_tiktoken_for_common_characters_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_CHARACTERS", 5000)
    code_points = [
        *range(0x3100),
        *range(0x1F300, 0x1F700),
        *range(0xE000, 0x34000, 23),
    ]
    texts = [f"a{c}1 {c}{c} . {c}'s" for c in map(chr, code_points)]
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(resolve_tokenizer_path(name)))
    ids = encoder.encode(pa.array(texts)).to_pylist()
    assert (
        ids == [*map(load_reference_encoder(resolve_tokenizer_path(name)), texts)]
        and len(encoder) <= 5001
    )


def test_batch_chunking_preserves_token_ids(vocabulary):
    rng = Random(3)
    encode = load_reference_encoder(resolve_tokenizer_path(BYTE_RANKS))
    alphabet = "    \n\n\t\r\v\x1c\x85\xa0\u1680\u2003\u3000''stre10.-é語の—\x00"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(20_000)]
    encoder = byte_bpe.Encoder(vocabulary)
    for start, size in [(0, 20_000), (77, 100), (5, 0)]:
        ids = encoder.encode(pa.array(texts).slice(start, size))
        assert ids.to_pylist() == [*map(encode, texts[start : start + size])]
    for batch in ([""], ["", ""], [" "], ["", "\n\n", "a"]):
        assert encoder.encode(pa.array(batch)).to_pylist() == [*map(encode, batch)]


def test_custom_split_pattern_is_applied_to_whole_texts(tmp_path):
    path = write_ranks(tmp_path / "ranks", [*(bytes([n]) for n in range(256)), b"a "])
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(path, r"\S+ ?|\s"))
    assert encoder.encode(pa.array(["a a", ""])).to_pylist() == [[256, 97], []]


def test_token_unreachable_by_merges_is_used_on_exact_match(tmp_path):
    path = write_ranks(
        tmp_path / "ranks", [*(bytes([n]) for n in range(256)), b"ab", b"xyz"]
    )
    ids = byte_bpe.Encoder(byte_bpe.read_ranks(path)).encode(pa.array(["xyz,abxyz"]))
    assert ids.to_pylist() == [load_reference_encoder(path)("xyz,abxyz")]
    assert ids.to_pylist() == [[257, 44, 256, 120, 121, 122]]


def test_ranks_must_cover_every_byte(tmp_path):
    with pytest.raises(ValueError, match="lacks a token"):
        byte_bpe.read_ranks(write_ranks(tmp_path / "ranks", [b"a", b"b"]))


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(1, None), (2, [64, None]), (3, [-1]), (4, [50256]), (5, []), (6, [64, 65])]
    decoded_df = byte_bpe.decode(
        create_local_df(spark, rows, "doc_id long, ids array<long>"), vocabulary
    )
    assert_same_rows(
        decoded_df, [(1, None), (2, None), (3, None), (4, None), (5, b""), (6, b"ab")]
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = documents(spark, [])
    assert not token_counts.count_tokens(
        empty_df, resolve_tokenizer_path(PIECE_MODEL)
    ).collect()
    assert not byte_bpe.encode_and_decode(empty_df, vocabulary).collect()
