"""Byte-level BPE tokenization using a sentencepiece model built from a token ranks file.

Each byte is mapped to a unique character, and each token becomes a piece made of those characters,
scored by its negative rank. Merging by highest score is then equivalent to merging by lowest rank.

Pre-tokenization uses the ``tokenizers`` regex engine, which classifies letters, digits and
whitespace the same way as tiktoken. Engines built on other Unicode versions split differently.
"""

import base64
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fixlake.llm import arrays
from fixlake.llm.batches import TextFunction, map_texts
from fixlake.llm.piece_models import serialise_model
from fixlake.llm.sharing import share

# Standard byte-level pre-tokenization: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REMEMBERED_CHARACTERS = 2_000_000

_ONE_WORD = r"^ ?\pL+$"
_PRE_TOKENS_PER_CALL = 32

# Byte b maps to the character U+0100 + b. None of these are special to sentencepiece.
_FIRST_CHARACTER = 0x100
_TO_CHARACTERS = {byte: _FIRST_CHARACTER + byte for byte in range(256)}

# ASCII byte classes, and the leading bytes of all UTF-8 whitespace characters.
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()
_SIGNS = string.punctuation.encode()
_WHITE_SPACE = string.whitespace.encode()
_OPENING_WHITE_SPACE = _WHITE_SPACE + b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """A serialised sentencepiece model (token ids equal ranks) and its pre-tokenization regex."""

    model: bytes
    pattern: str


def read_ranks(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens.keys() != set(range(len(tokens))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    if len({token for token in tokens.values() if len(token) == 1}) < 256:
        raise ValueError(f"{path} lacks a token for some byte")
    pieces = ((_as_piece(tokens[rank]), -float(rank)) for rank in range(len(tokens)))
    return Vocabulary(serialise_model(pieces), pattern)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without special tokens or a shuffle.

    Null text is treated as empty and produces no ids. Texts are never truncated, and rows with a
    null or duplicate ``doc_id`` are encoded like any other row.
    """
    shared_vocab = share(documents.sparkSession, vocabulary)

    def make_batch_fn() -> TextFunction:
        encoder = Encoder(shared_vocab.value)
        return lambda texts: [encoder.encode(texts)]

    return map_texts(documents, make_batch_fn, "ids array<int>")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ``ids`` to bytes, returning ``doc_id`` and ``decoded``.

    ``decoded`` is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    shared_vocab = share(encoded_df.sparkSession, vocabulary)
    ids_df = encoded_df.select("doc_id", col("ids").cast("array<int>"))
    schema = StructType([ids_df.schema["doc_id"]]).add("decoded", BinaryType())

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared_vocab.value)
        for batch in batches:
            yield pa.record_batch(
                [batch["doc_id"], decoder.decode(batch["ids"])], schema.names
            )

    return ids_df.mapInArrow(decode_batches, schema)


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the output columns of :func:`encode` and :func:`decode` in a single Python pass."""
    shared_vocab = share(documents.sparkSession, vocabulary)

    def make_batch_fn() -> TextFunction:
        encoder = Encoder(shared_vocab.value)
        decoder = Decoder(shared_vocab.value)
        return lambda texts: [ids := encoder.encode(texts), decoder.decode(ids)]

    return map_texts(documents, make_batch_fn, "ids array<int>, decoded binary")


class Encoder:
    """Encodes batches of texts, deduplicating word-sized segments so each is encoded only once.

    Token ids for the earliest segments are cached, up to a size limit. Frequent words tend to
    appear early, so they end up in the cache.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._model = SentencePieceProcessor(model_proto=vocabulary.model)
        self._tokens = _token_bytes(self._model)
        self._splitter = Split(Regex(vocabulary.pattern), "removed", invert=True)
        self._usual_pattern = vocabulary.pattern == SPLIT_PATTERN
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __len__(self) -> int:
        return len(self._known)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if not self._usual_pattern:
            return self._encode_each(texts, np.zeros(len(texts), bool))
        segments, counts = _split_segments(texts)
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        uncached = dict_array.dictionary[len(self) :]
        indices = dict_array.indices[len(self) :]
        is_word = np.asarray(pc.match_substring_regex(uncached, _ONE_WORD))
        ids = pa.concat_arrays([self._known_ids, self._encode_each(uncached, is_word)])
        cutoff = np.cumsum(pc.utf8_length(dict_array.dictionary)).searchsorted(
            REMEMBERED_CHARACTERS
        )
        self._known, self._known_ids = dict_array.dictionary[:cutoff], ids[:cutoff]
        return _concat_lists(ids.take(indices), counts)

    def _encode_each(self, segments: pa.Array, is_word: np.ndarray) -> pa.Array:
        pre_token_lists = self._pre_tokens(segments, is_word)
        pre_tokens = pre_token_lists.flatten().cast(pa.large_binary())
        # An exact vocabulary match is emitted as one token, even if no merge sequence produces it.
        exact = pc.index_in(pre_tokens, self._tokens)
        ids = pc.if_else(
            exact.is_valid(), _to_singleton_lists(exact), self._merged(pre_tokens)
        )
        return _concat_lists(ids, np.asarray(pre_token_lists.value_lengths()))

    def _pre_tokens(self, segments: pa.Array, is_word: np.ndarray) -> pa.Array:
        """Pre-tokenize each segment. A single word is already one match, so it skips the regex."""
        splits = map(
            self._splitter.pre_tokenize_str, segments.filter(~is_word).to_pylist()
        )
        words = _to_singleton_lists(segments)
        non_words = pa.array(
            [[match for match, _ in matches] for matches in splits], words.type
        )
        indices = np.where(
            is_word, np.arange(len(words)), len(words) + np.cumsum(~is_word) - 1
        )
        return pa.concat_arrays([words, non_words]).take(indices)

    def _merged(self, pre_tokens: pa.Array) -> pa.Array:
        """Apply BPE merges in batches, ending each pre-token with a delimiter that never merges."""
        data, offsets = _bytes_and_offsets(pre_tokens)
        code_points = np.frombuffer(data, np.uint8).astype("<u2") + _FIRST_CHARACTER
        text = (
            np.insert(code_points, offsets[1:], ord("|")).tobytes().decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:_PRE_TOKENS_PER_CALL].tolist()
        id_batches = (
            self._model.encode(text[a:b]) for a, b in pairwise([*starts, len(text)])
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        is_delim = ids == self._model.unk_id()
        return arrays.to_lists(
            ids[~is_delim], np.diff(np.flatnonzero(is_delim), prepend=-1) - 1
        )


class Decoder:
    """Decodes token ids using a lookup table of the model's pieces as bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = _token_bytes(
            SentencePieceProcessor(model_proto=vocabulary.model)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_vocab, ids, None))
        lengths = np.asarray(id_lists.value_lengths().fill_null(0))
        decoded = pc.binary_join(arrays.to_lists(tokens, lengths), b"")
        return pc.if_else(id_lists.is_valid(), decoded, None)


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into word-sized segments; return the flattened segments and the count per text.

    Regardless of context, a :data:`SPLIT_PATTERN` match starts at the last whitespace before a
    non-whitespace character, and at punctuation or whitespace following a letter or digit. Texts
    are split only at the boundaries of this kind that can be detected from individual bytes.
    """
    data, offsets = _bytes_and_offsets(texts)

    def byte_mask(charset: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in charset for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        byte_mask(_WHITE_SPACE)[:-1] & ~byte_mask(_OPENING_WHITE_SPACE)[1:]
    )
    # Ignore the lookahead at each text's last byte, since it reads into the next text.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[1:-1] |= (
        byte_mask(_LETTERS_AND_DIGITS)[:-1] & byte_mask(_SIGNS + _WHITE_SPACE)[1:]
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(starts), pa.py_buffer(data)
    segments = pa.LargeStringArray.from_buffers(len(starts) - 1, *buffers)
    return segments, np.diff(starts.searchsorted(offsets))


def _bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the final end."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return bytes((byte_buffer or b"")[offsets[0] : offsets[-1]]), offsets - offsets[0]


def _to_singleton_lists(values: pa.Array) -> pa.Array:
    return arrays.to_lists(values, np.ones(len(values), int))


def _concat_lists(lists: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate groups of consecutive lists, with group sizes given by ``counts``."""
    values, lengths = arrays.from_lists(lists)
    return arrays.to_lists(values, arrays.row_sums(lengths, counts))


def _token_bytes(model: SentencePieceProcessor) -> pa.Array:
    """Return each piece's bytes (the low byte of each character), indexed by token id."""
    pieces = model.id_to_piece(list(range(model.unk_id())))
    return pa.array([piece.encode("utf-16-le")[::2] for piece in pieces])


def _as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_CHARACTERS)
