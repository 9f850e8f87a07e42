"""Count SentencePiece BPE tokens, vectorizing merges across pre-tokens."""

import heapq
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fixlake.llm import arrays
from fixlake.llm.batches import map_texts
from fixlake.llm.piece_models import PieceModel, read_model
from fixlake.llm.sharing import share

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_VECTORISED_LENGTH = 512

_CODE_POINTS = 0x110000


class MergeTable:
    """Symbol IDs and ranked BPE merge rules for a model's pieces.

    ``wall`` is a sentinel that never merges. It represents unknown characters and terminates each
    sequence. The last entry of ``ranks`` and ``merged`` is reserved for pairs with no merge rule.
    """

    def __init__(self, model: PieceModel):
        pieces = [piece.replace(SPACE_MARK, " ") for piece in model.scores]
        symbols = {piece: symbol for symbol, piece in enumerate(pieces)}
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("the model has pieces that span several words")
        if not symbols.keys() >= {" ", *"".join(pieces)}:
            raise ValueError(
                "the model has pieces whose characters are not pieces themselves"
            )
        self.dummy_prefix = model.dummy_prefix
        self.wall = len(pieces)
        self.of_character = np.full(_CODE_POINTS, self.wall, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, pieces):
            self.of_character[ord(piece)] = symbols[piece]

        merges = {
            self._key(symbols[piece[:split]], symbols[piece[split:]]): symbol
            for piece, symbol in symbols.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        piece_ranks = np.unique(
            -np.array(list(model.scores.values())), return_inverse=True
        )[1]
        self.merged = np.array([*merges.values(), self.wall])
        self.ranks = np.append(piece_ranks, self.wall)[self.merged]
        self.entries = {key: merge_index for merge_index, key in enumerate(merges)}
        self._pairs = pd.Index(list(merges), np.int64)
        bigrams = {
            self._key(symbols[a], symbols[b])
            for text in pieces
            for a, b in pairwise(text)
        }
        self._touching = pd.Index(list(bigrams), np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge index of each symbol pair, or -1 if it has no merge rule."""
        return self._pairs.get_indexer(self._key(left, right))

    def find_one(self, left: int, right: int) -> int:
        """Return the merge index of a single symbol pair, or -1 if it has no merge rule."""
        return self.entries.get(self._key(left, right), -1)

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of characters is adjacent in any piece."""
        return self._touching.get_indexer(self._key(left, right)) >= 0

    def _key(self, left, right):
        return left * (self.wall + 1) + right


def count_tokens(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching SentencePiece counts.

    No BOS or EOS token is added, and their names are tokenized as ordinary text. Null texts are
    treated as empty, with zero bytes and tokens. Texts are never truncated, and rows with null or
    duplicate IDs are counted like any other. No shuffle is required.
    """
    table = share(documents.sparkSession, MergeTable(read_model(model_path)))
    schema = "n_bytes bigint, n_tokens bigint"
    return map_texts(
        documents, lambda: partial(_count_bytes_and_tokens, table.value), schema
    )


def count_tokens_in_texts(table: MergeTable, texts: pa.Array) -> np.ndarray:
    """Count the tokens in each text, tokenizing each distinct word in the batch only once."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    if table.dummy_prefix:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
    words, words_per_text = _split_with_leading_spaces(texts)
    encoded_words = words.dictionary_encode()
    token_counts = _count_tokens_in_words(table, encoded_words.dictionary)
    return arrays.row_sums(
        token_counts[np.asarray(encoded_words.indices)], words_per_text
    )


def count_merged_vectorized(
    table: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count the symbols remaining in each sequence of a ragged array after BPE merging.

    Each iteration merges the lowest-ranked pair in every sequence, choosing the leftmost on a tie.
    Sequences with no mergeable pair are removed from the working arrays.
    """
    token_counts = lengths.copy()
    active_rows = np.arange(len(lengths))
    symbols = np.insert(symbols, arrays.offsets(lengths)[1:], table.wall)
    merge_indices = table.find(symbols, np.roll(symbols, -1))
    while len(active_rows):
        sizes = token_counts[active_rows] + 1
        rank_pos_keys = table.ranks[merge_indices] << 32 | np.arange(len(merge_indices))
        min_keys = np.minimum.reduceat(rank_pos_keys, arrays.offsets(sizes)[:-1])
        can_merge = min_keys >> 32 < table.wall
        pos = min_keys[can_merge] & 0xFFFFFFFF
        symbols[pos] = table.merged[merge_indices[pos]]
        merge_indices[pos - 1] = table.find(symbols[pos - 1], symbols[pos])
        merge_indices[pos] = table.find(symbols[pos], symbols[pos + 2])
        keep_mask = np.repeat(can_merge, sizes)
        keep_mask[pos + 1] = False
        symbols = symbols[keep_mask]
        merge_indices = merge_indices[keep_mask]
        active_rows = active_rows[can_merge]
        token_counts[active_rows] -= 1
    return token_counts


def count_merged_with_heap(table: MergeTable, sequence: np.ndarray) -> int:
    """Count one sequence's tokens with a heap, in the same merge order as the vectorized version.

    Each vectorized iteration scans the whole sequence, which takes quadratic time on long inputs.
    """
    symbols = [table.wall, *sequence.tolist(), table.wall]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    heap, token_count = [], len(sequence)

    def push_candidate(pos: int) -> None:
        if (merge_index := table.find_one(symbols[pos], symbols[next_pos[pos]])) >= 0:
            heapq.heappush(heap, (int(table.ranks[merge_index]), pos, merge_index))

    for i in range(1, len(sequence)):
        push_candidate(i)
    while heap:
        _, pos, merge_index = heapq.heappop(heap)
        if table.find_one(symbols[pos], symbols[next_pos[pos]]) == merge_index:
            symbols[pos], symbols[next_pos[pos]] = (
                int(table.merged[merge_index]),
                table.wall,
            )
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            token_count -= 1
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return token_count


def _count_bytes_and_tokens(table: MergeTable, texts: pa.Array) -> list:
    return [
        pc.binary_length(texts).cast(pa.int64()),
        count_tokens_in_texts(table, texts),
    ]


def _split_with_leading_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data = np.frombuffer(_concat_texts(texts).as_buffer(), np.uint8)
    text_offsets = arrays.offsets(np.asarray(pc.binary_length(texts)))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


def _count_tokens_in_words(table: MergeTable, words: pa.Array) -> np.ndarray:
    """Count tokens per word by pre-tokenizing at boundaries no piece can span, then merging."""
    code_points = np.frombuffer(
        _concat_texts(words).as_py().encode("utf-32-le"), np.uint32
    )
    symbols = table.of_character[code_points].astype(np.int64)
    word_offsets = arrays.offsets(np.asarray(pc.utf8_length(words)))
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~table.may_join(symbols[:-1], symbols[1:])
    is_boundary[word_offsets] = True
    pretoken_offsets = np.flatnonzero(is_boundary)
    starts = pretoken_offsets[:-1]
    lengths = np.diff(pretoken_offsets)

    token_counts = np.zeros(len(lengths), np.int64)
    is_short = lengths <= MAX_VECTORISED_LENGTH
    token_counts[is_short] = count_merged_vectorized(
        table, symbols[np.repeat(is_short, lengths)], lengths[is_short]
    )
    for i in np.flatnonzero(~is_short):
        token_counts[i] = count_merged_with_heap(
            table, symbols[pretoken_offsets[i] : pretoken_offsets[i + 1]]
        )
    # Byte fallback: an unknown character is its own pre-token and yields one token per UTF-8 byte.
    is_unknown = symbols[starts] == table.wall
    token_counts[is_unknown] = np.digitize(
        code_points[starts[is_unknown]], [0, 0x80, 0x800, 0x10000]
    )
    return arrays.row_sums(
        token_counts, np.diff(np.searchsorted(pretoken_offsets, word_offsets))
    )


def _concat_texts(texts: pa.Array) -> pa.Scalar:
    return pc.binary_join(
        arrays.to_lists(texts, [len(texts)]), pa.scalar("", texts.type)
    )[0]
