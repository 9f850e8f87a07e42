"""Text encoding for language models: 64-bit word hashes and a byte-level spelling model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from fixlake.llm import arrays
from fixlake.llm.words import split_words

# Special tokens for the start of a text and for a word's third or later consecutive occurrence.
# Both are whitespace, so they cannot collide with a real word.
START, STUTTER = b"\n", b"\t"

_SPACE = ord(" ")


def read(texts: pa.Array, stutters: bool) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Tokenize texts and return the vocabulary, the word IDs and the word count per text.

    Words past the second in a run of repeats become :data:`STUTTER` if ``stutters``, or are dropped.
    """
    unique_words, word_ids, lengths = split_words(texts)
    vocab = [*words_to_bytes(unique_words), STUTTER]
    is_repeat = (word_ids == np.roll(word_ids, 1)) & (word_ids == np.roll(word_ids, 2))
    is_repeat &= arrays.ranges(0, lengths) >= 2
    if stutters:
        return vocab, np.where(is_repeat, len(unique_words), word_ids), lengths
    return vocab, word_ids[~is_repeat], arrays.row_sums(~is_repeat, lengths)


def words_to_bytes(words: pa.Array) -> list[bytes]:
    """Convert words to bytes, using NumPy to avoid creating an Arrow scalar per word."""
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def byte_trigrams(words: list[bytes]) -> np.ndarray:
    """Return packed byte trigrams, padding each word with two spaces before and one after."""
    padded = np.frombuffer(b" ".join([b" ", *words, b""]), np.uint8).astype(np.int32)
    first_bytes = np.where(padded[1:-1] == _SPACE, _SPACE, padded[:-2])
    return first_bytes << 16 | padded[1:-1] << 8 | padded[2:]


@dataclass(frozen=True)
class Spelling:
    """Byte trigram model of words. ``rows`` maps a two-byte context to its row in ``nats``."""

    rows: np.ndarray
    nats: np.ndarray

    @classmethod
    def from_counts(cls, trigrams: np.ndarray, counts: np.ndarray) -> "Spelling":
        """Fit on distinct trigram counts, with Witten-Bell backoff to add-one smoothed bigrams."""
        bigram_counts = (
            np.bincount(trigrams & 0xFFFF, counts, 256 * 256).reshape(256, 256) + 1
        )
        bigram_probs = bigram_counts / bigram_counts.sum(axis=1, keepdims=True)
        contexts, context_ids = np.unique(trigrams >> 8, return_inverse=True)
        probs = np.zeros((len(contexts), 256))
        probs[context_ids, trigrams & 0xFF] = counts
        probs += (
            np.count_nonzero(probs, axis=1, keepdims=True)
            * bigram_probs[contexts & 0xFF]
        )
        probs /= probs.sum(axis=1, keepdims=True)
        rows = np.arange(256 * 256) & 0xFF
        rows[contexts] = 256 + np.arange(len(contexts))
        return cls(rows, -np.log(np.concatenate([bigram_probs, probs])))

    def surprisals(self, words: list[bytes]) -> np.ndarray:
        """Return each word's surprisal in nats, including the end-of-word marker."""
        trigrams = byte_trigrams(words)
        starts = arrays.offsets(np.fromiter(map(len, words), np.int64) + 1)[:-1]
        return np.add.reduceat(
            self.nats[self.rows[trigrams >> 8], trigrams & 0xFF], starts
        )
