"""Split batches of texts into words and build sets of hashed shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fixlake.llm import arrays

WORD = r"[^\x20\x09-\x0D]+"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's vocabulary, each word's vocabulary index, and the word count per text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    encoded_words = tokens.flatten().filter(is_nonempty).dictionary_encode()
    word_counts = arrays.row_sums(
        np.asarray(is_nonempty), np.asarray(tokens.value_lengths())
    )
    return encoded_words.dictionary, np.asarray(encoded_words.indices), word_counts


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, and their count.

    ASCII letters are lowercased. A text with fewer words yields one shingle, or none if it has no words.
    """
    vocabulary, word_ids, word_counts = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = arrays.offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.ranges(starts[:-1], word_counts)] = hashes[word_ids]
    factors = arrays.splitmix64(np.arange(width)) | np.uint64(1)
    window_hashes = sum(
        padded[i : i + starts[-1]] * factor for i, factor in enumerate(factors)
    )

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = arrays.splitmix64(
        window_hashes[arrays.ranges(starts[:-1], shingle_counts)]
    )
    text_offsets = arrays.offsets(shingle_counts)
    for text_shingles in np.split(shingles, text_offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[text_offsets] = True
    return shingles[is_first[:-1]], arrays.row_sums(is_first[:-1], shingle_counts)
