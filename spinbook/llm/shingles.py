"""64-bit hashes of words and shingles (word n-grams)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from spinbook.llm.batches import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.StringArray) -> list[np.ndarray]:
    """Return the word hashes of each text, in order. Each distinct word in the batch is hashed once."""
    vocabulary, indices, offsets = split_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    return np.split(hashes[indices], offsets[1:-1])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` consecutive words. Shorter input yields one shingle; empty input yields none."""
    width = min(width, len(words))
    num_shingles = len(words) - width + 1
    hashes = words[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + words[offset : offset + num_shingles]
    return hashes
