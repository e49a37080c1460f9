"""Vectorized tokenization, word hashing and n-gram hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shelfscore.llm.batches import RaggedArray


def byte_classes(*patterns: bytes) -> np.ndarray:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none matches."""
    matcher = re.compile(b"|".join(b"(%s)" % pattern for pattern in patterns))
    matches = (matcher.fullmatch(bytes([byte])) for byte in range(256))
    return np.array([match.lastindex if match else 0 for match in matches], np.uint8)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text ``i`` are ``spellings[offsets[i]:offsets[i + 1]]``."""

    spellings: pa.Array
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word."""
        encoded = self.spellings.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return RaggedArray(hashes.take(encoded.indices.to_numpy()), self.offsets)


def split_words(texts: pa.Array, class_table: np.ndarray) -> Words:
    """Tokenize texts into maximal runs of UTF-8 bytes with the same :func:`byte_classes` class, dropping class 0."""
    utf8 = RaggedArray.of_bytes(texts)
    class_ids = np.frombuffer(utf8.values.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[utf8.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(class_ids.take(boundaries[:-1]) != 0)
    tokens = RaggedArray(utf8.values, boundaries).to_binary().take(word_indices)
    return Words(tokens, np.searchsorted(boundaries.take(word_indices), utf8.offsets))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def ngram_hashes(word_hashes: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash every window of ``ngram_size`` words. A shorter text with at least one word yields a single n-gram."""
    remaining = word_hashes.remaining()
    hashes = mix_hashes(word_hashes.values)
    for shift in range(1, ngram_size):
        hashes = mix_hashes(
            hashes + np.roll(word_hashes.values, -shift) * (remaining > shift)
        )
    is_start = remaining >= ngram_size
    is_start[word_hashes.offsets[:-1][word_hashes.lengths() > 0]] = True
    starts = np.flatnonzero(is_start)
    return RaggedArray(
        hashes.take(starts), np.searchsorted(starts, word_hashes.offsets)
    )


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
