"""Byte-level BPE encoding and decoding of documents, producing the same ids as the ``tokenizers`` library.

The tokenizer file is compiled once into lookup tables whose size depends only on the vocabulary. Each task
pre-tokenizes its texts into words and encodes the distinct words with the automaton. No shuffle is required.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from shelfscore.llm.batches import RaggedArray, map_texts
from shelfscore.llm.bpe_automaton import TokenAutomaton
from shelfscore.llm.documents import select_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# English contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = re.compile("'(?:s|t|re|ve|m|ll|d)")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHARACTER_CLASSES = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
# Unicode has letters, numbers and whitespace only in its first four planes.
_CLASSIFIED_CODE_POINTS = 0x40000
# Each task caches token ids by word and resets the cache once the cached words exceed this size.
_MAX_CACHE_BYTES = 16 << 20


class ByteLevelBpe:
    """A tokenizer compiled from the JSON spec of a byte-level BPE model. Unsupported specs raise ``ValueError``."""

    def __init__(self, spec: dict[str, Any]):
        _check_supported(spec)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        token_bytes = [b""] * (max([*vocabulary.values(), *self._special.values()]) + 1)
        byte_decoder = _build_byte_decoder()
        for token, token_id in vocabulary.items():
            if token not in self._special:
                token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.automaton = TokenAutomaton(token_bytes, merges)
        for token, token_id in self._special.items():
            token_bytes[token_id] = token.encode()
        self._labels = pa.array([*token_bytes, b""], pa.large_binary())
        self._classes = _character_classes()
        self._forget_words()

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load and compile a tokenizer file. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(json.loads(file.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        words, text_offsets = self._split(texts)
        dict_encoded = words.to_binary().dictionary_encode()
        ids_by_word = self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return RaggedArray(
            ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[text_offsets]
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._labels) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        tokens = RaggedArray.of_bytes(self._labels.take(lookup_ids))
        return [
            str(text, "utf-8", "replace")
            for text in RaggedArray(tokens.values, tokens.offsets[ids.offsets])
        ]

    def _forget_words(self) -> None:
        self._known_words = pa.array(list(self._special), pa.large_binary())
        self._known_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, running the automaton only on cache misses."""
        if self._known_words.nbytes > _MAX_CACHE_BYTES:
            self._forget_words()
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = self.automaton.encode(RaggedArray.of_bytes(new_words)).to_lists()
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)

    def _split(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Pre-tokenize texts into words.

        Returns the bytes of every word, and the index of each text's first word followed by the total word count.

        A word is a special token, a contraction, a run of whitespace, or a run of letters, of numbers or of other
        symbols with an optional leading space. A whitespace run followed by a word excludes its last character.
        """
        utf8 = RaggedArray.of_bytes(texts)
        joined = str(utf8.values, "utf-8")
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append(utf8.values & 0xC0 != 0x80, True))
        text_offsets = np.searchsorted(byte_offsets, utf8.offsets)
        special_spans = self._special_spans(joined, text_offsets)
        is_hard_boundary = np.zeros(len(byte_offsets), bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans] = True

        char_classes = self._classes.take(code_points, mode="clip")
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (char_classes[:-1] != char_classes[1:]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= is_last_space
        for start, end in map(re.Match.span, _CONTRACTIONS.finditer(joined)):
            if is_boundary[start] and not is_hard_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(utf8.values, byte_offsets[boundaries]), np.searchsorted(
            boundaries, text_offsets
        )

    def _special_spans(self, joined: str, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start and end of each special token in the joined texts, using leftmost-longest matching."""
        present = sorted(
            (token for token in self._special if token in joined), key=len, reverse=True
        )
        spans = []
        if present:
            pattern = re.compile("|".join(map(re.escape, present)))
            spans = [
                match.span()
                for bounds in pairwise(text_offsets)
                for match in pattern.finditer(joined, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _check_supported(spec: dict[str, Any]) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _build_byte_decoder() -> dict[int, int]:
    """Build the translation table from vocabulary characters to bytes.

    Vocabularies store printable Latin-1 bytes unchanged and map the rest to code points starting at U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(enumerate(sorted(set(range(256)) - printable), 0x100))


def _character_classes() -> np.ndarray:
    """Classify each code point using the Unicode version of the ``tokenizers`` library rather than Python's."""
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, _CLASSIFIED_CODE_POINTS)])
    )
    classes = np.full(_CLASSIFIED_CODE_POINTS + 1, _OTHER, np.uint8)
    for char_class, pattern in _CHARACTER_CLASSES.items():
        matched = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        classes[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = char_class
    return classes


def encode_documents(
    docs: DataFrame, tokenizer: ByteLevelBpe, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for each row, without adding tokens or truncating.

    Special tokens in the text are encoded as their own ids. Null and empty texts produce no token ids. Rows are
    processed independently, so null and duplicate document ids pass through. Other columns are ignored, and empty
    input returns no rows. ``decode_again`` adds a ``decoded`` column in the same pass, for round-trip validation.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return (
            [ids.to_lists(), tokenizer.decode(ids)]
            if decode_again
            else [ids.to_lists()]
        )

    added_schema = (
        "ids array<int>, decoded string" if decode_again else "ids array<int>"
    )
    return map_texts(select_texts(docs), encode_batch, added_schema)


def count_tokens(docs: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, the number of ids that :func:`encode_documents` produces."""

    def count_batch(texts: pa.Array) -> list:
        return [tokenizer.encode(texts).lengths()]

    return map_texts(select_texts(docs), count_batch, "n_tokens bigint")


def decode_documents(encoded: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` to ``doc_id`` and ``text``, including special tokens.

    Accepts any sequence of ids, not just encoder output. Null arrays, null ids and unknown ids produce no text,
    and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = RaggedArray(
                batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(tokenizer.decode(ids), pa.string()),
                }
            )

    non_null_ids = F.array_compact(F.coalesce("ids", F.array())).cast("array<bigint>")
    rows = encoded.select(
        F.col("doc_id").cast("long").alias("doc_id"), non_null_ids.alias("ids")
    )
    return rows.mapInArrow(decode_batches, "doc_id bigint, text string")
