"""License scanning as an exact set-containment join of text blocks with templates (after Xiao et al., WWW 2008).

A token is a word bigram, and a block matches a template if it contains enough of the template's tokens. This
detects a notice even if it was rewrapped, lightly edited or embedded in comments. Texts are split into blocks with
50% overlap, so any passage of up to half a block is fully contained in one of them.

With tokens sorted by ascending corpus frequency, three filters prune nearly all comparisons with no false
negatives. Prefix: the two sets must share one of their first few tokens. Length: the block must be large enough.
Position: enough tokens must remain after the last one that the prefixes share.

Texts are read once and never shuffled. Collected and broadcast data is bounded by the size of the templates.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.llm.batches import RaggedArray, map_texts
from shelfscore.llm.documents import materialize_with_row_ids, select_texts
from shelfscore.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from shelfscore.llm.words import Words, byte_classes, sorted_set, split_words

_WORD_BYTES = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SCAN_SCHEMA = (
    "n_words bigint, phrases array<struct<word: bigint, label: string>>, "
    "blocks array<struct<word: bigint, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    containment_percent: int = 80,
    block_words: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` and ``matches`` for each row, with both arrays sorted by ``word``.

    Words are runs of letters, digits and non-ASCII characters, ASCII-lowercased and indexed from 0.
    ``phrases`` lists the start position (``word``) and ``label`` of every exact phrase match.
    ``matches`` lists the start position (``word``) of every block that contains at least ``containment_percent``
    of a template, given as (label, text), along with the template's ``label``, its index (``template``) and the
    ``containment`` score. Matches within a block are sorted by label.

    Texts are never truncated, and null or empty texts have no words. Rows are processed independently, so null and
    duplicate ids pass through. Other columns are ignored, and an empty input returns no rows.
    """
    if not 0 < containment_percent <= 100:
        raise ValueError("containment_percent must be within 1 to 100")
    scanner = _BlockScanner([text for _, text in templates], phrases, block_words // 2)
    scanned = materialize_with_row_ids(
        map_texts(select_texts(docs), scanner.read, _SCAN_SCHEMA), "license-blocks"
    )
    blocks = scanned.select("row", F.inline("blocks"))

    ranks = _ranks_by_frequency(blocks, len(scanner.tokens))
    rank_lookup = F.lit(ranks)
    ranked = blocks.withColumn(
        "tokens", F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    )
    ranked_templates = [
        (label, np.sort(ranks[tokens]))
        for (label, _), tokens in zip(templates, scanner.templates)
    ]
    matches = _containment_join(ranked, ranked_templates, containment_percent)

    sorted_matches = F.sort_array(
        F.collect_list(F.struct("word", "label", "template", "containment"))
    )
    joined = scanned.join(
        matches.groupBy("row").agg(sorted_matches.alias("matches")), "row", "left"
    )
    return joined.select(
        "doc_id",
        "n_words",
        F.sort_array("phrases").alias("phrases"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _tokenize(texts: Sequence[str] | pa.Array) -> Words:
    return split_words(pc.ascii_lower(pa.array(texts, pa.string())), _WORD_BYTES)


class _BlockScanner:
    """Extracts phrase matches and per-block template tokens from texts. Other tokens cannot contribute to a match."""

    def __init__(
        self, templates: Sequence[str], phrases: Mapping[str, str], stride: int
    ):
        self._stride = stride
        self._vocabulary = _tokenize([*templates, *phrases]).spellings.unique()
        self._phrases = list(self._word_ids(list(phrases)))
        self._labels = pa.array(list(phrases.values()), pa.string())
        words = self._word_ids(templates)
        if not templates or words.lengths().min() < 2 or words.lengths().max() > stride:
            raise ValueError(
                f"there must be templates, each of 2 to {stride} words (half of block_words)"
            )
        if not all(len(phrase) for phrase in self._phrases):
            raise ValueError("a phrase must have words")
        bigrams = [sorted_set(self._pair(ids[:-1], ids[1:])) for ids in words]
        self.tokens = sorted_set(np.concatenate(bigrams))
        self.templates = [
            np.searchsorted(self.tokens, template) for template in bigrams
        ]

    def _word_ids(self, texts: Sequence[str] | pa.Array) -> RaggedArray:
        """Return each word's index in the template and phrase vocabulary, or -1 if it is out of vocabulary."""
        words = _tokenize(texts)
        return RaggedArray(
            pc.index_in(words.spellings, self._vocabulary).fill_null(-1).to_numpy(),
            words.offsets,
        )

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second

    def read(self, texts: pa.Array) -> list:
        """Scan a batch of texts and return the columns of ``_SCAN_SCHEMA``."""
        words = self._word_ids(texts)
        known_positions = np.flatnonzero(words.values >= 0)
        return [
            words.lengths(),
            self._phrase_places(words, known_positions),
            self._blocks(words, known_positions),
        ]

    def _phrase_places(
        self, words: RaggedArray, known_positions: np.ndarray
    ) -> pa.Array:
        remaining = words.remaining()
        matches = []
        for phrase in self._phrases:
            starts = known_positions[remaining[known_positions] >= len(phrase)]
            for offset, word_id in enumerate(phrase):
                starts = starts[words.values[starts + offset] == word_id]
            matches.append(starts)
        starts = np.concatenate([known_positions[:0], *matches])
        order = np.argsort(starts)
        labels = self._labels.take(
            np.repeat(np.arange(len(matches)), [len(hits) for hits in matches])[order]
        )
        text_idx = np.searchsorted(words.offsets, starts[order], "right") - 1
        structs = pa.StructArray.from_arrays(
            [starts[order] - words.offsets[text_idx], labels], ["word", "label"]
        )
        return RaggedArray.of_owned(structs, text_idx, len(words)).to_lists()

    def _blocks(self, words: RaggedArray, known_positions: np.ndarray) -> pa.Array:
        """Group tokens into blocks. Block ``b`` of a text covers start positions ``[b * stride, (b + 2) * stride)``."""
        starts = known_positions[:-1][
            (np.diff(known_positions) == 1)
            & (words.remaining()[known_positions[:-1]] > 1)
        ]
        bigrams = self._pair(words.values[starts], words.values[starts + 1])
        tokens = np.searchsorted(self.tokens, bigrams)
        in_template = self.tokens.take(tokens, mode="clip") == bigrams
        starts = starts[in_template]
        tokens = tokens[in_template]

        text_starts = words.offsets[np.searchsorted(words.offsets, starts, "right") - 1]
        current_starts = starts - (starts - text_starts) % self._stride
        previous_starts = np.maximum(current_starts - self._stride, text_starts)
        entries = sorted_set(
            np.concatenate([current_starts, previous_starts]) * len(self.tokens)
            + np.tile(tokens, 2)
        )
        block_starts, tokens = np.divmod(entries, len(self.tokens))
        blocks = sorted_set(block_starts)
        contents = RaggedArray(
            tokens.astype(np.int32),
            np.append(np.searchsorted(block_starts, blocks), len(tokens)),
        )
        text_idx = np.searchsorted(words.offsets, blocks, "right") - 1
        structs = pa.StructArray.from_arrays(
            [blocks - words.offsets[text_idx], contents.to_lists()], ["word", "tokens"]
        )
        return RaggedArray.of_owned(structs, text_idx, len(words)).to_lists()


def _ranks_by_frequency(blocks: DataFrame, token_count: int) -> np.ndarray:
    """Return each template token's zero-based rank by the number of corpus blocks containing it, rarest first."""
    frequency = np.zeros(token_count, np.int64)
    for token, count in (
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    ):
        frequency[token] = count
    return np.argsort(np.argsort(frequency, kind="stable")).astype(np.int32)


def _containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, np.ndarray]], percent: int
) -> DataFrame:
    """Return block-template pairs that meet the containment threshold. Tokens on both sides must be ascending ranks."""
    spark = blocks.sparkSession
    min_overlaps = [-(-percent * len(tokens) // 100) for _, tokens in templates]
    prefixes = [
        {
            "token": token,
            "template": idx,
            "needed": min_overlaps[idx],
            "template_rest": len(tokens) - position - 1,
        }
        for idx, (_, tokens) in enumerate(templates)
        for position, token in enumerate(tokens[: len(tokens) - min_overlaps[idx] + 1])
    ]
    lookup = [
        {"template": idx, "label": label, "wanted": tokens}
        for idx, (label, tokens) in enumerate(templates)
    ]
    prefixes, lookup = (
        F.broadcast(spark.createDataFrame(pa.Table.from_pylist(rows)))
        for rows in (prefixes, lookup)
    )

    size = F.size("tokens")
    probes = blocks.filter(size >= min(min_overlaps)).select(
        "*",
        F.posexplode(F.slice("tokens", 1, size - min(min_overlaps) + 1)).alias(
            "place", "token"
        ),
    )
    # At position 0 this is the length filter; at later positions it bounds the block's prefix for this template.
    prefix_matches = probes.join(prefixes, "token").filter(
        size - F.col("place") >= F.col("needed")
    )
    remaining = F.least(size - F.col("place") - 1, F.col("template_rest"))
    candidates = prefix_matches.groupBy(
        "row", "word", "tokens", "template", "needed"
    ).agg((F.count("*") + F.min(remaining)).alias("at_most"))
    filtered = candidates.filter(F.col("at_most") >= F.col("needed")).join(
        lookup, "template"
    )
    overlap = F.size(F.array_intersect("tokens", "wanted"))
    return filtered.filter(overlap >= F.col("needed")).withColumn(
        "containment", overlap / F.size("wanted")
    )
