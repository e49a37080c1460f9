"""What near-deduplication computes inside a task: shingle sets, their MinHash bands and their bitmaps."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfscore.llm.words import (
    byte_classes,
    mix_hashes,
    ngram_hashes,
    sorted_set,
    split_words,
)

_WORD_BYTES = byte_classes(rb"[^\x20\x09-\x0D]")
_BITMAP_BITS_PER_SHINGLE = 16
_MIN_BITMAP_BITS = 256
_MAX_BITMAP_BITS = 1 << 17


@dataclass(frozen=True)
class MinHash:
    """When two texts are near copies, and how candidates are found.

    A text's set holds its distinct runs of ``shingle_words`` words; a shorter text is one shingle, and one
    without words has none. Words end at ASCII white space, and A to Z are lower-cased. Two sets are linked
    if their Jaccard similarity is at least ``threshold_percent``.

    A pair of similarity ``s`` shares no bucket with a probability of about ``(1 - s ** band_rows) ** bands``.
    With the defaults that is 6 in 100,000 at 0.8, and 3 in 10 million at 0.85.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold_percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive and the threshold within 1 to 100: {self}"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's set, as ascending 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts), _WORD_BYTES).hashes()
        return map(sorted_set, ngram_hashes(words, self.shingle_words))

    def shingle_lists(self, texts: pa.Array) -> tuple[list[np.ndarray]]:
        """:meth:`shingle_sets` as one column of signed integers."""
        return ([shingles.view(np.int64) for shingles in self.shingle_sets(texts)],)

    @cached_property
    def _bins(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each bin's least hash, the order in which it probes all bins, and ``attempt[probed, prober]``."""
        count = self.bands * self.band_rows
        draws = mix_hashes(np.arange(1, count * count + 1, dtype=np.uint64)).reshape(
            count, count
        )
        np.fill_diagonal(draws, 0)
        probes = np.argsort(draws, axis=1)
        attempt = np.ascontiguousarray(
            np.argsort(probes, axis=1).T, np.min_scalar_type(count)
        )
        return (
            np.array([(index << 64) // count for index in range(count)], np.uint64),
            probes,
            attempt,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """One-permutation hashing of a non-empty set, with optimal densification (Shrivastava, ICML 2017).

        The hash range is cut into bins, each of which keeps its least hash. An empty bin probes the others in
        a random order of its own, the same for all sets, and copies the first that is not empty.
        """
        floors, probes, attempt = self._bins
        firsts = np.searchsorted(shingles, floors)
        filled = firsts < np.append(firsts[1:], len(shingles))
        donors = probes[np.arange(len(floors)), attempt[filled].min(axis=0)]
        return shingles[firsts[donors]]

    def sign(
        self, texts: pa.Array
    ) -> tuple[list[int], list[bytes | None], list[np.ndarray | None]]:
        """Each text's set size, 128-bit fingerprint of the set, and bucket in every band. Empty sets get nulls."""
        sets = list(self.shingle_sets(texts))
        signatures = np.zeros((len(sets), self.bands * self.band_rows), np.uint64)
        for signature, shingles in zip(signatures, sets):
            if len(shingles):
                signature[:] = self.signature(shingles)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for band_row in np.hsplit(signatures, self.band_rows):
            buckets = mix_hashes(buckets + band_row)
        return (
            [len(shingles) for shingles in sets],
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            [
                keys if len(shingles) else None
                for keys, shingles in zip(buckets.view(np.int64), sets)
            ],
        )

    def within_threshold(self, total: Any, unshared: Any) -> Any:
        """Whether two sets are linked, given the sum of their sizes and how many shingles only one of them has.

        Takes numbers, arrays or columns alike.
        """
        return 100 * (total - unshared) >= self.threshold_percent * (total + unshared)

    def linked(self, texts: pa.Array, others: pa.Array) -> tuple[list[bool]]:
        """For pairs of texts with words, whether their full sets reach the threshold."""
        verdicts = []
        for one, other in zip(self.shingle_sets(texts), self.shingle_sets(others)):
            unshared = len(np.setxor1d(one, other, assume_unique=True))
            verdicts.append(self.within_threshold(len(one) + len(other), unshared))
        return (verdicts,)

    def bitmaps(self, texts: pa.Array) -> tuple[list[int], list[bytes]]:
        """Each text's set size, and a bitmap in which every shingle has flipped one bit.

        Two sets differ in at least as many shingles as their bitmaps do in bits (Sandes, Teodoro and Melo,
        "Bitmap filter", 2020). So bitmaps can rule a link out, and never do so wrongly.
        """
        sizes, bitmaps = [], []
        for shingles in self.shingle_sets(texts):
            bits = _bitmap_bits(len(shingles))
            flips = np.bincount(shingles.view(np.int64) & (bits - 1), minlength=bits)
            sizes.append(len(shingles))
            bitmaps.append(np.packbits(flips & 1).tobytes())
        return sizes, bitmaps

    def closest_partners(self, tile: pa.Table, fan_out: int) -> pa.Table:
        """For each row that ``seeks``, the ``fan_out`` likeliest partners among the rows that do not.

        Rows have ``node``, ``component``, ``n_shingles`` and ``bitmap``. A partner lies in another component,
        and the bitmaps do not rule it out. Returns ``node``, ``partner`` and a lower bound on their ``distance``.
        """
        nodes, components, sizes, seeks = (
            tile[name].to_numpy()
            for name in ("node", "component", "n_shingles", "seeks")
        )
        bitmaps = [
            np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
        ]
        widths = np.array([64 * len(bitmap) for bitmap in bitmaps])
        # No possible partner of a set has a narrower bitmap than this.
        common = np.array(
            [
                _bitmap_bits(size * self.threshold_percent // 100)
                for size in sizes.tolist()
            ]
        )
        found = []
        for bits in np.unique(common[seeks]):
            others = np.flatnonzero(~seeks & (widths >= bits))
            folded = np.array(
                [_fold_bitmap(bitmaps[other], bits) for other in others], np.uint64
            ).reshape(-1, bits // 64)
            for seeker in np.flatnonzero(seeks & (common == bits)):
                flipped = np.bitwise_count(
                    folded ^ _fold_bitmap(bitmaps[seeker], bits)
                ).sum(axis=1, dtype=np.int64)
                unshared = np.maximum(flipped, np.abs(sizes[others] - sizes[seeker]))
                total = sizes[others] + sizes[seeker]
                possible = self.within_threshold(total, unshared) & (
                    components[others] != components[seeker]
                )
                partners = nodes[others[possible]]
                distances = (unshared / total)[possible]
                for best in np.lexsort((partners, distances))[:fan_out]:
                    found.append(
                        {
                            "node": nodes[seeker],
                            "partner": partners[best],
                            "distance": distances[best],
                        }
                    )
        schema = pa.schema(
            {"node": pa.int64(), "partner": pa.int64(), "distance": pa.float64()}
        )
        return pa.Table.from_pylist(found, schema)


def _bitmap_bits(size: int) -> int:
    wanted = max(
        _MIN_BITMAP_BITS, min(_MAX_BITMAP_BITS, _BITMAP_BITS_PER_SHINGLE * size)
    )
    return 1 << (wanted - 1).bit_length()


def _fold_bitmap(bitmap: np.ndarray, bits: int) -> np.ndarray:
    """The same set's bitmap at a smaller width."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, bits // 64))
