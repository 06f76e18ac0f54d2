"""Word shingle sets and exact Jaccard similarity verification for pairs of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadline.llm.arrays import (
    GOLDEN_RATIO_64,
    group_offsets,
    group_indices,
    concat_ranges,
    runs,
    mix64,
    group_sums,
)
from leadline.llm.text import WordSpans, iter_chunks

FINGERPRINT_COLUMNS = ("print_a", "print_b")
"""Columns holding the two halves of a 128-bit set fingerprint. Equal sets have equal fingerprints."""


@dataclass(frozen=True)
class HashSets:
    """A batch of sets of hashes, stored as one flat array of elements plus the size of each set."""

    elements: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_words: int) -> HashSets:
        """Build each text's sorted, distinct hashes of `shingle_words`-word shingles, after ASCII lowercasing.

        A text with fewer words yields a single shingle of all its words; a text with no words yields none.
        """
        words = WordSpans.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        word_counts = words.per_text()
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
        )
        starts = concat_ranges(group_offsets(word_counts)[:-1], shingle_counts)
        text_indices = group_indices(shingle_counts)
        shingles = hashes[starts]
        available_words = word_counts[text_indices]
        for offset in range(1, shingle_words):
            extended = mix64(shingles) * GOLDEN_RATIO_64 + hashes.take(
                starts + offset, mode="clip"
            )
            shingles = np.where(offset < available_words, extended, shingles)
        for start, end in pairwise(group_offsets(shingle_counts).tolist()):
            shingles[start:end].sort()
        unique_indices, _ = runs(text_indices, shingles)
        return cls(
            shingles[unique_indices],
            np.bincount(text_indices[unique_indices], minlength=len(shingle_counts)),
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.elements[start:end]
            for start, end in pairwise(group_offsets(self.sizes).tolist())
        )

    def fingerprints(self) -> dict[str, np.ndarray]:
        """Return the fingerprint of each set, as arrays keyed by `FINGERPRINT_COLUMNS`."""
        halves = (self.elements, mix64(self.elements + GOLDEN_RATIO_64))
        return {
            name: group_sums(half, self.sizes).view(np.int64)
            for name, half in zip(FINGERPRINT_COLUMNS, halves)
        }

    def parities(self, num_words: int) -> np.ndarray:
        """Return a parity bitmap of `num_words` 64-bit words per set, in which each element toggles one bit.

        Shared elements cancel out, so the Hamming distance of two bitmaps is a lower bound on the size of the
        symmetric difference. This prunes most dissimilar pairs with no false negatives (Sandes et al., 2020).
        """
        bits = (self.elements >> np.uint64(32)).astype(np.int64) % (64 * num_words)
        bitmaps = np.zeros(len(self.sizes) * num_words, np.int64)
        np.bitwise_xor.at(
            bitmaps,
            group_indices(self.sizes) * num_words + (bits >> 6),
            1 << (bits & 63),
        )
        return bitmaps.reshape(-1, num_words)


def min_required_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum intersection size that two sets need for a Jaccard similarity of `percent`."""
    return -(-percent * (sizes + other_sizes) // (100 + percent))


def confirmed(pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Keep rows whose `text` and `other_text` have exact Jaccard similarity >= `percent`, dropping both columns."""
    output_schema = pairs.drop("text", "other_text").schema

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            left, right = (
                HashSets.of_shingles(chunk[name], shingle_words)
                for name in ("text", "other_text")
            )
            overlap = np.array(
                [
                    len(np.intersect1d(a, b, assume_unique=True))
                    for a, b in zip(left, right)
                ]
            )
            yield chunk.select(output_schema.names).filter(
                overlap >= min_required_overlap(left.sizes, right.sizes, percent)
            )

    return pairs.mapInArrow(verify_pairs, output_schema)
