"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewatch.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalise,
    split_words,
)


class Sets(NamedTuple):
    """Sets of unsigned 64-bit integers stored as a ragged array, each sorted in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def member(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def without(self, drop_mask: np.ndarray) -> "Sets":
        return Sets(
            self.values[~drop_mask],
            self.offsets - np.searchsorted(np.flatnonzero(drop_mask), self.offsets),
        )

    def distinct(self) -> "Sets":
        is_duplicate = np.zeros(len(self.values) + 1, bool)
        is_duplicate[1:-1] = self.values[1:] == self.values[:-1]
        is_duplicate[self.offsets] = False
        return self.without(is_duplicate[:-1])

    def keys(self) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values)])
        return splitmix64_finalise(np.diff(prefix_sums[self.offsets])).view(np.int64)

    def overlaps(self, other: np.ndarray) -> np.ndarray:
        """Return each set's intersection size with ``other``, which must be non-empty and sorted ascending."""
        is_shared = (
            other.take(np.searchsorted(other, self.values), mode="clip") == self.values
        )
        return np.diff(lengths_to_offsets(is_shared)[self.offsets])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Sets:
    """Hash each text's distinct word shingles after ASCII lowercasing. Short texts with any words yield one shingle."""
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    padding = shingle_size - 1
    # Zero-pad each text so that those with fewer than shingle_size words still fill a shingle.
    word_hashes = np.insert(
        hash_strings(vocabulary)[codes], np.repeat(offsets[1:], padding), 0
    )
    multipliers = (
        splitmix64_finalise(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    )
    window_hashes = np.zeros(max(len(word_hashes) - padding, 0), np.uint64)
    for position, multiplier in enumerate(multipliers):
        window_hashes += (
            word_hashes[position : position + len(window_hashes)] * multiplier
        )
    counts = np.maximum(lengths - padding, lengths > 0)
    shingles = Sets(
        splitmix64_finalise(
            window_hashes[
                concat_ranges(offsets[:-1] + padding * np.arange(len(texts)), counts)
            ]
        ),
        lengths_to_offsets(counts),
    )
    for start, stop in pairwise(shingles.offsets.tolist()):
        shingles.values[start:stop].sort()
    return shingles.distinct()
