"""Count storage for an n-gram model: exact unigram counts, and a log-frequency Bloom filter for higher orders.

The filter (Talbot and Osborne, 2007) inserts an n-gram with count ``c`` once per level up to ``1 + floor(log2 c)``.
Probing successive levels until the first miss estimates the count within a factor of two, and never underestimates
the level.
"""

from typing import NamedTuple

import numpy as np

from sensorcast.llm.arrays import GOLDEN_RATIO_64, find_in_sorted, mix64, run_offsets

# A key is a 64-bit hash whose lowest bits are replaced by the n-gram order.
MAX_ORDER = 7

_BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5
_LEVEL_FACTORS = mix64(np.arange(64, dtype=np.uint64) + GOLDEN_RATIO_64) | 1

# Estimated count for each level: the midpoint of its count range, or 0 for an absent n-gram.
LEVEL_COUNTS = np.array(
    [0, *((2 ** (level - 1) + 2**level - 1) / 2 for level in range(1, 64))]
)


def shard_offsets(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids and their offsets in ``keys``, which must be non-empty and sorted by the upper 32 bits."""
    shards = ((keys >> 32) * n_shards >> 32).view(np.int64)
    offsets = run_offsets(shards)
    return shards[offsets[:-1]], offsets


def _hashes_and_masks(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash and bitmask per fingerprint. Each level sets the mask in one 64-bit cell, so a probe is one read."""
    hashes = mix64(fingerprints.astype(np.uint64) + GOLDEN_RATIO_64)
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return hashes, masks


def _cell_indices(hashes: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return ((hashes * _LEVEL_FACTORS[level] >> 32) * n_cells >> 32).view(np.int64)


def build_filter(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a Bloom filter from distinct 32-bit fingerprints, sized for a false positive rate of about 1%."""
    (hashes, masks), (_, levels) = _hashes_and_masks(fingerprints), np.frexp(counts)
    cells = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        hashes, masks, levels = (
            values[levels >= level] for values in (hashes, masks, levels)
        )
        np.bitwise_or.at(cells, _cell_indices(hashes, level, len(cells)), masks)
    return cells


def probe_levels(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Return the number of consecutive levels at which the filter contains each fingerprint, as uint8."""
    hashes, masks = _hashes_and_masks(fingerprints)
    levels = np.zeros(len(fingerprints), np.uint8)
    remaining = np.arange(len(fingerprints))
    for level in range(1, len(_LEVEL_FACTORS)):
        (found,) = (
            cells[_cell_indices(hashes, level, len(cells))] & masks == masks
        ).nonzero()
        if not found.size:
            break
        hashes = hashes[found]
        masks = masks[found]
        remaining = remaining[found]
        levels[remaining] = level
    return levels


def probe_filter(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Estimate each fingerprint's count as the midpoint of its level's count range, or 0 if it is absent."""
    return LEVEL_COUNTS[probe_levels(cells, fingerprints)]


class Shard(NamedTuple):
    """Counts for one key range, serialized as three arrays. Word counts use the smallest dtype that fits."""

    words: bytes
    word_counts: bytes
    cells: bytes

    @classmethod
    def of(
        cls, words: np.ndarray, word_counts: np.ndarray, cells: np.ndarray
    ) -> "Shard":
        downcast_counts = word_counts.astype(
            np.min_scalar_type(word_counts.max(initial=0))
        )
        return cls(words.tobytes(), downcast_counts.tobytes(), cells.tobytes())

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        words = np.frombuffer(self.words, np.uint64)
        word_counts = np.frombuffer(
            self.word_counts,
            f"u{len(self.word_counts) // len(words) if len(words) else 1}",
        )
        counts, (found, positions) = np.zeros(len(keys), np.uint64), find_in_sorted(
            words, keys
        )
        counts[found] = word_counts[positions]
        return counts

    def levels(self, fingerprints: np.ndarray) -> np.ndarray:
        return probe_levels(np.frombuffer(self.cells, np.uint64), fingerprints)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(keys))
        is_unigram = keys & MAX_ORDER == 1
        counts[is_unigram] = self.exact_counts(keys[is_unigram])
        counts[~is_unigram] = probe_filter(
            np.frombuffer(self.cells, np.uint64), keys[~is_unigram].astype(np.uint32)
        )
        return counts
