"""Vectorized word splitting and hashing for batches of texts, operating directly on Arrow buffers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorcast.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_indices,
    mix64,
    sizes_to_offsets,
    segment_sums,
)

_SPACE = 0x20

# Byte translation tables that lowercase A-Z and map every separator to a space.
_SPLIT_AT_WHITE_SPACE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class WordHashes(NamedTuple):
    """64-bit word hashes for a batch of texts; text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the start offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return translate(data, bytes(byte in members for byte in range(256))).view(bool)


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of true values, splitting runs at ``offsets``."""
    previous = np.concatenate(([False], mask))
    current = np.concatenate((mask, [False]))
    is_boundary = previous != current
    is_boundary[offsets] = True
    return np.flatnonzero(current & is_boundary), np.flatnonzero(previous & is_boundary)


def _hash_words(texts: pa.Array, table: bytes) -> WordHashes:
    data, offsets = utf8_bytes(texts)
    normalized = data.tobytes().translate(table) + b" " * 8
    starts, ends = runs(np.frombuffer(normalized, np.uint8)[:-8] != _SPACE, offsets)
    lengths = ends - starts
    n_chunks = (lengths + 7) >> 3
    word_idx, chunk_idx = segment_indices(n_chunks)
    uint64_view = np.ndarray(len(data) + 1, "<u8", normalized, strides=1)
    excess_bits = np.maximum(8 * (chunk_idx + 1) - lengths[word_idx], 0) << 3
    chunks = uint64_view[starts[word_idx] + 8 * chunk_idx] << excess_bits.view(
        np.uint64
    )
    hash_sums = segment_sums(
        mix64(chunks + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_offsets(n_chunks),
    )
    return WordHashes(
        mix64(hash_sums + lengths.view(np.uint64)), np.searchsorted(starts, offsets)
    )


def hash_whitespace_words(texts: pa.Array) -> WordHashes:
    """Hash the words delimited by ASCII whitespace, lowercasing only A-Z."""
    return _hash_words(texts, _SPLIT_AT_WHITE_SPACE)


def hash_alphanumeric_words(texts: pa.Array) -> WordHashes:
    """Hash the lowercased runs of Unicode letters, marks and digits."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return _hash_words(lowercased, _SPLIT_AT_PUNCTUATION)


def ngrams(words: WordHashes, n: int) -> WordHashes:
    """Return the hashes of each text's word n-grams, in order. Texts with fewer than ``n`` words have none."""
    rolling_hashes = words.hashes.copy()
    for shift in range(1, n):
        rolling_hashes[:-shift] = (
            rolling_hashes[:-shift] * GOLDEN_RATIO_64 + words.hashes[shift:]
        )
    ngram_counts = np.maximum(np.diff(words.offsets) - n + 1, 0)
    text_idx, ngram_idx = segment_indices(ngram_counts)
    return WordHashes(
        mix64(rolling_hashes[words.offsets[text_idx] + ngram_idx]),
        sizes_to_offsets(ngram_counts),
    )
