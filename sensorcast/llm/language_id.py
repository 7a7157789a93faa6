"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram vector binds its letter vectors by rotating each
according to its position and multiplying them element-wise. A profile is a sum of n-gram vectors, and a language's
prototype is the profile of all its training text. Texts are classified by cosine similarity to the prototypes.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, posexplode, struct

from sensorcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    rows_as_lists,
)
from sensorcast.llm.frames import split_batches_by_bytes, map_texts, sanitize_text
from sensorcast.runtime import MAX_BROADCAST_BYTES, map_arrow_batches

UNDETERMINED = "und"

# Each distinct n-gram is encoded once per batch. The per-row overhead accounts for each text's profile vector.
_BATCH_BYTES = 1 << 20
_ROW_BYTES = 1 << 10
_LETTERS_AT_ONCE = 1 << 20
_NGRAMS_AT_ONCE = 256

# The cosine similarity of unrelated profiles is centered on 0, with a standard deviation of 1 / sqrt(dimensions).
_NOISE_DEVIATIONS = 4
# Texts of up to about five words may have too few n-grams to exceed the noise floor, even in a known language.
_FEW_NGRAMS = 32

_CODE_POINTS = 0x110000
_SIGNS_OF_BYTE = 1 - 2 * np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1
).astype(np.float32)


def _letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points of all texts, with a single 0 at each word boundary, and the text offsets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
    lowercase_lookup = np.zeros(code_points.max() + 1, np.int32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_lookup.take(code_points)
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[offsets[:-1]] = True
    return letters[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _distinct_ngrams(letters: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows of code points, and the ID of the n-gram starting at each position."""
    ngrams = sliding_window_view(letters, n)
    keys = ngrams[:, 0].astype(np.int64)
    for position in range(1, n):
        keys *= _CODE_POINTS + 1
        keys += ngrams[:, position]
    encoded = pa.array(keys).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int32)
    unique_indices[ngram_ids] = np.arange(len(keys), dtype=np.int32)
    return ngrams[unique_indices], ngram_ids


def _sum_vectors_by_group(
    vectors: np.ndarray, vector_ids: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the vectors referenced by ``vector_ids`` per group. The count matrix is densified one block at a time."""
    flat_indices = vector_ids.astype(
        np.promote_types(np.uint32, np.min_scalar_type(len(vectors) * n_groups))
    )
    flat_indices *= n_groups
    flat_indices += group_ids
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    flat_indices = flat_indices.astype(np.int64)
    starts = np.arange(0, len(vectors) + _NGRAMS_AT_ONCE, _NGRAMS_AT_ONCE)
    sums = np.zeros((n_groups, 8 * vectors.shape[1]), np.float32)
    for start, (lo, hi) in zip(
        starts, pairwise(np.searchsorted(flat_indices, starts * n_groups))
    ):
        signs = _SIGNS_OF_BYTE.take(
            vectors[start : start + _NGRAMS_AT_ONCE], axis=0
        ).reshape(-1, sums.shape[1])
        block_counts = np.zeros((len(signs), n_groups), np.float32)
        block_counts.ravel()[flat_indices[lo:hi] - start * n_groups] = counts[lo:hi]
        sums += block_counts.T @ signs
    return sums


@dataclass(frozen=True)
class HypervectorSpace:
    """Pseudorandom letter vectors, derived from the code point and seed so that every script is supported."""

    ngram: int = 3
    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.ngram < 1 or self.dimensions < 64 or self.dimensions % 64:
            raise ValueError(
                "ngram must be positive, and dimensions a positive multiple of 64."
            )

    @property
    def noise_floor(self) -> float:
        """The cosine similarity that two profiles with no shared n-grams are very unlikely to reach."""
        return _NOISE_DEVIATIONS / self.dimensions**0.5

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as a vector of packed sign bits. Signs are multiplied using XOR."""
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        seeds = mix64(alphabet.astype(np.uint64) + self.seed * _CODE_POINTS)
        vectors = mix64(
            seeds[:, None]
            + np.arange(1, self.dimensions // 64 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        ngram_vectors = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position in range(self.ngram):
            ngram_vectors ^= np.roll(
                vectors.view(np.uint8), self.ngram - 1 - position, axis=1
            )[letter_ids[:, position]]
        return ngram_vectors

    def profiles(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Return one profile per zero-based group ID. Each distinct n-gram is encoded once and weighted by count."""
        (letters, offsets), n_groups = (
            _letter_code_points(texts),
            int(group_ids.max()) + 1,
        )
        # Assign n-grams that cross a text boundary to an extra group, which is discarded.
        ngram_groups = np.repeat(group_ids.astype(np.uint32), np.diff(offsets))
        ngram_groups[
            np.maximum(offsets[1:, None] - np.arange(1, self.ngram), offsets[:-1, None])
        ] = n_groups
        profiles = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(letters) - self.ngram + 1, _LETTERS_AT_ONCE):
            ngrams, ngram_ids = _distinct_ngrams(
                letters[start : start + _LETTERS_AT_ONCE + self.ngram - 1], self.ngram
            )
            profiles += _sum_vectors_by_group(
                self.bind(ngrams),
                ngram_ids,
                ngram_groups[start : start + len(ngram_ids)],
                n_groups + 1,
            )[:-1]
        return profiles


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class Prototypes:
    """The learned languages in alphabetical order, and a broadcast matrix with one unit vector per language."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    vectors: Broadcast

    def predict(self, texts: pa.Array) -> list:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            similarities = (
                _normalize_rows(self.space.profiles(texts, np.arange(len(texts))))
                @ self.vectors.value.T
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letter] = np.array(self.languages, object)[
                similarities[has_letter].argmax(axis=1)
            ]
            scores[has_letter] = similarities[has_letter].max(axis=1).clip(0, 1)
        return [pa.array(labels, pa.string()), scores]


def learn_prototypes(
    labelled_docs: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> Prototypes:
    """Learn one prototype per ``lang`` from the full ``text`` of each row, ignoring rows with no language or letters.

    Profiles are pre-aggregated per partition, so only one vector per task and language is shuffled. The sums are
    integers and do not depend on the partitioning. Raises ``ValueError`` if there are too many languages to broadcast.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = defaultdict(float)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES, _ROW_BYTES):
            encoded = batch["lang"].dictionary_encode()
            profiles = space.profiles(batch["text"], encoded.indices.to_numpy())
            for language, profile in zip(encoded.dictionary.to_pylist(), profiles):
                totals[language] += profile
        if totals:
            yield [
                pa.array(list(totals)),
                rows_as_lists(np.array(list(totals.values()), np.int64)),
            ]

    examples = labelled_docs.select(col("lang").cast("string"), sanitize_text()).filter(
        "lang IS NOT NULL"
    )
    partial_sums = map_arrow_batches(
        examples, aggregate_partition, "lang string, profile array<bigint>"
    )
    dimension_sums = (
        partial_sums.select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vectors = dimension_sums.groupBy("lang").agg(
        array_sort(collect_list(struct("pos", "total")))["total"]
    )
    max_languages = MAX_BROADCAST_BYTES // (8 * space.dimensions)
    language_vectors = vectors.orderBy("lang").take(max_languages + 1)
    if len(language_vectors) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    language_vectors = {
        language: vector for language, vector in language_vectors if any(vector)
    }
    matrix = _normalize_rows(
        np.array(list(language_vectors.values()), float).reshape(-1, space.dimensions)
    )
    return Prototypes(
        space,
        tuple(language_vectors),
        labelled_docs.sparkSession.sparkContext.broadcast(matrix),
    )


def learn_alphabet(labelled_docs: DataFrame) -> list[int]:
    """Return the distinct lowercase letter code points in rows with a ``lang``, plus 0 for the word separator."""

    def find_distinct_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        seen = np.zeros(_CODE_POINTS, bool)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            seen[_letter_code_points(batch["text"])[0]] = True
        yield [np.flatnonzero(seen)]

    letters = map_arrow_batches(
        labelled_docs.filter("lang IS NOT NULL").select(sanitize_text()),
        find_distinct_letters,
        "letter bigint",
    )
    return sorted(letter for (letter,) in letters.distinct().collect())


def _predict(docs: DataFrame, prototypes: Prototypes, carry: Column | str) -> DataFrame:
    output_schema = "lang_pred string, score double"
    return map_texts(
        docs,
        prototypes.predict,
        output_schema,
        carry,
        max_bytes=_BATCH_BYTES,
        row_bytes=_ROW_BYTES,
    )


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict the language of each row from its full text and return ``(doc_id, lang_pred, score)``.

    The score is the cosine similarity to the nearest prototype, between 0 and 1; short texts score lower. Ties are
    broken alphabetically. Texts that are null or contain no letters get ``und`` with score 0, as do all texts if no
    languages were learned. Null and duplicate IDs are passed through, and other columns are ignored.
    """
    return _predict(docs, prototypes, "doc_id")


def filter_by_language(
    docs: DataFrame,
    prototypes: Prototypes,
    min_score: float,
    alphabet: Sequence[int] = (),
) -> DataFrame:
    """Keep the rows of ``docs`` that score at least ``min_score`` for a learned language, preserving all columns.

    Low scores are unreliable for very short texts, so these are also kept if all their letters are in ``alphabet``.
    """

    def compute_keep_mask(texts: pa.Array) -> list:
        labels, scores = prototypes.predict(texts)
        keep_mask = scores >= min_score
        if (low_score_indices := np.flatnonzero(~keep_mask)).size:
            letters, offsets = _letter_code_points(texts.take(low_score_indices))
            is_short = np.diff(offsets) - prototypes.space.ngram + 1 <= _FEW_NGRAMS
            keep_mask[low_score_indices] = is_short & np.logical_and.reduceat(
                np.isin(letters, alphabet), offsets[:-1]
            )
        return [pc.and_(pa.array(keep_mask), pc.not_equal(labels, UNDETERMINED))]

    row_struct = struct("*").alias("row")
    flagged_docs = map_texts(
        docs,
        compute_keep_mask,
        "kept boolean",
        row_struct,
        max_bytes=_BATCH_BYTES,
        row_bytes=_ROW_BYTES,
    )
    return flagged_docs.filter("kept").select("row.*")
