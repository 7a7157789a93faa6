"""NumPy helpers for ragged arrays, stored as a flat array of values plus the start offset of each segment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_MATRIX_COLUMNS = 4096


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its index within that segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, preserving the dtype of ``values``. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values in a non-empty array."""
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``targets`` found in ``sorted_values``, and their positions in ``sorted_values``."""
    positions = np.searchsorted(sorted_values, targets)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == targets[in_bounds]]
    return matched, positions[matched]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of a bit matrix into signed 64-bit words, most significant bit first and zero-padded."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return (
        np.ascontiguousarray(np.packbits(padded, axis=1)).view(">i8").astype(np.int64)
    )


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying incidence matrices."""
    values = [sets.flatten().to_numpy() for sets in (left, right)]
    common_values = np.intersect1d(*values)
    coordinates = []
    for sets, members in zip((left, right), values):
        matched, columns = find_in_sorted(common_values, members)
        coordinates.append(
            (
                len(sets),
                segment_indices(sets.value_lengths().to_numpy())[0][matched],
                columns,
            )
        )

    def build_incidence_block(
        n_sets: int, rows: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (n_sets, min(_MATRIX_COLUMNS, len(common_values) - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        matrix[rows[in_block], columns[in_block] - start] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_values), _MATRIX_COLUMNS):
        counts += (
            build_incidence_block(*coordinates[0], start)
            @ build_incidence_block(*coordinates[1], start).T
        ).astype(np.int64)
    return counts
